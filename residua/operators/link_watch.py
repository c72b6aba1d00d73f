"""Link monitoring: extract links from polls, detect new ones, build alerts and maintain the archive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from residua.functions.links import find_new_links, parse_printed_links, url_segment
from residua.functions.markup import page_links
from residua.functions.messages import action_id, alert_html
from residua.operators.joins import join_skewed
from residua.operators.ordering import with_previous, with_running_aggregate
from residua.policy import ALERT_SUBJECT, LINK_CLASS
from residua.scratch import materialize

POLL = ["site", "poll_seq"]

# Maximum number of sites to broadcast as a filter, which avoids processing unrelated pages and links.
MAX_BROADCAST_SITES = 500_000

_BEFORE_ANY_POLL = -(2**63)


def with_links(snapshots: DataFrame, css_class: str = LINK_CLASS) -> DataFrame:
    """Replace ``html`` with the extracted ``links`` to avoid shuffling full pages downstream."""
    return snapshots.withColumn("links", page_links(col("html"), css_class)).drop(
        "html"
    )


def distinct_polls(snapshots: DataFrame, css_class: str = LINK_CLASS) -> DataFrame:
    """Extract ``links`` and deduplicate to one row per poll."""
    return with_links(snapshots, css_class).dropDuplicates(POLL)


def extract_links(polls: DataFrame) -> DataFrame:
    """Return one row per link on a page, numbered in page order, with its product name."""
    return (
        polls.select(*POLL, posexplode_outer("links").alias("index", "href"))
        .dropna(subset="index")
        .select(
            *POLL,
            (col("index") + 1).alias("link_no"),
            "href",
            url_segment(col("href")).alias("product_name"),
        )
    )


def with_new_links(polls: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """Add ``previous_seq`` and ``new_links``, the links absent from the site's previous poll.

    An empty poll still counts as the previous poll, so a link that reappears is new again. A site's
    first poll is compared with the archive, which must be older than the polls. Without archived
    links, the first poll is a baseline and has no new links.
    """
    states = polls.withColumn("is_poll", lit(True))
    if archive is not None:
        archived = archive.dropna(subset="links").select(
            "site",
            coalesce("poll_seq", lit(_BEFORE_ANY_POLL)).alias("poll_seq"),
            "links",
        )
        states = states.unionByName(archived, allowMissingColumns=True)
    return (
        with_previous(states, ["site"], "poll_seq", ["links"])
        .filter("is_poll")
        .select(
            *polls.columns,
            nullif("previous.poll_seq", lit(_BEFORE_ANY_POLL)).alias("previous_seq"),
            find_new_links(col("links"), col("previous.links")).alias("new_links"),
        )
    )


def new_links(polls: DataFrame) -> DataFrame:
    """Return one row per occurrence of a link that was absent from the site's previous poll."""
    return (
        with_new_links(polls.select(*POLL, "links"))
        .filter(size("new_links") > 0)
        .select("*", posexplode("links").alias("index", "href"))
        .filter(
            (size("new_links") == size("links"))
            | array_contains("new_links", col("href"))
        )
        .select(*POLL, (col("index") + 1).alias("link_no"), "href", "previous_seq")
    )


def alert_digest(poll_diffs: DataFrame, subject: str = ALERT_SUBJECT) -> DataFrame:
    """Build one alert for each poll that has ``new_links``."""
    return poll_diffs.filter(size("new_links") > 0).select(
        action_id(lit("alert"), col("site"), col("poll_seq")).alias("action_id"),
        *POLL,
        "new_links",
        lit(subject).alias("subject"),
        alert_html(col("new_links")).alias("html"),
    )


def import_link_archives(legacy_archives: DataFrame) -> DataFrame:
    """Parse the legacy watcher's serialized link lists into a link archive."""
    links = parse_printed_links(col("archive_text"))
    return legacy_archives.select(
        "site", lit(None).cast("bigint").alias("poll_seq"), links.alias("links")
    )


def _select_poll_per_site(
    polls: DataFrame, agg_fn: Callable[[Column, str], Column]
) -> DataFrame:
    selected_poll = agg_fn(struct(*polls.drop("site").columns), "poll_seq")
    return (
        polls.groupBy("site")
        .agg(selected_poll.alias("chosen"))
        .select("site", "chosen.*")
    )


def _parse_poll_per_site(
    snapshots: DataFrame, agg_fn: Callable[[Column, str], Column], css_class: str
) -> DataFrame:
    poll_keys = materialize(
        snapshots.groupBy("site").agg(
            agg_fn(col("poll_seq"), "poll_seq").alias("poll_seq")
        )
    )
    if poll_keys.count() <= MAX_BROADCAST_SITES:
        snapshots = snapshots.join(broadcast(poll_keys), POLL, "left_semi")
    return _select_poll_per_site(
        with_links(snapshots.select(*POLL, "fetched_at", "html"), css_class), agg_fn
    )


def first_polls(snapshots: DataFrame, css_class: str = LINK_CLASS) -> DataFrame:
    """Return each site's earliest poll with its links."""
    return _parse_poll_per_site(snapshots, min_by, css_class)


def latest_polls(snapshots: DataFrame, css_class: str = LINK_CLASS) -> DataFrame:
    """Return each site's latest poll with its links."""
    return _parse_poll_per_site(snapshots, max_by, css_class)


def latest_links(polls: DataFrame) -> DataFrame:
    """Build a link archive from each site's latest poll."""
    return _select_poll_per_site(polls.select(*POLL, "links"), max_by)


def split_by_polled_sites(
    stored: DataFrame, polls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows that ``polls`` may affect and unaffected rows, without shuffling it.

    Only hashes of the polled sites are broadcast, so collisions can add other sites to the first result.
    If more than ``MAX_BROADCAST_SITES`` sites were polled, the first result is the entire table.
    """
    site_hashes = materialize(
        polls.select(xxhash64("site").alias("site_hash")).distinct()
    )
    if site_hashes.count() > MAX_BROADCAST_SITES:
        return stored, stored.limit(0)
    is_polled = xxhash64("site") == col("site_hash")
    affected, unaffected = (
        stored.join(broadcast(site_hashes), is_polled, how)
        for how in ("left_semi", "left_anti")
    )
    return materialize(affected), unaffected


def upsert_link_archive(
    archive: DataFrame, polls: DataFrame, unaffected: DataFrame | None = None
) -> DataFrame:
    """Upsert each site's latest links, even if empty, unless the archived state is at least as recent.

    ``outcome`` records whether a site was ``inserted``, ``replaced`` or ``kept``. ``unaffected`` holds additional
    archive rows for sites that were not polled; they pass through without a shuffle.
    """
    state = struct("poll_seq", "links")
    stored = archive.select("site", state.alias("stored"))
    updates = latest_links(polls).select("site", state.alias("polled"))
    keep_stored = col("polled").isNull() | (
        col("stored.poll_seq") >= col("polled.poll_seq")
    )
    outcome = (
        when(keep_stored, "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = (
        stored.join(updates, "site", "full")
        .withColumns(
            {
                "state": when(keep_stored, col("stored")).otherwise(col("polled")),
                "outcome": outcome,
            }
        )
        .select("site", "state.*", "outcome")
    )
    return (
        merged
        if unaffected is None
        else merged.unionByName(unaffected.withColumn("outcome", lit("kept")))
    )


def filter_new_polls(polls: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the polls that are newer than their site's archived state."""
    archived = archive.dropna(subset="poll_seq").select(
        "site", col("poll_seq").alias("archived_seq")
    )
    is_newer = col("archived_seq").isNull() | (col("poll_seq") > col("archived_seq"))
    return (
        join_skewed(polls, archived, ["site"], "left")
        .filter(is_newer)
        .select(polls.columns)
    )


def drop_late_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and drop late arrivals, meaning those stored after a later poll of the same site."""
    arrivals = polls.select(*POLL, "stored_at").distinct()
    seq_desc = bitwise_not("poll_seq")
    timings = with_running_aggregate(
        arrivals, ["site"], seq_desc, F.min, col("stored_at"), "later_poll_stored_at"
    )
    late_poll_keys = materialize(
        timings.filter(timings.later_poll_stored_at < timings.stored_at).select(*POLL)
    )
    return polls.dropDuplicates(POLL).join(late_poll_keys, POLL, "left_anti")
