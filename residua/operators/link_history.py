"""Reports over the full poll history. ``polls`` has one row per poll, with its ``links``.

Most polls are unchanged from the previous one, so these reports explode only the links that changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from residua.functions.links import url_segment
from residua.functions.markup import shows_links
from residua.functions.values import http_succeeded, coalesce_to_empty_array
from residua.operators.link_watch import POLL
from residua.operators.ordering import (
    with_previous,
    with_previous_and_count,
    with_running_aggregate,
)
from residua.policy import LINK_CLASS
from residua.scratch import materialize

_SENTINEL_POLL_SEQ = 2**63 - 1


def _has_links() -> Column:
    return size("links") > 0


def _explode_link_changes(**links_by_change: Column) -> Column:
    """Explode link arrays into (``change``, ``href``) rows, using each keyword as the change type."""

    def tag_links(change: str, links: Column) -> Column:
        return transform(
            links, lambda href: struct(lit(change).alias("change"), href.alias("href"))
        )

    return inline(
        concat(*(tag_links(change, links) for change, links in links_by_change.items()))
    )


def _added_links() -> Column:
    return array_except("links", coalesce_to_empty_array("previous.links"))


def _removed_links() -> Column:
    return array_except(coalesce_to_empty_array("previous.links"), "links")


def classify_new_links(polls: DataFrame) -> DataFrame:
    """Classify each new link's ``cause`` as ``first_seen``, ``after_outage`` or otherwise ``returned``."""
    polls = materialize(polls.select(*POLL, "links"))
    predecessors = with_previous(polls.select(*POLL), ["site"], "poll_seq").select(
        *POLL, col("previous.poll_seq").alias("preceding_seq")
    )
    nonempty_polls = with_previous(
        polls.filter(_has_links()).join(predecessors, POLL),
        ["site"],
        "poll_seq",
        ["links"],
    )
    ends_outage = col("preceding_seq") != col("previous.poll_seq")
    resumed_links = coalesce_to_empty_array(
        when(ends_outage, array_intersect("links", "previous.links"))
    )
    events = materialize(
        nonempty_polls.select(
            *POLL,
            col("preceding_seq").isNull().alias("is_baseline"),
            col("previous.poll_seq").alias("shown_before_seq"),
            _explode_link_changes(
                came=_added_links(), went=_removed_links(), resumed=resumed_links
            ),
        )
    )
    # If an added link was seen before, its previous event is its removal.
    is_resumed = col("change") == "resumed"
    last_seen_seq = when(is_resumed, col("shown_before_seq")).otherwise(
        col("previous.shown_before_seq")
    )
    cause = (
        when(is_resumed, "after_outage")
        .when(last_seen_seq.isNull(), "first_seen")
        .otherwise("returned")
    )
    return (
        with_previous(events, ["site", "href"], "poll_seq", ["shown_before_seq"])
        .filter((col("change") != "went") & ~col("is_baseline"))
        .select(
            *POLL, "href", cause.alias("cause"), last_seen_seq.alias("last_seen_seq")
        )
    )


def _append_sentinel_polls(timeline: DataFrame) -> DataFrame:
    """Append an empty sentinel poll with a null timestamp to each site, closing any open link intervals."""
    sentinel_values = {
        "poll_seq": lit(_SENTINEL_POLL_SEQ),
        "fetched_at": lit(None),
        "links": array(),
        "previous": struct("poll_seq", "fetched_at", "links"),
        "n_earlier": col("n_earlier") + 1,
    }
    is_sentinel = explode(
        when(col("is_last"), lit([False, True])).otherwise(lit([False]))
    )
    return timeline.withColumn("is_closing", is_sentinel).withColumns(
        {
            name: when(col("is_closing"), value).otherwise(col(name))
            for name, value in sentinel_values.items()
        }
    )


def link_lifetimes(polls: DataFrame) -> DataFrame:
    """Return one row per interval in which a link was present on a site. Empty polls do not end an interval."""
    nonempty = materialize(
        polls.select(*POLL, "fetched_at", "links").filter(_has_links())
    )
    timeline = _append_sentinel_polls(
        with_previous_and_count(nonempty, ["site"], "poll_seq", ["fetched_at", "links"])
    )
    changed_polls = timeline.dropna(subset=POLL).filter(
        ~col("links").eqNullSafe(col("previous.links"))
    )
    events = materialize(
        changed_polls.select(
            *POLL,
            "fetched_at",
            "n_earlier",
            col("previous.poll_seq").alias("last_seq"),
            col("previous.fetched_at").alias("last_seen_at"),
            _explode_link_changes(came=_added_links(), went=_removed_links()),
        )
    )
    start_event = col("previous")
    return (
        with_previous(events, ["site", "href"], "poll_seq", ["fetched_at", "n_earlier"])
        .filter(col("change") == "went")
        .select(
            "site",
            "href",
            start_event.poll_seq.alias("first_seq"),
            "last_seq",
            (col("n_earlier") - start_event.n_earlier).alias("n_polls"),
            start_event.fetched_at.alias("first_seen_at"),
            "last_seen_at",
            col("fetched_at").alias("gone_at"),
        )
    )


def site_outages(snapshots: DataFrame, css_class: str = LINK_CLASS) -> DataFrame:
    """Detect outages from raw pages, returning one row per run of a site's consecutive polls without links.

    An outage's polls and its recovery poll all follow the same poll with links, so that poll's
    sequence number serves as the grouping key.
    """
    is_blank = (~shows_links(col("html"), css_class)).alias("is_blank")
    polls = materialize(
        snapshots.select(*POLL, "fetched_at", "http_status", is_blank).distinct()
    )
    blank, seq = col("is_blank"), col("poll_seq")
    return (
        with_running_aggregate(
            polls, ["site"], seq, F.max, when(~blank, seq), "last_good_seq"
        )
        .groupBy("site", "last_good_seq")
        .agg(
            F.min(seq).alias("first_seq"),
            F.max(when(blank, seq)).alias("last_seq"),
            count_if(blank).alias("n_polls"),
            count_if(blank & ~http_succeeded(col("http_status"))).alias(
                "n_http_errors"
            ),
            min_by("fetched_at", seq).alias("started_at"),
            F.max(when(~blank, col("fetched_at"))).alias("recovered_at"),
        )
        .filter(col("n_polls") > 0)
        .drop("last_good_seq")
    )


def site_daily_activity(polls: DataFrame) -> DataFrame:
    """Count polls, added and removed links, alerts and distinct links per site and day."""
    dated_polls = polls.select(
        *POLL, col("fetched_at").cast("date").alias("day"), "links"
    )
    # A day's distinct links are all links from polls that start the day, plus those added by the other polls.
    incremental_links = when(
        col("day") == col("previous.day"), _added_links()
    ).otherwise(col("links"))
    poll_diffs = with_previous(
        dated_polls, ["site"], "poll_seq", ["day", "links"]
    ).select(
        "site",
        "day",
        when(col("previous").isNull(), 0)
        .otherwise(size(_added_links()))
        .alias("n_added"),
        size(_removed_links()).alias("n_removed"),
        incremental_links.alias("links"),
    )
    is_first_poll_row = coalesce("index", lit(0)) == 0
    return (
        poll_diffs.select("*", posexplode_outer("links").alias("index", "href"))
        .groupBy("site", "day")
        .agg(
            count_if(is_first_poll_row).alias("n_polls"),
            F.sum(when(is_first_poll_row, col("n_added"))).alias("n_added"),
            F.sum(when(is_first_poll_row, col("n_removed"))).alias("n_removed"),
            count_if(is_first_poll_row & (col("n_added") > 0)).alias("n_alerts"),
            count_distinct("href").alias("n_distinct_links"),
        )
    )


def product_spread(polls: DataFrame) -> DataFrame:
    """Count the sites that listed each product and find the earliest. Duplicate polls do not affect the result."""
    return (
        polls.select("site", "fetched_at", explode_outer("links").alias("href"))
        .groupBy(url_segment(col("href")).alias("product_name"), "site")
        .agg(F.min("fetched_at").alias("listed_at"))
        .filter(col("product_name") != "")
        .groupBy("product_name")
        .agg(
            count("*").alias("n_sites"),
            F.min(struct("listed_at", "site")).site.alias("first_site"),
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
        )
    )
