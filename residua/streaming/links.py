"""Streaming jobs that detect new links in page polls."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, posexplode, size, struct

from residua.operators import link_watch
from residua.operators.joins import with_match_flag
from residua.operators.link_watch import POLL
from residua.policy import ALERT_SUBJECT, LINK_CLASS
from residua.scratch import materialize
from residua.sources import readers, schemas
from residua.sources.link_archive import (
    LINK_ARCHIVE_SCHEMA,
    has_link_archive,
    read_link_archive,
    write_link_archive,
)
from residua.sources.tables import (
    DEFAULT_RETENTION,
    Retention,
    SnapshotTable,
    read_or_empty,
)
from residua.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    append_batch,
    deduplicate_stream,
    read_parquet_stream,
    run_stream,
)

NEW_LINKS_SCHEMA = "site string, poll_seq bigint, previous_seq bigint, n_links bigint, new_links array<string>"
ALERTS_SCHEMA = "action_id string, site string, poll_seq bigint, n_new bigint, subject string, html string"
FIRST_SEEN_LINKS_SCHEMA = "site string, href string, poll_seq bigint, fetched_at timestamp_ntz, is_baseline boolean"


def _read_poll_stream(
    spark: SparkSession, polls_path: str, css_class: str, pace: Pace
) -> DataFrame:
    snapshots = read_parquet_stream(
        spark, polls_path, schemas.PAGE_SNAPSHOTS_SCHEMA, pace, spread_by=POLL
    )
    return link_watch.with_links(snapshots, css_class)


def _run_link_watch_stream(
    polls: DataFrame,
    write_diffs: Callable[[DataFrame, int], None],
    archive_path: str,
    output_dir: str,
    pace: Pace,
    retention: Retention,
) -> None:
    """Diff each accepted poll against the previous one, call ``write_diffs`` per batch, and upsert the archive.

    A poll is accepted only if no poll of its site with the same or a higher ``poll_seq`` arrived
    earlier. The only state is the link archive shared with the batch jobs, which has one row per site.
    A batch processes only its own sites and copies the other rows into the next version, which is written
    last. A batch with no accepted polls, such as one replayed after that commit, writes nothing.
    """
    table = SnapshotTable(polls.sparkSession, archive_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        archive = table.read(LINK_ARCHIVE_SCHEMA)
        unpolled = None
        if archive.inputFiles():
            archive, unpolled = link_watch.split_by_polled_sites(archive, batch)
            batch = materialize(link_watch.filter_new_polls(batch, archive))
            if batch.isEmpty():
                return
        write_diffs(
            link_watch.with_new_links(link_watch.drop_late_polls(batch), archive),
            batch_id,
        )
        table.publish(
            link_watch.upsert_link_archive(archive, batch, unpolled), f"batch{batch_id}"
        )
        table.retire(retention)

    run_stream(
        polls.select(*POLL, "stored_at", "links"), process_batch, output_dir, pace
    )


def stream_new_links(
    spark: SparkSession,
    polls_path: str,
    output_dir: str,
    css_class: str = LINK_CLASS,
    pace: Pace = DEFAULT_TRIGGER,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Append one row per accepted poll to ``new_links``, with the links added since the previous poll."""
    path = f"{output_dir}/new_links"
    archive_path = f"{output_dir}/link_archive"

    def write_new_links(diffs: DataFrame, batch_id: int) -> None:
        n_links = size("links").cast("bigint").alias("n_links")
        append_batch(
            diffs.select(*POLL, "previous_seq", n_links, "new_links"),
            path,
            batch_id,
            POLL,
        )

    _run_link_watch_stream(
        _read_poll_stream(spark, polls_path, css_class, pace),
        write_new_links,
        archive_path,
        output_dir,
        pace,
        retention,
    )
    return read_or_empty(spark, path, NEW_LINKS_SCHEMA).drop("batch_id")


def stream_alerts(
    spark: SparkSession,
    polls_path: str,
    output_dir: str,
    archive_path: str | None = None,
    css_class: str = LINK_CLASS,
    subject: str = ALERT_SUBJECT,
    pace: Pace = DEFAULT_TRIGGER,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Append one alert to ``alert_outbox`` for each accepted poll that contains new links.

    The job uses the link archive, by default ``link_archive`` in the output directory, as its initial state
    and keeps it up to date. A seeded or imported site can therefore raise an alert on its first poll.
    """
    path = f"{output_dir}/alert_outbox"
    archive_path = archive_path or f"{output_dir}/link_archive"

    def write_alerts(diffs: DataFrame, batch_id: int) -> None:
        alerts = link_watch.alert_digest(diffs, subject)
        append_batch(
            alerts.withColumn("n_new", size("new_links").cast("bigint")),
            path,
            batch_id,
            POLL,
        )

    _run_link_watch_stream(
        _read_poll_stream(spark, polls_path, css_class, pace),
        write_alerts,
        archive_path,
        output_dir,
        pace,
        retention,
    )
    return read_or_empty(spark, path, ALERTS_SCHEMA).drop("batch_id")


def stream_watch_from_archive(
    spark: SparkSession,
    polls_path: str,
    old_archive_path: str,
    output_dir: str,
    archive_path: str | None = None,
    css_class: str = LINK_CLASS,
    subject: str = ALERT_SUBJECT,
    pace: Pace = DEFAULT_TRIGGER,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Migrate from the legacy watcher: import its link lists if no archive exists, then stream alerts.

    Returns each alert's new links (kind ``alert``) and each site's archived links (kind ``archive``).
    """
    archive_path = archive_path or f"{output_dir}/link_archive"
    if not has_link_archive(spark, archive_path):
        legacy_archive = readers.scan_link_archive(spark, old_archive_path)
        write_link_archive(
            link_watch.import_link_archives(legacy_archive), archive_path
        )
    stream_alerts(
        spark, polls_path, output_dir, archive_path, css_class, subject, pace, retention
    )
    alerts = read_or_empty(
        spark, f"{output_dir}/alert_outbox", f"{ALERTS_SCHEMA}, new_links array<string>"
    )
    archive = read_link_archive(spark, archive_path).select(
        lit("archive").alias("kind"), "*"
    )
    return archive.union(alerts.select(lit("alert"), *POLL, "new_links"))


def stream_first_seen_links(
    spark: SparkSession,
    polls_path: str,
    output_dir: str,
    css_class: str = LINK_CLASS,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append the first occurrence of each link per site to ``first_seen_links``.

    A null sentinel link is added to every poll that has links. The poll in which the sentinel
    first appears is the site's baseline.
    """
    path = f"{output_dir}/first_seen_links"
    exploded_links = (
        _read_poll_stream(spark, polls_path, css_class, pace)
        .select(
            "*", posexplode(concat("links", array(lit(None)))).alias("index", "href")
        )
        .filter(col("href").isNotNull() | (col("index") > 0))
    )
    first_poll = F.min(struct("stored_at", "poll_seq", "fetched_at")).alias("first")
    first_seen = deduplicate_stream(exploded_links, ["site", "href"], first_poll)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        baselines = batch.filter(col("href").isNull())
        links = with_match_flag(
            batch.dropna(subset="href"), baselines, POLL, "is_baseline"
        )
        append_batch(links, path, batch_id, ["site", "href"])

    run_stream(
        first_seen.select("site", "href", "first.poll_seq", "first.fetched_at"),
        process_batch,
        output_dir,
        pace,
    )
    return read_or_empty(spark, path, FIRST_SEEN_LINKS_SCHEMA).drop("batch_id")
