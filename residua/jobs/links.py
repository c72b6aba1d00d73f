"""Link watch jobs that process stored polls. They share the ``link_archive`` table in their output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from residua.operators import link_watch, stretches
from residua.operators.joins import lacking
from residua.policy import ALERT_SUBJECT, LINK_CLASS
from residua.scratch import materialize
from residua.sources import readers
from residua.sources.link_archive import (
    has_link_archive,
    read_link_archive,
    write_link_archive,
)
from residua.sources.outbox import write_outbox
from residua.sources.tables import (
    DEFAULT_RETENTION,
    Retention,
    SnapshotTable,
    create_append_writer,
    read_or_empty,
)

POLL_HISTORY_SCHEMA = (
    "site string, first_seq bigint, last_seq bigint, n_polls bigint, "
    "first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, links array<string>"
)
COMPACTED_POLLS_SCHEMA = "site string, poll_seq bigint, fetched_at timestamp_ntz"


def seed_link_state(
    spark: SparkSession, polls_path: str, output_dir: str, css_class: str = LINK_CLASS
) -> DataFrame:
    """Use each site's first poll as its baseline, replacing any existing archive. No alerts are raised."""
    baselines = link_watch.first_polls(
        readers.scan_page_snapshots(spark, polls_path), css_class
    )
    return write_link_archive(baselines, f"{output_dir}/link_archive")


def import_link_archives(
    spark: SparkSession, old_archive_path: str, output_dir: str
) -> DataFrame:
    """Import the legacy watcher's stringified link lists, replacing any existing archive."""
    legacy_archive = link_watch.import_link_archives(
        readers.scan_link_archive(spark, old_archive_path)
    )
    archive = write_link_archive(legacy_archive, f"{output_dir}/link_archive")
    return archive.select(
        "site", "links", array_size("links").cast("bigint").alias("n_links")
    )


def refresh_link_archive(
    spark: SparkSession,
    polls_path: str,
    output_dir: str,
    old_archive_path: str | None = None,
    css_class: str = LINK_CLASS,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Upsert each site's latest links into the archive, bootstrapping it from the legacy watcher's lists if needed."""
    archive_path = f"{output_dir}/link_archive"
    if old_archive_path and not has_link_archive(spark, archive_path):
        import_link_archives(spark, old_archive_path, output_dir)
    snapshots = readers.scan_page_snapshots(spark, polls_path)
    archive, unpolled = link_watch.split_by_polled_sites(
        read_link_archive(spark, archive_path), snapshots
    )
    updated_archive = link_watch.upsert_link_archive(
        archive, link_watch.latest_polls(snapshots, css_class), unpolled
    )
    return write_link_archive(updated_archive, archive_path, retention)


def link_alerts(
    spark: SparkSession,
    polls_path: str,
    output_dir: str,
    old_archive_path: str | None = None,
    css_class: str = LINK_CLASS,
    subject: str = ALERT_SUBJECT,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Append an alert to the ``alerts`` outbox for each new poll with new links, then update the archive.

    Falls back to the legacy watcher's lists if no archive exists yet. Alerts are written first and
    deduplicated by id, so a failure between the two writes neither loses nor duplicates an alert.
    Returns the full outbox.
    """
    archive_path = f"{output_dir}/link_archive"
    snapshots = readers.scan_page_snapshots(spark, polls_path).select(
        *link_watch.POLL, "html"
    )
    polls = link_watch.distinct_polls(snapshots, css_class)
    if has_link_archive(spark, archive_path):
        archive, unpolled = link_watch.split_by_polled_sites(
            read_link_archive(spark, archive_path), snapshots
        )
        polls = link_watch.filter_new_polls(polls, archive)
    elif old_archive_path:
        archive = link_watch.import_link_archives(
            readers.scan_link_archive(spark, old_archive_path)
        )
        unpolled = None
    else:
        archive = read_link_archive(spark, archive_path)
        unpolled = None
    polls = materialize(polls)
    alerts = link_watch.alert_digest(link_watch.with_new_links(polls, archive), subject)
    outbox = write_outbox(alerts, f"{output_dir}/alerts")
    write_link_archive(
        link_watch.upsert_link_archive(archive, polls, unpolled),
        archive_path,
        retention,
    )
    return outbox


def compact_poll_history(
    spark: SparkSession,
    polls_path: str,
    output_dir: str,
    css_class: str = LINK_CLASS,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Compact polls into ``poll_history``, with one row per interval in which a site's links did not change.

    Every alert can be replayed from the history, so the raw pages can be deleted once the job succeeds.
    Later runs accept any mix of new, duplicate and late polls. To support this, ``folded_polls`` tracks each
    poll's sequence number and fetch time. It is written last, so an interrupted run is safe to retry, and a run
    with no new polls writes nothing. Each polled site's latest interval is also upserted into the link archive,
    after which the link watch raises no alerts for these polls. Returns the full history.
    """
    history_table = SnapshotTable(spark, f"{output_dir}/poll_history")
    archive_path = f"{output_dir}/link_archive"
    compacted_path = f"{output_dir}/folded_polls"
    snapshots = readers.scan_page_snapshots(spark, polls_path).select(
        *link_watch.POLL, "fetched_at", "html"
    )
    compacted_polls, _ = link_watch.split_by_polled_sites(
        read_or_empty(spark, compacted_path, COMPACTED_POLLS_SCHEMA), snapshots
    )
    new_polls = materialize(
        lacking(
            link_watch.distinct_polls(snapshots, css_class),
            compacted_polls,
            link_watch.POLL,
        )
    )
    if not new_polls.isEmpty():
        history, unpolled = link_watch.split_by_polled_sites(
            history_table.read(POLL_HISTORY_SCHEMA), new_polls
        )
        history = materialize(stretches.add_polls(history, compacted_polls, new_polls))
        history_table.publish(history.unionByName(unpolled))
        history_table.retire(retention)
        archive, unpolled = link_watch.split_by_polled_sites(
            read_link_archive(spark, archive_path), new_polls
        )
        updated_archive = link_watch.upsert_link_archive(
            archive, stretches.last_polls(history), unpolled
        )
        write_link_archive(updated_archive, archive_path, retention)
        create_append_writer(new_polls.select(compacted_polls.columns)).parquet(
            compacted_path
        )
    return history_table.read(POLL_HISTORY_SCHEMA)


def replay_alerts(
    spark: SparkSession, output_dir: str, subject: str = ALERT_SUBJECT
) -> DataFrame:
    """Rebuild the alerts for all polls in the output directory's ``poll_history``, with their original ids."""
    history = SnapshotTable(spark, f"{output_dir}/poll_history").read(
        POLL_HISTORY_SCHEMA
    )
    return link_watch.alert_digest(
        link_watch.with_new_links(stretches.first_polls(history)), subject
    )
