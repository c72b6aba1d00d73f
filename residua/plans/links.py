"""Named queries over the product links on polled pages."""

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import links as jobs
from residua.operators import link_history, link_watch
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path
from residua.streaming import links as streams


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monitored links and their product names from each polled page."""
    return link_watch.extract_links(InputTables(spark, data_dir).polls())


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links in each poll that were absent from the site's previous poll."""
    return link_watch.new_links(InputTables(spark, data_dir).polls())


def seed_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each site's first poll as its baseline."""
    return jobs.seed_link_state(
        spark, table(data_dir, "page_snapshots"), new_scratch_path(spark)
    )


def import_link_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy watcher's serialised link lists into typed columns."""
    return jobs.import_link_archives(
        spark, table(data_dir, "link_archives"), new_scratch_path(spark)
    )


def refresh_link_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each site's latest poll into the link archive and return the updated archive."""
    return jobs.refresh_link_archive(
        spark,
        table(data_dir, "page_snapshots"),
        new_scratch_path(spark),
        table(data_dir, "link_archives"),
    )


def link_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one alert for each poll that contains new links."""
    return jobs.link_alerts(
        spark,
        table(data_dir, "page_snapshots"),
        new_scratch_path(spark),
        table(data_dir, "link_archives"),
    )


def compact_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each site's consecutive polls with unchanged links into a single row."""
    return jobs.compact_poll_history(
        spark, table(data_dir, "page_snapshots"), new_scratch_path(spark)
    )


def classify_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new link as ``first_seen``, ``returned`` or ``after_outage``."""
    return link_history.classify_new_links(InputTables(spark, data_dir).polls())


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each link appeared, how long it was listed and when it was removed."""
    return link_history.link_lifetimes(InputTables(spark, data_dir).polls())


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's outages: runs of consecutive polls with no links."""
    return link_history.site_outages(InputTables(spark, data_dir).snapshots())


def site_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls, link changes and alerts per site and day."""
    return link_history.site_daily_activity(InputTables(spark, data_dir).polls())


def product_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's site count and the first site to list it."""
    return link_history.product_spread(
        link_watch.with_links(InputTables(spark, data_dir).snapshots())
    )


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return the new links for each accepted poll."""
    return streams.stream_new_links(
        spark, table(data_dir, "page_snapshots"), new_scratch_path(spark)
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return the emitted alerts."""
    return streams.stream_alerts(
        spark, table(data_dir, "page_snapshots"), new_scratch_path(spark)
    )


def stream_watch_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts and final archive of a stream seeded from the legacy watcher's link lists."""
    return streams.stream_watch_from_archive(
        spark,
        table(data_dir, "page_snapshots"),
        table(data_dir, "link_archives"),
        new_scratch_path(spark),
    )


def stream_first_seen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polls and return each link with the poll in which it was first seen on its site."""
    return streams.stream_first_seen_links(
        spark, table(data_dir, "page_snapshots"), new_scratch_path(spark)
    )
