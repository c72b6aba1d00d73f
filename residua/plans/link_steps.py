"""Individual steps of the link monitoring pipeline, each run over a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from residua.functions import links
from residua.operators import link_watch
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path
from residua.sources import link_archive, readers


def scan_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page snapshots with their declared schema."""
    return InputTables(spark, data_dir).snapshots()


def scan_link_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy watcher's serialised link lists into the link archive format."""
    return link_watch.import_link_archives(
        readers.scan_link_archive(spark, table(data_dir, "link_archives"))
    )


def url_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct link with the product name extracted from its URL."""
    hrefs_df = link_watch.with_links(InputTables(spark, data_dir).snapshots()).select(
        explode_outer("links").alias("href")
    )
    return (
        hrefs_df.dropna()
        .distinct()
        .withColumn("product_name", links.url_segment(col("href")))
    )


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alerts without an existing archive, using each site's first poll as its baseline."""
    return link_watch.alert_digest(
        link_watch.with_new_links(InputTables(spark, data_dir).polls())
    )


def write_link_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each site's latest poll to a link archive and read it back."""
    latest_polls_df = link_watch.latest_polls(InputTables(spark, data_dir).snapshots())
    return link_archive.write_link_archive(latest_polls_df, new_scratch_path(spark))
