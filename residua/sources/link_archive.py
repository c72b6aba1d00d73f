"""Archive of each site's last known links, shared by the batch and streaming monitoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from residua.sources.tables import DEFAULT_RETENTION, Retention, SnapshotTable

# ``poll_seq`` is null for links that were imported rather than polled.
LINK_ARCHIVE_SCHEMA = "site string, poll_seq bigint, links array<string>"


def has_link_archive(spark: SparkSession, path: str) -> bool:
    """Return whether an archive snapshot exists at ``path``."""
    return SnapshotTable(spark, path).latest() is not None


def read_link_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest archive snapshot, or return an empty DataFrame if none exists."""
    return SnapshotTable(spark, path).read(LINK_ARCHIVE_SCHEMA)


def write_link_archive(
    archive: DataFrame, path: str, retention: Retention = DEFAULT_RETENTION
) -> DataFrame:
    """Publish a new archive snapshot and read it back. The previous one stays readable until the write completes."""
    table = SnapshotTable(archive.sparkSession, path)
    snapshot = table.publish(archive)
    table.retire(retention)
    return snapshot
