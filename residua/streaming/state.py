"""Result tables that a streaming query updates once per micro-batch."""

from pyspark.sql import DataFrame

from residua.sources.tables import SnapshotTable


class StreamTable(SnapshotTable):
    """A snapshot table that a streaming query updates once per micro-batch."""

    def includes(self, batch_id: int) -> bool:
        """Tell whether the present version was written by this batch, which is then being replayed."""
        latest = self.latest()
        return latest is not None and latest.label == f"batch{batch_id}"

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` as the table's snapshot after this batch."""
        self.publish(df, f"batch{batch_id}")
        self.retire_own_versions()
