"""Intermediate tables stored in a directory shared by all executors."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from residua.files import ManagedDirectory

_SCOPE: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder stands in.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="residua-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> ManagedDirectory:
    scratch_dir = ManagedDirectory(spark, get_shared_folder(spark), "residua")
    tracked_dirs = _SCOPE.get()
    if tracked_dirs is not None:
        tracked_dirs.append(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared directory."""
    return _create_scratch_folder(spark).path


class ScratchTable:
    """A temporary Parquet table. Iterative jobs can ``remove`` it once all results derived from ``rows`` are written."""

    def __init__(self, rows: DataFrame, partition_by: Sequence[str] = ()):
        self._folder = _create_scratch_folder(rows.sparkSession)
        rows.write.parquet(self._folder.path, partitionBy=list(partition_by))
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )

    def remove(self) -> None:
        """Delete the table's files."""
        self._folder.remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives the
    optimizer accurate size statistics, so the table is broadcast only if it is actually small.
    """
    return ScratchTable(rows, partition_by).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch tables created in this context and delete them on exit.

    DataFrames that read them must not be used afterwards.
    """
    tracked_dirs: list[ManagedDirectory] = []
    token = _SCOPE.set(tracked_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for scratch_dir in tracked_dirs:
            scratch_dir.remove()
