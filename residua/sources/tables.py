"""Parquet tables with crash-safe appends and updates."""

import re
import secrets
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from residua import files

_PUBLISH_MARKER = "_PUBLISHED"
_LOAD_MARKER = "_LOAD-"
_VERSION_PATH = re.compile(r".*/v(?P<number>\d{8,})-(?P<label>[^/]*)-[0-9a-f]{32}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0).select(inline(lit(None).cast(ArrayType(struct_type)))).limit(0)
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append writer that commits only its own output.

    Hadoop commits all finished task files under a job's attempt ID, which normally stays at 0.
    A random ID avoids committing orphaned files left by a killed append.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not already in the table, and return a scan of the table.

    Idempotent for non-null keys: a retry completes an interrupted append without adding duplicates.
    """
    spark = df.sparkSession
    existing_keys = read_or_empty(spark, path, df.schema).select(*keys)
    create_append_writer(
        df.join(existing_keys, list(keys), "left_anti").select(df.columns)
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Version(NamedTuple):
    """A published version of a ``SnapshotTable``."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class Retention:
    """Version retention policy for a snapshot table.

    Attributes:
        keep_versions: Number of recent versions to retain, so that in-flight reads can finish. A run
            deletes only the older versions that it wrote itself, never any other directory.
        on_superseded: Optional callback (Python API only) invoked with the path of each older version left
            by a previous run, to archive or delete it. The ``superseded`` command lists the same paths.
    """

    keep_versions: int = 3
    on_superseded: Callable[[str], None] | None = field(default=None, kw_only=True)

    def __post_init__(self):
        if self.keep_versions < 1:
            raise ValueError("At least the present version has to be kept.")


DEFAULT_RETENTION = Retention()


class SnapshotTable:
    """A versioned table that writes each update as a new snapshot alongside the current one.

    A version becomes visible only once its marker file exists, so readers never see a partial write.
    It can record the loads it contains, which are committed atomically with the data. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._written: list[files.ManagedDirectory] = []

    def _folders(self) -> list[Version]:
        """Return all version directories, published or not, oldest first, using a single file listing."""
        matches = (
            _VERSION_PATH.fullmatch(path)
            for path in files.glob(self._spark, f"{self._path}/v*")
        )
        return sorted(
            Version(int(match["number"]), match["label"], match[0])
            for match in matches
            if match
        )

    def _newest_first(self, candidates: list[Version]) -> Iterator[Version]:
        return (
            version
            for version in reversed(candidates)
            if files.exists(self._spark, f"{version.path}/{_PUBLISH_MARKER}")
        )

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return sorted(self._newest_first(self._folders()))

    def latest(self) -> Version | None:
        """The present version, if any was published."""
        return next(self._newest_first(self._folders()), None)

    def superseded(self, keep: int) -> list[str]:
        """Return the paths of all but the latest ``keep`` versions, plus aborted writes up to the current version."""
        candidates = self._folders()
        retained = list(islice(self._newest_first(candidates), keep))
        return [
            version.path
            for version in candidates
            if retained
            and version.number <= retained[0].number
            and version not in retained
        ]

    def loads(self) -> list[str]:
        """The names of the loads that the present version holds."""
        latest = self.latest()
        markers = (
            files.glob(self._spark, f"{latest.path}/{_LOAD_MARKER}*") if latest else []
        )
        return [marker.rpartition(_LOAD_MARKER)[2] for marker in markers]

    def read(self, schema: StructType | str) -> DataFrame:
        """The present version of a Parquet table; empty before the first."""
        latest = self.latest()
        return (
            self._spark.read.schema(schema).parquet(latest.path)
            if latest
            else create_empty_df(self._spark, schema)
        )

    def publish(
        self,
        df: DataFrame,
        label: str = "full",
        file_format: str = "parquet",
        loads: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the next version and return a scan of it."""
        latest = self.latest()
        version_dir = files.ManagedDirectory(
            self._spark,
            self._path,
            f"v{latest.number + 1 if latest else 1:08d}-{label}",
        )
        df.write.save(version_dir.path, format=file_format)
        for load_name in loads:
            files.touch(self._spark, f"{version_dir.path}/{_LOAD_MARKER}{load_name}")
        files.touch(self._spark, f"{version_dir.path}/{_PUBLISH_MARKER}")
        self._written.append(version_dir)
        return self._spark.read.load(
            version_dir.path, format=file_format, schema=df.schema
        )

    def publish_with_load(self, df: DataFrame, load_name: str) -> DataFrame:
        """Publish ``df`` as the next version, adding ``load_name`` to the recorded loads."""
        return self.publish(df, load_name, loads=[*self.loads(), load_name])

    def retire_own_versions(self, keep: int = 3) -> None:
        """Delete all but the latest ``keep`` versions published by this instance."""
        for version_dir in self._written[:-keep]:
            self._written.remove(version_dir)
            version_dir.remove()

    def retire(self, retention: Retention) -> None:
        """Delete this instance's expired versions, and pass those of previous runs to ``on_superseded`` if set."""
        self.retire_own_versions(retention.keep_versions)
        if retention.on_superseded:
            for path in self.superseded(retention.keep_versions):
                retention.on_superseded(path)
