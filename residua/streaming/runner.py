"""Shared streaming utilities: file sources, trigger configuration and idempotent writes."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from residua.scratch import new_scratch_path, scratch_scope
from residua.sources.readers import repartition_small_input
from residua.sources.tables import append_new


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as "1 minute". If unset, the query
            processes all available files and stops.
        max_files: Maximum number of files per micro-batch, oldest first.
    """

    every: str | None = None
    max_files: int | None = None


DEFAULT_TRIGGER = Pace()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    trigger_config: Pace,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Stream the Parquet files at ``path``. Pass repartition keys in ``spread_by`` if rows are expensive to parse."""
    reader = spark.readStream.schema(schema)
    if trigger_config.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    # A file source accepts a single file only if its name is written as a glob pattern.
    stream = reader.parquet(re.sub(r"\.parquet\Z", ".{parquet}", path))
    return (
        repartition_small_input(
            stream, spread_by, spark.read.schema(schema).parquet(path)
        )
        if spread_by
        else stream
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first batch that contains it, with ``aggregates`` over its rows in that batch.

    ``dropDuplicates`` would keep an arbitrary row, and would shuffle all duplicates of a key to one task.
    This aggregates before the shuffle instead. In a stream, ``current_timestamp`` is the batch timestamp,
    which stays the same when the batch is replayed.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, (F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: Pace,
) -> None:
    """Pass each non-empty micro-batch and its ID to ``process_batch``, checkpointing under ``output_dir``.

    After a restart, Spark replays the last batch with the same ID and rows, so ``process_batch`` must be
    idempotent. The batch is materialized first, so that it is parsed once however often it is read,
    and so that ``process_batch`` plans its joins with adaptive query execution in the caller's session.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            path = new_scratch_path(spark)
            batch.write.parquet(path)
            materialized_batch = spark.read.schema(batch.schema).parquet(path)
            if not materialized_batch.isEmpty():
                process_batch(materialized_batch, batch_id)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer.trigger(**trigger).foreachBatch(on_batch).start().awaitTermination()


def append_batch(
    df: DataFrame, path: str, batch_id: int, keys: Sequence[str]
) -> DataFrame:
    """Append ``df`` to the table's ``batch_id`` partition and return that partition; a replay adds only missing rows."""
    return append_new(df, f"{path}/batch_id={batch_id}", keys)
