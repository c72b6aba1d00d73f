"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from residua.functions.values import typed_literal
from residua.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name. The struct is evaluated once."""
    name = unique_column_name(df, "fields")
    struct_df = df.withColumn(name, explode(array(struct)))
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def document_key(*content_cols: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` but different content."""
    return F.struct("doc_id", xxhash64(*content_cols).alias("content"))


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest hash of ``keys``, independent of partitioning.

    Rows that hash well above the expected cutoff are filtered out during the scan, so the final sort
    processes only slightly more than ``max_rows`` rows.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``value_col``. ``order_by`` must define a total order.

    Sums are computed within each range partition. Only one total per partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = get(typed_literal(offsets, "array<bigint>"), "_range") + F.sum(
        value_col
    ).over(window)
    return partitioned.withColumn(output_col, running_total).drop("_range")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since several copies of each are held in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup so Spark deletes each write's shuffle files as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
