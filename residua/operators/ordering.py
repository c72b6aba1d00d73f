"""Skew-tolerant row numbers, ranks, lags and running aggregates.

A window function processes all rows of a partition key in a single task. These operators split
each key into range partitions or blocks instead, and propagate only summaries between them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from residua.functions.values import typed_literal
from residua.operators.joins import join_skewed
from residua.scratch import materialize

# Limits window partitions to about 2**BLOCK_BITS rows. Each block spans that many ordering values.
BLOCK_BITS = 12


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global, 1-based row number as column ``name``, ordered by ``order_by``.

    Rows are numbered within each range partition. Only one summary row per partition is
    collected to the driver to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    row_number = col("_serial") + get(typed_literal(offsets, "array<bigint>"), "_range")
    return partitioned_df.withColumn(name, row_number).drop("_range", "_serial")


def with_row_number_within(
    df: DataFrame, key: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per non-null ``key`` as column ``name``, ordered by ``order_by``.

    Only a range partition's first key can appear in earlier ones, so at most one offset per partition is broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(key, *order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(key, "_range")
        .count()
        .withColumn("_carried", F.sum("count").over(offset_window))
    )
    row_number = F.row_number().over(
        Window.partitionBy(key, "_range").orderBy(*order_by)
    ) + coalesce("_carried", lit(0))
    joined_df = partitioned_df.join(
        broadcast(offsets_df.drop("count").dropna()), [key, "_range"], "left"
    )
    return joined_df.select(*df.columns, row_number.alias(name))


def with_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str, descending: bool = False
) -> DataFrame:
    """Add the rank of ``value`` per key as column ``name``. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    sort_order = desc_nulls_last(value) if descending else asc_nulls_last(value)
    grouping_keys = {"_tie": struct(*keys, value), "_group": struct(*keys)}
    tie_salt = xxhash64(*df.columns)
    ranked_df = numbered_df = with_row_number(
        df, [*keys, sort_order, tie_salt], "_number"
    ).withColumns(grouping_keys)
    for grouping_key in grouping_keys:
        group_starts = numbered_df.groupBy(grouping_key).agg(
            F.min("_number").alias(f"{grouping_key}_start")
        )
        ranked_df = join_skewed(ranked_df, group_starts, [grouping_key])
    return ranked_df.select(
        *df.columns, (col("_tie_start") - col("_group_start") + 1).alias(name)
    )


def _fits_window_partition_limit(df: DataFrame, keys: Sequence[str]) -> bool:
    return df.groupBy(*keys).count().filter(col("count") > 2**BLOCK_BITS).isEmpty()


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with ``order_by`` and ``columns`` from the preceding row of the same key.

    Keys must be non-null, and ``order_by`` must be a bigint that is unique per key. If a key exceeds
    the window partition limit, rows are split into blocks and each block's last row is replicated
    to the key's next block, which is found by recursing on the smaller table of blocks.
    ``df`` is scanned several times, but all scans except one read only the keys and ``order_by``.
    """

    def lag_over(*partition_cols: str) -> Column:
        return lag(struct(order_by, *columns)).over(
            Window.partitionBy(*partition_cols).orderBy(order_by)
        )

    if _fits_window_partition_limit(df, keys):
        return df.withColumn("previous", lag_over(*keys))

    # Block IDs are descending, so a block's ``previous`` is the next block in row order.
    block_id = bitwise_not(shiftright(order_by, BLOCK_BITS))
    block_ends = materialize(
        df.groupBy(*keys, block_id.alias("block")).agg(F.max(order_by).alias("last"))
    )
    boundary_rows = with_previous(block_ends, keys, "block").filter(
        col("previous").isNotNull()
    )
    boundary_rows = boundary_rows.select(
        *keys, col("last").alias(order_by), col("previous.block").alias("_next_block")
    )
    return (
        df.join(boundary_rows, [*keys, order_by], "left")
        .withColumn("_block", explode(array(block_id, "_next_block")))
        .filter(col("_block").isNotNull())
        .withColumn("previous", lag_over(*keys, "_block"))
        .filter(col("_block") == block_id)
        .select(*df.columns, "previous")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    agg_func: Callable[[Column], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``, aggregating ``value`` over each key's preceding rows (null for the first row).

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``, and ``order_by`` a bigint that is unique
    per key. If a key exceeds the window partition limit, rows are split into blocks, each seeded
    with an extra row that aggregates the key's preceding blocks. Seed rows are computed by
    recursing on the smaller table of block totals. ``df`` is scanned several times.
    """

    def running_aggregate_over(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_order")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(col("_value")).over(window)

    prepared_df = df.withColumns(
        {
            "_order": order_by,
            "_value": value,
            "_block": shiftright(order_by, BLOCK_BITS),
        }
    )
    if _fits_window_partition_limit(df, keys):
        return prepared_df.select(
            *df.columns, running_aggregate_over(*keys).alias(name)
        )

    block_totals = materialize(
        prepared_df.groupBy(*keys, "_block")
        .agg(agg_func(col("_value")))
        .toDF(*keys, "block", "total")
    )
    running_totals = with_running_aggregate(
        block_totals, keys, col("block"), agg_func, col("total"), "carried"
    )
    seed_rows = running_totals.select(
        *keys, col("block").alias("_block"), col("carried").alias("_value")
    )
    return (
        prepared_df.unionByName(
            seed_rows.dropna(subset="_value"), allowMissingColumns=True
        )
        .withColumn(name, running_aggregate_over(*keys, "_block"))
        .filter(col("_order").isNotNull())
        .select(*df.columns, name)
    )


def with_previous_and_count(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_previous``, but also add ``n_earlier`` (the key's preceding row count) and ``is_last``.

    All three columns share one window. Only block summaries go through ``with_running_aggregate`` and
    ``with_previous``; each block's last row then propagates the running count to the key's next block.
    ``df`` is scanned three times, and two of those scans read only the keys and ``order_by``.
    """
    block_id = (
        lit(0).cast("bigint")
        if _fits_window_partition_limit(df, keys)
        else shiftright(order_by, BLOCK_BITS)
    )
    block_stats = df.groupBy(*keys, block_id.alias("block")).agg(
        F.max(order_by).alias("last"), count("*").alias("size")
    )
    block_offsets = with_running_aggregate(
        materialize(block_stats.dropna(subset="block")),
        keys,
        col("block"),
        F.sum,
        col("size"),
        "n",
    )
    boundary_rows = with_previous(block_offsets, keys, "block", ["last"]).filter(
        col("previous").isNotNull()
    )
    boundary_rows = boundary_rows.select(*keys, "previous.last", "block", "n").toDF(
        *keys, order_by, "_next_block", "_n_so_far"
    )

    window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    is_original_row = col("_block") == block_id
    row_weight = when(is_original_row, 1).otherwise(col("_n_so_far"))
    window_columns = {
        "previous": lag(struct(order_by, *columns)).over(window),
        "n_earlier": F.sum(row_weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - 1,
        "is_last": lead("_block").over(window).isNull() & col("_next_block").isNull(),
    }
    return (
        df.join(materialize(boundary_rows), [*keys, order_by], "left")
        .withColumn("_block", explode(array(block_id, "_next_block")))
        .filter(col("_block").isNotNull())
        .withColumns(window_columns)
        .filter(is_original_row)
        .select(*df.columns, *window_columns)
    )


def with_running_aggregate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    agg_func: Callable[[Column], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Like ``with_running_aggregate``, for a sparse ``order_by`` (e.g. time) that would leave blocks nearly empty.

    Uses range partitions of roughly equal size instead, so the number of passes is independent of key size.
    Ties in ``order_by`` are ordered arbitrarily. ``df`` is scanned twice.
    """

    def running_aggregate_over(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(col("_value")).over(window)

    prepared_df = df.withColumns({"_order": order_by, "_value": value})
    partitioned_df = materialize(
        prepared_df.repartitionByRange(*keys, "_order").withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_totals = partitioned_df.groupBy(*keys, "_range").agg(
        agg_func(col("_value")).alias("_value")
    )
    seed_rows = partition_totals.withColumn(
        "_value", running_aggregate_over("_range", *keys)
    ).dropna(subset="_value")
    return (
        partitioned_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, running_aggregate_over("_order", *keys, "_range"))
        .filter(col("_order").isNotNull())
        .select(*df.columns, name)
    )
