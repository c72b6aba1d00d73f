"""Verify that the distributed window operators match Spark's built-in window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    nullif,
    rank,
    row_number,
    struct,
)

from residua.operators import ordering
from tests.support import assert_tables_equal, create_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame of sparse, dense and extreme positions, with a third of the rows on one hot key."""
    rng = random.Random(3)
    positions = {("hot", rng.randrange(-100_000, 100_000)) for _ in range(300)}
    positions |= {
        (f"k{rng.randrange(40)}", rng.randrange(rng.choice([50, 50_000])))
        for _ in range(600)
    }
    positions |= {
        ("hot", -(2**63)),
        ("hot", 2**63 - 1),
        ("edge", 2**13 - 1),
        ("edge", 2**13),
    }
    records = [
        (key, position, rng.choice([None, *range(9)]))
        for key, position in sorted(positions)
    ]
    return create_df(
        spark, records, "key string, position bigint, value bigint"
    ).repartition(5)


def test_row_numbers(rows, with_settings):
    sort_cols = [desc_nulls_last("value"), "key", "position"]
    with with_settings(NO_COALESCE_CONF):
        actual_df = ordering.with_row_number(rows, sort_cols, "number")
    assert_tables_equal(
        actual_df,
        rows.withColumn("number", row_number().over(Window.orderBy(*sort_cols))),
    )


def test_ranks_with_ties_and_null_keys(rows, with_settings):
    rows = rows.withColumn("key", nullif("key", lit("k1")))
    with with_settings(NO_COALESCE_CONF):
        actual_df = ordering.with_rank(rows, ["key"], "value", "rank", descending=True)
    window = Window.partitionBy("key").orderBy(desc_nulls_last("value"))
    assert_tables_equal(actual_df, rows.withColumn("rank", rank().over(window)))


@pytest.fixture(params=[ordering.BLOCK_BITS, 6], ids=["whole keys", "blocks of blocks"])
def block_bits(request, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", request.param)


def test_previous_rows(rows, block_bits):
    previous = lag(struct("position", "value")).over(
        Window.partitionBy("key").orderBy("position")
    )
    actual_df = ordering.with_previous(rows, ["key"], "position", ["value"])
    assert_tables_equal(actual_df, rows.withColumn("previous", previous))


def test_previous_rows_with_counts(rows, block_bits):
    window = Window.partitionBy("key").orderBy("position")
    expected_cols = {
        "previous": lag(struct("position", "value")).over(window),
        "n_earlier": row_number().over(window).cast("bigint") - 1,
        "is_last": lead("position").over(window).isNull(),
    }
    actual_df = ordering.with_previous_and_count(rows, ["key"], "position", ["value"])
    assert_tables_equal(actual_df, rows.withColumns(expected_cols))


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_running_aggregates(rows, block_bits, aggregate):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = ordering.with_running_aggregate(
        rows, ["key"], col("position"), aggregate, col("value"), "running"
    )
    assert_tables_equal(
        actual_df, rows.withColumn("running", aggregate("value").over(preceding_window))
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min])
def test_running_aggregates_with_range_partitioning(rows, with_settings, aggregate):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with with_settings(NO_COALESCE_CONF):
        actual_df = ordering.with_running_aggregate_by_range(
            rows, ["key"], col("position"), aggregate, col("value"), "total"
        )
    assert_tables_equal(
        actual_df, rows.withColumn("total", aggregate("value").over(preceding_window))
    )
