"""Approximate aggregations using fixed-size sketches. Each scans the log once and shuffles no request rows."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    to_json,
    trunc,
    xxhash64,
)

from residua.operators.requests import MODEL_COLUMNS

# Every scan task builds its own sketches. Pre-merging them in this many groups prevents
# a single task from having to merge all the sketches of a very large scan.
_NUM_MERGE_GROUPS = 256


def _by_merge_group(df: DataFrame, *keys: Column | str) -> GroupedData:
    return df.withColumn(
        "merge_group", spark_partition_id() % _NUM_MERGE_GROUPS
    ).groupBy("merge_group", *keys)


def approx_latency_percentiles(
    requests: DataFrame, sketch_size: int = 2048
) -> DataFrame:
    """Estimate p50, p95 and p99 latency per source and week, plus an all-weeks rollup with null ``week_start``.

    Weekly KLL sketches are merged for the rollup. With the default ``sketch_size``, results are exact
    up to that many requests, and have a rank error of about 0.15% beyond that.
    """
    week_start = trunc(col("created_at").cast("date"), "week").alias("week_start")
    ranks = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        _by_merge_group(requests.dropna(subset="elapsed_ms"), "data_source", week_start)
        .agg(
            count("*").alias("n_requests"),
            kll_sketch_agg_double("elapsed_ms", sketch_size).alias("sketch"),
        )
        .withColumn("week_start", explode(array("week_start", lit(None))))
        .groupBy("data_source", "week_start")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_double("sketch", lit(rank))
                for name, rank in ranks.items()
            }
        )
        .drop("sketch")
    )


def approx_distinct_models(
    modelled_requests: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct model and company counts at the ``day``, ``month`` and ``all`` grains.

    Daily HyperLogLog sketches are merged for the coarser grains. The default
    precision has a standard error of 0.8%.
    """

    def build_period(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    day = col("day")
    periods = array(
        build_period("day", day),
        build_period("month", trunc(day, "month")),
        build_period("all", lit(None)),
    )
    return (
        _by_merge_group(modelled_requests, col("created_at").cast("date").alias("day"))
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_agg(xxhash64(*MODEL_COLUMNS), precision_bits).alias("models"),
            hll_sketch_agg("company_id", precision_bits).alias("companies"),
        )
        .select("*", inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            hll_sketch_estimate(hll_union_agg("models")).alias("est_models"),
            hll_sketch_estimate(hll_union_agg("companies")).alias("est_companies"),
        )
    )


def approx_heavy_models(
    modelled_requests: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: every model with at least ``min_share`` of the requests, and none below half that share.

    A frequent-items sketch with m counters has an error below 3/m of all requests. It is sized to keep
    the error under a quarter of ``min_share``, and the cutoff is midway between the two bounds.
    """
    n_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", to_json(struct(*MODEL_COLUMNS)), lit(n_counters)
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(n_counters))
    return (
        _by_merge_group(modelled_requests)
        .agg(sketch.alias("sketch"), count("*").alias("n_requests"))
        # Group by a constant so that an empty log yields no rows; a global aggregate would still emit a sketch.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("n_requests").alias("total_requests"))
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), lit(top_k))),
            "total_requests",
        )
        .filter(col("count") >= 0.75 * min_share * col("total_requests"))
        .withColumn(
            "model", from_json("item", "data_source string, fields array<string>")
        )
        .select("model.*", col("count").alias("est_requests"), "total_requests")
    )
