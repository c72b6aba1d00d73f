"""Volume and latency metrics per request shape, i.e. a request's source and field lists exactly as written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    trunc,
)

from residua.functions.fields import flatten_fields, merge_field_lists
from residua.operators.ordering import with_rank, with_row_number
from residua.operators.requests import is_hot, is_slow
from residua.policy import DEFAULT_POLICY, CachePolicy

SHAPE_KEY = ["sources", "base", "nested_lists"]

MEASURES = [
    "total_time_elapsed_s",
    "total_queries",
    "total_queries_over_20s",
    "avg_query_time_s",
    "max_query_time_s",
    "min_query_time_s",
]

STORED_PROFILE_SCHEMA = (
    "sources array<string>, base array<string>, nested_lists array<array<string>>, total_time_elapsed_s double, "
    "total_queries bigint, total_queries_over_20s bigint, avg_query_time_s double, max_query_time_s double, "
    "min_query_time_s double, n_loads bigint, last_load date, total_ms double"
)


def with_shape(requests: DataFrame) -> DataFrame:
    """Replace the three field lists with the ``base`` and ``nested_lists`` of the request's shape."""
    field_lists = merge_field_lists(col("base"), col("extra"), col("comparison"))
    return requests.withColumns(
        {"base": field_lists.base, "nested_lists": field_lists.nested_lists}
    ).drop("extra", "comparison")


def _aggregate_by_shape(
    requests: DataFrame, policy: CachePolicy, *extra_keys: Column
) -> DataFrame:
    return (
        with_shape(requests)
        .groupBy(*SHAPE_KEY, *extra_keys)
        .agg(
            F.sum("elapsed_ms").alias("total_ms"),
            count("*").alias("total_queries"),
            count_if(is_slow(policy)).alias("total_queries_over_20s"),
            (F.max("elapsed_ms") / 1000).alias("max_query_time_s"),
            (F.min("elapsed_ms") / 1000).alias("min_query_time_s"),
        )
    )


def _with_measures(totals: DataFrame, *extra_columns: str) -> DataFrame:
    total_s = col("total_ms") / 1000
    derived_columns = {
        "total_time_elapsed_s": total_s,
        "avg_query_time_s": total_s / col("total_queries"),
    }
    return totals.withColumns(derived_columns).select(
        *SHAPE_KEY, *MEASURES, *extra_columns
    )


def request_profile(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute ``MEASURES`` per shape. Requests with null latency count toward the average's denominator."""
    return _with_measures(_aggregate_by_shape(requests, policy))


def monthly_totals(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate requests by shape and load month. ``last_load`` is the first day of that month."""
    load_month = trunc(col("loaded_at").cast("date"), "month").alias("last_load")
    return _aggregate_by_shape(requests, policy, load_month).withColumn(
        "n_loads", lit(1).cast("bigint")
    )


def merge_into_profile(stored_profile: DataFrame, load_totals: DataFrame) -> DataFrame:
    """Merge a load's totals into the stored profile, retaining ``total_ms`` to avoid adding rounding error."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_ms", "total_queries", "total_queries_over_20s", "n_loads")
    ]
    max_exprs = [F.max(name).alias(name) for name in ("max_query_time_s", "last_load")]
    totals = (
        stored_profile.unionByName(load_totals, allowMissingColumns=True)
        .groupBy(*SHAPE_KEY)
        .agg(
            *sum_exprs, *max_exprs, F.min("min_query_time_s").alias("min_query_time_s")
        )
    )
    return _with_measures(totals, "n_loads", "last_load", "total_ms")


def filter_hot_shapes(
    profile: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Keep the shapes that are both frequent and slow."""
    return profile.filter(
        is_hot(col("total_queries"), col("total_queries_over_20s"), policy)
    )


def flatten_shapes(shapes: DataFrame) -> DataFrame:
    """Flatten ``base`` and ``nested_lists`` into ``all_fields``. Shapes are not merged."""
    all_fields = flatten_fields(col("base"), col("nested_lists")).alias("all_fields")
    return shapes.select(
        "sources",
        all_fields,
        *(name for name in shapes.columns if name not in SHAPE_KEY)
    )


def hot_request_shapes(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the frequent, slow shapes with their flattened field list and ``MEASURES``."""
    return flatten_shapes(filter_hot_shapes(request_profile(requests, policy), policy))


def with_latency_rank(shapes: DataFrame) -> DataFrame:
    """Add ``latency_rank``, ranking shapes with the same sources by descending average latency."""
    return with_rank(
        shapes, ["sources"], "avg_query_time_s", "latency_rank", descending=True
    )


def _export_order() -> list[Column | str]:
    leading_sort_keys = (
        asc_nulls_last("sources"),
        desc_nulls_last("avg_query_time_s"),
        asc_nulls_last("all_fields"),
    )
    return [*leading_sort_keys, *MEASURES]


def sort_profile(shapes: DataFrame) -> DataFrame:
    """Sort shapes by sources, then by descending average latency."""
    return shapes.orderBy(_export_order())


def with_sort_position(shapes: DataFrame) -> DataFrame:
    """Add ``sort_pos``, a 1-based row number in ``sort_profile`` order."""
    return with_row_number(shapes, _export_order(), "sort_pos")
