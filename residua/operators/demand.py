"""Aggregate traffic per model and measure how well the catalog and taxonomy cover it.

Requests are aggregated per model before any join, so high-traffic models do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    trunc,
    when,
)

from residua.operators.catalog import expand_catalog, modelled_entries
from residua.operators.joins import join_skewed
from residua.operators.models import project_models, with_cached_flag
from residua.operators.profile import flatten_shapes
from residua.operators.requests import (
    MODEL_COLUMNS,
    REQUEST_LIST_COLUMNS,
    is_hot,
    is_slow,
    modelled_requests,
)
from residua.operators.taxonomy import classify_fields, field_classes
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize


def _request_counts(policy: CachePolicy) -> list[Column]:
    return [count("*").alias("n_requests"), count_if(is_slow(policy)).alias("n_slow")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _sum_where(condition: Column, name: str) -> Column:
    return F.sum(when(condition, col(name)).otherwise(0))


def is_hot_model(policy: CachePolicy = DEFAULT_POLICY) -> Column:
    """Return whether a model's ``n_requests`` and ``n_slow`` qualify it for caching."""
    return is_hot(col("n_requests"), col("n_slow"), policy)


def _aggregate_by_model(
    requests: DataFrame, policy: CachePolicy, *group_cols: str
) -> DataFrame:
    """Aggregate requests per model, pre-aggregating by raw request shape to avoid normalising every request."""
    total_ms = coalesce(F.sum("elapsed_ms"), lit(0.0)).alias("total_ms")
    shapes = requests.groupBy(*group_cols, *REQUEST_LIST_COLUMNS).agg(
        *_request_counts(policy), total_ms
    )
    return (
        modelled_requests(shapes, policy)
        .groupBy(*group_cols, *MODEL_COLUMNS)
        .agg(*_sum_columns("n_requests", "n_slow", "total_ms"))
    )


def model_traffic(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``n_requests``, ``n_slow`` and the total latency ``total_s`` per model."""
    return (
        _aggregate_by_model(requests, policy)
        .withColumn("total_s", col("total_ms") / 1000)
        .drop("total_ms")
    )


def model_demand(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return traffic per model with ``is_cached``. The keys cannot be skewed, so the join reuses both sides' shuffles."""
    cached = (
        modelled_entries(catalog)
        .groupBy(*MODEL_COLUMNS)
        .agg(lit(True).alias("is_cached"))
    )
    return (
        model_traffic(requests, policy)
        .join(cached, MODEL_COLUMNS, "left")
        .fillna({"is_cached": False})
    )


def uncached_demand(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return traffic for models that are not in the catalog."""
    return (
        model_demand(requests, catalog, policy)
        .filter("NOT is_cached")
        .drop("is_cached")
    )


def missed_hot_models(
    profile: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return models that are hot in aggregate although none of their individual request shapes is."""
    shape_is_hot = is_hot(col("total_queries"), col("total_queries_over_20s"), policy)
    missed = (
        project_models(flatten_shapes(profile), policy)
        .groupBy(*MODEL_COLUMNS)
        .agg(
            F.sum("total_queries").alias("n_requests"),
            F.sum("total_queries_over_20s").alias("n_slow"),
            count("*").alias("n_shapes"),
            F.max("total_queries").alias("max_shape_requests"),
            bool_or(shape_is_hot).alias("has_hot_shape"),
        )
        .filter(is_hot_model(policy) & ~col("has_hot_shape"))
    )
    return with_cached_flag(missed.drop("has_hot_shape"), catalog)


def top_cache_candidates(
    uncached: DataFrame, taxonomy: DataFrame, per_source: int = 10
) -> DataFrame:
    """Return each source's top valid models by total query time, ranked from 1.

    Spark keeps only each source's top ``per_source`` rows within a task before shuffling for the window.
    """
    valid_models = classify_fields(uncached, taxonomy).filter(
        size("unknown_fields") == 0
    )
    rank_window = Window.partitionBy("data_source").orderBy(
        desc("total_s"), desc("n_requests"), "fields"
    )
    return (
        valid_models.withColumn("candidate_rank", row_number().over(rank_window))
        .filter(col("candidate_rank") <= per_source)
        .select(
            "data_source", "candidate_rank", "fields", "n_requests", "n_slow", "total_s"
        )
    )


def daily_cache_coverage(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the catalog's coverage of all requests and of slow requests, per day and source."""
    daily = _aggregate_by_model(
        requests.withColumn("day", col("created_at").cast("date")), policy, "day"
    )
    is_cached = col("is_cached")
    return (
        with_cached_flag(daily, catalog)
        .groupBy("day", "data_source")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            _sum_where(is_cached, "n_requests").alias("n_cached"),
            F.sum("n_slow").alias("n_slow"),
            _sum_where(is_cached, "n_slow").alias("n_slow_cached"),
            (_sum_where(is_cached, "n_requests") / F.sum("n_requests")).alias(
                "cached_share"
            ),
            (_sum_where(~is_cached, "total_ms") / 1000).alias("uncached_s"),
        )
    )


def merge_models_by_dimensions(
    uncached: DataFrame, taxonomy: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Merge models that differ only in their metrics, and keep the groups that qualify for caching.

    The collected metric set is bounded by the taxonomy size, regardless of how many models a group has.
    """
    n_classified = size("dimensions") + size("metrics")
    fully_classified = classify_fields(uncached, taxonomy).filter(
        n_classified == size("fields")
    )
    is_first_model_row = coalesce("index", lit(0)) == 0
    return (
        fully_classified.select(
            "*", posexplode_outer("metrics").alias("index", "metric")
        )
        .groupBy("data_source", "dimensions")
        .agg(
            sort_array(collect_set("metric")).alias("metrics"),
            count_if(is_first_model_row).alias("n_models"),
            _sum_where(is_first_model_row, "n_requests").alias("n_requests"),
            _sum_where(is_first_model_row, "n_slow").alias("n_slow"),
        )
        .filter(is_hot_model(policy))
    )


def field_usage(traffic: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return traffic for every field that is requested or in the taxonomy, with its class or ``unknown``."""
    usage = (
        traffic.withColumn("slug", explode("fields"))
        .groupBy("slug")
        .agg(count("*").alias("n_models"), *_sum_columns("n_requests", "n_slow"))
    )
    return (
        field_classes(taxonomy)
        .join(usage, "slug", "full")
        .fillna({"field_class": "unknown"})
        .fillna(0)
    )


def monthly_hot_model_churn(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the models that ``entered``, ``stayed`` in or ``left`` the set of hot models each month."""
    requests_with_month = requests.withColumn(
        "month_start", trunc(col("created_at").cast("date"), "month")
    )
    monthly = materialize(
        _aggregate_by_model(requests_with_month, policy, "month_start").drop("total_ms")
    )
    latest_month = monthly.agg(F.max("month_start")).scalar()
    previous_month_hot = (
        monthly.filter(is_hot_model(policy) & (col("month_start") < latest_month))
        .select(add_months("month_start", 1).alias("month_start"), *MODEL_COLUMNS)
        .withColumn("was_hot", lit(True))
    )
    was_hot = col("was_hot")
    is_hot_now = is_hot_model(policy)
    movement = (
        when(is_hot_now & was_hot, "stayed")
        .when(is_hot_now, "entered")
        .when(was_hot, "left")
    )
    ever_hot = monthly.join(
        monthly.filter(is_hot_now).select(*MODEL_COLUMNS), MODEL_COLUMNS, "left_semi"
    )
    return (
        ever_hot.join(previous_month_hot, ["month_start", *MODEL_COLUMNS], "full")
        .fillna(0)
        .select(
            "month_start",
            *MODEL_COLUMNS,
            "n_requests",
            "n_slow",
            movement.alias("movement"),
        )
        .dropna(subset="movement")
    )


def cache_entry_usage(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute request counts, distinct companies and last request time per catalog entry from modelled ``requests``."""
    usage = requests.groupBy(*MODEL_COLUMNS).agg(
        *_request_counts(policy),
        count_distinct("company_id").alias("n_companies"),
        F.max("created_at").alias("last_requested_at"),
    )
    entries = expand_catalog(catalog).select("entry_pos", *MODEL_COLUMNS)
    return (
        join_skewed(entries, usage, MODEL_COLUMNS, "left")
        .drop(*MODEL_COLUMNS)
        .fillna(0)
    )
