"""Queries that compare demand in the request log with the cache catalog."""

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import cache as jobs
from residua.operators import (
    backtest,
    consolidation,
    demand,
    itemsets,
    profile,
    reuse,
    selection,
    subrequests,
    themes,
)
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path
from residua.streaming import request_log as streams


def recommend_cache_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate cache configuration for frequent, slow request shapes that are not cached yet."""
    return jobs.recommend_cache_models(
        spark,
        table(data_dir, "request_log"),
        table(data_dir, "cache_catalog"),
        new_scratch_path(spark),
    )


def publish_valid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncached models from the log and exports, publishing those whose fields are all in the taxonomy."""
    catalog, taxonomy, log, exports = (
        table(data_dir, name)
        for name in ("cache_catalog", "field_taxonomy", "request_log", "shape_exports")
    )
    return jobs.publish_valid_recommendations(
        spark, catalog, taxonomy, new_scratch_path(spark), log, exports
    )


def merge_cache_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next catalog: deduplicate the entries, add the recommended models and reassign ids."""
    return jobs.merge_cache_catalog(
        spark,
        table(data_dir, "request_log"),
        table(data_dir, "cache_catalog"),
        new_scratch_path(spark),
    )


def model_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's traffic and whether it is cached."""
    inputs = InputTables(spark, data_dir)
    return demand.model_demand(inputs.requests(), inputs.catalog())


def missed_hot_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot models that are missed because their requests are split across several equivalent shapes."""
    inputs = InputTables(spark, data_dir)
    return demand.missed_hot_models(
        profile.request_profile(inputs.requests()), inputs.catalog()
    )


def top_cache_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten valid, uncached models per source by total query time."""
    inputs = InputTables(spark, data_dir)
    return demand.top_cache_candidates(inputs.uncached_demand(), inputs.taxonomy())


def daily_cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of traffic covered by the catalog, per day and source."""
    inputs = InputTables(spark, data_dir)
    return demand.daily_cache_coverage(inputs.requests(), inputs.catalog())


def covering_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uncached model, find the cache entry with the fewest fields that could serve it."""
    inputs = InputTables(spark, data_dir)
    return consolidation.covering_cache_entries(
        inputs.uncached_demand(), inputs.catalog()
    )


def merge_models_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uncached models with the same source and dimensions into wider caches."""
    inputs = InputTables(spark, data_dir)
    return demand.merge_models_by_dimensions(
        inputs.uncached_demand(), inputs.taxonomy()
    )


def field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each known or requested field is used."""
    inputs = InputTables(spark, data_dir)
    return demand.field_usage(
        demand.model_traffic(inputs.requests()), inputs.taxonomy()
    )


def monthly_hot_model_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models enter, stay in or leave the set of hot models each month."""
    return demand.monthly_hot_model_churn(InputTables(spark, data_dir).requests())


def cache_entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and the last request time for each cache entry."""
    inputs = InputTables(spark, data_dir)
    return demand.cache_entry_usage(inputs.modelled_requests(), inputs.catalog())


def later_subrequest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per model over all subrequests except the first of each request."""
    inputs = InputTables(spark, data_dir)
    return subrequests.later_subrequest_models(inputs.log(), inputs.catalog())


def model_reuse_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive requests for each model."""
    return reuse.model_reuse_gaps(InputTables(spark, data_dir).modelled_requests())


def tune_cache_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a cache duration and refresh interval for each cached or recommended model."""
    inputs = InputTables(spark, data_dir)
    return reuse.tune_cache_settings(inputs.requests(), inputs.catalog())


def backtest_cache_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requests and query time that the current and proposed cache durations would have saved."""
    inputs = InputTables(spark, data_dir)
    return backtest.backtest_cache_settings(inputs.requests(), inputs.catalog())


def frequent_field_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closed frequent itemsets of requested fields."""
    return itemsets.frequent_field_sets(
        demand.model_traffic(InputTables(spark, data_dir).requests())
    )


def greedy_cache_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select twenty additional caches by the number of slow requests they cover."""
    return selection.greedy_cache_selection(
        InputTables(spark, data_dir).uncached_demand()
    )


def cluster_request_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the requested models into report themes and propose one cache per theme."""
    inputs = InputTables(spark, data_dir)
    return themes.cluster_request_models(
        demand.model_traffic(inputs.requests()), inputs.taxonomy()
    )


def stream_cache_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each hot, uncached model with the time it became hot."""
    return streams.stream_cache_recommendations(
        spark,
        table(data_dir, "request_log"),
        table(data_dir, "cache_catalog"),
        new_scratch_path(spark),
    )


def stream_slow_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the slow requests whose model is not cached."""
    return streams.stream_slow_cache_misses(
        spark,
        table(data_dir, "request_log"),
        table(data_dir, "cache_catalog"),
        new_scratch_path(spark),
    )
