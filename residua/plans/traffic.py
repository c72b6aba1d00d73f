"""Request log queries covering request shapes, latency and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import request_log as jobs
from residua.operators import (
    latency,
    latency_models,
    profile,
    requests,
    sketches,
    subrequests,
)
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path
from residua.streaming import request_log as streams


def extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with typed columns and each document's parse state."""
    return jobs.extract_requests(
        spark, table(data_dir, "request_log"), new_scratch_path(spark)
    )


def request_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exclusion reasons, duplicates and late-arriving log rows per load day."""
    return requests.request_log_audit(
        requests.extract_requests(InputTables(spark, data_dir).log())
    )


def request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request volume and latency by request shape."""
    return profile.request_profile(InputTables(spark, data_dir).requests())


def hot_request_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request shapes that are both frequent and slow."""
    return jobs.hot_request_shapes(
        spark, table(data_dir, "request_log"), new_scratch_path(spark)
    )


def incremental_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request profile by incrementally merging monthly loads, treating the log as complete."""
    return jobs.incremental_request_profile(
        spark, table(data_dir, "request_log"), new_scratch_path(spark), datetime.max
    )


def request_filter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request filter usage by field and operator."""
    return subrequests.request_filter_usage(InputTables(spark, data_dir).log())


def daily_source_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per day and source."""
    return jobs.daily_source_latency(
        spark, table(data_dir, "request_log"), new_scratch_path(spark)
    )


def import_daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy latency exports into typed rows, flagging invalid lines with their validation error."""
    return jobs.import_daily_latency(
        spark, table(data_dir, "latency_lines"), new_scratch_path(spark)
    )


def merge_latency_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy exports and the request log into a single daily latency history."""
    return jobs.merge_latency_history(
        spark,
        table(data_dir, "latency_lines"),
        table(data_dir, "request_log"),
        new_scratch_path(spark),
    )


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily latency with its baseline over the preceding seven days."""
    return latency.latency_trend(InputTables(spark, data_dir).sourced_requests())


def stream_hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and aggregate hourly latency per source."""
    return streams.stream_hourly_latency(
        spark, table(data_dir, "request_log"), new_scratch_path(spark)
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per source and week."""
    return sketches.approx_latency_percentiles(
        InputTables(spark, data_dir).sourced_requests()
    )


def approx_distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct model and company counts per day, per month and overall."""
    return sketches.approx_distinct_models(
        InputTables(spark, data_dir).modelled_requests()
    )


def approx_heavy_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter models with their estimated request counts."""
    return sketches.approx_heavy_models(
        InputTables(spark, data_dir).modelled_requests()
    )


def predict_slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier requests and predict the probability that each recent request is slow."""
    return jobs.predict_slow_requests(
        spark, table(data_dir, "request_log"), new_scratch_path(spark)
    )


def field_latency_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each field and source on latency."""
    return latency_models.field_latency_effects(
        InputTables(spark, data_dir).modelled_requests()
    )


def forecast_source_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each source's last two weeks of latency from earlier data and compare with actuals."""
    daily_latency = latency.daily_source_latency(
        InputTables(spark, data_dir).sourced_requests()
    )
    return latency_models.forecast_source_latency(daily_latency)
