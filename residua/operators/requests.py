"""Parse raw log rows into typed requests, filter them and derive their models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    when,
)

from residua.functions.fields import model_columns_for_request, source_label
from residua.functions.values import timestamp_ntz_literal, coalesce_to_empty_array
from residua.operators.documents import with_parsed_document
from residua.policy import DEFAULT_POLICY, CachePolicy

MODEL_COLUMNS = ["data_source", "fields"]

REQUEST_LIST_COLUMNS = ["sources", "base", "extra", "comparison"]

SUBREQUEST_LISTS_SCHEMA = (
    "properties struct<data_sources array<string>>, fields array<string>"
)

_NUMBER_PATTERN = r"\A[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def with_request_values(
    log_df: DataFrame, subrequest_schema: str = SUBREQUEST_LISTS_SCHEMA
) -> DataFrame:
    """Parse ``info`` into columns, using ``subrequest_schema`` for the elements of ``subrequests``."""
    schema = f"""
        status string,
        request struct<
            origin struct<system string>,
            subrequests array<struct<{subrequest_schema}>>,
            comparison struct<fields array<string>>>,
        data_request struct<fields array<string>>,
        metrics_internal struct<executor_time_elapsed string>
    """
    document = col("document")
    parsed_columns = {
        "parse_state": when(log_df.info.isNull(), "missing")
        .when(document.isNull(), "malformed")
        .otherwise("ok"),
        "status": document.status,
        "system": document.request.origin.system,
        "subrequests": document.request.subrequests,
        "extra": document.data_request.fields,
        "comparison": document.request.comparison.fields,
        "elapsed_ms": _parse_finite_number(
            document.metrics_internal.executor_time_elapsed
        ),
    }
    return (
        with_parsed_document(log_df, "info", schema)
        .withColumns(parsed_columns)
        .drop("document")
    )


def extract_requests(log_df: DataFrame) -> DataFrame:
    """Parse each log row into typed columns, preserving the input columns.

    ``sources`` and ``base`` come from the first subrequest. ``parse_state`` is ``ok``, ``missing``
    or ``malformed``; all extracted values are null for a missing or malformed document.
    """
    first_subrequest = get("subrequests", 0)
    return with_request_values(log_df).select(
        *log_df.columns,
        "parse_state",
        "status",
        "system",
        first_subrequest.properties.data_sources.alias("sources"),
        first_subrequest.fields.alias("base"),
        "extra",
        "comparison",
        "elapsed_ms",
    )


def is_slow(policy: CachePolicy = DEFAULT_POLICY) -> Column:
    """Return whether latency exceeds ``policy.slow_ms``, or null if latency is missing."""
    return col("elapsed_ms") > policy.slow_ms


def is_hot(
    n_requests: Column, n_slow: Column, policy: CachePolicy = DEFAULT_POLICY
) -> Column:
    """Return whether the total and slow request counts both exceed the policy's caching thresholds."""
    return (n_requests > policy.min_requests) & (n_slow > policy.min_slow)


def filter_requests(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to recent, successful production requests, as defined by the policy."""
    return requests.filter(
        (col("created_at") > timestamp_ntz_literal(policy.since))
        & (col("system") == policy.system)
        & (col("status") == policy.status)
    )


def sourced_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests with non-null ``sources`` and add their ``data_source`` label."""
    return requests.filter(col("sources").isNotNull()).withColumn(
        "data_source", source_label(col("sources"))
    )


def modelled_requests(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to requests that have a model and add its ``data_source`` and ``fields`` columns."""
    requested_fields = concat(
        "base", coalesce_to_empty_array("extra"), coalesce_to_empty_array("comparison")
    )
    valid_requests = requests.filter(
        col("sources").isNotNull() & col("base").isNotNull()
    )
    return valid_requests.withColumns(
        model_columns_for_request(col("sources"), requested_fields, policy)
    )


def request_log_audit(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count unfiltered requests by load day and outcome: the first matching exclusion reason, or ``modelled``."""
    created_at = col("created_at")
    load_day = col("loaded_at").cast("date")
    outcome = (
        when(col("parse_state") != "ok", "unreadable")
        .when(created_at.isNull(), "no_time")
        .when(created_at <= timestamp_ntz_literal(policy.since), "too_old")
        .when(~col("system").eqNullSafe(policy.system), "other_system")
        .when(~col("status").eqNullSafe(policy.status), "not_successful")
        .when(col("sources").isNull() | col("base").isNull(), "no_model")
        .otherwise("modelled")
    )
    return requests.groupBy(load_day.alias("load_day"), outcome.alias("outcome")).agg(
        count("*").alias("n_rows"),
        count_distinct("request_id").alias("n_requests"),
        count_if(created_at.cast("date") < load_day).alias("n_late"),
        count_if(col("elapsed_ms").isNull()).alias("n_no_latency"),
    )
