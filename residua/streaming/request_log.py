"""Streaming cache recommendations and latency metrics from log files that arrive in ``loaded_at`` order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lit,
    make_dt_interval,
    sort_array,
    struct,
    when,
)

from residua import files
from residua.functions.values import hour_start
from residua.operators import models, profile, requests
from residua.operators.catalog import modelled_entries
from residua.operators.joins import lacking, matching
from residua.operators.latency import mean_seconds
from residua.operators.profile import SHAPE_KEY
from residua.operators.requests import MODEL_COLUMNS
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize
from residua.sources import readers, schemas
from residua.sources.tables import create_append_writer, read_or_empty
from residua.streaming.runner import (
    DEFAULT_TRIGGER,
    Pace,
    append_batch,
    deduplicate_stream,
    read_parquet_stream,
    run_stream,
)
from residua.streaming.state import StreamTable

HOT_MODELS_SCHEMA = "data_source string, fields array<string>, hot_at timestamp_ntz"
HOURLY_LATENCY_SCHEMA = (
    "hour_start timestamp_ntz, data_source string, n_requests bigint, n_slow bigint, "
    "avg_query_time_s double, max_query_time_s double, total_ms double"
)
CACHE_MISSES_SCHEMA = (
    "request_id bigint, company_id bigint, created_at timestamp_ntz, data_source string, fields array<string>, "
    "elapsed_s double"
)


def _read_request_stream(
    spark: SparkSession, log_path: str, policy: CachePolicy, pace: Pace
) -> DataFrame:
    log = read_parquet_stream(
        spark, log_path, schemas.REQUEST_LOG_SCHEMA, pace, spread_by=["request_id"]
    )
    return requests.filter_requests(requests.extract_requests(log), policy)


def _count_by_shape(df: DataFrame) -> DataFrame:
    counts = count("*").alias("n_requests"), count_if("is_slow").alias("n_slow")
    return df.groupBy("shape").agg(*counts, F.max("loaded_at").alias("loaded_at"))


def _find_newly_hot_shapes(
    new_requests: DataFrame, totals: DataFrame, policy: CachePolicy
) -> DataFrame:
    """Return the shapes whose ``totals`` became hot because of ``new_requests``, with their previous counts."""
    is_hot = requests.is_hot(col("n_requests"), col("n_slow"), policy)
    batch_counts = _count_by_shape(new_requests).select(
        "shape", struct("n_requests", "n_slow").alias("added")
    )
    previous_counts = [
        (col(name) - col("added")[name]).alias(name)
        for name in ("n_requests", "n_slow")
    ]
    return (
        totals.filter(is_hot)
        .join(batch_counts, "shape")
        .select("shape", *previous_counts)
        .filter(~is_hot)
    )


def _add_hot_timestamps(
    newly_hot: DataFrame, new_requests: DataFrame, policy: CachePolicy
) -> DataFrame:
    """Return the newly hot shapes with ``hot_at``, the load time at which each first exceeded both thresholds.

    Only a shape's first few slow and fast requests can determine that time. Each task keeps just those
    before the shuffle, however skewed the shape is.
    """
    row_number = F.row_number().over(
        Window.partitionBy("shape", "is_slow").orderBy("loaded_at")
    )
    frequent_at = get(
        "times", (policy.min_requests - col("n_requests")).try_cast("int")
    )
    slow_at = get("slow_times", (policy.min_slow - col("n_slow")).try_cast("int"))
    return (
        matching(new_requests, newly_hot, ["shape"])
        .withColumn("place", row_number)
        .filter(col("place") <= max(policy.min_requests, policy.min_slow) + 1)
        .groupBy("shape")
        .agg(
            sort_array(collect_list("loaded_at")).alias("times"),
            sort_array(collect_list(when(col("is_slow"), col("loaded_at")))).alias(
                "slow_times"
            ),
        )
        .join(newly_hot, "shape")
        .select("shape.*", greatest(frequent_at, slow_at).alias("hot_at"))
    )


def stream_cache_recommendations(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each uncached model's cache record to ``recommendations`` as soon as one of its shapes is hot.

    Running counts are kept in Spark's state store, where a batch updates only its own shapes. The catalog
    and previous recommendations are read only if a shape becomes hot. Returns the recommended models
    with the time at which each became hot, as recorded in ``hot_models``.
    """
    path = f"{output_dir}/recommendations"
    history_path = f"{output_dir}/hot_models"
    cached_models = materialize(
        modelled_entries(readers.scan_cache_catalog(spark, catalog_path))
        .select(*MODEL_COLUMNS)
        .distinct()
    )

    def get_earliest_hot_times(hot_models: DataFrame) -> DataFrame:
        return hot_models.groupBy(*MODEL_COLUMNS).agg(F.min("hot_at").alias("hot_at"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = batch.filter(col("n_requests").isNull()).drop(
            "n_requests", "n_slow"
        )
        newly_hot = materialize(
            _find_newly_hot_shapes(
                new_requests, batch.filter(col("n_requests").isNotNull()), policy
            )
        )
        if newly_hot.isEmpty():
            return
        hot_models = models.project_models(
            profile.flatten_shapes(
                _add_hot_timestamps(newly_hot, new_requests, policy)
            ),
            policy,
        )
        candidates = append_batch(
            lacking(get_earliest_hot_times(hot_models), cached_models, MODEL_COLUMNS),
            history_path,
            batch_id,
            MODEL_COLUMNS,
        )
        if files.exists(spark, path):
            candidates = lacking(
                candidates, readers.scan_cache_config(spark, path), MODEL_COLUMNS
            )
        create_append_writer(
            models.cache_config(candidates).select("config_json")
        ).text(path)

    requests_with_shape = profile.with_shape(
        _read_request_stream(spark, log_path, policy, pace)
    )
    is_slow = requests.is_slow(policy).eqNullSafe(True).alias("is_slow")
    # A batch contains new requests and their shapes' updated totals. Both reuse this shuffle, so the log is parsed once.
    stream = requests_with_shape.select(
        struct(*SHAPE_KEY).alias("shape"), "loaded_at", is_slow
    )
    stream = stream.repartition(spark.sparkContext.defaultParallelism)
    run_stream(
        stream.unionByName(_count_by_shape(stream), allowMissingColumns=True),
        process_batch,
        output_dir,
        pace,
    )
    return get_earliest_hot_times(read_or_empty(spark, history_path, HOT_MODELS_SCHEMA))


def update_hourly_latency(
    hourly_metrics: DataFrame, new_requests: DataFrame, policy: CachePolicy
) -> DataFrame:
    """Merge new requests into the hourly latency metrics."""
    request_metrics = new_requests.select(
        hour_start(col("created_at")).alias("hour_start"),
        "data_source",
        lit(1).alias("n_requests"),
        requests.is_slow(policy).eqNullSafe(True).cast("int").alias("n_slow"),
        (col("elapsed_ms") / 1000).alias("max_query_time_s"),
        col("elapsed_ms").alias("total_ms"),
    )
    return (
        hourly_metrics.unionByName(request_metrics, allowMissingColumns=True)
        .groupBy("hour_start", "data_source")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_slow").alias("n_slow"),
            mean_seconds(F.sum("total_ms"), F.sum("n_requests")).alias(
                "avg_query_time_s"
            ),
            F.max("max_query_time_s").alias("max_query_time_s"),
            F.sum("total_ms").alias("total_ms"),
        )
    )


def stream_hourly_latency(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    max_delay_hours: int = 24,
    policy: CachePolicy = DEFAULT_POLICY,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally update the ``hourly_latency`` table, counting each request once.

    A request loaded more than ``max_delay_hours`` after its creation goes to ``too_late`` instead.
    There is no watermark, so backfilled files are counted regardless of age. The trade-off is that the
    state store keeps an entry for every request.
    """
    table = StreamTable(spark, f"{output_dir}/hourly_latency")
    requests_with_source = requests.sourced_requests(
        _read_request_stream(spark, log_path, policy, pace)
    )
    latencies = requests_with_source.select(
        "request_id", "created_at", "loaded_at", "data_source", "elapsed_ms"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.includes(batch_id):
            return
        is_too_late = batch.loaded_at > batch.created_at + make_dt_interval(
            lit(0), lit(max_delay_hours)
        )
        append_batch(
            batch.filter(is_too_late),
            f"{output_dir}/too_late",
            batch_id,
            ["request_id"],
        )
        table.update(
            update_hourly_latency(
                table.read(HOURLY_LATENCY_SCHEMA), batch.filter(~is_too_late), policy
            ),
            batch_id,
        )

    run_stream(
        deduplicate_stream(latencies, latencies.columns),
        process_batch,
        output_dir,
        pace,
    )
    return table.read(HOURLY_LATENCY_SCHEMA).drop("total_ms")


def stream_slow_cache_misses(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate slow requests and append those whose model is not cached to ``cache_misses``."""
    catalog = readers.scan_cache_catalog(spark, catalog_path)
    path = f"{output_dir}/cache_misses"
    slow_requests = _read_request_stream(spark, log_path, policy, pace).filter(
        requests.is_slow(policy)
    )
    elapsed_s = (col("elapsed_ms") / 1000).alias("elapsed_s")
    slow_requests = requests.modelled_requests(slow_requests, policy).select(
        "request_id", "company_id", "created_at", *MODEL_COLUMNS, elapsed_s
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(
            models.uncached_models(batch, catalog), path, batch_id, ["request_id"]
        )

    run_stream(
        deduplicate_stream(slow_requests, slow_requests.columns),
        process_batch,
        output_dir,
        pace,
    )
    return read_or_empty(spark, path, CACHE_MISSES_SCHEMA).drop("batch_id")
