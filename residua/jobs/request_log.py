"""Jobs that turn the raw request log and legacy latency exports into tables and exports."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, when, xxhash64

from residua import files
from residua.functions.values import timestamp_ntz_literal
from residua.operators import latency, latency_models, profile, requests
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize
from residua.sources import readers, schemas, writers
from residua.sources.tables import SnapshotTable, create_append_writer

# Limits each write task to this many input splits' worth of requests, even if a whole load falls on one day.
_SPLITS_PER_BUCKET = 16


def kept_requests(
    spark: SparkSession, log_path: str, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read requests from the raw log or the ``extract_requests`` table and filter them by the policy.

    The table is already parsed and deduplicated, whereas duplicate rows in the raw log are retained.
    """
    if readers.is_typed_requests_table(spark, log_path):
        typed = (
            readers.scan_typed_requests(spark, log_path)
            .filter(col("day") >= policy.since.date())
            .drop("day")
        )
    else:
        typed = requests.extract_requests(readers.scan_request_log(spark, log_path))
    return requests.filter_requests(typed, policy)


def extract_requests(spark: SparkSession, log_path: str, output_dir: str) -> DataFrame:
    """Parse the log into a typed table and quarantine unparseable documents.

    Each new request is appended once. Valid rows go to ``requests/part=typed``, partitioned by
    ``day``, and the rest go to ``requests/part=quarantine`` with their raw ``info``. Writing both as partitions
    of one table takes only one pass over the log. A single shuffle both partitions the output and deduplicates
    rows within the load and against the IDs already stored for its date range. Returns all stored requests.
    """
    path = f"{output_dir}/requests"
    log = readers.scan_request_log(spark, log_path)
    is_ok = col("parse_state") == "ok"
    day = col("created_at").cast("date")
    partition_cols = {
        "part": when(is_ok, "typed").otherwise("quarantine"),
        "day": when(is_ok, day),
    }
    typed = requests.extract_requests(log).withColumns(
        {"info": when(~is_ok, col("info")), **partition_cols}
    )
    rows = typed.withColumn("is_new", lit(True))
    reader = spark.read.schema(typed.schema)
    if files.exists(spark, path):
        day_filter = col("day").isNull() | col("day").between(
            *log.agg(F.min(day), F.max(day)).first()
        )
        existing = (
            reader.parquet(path)
            .filter(day_filter)
            .select("request_id", *partition_cols, lit(False).alias("is_new"))
        )
        rows = rows.unionByName(existing, allowMissingColumns=True)

    n_buckets = (
        readers.count_splits(spark, log_path, schemas.REQUEST_LOG_SCHEMA)
        // _SPLITS_PER_BUCKET
        + 1
    )
    dedup_window = Window.partitionBy(*partition_cols, "bucket", "request_id").orderBy(
        "is_new"
    )
    new_rows = (
        rows.withColumn("bucket", pmod(xxhash64("request_id"), lit(n_buckets)))
        .repartition(*partition_cols, "bucket")
        .withColumn("copy", row_number().over(dedup_window))
        .filter(col("is_new") & (col("copy") == 1))
    )
    create_append_writer(new_rows.select(typed.columns)).parquet(
        path, partitionBy=list(partition_cols)
    )
    return reader.parquet(path).drop("loaded_at", "info", *partition_cols)


def hot_request_shapes(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find the request shapes that are both frequent and slow.

    Exports them as CSV to ``hot_shapes`` and returns them ranked by latency within their sources.
    """
    shapes = materialize(
        profile.hot_request_shapes(kept_requests(spark, log_path, policy), policy)
    )
    writers.write_profile_csv(shapes, f"{output_dir}/hot_shapes")
    return profile.with_latency_rank(shapes)


def _exclude_load_month(log: DataFrame, month: date) -> DataFrame:
    """Filter out one month using simple range predicates, so the scan can skip its files."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    return log.filter(
        (log.loaded_at < timestamp_ntz_literal(month))
        | (log.loaded_at >= timestamp_ntz_literal(next_month))
    )


def incremental_request_profile(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    complete_until: datetime,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge each new monthly load of the log into the stored request profile.

    A load is one calendar month of ``loaded_at``. The ``profile`` table tracks its loads and accepts
    each only once, so a month is merged only if it has ended by ``complete_until``.
    """
    table = SnapshotTable(spark, f"{output_dir}/profile")
    unmerged = reduce(
        _exclude_load_month,
        map(date.fromisoformat, table.loads()),
        kept_requests(spark, log_path, policy),
    )
    unmerged = unmerged.filter(
        unmerged.loaded_at < timestamp_ntz_literal(complete_until.date().replace(day=1))
    )
    loads = materialize(
        profile.monthly_totals(unmerged, policy), partition_by=["last_load"]
    )
    snapshot = table.read(profile.STORED_PROFILE_SCHEMA)
    for (month,) in sorted(loads.select("last_load").distinct().collect()):
        merged = profile.merge_into_profile(
            snapshot, loads.filter(loads.last_load == month)
        )
        snapshot = table.publish_with_load(merged, month.isoformat())
    return snapshot.drop("total_ms")


def daily_source_latency(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the mean latency per day and source, and export it as CSV to ``daily_latency``."""
    sourced = requests.sourced_requests(kept_requests(spark, log_path, policy))
    series = materialize(latency.daily_source_latency(sourced))
    writers.write_daily_latency_csv(series, f"{output_dir}/daily_latency")
    return series


def import_daily_latency(
    spark: SparkSession, exports_path: str, output_dir: str
) -> DataFrame:
    """Load legacy CSV exports of daily latency.

    Valid lines go to ``imported_latency``. Invalid lines go to ``bad_lines`` with their raw text and error reason.
    """
    lines = materialize(
        latency.parse_latency_lines(readers.scan_latency_lines(spark, exports_path))
    )
    is_valid = col("problem").isNull()
    writers.write_table(
        lines.filter(is_valid).drop("problem", "line_text"),
        f"{output_dir}/imported_latency",
    )
    invalid_lines = lines.filter(~is_valid).select(
        "file_id", "line_no", "line_text", "problem"
    )
    writers.write_table(invalid_lines, f"{output_dir}/bad_lines")
    return lines.drop("line_text")


def merge_latency_history(
    spark: SparkSession,
    exports_path: str,
    log_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the legacy exports, then the daily series from the log, into the ``latency_history`` table."""
    lines = latency.parse_latency_lines(readers.scan_latency_lines(spark, exports_path))
    file_history = latency.history_from_files(lines)
    series = latency.daily_source_latency(
        requests.sourced_requests(kept_requests(spark, log_path, policy))
    )
    table = SnapshotTable(spark, f"{output_dir}/latency_history")
    history = table.publish(
        latency.upsert_latency_history(
            table.read(latency.LATENCY_HISTORY_SCHEMA), file_history
        ),
        "files",
    )
    return table.publish(
        latency.upsert_latency_history(history, latency.history_from_log(series)), "log"
    )


def predict_slow_requests(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    train_before: datetime = datetime(2020, 3, 1),
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a slow-request classifier on the requests before ``train_before`` and score the rest.

    Writes the ``model``, the saved model's ``scores``, and a ``quality`` report that evaluates them.
    """
    model_input = requests.modelled_requests(
        kept_requests(spark, log_path, policy), policy
    )
    examples = materialize(
        latency_models.build_slowness_examples(model_input, train_before, policy)
    )
    training = examples.filter("is_training")
    latency_models.train_slowness_model(training).write().overwrite().save(
        f"{output_dir}/model"
    )
    saved_model = LogisticRegressionModel.load(f"{output_dir}/model")
    scores = latency_models.score_slowness(
        saved_model, examples.filter("NOT is_training")
    )
    scores = writers.write_table(scores, f"{output_dir}/scores")
    writers.write_report(
        latency_models.evaluate_slowness_model(scores, training),
        f"{output_dir}/quality",
    )
    return scores
