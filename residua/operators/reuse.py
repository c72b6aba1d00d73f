"""Compute request inter-arrival times (gaps) per model and derive cache settings from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    sequence,
    sha1,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
)

from residua.functions.values import epoch_micros
from residua.operators.catalog import CACHE_SETTING_COLUMNS, first_entry_per_model
from residua.operators.joins import join_skewed, semi_join_skewed
from residua.operators.models import recommend_cache_models
from residua.operators.ordering import with_row_number, with_running_aggregate_by_range
from residua.operators.requests import (
    MODEL_COLUMNS,
    REQUEST_LIST_COLUMNS,
    modelled_requests,
)
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize

# Candidate TTLs and refresh intervals in seconds, from five minutes to one week.
SETTING_STEPS = (300, 900, 1800, 3600, 21600, 43200, 86400, 259200, 604800)

# Each model's requests are processed in blocks of at most 2**BLOCK_BITS rows.
BLOCK_BITS = 14

_REQUEST = ["model_key", "request_id", "created_at", "elapsed_ms"]


def with_model_key(df: DataFrame) -> DataFrame:
    """Add ``model_key``, a hashed surrogate key that keeps the model's field list out of sorts."""
    return df.withColumn("model_key", unhex(sha1(to_json(struct(*MODEL_COLUMNS)))))


def placed_requests(keyed_requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests, adding ``time`` in microseconds and ``place``, a 1-based index by model, time and ID."""
    time_micros = epoch_micros(col("created_at")).alias("time")
    requests = keyed_requests.select(
        "model_key", time_micros, "request_id", *columns
    ).distinct()
    return with_row_number(requests, ["model_key", "time", "request_id"], "place")


def materialize_requests(modelled_df: DataFrame, *columns: str) -> DataFrame:
    """Materialize the request columns required by ``index_requests_for_models``, plus any extra ``columns``."""
    return materialize(with_model_key(modelled_df).select(*_REQUEST, *columns))


def index_requests_for_models(stored: DataFrame, models: DataFrame) -> DataFrame:
    """Index the ``materialize_requests`` rows that match ``models`` via ``placed_requests``, keeping ``elapsed_ms``."""
    return placed_requests(
        semi_join_skewed(stored.select(_REQUEST), models, ["model_key"]), "elapsed_ms"
    )


def model_index_ranges(indexed_requests: DataFrame) -> DataFrame:
    """Materialize each model's contiguous index range, from ``first_place`` to ``last_place`` inclusive."""
    bounds = F.min("place").alias("first_place"), F.max("place").alias("last_place")
    return materialize(indexed_requests.groupBy("model_key").agg(*bounds))


def block_id(row_index: Column | str) -> Column:
    """Return the ID of the block of consecutive rows that contains ``row_index``."""
    return shiftright(row_index, BLOCK_BITS).alias("block")


def _ranked_gaps(indexed_requests: DataFrame) -> DataFrame:
    """Return the ``count`` and number of ``shorter`` gaps per ``model_key`` and ``gap`` (in microseconds).

    To avoid processing a skewed model in a single task, requests are sorted in blocks and gaps in
    range partitions. Each block also includes the last request of the previous block.
    """
    block_ids = sequence(block_id("place"), block_id(col("place") + 1))
    gap = col("time") - lag("time").over(
        Window.partitionBy("model_key", "block").orderBy("place")
    )
    gaps = indexed_requests.withColumn("block", explode(block_ids)).select(
        "model_key", gap.alias("gap")
    )
    gaps = gaps.dropna().groupBy("model_key", "gap").count()
    ranked_df = with_running_aggregate_by_range(
        gaps, ["model_key"], col("gap"), F.sum, col("count"), "shorter"
    )
    return ranked_df.fillna({"shorter": 0})


def _gap_statistics(
    indexed_requests: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Compute the median, p90 and maximum gap per ``model_key``, or nulls for a model with a single request."""

    def gap_at_decile(decile: int) -> Column:
        return (
            F.max(when(col("shorter") * 10 < col("n_gaps") * decile, col("gap"))) / 1e6
        )

    spans = model_index_ranges(indexed_requests) if spans is None else spans
    gap_counts = spans.select(
        "model_key", (col("last_place") - col("first_place")).alias("n_gaps")
    )
    return (
        join_skewed(_ranked_gaps(indexed_requests), gap_counts, ["model_key"])
        .unionByName(gap_counts, allowMissingColumns=True)
        .groupBy("model_key", "n_gaps")
        .agg(
            gap_at_decile(5).alias("median_gap_s"),
            gap_at_decile(9).alias("p90_gap_s"),
            gap_at_decile(10).alias("max_gap_s"),
        )
    )


def model_reuse_gaps(modelled_df: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum gap between each model's requests."""
    keyed_requests = materialize(
        with_model_key(modelled_df.select(*MODEL_COLUMNS, "request_id", "created_at"))
    )
    gap_stats = _gap_statistics(placed_requests(keyed_requests)).filter(
        col("n_gaps") > 0
    )
    return (
        keyed_requests.select(*MODEL_COLUMNS, "model_key")
        .distinct()
        .join(gap_stats, "model_key")
        .drop("model_key")
    )


def _round_up_to_step(seconds: Column, steps: Sequence[int]) -> Column:
    return coalesce(
        *(when(seconds <= step, step) for step in sorted(steps)), lit(max(steps))
    ).cast("bigint")


def prepare_tuning_inputs(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Return cached or recommended models and their indexed requests. The log is parsed and materialized once."""
    # Dropping requests without a model is safe: their shapes have no model either, so they yield no recommendations.
    requests = materialize_requests(
        modelled_requests(requests, policy), *REQUEST_LIST_COLUMNS
    )
    cached_models = first_entry_per_model(catalog).select(
        *MODEL_COLUMNS, lit("cached").alias("origin"), *CACHE_SETTING_COLUMNS
    )
    recommended_models = recommend_cache_models(requests, catalog, policy).select(
        *MODEL_COLUMNS, lit("recommended").alias("origin")
    )
    models = materialize(
        with_model_key(
            cached_models.unionByName(recommended_models, allowMissingColumns=True)
        )
    )
    return models, index_requests_for_models(requests, models)


def propose_settings(
    models: DataFrame,
    indexed_requests: DataFrame,
    steps: Sequence[int] = SETTING_STEPS,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Propose cache settings, in seconds, from the output of ``prepare_tuning_inputs``.

    The TTL should cover 90% of repeat requests, so ``proposed_duration_s`` is the 90th percentile
    gap rounded up to a step, capped at the largest. Refreshing faster than requests arrive is wasted
    work, so ``proposed_refresh_interval_s`` is the median gap rounded up to a step. Both settings fall
    back to the smallest step when ``basis`` is ``idle`` (no requests), ``once`` (a single request)
    or ``rarely`` (median gap above the largest step). Otherwise ``basis`` is ``gaps``.
    Pass precomputed ``model_index_ranges`` as ``spans`` to avoid recomputing them.
    """
    basis = (
        when(col("n_requests") == 0, "idle")
        .when(col("n_requests") == 1, "once")
        .when(col("median_gap_s") > max(steps), "rarely")
        .otherwise("gaps")
    )

    def setting_from_gap(gap_col: str) -> Column:
        return when(basis == "gaps", _round_up_to_step(col(gap_col), steps)).otherwise(
            min(steps)
        )

    return (
        models.join(_gap_statistics(indexed_requests, spans), "model_key", "left")
        .withColumn("n_requests", coalesce(col("n_gaps") + 1, lit(0)))
        .select(
            *models.drop("model_key").columns,
            "n_requests",
            "median_gap_s",
            "p90_gap_s",
            basis.alias("basis"),
            setting_from_gap("p90_gap_s").alias("proposed_duration_s"),
            setting_from_gap("median_gap_s").alias("proposed_refresh_interval_s"),
        )
    )


def tune_cache_settings(
    requests: DataFrame,
    catalog: DataFrame,
    policy: CachePolicy = DEFAULT_POLICY,
    steps: Sequence[int] = SETTING_STEPS,
) -> DataFrame:
    """Run ``propose_settings`` for every cached or recommended model."""
    return propose_settings(*prepare_tuning_inputs(requests, catalog, policy), steps)
