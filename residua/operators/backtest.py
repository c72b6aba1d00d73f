"""Backtest cache durations (TTLs) by replaying logged requests and measuring the time saved.

A miss populates the cache, and the next miss is the first request after that entry expires. Traversing
this chain sequentially would put a high-traffic model in a single task. Instead, each model's requests are
split into blocks of bounded size, and an exit is computed for every candidate entry point (first miss) of
a block. Pointer jumping over just these links between blocks resolves the whole chain in
log2(blocks per model) iterations. Each block is then replayed from its actual entry point.
A model that fits in one block needs no links: its chain starts at its first request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from residua.operators.joins import join_skewed
from residua.operators.ordering import with_running_aggregate_by_range
from residua.operators.requests import MODEL_COLUMNS, is_slow
from residua.operators.reuse import (
    BLOCK_BITS,
    block_id,
    model_index_ranges,
    prepare_tuning_inputs,
    index_requests_for_models,
    propose_settings,
    materialize_requests,
    with_model_key,
)
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize

# Longer than the gap between any two timestamps, but small enough to add to one without overflow.
_FOREVER_S = 10**12
_LONG_AGO = -_FOREVER_S * 1_000_000
# A trial is a model paired with a cache TTL in microseconds.
_TRIAL = ["model_key", "lifetime"]
_BLOCK = ["model_key", "block"]


def _explode_trials_by_block(trials: DataFrame) -> DataFrame:
    """Return one row per trial and ``block``. Joining on the model alone would put all its blocks in one task."""
    return trials.withColumn(
        "block", explode(sequence(block_id("first_place"), block_id("last_place")))
    )


def _last_miss_indices(times: Column, ttl: Column) -> Column:
    """For each index of the sorted ``times``, return the index of the last miss in the chain starting there."""
    steps = F.filter(
        lit([2**bit for bit in reversed(range(BLOCK_BITS))]),
        lambda step: step < size(times),
    )

    def find_next_miss(time: Column, index: Column) -> Column:
        def advance(last_hit: Column, step: Column) -> Column:
            return when(
                get(times, last_hit + step) < time + ttl, last_hit + step
            ).otherwise(last_hit)

        is_last = element_at(times, -1) < time + ttl
        return when(is_last, index).otherwise(aggregate(steps, index, advance) + 1)

    return aggregate(
        steps,
        transform(times, find_next_miss),
        lambda acc, _: transform(acc, lambda i: acc[i]),
    )


def _links(indexed_requests: DataFrame, trials: DataFrame) -> DataFrame:
    """For each trial, link every candidate block entry point (``place``) to the ``next`` one in its miss chain.

    A cache entry from an earlier block expires within one TTL of this block's first request, so the first
    request at or after that time is the last candidate. Position 0 is a sentinel miss before all requests.
    """
    times, ttl = col("times"), col("lifetime")
    blocks = indexed_requests.groupBy("model_key", block_id("place")).agg(
        F.min("place"), sort_array(collect_list("time"))
    )
    n_candidates = size(F.filter(times, lambda time: time < times[0] + ttl)) + 1

    def build_transition(last_miss: Column, index: Column) -> Column:
        expiry = times[last_miss] + ttl
        return struct(
            (col("start") + index).alias("place"),
            times[index].alias("time"),
            expiry.alias("expiry"),
        )

    trial_blocks = blocks.toDF(*_BLOCK, "start", "times").join(
        _explode_trials_by_block(trials), _BLOCK
    )
    last_misses = F.slice(_last_miss_indices(times, ttl), 1, n_candidates)
    transitions = trial_blocks.select(
        *_TRIAL, inline(transform(last_misses, build_transition))
    )
    transitions = materialize(
        transitions.union(trials.select(*_TRIAL, lit(0), lit(None), lit(_LONG_AGO)))
    )

    # Sort by descending time, with a request ahead of an expiry at the same timestamp.
    arrivals = transitions.dropna().select(
        *_TRIAL, (-2 * col("time") - 1).alias("order"), col("place").alias("entry")
    )
    expiries = transitions.select(*_TRIAL, (-2 * col("expiry")).alias("order"), "place")
    events = arrivals.unionByName(expiries, allowMissingColumns=True)
    linked = with_running_aggregate_by_range(
        events, _TRIAL, col("order"), F.min, col("entry"), "next"
    )
    return linked.select(*_TRIAL, "place", "next").dropna(subset="place")


def _entries(links: DataFrame) -> DataFrame:
    """Find each trial's entry points by pointer jumping from position 0, pruning candidates with no incoming link."""
    links = materialize(links.withColumn("is_miss", col("place") == 0))
    while links.filter(col("is_miss") & col("next").isNotNull()).coalesce(1).head():
        targets = links.groupBy(*_TRIAL, col("next").alias("place")).agg(
            bool_or("is_miss").alias("follows_miss")
        )
        active = links.join(targets, [*_TRIAL, "place"], "left").filter(
            col("is_miss") | isnotnull("follows_miss")
        )
        successors = links.select(
            *_TRIAL, col("place").alias("next"), col("next").alias("after_next")
        )
        two_hop_links = join_skewed(active, successors, [*_TRIAL, "next"], "left")
        updates = {
            "next": col("after_next"),
            "is_miss": col("is_miss") | col("follows_miss"),
        }
        links = materialize(two_hop_links.withColumns(updates).select(links.columns))
    misses = links.filter(col("is_miss") & (col("place") > 0))
    return misses.select(*_TRIAL, block_id("place"), col("place").alias("entry"))


def _replay_block_hits(requests: Column, first_miss: Column, ttl: Column) -> Column:
    """Aggregate cache hits over a block's sorted requests, given the position of its ``first_miss`` (null if none)."""

    def process_request(state: Column, request: Column) -> Column:
        is_miss = (ttl == 0) | (
            (request.place >= first_miss) & (request.time >= state.expiry)
        )
        hit_state = struct(
            state.expiry.alias("expiry"),
            (state.n_hits + 1).alias("n_hits"),
            (state.n_slow_hits + request.is_slow.cast("int")).alias("n_slow_hits"),
            (state.saved_ms + request.elapsed_ms).alias("saved_ms"),
        )
        return when(is_miss, state.withField("expiry", request.time + ttl)).otherwise(
            hit_state
        )

    initial_state = expr(
        f"struct({_LONG_AGO}L AS expiry, 0 AS n_hits, 0 AS n_slow_hits, 0D AS saved_ms)"
    )
    return aggregate(requests, initial_state, process_request)


def _compute_block_results(
    indexed_requests: DataFrame, trials: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Compute ``n_requests`` and ``hits`` per trial and block."""
    trials = join_skewed(
        trials,
        model_index_ranges(indexed_requests) if spans is None else spans,
        ["model_key"],
    )
    has_one_block = block_id("first_place") == block_id("last_place")
    entry_points = _entries(
        _links(indexed_requests, trials.filter((col("lifetime") > 0) & ~has_one_block))
    )
    requests = sort_array(
        collect_list(struct("place", "time", "elapsed_ms", "is_slow"))
    ).alias("requests")
    blocks = indexed_requests.groupBy("model_key", block_id("place")).agg(requests)
    first_miss = when(has_one_block, col("first_place")).otherwise(col("entry"))
    hits = _replay_block_hits(col("requests"), first_miss, col("lifetime"))
    trial_blocks = blocks.join(
        _explode_trials_by_block(trials).join(entry_points, [*_TRIAL, "block"], "left"),
        _BLOCK,
    )
    return trial_blocks.select(
        *_TRIAL,
        size("requests").alias("n_requests"),
        explode(array(hits)).alias("hits"),
    )


def _replay_settings(
    indexed_requests: DataFrame,
    models: DataFrame,
    policy: CachePolicy,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Replay requests against the ``settings`` array (setting, duration_s) of each of the distinct ``models``."""

    def to_ttl_micros(duration_s: Column) -> Column:
        return least(greatest(duration_s, lit(0)), lit(_FOREVER_S)) * 1_000_000

    models = materialize(with_model_key(models))
    ttls = array_distinct(transform("settings.duration_s", to_ttl_micros))
    trials = models.select("model_key", explode(ttls).alias("lifetime"))
    indexed_requests = indexed_requests.withColumn("is_slow", is_slow(policy)).fillna(
        {"elapsed_ms": 0, "is_slow": False}
    )
    totals = (
        _compute_block_results(indexed_requests, trials, spans)
        .groupBy(*_TRIAL)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("hits.n_hits").alias("n_hits"),
            F.sum("hits.n_slow_hits").alias("n_slow_hits"),
            (F.sum("hits.saved_ms") / 1000).alias("saved_s"),
        )
    )
    settings = models.select(*MODEL_COLUMNS, "model_key", inline("settings"))
    return (
        settings.withColumn("lifetime", to_ttl_micros(col("duration_s")))
        .join(totals, _TRIAL)
        .drop(*_TRIAL)
    )


def replay_durations(
    requests: DataFrame, settings: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count cache hits among modelled ``requests`` per row of ``settings`` (data_source, fields, setting, duration_s).

    A request is a hit if it arrives less than ``duration_s`` after its model's latest miss; hits do not extend
    the TTL. Timestamp ties are broken by ``request_id``, and duplicate requests count once. A null or
    non-positive duration yields no hits. Models without requests are omitted.
    """
    indexed_requests = index_requests_for_models(
        materialize_requests(requests),
        with_model_key(settings.dropna(subset=MODEL_COLUMNS)),
    )
    model_settings = collect_list(struct("setting", "duration_s")).alias("settings")
    return _replay_settings(
        indexed_requests, settings.groupBy(*MODEL_COLUMNS).agg(model_settings), policy
    )


def backtest_cache_settings(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest each model's ``present`` duration, read as seconds, and the one ``proposed`` by ``tune_cache_settings``."""
    models, indexed_requests = prepare_tuning_inputs(requests, catalog, policy)
    settings = (
        struct(lit(setting).alias("setting"), col(duration_col).alias("duration_s"))
        for setting, duration_col in (
            ("present", "cache_duration"),
            ("proposed", "proposed_duration_s"),
        )
    )
    spans = model_index_ranges(indexed_requests)
    proposals = propose_settings(models, indexed_requests, spans=spans)
    return _replay_settings(
        indexed_requests,
        proposals.select(*MODEL_COLUMNS, array(*settings).alias("settings")),
        policy,
        spans,
    )
