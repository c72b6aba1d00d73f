"""Test the distributed cache duration backtest against a sequential replay."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from residua.operators import backtest, reuse
from residua.plans import cache_advice
from residua.plans.inputs import InputTables
from tests.support import entry, create_df, collect_sorted_rows

REQUESTS_SCHEMA = "data_source string, fields array<string>, created_at timestamp_ntz, request_id bigint, elapsed_ms double"
SETTINGS_SCHEMA = (
    "data_source string, fields array<string>, setting string, duration_s bigint"
)


def group_by_model(requests):
    grouped = defaultdict(set)
    for row in requests.collect():
        grouped[row.data_source, tuple(row.fields)].add(
            (row.created_at, row.request_id, row.elapsed_ms or 0)
        )
    return grouped


def assert_matches_replay(results, requests_by_model):
    for row in results:
        requests, hits, cached_at = (
            sorted(requests_by_model[row.data_source, tuple(row.fields)]),
            [],
            None,
        )
        for created_at, _, elapsed_ms in requests:
            if cached_at and (created_at - cached_at).total_seconds() < (
                row.duration_s or 0
            ):
                hits.append(elapsed_ms)
            else:
                cached_at = created_at
        assert row[4:] == (
            len(requests),
            len(hits),
            sum(ms > 20_000 for ms in hits),
            pytest.approx(sum(hits) / 1000),
        )


@pytest.mark.parametrize("block_bits", [8, 4])
def test_replay_handles_ties_duplicates_expiry_boundaries_and_edge_case_durations(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(reuse, "BLOCK_BITS", block_bits)
    rng = Random(0)
    start = datetime(2020, 3, 8, 1, 55)
    rows = [
        (
            rng.choice(["busy", "busy", "busy", "quiet"]),
            ["date"],
            start
            + timedelta(seconds=rng.randrange(600), microseconds=rng.choice([0, 0, 1])),
            request_id,
            rng.choice([None, 0.5, 20_000.0, 31_000.0]),
        )
        for request_id in range(500)
    ]
    rows += [
        ("busy", ["date"], start + timedelta(seconds=300), 500 + i, 1.0)
        for i in range(40)
    ]
    durations = [None, -(2**63), 0, 1, 7, 60, 2**63 - 1]
    settings = [
        (source, ["date"], str(ttl), ttl)
        for source in ("busy", "quiet", "idle")
        for ttl in durations
    ]
    requests = create_df(spark, rows + rows[:50], REQUESTS_SCHEMA)
    results = backtest.replay_durations(
        requests, create_df(spark, settings, SETTINGS_SCHEMA)
    ).collect()
    assert len(results) == 2 * len(durations)
    assert_matches_replay(results, group_by_model(requests))


def test_hot_model_replay_bounds_block_size_and_iterations(spark, monkeypatch):
    n_rows = 120_000
    tables = []
    materialize = backtest.materialize
    monkeypatch.setattr(
        backtest, "materialize", lambda df: tables.append(materialize(df)) or tables[-1]
    )
    indexed_df = spark.range(n_rows).selectExpr(
        "0 model_key", "id + 1 place", "id time", "1D elapsed_ms", "true is_slow"
    )
    blocks = backtest._compute_block_results(
        indexed_df, spark.sql("SELECT 0 model_key, 3L lifetime")
    ).collect()
    assert max(block.n_requests for block in blocks) == 2**reuse.BLOCK_BITS
    assert sum(block.hits.n_hits for block in blocks) == 80_000
    # The chain has 40,000 cache misses, but only a few links per block are materialized.
    assert len(tables) <= 6 and max(table.count() for table in tables) <= 5 * len(
        blocks
    )


def test_blocks_are_not_partitioned_by_model_key_alone(spark, with_settings, plans_of):
    columns = (
        "id div 50 model_key",
        "id + 1 place",
        "id time",
        "1D elapsed_ms",
        "true is_slow",
    )
    indexed_df = spark.range(100).selectExpr(*columns)
    lifetimes_df = spark.range(2).selectExpr("id model_key", "id + 2 lifetime")
    spark.sparkContext.setJobDescription("replay of blocks")
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        blocks = backtest._compute_block_results(indexed_df, lifetimes_df).collect()
    spark.sparkContext.setJobDescription(None)
    assert sorted((block.model_key, block.hits.n_hits) for block in blocks) == [
        (0, 25),
        (1, 33),
    ]
    model_shuffle_pattern = (
        r"Exchange\nInput.*: (.*)\nArguments: hashpartitioning\(model_key#\w+, \d+\)"
    )
    shuffle_inputs = re.findall(
        model_shuffle_pattern, "".join(plans_of("replay of blocks"))
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(times|requests)#", columns) for columns in shuffle_inputs
    )


def test_single_block_models_materialize_no_links(spark, monkeypatch):
    tables, materialize = [], backtest.materialize
    monkeypatch.setattr(
        backtest, "materialize", lambda df: tables.append(materialize(df)) or tables[-1]
    )
    columns = (
        "id div 50 model_key",
        "id + 1 place",
        "id time",
        "1D elapsed_ms",
        "true is_slow",
    )
    lifetimes_df = spark.range(3).selectExpr("id model_key", "id + 2 lifetime")
    blocks = backtest._compute_block_results(
        spark.range(100).selectExpr(*columns), lifetimes_df
    ).collect()
    assert sorted((block.model_key, block.hits.n_hits) for block in blocks) == [
        (0, 25),
        (1, 33),
    ]
    assert all(table.isEmpty() for table in tables)


def test_edge_case_requests_are_materialized_once_with_few_rescans(spark, plans_of):
    def make_request(
        request_id, second, sources=("ads",), base=("date",), elapsed_ms=30_000.0
    ):
        return (
            request_id,
            datetime(2020, 2, 1, 0, 0, second),
            sources,
            base,
            None,
            None,
            elapsed_ms,
        )

    rows = [
        make_request(1, 0),
        make_request(2, 10),
        make_request(2, 10),
        make_request(3, 20, elapsed_ms=None),
    ]
    # These requests are frequent and slow enough for a recommendation, but map to no model.
    rows += [
        make_request(request_id, 5, sources=None) for request_id in range(100, 600)
    ]
    rows += [make_request(request_id, 5, base=None) for request_id in range(600, 1100)]
    arrays_ddl = ", ".join(
        f"{name} array<string>" for name in ("sources", "base", "extra", "comparison")
    )
    requests = create_df(
        spark,
        rows,
        f"request_id bigint, created_at timestamp_ntz, {arrays_ddl}, elapsed_ms double",
    )
    catalog = create_df(
        spark, [entry(1, ["account_id", "date"], source="ads")], "cache_catalog"
    )
    spark.sparkContext.setJobDescription("scans of the backtest")
    results = backtest.backtest_cache_settings(requests, catalog).filter(
        "setting = 'proposed'"
    )
    results = collect_sorted_rows(
        results,
        "data_source",
        "duration_s",
        "n_requests",
        "n_hits",
        "n_slow_hits",
        "saved_s",
    )
    spark.sparkContext.setJobDescription(None)
    assert results == [("ads", 300, 3, 2, 1, 30.0)]
    plans = "".join(plans_of("scans of the backtest"))
    assert (
        len(
            re.findall(
                r"InsertIntoHadoopFsRelationCommand\n.*\nArguments: .*\bcreated_at\b",
                plans,
            )
        )
        == 1
    )
    assert len(re.findall(r"ReadSchema: .*\b_range:int,_serial:bigint", plans)) <= 5


def test_replay_ignores_models_with_null_source_or_fields(spark):
    models = [("ads", ["date"]), (None, ["date"]), ("ads", None)]
    requests = [
        (*model, datetime(2020, 2, 1), request_id, 1.0)
        for request_id, model in enumerate(models)
    ]
    settings = [(*model, "present", 60) for model in models]
    results = backtest.replay_durations(
        create_df(spark, requests, REQUESTS_SCHEMA),
        create_df(spark, settings, SETTINGS_SCHEMA),
    ).collect()
    assert results == [("ads", ["date"], "present", 60, 1, 0, 0, 0.0)]


def test_backtests_current_and_proposed_durations_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    results = cache_advice.backtest_cache_settings(spark, data_dir).collect()
    tuned_settings = (
        cache_advice.tune_cache_settings(spark, data_dir)
        .filter("n_requests > 0")
        .collect()
    )
    expected = [(*row[:2], "present", row.cache_duration) for row in tuned_settings]
    expected += [
        (*row[:2], "proposed", row.proposed_duration_s) for row in tuned_settings
    ]
    assert sorted(row[:4] for row in results) == sorted(expected)
    assert any(row.n_hits for row in results)
    assert_matches_replay(
        results, group_by_model(InputTables(spark, data_dir).modelled_requests())
    )
