"""Validate sketches against exact counts, and trained models against holdout data or closed-form solutions."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, coalesce, col, lit, when

from residua.jobs import request_log as jobs
from residua.operators import latency_models, sketches, themes
from residua.plans import cache_advice, traffic
from residua.plans.inputs_sql import REQUESTS_CTES
from tests.support import (
    create_df,
    info,
    make_log_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def query_exact_rows(data_dir, statement):
    return collect_sorted_rows(run_sql(f"WITH {REQUESTS_CTES} {statement}", data_dir))


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    latency_sql = """
        SELECT data_source, date_trunc('week', created_at)::DATE, elapsed_ms FROM sourced WHERE elapsed_ms IS NOT NULL
    """
    for source, week, elapsed in query_exact_rows(data_dir, latency_sql):
        groups[source, week].append(elapsed)
        groups[source, None].append(elapsed)
    estimates = collect_sorted_rows(traffic.approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for source, week, n_requests, *quantiles in estimates:
        values = np.array(groups[source, week])
        assert n_requests == len(values)
        for level, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert (values < estimate).mean() <= level + 0.005 and (
                values <= estimate
            ).mean() >= level - 0.005


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{grain}' AS grain, {start}::DATE, count(*), count(DISTINCT (data_source, fields)), "
        "count(DISTINCT company_id) FROM modelled GROUP BY ALL"
        for grain, start in [
            ("day", "created_at"),
            ("month", "date_trunc('month', created_at)"),
            ("all", "NULL"),
        ]
    )
    estimates = collect_sorted_rows(traffic.approx_distinct_models(spark, data_dir))
    for estimate, exact in zip(
        estimates, query_exact_rows(data_dir, counts_sql), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def assert_heavy_hitters(result_df, counts):
    total = sum(counts.values())
    actual = {
        (source, tuple(fields)): (estimate, n)
        for source, fields, estimate, n in collect_sorted_rows(result_df)
    }
    assert {model for model, count in counts.items() if count >= 0.002 * total} <= set(
        actual
    )
    for model, (estimate, n) in actual.items():
        assert (
            n == total
            and counts[model] >= 0.001 * total
            and abs(estimate - counts[model]) <= 0.001 * total
        )


def test_finds_heavy_hitters_in_request_log(spark, data_dir):
    requests = query_exact_rows(data_dir, "SELECT data_source, fields FROM modelled")
    counts = Counter((source, tuple(fields)) for source, fields in requests)
    assert_heavy_hitters(traffic.approx_heavy_models(spark, data_dir), counts)


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    hot_key = (
        when(col("id") % 500 == 0, -1)
        .when(col("id") % 1001 == 1, -2)
        .when(col("id") % 3 == 0, -3)
    )
    field = coalesce(hot_key, "id").cast("string")
    requests_df = spark.range(0, 300_000, 1, 4).select(
        lit("ads").alias("data_source"), array(field).alias("fields")
    )
    counts = Counter(
        ("ads", tuple(fields)) for fields in requests_df.toArrow()["fields"].to_pylist()
    )
    assert_heavy_hitters(sketches.approx_heavy_models(requests_df), counts)


def test_slow_request_model_outperforms_constant_baseline(spark, data_dir, tmp_path):
    requests = query_exact_rows(
        data_dir,
        "SELECT DISTINCT request_id, slow, created_at FROM modelled WHERE elapsed_ms IS NOT NULL",
    )
    cutoff = datetime(2020, 3, 1)
    scores = collect_sorted_rows(
        jobs.predict_slow_requests(
            spark, f"{data_dir}/request_log.parquet", str(tmp_path)
        )
    )
    assert [row[:2] for row in scores] == [
        row[:2] for row in requests if row[2] >= cutoff
    ]

    is_slow = np.array([row[1] for row in scores])
    probability = np.array([row[2] for row in scores])
    baseline = np.mean([row[1] for row in requests if row[2] < cutoff])
    error_ratio = np.mean((is_slow - probability) ** 2) / np.mean(
        (is_slow - baseline) ** 2
    )
    auc = (
        np.mean(
            np.sign(probability[is_slow][:, None] - probability[~is_slow][None, :]) + 1
        )
        / 2
    )
    assert error_ratio <= 0.95 and auc >= 0.7
    report = json.loads(next((tmp_path / "quality").glob("*.json")).read_text())
    assert (report["error_ratio"], report["area_under_roc"]) == pytest.approx(
        (error_ratio, auc), abs=0.005
    )


def test_slow_request_scores_have_no_target_leakage(spark, tmp_path):
    train_requests = [
        info(fields=[f"f{index % 4}"], elapsed=30000 * (index % 4 == 0))
        for index in range(27)
    ]
    probabilities = []
    for elapsed in (5, 90000):
        test_requests = [
            info(fields=[name], elapsed=elapsed) for name in ("f0", "f1", "never_seen")
        ]
        input_dir = write_tables(
            tmp_path / str(elapsed),
            request_log=make_log_rows(
                train_requests + test_requests, timedelta(days=1)
            ),
        )
        probabilities.append(
            [
                row[2]
                for row in collect_sorted_rows(
                    traffic.predict_slow_requests(spark, input_dir)
                )
            ]
        )
    assert probabilities[0] == pytest.approx(probabilities[1])
    assert 1 > probabilities[0][0] > probabilities[0][2] > 0


def test_field_effects_approximate_closed_form_ridge_solution(spark, data_dir):
    effects = collect_sorted_rows(traffic.field_latency_effects(spark, data_dir))
    feature_index = {
        (kind, term): position for position, (kind, term, _, _) in enumerate(effects)
    }
    columns = "request_id, data_source, fields, elapsed_ms"
    requests = query_exact_rows(
        data_dir, f"SELECT DISTINCT {columns} FROM modelled WHERE elapsed_ms >= 0"
    )
    design = np.zeros((len(requests), len(effects)))
    for row, (_, source, fields, _) in enumerate(requests):
        optional_fields = set(fields) - {"date", "account_id"}
        terms = [
            ("intercept", ""),
            ("source", source),
            *(("field", name) for name in optional_fields),
        ]
        design[row, [feature_index[term] for term in terms]] = 1
    assert design.sum(axis=0).tolist() == [row[2] for row in effects]

    target = np.log1p([row[3] for row in requests])
    penalties = np.array([0.001 * (kind != "intercept") for kind, *_ in effects])
    optimal_weights = np.linalg.solve(
        design.T @ design / len(requests) + np.diag(penalties),
        design.T @ target / len(requests),
    )

    def ridge_loss(weights):
        return np.mean((design @ weights - target) ** 2) + penalties @ weights**2

    assert ridge_loss(np.array([row[3] for row in effects])) <= 1.002 * ridge_loss(
        optimal_weights
    )


def test_field_effects_fit_fields_unique_to_one_request(spark):
    n, penalty = 11_000, 0.001
    target = np.random.default_rng(0).normal(8, 1, n)
    common_fields = [f"common{index}" for index in range(14)]
    rows = [
        (index, "ads", [*common_fields, f"own{index}"], np.expm1(label))
        for index, label in enumerate(target)
    ]
    requests_df = create_df(
        spark,
        rows,
        "request_id bigint, data_source string, fields array<string>, elapsed_ms double",
    )
    weights = dict(
        collect_sorted_rows(
            latency_models.field_latency_effects(requests_df), "term", "weight"
        )
    )
    intercept = weights.pop("")
    predicted = [
        intercept + sum(weights[term] for term in (source, *fields))
        for _, source, fields, _ in rows
    ]
    loss = np.mean((predicted - target) ** 2) + penalty * sum(
        weight**2 for weight in weights.values()
    )
    assert loss <= 1.002 * target.var() * n * penalty / (1 + n * penalty)


def test_convergence_warning_is_logged_only_at_iteration_limit(spark, data_dir, caplog):
    traffic.predict_slow_requests(spark, data_dir)
    cache_advice.cluster_request_models(spark, data_dir)
    assert "converge" not in caplog.text
    train_df = spark.range(99).selectExpr(
        "array(string(id % 7)) AS tokens", "id % 7 < 2 AS is_slow"
    )
    latency_models.train_slowness_model(train_df, max_passes=1)
    assert "did not converge in 1 passes" in caplog.text


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_historical_mean(spark, data_root, scale):
    forecast_df = traffic.forecast_source_latency(spark, str(data_root / scale))
    n_requests, actual, naive, predicted = np.array(
        collect_sorted_rows(forecast_df.drop("day", "data_source"))
    ).T
    assert (predicted >= 0).all() and n_requests @ abs(
        predicted - actual
    ) < n_requests @ abs(naive - actual)


def test_forecast_has_no_leakage_from_test_period(spark):
    def run_forecast(holdout_mean):
        days = [(date(2020, 1, 1) + timedelta(day), day >= 42) for day in range(56)]
        series = [
            (day, "ads", 100, holdout_mean if is_holdout else 2.0 + day.weekday())
            for day, is_holdout in days
        ]
        series += [(days[-1][0], "new", 5, 1.0), (date(2020, 6, 1), "ads", 1, None)]
        schema = (
            "day date, data_source string, n_requests bigint, avg_query_time_s double"
        )
        forecast_df = latency_models.forecast_source_latency(
            create_df(spark, series, schema)
        )
        return collect_sorted_rows(forecast_df, "day", "naive_s", "forecast_s")

    low_latency_rows = run_forecast(1.0)
    high_latency_rows = run_forecast(500.0)
    assert [row[2] for row in low_latency_rows] == pytest.approx(
        [row[2] for row in high_latency_rows]
    )
    assert [row[1] for row in low_latency_rows] == pytest.approx([5.0] * 14)
    assert [row[2] for row in low_latency_rows] == pytest.approx(
        [2.0 + row[0].weekday() for row in low_latency_rows], rel=0.05
    )


def test_clustering_recovers_synthetic_clusters(spark):
    fields_by_source = {
        "ads": ["a1", "a2", "a3", "a4"],
        "mail": ["m1", "m2", "m3", "m4"],
    }
    models = [
        (
            source,
            sorted(
                ["account_id", "date", *fields[:skip_index], *fields[skip_index + 1 :]]
            ),
            10,
            2,
        )
        for source, fields in fields_by_source.items()
        for skip_index in range(4)
    ]
    models.append(("ads", ["a1", "a2", "account_id", "date", "unknown"], 1, 0))
    demand_df = create_df(
        spark,
        models,
        "data_source string, fields array<string>, n_requests bigint, n_slow bigint",
    )
    slugs = ["account_id", "date", *fields_by_source["ads"], *fields_by_source["mail"]]
    taxonomy_df = create_df(
        spark, [(slug, "metric") for slug in slugs], "field_taxonomy"
    )
    clusters_df = themes.cluster_request_models(demand_df, taxonomy_df, n_themes=2)
    assert collect_sorted_rows(
        clusters_df, "data_source", "fields", "n_models", "n_requests", "n_served"
    ) == [
        ("ads", ["a1", "a2", "a3", "a4", "account_id", "date"], 5, 41, 40),
        ("mail", ["account_id", "date", "m1", "m2", "m3", "m4"], 4, 40, 40),
    ]


def test_cluster_caches_cover_reported_request_count(spark, data_dir):
    requests = query_exact_rows(data_dir, "SELECT data_source, fields FROM modelled")
    caches = collect_sorted_rows(
        cache_advice.cluster_request_models(spark, data_dir),
        "data_source",
        "fields",
        "n_served",
    )
    n_served = sum(
        any(
            source == cache_source and set(fields) <= set(cache_fields)
            for cache_source, cache_fields, _ in caches
        )
        for source, fields in requests
    )
    assert n_served >= sum(row[2] for row in caches) >= 0.3 * len(requests)
