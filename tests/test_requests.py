"""Tests for parsing, filtering and profiling the request log. The malformed documents are synthetic."""

from datetime import datetime, timedelta

from residua import CachePolicy
from residua.operators import models, profile, requests, reuse, subrequests
from tests.support import (
    START_TIME,
    entry,
    create_df,
    info,
    make_log_rows,
    collect_sorted_rows,
)


def parse_requests(spark, documents):
    return requests.extract_requests(
        create_df(spark, make_log_rows(documents), "request_log")
    )


def kept(spark, documents):
    return requests.filter_requests(parse_requests(spark, documents))


def collect_column(df, column):
    return [value for _, value in collect_sorted_rows(df, "request_id", column)]


def test_parser_accepts_only_a_single_complete_json_object(spark):
    valid = info()
    malformed = [
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + " x",
        valid * 2,
        f"{valid},{valid}",
    ]
    malformed += ["{'status': 'successful'}", '{"a": NaN}', '{"a": 1,}']
    malformed += [
        valid + suffix
        for suffix in (
            '],"x":[1',
            '],"closed":true} junk',
            ",{}]} junk",
            '],"items":[{}',
        )
    ]
    malformed += ["{1.5: 2}", '{"a": 01.5}', '{"a": 1.}']
    result = parse_requests(spark, [None, *malformed, "{}", f" {valid}\n"])
    assert collect_column(result, "parse_state") == ["missing"] + ["malformed"] * len(
        malformed
    ) + ["ok", "ok"]
    assert collect_column(result, "status") == [None] * (len(malformed) + 2) + [
        "successful"
    ]


def test_latency_parses_numbers_and_numeric_strings_only(spark):
    valid_cases = {
        12: 12.0,
        20000.5: 20000.5,
        "7.25": 7.25,
        -3: -3.0,
        123456789.5: 123456789.5,
        1e100: 1e100,
    }
    invalid_values = [
        None,
        "n/a",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        " 12",
        True,
        [1],
        {"ms": 1},
    ]
    result = parse_requests(
        spark, [info(elapsed=value) for value in [*valid_cases, *invalid_values]]
    )
    assert collect_column(result, "elapsed_ms") == list(valid_cases.values()) + [
        None
    ] * len(invalid_values)
    assert set(collect_column(result, "status")) == {"successful"}


def test_type_mismatch_does_not_null_other_fields(spark):
    documents = [
        info(sources="ads", fields=["a", 1, True, None], extra={"x": 1}, comparison=[]),
        info(later=[5, "text"], status=200),
        info(request=[1]),
    ]
    columns = [
        "request_id",
        "status",
        "sources",
        "base",
        "extra",
        "comparison",
        "elapsed_ms",
    ]
    assert collect_sorted_rows(parse_requests(spark, documents), *columns) == [
        (0, "successful", None, ["a", "1", "true", None], None, [], 1000.0),
        (1, "200", ["ads"], ["spend"], None, None, 1000.0),
        (2, "successful", None, None, None, None, 1000.0),
    ]


def test_type_mismatch_does_not_change_other_parsed_values(spark):
    request_json = r'"request": {"subrequests": [{"fields": [12345678.5, 1.50, -2E+3, 7, "a\" 1.5"]}]}'
    documents = [
        f'{{"status": 1, "status": "last", {request_json}, "data_request": {{"fields": {x}}}}}'
        for x in ("null", 1)
    ]
    expected = ("ok", "last", ["12345678.5", "1.50", "-2E+3", "7", 'a" 1.5'], None)
    assert (
        collect_sorted_rows(
            parse_requests(spark, documents), "parse_state", "status", "base", "extra"
        )
        == [expected] * 2
    )


def test_filter_uses_exact_match_and_exclusive_time_bound(spark):
    cutoff = datetime(2020, 1, 1)
    timestamps = [cutoff, cutoff + timedelta(microseconds=1), None]
    rows = [
        (request_id, 1, timestamp, START_TIME, info())
        for request_id, timestamp in enumerate(timestamps)
    ]
    rows += [
        (3, 1, START_TIME, START_TIME, info(status="Successful")),
        (4, 1, START_TIME, START_TIME, info(system="staging")),
    ]
    parsed_df = requests.extract_requests(create_df(spark, rows, "request_log"))
    assert collect_sorted_rows(requests.filter_requests(parsed_df), "request_id") == [
        (1,)
    ]
    assert collect_sorted_rows(
        requests.filter_requests(parsed_df, CachePolicy(system="staging")), "request_id"
    ) == [(4,)]


def test_slow_threshold_is_exclusive_and_mean_counts_null_latencies(spark):
    documents = [info(elapsed=value) for value in (20000, 20000.5, None, None)] + [
        info(fields=["x"], elapsed=None)
    ]
    assert collect_sorted_rows(
        profile.request_profile(kept(spark, documents)), *profile.MEASURES
    ) == [
        (None, 1, 0, None, None, None),
        (40.0005, 4, 1, 10.000125, 20.0005, 20.0),
    ]


def make_request_burst(n_requests, n_slow, **overrides):
    return [
        info(elapsed=30000 if i < n_slow else 5, **overrides) for i in range(n_requests)
    ]


def test_hot_thresholds_are_exclusive_and_apply_per_field_order(spark):
    documents = (
        make_request_burst(50, 6, fields=["few"])
        + make_request_burst(51, 5, fields=["fast"])
        + make_request_burst(51, 6, fields=["hot"])
    )
    documents += (
        make_request_burst(30, 30, fields=["a", "b"])
        + make_request_burst(30, 30, fields=["b", "a"])
        + make_request_burst(51, 6, fields=None)
    )
    assert collect_sorted_rows(
        profile.hot_request_shapes(kept(spark, documents)), "all_fields"
    ) == [(None,), (["hot"],)]


def test_shapes_with_equal_mean_latency_have_same_rank(spark):
    documents = (
        make_request_burst(51, 9, fields=["a"])
        + make_request_burst(51, 9, fields=["b"])
        + make_request_burst(51, 6, fields=["c"])
    )
    documents += make_request_burst(
        51, 6, sources=None, fields=["d"]
    ) + make_request_burst(51, 7, sources=None, fields=["e"])
    ranked_df = profile.with_latency_rank(
        profile.hot_request_shapes(kept(spark, documents))
    )
    assert [
        rank for _, rank in collect_sorted_rows(ranked_df, "all_fields", "latency_rank")
    ] == [1, 1, 3, 2, 1]


def test_recommendations_are_deduplicated_and_exclude_exact_cache_matches(spark):
    field_lists = [["a", "b"], ["b", "a"], ["cached"], ["narrow"], ["repeat"], None]
    documents = [
        document
        for fields in field_lists
        for document in make_request_burst(51, 6, fields=fields)
    ]
    catalog = [
        entry(1, ["date", "cached", "account_id"]),
        entry(2, ["account_id", "date", "narrow", "wider"]),
        entry(3, ["account_id", "date", "repeat", "repeat"]),
        entry(4, ["a", "b", "account_id"]),
    ]
    recommended_df = models.recommend_cache_models(
        kept(spark, documents), create_df(spark, catalog, "cache_catalog")
    )
    assert collect_sorted_rows(recommended_df, "fields") == [
        (["a", "account_id", "b", "date"],),
        (["account_id", "date", "narrow"],),
        (["account_id", "date", "repeat"],),
    ]


def test_filter_trees_are_flattened_at_any_depth(spark):
    def make_leaf(taxon):
        return {"type": "taxon_value", "taxon": taxon, "operator": "="}

    def make_group(*clauses):
        return {"type": "group", "clauses": clauses}

    nested_filter = make_leaf("deep")
    for _ in range(150):
        nested_filter = make_group(nested_filter)
    ignored = [
        None,
        5,
        {"type": "not", "clauses": [make_leaf("x")]},
        {"type": "group"},
        {"type": "group", "clauses": 1},
    ]
    documents = [
        info(
            filters=make_group(
                make_leaf("a"),
                make_group(make_leaf("a"), make_leaf(None), make_leaf(None), *ignored),
            ),
            elapsed=30000,
        ),
        info(filters=make_leaf("a")),
        info(filters=nested_filter),
        info(filters=None),
    ]
    rows = make_log_rows(documents)
    assert collect_sorted_rows(
        subrequests.request_filter_usage(
            create_df(spark, rows + rows[:1], "request_log")
        )
    ) == [
        (None, "=", 4, 2, 2, 2),
        ("a", "=", 5, 3, 2, 2),
        ("deep", "=", 1, 1, 0, 150),
    ]


def test_later_subrequests_are_counted_per_element_and_per_row(spark):
    subrequest = {"properties": {"data_sources": ["ads"]}, "fields": ["x"]}
    documents = [
        info(later=[subrequest, None, subrequest, {"fields": ["y"]}]),
        info(later=[7, subrequest]),
        info(),
    ]
    log_df = create_df(spark, make_log_rows(documents), "request_log")
    catalog_df = create_df(spark, [], "cache_catalog")
    demand_df = subrequests.later_subrequest_models(log_df, catalog_df)
    assert collect_sorted_rows(demand_df) == [
        ("ads", ["account_id", "date", "x"], 3, 2, False)
    ]


def test_reuse_gaps_ignore_duplicates_and_daylight_saving(spark):
    before_dst = datetime(2020, 3, 8, 1, 30)
    offsets = [0, 0, 0.5, 3600.5, 7200.5, 97200.5]
    rows = [
        (request_id, 1, before_dst + timedelta(seconds=offset), START_TIME, info())
        for request_id, offset in enumerate(offsets)
    ]
    modelled_df = requests.modelled_requests(
        requests.extract_requests(create_df(spark, rows * 2, "request_log"))
    )
    assert collect_sorted_rows(
        reuse.model_reuse_gaps(modelled_df).drop(*requests.MODEL_COLUMNS)
    ) == [(5, 3600.0, 90000.0, 90000.0)]


def test_cache_settings_are_tuned_to_request_pattern(spark):
    documents = make_request_burst(51, 6, fields=["hot"]) + [info(fields=["once"])]
    catalog = [
        entry(1, ["account_id", "date", "idle"]),
        entry(2, ["account_id", "date", "once"]),
    ]
    parsed_df = requests.extract_requests(
        create_df(spark, make_log_rows(documents, timedelta(minutes=20)), "request_log")
    )
    tuned_df = reuse.tune_cache_settings(
        parsed_df, create_df(spark, catalog, "cache_catalog")
    )
    assert collect_sorted_rows(
        tuned_df,
        "origin",
        "basis",
        "n_requests",
        "proposed_duration_s",
        "proposed_refresh_interval_s",
    ) == [
        ("cached", "idle", 0, 300, 300),
        ("cached", "once", 1, 300, 300),
        ("recommended", "gaps", 51, 1800, 1800),
    ]
