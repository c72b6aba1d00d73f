"""Test the outputs and idempotency of the request log and cache jobs."""

import csv
import json
from datetime import date, datetime, timedelta

import pytest

from residua.jobs import cache, request_log
from residua.sources import readers
from residua.sources.tables import SnapshotTable
from tests.support import (
    SimulatedCrash,
    entry,
    info,
    read_output_lines,
    make_log_rows,
    prepare_job_paths,
    collect_sorted_rows,
    stop,
)


def hot(elapsed=30000, **overrides):
    return [info(elapsed=elapsed, **overrides)] * 51


def test_extract_requests_deduplicates_partitions_by_day_and_quarantines_invalid_rows(
    spark, tmp_path
):
    rows = make_log_rows([info(), info(), "not json", None], timedelta(days=1))
    for batch in (rows[:3] * 2, rows):
        request_log.extract_requests(
            spark, *prepare_job_paths(tmp_path, request_log=batch)
        )
    partition_df = spark.read.parquet(
        f"{tmp_path}/out/requests/part=typed/day=2020-02-04"
    )
    assert collect_sorted_rows(partition_df, "request_id", "base") == [(1, ["spend"])]
    assert spark.read.parquet(f"{tmp_path}/out/requests/part=typed").count() == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/requests/part=quarantine")
    assert collect_sorted_rows(quarantine_df, "parse_state", "info") == [
        ("malformed", "not json"),
        ("missing", None),
    ]


def test_typed_table_matches_raw_log_and_supports_filter_pushdown(
    spark, tmp_path, plans_of
):
    log_path, output_dir = prepare_job_paths(
        tmp_path,
        request_log=make_log_rows([*hot(extra=["x"]), *hot(status="failed"), None]),
    )
    expected = collect_sorted_rows(
        request_log.hot_request_shapes(spark, log_path, output_dir)
    )
    request_log.extract_requests(spark, log_path, output_dir)
    spark.sparkContext.setJobDescription("from the typed table")
    assert (
        collect_sorted_rows(
            request_log.hot_request_shapes(spark, f"{output_dir}/requests", output_dir)
        )
        == expected
    )
    spark.sparkContext.setJobDescription(None)
    plan = plans_of("from the typed table")[0]
    assert (
        "from_json" not in plan
        and "EqualTo(status,successful)" in plan
        and "PartitionFilters" in plan
    )


def test_hot_shape_export_is_sorted_and_readable_by_recommend_from_export(
    spark, tmp_path
):
    documents = (
        hot(sources=["b"])
        + hot(25000, sources=["a"], fields=["x"])
        + hot(sources=["a"], extra=["ad_tags:é"])
    )
    entries = [entry(1, ["x", "date", "account_id"], "a")]
    log_path, catalog_path, output_dir = prepare_job_paths(
        tmp_path, request_log=make_log_rows(documents), cache_catalog=entries
    )
    request_log.hot_request_shapes(spark, log_path, output_dir)
    exported_rows = list(csv.DictReader(read_output_lines(tmp_path / "out/hot_shapes")))
    assert [
        (json.loads(row["DATA_SOURCE"]), json.loads(row["ALL_FIELDS"]))
        for row in exported_rows
    ] == [
        (["a"], ["spend", "ad_tags:é"]),
        (["a"], ["x"]),
        (["b"], ["spend"]),
    ]
    expected = collect_sorted_rows(
        cache.recommend_cache_models(spark, log_path, catalog_path, output_dir)
    )
    assert (
        collect_sorted_rows(
            cache.recommend_from_export(
                spark,
                f"{output_dir}/hot_shapes",
                catalog_path,
                output_dir,
                company_id=42,
            )
        )
        == expected
    )
    payloads = [
        json.loads(line)["subrequests"][0]
        for line in read_output_lines(tmp_path / "out/validation_requests")
    ]
    assert sorted(
        (payload["properties"]["data_sources"], payload["taxons"])
        for payload in payloads
    ) == [([source], fields) for source, fields, _ in expected]
    assert {
        payload["scope"]["filters"]["clauses"][0]["value"] for payload in payloads
    } == {42}


def test_catalog_merge_is_idempotent_and_leaves_no_recommendations(spark, tmp_path):
    entries = [
        entry(2, ["b", "a"]),
        entry(4, None),
        entry(7, ["a", "b"], duration=5),
        entry(9, ["c"]),
    ]
    log_path, catalog_path, output_dir = prepare_job_paths(
        tmp_path, request_log=make_log_rows(hot()), cache_catalog=entries
    )
    cache.recommend_cache_models(spark, log_path, catalog_path, output_dir)
    fields = ["account_id", "date", "spend"]
    record = {"source_request": {"data_source": "ads", "fields": fields}}
    assert list(
        map(json.loads, read_output_lines(tmp_path / "out/recommendations"))
    ) == [record]

    columns = ["model_id", "fields", "cache_duration", "origin"]
    merged_rows = collect_sorted_rows(
        cache.merge_cache_catalog(spark, log_path, catalog_path, output_dir), *columns
    )
    assert merged_rows == [
        (1, ["a", "b"], 3600, "kept"),
        (2, ["c"], 3600, "kept"),
        (3, fields, None, "added"),
    ]
    dropped_df = spark.read.parquet(f"{output_dir}/dropped_entries")
    assert collect_sorted_rows(dropped_df, "entry_pos", "reason") == [
        (4, "no_model"),
        (7, "duplicate"),
    ]

    rerun_df = cache.merge_cache_catalog(
        spark, log_path, f"{output_dir}/catalog", output_dir
    )
    assert collect_sorted_rows(rerun_df, *columns) == [
        (*row[:3], "kept") for row in merged_rows
    ]
    assert spark.read.parquet(f"{output_dir}/dropped_entries").isEmpty()
    assert cache.recommend_cache_models(
        spark, log_path, f"{output_dir}/catalog", output_dir
    ).isEmpty()
    assert read_output_lines(tmp_path / "out/recommendations") == []


def test_number_models_is_idempotent(spark, tmp_path):
    entries = [
        entry(3, ["b", "a"], model_id=9),
        (5, 1, 1, None),
        entry(8, None, model_id=None),
        entry(20, []),
    ]
    catalog_path, output_dir = prepare_job_paths(tmp_path, cache_catalog=entries)
    first_run = collect_sorted_rows(
        cache.number_models(spark, catalog_path, output_dir)
    )
    assert [row[:2] for row in first_run] == [(3, 1), (5, None), (8, 2), (20, 3)]
    assert (
        collect_sorted_rows(
            cache.number_models(spark, f"{output_dir}/numbered_catalog", output_dir)
        )
        == first_run
    )
    assert (
        readers.scan_cache_catalog(spark, f"{output_dir}/numbered_catalog").count() == 4
    )


def test_monthly_loads_are_merged_once_and_resume_after_crash(
    spark, tmp_path, monkeypatch
):
    rows = make_log_rows(
        [info(fields=None, elapsed=1000 * (i + 1)) for i in range(3)],
        timedelta(days=31),
    )
    log_path, output_dir = prepare_job_paths(tmp_path, request_log=rows)
    february_df = request_log.incremental_request_profile(
        spark, log_path, output_dir, complete_until=datetime(2020, 3, 20)
    )
    assert collect_sorted_rows(february_df, "total_queries", "last_load") == [
        (1, date(2020, 2, 1))
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("residua.files.touch", stop)
        request_log.incremental_request_profile(
            spark, log_path, output_dir, datetime(2020, 5, 1)
        )
    for input_path in (prepare_job_paths(tmp_path, request_log=rows[1:])[0], log_path):
        profile_df = request_log.incremental_request_profile(
            spark, input_path, output_dir, datetime(2020, 5, 1)
        )
        assert collect_sorted_rows(profile_df) == [
            (["ads"], None, None, 6.0, 3, 0, 2.0, 3.0, 1.0, 3, date(2020, 4, 1))
        ]
    assert SnapshotTable(spark, f"{output_dir}/profile").loads() == [
        "2020-02-01",
        "2020-03-01",
        "2020-04-01",
    ]


def test_latency_loads_are_idempotent(spark, tmp_path):
    lines = [
        (1, 2, "0,03/02/2020,ads,9"),
        (2, 2, "0,01/01/2019,ads,4"),
        (2, 3, "0,01/01/2019,ads,3"),
        (2, 4, "short"),
    ]
    exports_path, log_path, output_dir = prepare_job_paths(
        tmp_path, latency_lines=lines, request_log=make_log_rows([info()])
    )
    for _ in range(2):
        assert collect_sorted_rows(
            request_log.merge_latency_history(spark, exports_path, log_path, output_dir)
        ) == [
            (date(2019, 1, 1), "ads", 3.0, "file", 2, 2),
            (date(2020, 2, 3), "ads", 1.0, "log", None, 1),
        ]
        request_log.import_daily_latency(spark, exports_path, output_dir)
    assert spark.read.parquet(f"{output_dir}/imported_latency").count() == 3
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/bad_lines")) == [
        (2, 4, "short", "cell_count")
    ]
