"""Test that streaming results are independent of micro-batch boundaries and failure points."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from residua.jobs.links import seed_link_state
from residua.operators import link_watch
from residua.operators.listings import latest_rule_versions
from residua.sources.schemas import (
    PAGE_SNAPSHOTS_SCHEMA,
    REQUEST_LOG_SCHEMA,
    RULE_RESPONSES_SCHEMA,
)
from residua.sources.tables import Retention
from residua.streaming import links, request_log, rules, runner
from residua.streaming.runner import Pace
from tests.support import (
    START_TIME,
    create_arrow_table,
    assert_tables_equal,
    add_stream_file,
    discard,
    info,
    read_output_lines,
    make_log_rows,
    prepare_job_paths,
    make_poll_row,
    collect_sorted_rows,
    run_sql,
    get_query_sql,
    stop,
)

# Maps each stream to its source table, arrival-order columns and required static tables.
STREAM_CASES = {
    links.stream_new_links: ("page_snapshots", ["stored_at", "poll_seq"], []),
    links.stream_alerts: ("page_snapshots", ["stored_at", "poll_seq"], []),
    links.stream_watch_from_archive: (
        "page_snapshots",
        ["stored_at", "poll_seq"],
        ["link_archives"],
    ),
    links.stream_first_seen_links: ("page_snapshots", ["stored_at", "poll_seq"], []),
    request_log.stream_cache_recommendations: (
        "request_log",
        ["loaded_at"],
        ["cache_catalog"],
    ),
    request_log.stream_hourly_latency: ("request_log", ["loaded_at"], []),
    request_log.stream_slow_cache_misses: (
        "request_log",
        ["loaded_at"],
        ["cache_catalog"],
    ),
    rules.stream_account_assignment: ("ad_accounts", ["loaded_at"], ["account_rules"]),
    rules.stream_rule_table: ("rule_responses", ["body"], []),
}


def make_crashing_runner(crash_batch_id: int):
    """Return a ``run_stream`` that crashes after the given batch is fully written but before it is checkpointed."""

    def run_stream(stream_df, process_batch, *args):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == crash_batch_id:
                stop()

        runner.run_stream(stream_df, process_then_crash, *args)

    return run_stream


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.__name__)
def test_result_is_unchanged_by_batching_replay_and_restart(
    spark, data_root, tmp_path, monkeypatch, stream
):
    source_table, arrival_columns, static_tables = STREAM_CASES[stream]
    data_dir = data_root / "sf0.01"
    rows = pq.read_table(data_dir / f"{source_table}.parquet").sort_by(
        [(column, "ascending") for column in arrival_columns]
    )
    batch_size = rows.num_rows // 3
    add_stream_file(tmp_path / "in", rows[:batch_size])
    job_args = (
        add_stream_file(tmp_path / "in", rows[batch_size : 2 * batch_size]),
        *(f"{data_dir}/{name}.parquet" for name in static_tables),
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(f"{stream.__module__}.run_stream", make_crashing_runner(1))
        stream(spark, *job_args, str(tmp_path / "out"), pace=Pace(max_files=1))
    counts_duplicates = stream is request_log.stream_cache_recommendations
    add_stream_file(
        tmp_path / "in", rows[2 * batch_size - (0 if counts_duplicates else 40) :]
    )
    result = stream(spark, *job_args, str(tmp_path / "out"))

    assert_tables_equal(result, run_sql(get_query_sql(stream.__name__), data_dir))
    if counts_duplicates:
        assert (
            len(read_output_lines(tmp_path / "out/recommendations")) == result.count()
        )


def test_inactive_sites_keep_links_when_old_versions_expire(spark, tmp_path):
    batches = [
        [make_poll_row("a", 1, "x"), make_poll_row("b", 1, "x")],
        [make_poll_row("a", 2, "y")],
        [make_poll_row("c", 1, "x")],
    ]
    batches += [
        [make_poll_row("a", 2, "y")],
        [make_poll_row(site, 9, "x", "y") for site in "abc"],
    ]
    for rows in batches:
        input_dir = add_stream_file(
            tmp_path / "in", create_arrow_table(rows, PAGE_SNAPSHOTS_SCHEMA)
        )
    result = links.stream_new_links(
        spark, input_dir, str(tmp_path / "out"), pace=Pace(max_files=1)
    )
    last_polls = collect_sorted_rows(
        result.filter("poll_seq = 9"), "site", "previous_seq", "new_links"
    )
    assert last_polls == [("a", 2, ["x"]), ("b", 1, ["y"]), ("c", 1, ["y"])]
    assert len(list((tmp_path / "out/link_archive").iterdir())) == 3


def test_retention_applies_across_runs_and_duplicate_poll_writes_no_version(
    spark, tmp_path
):
    retention = Retention(2, on_superseded=discard)
    versions = []
    for seq in (1, 2, 3, 4, 4):
        input_dir = add_stream_file(
            tmp_path / "in",
            create_arrow_table(
                [make_poll_row("a", seq, f"link{seq}")], PAGE_SNAPSHOTS_SCHEMA
            ),
        )
        alerts_df = links.stream_alerts(
            spark, input_dir, str(tmp_path / "out"), retention=retention
        )
        versions.append(
            sorted(
                int(version_dir.name[1:9])
                for version_dir in (tmp_path / "out/link_archive").iterdir()
            )
        )
    assert versions == [[1], [1, 2], [2, 3], [3, 4], [3, 4]]
    assert collect_sorted_rows(alerts_df, "poll_seq") == [(2,), (3,), (4,)]


def test_batch_above_broadcast_limit_produces_same_archive(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(link_watch, "MAX_BROADCAST_SITES", 0)
    tables = {
        "page_snapshots": [make_poll_row("a", 2, "x", "y")],
        "link_archives": [("a", "['x']"), ("b", "['z']")],
    }
    result = links.stream_watch_from_archive(
        spark, *prepare_job_paths(tmp_path, **tables)
    )
    assert collect_sorted_rows(result) == [
        ("alert", "a", 2, ["y"]),
        ("archive", "a", 2, ["x", "y"]),
        ("archive", "b", None, ["z"]),
    ]


def test_first_poll_alerts_when_archive_is_seeded(spark, tmp_path):
    seed_link_state(
        spark, *prepare_job_paths(tmp_path, page_snapshots=[make_poll_row("a", 1, "x")])
    )
    alerts_df = links.stream_alerts(
        spark,
        *prepare_job_paths(
            tmp_path,
            page_snapshots=[
                make_poll_row("a", 2, "x", "y"),
                make_poll_row("b", 2, "y"),
            ],
        ),
    )
    assert collect_sorted_rows(alerts_df, "site", "poll_seq", "n_new") == [("a", 2, 1)]


def test_backfilled_file_is_counted_regardless_of_age(spark, tmp_path):
    old_row, *recent_rows = make_log_rows([info()] * 3, timedelta(days=20))
    for rows in (recent_rows[:1], recent_rows[1:], [old_row], [old_row]):
        input_dir = add_stream_file(
            tmp_path / "in", create_arrow_table(rows, REQUEST_LOG_SCHEMA)
        )
    hourly_df = request_log.stream_hourly_latency(
        spark, input_dir, str(tmp_path / "out"), pace=Pace(max_files=1)
    )
    assert collect_sorted_rows(hourly_df, "n_requests") == [(1,)] * 3


def test_recommendation_is_emitted_only_by_batch_that_crosses_hot_threshold(
    spark, tmp_path
):
    rows = make_log_rows([info(elapsed=30000)] * 60)
    for batch in (rows[:30], rows[30:55], rows[55:]):
        input_dir = add_stream_file(
            tmp_path / "in", create_arrow_table(batch, REQUEST_LOG_SCHEMA)
        )
    job_args = input_dir, *prepare_job_paths(tmp_path, cache_catalog=[])
    hot_models_df = request_log.stream_cache_recommendations(
        spark, *job_args, pace=Pace(max_files=1)
    )
    assert collect_sorted_rows(hot_models_df, "hot_at") == [(rows[50][3],)]
    assert [
        partition_dir.name for partition_dir in (tmp_path / "out/hot_models").iterdir()
    ] == ["batch_id=1"]


def test_batch_writes_only_updated_rules(spark, tmp_path):
    large_rule_id = 5 * 2**14
    for listing_no, rule_ids in enumerate([[1, large_rule_id], [1], [2], [1], [2]]):
        body = json.dumps({"data": [{"id": rule_id} for rule_id in rule_ids]})
        input_dir = add_stream_file(
            tmp_path / "in",
            create_arrow_table(
                [(listing_no, listing_no, START_TIME, 200, body)], RULE_RESPONSES_SCHEMA
            ),
        )
    rules_df = rules.stream_rule_table(
        spark, input_dir, str(tmp_path / "out"), Pace(max_files=1)
    )
    assert collect_sorted_rows(rules_df, "rule_id", "listing_no") == [
        (1, 3),
        (2, 4),
        (large_rule_id, 0),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/out/rule_table")
    assert collect_sorted_rows(stored_df, "batch_id", "rule_id") == [
        (0, 1),
        (0, large_rule_id),
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_rule_table_is_plain_parquet_and_ignores_stale_rule_versions(spark, tmp_path):
    for listing_no, rule_ids in ((7, [1]), (3, [1, 2])):
        body = json.dumps({"data": [{"id": rule_id} for rule_id in rule_ids]})
        input_dir = add_stream_file(
            tmp_path / "in",
            create_arrow_table(
                [(listing_no, listing_no, START_TIME, 200, body)], RULE_RESPONSES_SCHEMA
            ),
        )
        rules.stream_rule_table(spark, input_dir, str(tmp_path / "out"))
    stored_df = spark.read.parquet(f"{tmp_path}/out/rule_table")
    assert collect_sorted_rows(
        latest_rule_versions(stored_df), "rule_id", "listing_no"
    ) == [(1, 7), (2, 3)]
    assert stored_df.filter("rule_id = 1 AND listing_no = 3").isEmpty()


def test_crash_before_state_commit_does_not_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    polls = [
        make_poll_row("a", 1, "x"),
        make_poll_row("a", 3, "y"),
        make_poll_row("a", 2, "late", stored=9),
        make_poll_row("a", 4, "y", "z", stored=9),
    ]
    job_args = prepare_job_paths(tmp_path, page_snapshots=polls * 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("residua.files.touch", stop)
        links.stream_alerts(spark, *job_args)
    assert collect_sorted_rows(
        links.stream_alerts(spark, *job_args), "poll_seq", "n_new"
    ) == [(3, 1), (4, 1)]


def test_requests_more_than_a_day_late_are_quarantined(spark, tmp_path):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    rows = [
        (1, 7, START_TIME, START_TIME + day, info()),
        (2, 7, START_TIME, START_TIME + day + microsecond, info()),
    ]
    hourly_df = request_log.stream_hourly_latency(
        spark, *prepare_job_paths(tmp_path, request_log=rows * 2)
    )
    assert collect_sorted_rows(hourly_df) == [(START_TIME, "ads", 1, 0, 1.0, 1.0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/too_late"), "request_id"
    ) == [(2,)]


def test_run_calls_follow_link_calls_in_each_batch(spark, tmp_path):
    accounts = [
        (7, account_id, "ads", START_TIME + timedelta(hours=hour))
        for hour, account_id in enumerate("abac")
    ]
    accounts_path, rules_path, output_dir = prepare_job_paths(
        tmp_path, ad_accounts=accounts, account_rules=[(1, "ads", "7", [])]
    )
    add_stream_file(tmp_path / "in", pq.read_table(accounts_path)[:2])
    input_dir = add_stream_file(tmp_path / "in", pq.read_table(accounts_path)[2:])
    rules.stream_account_assignment(
        spark, input_dir, rules_path, output_dir, Pace(max_files=1)
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rule_outbox"),
        "send_order",
        "kind",
        "account_id",
        "n_links",
    ) == [
        (1, "link", "a", None),
        (1, "link", "b", None),
        (2, "run", None, 2),
        (3, "link", "c", None),
        (4, "run", None, 1),
    ]


def test_invalid_listing_pages_are_quarantined_with_reason(spark, tmp_path):
    # The invalid responses are synthetic.
    status_body_pairs = [
        (None, None),
        (503, '{"data": []}'),
        (200, '{"data": ['),
        (200, '{"data": {}}'),
        (200, '{"data": []}'),
    ]
    responses = [
        (response_id, 1, START_TIME, *pair)
        for response_id, pair in enumerate(status_body_pairs)
    ]
    rules.stream_rule_table(
        spark, *prepare_job_paths(tmp_path, rule_responses=responses)
    )
    rejections = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/rejected_responses"),
        "response_id",
        "problem",
    )
    assert [reason for _, reason in rejections] == [
        "no_reply",
        "http_error",
        "malformed_body",
        "no_data_list",
    ]
