"""Tests for compacting polls into spans: incremental loads, late-arriving polls, crash recovery and alert replay."""

import pyarrow.parquet as pq
import pytest

from residua.jobs import links as jobs
from residua.sources.link_archive import read_link_archive
from residua.sources.tables import Retention
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    add_stream_file,
    discard,
    prepare_job_paths,
    make_poll_row,
    collect_sorted_rows,
    run_sql,
    get_query_sql,
    stop,
)

SPAN_COLUMNS = ("site", "first_seq", "last_seq", "n_polls", "links")


def count_versions(tmp_path):
    return [
        len(list((tmp_path / "out" / table).iterdir()))
        for table in ("poll_history", "link_archive")
    ]


def test_out_of_order_batches_match_full_load_history_and_alerts(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    output_dir = str(tmp_path / "out")
    retention = Retention(1, on_superseded=discard)
    snapshots = pq.read_table(data_dir / "page_snapshots.parquet")
    for batch_id, remainders in enumerate([(0, 1, 2), (2, 3)]):
        batch_path = add_stream_file(
            tmp_path / f"load{batch_id}",
            snapshots.filter([n % 4 in remainders for n in range(snapshots.num_rows)]),
        )
        history_df = jobs.compact_poll_history(
            spark, batch_path, output_dir, retention=retention
        )
    assert_tables_equal(
        history_df, run_sql(get_query_sql("compact_poll_history"), data_dir)
    )
    assert_tables_equal(
        jobs.replay_alerts(spark, output_dir),
        run_sql(get_query_sql("alert_digest"), data_dir),
    )
    archive_df = read_link_archive(spark, f"{output_dir}/link_archive")
    assert_tables_equal(
        archive_df,
        run_sql(get_query_sql("write_link_archive"), data_dir).select(
            archive_df.columns
        ),
    )
    assert count_versions(tmp_path) == [1, 1]


def test_late_poll_splits_span_despite_crash_and_rerun_is_noop(spark, tmp_path):
    jobs.import_link_archives(
        spark, *prepare_job_paths(tmp_path, link_archives=[("gone", "['g']")])
    )
    polls = [
        *(make_poll_row("a", seq, "x", "y") for seq in (1, 2, 5, 9)),
        make_poll_row("b", 1),
        make_poll_row("b", 3),
    ]
    jobs.compact_poll_history(spark, *prepare_job_paths(tmp_path, page_snapshots=polls))

    late_batch_paths = prepare_job_paths(
        tmp_path,
        page_snapshots=[
            make_poll_row("a", 3, "y", "x"),
            polls[1],
            make_poll_row("a", 7, "x", "y"),
        ],
    )
    with pytest.raises(SimulatedCrash):
        jobs.compact_poll_history(
            spark, *late_batch_paths, retention=Retention(1, on_superseded=stop)
        )
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.compact_poll_history(spark, *late_batch_paths), *SPAN_COLUMNS
        ) == [
            ("a", 1, 2, 2, ["x", "y"]),
            ("a", 3, 3, 1, ["y", "x"]),
            ("a", 5, 9, 3, ["x", "y"]),
            ("b", 1, 3, 2, []),
        ]
        assert count_versions(tmp_path) == [3, 3]
    archive_rows = collect_sorted_rows(
        read_link_archive(spark, f"{tmp_path}/out/link_archive")
    )
    assert archive_rows == [("a", 9, ["x", "y"]), ("b", 3, []), ("gone", None, ["g"])]
