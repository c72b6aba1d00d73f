"""Tests for link job output, crash recovery and idempotency."""

import pytest

from residua.jobs import links as jobs
from residua.operators import link_watch
from residua.sources.link_archive import read_link_archive
from tests.support import (
    SimulatedCrash,
    prepare_job_paths,
    make_poll_row,
    collect_sorted_rows,
    stop,
)


def read_archive_rows(spark, output_dir):
    return collect_sorted_rows(read_link_archive(spark, f"{output_dir}/link_archive"))


@pytest.mark.parametrize("max_sites", [link_watch.MAX_BROADCAST_SITES, 0])
def test_seeding_overwrites_archive_and_preserves_edge_case_links(
    spark, tmp_path, monkeypatch, max_sites
):
    monkeypatch.setattr(link_watch, "MAX_BROADCAST_SITES", max_sites)
    jobs.seed_link_state(
        spark,
        *prepare_job_paths(tmp_path, page_snapshots=[make_poll_row("earlier", 1, "x")]),
    )
    polls = [
        make_poll_row("a", 9, "later", stored=0),
        *[make_poll_row("a", 4, "it's, [&quot;b&quot;]", "c", "c")] * 2,
        make_poll_row("b", 1),
    ]
    jobs.seed_link_state(spark, *prepare_job_paths(tmp_path, page_snapshots=polls))
    assert read_archive_rows(spark, tmp_path / "out") == [
        ("a", 4, ["""it's, ["b"]""", "c", "c"]),
        ("b", 1, []),
    ]


def test_alert_lists_all_new_links_with_html_escaping(spark, tmp_path):
    polls = [
        make_poll_row("a", 1, "x"),
        make_poll_row("a", 2, "x"),
        make_poll_row("a", 3),
        make_poll_row("a", 4, "x", "?a&amp;b", "x"),
    ]
    alerts_df = jobs.link_alerts(
        spark, *prepare_job_paths(tmp_path, page_snapshots=polls), subject="News"
    )
    anchors = (
        '<a href="x">x</a><br><a href="?a&amp;b">?a&amp;b</a><br><a href="x">x</a>'
    )
    html = f"<html><body><p>Links:<br>{anchors}</p></body></html>"
    assert collect_sorted_rows(alerts_df.drop("action_id")) == [
        ("a", 4, ["x", "?a&b", "x"], "News", html)
    ]


def test_alerts_recover_from_crash_idempotently_and_resume_from_archive(
    spark, tmp_path, monkeypatch
):
    polls = [
        make_poll_row("a", 1, "old", "x"),
        make_poll_row("a", 2, "y"),
        make_poll_row("b", 1, "x"),
        make_poll_row("b", 2),
        make_poll_row("c", 1, "x"),
    ]
    legacy_rows = [("a", "['old']"), ("b", None), ("gone", "['g']")]
    snapshots_path, legacy_path, output_dir = prepare_job_paths(
        tmp_path, page_snapshots=polls, link_archives=legacy_rows
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("residua.files.touch", stop)
        jobs.link_alerts(spark, snapshots_path, output_dir, legacy_path)
    for _ in range(2):
        alerts_df = jobs.link_alerts(spark, snapshots_path, output_dir, legacy_path)
        assert collect_sorted_rows(alerts_df, "site", "poll_seq", "new_links") == [
            ("a", 1, ["x"]),
            ("a", 2, ["y"]),
        ]
    assert read_archive_rows(spark, output_dir) == [
        ("a", 2, ["y"]),
        ("b", 2, []),
        ("c", 1, ["x"]),
        ("gone", None, ["g"]),
    ]

    next_batch_path, _ = prepare_job_paths(
        tmp_path,
        page_snapshots=[make_poll_row("a", 3, "y"), make_poll_row("b", 3, "x")],
    )
    assert collect_sorted_rows(
        jobs.link_alerts(spark, next_batch_path, output_dir, legacy_path),
        "site",
        "poll_seq",
    ) == [("a", 1), ("a", 2), ("b", 3)]


def test_archive_upsert_ignores_replayed_and_stale_polls(spark, tmp_path):
    polls = [make_poll_row("a", 5), make_poll_row("b", 5, "x")]
    legacy_rows = [("a", "['o']"), ("c", None)]
    snapshots_path, legacy_path, output_dir = prepare_job_paths(
        tmp_path, page_snapshots=polls, link_archives=legacy_rows
    )
    assert collect_sorted_rows(
        jobs.refresh_link_archive(spark, snapshots_path, output_dir, legacy_path)
    ) == [
        ("a", 5, [], "replaced"),
        ("b", 5, ["x"], "inserted"),
        ("c", None, None, "kept"),
    ]
    original_rows = read_archive_rows(spark, output_dir)
    for rerun_path in (
        snapshots_path,
        prepare_job_paths(tmp_path, page_snapshots=[make_poll_row("a", 4, "older")])[0],
    ):
        jobs.refresh_link_archive(spark, rerun_path, output_dir, legacy_path)
        assert read_archive_rows(spark, output_dir) == original_rows
