"""Tests for link lifetimes on edge-case polls, and the number of scans needed to compute them."""

import re
from datetime import timedelta

import pytest

from residua.operators import link_history, link_watch, ordering
from tests.support import (
    START_TIME,
    create_df,
    page,
    make_poll_row,
    collect_sorted_rows,
)

LIFETIME_COLUMNS = ["site", "href", "first_seq", "last_seq", "n_polls", "gone_at"]


def lifetimes(spark, snapshots):
    return link_history.link_lifetimes(
        link_watch.distinct_polls(create_df(spark, snapshots, "page_snapshots"))
    )


@pytest.mark.parametrize(
    "block_bits", [ordering.BLOCK_BITS, 2], ids=["whole sites", "blocks"]
)
def test_computes_lifetimes_for_edge_case_polls_in_three_scans(
    spark, monkeypatch, with_settings, plans_of, block_bits
):
    monkeypatch.setattr(ordering, "BLOCK_BITS", block_bits)
    snapshots = [
        make_poll_row("a", 1, "x", "x"),
        make_poll_row("a", 2, "x", "y"),
        make_poll_row("a", 2, "x", "y"),
        make_poll_row("a", 3),
    ]
    snapshots += [
        make_poll_row("a", 4, "y"),
        ("a", 5, START_TIME, START_TIME, 500, None),
        make_poll_row("a", 6, "y"),
        make_poll_row("a", 13, "x", "y"),
    ]
    snapshots += [
        make_poll_row("blank", 1),
        make_poll_row("once", 7, "z"),
        make_poll_row(None, 1, "x"),
    ]
    spark.sparkContext.setJobDescription(
        description := f"lifetimes in blocks of {block_bits} bits"
    )
    with with_settings({"spark.sql.maxMetadataStringLength": "999"}):
        lifetime_rows = collect_sorted_rows(
            lifetimes(spark, snapshots), *LIFETIME_COLUMNS
        )
    spark.sparkContext.setJobDescription(None)
    assert lifetime_rows == [
        ("a", "x", 1, 2, 2, START_TIME + timedelta(minutes=4)),
        ("a", "x", 13, 13, 1, None),
        ("a", "y", 2, 13, 4, None),
        ("once", "z", 7, 7, 1, None),
    ]
    plans = plans_of(description)
    polls_location = re.search(r"residua[-_]\w+", plans[0])[0]
    scans = [scan for plan in plans for scan in re.findall(r"Location: .*", plan)]
    assert sum(polls_location in scan for scan in scans) == 3


def test_null_poll_seq_yields_null_lifetime_start(spark):
    snapshots = [
        ("a", None, START_TIME, START_TIME, 200, page("x")),
        make_poll_row("a", 1, "x", "y"),
    ]
    assert collect_sorted_rows(lifetimes(spark, snapshots), *LIFETIME_COLUMNS) == [
        ("a", "x", None, 1, None, None),
        ("a", "y", 1, 1, 1, None),
    ]


def test_empty_input_returns_no_lifetimes(spark):
    assert lifetimes(spark, []).isEmpty()
