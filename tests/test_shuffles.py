"""Tests for shuffle counts on large tables when automatic broadcast joins are disabled."""

import re

import pytest

from residua.jobs import links as link_jobs
from residua.operators import joins, taxonomy
from residua.sources.schemas import TABLE_SCHEMAS
from residua.streaming import links as link_streams
from tests.awkward_tables import EdgeCaseTables
from tests.support import (
    QUERIES,
    assert_tables_equal,
    create_df,
    prepare_job_paths,
    make_poll_row,
    collect_sorted_rows,
    run_sql,
    get_query_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = EdgeCaseTables(seed=2)
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        **{name: getattr(tables, name)() for name in TABLE_SCHEMAS},
    )


def get_shuffle_partitionings(table_pattern: str, plan: str) -> list[str]:
    """Return the partitioning of each exchange above a scan of the table, excluding the small-input repartition."""
    tree, *sections = plan.split("\n\n")
    node_details = {
        re.match(r"\s*\((\d+)\)", section)[1]: section
        for section in sections
        if re.match(r"\s*\(\d+\)", section)
    }
    partitionings, ancestors = [], []
    for indent, name, node_id in re.findall(
        r"^([ :+-]*)(\w+).* \((\d+)\)$", tree, re.MULTILINE
    ):
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < len(indent)]
        if name == "Scan" and re.search(
            rf"/{table_pattern}(\.parquet|/v0)", node_details[node_id]
        ):
            partitionings += [
                node_details[ancestor_id].partition("Arguments: ")[2]
                for _, node_type, ancestor_id in ancestors
                if node_type == "Exchange"
            ]
        ancestors.append((len(indent), name, node_id))
    return [
        partitioning
        for partitioning in partitionings
        if "REPARTITION_BY_NUM" not in partitioning
    ]


@pytest.mark.parametrize(
    "name, table, n_shuffles",
    [
        ("accounts_on_ruled_platforms", "ad_accounts", 0),
        ("accounts_in_scope", "ad_accounts", 0),
        ("assign_accounts", "ad_accounts", 2),
        ("account_assignment_status", "ad_accounts", 3),
        ("analyze_models", "shape_exports", 0),
        ("validate_models", "shape_exports", 1),
        ("extract_requests", "request_log", 1),
        ("hot_request_shapes", "request_log", 1),
    ],
)
def test_shuffle_count(
    spark, data_dir, with_settings, plans_of, name, table, n_shuffles
):
    spark.sparkContext.setJobDescription(f"shuffles of {name}")
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        QUERIES[name](spark, data_dir).collect()
    spark.sparkContext.setJobDescription(None)
    shuffles = [
        partitioning
        for plan in plans_of(f"shuffles of {name}")
        for partitioning in get_shuffle_partitionings(table, plan)
    ]
    assert len(shuffles) == n_shuffles
    assert not any(
        re.match(r"hashpartitioning\(data_source#\d+, \d+\)", partitioning)
        for partitioning in shuffles
    )


@pytest.mark.parametrize(
    "name", ["analyze_models", "account_assignment_status", "missing_accounts"]
)
def test_join_fallback_for_large_lookup_table_gives_same_result(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", 1)
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql(get_query_sql(name), data_dir)
    )


def test_company_filter_is_pushed_down_to_accounts_scan(spark, data_dir, capsys):
    QUERIES["missing_accounts"](spark, data_dir).explain("formatted")
    assert re.search(r"PushedFilters: .*In\(company_id", capsys.readouterr().out)


@pytest.mark.parametrize("max_lookup_rows", [0, 10])
def test_lookup_and_join_classify_duplicate_models_identically(
    spark, monkeypatch, max_lookup_rows
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", max_lookup_rows)
    models_df = create_df(
        spark,
        [(["m", "a", "x", "a", None],)] * 2 + [(None,), (None,), ([],)],
        "fields array<string>",
    )
    classified_df = taxonomy.classify_fields(
        models_df,
        create_df(spark, [("a", "dimension"), ("m", "metric")], "field_taxonomy"),
    )
    assert classified_df.columns == [
        "fields",
        "dimensions",
        "metrics",
        "unknown_fields",
    ]
    expected = [(fields, [], [], []) for fields in (None, None, [])]
    assert (
        collect_sorted_rows(classified_df)
        == expected + [(["m", "a", "x", "a", None], ["a", "a"], ["m"], ["x"])] * 2
    )


@pytest.mark.parametrize(
    "job",
    [
        link_streams.stream_alerts,
        link_jobs.link_alerts,
        link_jobs.refresh_link_archive,
        link_jobs.compact_poll_history,
    ],
    ids=lambda job: job.__name__,
)
def test_single_site_update_does_not_shuffle_other_sites(
    spark, tmp_path, with_settings, plans_of, job
):
    job(
        spark,
        *prepare_job_paths(
            tmp_path,
            page_snapshots=[make_poll_row(f"site{i}", 1, "x") for i in range(50)],
        ),
    )
    with with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    ):
        job(
            spark,
            *prepare_job_paths(
                tmp_path, page_snapshots=[make_poll_row("site7", 2, "y")]
            ),
        )
    plans = [
        plan
        for plan in plans_of()
        if re.search(f"{tmp_path}/out/(link_archive|poll_history)/v00000001", plan)
    ]
    assert any(re.search("BroadcastHashJoin.*LeftAnti", plan) for plan in plans)
    assert [
        partitioning
        for plan in plans
        for partitioning in get_shuffle_partitionings(
            "(link_archive|poll_history)", plan
        )
    ] == []
    archive = collect_sorted_rows(
        link_jobs.read_link_archive(spark, f"{tmp_path}/out/link_archive"),
        "poll_seq",
        "links",
    )
    assert archive == [(1, ["x"])] * 49 + [(2, ["y"])]
