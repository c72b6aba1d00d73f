"""Compare each named query with its DuckDB reference SQL and check its execution plans for anti-patterns.

Planning dominates query runtime on small tables, so the fixtures run several queries concurrently.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from residua.operators import ordering, reuse
from residua.sources.schemas import TABLE_SCHEMAS
from tests.awkward_tables import EdgeCaseTables
from tests.support import (
    QUERIES,
    assert_tables_equal,
    run_sql,
    get_query_sql,
    write_tables,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_query_sql(name)]
END_TO_END_QUERIES = [
    name for name in QUERIES_WITH_SQL if not QUERIES[name].__module__.endswith("_steps")
]
QUERIES_WITH_LOOPS_OR_TOTALS = [
    *QUERIES_WITHOUT_SQL,
    "assignment_summary",
    "attachment_history",
    "stream_alerts",
]
QUERIES_WITH_LOOPS_OR_TOTALS += ["compact_poll_history"]

FORBIDDEN_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python on the executors": r"EvalPython|InPandas",
    "a window without partitions": r"windowspecdefinition\(\S+ (ASC|DESC)",
    "a filter that parses again": r"Condition : .*(from_json|regexp_extract_all)\(",
    "a join that normalises again": r"(Left|Right) keys .*lambdafunction",
}


def run_queries(
    spark, names: list[str], data_dir: str, label: str
) -> dict[str, Future]:
    def run_query(name: str):
        spark.sparkContext.setJobDescription(f"{label} {name}")
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_results(spark, data_root):
    return run_queries(spark, END_TO_END_QUERIES, str(data_root / "sf0.01"), "sample")


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    tables = EdgeCaseTables(seed=1)
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **{name: getattr(tables, name)() for name in TABLE_SCHEMAS},
    )


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, with_settings):
    """Run all queries with large-table plans: auto-broadcast joins are disabled and keys span many blocks."""
    with with_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "BLOCK_BITS", 6)
        patch.setattr(reuse, "BLOCK_BITS", 6)
        return run_queries(spark, list(QUERIES), awkward_dir, "awkward")


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory):
    return run_queries(
        spark,
        QUERIES_WITH_LOOPS_OR_TOTALS,
        write_tables(tmp_path_factory.mktemp("empty")),
        "empty",
    )


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_query_matches_sql_on_sample_tables(sample_results, data_root, name):
    assert_tables_equal(
        sample_results[name].result(),
        run_sql(get_query_sql(name), data_root / "sf0.01"),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_case_tables(awkward_results, awkward_dir, name):
    result = awkward_results[name].result()
    assert result.num_rows > 0
    if name in QUERIES_WITH_SQL:
        assert_tables_equal(result, run_sql(get_query_sql(name), awkward_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_plans_have_no_antipatterns(awkward_results, plans_of, name):
    plans = "\n".join(plans_of(f"awkward {name}"))
    assert plans
    assert [
        violation
        for violation, pattern in FORBIDDEN_PLAN_PATTERNS.items()
        if re.search(pattern, plans)
    ] == []


@pytest.mark.parametrize("name", QUERIES_WITH_LOOPS_OR_TOTALS)
def test_query_handles_empty_tables(empty_results, name):
    expects_one_row = name in ("assignment_summary", "field_latency_effects")
    assert empty_results[name].result().num_rows == expects_one_row
