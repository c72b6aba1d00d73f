"""Tests for the filter audit against sequential filtering and a SQL reference implementation."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from residua.llm import queries, queries_sql
from residua.llm.filter_audit import (
    Filters,
    audit_filter_orders,
    compute_failure_masks,
    count_by_mask,
)
from tests.llm.support import collect_multiset, run_corpus_sql, with_clashing_columns
from tests.support import assert_tables_equal


def apply_filters_sequentially(docs, filter_names):
    """Return the expected audit rows for every filter order. ``docs`` holds (failed filter names, flagged) pairs."""
    rows, removal_counts = [], Counter()
    for order in permutations(filter_names):
        remaining, already_removed = docs, []
        for step, name in enumerate(order, start=1):
            removed, redundant = (
                [doc for doc in group if name in doc[0]]
                for group in (remaining, already_removed)
            )
            remaining, already_removed = [
                doc for doc in remaining if name not in doc[0]
            ], already_removed + removed
            n_unique = sum(failures == {name} for failures, _ in docs)
            n_flagged = sum(flag for _, flag in removed)
            rows.append(
                (
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    len(redundant),
                    n_unique,
                    n_flagged,
                )
            )
            removal_counts[name] += len(removed)
    return [(*row, removal_counts[row[0][row[1] - 1]]) for row in rows]


def test_audit_matches_sequential_filtering_for_every_order(spark):
    rng = Random(0)
    rows = [
        (n, "".join(rng.choices("xyz..", k=4)), rng.choice(["hot", "hot", "cold"]))
        for n in range(400)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    filters = Filters(
        {letter: col("text").contains(letter) for letter in "zxy"}, copies="c"
    )
    labels_df = spark.range(0, 900).selectExpr(
        "id % 300 doc_id", "nullif(id % 3, 1) = 0 flag"
    )
    audit_df = audit_filter_orders(
        count_by_mask(
            compute_failure_masks(docs_df, filters), labels_df, flagged=col("flag")
        ),
        filters,
    )

    first_ids = {text: doc_id for doc_id, text, _ in reversed(rows)}
    expected = []
    for group in ("hot", "cold"):
        group_docs = [
            (doc_id, text + "c" * (first_ids[text] < doc_id))
            for doc_id, text, source in rows
            if source == group
        ]
        filter_results = [
            (set(text) - {"."}, doc_id < 300 and doc_id % 3 == 0)
            for doc_id, text in group_docs
        ]
        expected += [
            (group, *row) for row in apply_filters_sequentially(filter_results, "cxyz")
        ]
    assert collect_multiset(audit_df) == Counter(expected)


def test_duplicate_filter_flags_same_text_with_higher_doc_id(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a", "s"),
        (3, "a", "t"),
        (None, "a", "s"),
        (4, "a", "t"),
        (5, "A", "s"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    expected = [
        (1, "", 0),
        (2, "", 1),
        (3, "s", 0),
        (3, "t", 0),
        (None, "s", 0),
        (4, "t", 1),
        (5, "s", 0),
    ]
    assert collect_multiset(
        compute_failure_masks(
            docs_df.selectExpr("*", "1 mask", "2 part"), Filters({}, copies="E")
        )
    ) == Counter(expected)


def test_recursive_cte_is_not_capped_by_row_limit(spark, with_settings, plans_of):
    filters = Filters({"A": col("doc_id") % 2 == 0, "B": lit(None), "C": lit(True)})
    counts_df = count_by_mask(
        compute_failure_masks(
            spark.range(50).selectExpr("id doc_id", "string(id) source"), filters
        )
    )
    spark.sparkContext.setJobDescription("audit")
    with with_settings({"spark.sql.cteRecursionRowLimit": "100"}):
        assert audit_filter_orders(counts_df, filters).count() == 50 * 6 * 3
    spark.sparkContext.setJobDescription(None)
    assert any("UnionLoop" in plan for plan in plans_of("audit"))


@pytest.mark.parametrize(
    "letters, copies",
    [([], None), (["AB"], None), ("A", "A"), ("'", None), ("ABCDEFGH", "I")],
)
def test_rejects_invalid_filter_names(spark, letters, copies):
    with pytest.raises(ValueError, match="single letters"):
        Filters(dict.fromkeys(letters, lit(True)), copies)


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_corpus_sql(
        queries_sql.FILTER_INTERACTIONS, sample_dir, "documents", "labels"
    )
    assert_tables_equal(queries.filter_interactions(spark, sample_dir), expected)


@pytest.mark.parametrize("n_rows, n_parts", [(0, 0), (1000, 5)])
def test_matches_reference_sql_on_edge_case_rows_and_empty_input(
    spark, odd_docs, tmp_path, n_rows, n_parts
):
    with_clashing_columns(odd_docs).limit(n_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels_df = spark.range(90).selectExpr(
        "nullif(id % 60, 7) doc_id", "nullif(id % 3, 2) quality", "id % 7 toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    expected = run_corpus_sql(
        queries_sql.FILTER_INTERACTIONS, tmp_path, "documents", "labels"
    )
    assert expected.num_rows == 600 * n_parts
    assert_tables_equal(queries.filter_interactions(spark, str(tmp_path)), expected)
