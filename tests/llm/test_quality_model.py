"""Tests for the quality classifier on held-out labels and edge-case rows."""

import numpy as np
import pyarrow as pa

from residua.llm import queries
from residua.llm.quality_model import (
    document_statistics,
    fit_quality_model,
    with_quality_score,
)
from tests.llm.support import collect_multiset, read_table_rows, with_clashing_columns


def test_document_statistics_match_expected_values_regardless_of_batch():
    text = "a a B.\na a B.\n\n12"
    single = document_statistics(pa.array([text]))
    batched = document_statistics(pa.array(["a", None, text, "12 x"]))
    assert all(
        batched[name][2] == single[name][0] and np.isfinite(batched[name]).all()
        for name in single
    )
    expected = {
        "repeated_words": 4 / 7,
        "top_word": 4 / 7,
        "doubled_words": 2 / 7,
        "repeated_pairs": 2 / 6,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
        "digits": 2 / len(text),
    }
    assert {name: single[name][0] for name in expected} == expected


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, sample_dir).collect()
    assert len(scored) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label, min_recall in ((1, 0.97), (0, 0.85)):
        class_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_held_out_labels_do_not_affect_model(spark, sample_dir, tmp_path):
    flip_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) as quality"
    )
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flip_label_expr
    )
    labels.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    baseline, retrained = (
        queries.fit_quality_model_with_holdout(docs, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert (baseline.value == retrained.value).all() and (
        baseline.threshold == retrained.threshold
    ).all()


def test_edge_case_rows_and_labels(spark, odd_docs, odd_rows):
    rows = [
        *((doc_id, 1) for doc_id in range(30)),
        (40, 0),
        (41, 0),
        (48, 0),
        (48, 1),
        (None, 1),
        (31, None),
        (999, 0),
    ]
    docs = with_clashing_columns(odd_docs)
    scored = with_quality_score(
        docs,
        fit_quality_model(
            docs, spark.createDataFrame(rows, "doc_id long, quality int")
        ),
    )
    assert collect_multiset(scored, *odd_docs.columns) == collect_multiset(odd_docs)
    scores = collect_multiset(scored, "text", "score")
    score_by_text = dict(scores.keys())
    assert (
        len(score_by_text) == len(scores)
        and score_by_text[None] == score_by_text[""] < score_by_text[odd_rows[0][1]]
    )


def test_empty_tables(spark, odd_docs):
    model = fit_quality_model(
        odd_docs.limit(0), spark.sql("select 1L doc_id, 1 quality")
    )
    assert set(collect_multiset(with_quality_score(odd_docs, model), "score")) == {
        (0.5,)
    }
    assert with_quality_score(odd_docs.limit(0), model).isEmpty()
