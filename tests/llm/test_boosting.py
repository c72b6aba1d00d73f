"""Tests for the gradient-boosted trees and the helpers shared by several operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from residua.llm.boosting import N_BINS, _find_best_splits, fit_forest
from residua.llm.frames import bounded_sample, with_running_total
from residua.llm.texts import Words, slice_bounds, split_words
from tests.llm.support import collect_multiset, words


def test_best_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, N_BINS, (5, 300)).astype(np.uint8)
    nodes = rng.integers(0, 4, 300)
    gradients = rng.normal(size=300)
    hessians = rng.random(300)

    def compute_gain(node, feature, split_bin):
        child_masks = [
            (nodes == node) & mask
            for mask in (bins[feature] <= split_bin, bins[feature] > split_bin)
        ]
        return sum(
            gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
            for mask in child_masks
        )

    for node, split in enumerate(
        zip(*_find_best_splits(bins, nodes, 4, gradients, hessians, 1.0))
    ):
        best_gain = max(
            compute_gain(node, feature, split_bin)
            for feature in range(5)
            for split_bin in range(N_BINS)
        )
        assert compute_gain(node, *split) == pytest.approx(best_gain)


@pytest.mark.parametrize("row_share", [1, 0.2])
def test_forest_learns_feature_interaction_and_matches_tree_traversal(row_share):
    features = np.random.default_rng(0).normal(size=(6000, 5)).astype(np.float32)
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)).astype(float)
    forest = fit_forest(features[:5000], labels[:5000], row_share=row_share)
    assert (
        (forest.probabilities(features[5000:]) > 0.5) == labels[5000:]
    ).mean() > 0.96

    def get_leaf_value(tree, row):
        node = 1
        while node < forest.value.shape[1] // 2:
            node = 2 * node + (
                row[forest.feature[tree, node]] > forest.threshold[tree, node]
            )
        return forest.value[tree, node]

    expected = [
        forest.bias
        + sum(get_leaf_value(tree, row) for tree in range(len(forest.value)))
        for row in features[:50]
    ]
    assert np.allclose(forest.margins(features[:50]), expected)


def test_forest_handles_empty_and_single_class_training_data():
    features = np.arange(60.0).reshape(20, 3)
    assert (
        fit_forest(np.zeros((0, 0)), np.zeros(0)).probabilities(features) == 0.5
    ).all()
    assert (fit_forest(features, np.ones(20)).probabilities(features) > 0.9).all()


def test_spark_and_arrow_word_tokenization_match(odd_docs):
    texts, spark_words = zip(*odd_docs.select("text", split_words("text")).collect())
    assert list(spark_words) == [words(text) for text in texts]
    arrow_words = Words.split(pa.array(texts)[1:])
    assert arrow_words.values.to_pylist() == [
        word for doc_words in spark_words[1:] for word in doc_words
    ]
    assert arrow_words.counts.tolist() == [
        len(doc_words) for doc_words in spark_words[1:]
    ]


def test_slice_bounds_cover_all_rows_regardless_of_size():
    assert list(slice_bounds(np.array([0, 4, 4, 100, 0, 1]), 8)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_running_total_spans_range_partitions(spark, with_settings):
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(
            spark.range(1000).withColumn("n", col("id") % 7), ["id"], "n", "total"
        )
        assert [row.total for row in sorted(totals_df.collect())] == list(
            accumulate(i % 7 for i in range(1000))
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_multiset(bounded_sample(spark.range(0, 50_000, 1, n), ["id"], 300))
        for n in (1, 7)
    )
    assert sample_a == sample_b and sample_a.total() == 300
