"""Test exact top-k search against a brute-force reference implementation."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from residua.llm import queries
from residua.llm.kd_tree import KDTree
from residua.llm.search import quantize, top_inner_products
from tests.llm.support import read_table_rows, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def search(vectors, query_filter="true", **options):
    query_vectors = vectors.filter(query_filter).withColumnRenamed("vec_id", "query_id")
    return sorted(top_inner_products(query_vectors, vectors, **options).collect())


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=80),
    st.integers(1, 8),
)
def test_kd_tree_matches_brute_force_with_many_ties(points, k):
    ids = np.random.default_rng(0).permutation(len(points))
    query_ids = np.arange(len(points))
    actual = KDTree(ids, np.array(points), leaf_size=3).nearest(
        np.array(points)[np.argsort(ids)], k, skip_ids=query_ids
    )
    expected = brute_force_top_k(dict(zip(ids, points)), query_ids, k)
    assert list(zip(*actual)) == [
        (query_id, -score, vec_id) for query_id, _, vec_id, score in expected
    ]


def test_kd_tree_visits_few_leaves_in_low_dimensions():
    class AccessTrackingDict(dict):
        def __getitem__(self, node):
            visited.append(node)
            return super().__getitem__(node)

    visited = []
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    tree = KDTree(np.arange(len(points)), points, leaf_size=20)
    tree._leaves = AccessTrackingDict(tree._leaves)
    tree.nearest(points[:1], 10)
    assert 0 < len(visited) < len(tree._leaves) / 20


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    points = np.random.default_rng(1).integers(-9, 9, (600, 6))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    actual = search(
        spark.createDataFrame(vectors.items(), VECTORS_SCHEMA),
        "vec_id % 20 = 0",
        shard_size=40,
        block_size=8,
    )
    assert actual == list(brute_force_top_k(vectors, range(0, 600, 20), 10))


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], -4: [0, 0, 5], 5: [2**40, -(2**40)]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (2, [7]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
    ]
    vectors = with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert search(vectors) == list(brute_force_top_k(valid_vectors, valid_vectors, 10))
    assert search(vectors, "false") == search(vectors.limit(0)) == []


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = {vec_id: [2**30, vec_id] for vec_id in range(1, 6)}
    assert search(spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)) == list(
        brute_force_top_k(vectors, vectors, 10)
    )


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        spark.createDataFrame(rows, "embedding array<float>")
        .select(quantize("embedding"))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1], [], None, None, None, None]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert sorted(queries.nearest_embeddings(spark, sample_dir).collect()) == list(
        expected
    )
