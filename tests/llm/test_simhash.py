"""Test SimHash grouping against a brute-force pairwise comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from residua.llm import queries
from residua.llm.hamming import compute_pivot_distances, find_spanning_links
from residua.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from residua.operators.components import with_component
from tests.llm.support import (
    collect_multiset,
    read_table_rows,
    with_clashing_columns,
    words,
)


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_components(fingerprints):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 4
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def reference_groups(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    members = defaultdict(list)
    labels = reference_components(fingerprints)
    for row, label in zip(rows, labels):
        members[label] += [] if row[0] is None else [row[0]]
    return [
        (row[0], fingerprint, min(members[label], default=None))
        for row, fingerprint, label in zip(rows, fingerprints, labels)
    ]


def test_pivots_give_lower_bounds_and_prune_most_distant_pairs():
    fingerprints = np.random.default_rng(5).integers(0, 2**64, 400, dtype=np.uint64)
    pivot_distances = compute_pivot_distances(fingerprints)
    bounds = np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2)
    assert (
        bounds <= np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    ).all() and (bounds > 4).mean() > 0.99


@pytest.mark.parametrize("max_cell_size", [100, 1024])
def test_components_match_reference_for_chains_and_dense_cluster(spark, max_cell_size):
    rng = np.random.default_rng(2)

    def flip_random_bits(value, bits, n):
        return value ^ sum(1 << int(bit) for bit in rng.choice(bits, n, replace=False))

    values = rng.integers(0, 2**64, 200, dtype=np.uint64).tolist()
    for index in range(800):
        values.append(flip_random_bits(values[index], 64, rng.choice([3, 4, 4, 5])))
    values = sorted(
        {
            *values,
            *(
                flip_random_bits(values[0], np.arange(0, 64, 2), rng.integers(1, 8))
                for _ in range(800)
            ),
        }
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    distinct_df = spark.createDataFrame(zip(signed_values), "fingerprint bigint")
    roots = dict(
        with_component(
            distinct_df,
            "fingerprint",
            find_spanning_links(distinct_df, 4, max_cell_size),
            "root",
        ).collect()
    )
    labels = reference_components(values)
    assert len(
        {(roots[value], label) for value, label in zip(signed_values, labels)}
    ) == len(set(labels))
    assert len(set(roots.values())) == len(set(labels))


def test_handles_edge_case_rows(odd_docs, odd_rows, with_settings):
    docs = with_clashing_columns(odd_docs)
    expected = reference_groups(odd_rows)
    with with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        groups = find_near_duplicate_groups(docs).collect()
    assert Counter(
        (doc_id, value % 2**64, group) for doc_id, value, group in groups
    ) == Counter(expected)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_multiset(
        deduped_df, *odd_docs.columns
    ) <= Counter(set(odd_rows))
    labels = reference_components([value for _, value, _ in expected])
    canonical_ids = {label: group for label, (_, _, group) in zip(labels, expected)}
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in canonical_ids.values()
    )


def test_empty_input_returns_no_groups(odd_docs):
    assert find_near_duplicate_groups(odd_docs.limit(0)).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in expected
    )
