"""Test set joins, connected components, closed itemsets and greedy selection against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from residua.operators import components, itemsets, selection, set_joins
from tests.support import create_df, collect_sorted_rows

SETS_SCHEMA = "set_id bigint, data_source string, fields array<string>"


def generate_similar_sets(seed: int, count: int) -> list[tuple]:
    """Generate distinct field sets, mostly by mutating earlier ones. Base sets have 1 to 60 fields."""
    rng = random.Random(seed)
    vocabulary = [f"f{i}" for i in range(90)]
    sets = []
    while len(sets) < count:
        if sets and rng.random() < 0.8:
            source, fields = rng.choice(sets)
            fields ^= set(
                rng.sample(sorted(fields) + vocabulary[:8], rng.choice([1, 1, 2, 5]))
            )
        else:
            size = rng.choice([1, 2, 4, 5, 9, 15, 17, 30, 60])
            source, fields = rng.choice("aab"), frozenset(
                rng.sample(vocabulary[: size + 12], size)
            )
        if fields and (source, fields) not in sets:
            sets.append((source, fields))
    return [(set_id, source, fields) for set_id, (source, fields) in enumerate(sets)]


def create_sets_df(spark, sets):
    return create_df(
        spark,
        [(set_id, source, sorted(fields)) for set_id, source, fields in sets],
        SETS_SCHEMA,
    )


def ids(pairs_df):
    return collect_sorted_rows(
        pairs_df.selectExpr("small.set_id AS small", "large.set_id AS large")
    )


def find_matching_id_pairs(left, right, predicate):
    return [
        (small_id, large_id)
        for small_id, small_source, small in left
        for large_id, large_source, large in right
        if small_source == large_source and predicate(small, large)
    ]


@pytest.mark.parametrize("crowded", [256, 3])
def test_subset_pairs_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(set_joins, "CROWDED", crowded)
    sets = generate_similar_sets(1, 400)
    pairs_df = set_joins.find_subset_pairs(
        create_sets_df(spark, sets), create_sets_df(spark, sets[::2])
    )
    assert ids(pairs_df) == find_matching_id_pairs(sets, sets[::2], frozenset.issubset)


def test_smallest_superset_is_found_despite_signature_false_positives(spark):
    """Thousands of fields saturate a set's bit signature, making it a candidate superset of any set."""
    filler = {f"filler{i}" for i in range(3000)}
    small_sets = [(1, "a", {"x", "y"}), (2, "a", {"x"}), (3, "a", {"x", "z"})]
    large_sets = [
        {"x"},
        {"y"},
        {"z"},
        {"x", "y", "v", "w"},
        {"x", "y", "v"},
        {"x", "y", "w"},
    ]
    large_sets = [
        (set_id, "a", fields | filler) for set_id, fields in enumerate(large_sets)
    ]
    supersets_df = set_joins.find_smallest_supersets(
        create_sets_df(spark, small_sets), create_sets_df(spark, large_sets)
    )
    assert collect_sorted_rows(supersets_df) == [(1, 3003, 4), (2, 3001, 0)]


@pytest.mark.parametrize("bound", [0.8, 0.5])
def test_jaccard_similarity_pairs_match_brute_force(spark, bound):
    sets = generate_similar_sets(2, 400)
    actual = ids(set_joins.find_similar_pairs(create_sets_df(spark, sets), bound))
    similar_pairs = find_matching_id_pairs(
        sets,
        sets,
        lambda a, b: Fraction(len(a & b), len(a | b)) >= Fraction(str(bound)),
    )
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        (a, b) for a, b in similar_pairs if a < b
    ]


def test_one_field_extensions_match_brute_force(spark):
    sets = generate_similar_sets(3, 400)
    expected = find_matching_id_pairs(
        sets, sets, lambda small, large: small < large and len(large - small) == 1
    )
    assert (
        ids(set_joins.find_one_field_extensions(create_sets_df(spark, sets)))
        == expected
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = list(zip(range(200), range(1, 201))) + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, leaf) for leaf in range(2000, 2300)] + [(9000, 9000)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            components.connected_components(
                create_df(spark, edges * 2, "a bigint, b bigint")
            )
        )
        == expected
    )


def mine_frequent_itemsets(spark, baskets):
    request_counts = Counter(
        tuple(sorted({"date", "account_id", *basket})) for basket in baskets
    )
    schema = "fields array<string>, n_requests bigint"
    return collect_sorted_rows(
        itemsets.frequent_field_sets(
            create_df(spark, list(request_counts.items()), schema)
        )
    )


def test_closed_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        sorted(set(rng.choices("abcdefghijkl", range(12, 0, -1), k=rng.randrange(7))))
        for _ in range(700)
    ]
    support = Counter(
        subset
        for basket in baskets
        for size in range(1, 7)
        for subset in combinations(basket, size)
    )
    frequent = {
        frozenset(subset): count for subset, count in support.items() if count >= 7
    }
    closed = [
        (sorted(subset), count, count / 700)
        for subset, count in frequent.items()
        if not any(
            subset < superset and count == superset_count
            for superset, superset_count in frequent.items()
        )
    ]
    assert mine_frequent_itemsets(spark, baskets) == sorted(closed)


def test_frequent_wide_request_yields_one_closed_itemset(spark):
    wide_fields = sorted(f"w{i}" for i in range(200))
    baskets = [["x", *wide_fields]] * 3 + [["x", *wide_fields[:70]]] * 2 + [["x"]] * 5
    assert mine_frequent_itemsets(spark, baskets) == sorted(
        [
            ([*wide_fields, "x"], 3, 0.3),
            ([*wide_fields[:70], "x"], 5, 0.5),
            (["x"], 10, 1.0),
        ]
    )


@pytest.mark.parametrize("shortlist, n_models", [(16, 300), (3, 40)])
def test_greedy_selection_matches_brute_force(spark, monkeypatch, shortlist, n_models):
    monkeypatch.setattr(selection, "SHORTLIST", shortlist)
    rng = random.Random(6)
    models = [
        (source, sorted(fields), rng.choice([10, 60]), rng.choice([0, 0, 6, 6, 9]))
        for _, source, fields in generate_similar_sets(7, n_models)
    ]
    candidates = [
        (source, fields)
        for source, fields, n_requests, n_slow in models
        if n_requests > 50 and n_slow > 5
    ]
    uncovered, expected, total_gain = models, [], 0
    while len(expected) < 20:
        scored_candidates = []
        for source, fields in candidates:
            covered = [
                model
                for model in uncovered
                if model[0] == source and set(model[1]) <= set(fields)
            ]
            scored_candidates.append(
                (-sum(model[3] for model in covered), source, fields, covered)
            )
        negated_gain, source, fields, covered = min(scored_candidates)
        if negated_gain == 0:
            break
        total_gain -= negated_gain
        expected.append(
            (len(expected) + 1, source, fields, -negated_gain, len(covered), total_gain)
        )
        uncovered = [model for model in uncovered if model not in covered]
    demand_df = create_df(
        spark,
        models,
        "data_source string, fields array<string>, n_requests bigint, n_slow bigint",
    )
    assert collect_sorted_rows(selection.greedy_cache_selection(demand_df)) == expected
