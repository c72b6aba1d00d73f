"""Test passage deduplication against a brute-force sliding-window scan."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from residua.llm import queries, substrings
from residua.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import read_table_rows, with_clashing_columns, words


def brute_force_removed_positions(rows, window):
    """Return the word positions to remove for each distinct (doc_id, text) pair."""
    seen, removed = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens, removed[doc_id, text] = words(text), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed[doc_id, text].update(range(start, start + window))
            seen.add(ngram)
    return removed


def get_remaining_words(text, removed_positions):
    return [
        word
        for position, word in enumerate(words(text))
        if position not in removed_positions
    ]


def assert_matches_brute_force(docs, rows, window):
    removed = brute_force_removed_positions(rows, window)
    result = remove_repeated_passages(
        docs.withColumn("original", docs.text), window
    ).collect()
    assert Counter((row.doc_id, row.original) for row in result) == Counter(rows)
    for row in result:
        expected = removed[row.doc_id, row.original]
        assert [
            position for start, end in row.removed for position in range(start, end)
        ] == sorted(expected)
        assert (row.n_words, row.n_removed) == (len(words(row.original)), len(expected))
        assert words(row.text) == get_remaining_words(row.original, expected)
        assert expected or row.text == row.original
    assert any(removed.values())


def test_difference_covers_generate_every_residue():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_matches_brute_force_across_passage_offsets_and_lengths(spark, window):
    rng, texts = Random(window), []

    def generate_words(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    for offset in range(32):
        for length in (window - 1, window, window + 7):
            passage = generate_words(length)
            texts += [
                generate_words(rng.randrange(70))
                + passage
                + generate_words(offset % 3),
                generate_words(offset) + passage,
            ]
    texts += [rng.choices("ab", weights=(9, 1), k=200) for _ in range(10)]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    assert_matches_brute_force(
        spark.createDataFrame(rows, "doc_id bigint, text string"), rows, window
    )


def test_handles_edge_case_rows(odd_docs, odd_rows, with_settings):
    with with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_matches_brute_force(
            with_clashing_columns(odd_docs), [row[:2] for row in odd_rows], 20
        )
    assert remove_repeated_passages(odd_docs.limit(0)).isEmpty()


def test_large_bitmask_tables_fall_back_to_sort_merge_join(
    odd_docs, odd_rows, plans_of, monkeypatch
):
    monkeypatch.setattr(substrings, "MAX_HASHED_BYTES", 0)
    odd_docs.sparkSession.sparkContext.setJobDescription("large marks")
    try:
        assert_matches_brute_force(odd_docs, [row[:2] for row in odd_rows], 20)
    finally:
        odd_docs.sparkSession.sparkContext.setJobDescription(None)
    plans = "".join(plans_of("large marks"))
    assert "SortMergeJoin" in plans and "HashJoin" not in plans


def test_exact_duplicate_texts_skip_window_hashing(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(30))
    n_windows = spark.sparkContext.accumulator(0)
    original_windows = substrings._PassageDeduplicator.windows

    def windows_spy(deduplicator, batches):
        for batch in original_windows(deduplicator, batches):
            n_windows.add(len(batch))
            yield batch

    monkeypatch.setattr(substrings._PassageDeduplicator, "windows", windows_spy)
    rows = [(doc_id, text) for doc_id in (9, None, 4, 7, 7, None)] + [
        (1, None),
        (2, None),
        (3, ""),
        (4, "short"),
    ]
    assert_matches_brute_force(
        spark.createDataFrame(rows, "doc_id bigint, text string"), rows, 20
    )
    assert n_windows.value == 11


def test_positions_to_bitmasks_shuffles_once(spark, capsys):
    positions_df = spark.range(1000).selectExpr(
        "id % 7 AS id", "int(id % 2) AS variant", "int(id) AS position"
    )
    substrings._positions_to_bitmasks(positions_df).explain()
    assert len(re.findall(r"\bExchange\b", capsys.readouterr().out)) == 1


def test_preserves_whitespace_in_remaining_text(spark):
    docs = spark.createDataFrame(
        [(1, "a b c"), (2, "Title\n\n  x a\tb  c y\nz")], "doc_id int, text string"
    )
    assert (
        remove_repeated_passages(docs, 3).filter("doc_id = 2").first().text
        == "Title\n\n  x y\nz"
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(words(text)),
            len(removed),
            sha256(" ".join(get_remaining_words(text, removed)).encode()).hexdigest(),
        )
        for (doc_id, text), removed in brute_force_removed_positions(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 20
        ).items()
    ]
    assert (
        sorted(queries.deduplicated_passages(spark, sample_dir).collect()) == expected
    )
