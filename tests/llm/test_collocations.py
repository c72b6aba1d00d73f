"""Tests for phrase counts and collocations against Python and SQL reference implementations."""

import re
import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from residua.llm import pair_tiles, phrase_counts, queries, queries_sql
from residua.llm.collocations import score_phrases, top_collocations, find_weakest_split
from residua.llm.phrase_counts import count_phrases
from tests.llm.support import collect_multiset, run_corpus_sql, with_clashing_columns
from tests.support import assert_tables_equal

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_scores(texts, min_count, max_words):
    counts = Counter()
    for segment in re.split(
        r"[.,;:!?\x0A-\x0D]",
        ".".join(filter(None, texts)).translate(ASCII_LOWERCASE_TABLE),
    ):
        words = tuple(re.findall(r"[^\x20\x09]+", segment))
        counts.update(
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        )
    n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    candidates = {
        phrase
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= min_count
    }
    subphrases = (
        (phrase, phrase[i : i + n])
        for phrase in candidates
        for n in range(len(phrase))
        for i in range(len(phrase))
    )
    for phrase in candidates - {
        sub for parent, sub in subphrases if 100 * counts[parent] >= 80 * counts[sub]
    }:
        split_counts = [
            (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
        ]
        scores = [2_000_000 * counts[phrase] // sum(pair) for pair in split_counts]
        yield " ".join(phrase), counts[phrase], *split_counts[
            scores.index(min(scores))
        ], n_words, min(scores)


def reference_top_collocations(rows, min_count, max_words, per_lang):
    for lang in {lang or "und" for lang, _ in rows}:
        scored = reference_scores(
            [text for doc_lang, text in rows if (doc_lang or "und") == lang],
            min_count,
            max_words,
        )
        top_rows = sorted(scored, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
            :per_lang
        ]
        yield from ((lang, rank, *row) for rank, row in enumerate(top_rows, start=1))


@pytest.mark.parametrize("n_pairs", [0, 1, 60_000])
def test_dense_and_sparse_tile_counts_match_counter(n_pairs):
    left, right = np.random.default_rng(0).zipf(1.15, (2, n_pairs)).clip(max=2**31) - 1
    right[::2] += 700 * (right[::2] < 700)
    addresses, counts = pair_tiles.count_pairs(
        pair_tiles.encode_pair_addresses(left, right)
    )
    assert sorted(
        zip(zip(*pair_tiles.decode_pair_addresses(addresses)), counts)
    ) == sorted(Counter(zip(left, right)).items())


def test_only_sparse_tile_pairs_are_sorted(monkeypatch):
    sorted_sizes, unique = [], np.unique
    monkeypatch.setattr(
        np,
        "unique",
        lambda pairs, **kwargs: sorted_sizes.append(len(pairs))
        or unique(pairs, **kwargs),
    )
    ranks = np.r_[np.arange(20_000) % 200, 5000, 9000]
    pair_tiles.count_pairs(pair_tiles.encode_pair_addresses(ranks, ranks))
    assert sorted_sizes == [2]


def test_matches_reference_with_many_blocks_skewed_words_and_ties(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 300)
    rng = Random(0)
    fragments = [
        *"aaaaAbcé😀ＡÉ",
        "new york city hall",
        "York City",
        "a\x1fb",
        "\xa0",
        "a\0",
        "\t",
        *".,;:!?\n\v\f\r",
    ]
    rows = [
        (
            rng.choice(["en", "en", "und", None]),
            " ".join(rng.choices(fragments, k=n % 40)),
        )
        for n in range(300)
    ]
    rows += [
        ("de", "ja " * 500),
        ("fr", "rare words only"),
        ("es", "si. si. si. si. si"),
    ]
    docs_df = spark.createDataFrame(rows, "lang string, text string")
    top_df = top_collocations(
        score_phrases(count_phrases(docs_df, min_count=3, max_words=5)), per_lang=150
    )
    assert collect_multiset(top_df) == Counter(
        reference_top_collocations(rows, 3, 5, 150)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_rows):
    docs_df = with_clashing_columns(odd_docs)
    expected = Counter(
        reference_top_collocations([(row[2], row[1]) for row in odd_rows], 2, 3, 40)
    )
    assert (
        collect_multiset(
            top_collocations(score_phrases(count_phrases(docs_df, 2, 3)), 40)
        )
        == expected
    )
    assert top_collocations(score_phrases(count_phrases(docs_df.limit(0)))).isEmpty()


def test_blocks_without_words_produce_no_phrases(spark):
    docs_df = spark.createDataFrame(
        [("en", None), (None, ""), ("en", " . ")], "lang string, text string"
    )
    assert score_phrases(count_phrases(docs_df, min_count=1, max_words=2)).isEmpty()


def test_scores_avoid_int64_overflow_and_ties_select_first_split(spark):
    count = 3 * 10**18 + 1
    prefix_counts = [9 * 10**18, 9 * 10**18 + 1]
    suffix_counts = [8 * 10**18, 8 * 10**18]
    split = (
        spark.range(1)
        .select(find_weakest_split(lit(count), lit(prefix_counts), lit(suffix_counts)))
        .first()[0]
    )
    assert split == (
        2_000_000 * count // (17 * 10**18),
        0,
        prefix_counts[0],
        suffix_counts[0],
    )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.PHRASE_COLLOCATIONS, sample_dir, "documents")
    assert expected.num_rows > 100
    assert_tables_equal(queries.phrase_collocations(spark, sample_dir), expected)
