"""Tests for character n-gram models against a reference implementation, and language ID on held-out texts."""

import math
import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from residua.llm import character_models, filler, language_id, queries
from residua.llm.character_models import ALPHABET_SIZE, count_ngrams, estimate_models
from residua.llm.language_id import fit_language_identifier, with_language
from tests.llm.support import collect_multiset, read_table_rows, with_clashing_columns

ORDER = 3
TRAINING_TEXTS = [
    filler.generate_sentences(Random(seed), 1, 9) for seed in range(20)
] + ["Ünï 42 cödé!", "", None, "12 + 3"]


def plain_grams(text):
    letters = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [letters[start : start + ORDER] for start in range(len(letters) - ORDER + 1)]


def reference_probability(gram, counts):
    """Return the interpolated Kneser-Ney probability of ``gram``, given ``counts`` of n-grams of the same order."""
    if not gram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        gram[1:], Counter(ngram[1:] for ngram in counts)
    )
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2), 0.1), 0.9)
    return (
        max(counts[gram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def counts(spark):
    texts = spark.createDataFrame(
        [(0, text) for text in TRAINING_TEXTS], "group int, text string"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(character_models, "CHUNK_CHARS", 50)
        patch.setattr(character_models, "_MAX_HELD_COUNTS", 300)
        return count_ngrams(texts, ORDER).withColumn("lang", lit("xx"))


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def without_german(sample):
    return fit_language_identifier(sample.filter("lang != 'de'"))


def test_ngram_counts_are_independent_of_chunking(counts):
    assert dict(counts.select("gram", "count").collect()) == Counter(
        sum(map(plain_grams, TRAINING_TEXTS), [])
    )


def test_cross_entropy_matches_reference(counts, monkeypatch):
    monkeypatch.setattr(character_models, "CHUNK_CHARS", 7)
    texts = [TRAINING_TEXTS[0][:60], "Qx, ЖЖ cödé ba", "a"]
    ngram_counts = Counter(sum(map(plain_grams, TRAINING_TEXTS), []))
    entropies, lengths = estimate_models(counts, ORDER, 10**6).cross_entropies(
        pa.array(texts)
    )
    expected = [
        [
            -math.log(reference_probability(gram, ngram_counts))
            for gram in plain_grams(text)
        ]
        for text in texts
    ]
    assert lengths.tolist() == list(map(len, expected))
    assert entropies[:, 0] == pytest.approx(list(map(np.mean, expected)))


@pytest.mark.parametrize("max_ngrams", [300, 10**6])
def test_model_is_bounded_sorted_and_normalised_with_or_without_pruning(
    counts, max_ngrams
):
    models = estimate_models(counts, ORDER, max_ngrams)
    hashes = models.shares[0].hashes
    assert 100 < len(hashes) <= max_ngrams and (hashes[1:] > hashes[:-1]).all()
    for context in ("  ", "ba", "qq", "qe"):
        grams = np.c_[
            np.tile(list(map(ord, context)), (ALPHABET_SIZE, 1)),
            np.arange(ALPHABET_SIZE),
        ].astype(np.uint32)
        assert next(models.probabilities(grams)).sum() == pytest.approx(1)


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.99
    assert np.mean([row.language == labels[row.doc_id] for row in held_out]) > 0.98


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, data_root, tmp_path
):
    baseline = queries.document_languages(spark, str(data_root / "sf0.001"))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumn(
        "source", lit("other")
    )
    relabelled = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_multiset(baseline)


def test_unseen_languages_are_labelled_undetermined(spark, sample, without_german):
    non_latin = spark.createDataFrame(
        [("Это совсем другой язык",), ("これは別の言語です",)], "text string"
    )
    result = with_language(
        sample.filter("lang = 'de' and n_chars > 200").select("text").union(non_latin),
        without_german,
    )
    assert {row.language for row in result.collect()} == {"und"}
    assert {row.lang_pred for row in result.collect()} <= {"en", "es", "fr"}


def test_single_word_confidence_scores_reflect_accuracy(data_root, without_german):
    rows = [
        row
        for row in read_table_rows(data_root / "sf0.1", "documents", "lang", "text")[
            2000:
        ]
        if row[0] != "de"
    ]
    languages, scores = without_german.identify(
        pa.array([text.split()[0] for _, text in rows])
    )
    is_correct = languages == [lang for lang, _ in rows]
    is_confident = scores > 0.95
    assert (
        is_correct[is_confident].mean() > 0.99 > is_correct[~is_confident].mean()
        and is_confident.mean() > 0.5
    )


def test_edge_case_rows_and_empty_tables(spark, odd_docs):
    docs = with_clashing_columns(odd_docs)
    identifier = fit_language_identifier(docs)
    identified = with_language(docs, identifier)
    assert collect_multiset(
        identified.drop("lang_pred", "score", "language")
    ) == collect_multiset(docs.drop("score"))
    for text, predicted, score in identified.select(
        "text", "lang_pred", "score"
    ).collect():
        assert (
            predicted == "en"
            if (text or "").strip()
            else (predicted, score) == ("und", 0)
        )
    assert identifier.identify(pa.array(["12 + ½ ́😀", "\0é"]))[0].tolist() == [
        "und",
        "en",
    ]
    assert with_language(docs.limit(0), identifier).isEmpty()
    assert set(
        collect_multiset(
            with_language(docs, fit_language_identifier(docs.limit(0))),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}


def test_rejects_too_many_languages(sample, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_identifier(sample)
