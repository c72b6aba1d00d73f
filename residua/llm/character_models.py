"""Interpolated Kneser-Ney character models, one per language, stored in sorted hash arrays.

Spark counts the character n-grams of all texts, and derives the continuation counts and discounts from
them. Only the most frequent n-grams, up to a limit, are collected to the driver; the pruned probability mass
backs off to the shorter context, so each model still sums to one. See Chen and Goodman, "An Empirical Study
of Smoothing Techniques for Language Modeling" (1998).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    greatest,
    least,
    left,
    lit,
    log2,
    lpad,
    substr,
    try_divide,
)

from residua.llm.texts import split_text_batches
from residua.operators.joins import join_skewed
from residua.scratch import materialize

# The lowest-order model backs off to a uniform distribution over all Unicode code points.
ALPHABET_SIZE = 0x110000
# Number of characters a task processes at a time, regardless of text length.
CHUNK_CHARS = 1 << 20

_SPACE = ord(" ")
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MAX_HELD_COUNTS = 1 << 20
_DISCOUNT_RANGE = 0.1, 0.9


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash, so short rows can be left-padded with them."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_BASE
    return hashes


@dataclass(frozen=True)
class Letters:
    """A batch of normalized texts: lowercase letters and marks, with runs of other characters collapsed to a space.

    Each text starts with ``order - 1`` spaces of context, and its last word ends in a space.

    Attributes:
        codes: The concatenated code points of all texts.
        owner: The text index of each code point, or the number of texts as a sentinel for context-only positions.
        lengths: The number of predicted characters per text, 0 if it has no letters.
    """

    order: int
    codes: np.ndarray
    owner: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Letters":
        """Normalize the texts, treating nulls as empty strings."""
        padded = [f"{' ' * (order - 1)}{text or ''} " for text in texts.to_pylist()]
        sizes = np.fromiter(map(len, padded), np.int64)
        raw = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        translation_table = np.bincount(raw).astype(np.uint32)
        is_letter = np.zeros(len(translation_table), bool)
        for code in np.flatnonzero(translation_table).tolist():
            translation_table[code], is_letter[code] = (
                ord(_normalize_character(chr(code))),
                chr(code).isalpha(),
            )

        codes = translation_table[raw]
        starts = np.cumsum(sizes) - sizes
        has_letter = np.logical_or.reduceat(is_letter[raw], starts)
        text_indices = np.repeat(
            np.where(has_letter, np.arange(len(texts)), len(texts)).astype(np.int32),
            sizes,
        )
        keep_mask = (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
        padding_indices = starts[:, None] + np.arange(order - 1)
        keep_mask[padding_indices], text_indices[padding_indices] = True, len(texts)
        text_indices = text_indices[keep_mask]
        return cls(
            order,
            codes[keep_mask],
            text_indices,
            np.bincount(text_indices, minlength=len(texts) + 1)[:-1],
        )

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's distinct n-grams and, per character, the indices of the n-gram ending there and of its text."""
        for start in range(0, len(self.codes) - self.order + 1, CHUNK_CHARS):
            ngrams = sliding_window_view(self.codes, self.order)[
                start : start + CHUNK_CHARS
            ]
            encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
            ngram_indices = encoded.indices.to_numpy()
            unique_indices = np.empty(len(encoded.dictionary), np.int64)
            unique_indices[ngram_indices] = np.arange(len(ngrams))
            yield ngrams[unique_indices], ngram_indices, self.owner[
                start + self.order - 1 :
            ][: len(ngrams)]


@dataclass(frozen=True)
class HashArray:
    """A mapping from strings to numbers, stored as parallel arrays of sorted 64-bit hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Map each distinct row of code points to the sum of its values."""
        hashes, indices = np.unique(_hash_ngrams(ngrams), return_inverse=True)
        return cls(hashes, np.bincount(indices, values))

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is not found."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModels:
    """One model per language: ``P(c | context) = share(context + c) + (1 - claimed(context)) * P(c | shorter)``.

    Attributes:
        shares: Per language, each n-gram's discounted count divided by the count of its context.
        claimed: Per language, the sum of those discounted probabilities for each context.
    """

    order: int
    languages: list[str]
    shares: list[HashArray]
    claimed: list[HashArray]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each row's last code point given the preceding ones."""
        suffixes = [ngrams[:, -length:] for length in range(1, self.order + 1)]
        keys = [
            [
                np.unique(_hash_ngrams(part), return_inverse=True)
                for part in (suffix, suffix[:, :-1])
            ]
            for suffix in suffixes
        ]
        for discounted_probs, context_mass in zip(self.shares, self.claimed):
            probability = 1 / ALPHABET_SIZE
            for (ngram_keys, ngram_indices), (context_keys, context_indices) in keys:
                backoff_weight = 1 - context_mass.lookup(context_keys)[context_indices]
                probability = (
                    discounted_probs.lookup(ngram_keys)[ngram_indices]
                    + backoff_weight * probability
                )
            yield probability

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per language, in nats per character, and the number of characters scored."""
        letters = Letters.of(texts, self.order)
        losses = np.zeros((len(self.languages), len(texts) + 1))
        for ngrams, ngram_indices, text_indices in letters.chunks():
            for lang_losses, probability in zip(losses, self.probabilities(ngrams)):
                lang_losses -= np.bincount(
                    text_indices, np.log(probability)[ngram_indices], len(texts) + 1
                )
        return (losses[:, :-1] / np.maximum(letters.lengths, 1)).T, letters.lengths


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per ``group``, flushing partial counts when the buffer grows too large."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["group", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"})

    buffer = []
    for batch in split_text_batches(batches, 2 * CHUNK_CHARS):
        for group in batch["group"].unique():
            texts = batch["text"].filter(pc.equal(batch["group"], group))
            for ngrams, ngram_indices, text_indices in Letters.of(
                texts, order
            ).chunks():
                counts = np.bincount(
                    ngram_indices[text_indices < len(texts)], minlength=len(ngrams)
                )
                columns = (
                    pa.repeat(group, len(ngrams)),
                    ngrams.view(f"<U{order}").ravel(),
                    counts,
                )
                buffer.append(
                    pa.table(list(columns), ["group", "gram", "count"]).filter(
                        counts > 0
                    )
                )
        if sum(map(len, buffer)) > _MAX_HELD_COUNTS:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) > _MAX_HELD_COUNTS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts(buffer).to_batches()


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` of ``order`` characters in ``text``, per non-null integer ``group``."""
    counts = texts.select(col("group").cast("int"), "text")
    counts = counts.mapInArrow(
        partial(_count_partition_ngrams, order), "group int, gram string, count bigint"
    )
    return counts.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def _compute_discounted_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of every order with their ``frequency`` and discounted probability (``share``).

    Lower-order n-grams use continuation counts: the number of distinct characters that precede them.
    """
    ngrams = level = counts.select(
        "lang", "gram", "count", col("count").alias("frequency")
    )
    for _ in range(1, order):
        level = level.groupBy("lang", substr("gram", lit(2)).alias("gram"))
        level = level.agg(
            F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        )
        ngrams = ngrams.union(level)
    ngrams = materialize(ngrams.withColumn("length", F.length("gram")))

    n_singletons, n_doubletons = (count_if(col("count") == count) for count in (1, 2))
    low, high = map(lit, _DISCOUNT_RANGE)
    discount = least(
        greatest(try_divide(n_singletons, n_singletons + 2 * n_doubletons), low), high
    )
    discounts = ngrams.groupBy("lang", "length").agg(discount.alias("discount"))
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    probability = (col("count") - col("discount")) / F.sum("count").over(context_window)
    return join_skewed(ngrams, discounts, ["lang", "length"]).select(
        "lang", "gram", "frequency", probability.alias("share")
    )


def _select_top_ngrams(ngrams: DataFrame, per_lang: int) -> DataFrame:
    """Keep at most ``per_lang`` top n-grams per language, using a frequency histogram to find the cutoff without a full sort."""
    binned = materialize(ngrams.withColumn("grade", floor(16 * log2("frequency"))))
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("grade"))
    )
    top_bins = (
        binned.groupBy("lang", "grade")
        .count()
        .withColumn("running", running_total)
        .filter(col("running") <= per_lang)
    )
    return join_skewed(binned, top_bins, ["lang", "grade"]).select(ngrams.columns)


def estimate_models(
    counts: DataFrame, order: int, ngrams_per_lang: int
) -> CharacterModels:
    """Build the models from distinct rows of ``lang``, ``gram`` and ``count``."""
    top_ngrams = _select_top_ngrams(
        _compute_discounted_probabilities(counts, order), ngrams_per_lang
    )
    table = (
        top_ngrams.select("lang", lpad("gram", order, "\0").alias("gram"), "share")
        .toArrow()
        .sort_by("gram")
    )
    models = CharacterModels(order, sorted(table["lang"].unique().to_pylist()), [], [])
    for language in models.languages:
        lang_table = table.filter(pc.equal(table["lang"], language))
        ngrams = np.frombuffer(
            "".join(lang_table["gram"].to_pylist()).encode("utf-32-le"), np.uint32
        ).reshape(-1, order)
        models.shares.append(HashArray.summing(ngrams, lang_table["share"].to_numpy()))
        models.claimed.append(
            HashArray.summing(ngrams[:, :-1], lang_table["share"].to_numpy())
        )
    return models
