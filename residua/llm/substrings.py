"""Passage-level deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted by the same number of
words (less than the period) so that both fall in the set. If short n-grams (anchors) are hashed only at
cover positions, two copies of a long window are therefore still guaranteed to share an anchor.

1. Count the anchors. Most are unique, which rules out duplicates in the surrounding text.
2. Extend each shared anchor to the candidate windows that contain it, and find the first occurrence of each
   distinct window. Later copies of an entire text contain no first occurrences, so they skip this step.
3. Remove the words of the remaining candidate windows, which are duplicates.

Both comparisons are aggregations that return one location per group: the unique anchor or the first window.
Duplicates are never collected or paired, so even a passage in a third of all documents costs one row per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sha1,
    shiftright,
    struct,
    unhex,
)

from residua.llm.frames import (
    releasing_shuffles,
    unique_column_name,
    with_struct_fields,
)
from residua.llm.texts import Words, run_offsets, split_text_batches, text_udf
from residua.operators.joins import join_skewed
from residua.scratch import materialize

# Perfect difference sets by period: every residue is a difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter n-grams repeat by chance too often to prune any candidates.
MIN_ANCHOR_WORDS = 8
# Maximum bytes of bitmasks per task for a hash join, whose hash table cannot spill to disk.
MAX_HASHED_BYTES = 64 << 20

# Each distinct word is hashed once per slice, so larger slices save time.
_SLICE_BYTES = 4 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT = ["id", "variant"]
_PLACE = "id bigint, variant int, position int"
_RESULT = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return two rows of independent 64-bit hashes, with one column per word."""
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, distinct_words)), "<u8"
    )
    return digests.reshape(-1, 2).T.take(dict_encoded.indices.to_numpy(), axis=1)


def _hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset:].take(starts)
    return hashes.view(np.int64)


def _expand_flags(flags: np.ndarray, length: int) -> np.ndarray:
    """Expand each set flag to cover ``length`` elements, starting at its own position."""
    prefix_sums = np.cumsum(flags, dtype=np.int32)
    return (
        prefix_sums
        > np.concatenate([np.zeros(length, np.int32), prefix_sums])[: len(prefix_sums)]
    )


def _positions_to_bitmasks(positions: DataFrame) -> DataFrame:
    """Aggregate positions into one row per document, as bitmasks of 64 positions each.

    The input is partitioned by hash, so map-side aggregation combines fewer rows per block as the task count grows.
    The positions are therefore shuffled unaggregated, and only once.
    """
    blocks = positions.repartition(*_DOCUMENT).groupBy(
        *_DOCUMENT, shiftright("position", 6).alias("block")
    )
    masks = blocks.agg(bit_or(expr("shiftleft(1L, position % 64)")).alias("mask"))
    return masks.groupBy(*_DOCUMENT).agg(
        collect_list(struct("block", "mask")).alias("marks")
    )


def _key_by_document(bitmasks: DataFrame) -> DataFrame:
    return bitmasks.select(struct(*_DOCUMENT).alias("key"), "marks")


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the key of the earliest document for each distinct text. Digests are shuffled instead of the texts."""
    return (
        texts.groupBy(unhex(sha1("text")))
        .agg(F.min("key").alias("key"))
        .select("key.*")
    )


def _choose_join_strategy(*materialized_bitmasks: DataFrame) -> str:
    """Choose a hash join, which avoids sorting the texts, if the bitmasks per task are small; else a sort-merge join."""
    row_bytes = 96 + 32 * coalesce(array_size("marks"), lit(0)).cast("bigint")
    n_bytes = sum(
        bitmasks.agg(F.sum(row_bytes)).first()[0] or 0
        for bitmasks in materialized_bitmasks
    )
    n_tasks = int(
        materialized_bitmasks[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return "shuffle_hash" if n_bytes <= n_tasks * MAX_HASHED_BYTES else "merge"


def _bitmasks_to_flags(words: Words, bitmasks: pa.Array) -> np.ndarray:
    """Decode the output of ``_positions_to_bitmasks`` into one flag per word."""
    blocks = bitmasks.flatten()
    flags = np.zeros(len(words.owner), bool)
    n_blocks = pc.list_value_length(bitmasks).fill_null(0).to_numpy()
    block_offsets = (
        np.repeat(run_offsets(words.counts), n_blocks)
        + 64 * blocks.field("block").to_numpy()
    )
    set_bits = np.flatnonzero(
        np.unpackbits(blocks.field("mask").to_numpy().view(np.uint8), bitorder="little")
    )
    flags[block_offsets[set_bits >> 6] + (set_bits & 63)] = True
    return flags


def _build_position_columns(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    row_indices = words.owner[starts]
    keys = batch["key"].take(row_indices)
    positions = starts - run_offsets(words.counts)[row_indices]
    return {
        "id": keys.field("id"),
        "variant": keys.field("variant"),
        "position": positions.astype(np.int32),
    }


def _remove_words(text: bytes, is_removed: np.ndarray) -> bytes:
    """Remove the flagged words and their trailing whitespace, preserving the layout of the remaining text."""
    text_bytes = np.frombuffer(text, np.uint8)
    in_word = (text_bytes != 32) & ((text_bytes < 9) | (text_bytes > 13))
    word_starts = np.flatnonzero(in_word & ~np.r_[False, in_word[:-1]])
    keep_mask = np.repeat(
        np.r_[True, ~is_removed],
        np.diff(word_starts, prepend=0, append=len(text_bytes)),
    )
    return text_bytes[keep_mask].tobytes().rstrip()


@dataclass(frozen=True)
class _PassageDeduplicator:
    """Implements the three deduplication passes for a given window length."""

    window: int
    period: int

    @property
    def _anchor_words(self) -> int:
        return self.window - self.period + 1

    def _starts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word flags for anchor starts and for window starts."""
        positions, n_remaining = words.places()
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]
        return (
            in_cover
            & (n_remaining >= self._anchor_words)
            & (positions + n_remaining >= self.window),
            n_remaining >= self.window,
        )

    def _extended(self, words: Words, unique_anchors: pa.Array) -> np.ndarray:
        """Flag the start of each candidate window, i.e. one that contains a shared anchor."""
        is_anchor, is_window = self._starts(words)
        is_shared = is_anchor & ~_bitmasks_to_flags(words, unique_anchors)
        return is_window & _expand_flags(is_shared[::-1], self.period)[::-1]

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the location and hash of every anchor. A hash collision only adds extra candidate windows."""
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = Words.split(batch["text"])
            starts = np.flatnonzero(self._starts(words)[0])
            hashes = _hash_windows(
                _hash_words(words.values)[0], starts, self._anchor_words
            )
            yield pa.record_batch(
                _build_position_columns(batch, words, starts) | {"hash": hashes}
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the location and 96-bit hash of every window that contains a shared anchor."""
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = Words.split(batch["text"])
            is_candidate = self._extended(words, batch["marks"])
            needs_hash = _expand_flags(is_candidate, self.window)
            starts = np.flatnonzero(is_candidate[needs_hash])
            low, high = (
                _hash_windows(word_hashes, starts, self.window)
                for word_hashes in _hash_words(words.values.filter(needs_hash))
            )
            hashes = {"low": low, "high": (high >> 32).astype(np.int32)}
            yield pa.record_batch(
                _build_position_columns(batch, words, np.flatnonzero(is_candidate))
                | hashes
            )

    def cut(
        self, texts: pa.Array, unique_anchors: pa.Array, first_windows: pa.Array
    ) -> pa.Array:
        """Remove the words of duplicate windows and return each text with its word counts and removed spans."""
        words = Words.split(texts)
        is_removed = _expand_flags(
            self._extended(words, unique_anchors)
            & ~_bitmasks_to_flags(words, first_windows),
            self.window,
        )
        n_removed = np.bincount(words.owner[is_removed], minlength=len(texts))
        output_texts = texts.cast(pa.binary()).to_pylist()
        word_offsets = run_offsets(words.counts)
        for row in np.flatnonzero(n_removed):
            output_texts[row] = _remove_words(
                output_texts[row], is_removed[word_offsets[row] :][: words.counts[row]]
            )

        positions, n_remaining = words.places()
        is_span_start = is_removed & ((positions == 0) | ~np.roll(is_removed, 1))
        is_span_end = is_removed & ((n_remaining == 1) | ~np.roll(is_removed, -1))
        spans = pa.StructArray.from_arrays(
            [positions[is_span_start], positions[is_span_end] + 1], ["start", "end"]
        )
        span_offsets = np.searchsorted(
            words.owner[is_span_start], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(output_texts, pa.string()),
                words.counts,
                n_removed,
                pa.ListArray.from_arrays(span_offsets, spans),
            ],
            ["text", "n_words", "n_removed", "removed"],
        )


def _document_sort_key(docs: DataFrame) -> Column:
    """Build a key that sorts documents by ``id`` and uses ``variant`` to distinguish texts with the same id.

    Every anchor and window row includes the key, so if ids are unique the variant is set to 0, which compresses well.
    """
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("id")
    ids_are_unique = docs.groupBy(sort_id).count().filter(col("count") > 1).isEmpty()
    return struct(
        sort_id, (lit(0) if ids_are_unique else F.hash("text")).alias("variant")
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by word position within the document. Adds ``n_words``,
    ``n_removed`` and ``removed``, the end-exclusive ranges of removed word positions. Existing columns with
    those names are replaced and all others are preserved.

    Every row is returned, and empty input gives an empty result. Texts with no duplicates, including null, empty
    and short ones, are unchanged; long texts are not truncated. Null ids sort last. Rows with the same id and text
    count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(window - MIN_ANCHOR_WORDS + 1, 1)
    )
    deduplicator = _PassageDeduplicator(window, period)
    key_column, anchors_column, windows_column = (
        unique_column_name(docs, base_name) for base_name in ("key", "lone", "first")
    )
    keyed_docs = docs.withColumn(key_column, _document_sort_key(docs))
    texts = keyed_docs.select(col(key_column).alias("key"), "text")
    location_columns = [*_DOCUMENT, "position"]

    with releasing_shuffles(docs.sparkSession):
        anchors = texts.mapInArrow(deduplicator.anchors, f"{_PLACE}, hash bigint")
        # Keep columns that rarely change between rows adjacent for better compression.
        location_aggs = (F.max(name).alias(name) for name in ("position", *_DOCUMENT))
        anchor_counts = anchors.groupBy("hash").agg(
            *location_aggs, count("*").alias("n")
        )
        unique_anchor_masks = _positions_to_bitmasks(
            anchor_counts.filter(col("n") == 1).select(location_columns)
        )
        # Keep each text's first occurrence, with or without bitmasks. Later copies have no unique anchors, so none are lost.
        unique_anchors = materialize(
            _key_by_document(
                _find_first_occurrences(texts).join(
                    unique_anchor_masks.hint("merge"), _DOCUMENT, "left"
                )
            )
        )
        windows = texts.join(
            unique_anchors.hint(_choose_join_strategy(unique_anchors)), "key"
        )
        windows = windows.mapInArrow(
            deduplicator.windows, f"{_PLACE}, low bigint, high int"
        )
        first_locations = windows.groupBy("low", "high").agg(
            F.min(struct(*location_columns)).alias("place")
        )
        first_windows = materialize(
            _key_by_document(_positions_to_bitmasks(first_locations.select("place.*")))
        )

    bitmasks = unique_anchors.toDF(key_column, anchors_column).join(
        first_windows.toDF(key_column, windows_column), key_column, "full"
    )
    joined = join_skewed(
        keyed_docs,
        bitmasks.hint(_choose_join_strategy(unique_anchors, first_windows)),
        [key_column],
        "left",
    )
    return with_struct_fields(
        joined,
        text_udf(deduplicator.cut, _RESULT)("text", anchors_column, windows_column),
    ).drop(key_column, anchors_column, windows_column)
