"""Compute exact counts of all frequent phrases (n-grams) by iteratively counting pairs of frequency-ranked ids.

Texts are split into blocks of a few megabytes, and each block is encoded as a sequence of word ids. Pairs
of adjacent ids are counted in a tiled matrix. Frequent pairs are then ranked like words, and the sequence
is re-encoded with their ids. Adjacent phrases overlap in all but one word, so counting pairs again finds
phrases that are one word longer. Pruning is lossless because no phrase is more frequent than its subphrases.

No dictionary is collected or broadcast. Each block pre-aggregates its counts and hash-partitions them into
as many buckets as there are blocks, so even the most frequent pair has only one entry per block. Each bucket
sums and ranks its items, then emits the ids of each block's frequent items. Every bucket is a random sample
of all items, so interleaving the per-bucket ranks orders the ids by frequency without a global sort.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from residua.llm.frames import releasing_shuffles
from residua.llm.pair_tiles import (
    count_pairs,
    encode_pair_addresses,
    decode_pair_addresses,
)
from residua.llm.texts import (
    Words,
    positions_within_runs,
    run_offsets,
    split_text_batches,
)
from residua.scratch import ScratchTable, materialize

# Phrases never span these delimiters.
PHRASE_BREAKS = r"[.,;:!?\x0A-\x0D]"
BLOCK_BYTES = 8 << 20

# ``codes`` are 1-based indices into a block's ``words`` (sorted by hash) or sorted ``ids``. Code 0 marks a gap.
_WORD_BLOCKS = (
    "codes binary, words array<struct<lang: string, word: string, count: bigint>>"
)
_ID_BLOCKS = "block bigint, codes binary, ids binary"
# Partial counts per block and bucket. A block's items occupy consecutive slots in the order they are emitted.
_SHARES = "bucket bigint, block bigint, first_slot bigint, left array<{0}>, right array<{0}>, count array<int>"
# Slot-to-id mappings per bucket and block. The first row of each bucket also lists the bucket's frequent items.
_ANSWERS = (
    "block bigint, slots array<int>, ids array<bigint>, "
    "items array<struct<id: bigint, left: {0}, right: {0}, count: bigint>>"
)
_SIZE_BYTES = 4


@dataclass(frozen=True)
class PhraseCounts:
    """Counts of frequent words and phrases.

    Attributes:
        totals: Total word count ``n`` per ``lang``, including infrequent words.
        words: Frequent words, with columns ``id``, ``lang``, ``word`` and ``count``.
        pairs: One DataFrame per phrase length, starting at two words, with ``id`` and ``count``. ``left`` and
            ``right`` are the ids of the phrase's (n-1)-word prefix and suffix in the previous DataFrame.
    """

    totals: DataFrame
    words: DataFrame
    pairs: list[DataFrame]


def _compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping by byte plane helps because the high bytes are nearly all zero."""
    byte_planes = values.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(values).to_bytes(_SIZE_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress_integers(compressed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(
        compressed[_SIZE_BYTES:], 8 * int.from_bytes(compressed[:_SIZE_BYTES]), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
    )


def _to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], values)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, words.cast("binary").to_numpy(zero_copy_only=False)), np.uint64
    )


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 32-bit hashes to equal-width buckets."""
    return (hashes * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))


def _build_word_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, block_bytes):
        segments = pc.split_pattern_regex(
            pc.ascii_lower(batch["text"].fill_null("")), PHRASE_BREAKS
        )
        words = Words.split(segments.flatten())
        encoded_words = words.values.dictionary_encode()
        encoded_langs = batch["lang"].dictionary_encode()
        segment_langs = (
            encoded_langs.indices.take(pc.list_parent_indices(segments))
            .to_numpy()
            .astype(np.int64)
        )
        encoded_keys = pa.array(
            segment_langs[words.owner] << 32 | encoded_words.indices.to_numpy()
        ).dictionary_encode()
        key_indices = encoded_keys.indices.to_numpy()
        keys = encoded_keys.dictionary.to_numpy()

        fields = [
            encoded_langs.dictionary.take(keys >> 32),
            encoded_words.dictionary.take(keys & 0xFFFFFFFF),
            np.bincount(key_indices),
        ]
        hash_order = np.argsort(_hash_words(fields[1]))
        vocabulary = pa.StructArray.from_arrays(fields, ["lang", "word", "count"]).take(
            hash_order
        )
        codes = np.zeros(len(key_indices) + len(words.counts), np.int32)
        codes[np.arange(len(key_indices)) + words.owner] = (
            np.argsort(hash_order)[key_indices] + 1
        )
        yield pa.record_batch(
            {
                "codes": [_compress_integers(codes)],
                "words": _to_list_array(vocabulary, [len(keys)]),
            }
        )


class _WordItems:
    """The distinct words of a block, as (language, word) pairs. They are already stored in bucket order."""

    KEY_TYPE = "string"

    def __init__(self, block: pa.StructScalar, n_buckets: int):
        self._block, self._n_buckets = block, n_buckets

    def dealt(self) -> tuple[np.ndarray, pa.Array, pa.Array, np.ndarray]:
        """Return each item's bucket, left key (language), right key (word) and count, sorted by bucket."""
        langs, words, counts = self._block["words"].values.flatten()
        return (
            _assign_buckets(_hash_words(words), self._n_buckets),
            langs,
            words,
            counts.to_numpy(),
        )

    def new_codes(self, slots: np.ndarray) -> np.ndarray:
        """Re-encode the block's word sequence, numbering the items at ``slots`` from 1 and all others 0 (gap)."""
        codes = _decompress_integers(self._block["codes"].as_py())
        code_lookup = np.zeros(codes.max() + 1, np.int64)
        code_lookup[slots + 1] = np.arange(len(slots)) + 1
        return code_lookup[codes]


class _PairItems:
    """The distinct pairs of adjacent ids in a block."""

    KEY_TYPE = "bigint"

    def __init__(self, block: pa.StructScalar, n_buckets: int):
        codes = _decompress_integers(block["codes"].as_py())
        self._starts = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        self._addresses = encode_pair_addresses(
            codes[self._starts] - 1, codes[self._starts + 1] - 1
        )
        self._distinct, counts = count_pairs(self._addresses)
        left, right = _decompress_integers(block["ids"].as_py())[
            np.stack(decode_pair_addresses(self._distinct))
        ]
        buckets = _assign_buckets(
            ((left * 0x2545F4914F6CDD1D ^ right) * 0x5851F42D4C957F2D).view(np.uint64)
            >> 32,
            n_buckets,
        )
        self._entries = (buckets, left, right, counts)
        self._order = np.argsort(buckets, kind="stable")

    def dealt(self) -> tuple[np.ndarray, ...]:
        """Return each item's bucket, left id, right id and count, sorted by bucket."""
        return tuple(values[self._order] for values in self._entries)

    def new_codes(self, slots: np.ndarray) -> np.ndarray:
        """Encode the block's pair sequence, numbering the items at ``slots`` from 1 and all others 0 (gap)."""
        match_indices = pc.index_in(
            self._addresses, pa.array(self._distinct[self._order[slots]])
        )
        codes = np.zeros(self._starts[-1] + 1, np.int64)
        codes[self._starts] = match_indices.fill_null(-1).to_numpy() + 1
        return codes


@dataclass(frozen=True)
class _IdEncoder:
    """The three executor-side steps that encode block items as ids: partial count, aggregate and re-encode."""

    items_of: type[_WordItems | _PairItems]
    n_buckets: int
    min_count: int

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each block's items and emit one row of partial counts per hash bucket."""
        for block in _iter_rows(batches):
            buckets, left, right, counts = self.items_of(block, self.n_buckets).dealt()
            buckets, sizes = np.unique(buckets, return_counts=True)
            flat_columns = {
                "left": left,
                "right": right,
                "count": counts.astype(np.int32),
            }
            list_columns = {
                name: _to_list_array(values, sizes)
                for name, values in flat_columns.items()
            }
            key_columns = {
                "bucket": buckets.astype(np.int64),
                "block": pa.repeat(block["block"], len(sizes)),
            }
            yield pa.record_batch(
                {**key_columns, "first_slot": run_offsets(sizes), **list_columns}
            )

    def answer(self, partial_counts: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts in sorted coordinate (COO) format and assign ids to frequent items by rank."""
        left, right, counts = (
            pc.list_flatten(partial_counts[name]).combine_chunks()
            for name in ("left", "right", "count")
        )
        rows, columns = (
            keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            for keys in (left, right)
        )
        _, first_indices, item_indices = np.unique(
            rows << 32 | columns, return_index=True, return_inverse=True
        )
        totals, ids = np.zeros((2, len(first_indices)), np.int64)
        np.add.at(totals, item_indices, counts.to_numpy().astype(np.int64))
        ranked = np.argsort(-totals, kind="stable")[
            : np.count_nonzero(totals >= self.min_count)
        ]
        ids[ranked] = (
            np.arange(len(ranked)) * self.n_buckets
            + partial_counts["bucket"][0].as_py()
        )
        fields = [
            ids[ranked],
            left.take(first_indices[ranked]),
            right.take(first_indices[ranked]),
            totals[ranked],
        ]

        sizes = pc.list_value_length(partial_counts["left"]).to_numpy()
        is_frequent = totals[item_indices] >= self.min_count
        slots = (
            np.repeat(partial_counts["first_slot"].to_numpy(), sizes)
            + positions_within_runs(sizes)
        ).astype(np.int32)
        n_frequent = np.add.reduceat(is_frequent, run_offsets(sizes))
        item_list_sizes = [len(ranked)] + [0] * (len(sizes) - 1)
        mappings = {
            "slots": _to_list_array(slots[is_frequent], n_frequent),
            "ids": _to_list_array(ids[item_indices[is_frequent]], n_frequent),
        }
        items = _to_list_array(
            pa.StructArray.from_arrays(fields, ["id", "left", "right", "count"]),
            item_list_sizes,
        )
        return pa.table({"block": partial_counts["block"], **mappings, "items": items})

    def recode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Re-encode each block with the ids of its frequent items, dropping those with no adjacent frequent item."""
        for block in _iter_rows(batches):
            slots, ids = (
                block[name].values.to_numpy() for name in ("slots", "new_ids")
            )
            codes = self.items_of(block, self.n_buckets).new_codes(
                slots[np.argsort(ids)]
            )
            is_pair_start = np.r_[(codes[:-1] > 0) & (codes[1:] > 0), False]
            in_pair = is_pair_start | np.roll(is_pair_start, 1)
            if in_pair.any():
                codes = _compress_integers(codes[in_pair | np.roll(in_pair, 1)])
                ids = _compress_integers(np.sort(ids))
                yield pa.record_batch(
                    {"block": [block["block"]], "codes": [codes], "ids": [ids]}
                )


def _build_id_mappings(blocks: DataFrame, encoder: _IdEncoder) -> DataFrame:
    """Count items across all blocks and assign ids to the frequent ones."""
    counts_schema, mappings_schema = (
        schema.format(encoder.items_of.KEY_TYPE) for schema in (_SHARES, _ANSWERS)
    )
    buckets = blocks.mapInArrow(encoder.deal, counts_schema).groupBy("bucket")
    return materialize(
        buckets.applyInArrow(lambda bucket: encoder.answer(bucket), mappings_schema)
    )


def _recode_blocks(
    blocks: DataFrame, id_mappings: DataFrame, encoder: _IdEncoder
) -> ScratchTable:
    """Join each block with its id mappings, re-encode it and write the result to a scratch table."""
    block_mappings = id_mappings.groupBy("block").agg(
        collect_list(struct("slots", "ids")).alias("found")
    )
    block_mappings = block_mappings.select(
        "block",
        flatten("found.slots").alias("slots"),
        flatten("found.ids").alias("new_ids"),
    )
    return ScratchTable(
        blocks.drop("words")
        .join(block_mappings, "block")
        .mapInArrow(encoder.recode, _ID_BLOCKS)
    )


def count_phrases(
    docs: DataFrame, min_count: int = 30, max_words: int = 4
) -> PhraseCounts:
    """Count, per ``lang``, every phrase of up to ``max_words`` words that occurs at least ``min_count`` times.

    ASCII letters are lowercased, and overlapping occurrences are all counted. A null ``lang`` is treated as
    ``und``, and a null or empty ``text`` has no words. Long texts are not truncated, and duplicate rows are
    counted each time. Other columns are ignored. Empty input produces empty DataFrames.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit("und")).alias("lang"), "text"
    )
    blocks = texts.mapInArrow(partial(_build_word_blocks, BLOCK_BYTES), _WORD_BLOCKS)
    blocks = ScratchTable(blocks.withColumn("block", monotonically_increasing_id()))
    totals = materialize(
        blocks.rows.select(inline("words"))
        .groupBy("lang")
        .agg(F.sum("count").alias("n"))
    )

    with releasing_shuffles(docs.sparkSession):
        encoder = _IdEncoder(_WordItems, blocks.rows.count(), min_count)
        id_mappings = [_build_id_mappings(blocks.rows, encoder)]
        for _ in range(1, max_words):
            previous_blocks, blocks = blocks, _recode_blocks(
                blocks.rows, id_mappings[-1], encoder
            )
            previous_blocks.remove()
            encoder = _IdEncoder(_PairItems, encoder.n_buckets, min_count)
            id_mappings.append(_build_id_mappings(blocks.rows, encoder))
    blocks.remove()
    words, *pairs = (mapping.select(inline("items")) for mapping in id_mappings)
    return PhraseCounts(totals, words.toDF("id", "lang", "word", "count"), pairs)
