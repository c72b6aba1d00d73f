"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated before comparison, so any number of exact duplicates collapses to one row.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from residua.llm.frames import document_key, unique_column_name
from residua.llm.hamming import find_spanning_links
from residua.llm.texts import Words, positions_within_runs, run_offsets, text_udf
from residua.operators.components import with_component
from residua.operators.joins import join_skewed
from residua.scratch import materialize

SEED = 42

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def _count_set_bits(hashes: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Count how many hashes in each consecutive run have each of the 64 bits set.

    Eight bit positions are summed at once, one per byte, in chunks of at most 255 hashes so that no byte overflows.
    """
    n_chunks = -(-run_lengths // 255)
    chunk_starts = np.repeat(
        run_offsets(run_lengths), n_chunks
    ) + 255 * positions_within_runs(n_chunks)
    totals = np.zeros((len(chunk_starts) + 1, 64), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            hashes >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        totals[1:, bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    totals = totals.cumsum(axis=0)
    return totals[np.cumsum(n_chunks)] - totals[run_offsets(n_chunks)]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    positions, n_remaining = words.places()
    starts = np.flatnonzero((n_remaining >= shingle_words) | (positions == 0))
    word_bytes, n_remaining = words.values.cast(pa.binary()), n_remaining[starts]
    shingle_parts = [
        word_bytes.take(pa.array(starts + offset, mask=n_remaining <= offset))
        for offset in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *shingle_parts, b" ", null_handling="skip"
    ).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
    )
    n_shingles = np.bincount(words.owner[starts], minlength=len(texts))
    majority_bits = 2 * _count_set_bits(hashes, n_shingles) > n_shingles[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash of the full text as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Shingles are word n-grams with A-Z lowercased, duplicates included. A text with fewer than ``shingle_words``
    words forms a single shingle. A null or empty text has fingerprint 0.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    columns = document_key("text").alias("key"), fingerprint(
        "text", shingle_words
    ).alias("fingerprint")
    return materialize(docs.select(*columns))


def _find_component_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``component``, and each component's representative key (``leader``)."""
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("precedence"))
    )
    edges = find_spanning_links(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = with_component(
        distinct_fingerprints, "fingerprint", edges, "component"
    )
    representatives = components.groupBy("component").agg(
        F.min("precedence").key.alias("leader")
    )
    return components.select("fingerprint", "component"), representatives


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, including those of texts
    without words. Duplicate rows and rows with null ids are preserved; ``component_id`` is null only if all ids
    in the group are null. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    components, representatives = _find_component_representatives(
        fingerprinted, max_distance
    )
    grouped = join_skewed(
        fingerprinted,
        join_skewed(components, representatives, ["component"]),
        ["fingerprint"],
    )
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id (nulls last) is kept. If that row is duplicated, only one copy is kept.
    """
    _, representatives = _find_component_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    key_column = unique_column_name(docs, "key")
    row_number_column = unique_column_name(docs, "copy")
    # Spark also drops duplicates before the shuffle, and matching key types let the join reuse that shuffle.
    numbered = docs.withColumn(
        key_column, document_key("text").cast(representatives.schema["leader"].dataType)
    )
    numbered = numbered.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    deduplicated = numbered.filter(col(row_number_column) == 1).join(
        representatives.select(col("leader").alias(key_column)), key_column
    )
    return deduplicated.drop(key_column, row_number_column)
