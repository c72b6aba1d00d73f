"""Pack document chunks into training sequences with little padding.

Only a histogram of chunk lengths is collected to the driver. A cutting-stock plan determines how often to use each
combination of lengths, and each chunk is assigned to a sequence by its length rank. Chunks of similar length
are ranked in a pseudorandom order that keeps copies of a document far apart, as weighted fair queueing does.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from residua.llm.cutting_stock import solve_cutting_stock
from residua.llm.frames import unique_column_name
from residua.llm.texts import run_offsets
from residua.llm.tokens import ID_TYPE
from residua.operators.ordering import with_row_number, with_row_number_within
from residua.scratch import materialize

_SLOT_COLUMNS = ["size", "first_rank", "end_rank", "first_sequence", "per_sequence"]
# Multiples of this step modulo 1 form a low-discrepancy sequence, so they stay well separated.
_GOLDEN_RATIO_STEP = (5**0.5 - 1) / 2


def _build_slots(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> pa.Table:
    """Return one row per pattern and chunk size, with the range of chunk ranks assigned to those slots."""
    slots, next_rank, next_sequence = [], run_offsets(counts) + 1, 0
    for pattern, n_sequences in solve_cutting_stock(sizes, counts, capacity):
        end_rank = next_rank + n_sequences * pattern
        slots += [
            (sizes[i], next_rank[i], end_rank[i], next_sequence, pattern[i])
            for i in np.flatnonzero(pattern)
        ]
        next_rank, next_sequence = end_rank, next_sequence + n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _assign_placements(bucketed: DataFrame, slots: DataFrame, seed: int) -> DataFrame:
    """Return each chunk's ``serial`` and ``place``. Its rank determines its slot and its order within the sequence."""
    chunk_key = struct("piece.doc_id", "piece.start").alias("origin")
    longest_first = [desc("doc_tokens"), "serial"]
    chunks = bucketed.select(
        "serial", "size", "piece.length", "piece.doc_tokens", chunk_key
    )
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "origin.doc_id"), 11) / 2.0**53
    )
    sort_key = (uniform_hash + col("epoch") * _GOLDEN_RATIO_STEP) % 1
    chunks = with_row_number_within(
        chunks, "origin", longest_first, "epoch"
    ).withColumn("turn", sort_key)

    rank = col("rank")
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy(rank)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("length").over(preceding_window), lit(0))
    return (
        with_row_number(chunks, ["size", "turn", "origin", "epoch"], "rank")
        .join(broadcast(slots), "size")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .select(
            "serial",
            struct("sequence_id", offset.alias("offset"), "epoch").alias("place"),
        )
    )


def pack_pieces(
    chunks: DataFrame,
    sequence_length: int = 2048,
    max_classes: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` (dense, from 0), ``offset`` (contiguous, from 0) and ``epoch`` to ``tokenize_and_chunk`` rows.

    Lengths are rounded up into at most ``max_classes`` buckets, which bounds the size of the histogram, the
    linear program and the broadcast plan. This adds less than one bucket width of padding per chunk.
    Placements are computed from the lengths alone, so the token ids are shuffled only once.

    ``epoch`` numbers the documents that share a ``doc_id`` (including null) from 1, longest first, so
    ``doc_id``, ``epoch`` and ``start`` uniquely identify a chunk. Within a bucket, document order is randomized
    deterministically by ``seed``. Existing columns with the output names are replaced, and all others are preserved.
    Empty input produces empty output. Raises ``ValueError`` if a ``length`` is null or outside 1 to ``sequence_length``.
    """
    capacity = min(sequence_length, max_classes)
    length_bucket = when(
        col("length").between(1, sequence_length),
        ceil(col("length") * capacity / sequence_length),
    )
    row_id = monotonically_increasing_id().alias("serial")
    bucketed = materialize(
        chunks.select(struct("*").alias("piece"), length_bucket.alias("size"), row_id)
    )
    histogram = dict(bucketed.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_length}."
        )
    sizes, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    slots = chunks.sparkSession.createDataFrame(_build_slots(sizes, counts, capacity))

    placement_col = unique_column_name(chunks, "place")
    packed = bucketed.join(_assign_placements(bucketed, slots, seed), "serial")
    packed = packed.select("piece.*", col("place").alias(placement_col))
    return packed.withColumns(
        {name: col(placement_col)[name] for name in ("sequence_id", "offset", "epoch")}
    ).drop(placement_col)


def assemble_sequences(
    packed: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``pieces`` (offset, length, doc_id, epoch and start, for
    attention masks) and ``ids``. A sequence is padded to ``sequence_length``, unless its length is a power of
    two and it can be batched as is. Each copy of a document has its own chunks, and other columns are
    ignored. Empty input produces empty output.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct("offset", "length", "doc_id", "epoch", "start", "ids"))
        ).alias("pieces"),
    )
    token_ids = aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk.ids))
    padded_ids = rpad(
        token_ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )
