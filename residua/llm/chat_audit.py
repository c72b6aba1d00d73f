"""Round-trip digests of formatted conversations, used to verify that formatting is lossless."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from residua.llm import chat
from residua.llm.frames import configure_arrow_batch_size

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASHED_COLUMNS = ("turns", "loss")


def _digest_conversation(parts: Iterable[dict]) -> dict:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashes = {name: sha256() for name in _HASHED_COLUMNS}
    for part in parts:
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
        for name in _HASHED_COLUMNS:
            hashes[name].update(part[name])
    return counts | {
        f"{name}_sha256": hashes[name].hexdigest() for name in _HASHED_COLUMNS
    }


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        (key, row)
        for batch in batches
        for key, row in zip(batch["conv_id"], batch.to_pylist())
    )
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        digests = pa.RecordBatch.from_pylist(
            [_digest_conversation(map(itemgetter(1), conv_parts))]
        )
        yield digests.add_column(0, "conv_id", pa.repeat(conv_id, 1))


def chat_digests(turns: DataFrame, part_turns: int = chat.PART_TURNS) -> DataFrame:
    """Format conversations, then parse the turns and loss text back from the output and hash them.

    Returns one row per conversation, regardless of ``part_turns``. Partial SHA-256 digests cannot be merged,
    so the parts of a long conversation are formatted and parsed in parallel, then hashed sequentially.
    """
    configure_arrow_batch_size(turns.sparkSession)
    parsed = chat.format_conversations(turns, part_turns=part_turns).withColumns(
        {
            "turns": chat.parse_turns("formatted", "open_role"),
            "loss": chat.extract_loss_text("formatted", "loss_spans"),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        ((col("part") == 0) & col("is_last")).alias("is_whole"),
        size("turns").cast("bigint").alias("n_turns"),
        length("loss").cast("bigint").alias("loss_chars"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        array_join(lines, "").cast("binary").alias("turns"),
        col("loss").cast("binary"),
    )
    hashes = (sha2(name, 256).alias(f"{name}_sha256") for name in _HASHED_COLUMNS)
    single_part = parts.filter("is_whole").select("conv_id", *_COUNT_COLUMNS, *hashes)
    sorted_parts = (
        parts.filter(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.unionByName(
        sorted_parts.mapInArrow(_digest_sorted_parts, single_part.schema)
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
