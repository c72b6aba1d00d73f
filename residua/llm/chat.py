"""Format conversations for supervised training using only Spark expressions.

Consecutive turns with the same role are merged into a block, in which each keeps its own text marker::

    <turn>user<text>Hello.<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a role or text is escaped with a backslash after its ``<``, even if it already has
backslashes there. Nothing else changes, so the output can be parsed back losslessly.

No task collects an unbounded number of turns: a long conversation is rendered in parts that
concatenate to exactly its full text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from residua.operators.joins import lacking, matching
from residua.operators.ordering import with_row_number_within
from residua.scratch import materialize

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
PART_TURNS = 256

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_MARKER_TAIL = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column | str) -> Column:
    """Escape markers in the text so they are not parsed as delimiters."""
    return regexp_replace(text, f"<{_MARKER_TAIL}", r"<\\")


def unescape(text: Column) -> Column:
    """Restore escaped markers. Inverse of ``escape``."""
    return regexp_replace(text, rf"<\\{_MARKER_TAIL}", "<")


def _merged(turns: Column) -> Column:
    """Merge sorted turns into blocks of ``role`` and ``texts``, starting a new block when the role changes."""
    block_type = "struct<role: string, texts: array<string>>"
    initial_state = struct(array(), lit(None)).cast(
        f"struct<closed: array<{block_type}>, open: {block_type}>"
    )

    def finalize_blocks(state: Column) -> Column:
        return when(state.open.isNull(), state.closed).otherwise(
            concat(state.closed, array(state.open))
        )

    def add_turn(state: Column, turn: Column) -> Column:
        is_same_role = state.open.role == turn.role
        closed = when(is_same_role, state.closed).otherwise(finalize_blocks(state))
        texts = when(
            is_same_role, concat(state.open.texts, array(turn.text))
        ).otherwise(array(turn.text))
        return struct(
            closed.alias("closed"),
            struct(turn.role.alias("role"), texts.alias("texts")).alias("open"),
        )

    return aggregate(turns, initial_state, add_turn, finalize_blocks)


def _build_segments(
    block: Column, emit_open: Column, emit_close: Column, loss_roles: Sequence[str]
) -> Column:
    """Build one struct per turn in a block: its ``text``, the markers ``before`` and ``after`` it, and ``has_loss``."""

    def build_segment(text: Column, index: Column) -> Column:
        header = when(
            emit_open & (index == 0), concat(lit(OPEN), escape(block.role))
        ).otherwise("")
        return struct(
            concat(header, lit(TEXT)).alias("before"),
            escape(text).alias("text"),
            when(emit_close & (index == size(block.texts) - 1), CLOSE)
            .otherwise("")
            .alias("after"),
            block.role.isin(*loss_roles).alias("has_loss"),
        )

    return transform(block.texts, build_segment)


def _compute_loss_spans(segments: Column) -> Column:
    initial_state = struct(lit(0), array()).cast(
        "struct<at: int, spans: array<struct<start: int, end: int>>>"
    )

    def add_segment(state: Column, segment: Column) -> Column:
        start = state.at + length(segment.before)
        end = start + length(segment.text)
        extended = concat(
            state.spans, array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(segment.has_loss, extended).otherwise(state.spans)
        return struct((end + length(segment.after)).alias("at"), spans.alias("spans"))

    return aggregate(segments, initial_state, add_segment, lambda state: state.spans)


def _collect_sorted_turns(condition: Column) -> Column:
    return sort_array(collect_list(when(condition, struct(*_TURN_ORDER)))).alias(
        "turns"
    )


def _group_turns_by_part(turns: DataFrame, part_turns: int) -> DataFrame:
    """Collect the ``turns`` of each ``part``, with ``role_before`` and ``role_after`` (null at conversation boundaries).

    A turn at a part boundary is replicated to the adjacent part to make its role available there.
    """
    # Break ties by input partition ID so that many duplicates of one row can span several range partitions.
    with_origin = turns.withColumn("origin", spark_partition_id())
    numbered = with_row_number_within(
        with_origin, "conv_id", [*_TURN_ORDER, "origin"], "number"
    )
    prev_part, current_part, next_part = (
        floor((col("number") + offset) / part_turns) for offset in (-2, -1, 0)
    )
    replicated = numbered.withColumn(
        "part", explode(array_distinct(array(prev_part, current_part, next_part)))
    )
    grouped = replicated.groupBy("conv_id", "part").agg(
        _collect_sorted_turns(current_part == col("part")),
        F.max(when(current_part < col("part"), col("role"))).alias("role_before"),
        F.max(when(current_part > col("part"), col("role"))).alias("role_after"),
    )
    return grouped.filter(size("turns") > 0)


def _group_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group turns like ``_group_turns_by_part``, but with a single shuffle for conversations that fit in one part."""
    long_ids = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    single_part = (
        lacking(turns, long_ids, ["conv_id"])
        .groupBy("conv_id")
        .agg(_collect_sorted_turns(lit(True)))
    )
    multi_part = _group_turns_by_part(
        matching(turns, long_ids, ["conv_id"]), part_turns
    )
    return multi_part.unionByName(
        single_part.withColumn("part", lit(0)), allowMissingColumns=True
    )


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as one row per conversation, split every ``part_turns`` turns.

    Returns ``conv_id``, a zero-based ``part``, ``is_last``, ``open_role``, ``formatted`` and ``loss_spans``: the
    half-open code point ranges within the part that cover the texts of ``loss_roles``. ``open_role``
    is the block's role if the part starts mid-block, and null otherwise. A turn's text is never split.

    A null text or role is treated as empty. A null ``turn`` sorts last, and ties are broken by role, then text.
    Duplicate rows remain separate turns. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input produces empty output.
    """
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    starts_mid_block = col("role_before").eqNullSafe(element_at("blocks", 1).role)
    ends_mid_block = col("role_after").eqNullSafe(element_at("blocks", -1).role)

    def build_block_segments(block: Column, index: Column) -> Column:
        emit_open = (index > 0) | ~starts_mid_block
        emit_close = (index < size("blocks") - 1) | ~ends_mid_block
        return _build_segments(block, emit_open, emit_close, loss_roles)

    merged = _group_turns(cleaned, part_turns).withColumn(
        "blocks", _merged(col("turns"))
    )
    rendered = transform(
        "segments", lambda segment: concat(segment.before, segment.text, segment.after)
    )
    return merged.withColumn(
        "segments", flatten(transform("blocks", build_block_segments))
    ).select(
        "conv_id",
        "part",
        col("role_after").isNull().alias("is_last"),
        when(starts_mid_block, col("role_before")).alias("open_role"),
        array_join(rendered, "").alias("formatted"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def parse_turns(
    formatted: Column | str, open_role: Column | str | None = None
) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each original, unmerged turn.

    Pass ``open_role`` to parse one part of a long conversation independently.
    """
    if open_role is not None:
        formatted = concat_ws("", concat(lit(OPEN), escape(open_role)), formatted)

    def parse_block(fields: Column) -> Column:
        role = unescape(substr(fields[0], lit(len(OPEN) + 1)))
        texts = F.slice(fields, 2, size(fields))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    blocks = transform(split(formatted, CLOSE), lambda block: split(block, TEXT))
    return flatten(transform(blocks, parse_block))


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract and unescape the text in each loss span, then concatenate it without separators."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.end - span.start)),
    )
    return array_join(texts, "")
