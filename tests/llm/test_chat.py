"""Exact round-trip tests for chat formatting. All turns defined here are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from residua.llm.chat import (
    PART_TURNS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from residua.llm.chat_audit import chat_digests
from tests.llm.support import read_table_rows, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def conversations(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_rows in sorted(grouped.items()):
        turns = [(role, text) for *_, role, text in sorted(conv_rows)]
        yield conv_id, turns, "".join(
            text for role, text in turns if role == "assistant"
        )


def expected_digests(rows):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    return [
        (
            conv_id,
            len(turns),
            digest("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(loss_text),
            digest(loss_text),
        )
        for conv_id, turns, loss_text in conversations(rows)
    ]


def test_consecutive_turns_with_same_role_share_a_block(spark):
    rows = [
        (1, 3, "assistant", "😀</turn>"),
        (1, 0, "user", "a<b"),
        (1, 1, "user", "c"),
        (1, 4, "assistant", "d"),
    ]
    row = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).first()
    assert (
        row.formatted
        == "<turn>user<text>a<b<text>c</turn>\n<turn>assistant<text>😀<\\/turn><text>d</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀<\\/turn>",
        "d",
    ]


def test_turns_containing_control_strings_round_trip(spark):
    rows = [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    assert [
        row[:5]
        for row in chat_digests(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    ] == expected_digests(rows)


@pytest.fixture(scope="module")
def hostile_rows():
    rng = Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "\n",
        "é😀",
        "$1",
        "",
    ]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(5)]),
            rng.choice(["user", "assistant", "assistant", None, "<text>\n"]),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(8)))] * 9]
            ),
        )
        for _ in range(900)
    ]
    rows += [*rows[:40], (-1, 0, "assistant", "<" + "\\" * 300_000)]
    rows += [
        (-2, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(3000)
    ]
    return rows + [(-3, 1, "assistant", "again")] * 700


def test_adversarial_and_edge_case_rows_round_trip(spark, hostile_rows):
    turns_df = with_clashing_columns(spark.createDataFrame(hostile_rows, TURNS_SCHEMA))
    formatted_df = format_conversations(turns_df, part_turns=len(hostile_rows))
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns("formatted"),
        extract_loss_text("formatted", "loss_spans"),
    )
    assert sorted(parsed_df.collect()) == list(conversations(hostile_rows))


@pytest.mark.parametrize("part_turns", [1, 3, PART_TURNS])
def test_concatenated_parts_match_full_conversation(
    spark, with_settings, hostile_rows, part_turns
):
    turns_df = with_clashing_columns(
        spark.createDataFrame(hostile_rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 part", "1 number")
    expected = dict(
        format_conversations(turns_df, part_turns=len(hostile_rows))
        .select("conv_id", "formatted")
        .collect()
    )
    with with_settings(NO_COALESCE_CONF):
        parts = sorted(format_conversations(turns_df, part_turns=part_turns).collect())
        digests = sorted(chat_digests(turns_df, part_turns).collect())
    concatenated = defaultdict(str)
    for part in parts:
        concatenated[part.conv_id] += part.formatted
        assert 0 < part.formatted.count("<text>") <= part_turns
        assert part.is_last == (concatenated[part.conv_id] == expected[part.conv_id])
    assert concatenated == expected
    assert digests == [
        (*row, len(expected[row[0]])) for row in expected_digests(hostile_rows)
    ]


def test_skewed_conversation_is_spread_across_partitions(spark, with_settings):
    turns_df = spark.range(0, 150_000, 1, 4).selectExpr(
        "if(id % 3 = 0, -1, id div 9) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "string(id) AS text",
    )
    with with_settings(NO_COALESCE_CONF):
        parts_df = format_conversations(turns_df).filter("conv_id = -1")
        partition_counts_df = parts_df.groupBy(spark_partition_id()).agg(
            F.sum(size("loss_spans"))
        )
        turn_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(turn_counts) == 50_000 and max(turn_counts) < 15_000


def test_digests_on_sample_data_and_empty_input(spark, sample_dir):
    turns_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    expected = expected_digests(
        read_table_rows(sample_dir, "conversations", *turns_df.columns)
    )
    assert sorted(chat_digests(turns_df).drop("formatted_chars").collect()) == expected
    assert chat_digests(turns_df.limit(0)).isEmpty()
