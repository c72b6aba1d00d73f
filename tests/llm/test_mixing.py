"""Tests for source mixing against reference implementations of target allocation and fair queueing."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, xxhash64

from residua.llm import mixing, queries
from tests.llm.support import (
    collect_multiset,
    read_table_rows,
    with_clashing_columns,
    words,
)


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_report(report, rows):
    expected_doc_sizes = Counter(
        (doc_id, source, len(words(text))) for doc_id, text, source in rows
    )
    assert (
        Counter((row.doc_id, row.source, row.size) for row in report)
        == expected_doc_sizes
    )
    sizes, sampled_words = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_targets(sizes)
    assert all(row.target == pytest.approx(targets[row.source]) for row in report)
    assert all(row.source_size == sizes[row.source] for row in report)
    assert all(
        row.copies == math.ceil(row.taken / max(row.size, 1)) <= 3 for row in report
    )
    assert 0.998 * sizes.total() - 1 <= sampled_words.total() <= sizes.total()
    assert all(
        abs(sampled_words[source] - target) <= 0.003 * target + 2
        for source, target in targets.items()
    )


def reference_fair_queue(queues, targets, tolerance):
    """Schedule entries by virtual finish time. ``queues`` maps each source to its shuffled document sizes."""
    entries = []
    for source, sizes in queues.items():
        offset = 0
        for size in sizes * 3:
            max_words = math.ceil(tolerance * max(targets[source], offset))
            end = offset + size
            while offset < end:
                n_words = min(max_words, end - offset)
                offset += n_words
                entries.append((offset / targets[source], source, n_words))
    entries.sort()
    running_totals = accumulate(n_words for *_, n_words in entries)
    return [
        (*entry, total)
        for entry, total in zip(entries, running_totals)
        if total <= round(sum(targets.values()))
    ]


def build_mixing_plan(docs):
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    return sizes, targets, mixing.build_fair_schedule(sizes, targets)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_sample_mix_meets_targets_without_python_udfs(
    spark, data_root, plans_of, scale
):
    sample_dir = str(data_root / scale)
    spark.sparkContext.setJobDescription("source_mix")
    report = queries.source_mix(spark, sample_dir).collect()
    spark.sparkContext.setJobDescription(None)
    assert_valid_report(
        report, read_table_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert plans_of("source_mix")
    assert not any(
        keyword in plan
        for plan in plans_of("source_mix")
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )


def test_edge_case_rows_with_capped_sources(odd_docs, odd_rows):
    docs = with_clashing_columns(odd_docs)
    sizes, targets, schedule = build_mixing_plan(docs)
    report = mixing.build_mix_report(sizes, targets, schedule).collect()
    assert_valid_report(
        report, [(doc_id, text, source) for doc_id, text, _, source, _ in odd_rows]
    )
    assert any(row.target == 3 * row.source_size for row in report)
    mixed = mixing.mix_documents(docs, sizes, schedule)
    assert mixed.columns == [*docs.columns, "turn"]
    assert sum(len(words(row.text)) for row in mixed.collect()) == sum(
        row.taken for row in report
    )
    assert collect_multiset(mixed, "doc_id") == Counter(
        (row.doc_id,) for row in report for _ in range(row.copies)
    )


def test_schedule_matches_reference_for_long_document_and_duplicate_rows(spark):
    rows = [(0, "w " * 20_000, "a long"), *[(1, "w " * 10, "b equal")] * 1000]
    rows += [(doc_id, "w " * (doc_id % 50), "c usual") for doc_id in range(2, 600)]
    sizes, targets, schedule = build_mixing_plan(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    )
    assert_valid_report(
        mixing.build_mix_report(sizes, targets, schedule).collect(), rows
    )

    shuffled, targets = sizes.orderBy(
        xxhash64(lit(0), "key", "copy")
    ).collect(), targets.select("source", "target")
    queues = {
        source: [row.size for row in shuffled if row.source == source]
        for source, _ in targets.collect()
    }
    actual = sorted(
        collect_multiset(schedule, "finish", "source", "words", "served").elements()
    )
    assert actual == reference_fair_queue(queues, dict(targets.collect()), 0.002)


def test_every_schedule_prefix_is_fair_regardless_of_skewed_source_partitioning(
    spark, with_settings
):
    docs = spark.range(3000).selectExpr(
        "id doc_id", "repeat('w ', 1 + id % 9) text", "least(id % 5, 2) source"
    )
    weights = spark.sql(
        "select * from values (0, 3.0), (1, 0.0), (2, 2.0), (9, 5.0) as t(source, weight)"
    )
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(sizes, weights, budget_share=0.5)
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        schedule = sorted(
            mixing.build_fair_schedule(sizes, targets).collect(),
            key=lambda entry: entry.served,
        )
    assert Counter(schedule) == collect_multiset(
        mixing.build_fair_schedule(sizes, targets)
    )
    word_counts = Counter()
    for entry in schedule:
        word_counts[entry.source] += entry.words
        assert (
            word_counts.total() == entry.served
            and abs(word_counts[0] - 0.6 * entry.served) <= 9
        )
    assert (
        set(word_counts) == {0, 2}
        and 0
        <= round(sum(1 + i % 9 for i in range(3000)) / 2) - word_counts.total()
        < 9
    )


def test_empty_table(odd_docs):
    assert mixing.build_mix_report(*build_mixing_plan(odd_docs.limit(0))).isEmpty()
