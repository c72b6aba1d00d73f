"""Test quality rules against a pure-Python reference implementation."""

from collections import Counter
from random import Random

from pyspark.sql.functions import assert_true, lit

from residua.llm import filler, queries
from residua.llm.quality_rules import (
    DEFAULT_RULES,
    REPETITIVE,
    TOO_SHORT,
    Rule,
    RuleProfile,
)
from residua.llm.quality_rules import filter_documents, profile_rules, with_verdict
from tests.llm.support import (
    collect_multiset,
    read_table_rows,
    with_clashing_columns,
    words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def plain_rejections(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = reference_metrics(
        text
    )
    return [
        n_words < 50,
        2 * n_repeat_words > n_words,
        not 2 * n_words <= word_chars <= 15 * n_words,
        4 * n_symbols > n_words,
        10 * n_dup_lines > 7 * sum(bool(words(line)) for line in text.split("\n")),
        sum(map(str.isupper, text)) > 2 * n_words,
        sum(map(str.isdigit, text)) > 3 * n_words,
    ]


def test_verdicts_match_reference_for_each_rule_in_isolation(spark):
    base_words = filler.words(Random(0), 60, 60).split()
    texts = [" ".join(base_words[:n]) for n in (49, 50)] + [
        " ".join(base_words + base_words[:n]) for n in (20, 21)
    ]
    texts += [
        " ".join(word + char * n for word in base_words)
        for char in "xÉ7"
        for n in range(1, 14)
    ]
    texts += [
        " ".join(base_words) + suffix * n
        for suffix in ("#", "\nagain")
        for n in range(20)
    ]
    rejections = list(map(plain_rejections, texts))
    assert {flags.index(True) for flags in rejections if sum(flags) == 1} == set(
        range(len(DEFAULT_RULES))
    )
    verdicts_df = with_verdict(
        spark.createDataFrame(zip(texts), "text string"), DEFAULT_RULES
    )
    assert dict(verdicts_df.collect()) == {
        text: not any(flags) for text, flags in zip(texts, rejections)
    }


def test_metrics_match_reference_on_edge_case_and_random_texts(spark, odd_docs):
    rng, alphabet = Random(0), [
        "a",
        "b",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        " ",
    ]
    texts = spark.createDataFrame(
        [("".join(rng.choices(alphabet, k=n)),) for n in range(300)], "text string"
    )
    docs = with_clashing_columns(odd_docs.select("text").union(texts))
    actual = (
        with_verdict(docs, DEFAULT_RULES, METRIC_COLUMNS)
        .select("text", *METRIC_COLUMNS)
        .collect()
    )
    assert len(actual) == docs.count() and all(
        row[1:] == reference_metrics(row.text) for row in actual
    )


def test_cascade_order_ignores_rows_rejected_by_earlier_rules():
    cheap, redundant, costly = rules = [
        Rule(name, lit) for name in ("cheap", "redundant", "costly")
    ]
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert RuleProfile(rules, [1, 2, 100], outcomes).cascade() == [
        cheap,
        costly,
        redundant,
    ]


def test_profile_measures_cost_and_selectivity(odd_docs, odd_rows):
    profile = profile_rules(odd_docs, [REPETITIVE, TOO_SHORT])
    n_short = sum(
        count for (_, is_short), count in profile.outcomes.items() if is_short
    )
    assert n_short == sum(len(words(row[1])) < 50 for row in odd_rows)
    assert profile.nanoseconds[0] > profile.nanoseconds[1] and profile.cascade() == [
        TOO_SHORT,
        REPETITIVE,
    ]


def test_rule_cost_excludes_reported_metrics(odd_docs):
    has_capitals = Rule("has_capitals", lambda get_metric: get_metric("n_capitals") > 0)
    baseline, reported = (
        profile_rules(odd_docs, [REPETITIVE, has_capitals], report=report)
        for report in ((), METRIC_COLUMNS)
    )
    assert reported.outcomes == baseline.outcomes
    assert (
        reported.nanoseconds[0] / reported.nanoseconds[1]
        < baseline.nanoseconds[0] / baseline.nanoseconds[1]
    )


def test_rejected_documents_skip_later_rules(odd_docs):
    asserting_rule = Rule(
        "trap", lambda get_metric: assert_true(get_metric("n_words") >= 50).isNotNull()
    )
    assert collect_multiset(
        with_verdict(odd_docs, [TOO_SHORT, asserting_rule])
    ) == collect_multiset(with_verdict(odd_docs, [TOO_SHORT]))


def test_filter_result_is_independent_of_rule_order(odd_docs):
    docs = with_clashing_columns(odd_docs)
    expected = (
        with_verdict(docs, DEFAULT_RULES[::-1], name="verdict")
        .filter("verdict")
        .drop("verdict")
    )
    assert (
        collect_multiset(filter_documents(docs)) == collect_multiset(expected)
        and 0 < expected.count() < docs.count()
    )
    assert filter_documents(docs.limit(0)).isEmpty()


def test_metrics_and_verdicts_on_sample_data(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter()
    for row in queries.rule_verdicts(spark, sample_dir).collect():
        assert row[1:6] == reference_metrics(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)
        confusion_matrix[labels.get(row.doc_id), row.kept] += not row.base_failed
    assert (
        not texts
        and confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
