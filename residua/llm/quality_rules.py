"""Heuristic quality rules evaluated as a short-circuit cascade, using only native Spark expressions.

A document is kept if no rule rejects it, so rule order never affects the result. It does affect cost,
because a rejected document skips all later rules. Rules are therefore profiled on a sample and ordered
by rejections per unit of runtime.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    reflect,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from residua.functions.values import remove_characters
from residua.llm.frames import unique_column_name, with_struct_fields
from residua.llm.texts import split_words

SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, including inside array lambdas."""
    return transform(array(value), body)[0]


def _find_duplicates(
    items: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``items`` and return every element that equals an adjacent one."""
    return _let(
        sort_array(items),
        lambda ordered: F.filter(
            ordered,
            lambda item, i: are_equal(item, get(ordered, i - 1))
            | are_equal(item, get(ordered, i + 1)),
        ),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once, in near-linear time.

    Candidates are found by sorting integer keys with the trigram hash in the high bits and its position
    in the low bits. Only candidates are compared as strings, which rules out hash collisions.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start), get(words, start + 1), get(words, start + 2)]

    def build_trigram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    keys = transform(
        start_words, lambda _, i: shiftleft(xxhash64(*get_trigram(i)), 32).bitwiseOR(i)
    )
    candidates = _find_duplicates(
        keys, lambda left, right: shiftright(left.bitwiseXOR(right), 32) == 0
    )
    trigrams = transform(
        transform(candidates, lambda key: key.bitwiseAND(2**31 - 1).cast("int")),
        build_trigram_struct,
    )
    duplicates = _find_duplicates(trigrams, lambda left, right: left.run == right.run)
    word_positions = flatten(
        transform(
            duplicates, lambda dup: array(dup.start, dup.start + 1, dup.start + 2)
        )
    )
    return size(array_distinct(word_positions))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


# Document metrics available to rules, each computed from the text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: octet_length(text)
    - octet_length(remove_characters(text, SYMBOLS)),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    ),
    "n_repeat_words": lambda text, words: _count_repeated_trigram_words(words),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_digits": lambda text, words: regexp_count(text, lit("[0-9]")),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. ``rejects`` receives a function that maps a name in ``METRICS`` to its value."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


TOO_SHORT = Rule("too_short", lambda metric: metric("n_words") < 50)
REPETITIVE = Rule(
    "repetitive", lambda metric: 100 * metric("n_repeat_words") > 50 * metric("n_words")
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        lambda metric: ~try_divide(metric("word_chars"), metric("n_words")).between(
            2, 15
        ),
    ),
    Rule("symbol_heavy", lambda metric: 4 * metric("n_symbols") > metric("n_words")),
    Rule(
        "repeated_lines",
        lambda metric: 10 * metric("n_dup_lines") > 7 * metric("n_lines"),
    ),
    Rule("shouting", lambda metric: metric("n_capitals") > 2 * metric("n_words")),
    Rule("mostly_numbers", lambda metric: metric("n_digits") > 3 * metric("n_words")),
)


def _compute_metric(name: str, words: Column) -> Column:
    return METRICS[name](coalesce("text", lit("")), words).cast("bigint")


def _bind_metrics(
    report: Sequence[str], body: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """Call ``body`` with a metric lookup for ``text``. Metrics in ``report`` are precomputed; the rest are lazy."""

    def bind_words(words: Column) -> Column:
        def bind_precomputed(precomputed: Column) -> Column:
            return body(
                lambda name: (
                    precomputed[report.index(name)]
                    if name in report
                    else _compute_metric(name, words)
                )
            )

        return _let(
            array(*(_compute_metric(name, words) for name in report)), bind_precomputed
        )

    return _let(split_words("text"), bind_words)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: total runtime per rule and document count per combination of verdicts."""

    rules: Sequence[Rule]
    nanoseconds: Sequence[int]
    outcomes: dict[tuple[bool, ...], int]

    def cascade(self) -> list[Rule]:
        """Greedily order the rules by rejections per unit cost, counting only documents that pass earlier rules."""
        ordered_rules, remaining, passing = (
            [],
            list(range(len(self.rules))),
            self.outcomes,
        )

        def score_rule(index: int) -> tuple[float, int]:
            cost = max(self.nanoseconds[index], 1)
            return (
                sum(count for verdicts, count in passing.items() if verdicts[index])
                / cost,
                -cost,
            )

        while remaining:
            best_index = max(remaining, key=score_rule)
            remaining.remove(best_index)
            ordered_rules.append(self.rules[best_index])
            passing = {
                verdicts: count
                for verdicts, count in passing.items()
                if not verdicts[best_index]
            }
        return ordered_rules


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = 2000,
    report: Sequence[str] = (),
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` documents, timing each rule on the executors.

    Metrics in ``report`` are excluded from rule timings because ``with_verdict`` computes them for every document.
    """
    nano_time = reflect(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rules(metric: Callable[[str], Column]) -> Column:
        verdicts = [lit(False), *(rule.rejects(metric) for rule in rules)]
        return array(
            *(
                struct(verdict.eqNullSafe(True).alias("rejects"), nano_time.alias("at"))
                for verdict in verdicts
            )
        )

    sample_df = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    timings_df = sample_df.select(_bind_metrics(report, time_rules).alias("trials"))
    timestamps = col("trials.at")
    durations = array(
        *(
            F.sum(timestamps[index + 1] - timestamps[index])
            for index in range(len(rules))
        )
    )
    rows = (
        timings_df.groupBy(F.slice("trials.rejects", 2, len(rules)))
        .agg(F.count("*"), durations)
        .collect()
    )
    nanoseconds = [sum(row[2][index] for row in rows) for index in range(len(rules))]
    return RuleProfile(
        rules, nanoseconds, {tuple(verdicts): count for verdicts, count, _ in rows}
    )


def with_verdict(
    docs: DataFrame,
    cascade: Sequence[Rule],
    report: Sequence[str] = (),
    name: str = "kept",
) -> DataFrame:
    """Add column ``name``, true if no rule in ``cascade`` rejects ``text``, and the ``METRICS`` listed in ``report``.

    Reported metrics are computed for every document and reused by the rules. Other metrics are computed
    only when the cascade reaches a rule that needs them. Requires no shuffle.

    Null text is treated as empty, and long texts are not truncated. A rule that evaluates to null does not
    reject. Rows are evaluated independently, regardless of IDs or duplicates. Existing columns with the
    output names are replaced and all others are preserved. Empty input gives empty output.
    """

    def evaluate_rules(metric: Callable[[str], Column]) -> Column:
        passes_rules = lit(True)
        for rule in reversed(cascade):
            passes_rules = when(rule.rejects(metric), False).otherwise(passes_rules)
        return struct(
            *(metric(field).alias(field) for field in dict.fromkeys(report)),
            passes_rules.alias(name)
        )

    return with_struct_fields(docs, _bind_metrics(report, evaluate_rules))


def filter_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass all ``rules``, profiling a sample to choose the cheapest evaluation order."""
    verdict_col = unique_column_name(docs, "kept")
    return (
        with_verdict(docs, profile_rules(docs, rules).cascade(), name=verdict_col)
        .filter(verdict_col)
        .drop(verdict_col)
    )
