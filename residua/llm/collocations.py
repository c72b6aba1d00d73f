"""Collocations: frequent phrases whose parts rarely occur separately.

A phrase is split into a prefix and a suffix at each word boundary, and scored by the minimum Dice
coefficient over those splits. All calculations use integer arithmetic.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    struct,
    transform,
)

from residua.llm.phrase_counts import PhraseCounts
from residua.operators.joins import join_skewed
from residua.operators.ordering import with_row_number_within
from residua.scratch import materialize

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


def _to_decimal_count(count: Column | str) -> Column:
    return coalesce(count, lit(0)).cast("decimal(25, 0)")


def find_weakest_split(
    count: Column, prefix_counts: Column, suffix_counts: Column
) -> Column:
    """Return the ``score``, prefix count ``l`` and suffix count ``r`` of a phrase's lowest-scoring split.

    ``prefix_counts`` and ``suffix_counts`` are both ordered by split position. Ties go to the first split.
    """

    def score_split(prefix_count: Column, index: Column) -> Column:
        score = call_function(
            "div",
            _to_decimal_count(count) * (2 * MAX_SCORE),
            _to_decimal_count(prefix_count) + _to_decimal_count(suffix_counts[index]),
        )
        return struct(
            score.alias("score"),
            index.alias("place"),
            prefix_count.alias("l"),
            suffix_counts[index].alias("r"),
        )

    return array_min(transform(prefix_counts, score_split))


def _decode_phrases(counts: PhraseCounts) -> Iterator[DataFrame]:
    """Yield phrases of each length from two up, with ``words``, prefix counts (``heads``) and suffix counts (``tails``)."""
    empty_counts = array().cast("array<bigint>")
    phrases = counts.words.withColumns(
        {"words": array("word"), "heads": empty_counts, "tails": empty_counts}
    )
    for pairs in counts.pairs:
        subphrases = phrases.select(
            "id", struct("lang", "words", "count", "heads", "tails")
        )
        joined = join_skewed(pairs, subphrases.toDF("left", "front"), ["left"])
        joined = join_skewed(joined, subphrases.toDF("right", "back"), ["right"])
        columns = {
            "lang": col("front.lang"),
            "words": concat("front.words", F.slice("back.words", -1, 1)),
            "heads": concat("front.heads", array("front.count")),
            "tails": concat(array("back.count"), "back.tails"),
        }
        phrases = materialize(
            joined.withColumns(columns).select("id", "count", *columns)
        )
        yield phrases


def _drop_fragments(
    phrases: DataFrame, longer_phrases: DataFrame | None, fragment_percent: int
) -> DataFrame:
    """Drop phrases that mostly occur inside a single longer phrase.

    Checking one-word extensions is enough: any longer extension contains one of them and cannot be more frequent.
    """
    if longer_phrases is None:
        return phrases
    extensions = longer_phrases.withColumn("id", explode(array("left", "right")))
    joined = phrases.join(
        extensions.groupBy("id").agg(F.max("count").alias("held")), "id", "left"
    )
    return joined.filter(
        100 * _to_decimal_count("held") < fragment_percent * _to_decimal_count("count")
    ).select(phrases.columns)


def score_phrases(counts: PhraseCounts, fragment_percent: int = 80) -> DataFrame:
    """Score the phrases of two or more words found by ``count_phrases``.

    Returns ``lang``, ``phrase``, its count ``a``, the prefix and suffix counts ``l`` and ``r`` of its weakest split,
    the language's word count ``n``, and the ``score``: ``MAX_SCORE * 2a / (l + r)``, rounded down. A phrase is
    dropped if a longer phrase contains it and accounts for at least ``fragment_percent`` of its count.
    """
    if not counts.pairs:
        raise ValueError("Count phrases of at least two words.")
    phrases_by_length = zip_longest(_decode_phrases(counts), counts.pairs[1:])
    phrases = reduce(
        DataFrame.union,
        (
            _drop_fragments(current, longer, fragment_percent)
            for current, longer in phrases_by_length
        ),
    )
    return (
        join_skewed(phrases, counts.totals, ["lang"])
        .withColumns({"phrase": array_join("words", " "), "a": col("count")})
        .withColumn("cut", find_weakest_split(col("count"), col("heads"), col("tails")))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_collocations(scored: DataFrame, per_lang: int = 2000) -> DataFrame:
    """Return the top ``per_lang`` rows of ``score_phrases`` for each language, with a one-based ``rank``.

    Rows are ordered by descending score and count, then by the phrase's UTF-8 bytes. Ranks are computed over range
    partitions, so no single task has to process an entire language.
    """
    ranked = with_row_number_within(
        materialize(scored), "lang", [desc("score"), desc("a"), "phrase"], "rank"
    )
    return ranked.filter(col("rank") <= per_lang).select(
        "lang", "rank", *scored.drop("lang").columns
    )
