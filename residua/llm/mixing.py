"""Mix sources to target weights with weighted fair queueing, using only Spark expressions.

Each source is a queue of its shuffled documents, repeated once per epoch. A document's virtual
finish time is its source's cumulative word count at that point, divided by the source's target.
Serving all queues by finish time keeps every prefix of the mix close to the target proportions, and the
mix ends at the total budget. See Demers, Keshav and Shenker, "Analysis and Simulation of a Fair
Queueing Algorithm" (SIGCOMM 1989).

Fairness depends on small queue entries, so a document that is long relative to its source's target is
split into several entries and may be truncated at the end of the mix.

Running totals are computed over range partitions, so no task holds an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from residua.functions.values import typed_literal
from residua.llm.frames import document_key, unique_column_name, with_running_total
from residua.llm.texts import split_words
from residua.operators.joins import join_skewed
from residua.operators.ordering import with_row_number, with_row_number_within
from residua.scratch import materialize

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts nulls last."""
    return struct(col("source").isNull().alias("is_null"), "source")


def _source_document_key() -> Column:
    return document_key(_source_key(), "text").alias("key")


def _with_copy_numbers(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number per ``key``. Avoids shuffling ``df`` if ``sizes`` has no duplicate keys."""
    if sizes.groupBy("key").count().filter(col("count") > 1).isEmpty():
        return df.withColumn("copy", lit(1).cast("bigint"))
    indexed = df.withColumn("serial", monotonically_increasing_id())
    return materialize(
        with_row_number_within(indexed, "key", ["serial"], "copy").drop("serial")
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Count the words in each ``text`` once. Downstream steps reuse this narrow table."""
    word_count = F.size(split_words("text")).cast("bigint")
    sizes = materialize(
        docs.select(
            _source_document_key(), "doc_id", "source", word_count.alias("size")
        )
    )
    return _with_copy_numbers(sizes, sizes)


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    sources = with_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    weight = get(
        typed_literal(list(cycle), "array<double>"),
        ((col("number") - 1) % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Allocate ``budget_share`` of the total word count according to ``weights`` (source, weight).

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by
    weight. Returns ``source``, ``source_size``, ``target`` and ``epochs``, the number of passes to enqueue.
    Null is treated as a regular source. A source without a positive weight gets a target of 0, and a source
    with multiple weights uses the highest.
    """
    totals = sizes.groupBy(_source_key().alias("queue")).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key().alias("queue")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "queue", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    weight = col("weight")
    cap = max_epochs * col("source_size")

    # Water-filling: each iteration caps more sources and raises the words per unit of weight, until convergence.
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(weight * words_per_weight, cap.cast("double"))
    epochs = least(floor(try_divide(target, "source_size")) + 1, lit(max_epochs))
    return sources.select(
        "queue.source",
        "source_size",
        target.alias("target"),
        epochs.cast("int").alias("epochs"),
    )


def build_fair_schedule(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, tolerance: float = 0.002
) -> DataFrame:
    """Build the schedule: ``key``, ``copy``, ``source``, ``epoch``, ``size``, ``words``, ``finish`` and ``served``.

    Each entry covers the next ``words`` of its document's ``size``. A document is split only if it exceeds
    ``tolerance`` times its source's target, so every source ends within that tolerance, or a few words, of its target.
    ``served`` is the running word total up to and including the entry, and never exceeds the sum of the targets.
    Finish time ties are broken by source. Duplicate rows are shuffled independently. Documents with no words are skipped.
    """
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    queues = (
        targets.filter(col("target") > 0)
        .withColumn("queue", _source_key())
        .drop("source")
    )
    queues = with_running_total(queues, ["queue"], "source_size", "queue_end")
    queued = sizes.filter(col("size") > 0).select(
        "key", "copy", "size", _source_key().alias("queue")
    )
    queued = join_skewed(queued, queues, ["queue"]).withColumn(
        "draw", xxhash64(lit(seed), "key", "copy")
    )
    queued = with_running_total(
        materialize(queued), ["queue", "draw", "key", "copy"], "size", "document_end"
    )

    size = col("size")
    start = col("start")
    target = col("target")
    preceding_words = (
        col("epoch") * col("source_size")
        - (col("queue_end") - col("document_end"))
        - size
    )
    max_entry_words = ceil(tolerance * greatest(target, preceding_words))
    entry_words = least(size - start, max_entry_words)
    entries = (
        queued.withColumn("epoch", explode(sequence(lit(1), "epochs")))
        .withColumn("start", explode(sequence(lit(0), size - 1, max_entry_words)))
        .withColumns(
            {
                "words": entry_words,
                "finish": (preceding_words + start + entry_words) / target,
            }
        )
        .select("key", "copy", "queue.source", "epoch", "size", "words", "finish")
    )
    return with_running_total(entries, ["finish", "source"], "words", "served").filter(
        col("served") <= budget
    )


def build_mix_report(
    sizes: DataFrame, targets: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Report ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` words, ``copies`` and ``source`` per input row.

    ``copies`` includes a truncated final copy. Rows with null ids and duplicate rows are preserved.
    A null text has size 0. Empty input produces empty output.
    """
    queue_targets = targets.select(
        _source_key().alias("queue"), "source_size", "target"
    )
    usage = schedule.groupBy("key", "copy").agg(
        F.sum("words").alias("taken"), F.max("epoch").alias("copies")
    )
    report = join_skewed(
        sizes.withColumn("queue", _source_key()), queue_targets, ["queue"]
    )
    report = report.join(usage, ["key", "copy"], "left").fillna(
        {"taken": 0, "copies": 0}
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_documents(
    docs: DataFrame, sizes: DataFrame, schedule: DataFrame, output_col: str = "turn"
) -> DataFrame:
    """Return each row of ``docs`` once per scheduled epoch, adding or replacing the struct column ``output_col``.

    The struct holds ``epoch``, ``served`` (the sort key for the serving order) and ``cut_after``. ``cut_after``
    is null except for at most one row per source, whose text is truncated to that many words at the end of the
    mix. All other values are unchanged. Rows with no words are dropped. Empty input produces empty output.
    """
    n_words = nullif(F.sum("words"), F.max("size")).cast("int").alias("cut_after")
    occurrences = schedule.groupBy("key", "copy", "epoch").agg(
        struct("epoch", F.max("served").alias("served"), n_words)
    )
    keyed = _with_copy_numbers(
        docs.select(_source_document_key(), struct("*").alias("row")), sizes
    )
    temp_col = unique_column_name(docs, "_turn")
    mixed = keyed.join(
        occurrences.toDF("key", "copy", "epoch", temp_col), ["key", "copy"]
    ).select("row.*", temp_col)
    word_limit = col(temp_col).cut_after
    truncated_text = when(
        word_limit.isNotNull(),
        array_join(F.slice(split("text", _WORD_END), 1, word_limit), ""),
    )
    return mixed.withColumns(
        {"text": coalesce(truncated_text, "text"), output_col: col(temp_col)}
    ).drop(temp_col)
