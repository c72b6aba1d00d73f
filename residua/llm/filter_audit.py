"""Measure how many documents each filter removes under every possible filter order.

The texts are scanned once to build a bitmask with one bit per failed filter. Documents with the same mask
have the same outcome in any order, so each part of the corpus aggregates to at most ``2 ** n_filters``
per-mask counts (cells). A recursive CTE then extends every prefix of an order with each unused filter and
computes that step's metrics from the cells.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
)

from residua.operators.joins import join_skewed
from residua.scratch import materialize

# Each part produces n * n! rows for n filters: 322,560 for eight.
MAX_FILTERS = 8

# ``applied`` is the bitmask of the filters in ``prefix``. LIMIT ALL disables Spark's row limit for recursive CTEs.
_STEPS_SQL = """
WITH RECURSIVE steps (part, prefix, applied, figures) AS (
    SELECT part, '', 0, CAST(NULL AS STRUCT<{figure_types}>) FROM {{parts}}
    UNION ALL
    SELECT steps.part, prefix || letter, applied | bit, struct({figures})
    FROM steps JOIN {{parts}} AS parts ON steps.part = parts.part
    LATERAL VIEW inline(array({filters})) AS letter, bit
    WHERE applied & bit = 0
)
SELECT * FROM steps LIMIT ALL
"""
_REMOVED_AT_STEP_SQL = "cell.mask & bit > 0 AND cell.mask & applied = 0"
# For each metric, the predicate that selects the cells to count.
_COUNT_PREDICATES = {
    "kept": "cell.mask & (applied | bit) = 0",
    "removed": _REMOVED_AT_STEP_SQL,
    "redundant": "cell.mask & bit > 0 AND cell.mask & applied > 0",
    "unique_fails": "cell.mask = bit",
}


@dataclass(frozen=True)
class Filters:
    """A set of filters, each identified by a single letter. Mask bits are assigned in alphabetical order.

    Attributes:
        fails_if: Failure predicates on a document's own columns. A null result counts as a pass.
        copies: The letter of the optional deduplication filter, which fails a document if one with a smaller
            ``doc_id`` has the same text.
    """

    fails_if: Mapping[str, Column]
    copies: str | None = None

    def __post_init__(self):
        names = [*self.fails_if, *filter(None, [self.copies])]
        if not 0 < len(set(names)) == len(names) <= MAX_FILTERS or not all(
            len(n) == 1 and n.isalpha() for n in names
        ):
            raise ValueError(
                f"Name 1 to {MAX_FILTERS} filters by different single letters, not {names}."
            )

    @property
    def bits(self) -> dict[str, int]:
        """Mapping from filter letter to its bit in the failure mask."""
        return {
            letter: 1 << index
            for index, letter in enumerate(
                sorted([*self.fails_if, *(self.copies or "")])
            )
        }


def compute_failure_masks(
    docs: DataFrame, filters: Filters, part: Column | str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``part`` (empty if null) and the ``mask`` of failed filters for each row of ``docs``.

    Every filter is evaluated on every row, so a text is a duplicate even if its original fails another filter.
    Texts of any length are compared by SHA-256, with null treated as empty. Rows that share an ID are not
    duplicates of each other, and a row with a null ID is neither a duplicate nor an original. Other columns
    are ignored.
    """

    def encode_failure(fails: Column, letter: str) -> Column:
        return fails.eqNullSafe(True).cast("int") * filters.bits[letter]

    mask = sum(
        (encode_failure(fails, letter) for letter, fails in filters.fails_if.items()),
        lit(0),
    )
    columns = "doc_id", coalesce(part, lit("")).alias("part"), mask.alias("mask")
    if not filters.copies:
        return docs.select(*columns)

    hashed_docs = materialize(
        docs.select(
            *columns, unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
        )
    )
    id_ranges = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_digests = materialize(
        id_ranges.filter(col("first_id") < col("last_id")).drop("last_id")
    )
    mask = col("mask") + encode_failure(col("doc_id") > col("first_id"), filters.copies)
    return join_skewed(hashed_docs, duplicate_digests, ["digest"], "left").select(
        "doc_id", "part", mask.alias("mask")
    )


def count_by_mask(
    masks: DataFrame, labels: DataFrame | None = None, **predicates: Column
) -> DataFrame:
    """Count the output rows of ``compute_failure_masks`` per ``part`` and ``mask``, as ``n_docs``.

    Each entry in ``predicates`` adds a column of that name, counting the documents with a row in ``labels``
    (joined on ``doc_id``) that satisfies it. Duplicate labels count once; null and missing labels do not count.
    """
    if predicates:
        label_flags = labels.groupBy("doc_id").agg(
            *(bool_or(cond).alias(name) for name, cond in predicates.items())
        )
        masks = join_skewed(masks, label_flags, ["doc_id"], "left")
    return masks.groupBy("part", "mask").agg(
        count("*").alias("n_docs"), *(count_if(n).alias(n) for n in predicates)
    )


def _steps(mask_counts: DataFrame, filters: Filters) -> DataFrame:
    """Compute the metrics (``figures``) for the last step of every filter order ``prefix``, per ``part``."""
    metric_specs = {
        name: (condition, "n_docs") for name, condition in _COUNT_PREDICATES.items()
    }
    metric_specs |= {
        name: (_REMOVED_AT_STEP_SQL, name)
        for name in mask_counts.drop("part", "mask", "n_docs").columns
    }
    metric_exprs = (
        f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.`{count_col}`, 0L)) AS `{name}`"
        for name, (condition, count_col) in metric_specs.items()
    )
    query = _STEPS_SQL.format(
        figures=", ".join(metric_exprs),
        figure_types=", ".join(f"`{name}`: BIGINT" for name in metric_specs),
        filters=", ".join(
            f"('{letter}', {bit})" for letter, bit in filters.bits.items()
        ),
    )
    parts = materialize(
        mask_counts.groupBy("part").agg(
            collect_list(struct(*mask_counts.drop("part").columns)).alias("cells")
        )
    )
    return materialize(mask_counts.sparkSession.sql(query, parts=parts))


def audit_filter_orders(mask_counts: DataFrame, filters: Filters) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step`` from the output of ``count_by_mask``.

    Each row counts the part's documents that are ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter but were removed earlier) and ``unique_fails`` (fail only this filter). The label counts
    from ``count_by_mask`` follow, each restricted to the documents the step removes. ``shapley`` sums the
    filter's removals over all orders; dividing it by the number of orders gives the filter's Shapley value.
    Rows with zero counts are included, but empty input produces no rows.
    """
    steps = _steps(mask_counts, filters)
    n_filters = len(filters.bits)
    orders = steps.filter(length("prefix") == n_filters).select(
        "part", col("prefix").alias("filter_order")
    )
    filter_window = Window.partitionBy("part", substr("filter_order", "step", lit(1)))
    return (
        orders.withColumn("step", explode(sequence(lit(1), lit(n_filters))))
        .withColumn("prefix", left("filter_order", "step"))
        .join(steps, ["part", "prefix"])
        .select("part", "filter_order", "step", "figures.*")
        .withColumn("shapley", F.sum("removed").over(filter_window))
    )
