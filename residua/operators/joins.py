"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, broadcast, col, explode, lit

from residua.scratch import materialize

# A lookup table with up to this many narrow rows may be inlined in the query plan instead of joined.
MAX_LOOKUP_ROWS = 10_000

# A key with more rows than this is treated as a hot key.
MAX_KEY_ROWS = 50_000


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect a table of at most ``MAX_LOOKUP_ROWS`` rows; otherwise return None so the caller can join instead."""
    rows = table.take(MAX_LOOKUP_ROWS + 1)
    return rows if len(rows) <= MAX_LOOKUP_ROWS else None


def _clear_output_partitioning(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(key, explode(array(key)))


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key in ``rows`` across tasks.

    Spark optimizes a skewed join only if both inputs come directly from a shuffle and nothing downstream
    relies on its partitioning. A ``distinct`` before the join or a ``groupBy`` after it, on the
    same keys, silently disables the optimization. Regenerating a join key as a new column re-enables it,
    and costs nothing if ``other`` turns out to be small enough to broadcast.
    """
    joined = rows.join(_clear_output_partitioning(other, keys[0]), list(keys), how)
    return _clear_output_partitioning(joined, keys[0])


def with_match_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether a row's keys exist in ``other``. Null keys never match."""
    flagged_keys = other.select(*keys).distinct().withColumn(name, lit(True))
    return join_skewed(rows, flagged_keys, keys, "left").select(
        *rows.columns, col(name).isNotNull().alias(name)
    )


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in ``other``.

    This function and ``lacking`` avoid semi and anti joins, which Spark pushes down through aggregations
    and projections. Expensive join keys would then be computed for every raw row, and more than once.
    """
    return join_skewed(rows, other.select(*keys).distinct(), keys).select(rows.columns)


def semi_join_skewed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join like ``matching``, without shuffling rows with hot keys. ``rows`` should be a stored table.

    AQE detects skew only by compressed size, and similar rows grow to many times that size when a
    task sorts them. Hot keys (fewer than one per ``MAX_KEY_ROWS`` rows) are therefore matched
    separately and broadcast. Only the remaining rows are shuffled. ``rows`` is scanned up to three
    times, and ``other`` twice.
    """
    hot_keys = (
        rows.groupBy(*keys).count().filter(col("count") > MAX_KEY_ROWS).select(*keys)
    )
    flagged = rows.join(
        broadcast(materialize(with_match_flag(hot_keys, other, keys, "_matched"))),
        list(keys),
        "left",
    )
    non_skewed_matches = matching(flagged.filter(col("_matched").isNull()), other, keys)
    return (
        flagged.filter("_matched").unionByName(non_skewed_matches).select(rows.columns)
    )


def lacking(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in ``other``, equivalent to a left anti join."""
    return (
        with_match_flag(rows, other, keys, "_matched")
        .filter(~col("_matched"))
        .drop("_matched")
    )
