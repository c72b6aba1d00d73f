"""General-purpose helpers for literals, strings, bitsets, timestamps and HTTP status codes."""

import json
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    hour,
    lit,
    make_dt_interval,
    replace,
    shiftright,
    when,
)


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Convert a list or mapping of any size to a single typed literal."""
    return from_json(lit(json.dumps(value)), data_type)


def build_isin_sql(expr: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate that tests ``expr`` against ``values``, which Spark optimizes to one hash lookup.

    This avoids ``Column.isin``, which makes several JVM calls per value.
    """
    literals = (
        f"'{value}'" if value.isidentifier() else f"string(X'{value.encode().hex()}')"
        for value in sorted(values)
    )
    return f"coalesce({expr} IN ({', '.join(literals)}), false)" if values else "false"


def coalesce_to_empty_array(items: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(items, array())


def remove_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters from ``text``."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def bitset_word(positions: Column | str, index: Column | int) -> Column:
    """Return the 64-bit word at ``index`` of the bitset whose set bits are ``positions``."""
    zero = lit(0).cast("bigint")

    def set_bit(word: Column, position: Column) -> Column:
        mask = call_function("shiftleft", zero + 1, (position % 64).cast("int"))
        return when(shiftright(position, 6) == index, word.bitwiseOR(mask)).otherwise(
            word
        )

    return aggregate(positions, zero, set_bit)


def timestamp_ntz_literal(timestamp: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal that does not depend on any time zone setting."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, unaffected by daylight saving time."""
    seconds = (timestamp - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, unaffected by daylight saving time."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def http_succeeded(status: Column) -> Column:
    """Return whether the HTTP status is present and below 400. The result is never null."""
    return coalesce(status < 400, lit(False))
