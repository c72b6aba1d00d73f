"""Strict parsing of JSON text whose fields may have the wrong type.

Spark's parsers ignore content after the first value. To detect it, the input is wrapped in an array
and followed by a sentinel, and is valid only if the parsed array has exactly those two elements. The key
used for the array and the sentinel is randomly generated, so the input cannot spoof it.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

_SENTINEL_KEY = f"s{uuid4().hex[-14:]}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Capture the text before the next unquoted number with a fraction or exponent, then the number itself.
_FLOAT_PREFIX_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
_FLOAT_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*+:)"
)


def _wrap_in_envelope(text: Column) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _envelope_schema(fields_ddl: str) -> str:
    return f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY} boolean>>, rejected string"


def _unwrap_envelope(envelope: Column) -> Column:
    items = envelope[_SENTINEL_KEY]
    return when(
        (size(items) == 2) & get(items, 1)[_SENTINEL_KEY],
        get(items, 0).dropFields(_SENTINEL_KEY),
    )


def _quote_floats(text: Column) -> Column:
    """Quote floating-point literals, because each parser would otherwise format them differently."""
    quoted = regexp_replace(text, _FLOAT_PREFIX_PATTERN + _FLOAT_PATTERN, '$1"$2"')
    return when(text.rlike("[0-9][.eE]"), quoted).otherwise(text)


def with_parsed_document(df: DataFrame, text_col: str, fields_ddl: str) -> DataFrame:
    """Parse the JSON in ``text_col`` into a ``document`` struct with the schema ``fields_ddl``.

    The struct is null unless the text is exactly one complete JSON object. A field of the wrong
    type becomes null without affecting other fields. Duplicate keys take the last value. Numbers read as
    strings keep their original formatting, and floating-point numbers can only be read as strings.

    ``from_json`` handles nearly every row. Rows it rejects fall back to the slower, more permissive variant
    parser, which only accepts duplicate keys through a session config that this function sets as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = _wrap_in_envelope(_quote_floats(col(text_col)))
    typed = col("_typed")
    fallback = try_variant_get(
        try_parse_json(wrapped), "$", f"struct<{_envelope_schema(fields_ddl)}>"
    )
    return (
        df.withColumn(
            "_typed",
            from_json(wrapped, _envelope_schema(fields_ddl), _STRICT_JSON_OPTIONS),
        )
        # The generator blocks predicate pushdown, which would otherwise re-parse the text for each predicate.
        .withColumn(
            "_parsed",
            explode(array(when(typed.rejected.isNull(), typed).otherwise(fallback))),
        )
        .withColumn("document", _unwrap_envelope(col("_parsed")))
        .drop("_typed", "_parsed")
    )


def parse_json_records(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object or array into an array of structs. Trailing content yields null; malformed JSON fails the job."""
    json_array = when(text.rlike(r"\A\s*+\["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    wrapper = concat(lit(f'{{"{_SENTINEL_KEY}_records":'), json_array, lit("}"))
    schema = _envelope_schema(f"{_SENTINEL_KEY}_records array<struct<{fields_ddl}>>")
    records = _unwrap_envelope(
        from_json(_wrap_in_envelope(wrapper), schema, {"mode": "FAILFAST"})
    )[f"{_SENTINEL_KEY}_records"]
    return when(size(json_object_keys(wrapper)) > 1, None).otherwise(records)
