"""Expressions that normalize a request's lists into a model: a source label and a sorted set of fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_sort,
    array_union,
    coalesce,
    concat,
    exists,
    flatten,
    isnull,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from residua.functions.values import (
    typed_literal,
    coalesce_to_empty_array,
    remove_characters,
)
from residua.policy import DEFAULT_POLICY, CachePolicy


def merge_field_lists(base: Column, extra: Column, comparison: Column) -> Column:
    """Combine a request's three field lists into a struct of ``base`` and ``nested_lists``.

    Two requests have the same field layout if and only if their structs are equal. Order and empty
    lists are significant, null lists are omitted, and the result is null if ``base`` is null.
    """
    nested_lists = array_compact(array(extra, array_compact(comparison)))
    return when(
        base.isNotNull(),
        struct(array_compact(base).alias("base"), nested_lists.alias("nested_lists")),
    )


def flatten_fields(base: Column, nested_lists: Column) -> Column:
    """Return all fields of a request shape in their original order, or null if ``base`` is null."""
    return concat(base, flatten(nested_lists))


def parse_list_text(text: Column) -> Column:
    """Parse a stringified list into sorted tokens, ignoring nesting and indentation."""
    # Pad both ends with a comma so that the split also trims the first and last tokens.
    tokens = split(
        concat(lit(","), remove_characters(text, '"[]'), lit(",")), r"(?U)\s*,\s*"
    )
    return F.slice(sort_array(tokens), 3, length(text) + 1)


def drop_empty_fields(fields: Column) -> Column:
    """Remove nulls and empty strings from the array."""
    return F.filter(fields, lambda field: field != "")


def source_label(sources: Column) -> Column:
    """Join the sorted non-null sources into a single label, keeping duplicates."""
    return array_join(sort_array(sources), ", ")


def resolve_tag_field(
    field: Column, tag_fields: Sequence[tuple[str, str]] = DEFAULT_POLICY.tag_fields
) -> Column:
    """Return the raw field that a custom tag maps to, or null if the field is not a tag."""
    candidates = [
        when(field.contains(marker), raw_field) for marker, raw_field in tag_fields
    ]
    return coalesce(*candidates, lit(None).cast("string"))


def rewrite_tag_fields(
    fields: Column, tag_fields: Sequence[tuple[str, str]] = DEFAULT_POLICY.tag_fields
) -> Column:
    """Replace each custom tag with the raw field it is derived from."""
    return transform(
        fields, lambda field: coalesce(resolve_tag_field(field, tag_fields), field)
    )


def add_required_fields(
    fields: Column, required_fields: Sequence[str] = DEFAULT_POLICY.required_fields
) -> Column:
    """Return the sorted, distinct union of ``fields`` and the fields that every model requires."""
    return sort_array(
        array_union(fields, typed_literal(list(required_fields), "array<string>"))
    )


def model_fields(fields: Column, policy: CachePolicy = DEFAULT_POLICY) -> Column:
    """Return the fields that must be cached to serve a request for ``fields``."""
    raw_fields = rewrite_tag_fields(drop_empty_fields(fields), policy.tag_fields)
    return add_required_fields(raw_fields, policy.required_fields)


def model_columns(data_source: Column, fields: Column) -> dict[str, Column]:
    """Return the ``data_source`` and ``fields`` columns for rows that are known to have a model.

    Both are made non-nullable. Otherwise, using them as join keys would add a null check that
    evaluates each expression a second time.
    """
    return {
        "data_source": coalesce(data_source, lit("")),
        "fields": coalesce_to_empty_array(fields),
    }


def model_columns_for_request(
    sources: Column, fields: Column, policy: CachePolicy = DEFAULT_POLICY
) -> dict[str, Column]:
    """Return the model columns for a request with non-null ``sources`` and ``fields``."""
    return model_columns(source_label(sources), model_fields(fields, policy))


def model_key(data_source: Column, fields: Column) -> Column:
    """Build a model's key from its source and fields. Fields are sorted with nulls last but not cleaned."""
    # sort_array is faster than array_sort but puts nulls first, so use it only for arrays without nulls.
    sorted_fields = when(exists(fields, isnull), array_sort(fields)).otherwise(
        sort_array(fields)
    )
    return struct(data_source.alias("data_source"), sorted_fields.alias("fields"))


def field_set(fields: Column) -> Column:
    """Return the sorted, distinct non-null elements."""
    return sort_array(array_except(fields, array(lit(None).cast("string"))))


def added_fields(fields: Column, previous_fields: Column) -> Column:
    """Return the sorted, distinct fields not in ``previous_fields``. Null arrays are treated as empty."""
    return field_set(
        array_except(
            coalesce_to_empty_array(fields), coalesce_to_empty_array(previous_fields)
        )
    )
