"""Audit and maintain the cache catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    asc_nulls_last,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from residua.functions.fields import (
    added_fields,
    drop_empty_fields,
    field_set,
    model_columns,
    model_key,
    resolve_tag_field,
)
from residua.functions.values import typed_literal
from residua.operators.joins import join_skewed, lacking
from residua.operators.ordering import with_row_number
from residua.operators.requests import MODEL_COLUMNS
from residua.policy import DEFAULT_POLICY, CachePolicy

CACHE_SETTING_COLUMNS = ["cache_duration", "refresh_interval"]


def expand_catalog(catalog: DataFrame) -> DataFrame:
    """Flatten the catalog to one row per entry. ``fields`` is sorted with nulls last, but not otherwise cleaned."""
    request = col("source_request")
    key = model_key(request.data_source, request.fields)
    return catalog.select(
        "entry_pos",
        request["_id"].alias("model_id"),
        *CACHE_SETTING_COLUMNS,
        key.data_source.alias("data_source"),
        key.fields.alias("fields"),
    )


def _has_model() -> Column:
    return (
        col("source_request.data_source").isNotNull()
        & col("source_request.fields").isNotNull()
    )


def modelled_entries(catalog: DataFrame) -> DataFrame:
    """Return the flattened entries with a non-null data source and field list."""
    return expand_catalog(catalog.filter(_has_model())).withColumns(
        model_columns(*map(col, MODEL_COLUMNS))
    )


def duplicate_models(catalog: DataFrame) -> DataFrame:
    """Return entries that duplicate an earlier entry's model, with the first occurrence as ``first_pos``."""
    entries = modelled_entries(catalog)
    model_counts = entries.groupBy(*MODEL_COLUMNS).agg(
        F.min("entry_pos").alias("first_pos"), count("*").alias("n_entries")
    )
    return (
        join_skewed(entries, model_counts.filter(col("n_entries") > 1), MODEL_COLUMNS)
        .filter(col("entry_pos") > col("first_pos"))
        .select("entry_pos", "model_id", "first_pos")
    )


def conflicting_cache_settings(catalog: DataFrame) -> DataFrame:
    """Return models whose entries have conflicting cache settings, with the distinct values in use."""
    return (
        modelled_entries(catalog)
        .groupBy(*MODEL_COLUMNS, *CACHE_SETTING_COLUMNS)
        .agg(F.min("entry_pos").alias("first_pos"), count("*").alias("n_entries"))
        .groupBy(*MODEL_COLUMNS)
        .agg(
            F.min("first_pos").alias("first_pos"),
            F.sum("n_entries").alias("n_entries"),
            count("*").alias("n_settings"),
            sort_array(collect_set("cache_duration")).alias("durations"),
            sort_array(collect_set("refresh_interval")).alias("refresh_intervals"),
        )
        .filter(col("n_settings") > 1)
        .select(
            "first_pos",
            *MODEL_COLUMNS,
            "n_entries",
            "n_settings",
            "durations",
            "refresh_intervals",
        )
    )


def number_models(catalog: DataFrame) -> DataFrame:
    """Assign sequential ids from 1 to the nested entries in catalog order, skipping those without a request."""
    sort_keys = [col("source_request").isNull(), "entry_pos"]
    numbered = with_row_number(catalog, sort_keys, "number")
    updated_request = numbered.source_request.withField("_id", col("number"))
    return numbered.withColumn("source_request", updated_request).drop("number")


def previous_model(entries: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number flattened entries as ``sort_pos`` and add the previous entry's position, source and fields."""
    numbered = with_row_number(
        entries.select("entry_pos", *MODEL_COLUMNS),
        order_by or ["entry_pos"],
        "sort_pos",
    )
    predecessors = numbered.select(
        (col("sort_pos") + 1).alias("sort_pos"),
        col("entry_pos").alias("previous_pos"),
        col("data_source").alias("previous_source"),
        col("fields").alias("previous_fields"),
    )
    return numbered.join(predecessors, "sort_pos", "left")


def catalog_added_fields(catalog: DataFrame) -> DataFrame:
    """Return each entry's predecessor in the catalog and the fields added relative to it."""
    return previous_model(expand_catalog(catalog)).select(
        "entry_pos",
        "previous_pos",
        "previous_source",
        "previous_fields",
        added_fields(col("fields"), col("previous_fields")).alias("added_fields"),
    )


def catalog_sorted_neighbours(catalog: DataFrame) -> DataFrame:
    """Sort the entries by fields and source, and compare each with the previous entry."""
    entries = modelled_entries(
        catalog.filter(forall("source_request.fields", isnotnull))
    )
    same_model = equal_null("fields", "previous_fields") & equal_null(
        "data_source", "previous_source"
    )
    return previous_model(
        entries, array_append("fields", col("data_source")), "entry_pos"
    ).select(
        "entry_pos",
        "sort_pos",
        "previous_pos",
        same_model.alias("same_model"),
        added_fields(col("fields"), col("previous_fields")).alias("added_fields"),
    )


def validate_cache_catalog(
    catalog: DataFrame, taxonomy: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per entry and ``problem`` that prevents cache hits, with the offending fields in ``culprits``."""
    empty_array = array().cast("array<string>")

    def build_violation(
        problem: str, fields: Column, condition: Column | None = None
    ) -> Column:
        condition = size(fields) > 0 if condition is None else condition
        return when(
            condition,
            struct(lit(problem).alias("problem"), field_set(fields).alias("culprits")),
        )

    entries = modelled_entries(catalog).withColumn(
        "named", drop_empty_fields(col("fields"))
    )
    field_names = col("named")
    violations = array(
        build_violation("blank_field", empty_array, size(field_names) < size("fields")),
        build_violation(
            "repeated_field",
            F.filter(
                field_names, lambda field, index: field == get(field_names, index + 1)
            ),
        ),
        build_violation(
            "tag_field",
            F.filter(
                field_names,
                lambda field: resolve_tag_field(field, policy.tag_fields).isNotNull(),
            ),
        ),
        build_violation(
            "missing_required",
            array_except(
                typed_literal(policy.required_fields, "array<string>"), field_names
            ),
        ),
    )
    unknown_fields = (
        lacking(
            entries.select("entry_pos", explode(field_names).alias("slug")),
            taxonomy,
            ["slug"],
        )
        .groupBy("entry_pos")
        .agg(lit("unknown_field"), sort_array(collect_set("slug")))
    )
    without_model = catalog.filter(~_has_model()).select(
        "entry_pos", lit("no_model"), empty_array
    )
    return (
        entries.select("entry_pos", inline(array_compact(violations)))
        .union(unknown_fields)
        .union(without_model)
    )


def first_entry_per_model(catalog: DataFrame) -> DataFrame:
    """Deduplicate by model, keeping the position and settings of the earliest entry."""
    return (
        modelled_entries(catalog)
        .groupBy(*MODEL_COLUMNS)
        .agg(
            F.min("entry_pos").alias("entry_pos"),
            *(min_by(name, "entry_pos").alias(name) for name in CACHE_SETTING_COLUMNS),
        )
    )


def merge_cache_catalog(catalog: DataFrame, new_models: DataFrame) -> DataFrame:
    """Return a flattened catalog of each model's first entry in the original order, then the uncached ``new_models``."""
    existing = first_entry_per_model(catalog).withColumn("origin", lit("kept"))
    added = new_models.select(*MODEL_COLUMNS, lit("added").alias("origin"))
    merged = existing.unionByName(added, allowMissingColumns=True)
    numbered = with_row_number(
        merged, [asc_nulls_last("entry_pos"), *MODEL_COLUMNS], "model_id"
    )
    return numbered.select(
        "model_id", "origin", "entry_pos", *MODEL_COLUMNS, *CACHE_SETTING_COLUMNS
    )


def dropped_entries(catalog: DataFrame) -> DataFrame:
    """Return the nested entries that ``merge_cache_catalog`` drops, with the ``reason``."""
    reason = when(~_has_model(), "no_model").when(
        col("first_pos").isNotNull(), "duplicate"
    )
    joined = catalog.join(
        duplicate_models(catalog).drop("model_id"), "entry_pos", "left"
    )
    return joined.withColumn("reason", reason).dropna(subset="reason")


def nest_catalog(entries: DataFrame) -> DataFrame:
    """Convert flattened entries to the nested catalog schema. ``model_id`` must be numbered from 1."""
    request = struct(col("model_id").alias("_id"), *MODEL_COLUMNS)
    return entries.select(
        (col("model_id") - 1).alias("entry_pos"),
        *CACHE_SETTING_COLUMNS,
        request.alias("source_request"),
    )
