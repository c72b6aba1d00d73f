"""Find cache entries that could serve other models or be merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    exists,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from residua.functions.fields import field_set, model_columns
from residua.operators.components import with_component
from residua.operators.joins import join_skewed
from residua.operators.requests import MODEL_COLUMNS
from residua.operators.set_joins import (
    find_smallest_supersets,
    find_one_field_extensions,
    find_similar_pairs,
)
from residua.scratch import materialize


def _entry_field_sets(catalog: DataFrame) -> DataFrame:
    request = col("source_request")
    valid_entries = catalog.filter(
        request.data_source.isNotNull() & exists(request.fields, isnotnull)
    )
    model = model_columns(request.data_source, field_set(request.fields))
    return valid_entries.withColumns(model).select("entry_pos", *MODEL_COLUMNS)


def _distinct_field_sets(catalog: DataFrame) -> DataFrame:
    """Deduplicate entries by source and field set, using the first entry's position as ``set_id``."""
    grouped = _entry_field_sets(catalog).groupBy(*MODEL_COLUMNS)
    return materialize(
        grouped.agg(F.min("entry_pos").alias("set_id"), count("*").alias("n_entries"))
    )


def materialize_field_sets(models: DataFrame) -> DataFrame:
    """Add a ``set_id`` to distinct models and materialize them for the set joins."""
    return materialize(models.withColumn("set_id", monotonically_increasing_id()))


def covering_cache_entries(uncached: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each uncached model, find the entry with the smallest superset of its fields and list the extra fields."""
    models = materialize_field_sets(uncached.select(*MODEL_COLUMNS, "n_requests"))
    entries = _distinct_field_sets(catalog)
    supersets = (
        find_smallest_supersets(models, entries)
        .select("small_id", "large_id")
        .toDF("set_id", "entry_pos")
    )
    entry_fields = entries.select(
        col("set_id").alias("entry_pos"), col("fields").alias("held_fields")
    )
    return models.join(
        join_skewed(supersets, entry_fields, ["entry_pos"]), "set_id", "left"
    ).select(
        *MODEL_COLUMNS,
        "n_requests",
        "entry_pos",
        array_except("held_fields", "fields").alias("spare_fields")
    )


def subsumed_cache_entries(catalog: DataFrame) -> DataFrame:
    """Return entries whose fields have a strict superset in the same source, with the smallest such superset."""
    field_sets = _distinct_field_sets(catalog)
    subsumed = field_sets.join(
        find_smallest_supersets(field_sets), col("set_id") == col("small_id")
    )
    n_extra_fields = (col("large_size") - size("fields")).alias("n_extra_fields")
    entries = join_skewed(_entry_field_sets(catalog), subsumed, MODEL_COLUMNS)
    return entries.select(
        "entry_pos", col("large_id").alias("wider_pos"), n_extra_fields
    )


def similar_cache_models(catalog: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return all pairs of distinct models in the same source with field set similarity of at least ``min_similarity``."""
    positions = ["small.set_id", "large.set_id"]
    return find_similar_pairs(_distinct_field_sets(catalog), min_similarity).select(
        least(*positions).alias("pos_a"),
        greatest(*positions).alias("pos_b"),
        "small.data_source",
        "similarity",
    )


def cache_model_families(catalog: DataFrame) -> DataFrame:
    """Return each entry's family (its connected component under one-field edits) with entry and field counts."""
    field_sets = _distinct_field_sets(catalog)
    edges = (
        find_one_field_extensions(field_sets)
        .select("small.set_id", "large.set_id")
        .toDF("before", "after")
    )
    members = with_component(field_sets, "set_id", edges, "family_pos")
    families = (
        members.select(
            "family_pos", "n_entries", posexplode("fields").alias("index", "field")
        )
        .groupBy("family_pos")
        .agg(
            F.sum(when(col("index") == 0, col("n_entries"))).alias("family_size"),
            count_distinct("field").alias("n_family_fields"),
        )
    )
    entries = join_skewed(_entry_field_sets(catalog), members, MODEL_COLUMNS).select(
        "entry_pos", "family_pos"
    )
    return join_skewed(entries, families, ["family_pos"]).select(
        "entry_pos", *families.columns
    )
