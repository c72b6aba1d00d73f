"""Classify and validate model fields against the taxonomy of known fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from residua.functions.values import build_isin_sql, coalesce_to_empty_array
from residua.operators.joins import join_skewed, collect_if_small


def taxonomy_slugs(taxonomy: DataFrame, field_type: str) -> DataFrame:
    """Return the distinct slugs with the given field type."""
    return (
        taxonomy.filter(col("field_type") == field_type)
        .select("slug")
        .dropna()
        .distinct()
    )


def field_classes(taxonomy: DataFrame) -> DataFrame:
    """Return one ``field_class`` per slug, in order of precedence: ``dimension``, ``metric``, ``other``."""

    def has_type(field_type: str) -> Column:
        return bool_or(col("field_type") == field_type)

    field_class = (
        when(has_type("dimension"), "dimension")
        .when(has_type("metric"), "metric")
        .otherwise("other")
    )
    return (
        taxonomy.filter(col("slug").isNotNull())
        .groupBy("slug")
        .agg(field_class.alias("field_class"))
    )


def _classify_by_join(models: DataFrame, classes: DataFrame) -> DataFrame:
    def collect_fields(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("slug"))))

    field_class = col("field_class")
    keyed = models.withColumn("_fields", coalesce_to_empty_array("fields"))
    exploded_fields = (
        keyed.select("_fields").distinct().withColumn("slug", explode_outer("_fields"))
    )
    classified = (
        join_skewed(exploded_fields, classes, ["slug"], "left")
        .groupBy("_fields")
        .agg(
            collect_fields(field_class == "dimension").alias("dimensions"),
            collect_fields(field_class == "metric").alias("metrics"),
            collect_fields(field_class.isNull()).alias("unknown_fields"),
        )
    )
    return join_skewed(keyed, classified, ["_fields"]).drop("_fields")


def classify_fields(models: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add the sorted arrays ``dimensions``, ``metrics`` and ``unknown_fields`` to every row.

    Known fields of any other type appear in none of them. A typical taxonomy is small enough to inline
    as a lookup, avoiding a shuffle. A larger one is joined to the distinct field lists, with the same result.
    """
    classes = field_classes(taxonomy)
    if (class_rows := collect_if_small(classes)) is None:
        return _classify_by_join(models, classes)

    def has_class_sql(*class_names: str) -> str:
        return build_isin_sql(
            "slug",
            [slug for slug, field_class in class_rows if field_class in class_names],
        )

    conditions = {
        "dimensions": has_class_sql("dimension"),
        "metrics": has_class_sql("metric"),
        "unknown_fields": f"slug IS NOT NULL AND NOT {has_class_sql('dimension', 'metric', 'other')}",
    }
    array_columns = [
        sort_array(
            coalesce_to_empty_array(expr(f"filter(fields, slug -> {condition})"))
        ).alias(name)
        for name, condition in conditions.items()
    ]
    # The inline generator blocks predicate pushdown, which would repeat the lookups in downstream filters.
    return models.select("*", inline(array(struct(*array_columns))))


def validate_models(classified: DataFrame) -> DataFrame:
    """Add ``is_valid`` to classified models: true if all of a model's fields are in the taxonomy."""
    return classified.withColumn("is_valid", size("unknown_fields") == 0)


def analyze_models(models: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Classify each model's fields and flag invalid models, without dropping any rows."""
    return validate_models(classify_fields(models, taxonomy))


def distinct_dimension_sets(model_counts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Group distinct models by source and dimensions, counting the models and summing their ``n_rows``."""
    return (
        classify_fields(model_counts, taxonomy)
        .groupBy("data_source", "dimensions")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_models"))
    )
