"""Individual steps of the cache recommendation pipeline, each run over a full table.

Use them to trace why a request or exported row did or did not produce a recommendation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from residua.functions import fields
from residua.operators import catalog, models, profile, requests, taxonomy
from residua.plans.inputs import InputTables
from residua.scratch import new_scratch_path
from residua.sources import readers, writers


def scan_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw request log with its declared schema."""
    return InputTables(spark, data_dir).log()


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass the analysis filters, with their latency."""
    return (
        InputTables(spark, data_dir)
        .requests()
        .select("request_id", "company_id", "created_at", "elapsed_ms")
    )


def merge_field_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape key of each filtered request."""
    return profile.with_shape(InputTables(spark, data_dir).requests()).select(
        "request_id", *profile.SHAPE_KEY
    )


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each filtered request's fields into a single array."""
    return profile.flatten_shapes(merge_field_lists(spark, data_dir))


def source_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw source list with its label and request count."""
    sourced_df = requests.sourced_requests(InputTables(spark, data_dir).requests())
    return sourced_df.groupBy("sources", "data_source").agg(
        count("*").alias("n_requests")
    )


def filter_hot_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profile rows that exceed both the total and slow query count thresholds."""
    return profile.filter_hot_shapes(
        profile.request_profile(InputTables(spark, data_dir).requests())
    )


def sort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot shapes, numbered in export order."""
    return profile.with_sort_position(
        profile.hot_request_shapes(InputTables(spark, data_dir).requests())
    )


def project_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each hot shape to its model; multiple shapes may map to the same model."""
    return models.project_models(
        profile.hot_request_shapes(InputTables(spark, data_dir).requests())
    ).select(*requests.MODEL_COLUMNS)


def parse_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported row's ``data_source`` and ``all_fields`` strings into token arrays."""
    return (
        InputTables(spark, data_dir)
        .exports()
        .select(
            "row_id",
            fields.parse_list_text(col("data_source")).alias("sources"),
            fields.parse_list_text(col("all_fields")).alias("fields"),
        )
    )


def drop_empty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the empty field names produced by parsing empty lists in exported rows."""
    return parse_list_text(spark, data_dir).withColumn(
        "fields", fields.drop_empty_fields(col("fields"))
    )


def rewrite_tag_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace custom tags in each exported row with their underlying raw fields."""
    return drop_empty_fields(spark, data_dir).withColumn(
        "fields", fields.rewrite_tag_fields(col("fields"))
    )


def add_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the required fields to produce each exported row's final field set."""
    return rewrite_tag_fields(spark, data_dir).withColumn(
        "fields", fields.add_required_fields(col("fields"))
    )


def sort_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the exported models by data source."""
    return models.sort_models(InputTables(spark, data_dir).exported_models()).orderBy(
        "sort_pos"
    )


def uncached_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported rows whose model is not cached."""
    inputs = InputTables(spark, data_dir)
    return models.uncached_models(inputs.exported_models(), inputs.catalog())


def cache_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cache config record for each exported row whose model is not cached."""
    return models.cache_config(uncached_models(spark, data_dir))


def write_cache_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cache config for uncached exported rows to a scratch directory and read it back."""
    path = new_scratch_path(spark)
    writers.write_cache_config(cache_config(spark, data_dir), path)
    return readers.scan_cache_config(spark, path)


def taxonomy_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension slugs in the field taxonomy."""
    return taxonomy.taxonomy_slugs(InputTables(spark, data_dir).taxonomy(), "dimension")


def classify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct exported model's fields as dimensions, metrics or unknown."""
    inputs = InputTables(spark, data_dir)
    return taxonomy.classify_fields(
        models.distinct_models(inputs.exported_models()), inputs.taxonomy()
    )


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct exported model contains only known fields."""
    return taxonomy.validate_models(classify_fields(spark, data_dir)).drop(
        "dimensions", "metrics"
    )


def expand_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested cache catalog."""
    return catalog.expand_catalog(InputTables(spark, data_dir).catalog())


def model_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key used to match each catalog entry."""
    key = fields.model_key(
        col("source_request.data_source"), col("source_request.fields")
    )
    return (
        InputTables(spark, data_dir)
        .catalog()
        .select("entry_pos", key.alias("model_key"))
    )


def previous_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's model alongside the previous entry's model."""
    return catalog.previous_model(expand_catalog(spark, data_dir))


def added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields each catalog entry adds relative to the previous entry."""
    added_fields_col = fields.added_fields(col("fields"), col("previous_fields"))
    return previous_model(spark, data_dir).select(
        "entry_pos", "fields", added_fields_col.alias("added_fields")
    )


def write_cache_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the renumbered catalog as JSON, then read it back and flatten it."""
    path = new_scratch_path(spark)
    writers.write_cache_catalog(
        catalog.number_models(InputTables(spark, data_dir).catalog()), path
    )
    return catalog.expand_catalog(readers.scan_cache_catalog(spark, path))
