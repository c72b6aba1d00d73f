"""Named queries over manually exported request profiles."""

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import cache as jobs
from residua.operators import models, taxonomy
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path


def export_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model for each exported row, numbered in data source order."""
    return models.sort_models(InputTables(spark, data_dir).exported_models())


def recommend_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cache config for exported models that are not yet cached."""
    return jobs.recommend_from_export(
        spark,
        table(data_dir, "shape_exports"),
        table(data_dir, "cache_catalog"),
        new_scratch_path(spark),
    )


def cached_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported rows whose model is cached."""
    inputs = InputTables(spark, data_dir)
    return models.cached_models(inputs.exported_models(), inputs.catalog())


def analyze_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exported model's fields as dimensions, metrics or unknown."""
    return jobs.analyze_models(
        spark, table(data_dir, "shape_exports"), table(data_dir, "field_taxonomy")
    )


def validation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request payload the platform uses to validate each exported model."""
    return jobs.validation_requests(
        spark, table(data_dir, "shape_exports"), new_scratch_path(spark)
    )


def distinct_dimension_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dimension sets requested from each data source."""
    inputs = InputTables(spark, data_dir)
    return taxonomy.distinct_dimension_sets(
        models.distinct_models(inputs.exported_models()), inputs.taxonomy()
    )


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported data source with its cached model count."""
    inputs = InputTables(spark, data_dir)
    return models.distinct_sources(inputs.exported_models(), inputs.catalog())
