"""Named queries that audit the cache catalog."""

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import cache as jobs
from residua.operators import catalog, consolidation
from residua.plans.inputs import InputTables, table
from residua.scratch import new_scratch_path


def duplicate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that duplicate an earlier entry's model."""
    return jobs.duplicate_models(spark, table(data_dir, "cache_catalog"))


def number_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with new sequential model IDs."""
    return jobs.number_models(
        spark, table(data_dir, "cache_catalog"), new_scratch_path(spark)
    )


def catalog_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields each entry adds relative to the previous entry."""
    return catalog.catalog_added_fields(InputTables(spark, data_dir).catalog())


def catalog_sorted_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort entries by model and compare each with the previous entry."""
    return catalog.catalog_sorted_neighbours(InputTables(spark, data_dir).catalog())


def validate_cache_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for entries that cannot match any request or that reference unknown fields."""
    inputs = InputTables(spark, data_dir)
    return catalog.validate_cache_catalog(inputs.catalog(), inputs.taxonomy())


def conflicting_cache_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate models whose entries have conflicting cache settings."""
    return catalog.conflicting_cache_settings(InputTables(spark, data_dir).catalog())


def subsumed_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose fields are a strict subset of another entry's for the same data source."""
    return consolidation.subsumed_cache_entries(InputTables(spark, data_dir).catalog())


def similar_cache_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate cached models, based on the Jaccard similarity of their fields."""
    return consolidation.similar_cache_models(InputTables(spark, data_dir).catalog())


def cache_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entries into families: connected components of models that differ by one added field."""
    return consolidation.cache_model_families(InputTables(spark, data_dir).catalog())
