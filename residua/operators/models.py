"""Derive models from request shapes and exported profiles, and recommend uncached ones for caching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from residua.functions.fields import model_columns_for_request, parse_list_text
from residua.functions.messages import cache_record, validation_payload
from residua.operators.catalog import modelled_entries
from residua.operators.joins import lacking, matching, with_match_flag
from residua.operators.ordering import with_row_number
from residua.operators.profile import hot_request_shapes
from residua.operators.requests import MODEL_COLUMNS
from residua.operators.taxonomy import analyze_models
from residua.policy import DEFAULT_POLICY, CachePolicy


def project_models(
    shapes: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replace ``sources`` and ``all_fields`` with model columns, dropping shapes where either is null."""
    model_cols = model_columns_for_request(col("sources"), col("all_fields"), policy)
    return (
        shapes.dropna(subset=["sources", "all_fields"])
        .withColumns(model_cols)
        .drop("sources", "all_fields")
    )


def export_models(
    exports: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Derive the model for each exported row with non-empty ``data_source`` and ``all_fields``."""
    sources = col("data_source")
    fields = col("all_fields")
    model_cols = model_columns_for_request(
        parse_list_text(sources), parse_list_text(fields), policy
    )
    return (
        exports.filter((sources != "") & (fields != ""))
        .withColumns(model_cols)
        .select("row_id", *MODEL_COLUMNS)
    )


def sort_models(models: DataFrame) -> DataFrame:
    """Add ``sort_pos``, a row number ordered by source and then by export row ID."""
    return with_row_number(models, ["data_source", "row_id"], "sort_pos")


def distinct_models(models: DataFrame) -> DataFrame:
    """Deduplicate models, recording each model's input row count as ``n_rows``."""
    return models.groupBy(*MODEL_COLUMNS).agg(count("*").alias("n_rows"))


def cached_models(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose model exactly matches a catalog entry. Entries with extra fields do not match."""
    return matching(models, modelled_entries(catalog), MODEL_COLUMNS)


def uncached_models(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose model has no exact match in the catalog."""
    return lacking(models, modelled_entries(catalog), MODEL_COLUMNS)


def with_cached_flag(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_cached``, indicating whether the model exactly matches a catalog entry."""
    return with_match_flag(
        models, modelled_entries(catalog), MODEL_COLUMNS, "is_cached"
    )


def distinct_sources(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows, distinct models and cached models per source label."""
    return (
        with_cached_flag(distinct_models(models), catalog)
        .groupBy("data_source")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_models"),
            count_if("is_cached").alias("n_cached_models"),
        )
    )


def cache_config(models: DataFrame) -> DataFrame:
    """Add ``config_json``, the model's cache configuration record."""
    return models.withColumn(
        "config_json", cache_record(col("data_source"), col("fields"))
    )


def validation_requests(models: DataFrame, company_id: int = 1) -> DataFrame:
    """Add ``payload``, the request used to validate the model on the platform."""
    return models.withColumn(
        "payload", validation_payload(col("data_source"), col("fields"), company_id)
    )


def recommend_uncached_models(models: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build cache configuration for each distinct model missing from the catalog."""
    return cache_config(
        uncached_models(models.select(*MODEL_COLUMNS).distinct(), catalog)
    )


def recommend_cache_models(
    requests: DataFrame, catalog: DataFrame, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build cache configuration for the uncached models of frequent, slow request shapes."""
    return recommend_uncached_models(
        project_models(hot_request_shapes(requests, policy), policy), catalog
    )


def validated_recommendations(
    hot_models: DataFrame,
    exported_models: DataFrame,
    catalog: DataFrame,
    taxonomy: DataFrame,
) -> DataFrame:
    """Validate the distinct uncached models from both inputs. Any with unknown fields are ``held_back``, not pruned."""
    candidates = (
        hot_models.select(*MODEL_COLUMNS, lit(True).alias("is_hot"))
        .union(exported_models.select(*MODEL_COLUMNS, lit(False)))
        .groupBy(*MODEL_COLUMNS)
        .agg(
            bool_or("is_hot").alias("from_log"),
            bool_or(~col("is_hot")).alias("from_export"),
        )
    )
    is_valid = col("is_valid")
    return cache_config(
        analyze_models(uncached_models(candidates, catalog), taxonomy)
    ).select(
        *candidates.columns,
        when(is_valid, "published").otherwise("held_back").alias("outcome"),
        "unknown_fields",
        when(is_valid, col("config_json")).alias("config_json"),
    )
