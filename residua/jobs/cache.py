"""Jobs that recommend what to cache and maintain the cache catalog."""

from pyspark.sql import DataFrame, SparkSession

from residua.jobs.request_log import kept_requests
from residua.operators import catalog, models, profile, taxonomy
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize
from residua.sources import readers, writers
from residua.sources.tables import SnapshotTable, create_empty_df


def recommend_cache_models(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Recommend uncached models for frequent, slow request shapes.

    Overwrites ``recommendations`` with their cache records, even if the result is empty.
    """
    entries = readers.scan_cache_catalog(spark, catalog_path)
    recommendations = models.recommend_cache_models(
        kept_requests(spark, log_path, policy), entries, policy
    )
    writers.write_cache_config(recommendations, f"{output_dir}/recommendations")
    return readers.scan_cache_config(spark, f"{output_dir}/recommendations")


def recommend_from_export(
    spark: SparkSession,
    export_path: str,
    catalog_path: str,
    output_dir: str,
    company_id: int = 1,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Recommend uncached models from an exported profile.

    Writes their cache records to ``recommendations`` and their validation requests to ``validation_requests``.
    """
    exported_models = models.export_models(
        readers.scan_shape_exports(spark, export_path), policy
    )
    recommendations = models.recommend_uncached_models(
        exported_models, readers.scan_cache_catalog(spark, catalog_path)
    )
    writers.write_cache_config(recommendations, f"{output_dir}/recommendations")
    saved_recommendations = readers.scan_cache_config(
        spark, f"{output_dir}/recommendations"
    )
    payloads = models.validation_requests(saved_recommendations, company_id)
    writers.write_validation_requests(payloads, f"{output_dir}/validation_requests")
    return saved_recommendations


def publish_valid_recommendations(
    spark: SparkSession,
    catalog_path: str,
    taxonomy_path: str,
    output_dir: str,
    log_path: str | None = None,
    export_path: str | None = None,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish recommendations from a log, an export or both, quarantining models with unknown fields.

    Overwrites ``recommendations`` with the valid models' cache records and ``held_back`` with the
    remaining models. Returns all candidates with their origin and outcome.
    """
    if not (log_path or export_path):
        raise ValueError("Name a log, an export or both.")
    hot_models = exported_models = create_empty_df(
        spark, "data_source string, fields array<string>"
    )
    if log_path:
        hot_models = models.project_models(
            profile.hot_request_shapes(kept_requests(spark, log_path, policy), policy),
            policy,
        )
    if export_path:
        exported_models = models.export_models(
            readers.scan_shape_exports(spark, export_path), policy
        )
    entries = readers.scan_cache_catalog(spark, catalog_path)
    slugs = readers.scan_field_taxonomy(spark, taxonomy_path)
    candidates = materialize(
        models.validated_recommendations(hot_models, exported_models, entries, slugs)
    )
    is_published = candidates.outcome == "published"
    writers.write_table(
        candidates.filter(~is_published).drop("outcome", "config_json"),
        f"{output_dir}/held_back",
    )
    writers.write_cache_config(
        candidates.filter(is_published), f"{output_dir}/recommendations"
    )
    return candidates


def validation_requests(
    spark: SparkSession,
    export_path: str,
    output_dir: str,
    company_id: int = 1,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Write one validator request per distinct exported model to ``validation_requests``."""
    exported_models = models.export_models(
        readers.scan_shape_exports(spark, export_path), policy
    )
    payloads = models.validation_requests(
        materialize(models.distinct_models(exported_models)), company_id
    )
    writers.write_validation_requests(payloads, f"{output_dir}/validation_requests")
    return payloads


def analyze_models(
    spark: SparkSession,
    export_path: str,
    taxonomy_path: str,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Split each exported model's fields into dimensions and metrics, and flag unknown ones."""
    exported_models = models.export_models(
        readers.scan_shape_exports(spark, export_path), policy
    )
    return taxonomy.analyze_models(
        exported_models, readers.scan_field_taxonomy(spark, taxonomy_path)
    )


def duplicate_models(spark: SparkSession, catalog_path: str) -> DataFrame:
    """List the catalog entries that duplicate an earlier entry's model."""
    return catalog.duplicate_models(readers.scan_cache_catalog(spark, catalog_path))


def number_models(spark: SparkSession, catalog_path: str, output_dir: str) -> DataFrame:
    """Assign sequential ids in catalog order and write the catalog as JSON to ``numbered_catalog``."""
    numbered_catalog = catalog.number_models(
        readers.scan_cache_catalog(spark, catalog_path)
    )
    writers.write_cache_catalog(numbered_catalog, f"{output_dir}/numbered_catalog")
    return catalog.expand_catalog(numbered_catalog)


def merge_cache_catalog(
    spark: SparkSession,
    log_path: str,
    catalog_path: str,
    output_dir: str,
    policy: CachePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate the catalog, add the recommended models, reassign ids and publish the result.

    Dropped entries are written to ``dropped_entries``. The result is published as a new JSON version of
    ``catalog``, and that directory can be used as the ``catalog_path`` of the next run.
    """
    entries = readers.scan_cache_catalog(spark, catalog_path)
    recommendations = models.recommend_cache_models(
        kept_requests(spark, log_path, policy), entries, policy
    )
    merged_catalog = catalog.merge_cache_catalog(entries, recommendations)
    writers.write_table(
        catalog.dropped_entries(entries), f"{output_dir}/dropped_entries"
    )
    nested_catalog = catalog.nest_catalog(merged_catalog).orderBy("entry_pos")
    SnapshotTable(spark, f"{output_dir}/catalog").publish(
        nested_catalog, file_format="json"
    )
    return merged_catalog
