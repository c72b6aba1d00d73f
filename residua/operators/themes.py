"""Cluster models with similar fields into report themes."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from residua.functions.values import typed_literal
from residua.operators.requests import MODEL_COLUMNS
from residua.operators.taxonomy import analyze_models
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize

_LOG = logging.getLogger(__name__)


def _with_theme(
    models: DataFrame, n_themes: int, seed: int, max_iter: int
) -> DataFrame:
    """Add ``theme`` by running k-means on normalized ``topics`` vectors, weighted by ``sqrt(n_requests)``."""
    if models.isEmpty():
        return models.withColumn("theme", lit(0))
    # Initial centroids are sampled per partition, so fixed partitioning and order make runs reproducible on a cluster.
    n_partitions = models.sparkSession.sparkContext.defaultParallelism
    repartitioned = models.repartition(
        n_partitions, *MODEL_COLUMNS
    ).sortWithinPartitions(*MODEL_COLUMNS)
    # Only the row solver handles having fewer distinct vectors than themes.
    k_means = KMeans(k=n_themes, seed=seed, maxIter=max_iter, tol=0.01, solver="row")
    stages = [
        HashingTF(
            inputCol="topics", outputCol="hashed", numFeatures=2**12, binary=True
        ),
        Normalizer(inputCol="hashed", outputCol="features"),
        k_means.setWeightCol("weight").setPredictionCol("theme"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        repartitioned.withColumn("weight", sqrt("n_requests"))
    )
    if pipeline_model.stages[-1].summary.numIter >= max_iter:
        _LOG.warning("The themes did not converge in %d passes.", max_iter)
    return materialize(
        pipeline_model.transform(models).select(*models.columns, "theme")
    )


def _propose_shared_caches(models: DataFrame, min_field_share: float) -> DataFrame:
    """Return each theme's most requested source and the fields in at least ``min_field_share`` of its requests."""
    n_requests = F.sum("n_requests").alias("n_requests")
    top_source = F.max(
        struct(col("n_requests").alias("n_in_source"), "data_source")
    ).alias("busiest")
    sources = (
        models.groupBy("theme", "data_source")
        .agg(n_requests)
        .groupBy("theme")
        .agg(top_source)
    )
    is_frequent = col("n_requests") >= min_field_share * col("n_in_source")
    return (
        models.join(
            broadcast(sources.select("theme", "busiest.*")), ["theme", "data_source"]
        )
        .withColumn("field", explode("fields"))
        .groupBy("theme", "data_source", "n_in_source", "field")
        .agg(n_requests)
        .groupBy("theme", col("data_source").alias("cache_source"))
        .agg(
            sort_array(collect_list(when(is_frequent, col("field")))).alias(
                "cache_fields"
            )
        )
    )


def cluster_request_models(
    traffic: DataFrame,
    taxonomy: DataFrame,
    policy: CachePolicy = DEFAULT_POLICY,
    n_themes: int = 24,
    min_field_share: float = 0.02,
    seed: int = 7,
    max_iter: int = 500,
) -> DataFrame:
    """Cluster the models by their known optional fields, and propose one shared cache per theme.

    The cache is built from the theme's valid models, and is null if there are none. A cache has a single
    source, so the most requested one is used. It includes the fields that appear in at least
    ``min_field_share`` of that source's requests, which also bounds its width. ``n_served`` counts the
    theme's requests that the cache could serve. Clustering converges when no centroid moves by more than
    0.01 (the vectors have unit length), and logs a warning if it reaches ``max_iter`` first.
    """
    excluded_fields = concat(
        "unknown_fields", typed_literal(policy.required_fields, "array<string>")
    )
    analyzed = analyze_models(traffic, taxonomy).withColumn(
        "topics", array_except("fields", excluded_fields)
    )
    clustering_input = materialize(
        analyzed.select(*MODEL_COLUMNS, "n_requests", "n_slow", "is_valid", "topics")
    )
    models = _with_theme(clustering_input, n_themes, seed, max_iter)

    def sum_served(count_column: str) -> Column:
        has_all_fields = size(array_except("fields", "cache_fields")) == 0
        is_covered = (col("data_source") == col("cache_source")) & has_all_fields
        return F.sum(when(is_covered, col(count_column)).otherwise(0))

    return (
        models.join(
            broadcast(
                _propose_shared_caches(models.filter("is_valid"), min_field_share)
            ),
            "theme",
            "left",
        )
        .groupBy("theme", "cache_source", "cache_fields")
        .agg(
            count("*").alias("n_models"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_slow").alias("n_slow"),
            sum_served("n_requests").alias("n_served"),
            sum_served("n_slow").alias("n_slow_served"),
        )
        .withColumnsRenamed({"cache_source": "data_source", "cache_fields": "fields"})
    )
