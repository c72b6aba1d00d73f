"""Statistical latency models: slow request classification, field effect estimation and forecasting."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    datediff,
    dayofweek,
    expm1,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    log2,
    size,
    split,
    transform,
    try_divide,
)

from residua.functions.values import typed_literal, timestamp_ntz_literal
from residua.operators.requests import MODEL_COLUMNS, is_slow
from residua.operators.ridge import fit_ridge
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize

_LOG = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 2**15


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(value * weight), F.sum(weight))


def _model_terms(policy: CachePolicy) -> Column:
    """Encode a model's source and optional fields as ``kind:name`` terms."""
    optional_fields = array_except(
        "fields", typed_literal(policy.required_fields, "array<string>")
    )
    field_terms = transform(optional_fields, lambda field: concat(lit("field:"), field))
    return array_append(field_terms, concat(lit("source:"), "data_source"))


def build_slowness_examples(
    requests: DataFrame, train_before: datetime, policy: CachePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build one example per request with known latency: pre-execution ``tokens`` and an ``is_slow`` label."""
    width_bin = ceil(2 * log2(size("fields") + 1))
    context = array(
        format_string("weekday:%s", dayofweek("created_at")),
        format_string("width:%s", width_bin),
    )
    return (
        requests.dropna(subset="elapsed_ms")
        .select(
            "request_id",
            concat(_model_terms(policy), context).alias("tokens"),
            is_slow(policy).alias("is_slow"),
            (col("created_at") < timestamp_ntz_literal(train_before)).alias(
                "is_training"
            ),
        )
        .distinct()
    )


def _with_features(examples: DataFrame, n_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    ).transform(examples)


def train_slowness_model(
    training: DataFrame, prior_strength: float = 2.0, max_passes: int = 1000
) -> LogisticRegressionModel:
    """Fit a logistic regression on hashed tokens, so its size is fixed and unseen fields can be scored.

    Duplicate examples are aggregated into one weighted row. One empty pseudo-example per class keeps the
    model defined when the training set is empty or has no slow requests. Training stops when the loss
    converges, and logs a warning if ``max_passes`` is reached first.
    """
    weighted_examples = training.groupBy(
        "tokens", col("is_slow").cast("double").alias("label")
    ).count()
    pseudo_examples = training.sparkSession.range(0, 2, 1, 1).select(
        array(), col("id").cast("double"), lit(1)
    )
    estimator = LogisticRegression(
        weightCol="count", standardization=False, maxIter=max_passes, tol=1e-4
    )
    estimator.setRegParam(prior_strength / (training.count() + 2))
    model = estimator.fit(
        _with_features(
            materialize(weighted_examples.union(pseudo_examples)), _NUM_HASHED_FEATURES
        )
    )
    if model.summary.totalIterations >= max_passes:
        _LOG.warning("The slowness model did not converge in %d passes.", max_passes)
    return model


def score_slowness(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example's predicted ``slow_probability`` and true label."""
    probability = vector_to_array(col("probability"))[1]
    predictions = model.transform(_with_features(examples, model.numFeatures))
    return predictions.select(
        "request_id", "is_slow", probability.alias("slow_probability")
    )


def evaluate_slowness_model(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the mean squared error and its ratio to that of a constant baseline."""
    label = col("is_slow").cast("double")
    base_rate = training.agg(avg(label)).first()[0] or 0.0
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    histogram = scores.groupBy(
        F.round("slow_probability", 4).alias("score"), label.alias("label")
    ).count()
    auc = evaluator.evaluate(histogram)
    mse = avg((label - col("slow_probability")) ** 2)
    baseline_mse = avg((label - base_rate) ** 2)
    return scores.agg(
        count("*").alias("n_scored"),
        mse.alias("mean_squared_error"),
        try_divide(mse, baseline_mse).alias("error_ratio"),
        lit(auc).alias("area_under_roc"),
    )


def field_latency_effects(
    requests: DataFrame, policy: CachePolicy = DEFAULT_POLICY, penalty: float = 0.001
) -> DataFrame:
    """Estimate each source's and field's additive effect (``weight``) on log(1 + latency) by ridge regression.

    Requests for the same model share their terms, so they are aggregated into one weighted row. All terms
    are included regardless of frequency, and the loss is guaranteed to be within 0.5% of its minimum.
    """
    samples = (
        requests.filter(col("elapsed_ms") >= 0)
        .select("request_id", *MODEL_COLUMNS, "elapsed_ms")
        .distinct()
    )
    label = log1p("elapsed_ms")
    aggs = (
        count("*").alias("n"),
        F.sum(label).alias("total"),
        F.sum(label * label).alias("squares"),
    )
    models = (
        samples.groupBy(*MODEL_COLUMNS)
        .agg(*aggs)
        .withColumn("terms", _model_terms(policy))
        .drop(*MODEL_COLUMNS)
    )
    coefficients, intercept, n_requests = fit_ridge(models, penalty)
    kind_and_term = split("name", ":", 2)
    single_row = requests.sparkSession.range(0, 1, 1, 1)
    return (
        coefficients.select(kind_and_term[0], kind_and_term[1], "n", "weight")
        .union(
            single_row.select(
                lit("intercept"), lit(""), lit(n_requests), lit(intercept)
            )
        )
        .toDF("term_kind", "term", "n_requests", "weight")
    )


def forecast_source_latency(
    series: DataFrame, horizon_days: int = 14, half_life_days: float = 21.0
) -> DataFrame:
    """Backtest on the last ``horizon_days`` of the daily series, returning forecasts alongside actuals.

    On a log scale, a daily mean is modelled as a per-source level plus a weekday effect shared by all sources.
    The log transform keeps past incidents from inflating the level, and recent days get more weight.
    ``naive_s``, the unweighted mean of the source's history, is included as a baseline.
    """
    series = materialize(series.dropna(subset="avg_query_time_s"))
    features = series.withColumns(
        {
            "age": datediff(series.agg(F.max("day")).scalar(), "day"),
            "weekday": dayofweek("day"),
            "log_ms": log1p(greatest(col("avg_query_time_s") * 1000, lit(0.0))),
        }
    )
    history = features.filter(col("age") >= horizon_days)
    log_ms = col("log_ms")
    n_requests = col("n_requests")
    means = history.groupBy("data_source").agg(
        _weighted_mean(log_ms, n_requests).alias("typical")
    )
    # The pseudocount shrinks the effect of low-traffic weekdays towards 0.
    effect = F.sum((log_ms - col("typical")) * n_requests) / (F.sum(n_requests) + 20)
    weekday_effects = broadcast(
        history.join(means, "data_source")
        .groupBy("weekday")
        .agg(effect.alias("effect"))
    )

    effect = coalesce("effect", lit(0.0))
    decay_weight = F.pow(0.5, least(col("age") / half_life_days, lit(100.0)))
    levels = (
        history.join(weekday_effects, "weekday", "left")
        .groupBy("data_source")
        .agg(
            avg("avg_query_time_s").alias("naive_s"),
            _weighted_mean(log_ms - effect, n_requests * decay_weight).alias("level"),
        )
    )
    return (
        features.filter(col("age") < horizon_days)
        .join(levels, "data_source")
        .join(weekday_effects, "weekday", "left")
        .select(
            "day",
            "data_source",
            "n_requests",
            col("avg_query_time_s").alias("actual_s"),
            "naive_s",
            greatest(expm1(col("level") + effect) / 1000, lit(0.0)).alias("forecast_s"),
        )
    )
