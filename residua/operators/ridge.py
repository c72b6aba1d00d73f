"""Ridge regression on sets of terms. Weights are kept in a DataFrame to scale to any number of terms.

Solves the normal equations by conjugate gradient with a diagonal (Jacobi) preconditioner. Centring
eliminates the intercept from the system, and only scalars are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id

from residua.operators.joins import join_skewed
from residua.scratch import materialize


def _collect_sums(df: DataFrame, *exprs: Column) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, exprs)).first()]


def _with_gram_product(terms: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``product``, the Gram matrix (weighted by each example's ``n``) times the ``direction`` vector."""
    example_terms = examples.select("example_id", explode("terms").alias("name"))
    dot_products = join_skewed(
        example_terms, terms.select("name", "direction"), ["name"]
    )
    dot_products = dot_products.groupBy("example_id").agg(
        F.sum("direction").alias("along")
    )
    contributions = examples.join(dot_products, "example_id").withColumn(
        "name", explode("terms")
    )
    return terms.join(
        contributions.groupBy("name").agg(
            F.sum(col("n") * col("along")).alias("product")
        ),
        "name",
    )


def fit_ridge(
    examples: DataFrame, penalty: float, tolerance: float = 0.005
) -> tuple[DataFrame, float, int]:
    """Minimise the mean squared error plus ``penalty`` times the squared weights, to a relative ``tolerance``.

    Each row of ``examples`` aggregates ``n`` observations with the same distinct ``terms``; ``total`` and
    ``squares`` are the sum and sum of squares of their labels. Returns the terms (name, n, weight), the
    intercept and the observation count. There is no iteration limit: the optimality gap is at most the
    squared residual norm divided by the penalty, and the solver stops once that bound is within tolerance.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    examples = materialize(
        examples.withColumn("example_id", monotonically_increasing_id())
    )
    n_observations, label_sum, label_sum_squares = _collect_sums(
        examples, *map(col, ("n", "total", "squares"))
    )
    scale = 1 / max(n_observations, 1)
    label_mean = label_sum * scale
    feature_mean = col("n") * scale
    weight = col("weight")
    residual = col("residual")
    direction = col("direction")
    preconditioned_residual = residual / (feature_mean * (1 - feature_mean) + penalty)

    covariance = F.sum(col("total") - col("n") * label_mean) * scale
    terms = examples.withColumn("name", explode("terms")).groupBy("name")
    terms = materialize(terms.agg(F.sum("n").alias("n"), covariance.alias("residual")))
    terms = terms.withColumns({"weight": lit(0.0), "direction": lit(0.0)})
    loss = label_sum_squares * scale - label_mean**2
    intercept = label_mean
    prev_rho = float("inf")
    while True:
        residual_norm_sq, rho = _collect_sums(
            terms, residual * residual, residual * preconditioned_residual
        )
        if residual_norm_sq / penalty <= tolerance * max(loss, 1e-12):
            return terms.select("name", "n", "weight"), intercept, int(n_observations)
        direction_df = terms.withColumn(
            "direction", preconditioned_residual + rho / prev_rho * direction
        )
        terms = materialize(_with_gram_product(direction_df, examples))
        uncentred_product = col("product") * scale + penalty * direction
        mean_projection, curvature = _collect_sums(
            terms, feature_mean * direction, direction * uncentred_product
        )
        step_size = rho / (curvature - mean_projection**2)
        updates = {
            "weight": weight + step_size * direction,
            "residual": residual
            - step_size * (uncentred_product - mean_projection * feature_mean),
        }
        terms = terms.withColumns(updates).drop("product")
        loss = loss - step_size * rho
        intercept = intercept - step_size * mean_projection
        prev_rho = rho
