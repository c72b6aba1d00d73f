"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from residua.operators.joins import join_skewed
from residua.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_skewed(edges, _min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the two-column edge list ``pairs``.

    Returns ``node`` and ``root``, the minimum node of its component. Roots have no row of their own.
    """
    endpoint_cols = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def with_component(
    nodes: DataFrame, node_col: str, pairs: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum node of each row's component in ``pairs``. ``node_col`` must be unique."""
    roots = connected_components(pairs).toDF(node_col, output_col)
    return nodes.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
