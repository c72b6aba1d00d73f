"""Exact top-k search by inner product, with one KD-tree per shard.

Each task pairs one shard of vectors with one block of queries, so neither side has to fit in
memory. Shards are searched in rounds of increasing size. Each query's kth distance is passed to the
next round, where it prunes bounding boxes and filters out candidates that cannot enter the top k.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from residua.llm.kd_tree import MAX_DISTANCE, KDTree
from residua.scratch import materialize
from residua.sources.tables import create_empty_df

_WAVE_GROWTH = 8


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def _partition_vectors(
    df: DataFrame, id_column: str, partition_column: str, partition_size: int
) -> tuple[DataFrame, int]:
    """Return one valid vector per id, hashed into partitions of about ``partition_size``, and the partition count."""
    valid = df.select(
        col(id_column).cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    valid = valid.filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = materialize(
        valid.groupBy(id_column).agg(F.min("vector").alias("vector"))
    )
    n_partitions = max(-(-deduplicated.count() // partition_size), 1)
    return (
        deduplicated.withColumn(
            partition_column, pmod(F.hash(id_column), lit(n_partitions))
        ),
        n_partitions,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using the fastest dtype that represents all their inner products exactly."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    score_bound = matrix.shape[1] * max(int(matrix.max()), -int(matrix.min())) ** 2
    return matrix.astype(
        np.float64
        if score_bound <= 2**53
        else np.int64 if score_bound <= MAX_DISTANCE else object
    )


def _search_tile(
    k: int, exclude_self: bool, shard: pa.Table, block: pa.Table
) -> pa.Table:
    names = ["query_id", "distance", "vec_id"]
    if not len(shard) or not len(block):
        return pa.table(dict.fromkeys(names, pa.array([], pa.int64())))
    matrix = _to_padded_matrix(
        pa.chunked_array(shard["vector"].chunks + block["vector"].chunks)
    )
    tree = KDTree(shard["vec_id"].to_numpy(), matrix[: len(shard)])
    query_ids = block["query_id"].to_numpy()
    kth_best = np.stack(
        [
            block[name].fill_null(MAX_DISTANCE).to_numpy()
            for name in ("kth_distance", "kth_id")
        ]
    )
    query_indices, distances, vec_ids = tree.nearest(
        matrix[len(shard) :], k, kth_best, query_ids if exclude_self else None
    )
    return pa.table([query_ids[query_indices], distances, vec_ids], names=names)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Find the top ``k`` ``vectors`` (vec_id, vector) by inner product for each row of ``queries`` (query_id, vector).

    Vectors must contain integers; see ``quantize``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``. With ``exclude_self``, a query never matches the vector with the same id.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.
    Rows with a null id, vector or component are dropped. Duplicate ids keep only their smallest vector.
    Short vectors are zero-padded, and scores are clamped to the 64-bit range. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    shards, n_shards = _partition_vectors(vectors, "vec_id", "shard", shard_size)
    blocks, n_blocks = _partition_vectors(queries, "query_id", "block", block_size)
    rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    candidate_schema = "query_id bigint, distance bigint, vec_id bigint"

    def explode_range(start: int, end: int) -> Column:
        return explode(sequence(lit(start), lit(end - 1)))

    top_k = create_empty_df(vectors.sparkSession, f"{candidate_schema}, rank int")
    start_shard = 0
    while start_shard < n_shards:
        end_shard = min(max(start_shard * _WAVE_GROWTH, 1), n_shards)
        kth_best = (
            top_k.filter(col("rank") == k)
            .drop("rank")
            .toDF("query_id", "kth_distance", "kth_id")
        )
        round_queries = blocks.join(kth_best, "query_id", "left").withColumn(
            "shard", explode_range(start_shard, end_shard)
        )
        round_vectors = shards.filter(
            col("shard").between(start_shard, end_shard - 1)
        ).withColumn("block", explode_range(0, n_blocks))
        tiles = round_vectors.groupBy("shard", "block").cogroup(
            round_queries.groupBy("shard", "block")
        )
        candidates = tiles.applyInArrow(
            partial(_search_tile, k, exclude_self), candidate_schema
        )
        ranked = candidates.unionByName(top_k.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k = materialize(ranked.filter(col("rank") <= k))
        start_shard = end_shard
    return top_k.select("query_id", "rank", "vec_id", (-col("distance")).alias("score"))
