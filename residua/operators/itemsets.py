"""Closed frequent itemset mining over requested fields.

Enumerating every frequent itemset, as FP-growth does, is intractable once a popular report has a few
dozen fields. This module enumerates closed itemsets directly, using prefix-preserving closure extension
(Uno et al., "LCM ver. 2", FIMI 2004). Each level of the search is one aggregation.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_remove,
    bit_and,
    bit_get,
    col,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
)

from residua.functions.values import bitset_word, typed_literal
from residua.operators.joins import join_skewed
from residua.policy import DEFAULT_POLICY, CachePolicy
from residua.scratch import materialize


def _to_bitset(items: Column, n_items: int) -> Column:
    """Encode item IDs as a bitset, stored as an array of 64-bit words."""
    return transform(
        sequence(lit(0), lit(n_items // 64)), lambda index: bitset_word(items, index)
    )


def _common_items(n_items: int) -> Column:
    """Build an aggregate expression for the intersection of all baskets in a group."""
    common_bitset = array(
        *(bit_and(col("words")[index]) for index in range(n_items // 64 + 1))
    )

    def is_common(item: Column) -> Column:
        return bit_get(get(common_bitset, shiftright(item, 6)), item % 64) == 1

    return F.filter(sequence(lit(0), lit(n_items)), is_common)


def closed_itemsets(baskets: DataFrame, n_items: int, min_support: int) -> DataFrame:
    """Mine the ``closed`` itemsets that meet ``min_support`` from weighted baskets of ``items`` below ``n_items``.

    Each row of ``frontier`` pairs a basket with a closed itemset it contains and the candidate items
    for extending that itemset. An extension is accepted only if its item is the smallest one added to
    the closure, so each closed itemset is generated exactly once.
    """
    empty_set = array().cast("array<int>")
    frontier = baskets.withColumns(
        {"parent": empty_set, "words": _to_bitset(col("items"), n_items)}
    )
    levels = []
    while True:
        candidates = frontier.withColumn("item", explode("items"))
        closed_sets = materialize(
            candidates.groupBy("parent", "item")
            .agg(
                F.sum("weight").alias("weight"), _common_items(n_items).alias("closed")
            )
            .filter(col("weight") >= min_support)
            .filter(array_min(array_except("closed", "parent")) == col("item"))
        )
        levels.append(closed_sets.select("closed", "weight"))
        if closed_sets.isEmpty():
            return reduce(DataFrame.union, levels)
        remaining_items = F.filter(
            array_except("items", "closed"), lambda item: item > col("item")
        )
        frontier = materialize(
            join_skewed(candidates, closed_sets.drop("weight"), ["item", "parent"])
            .select(
                col("closed").alias("parent"),
                remaining_items.alias("items"),
                "words",
                "weight",
            )
            .filter(size("items") > 0)
        )


def frequent_field_sets(
    traffic: DataFrame, policy: CachePolicy = DEFAULT_POLICY, min_share: float = 0.01
) -> DataFrame:
    """Return the sets of optional fields that occur together in at least ``min_share`` of requests.

    A set is excluded if a superset has the same support. Only the frequent fields are collected
    to the driver; there are at most (mean fields per request) / ``min_share`` of them.
    """
    optional_fields = array_except(
        "fields", typed_literal(policy.required_fields, "array<string>")
    )
    baskets = materialize(
        traffic.select(
            optional_fields.alias("fields"), col("n_requests").alias("weight")
        )
    )
    total_weight = baskets.agg(F.sum("weight")).first()[0] or 0
    min_support = math.ceil(total_weight * Fraction(str(min_share)))

    by_field = baskets.select(explode("fields").alias("field"), "weight").groupBy(
        "field"
    )
    frequent_fields = by_field.agg(F.sum("weight").alias("weight")).filter(
        col("weight") >= min_support
    )
    fields_by_support = [
        field
        for _, field in sorted(frequent_fields.select("weight", "field").collect())
    ]
    field_names = typed_literal(fields_by_support, "array<string>")
    item_ids = transform(
        "fields", lambda field: (array_position(field_names, field) - 1).cast("int")
    )
    encoded_baskets = materialize(
        baskets.groupBy(sort_array(array_remove(item_ids, -1)).alias("items")).agg(
            F.sum("weight").alias("weight")
        )
    )
    return closed_itemsets(encoded_baskets, len(fields_by_support), min_support).select(
        sort_array(transform("closed", lambda item: get(field_names, item))).alias(
            "field_set"
        ),
        col("weight").alias("n_requests"),
        try_divide("weight", lit(total_weight)).alias("request_share"),
    )
