"""Exact set joins on field sets: containment, Jaccard similarity and one-field difference.

Each input has a unique ``set_id``, a ``data_source`` and ``fields``: a sorted, non-empty set that
is unique within its source. Sets only match within a source, but the sources can be heavily
skewed, so the source is never the only join key. Hashes and bitmasks generate candidate pairs,
which are verified against the actual fields. Inputs are read several times and should be materialized.
"""

from fractions import Fraction
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_repeat,
    bit_count,
    ceil,
    col,
    concat,
    count_if,
    explode,
    floor,
    forall,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from residua.functions.values import bitset_word, typed_literal
from residua.operators.joins import join_skewed, matching, with_match_flag
from residua.scratch import materialize

# Number of hash buckets used to count field frequencies, regardless of field cardinality.
_RARITY_BUCKETS = 4096

# Number of 64-bit words in a set's bitmap signature. Each field sets one bit.
_SIGNATURE_WORDS = 4

# A join key with more sets than this on both sides is a hot key, and is split by adding another field.
CROWDED = 256

# The similarity join uses prefix filtering for sets up to this size, and hash bucket keys for larger ones.
_NARROW = 16
_RAREST_SHARED = 3


def _tokens_by_rarity(sets: DataFrame) -> Column:
    """Return an expression that hashes ``fields`` into tokens, sorted by ascending frequency in ``sets``."""

    def hash_bucket(field: Column) -> Column:
        return pmod(xxhash64(field), lit(_RARITY_BUCKETS)).cast("int")

    counts = dict(
        sets.select(explode("fields").alias("field"))
        .groupBy(hash_bucket(col("field")))
        .count()
        .collect()
    )
    # A log scale with two levels per doubling is precise enough, and leaves most of the token's bits for the hash.
    log_counts = [
        (counts.get(index, 0) ** 2).bit_length() for index in range(_RARITY_BUCKETS)
    ]
    frequency_levels = typed_literal(log_counts, "array<bigint>")

    def to_token(field: Column) -> Column:
        return shiftleft(
            get(frequency_levels, hash_bucket(field)), 55
        ) + shiftrightunsigned(xxhash64(field), 9)

    return sort_array(transform("fields", to_token))


def _build_signatures(sets: DataFrame, tokens: Column, side: str) -> DataFrame:
    """Project each set to its id, size, bitmap signature, initial join ``key`` and unused tokens (``rest``)."""
    signature = {
        f"{side}_bits_{index}": bitset_word("positions", index)
        for index in range(_SIGNATURE_WORDS)
    }
    return (
        sets.select("set_id", F.size("fields"), xxhash64("data_source"), tokens)
        .toDF(f"{side}_id", f"{side}_size", "key", "rest")
        .withColumn(
            "positions",
            transform("rest", lambda token: token % (64 * _SIGNATURE_WORDS)),
        )
        .withColumns(signature)
        .drop("positions")
    )


def _signature_words() -> list[tuple[Column, Column]]:
    return [
        (col(f"small_bits_{index}"), col(f"large_bits_{index}"))
        for index in range(_SIGNATURE_WORDS)
    ]


def _extend_join_key(df: DataFrame, prefix_length: Column) -> DataFrame:
    """Explode the next ``prefix_length`` tokens and hash each into ``key``; ``skipped`` is the token's offset."""
    exploded = df.drop("skipped").select(
        "*", posexplode(F.slice("rest", 1, prefix_length)).alias("skipped", "token")
    )
    remaining_tokens = F.slice("rest", col("skipped") + 2, F.size("rest"))
    return exploded.withColumns(
        {"key": xxhash64("key", "token"), "rest": remaining_tokens}
    ).drop("token")


def _join_candidates(
    small: DataFrame, large: DataFrame, condition: Column
) -> DataFrame:
    # Force a sort-merge join: Spark's size estimates ignore the key explosion, so it could wrongly broadcast.
    return (
        small.join(large.hint("merge"), "key")
        .filter(condition)
        .select("small_id", "large_size", "large_id")
    )


def _with_set_structs(
    candidates: DataFrame, small: DataFrame, large: DataFrame
) -> DataFrame:
    """Join each candidate pair to the full rows of both sets, as the structs ``small`` and ``large``."""
    for side, sets in (("small", small), ("large", large)):
        set_structs = sets.select(
            col("set_id").alias(f"{side}_id"), struct("*").alias(side)
        )
        candidates = join_skewed(candidates, set_structs, [f"{side}_id"])
    return candidates


def _same_source() -> Column:
    return col("small.data_source") == col("large.data_source")


def _is_contained() -> Column:
    return _same_source() & forall(
        "small.fields", lambda field: array_contains("large.fields", field)
    )


def _find_hot_keys(small: DataFrame, large: DataFrame) -> DataFrame:
    tagged_keys = small.select("key", lit(True).alias("is_small")).union(
        large.select("key", lit(False))
    )
    min_side_count = least(count_if("is_small"), count_if(~col("is_small")))
    return (
        tagged_keys.groupBy("key")
        .agg(min_side_count.alias("n_sets"))
        .filter(col("n_sets") > CROWDED)
    )


def _containment_candidates(small_sets: DataFrame, large_sets: DataFrame) -> DataFrame:
    """Return distinct candidate (subset, superset) id pairs: all true matches and a few false positives.

    Each set is joined only to the sets that contain its rarest field. Hot keys are repeatedly
    extended with the next rarest field, until every key has few rows on at least one side.
    """
    tokens = _tokens_by_rarity(large_sets)
    small = _build_signatures(small_sets, tokens, "small")
    large = _build_signatures(large_sets, tokens, "large")
    signature_filter = reduce(
        and_, (left.bitwiseAND(right) == left for left, right in _signature_words())
    )
    can_extend = F.size("rest") > 0
    candidates = []
    while True:
        small = _extend_join_key(small, lit(1))
        large = _extend_join_key(large, F.size("rest"))
        hot_keys = materialize(_find_hot_keys(small.filter(can_extend), large))
        if hot_keys.isEmpty():
            return reduce(
                DataFrame.union,
                candidates,
                _join_candidates(small, large, signature_filter),
            )
        small = with_match_flag(small, hot_keys, ["key"], "is_crowded")
        is_deferred = col("is_crowded") & can_extend
        candidates.append(
            _join_candidates(small.filter(~is_deferred), large, signature_filter)
        )
        small = materialize(small.filter(is_deferred).drop("is_crowded"))
        large = materialize(matching(large.filter(can_extend), hot_keys, ["key"]))


def find_subset_pairs(small_sets: DataFrame, large_sets: DataFrame) -> DataFrame:
    """Return all row pairs, as the structs ``small`` and ``large``, where ``small`` is a subset of ``large``."""
    return _with_set_structs(
        _containment_candidates(small_sets, large_sets), small_sets, large_sets
    ).filter(_is_contained())


def find_smallest_supersets(
    small_sets: DataFrame, large_sets: DataFrame | None = None
) -> DataFrame:
    """Return the ``large_size`` and ``large_id`` of the smallest superset of each ``small_id`` that has one.

    Ties are broken by the lowest id. Without ``large_sets``, this is a self-join that excludes self-matches.
    A small set can have very many supersets, so the join output is aggregated directly to the best
    candidate, and only that one is verified against the actual fields. Candidates are regenerated only
    for the few sets whose best candidate is a false positive.
    """
    is_self_join = large_sets is None
    large_sets = small_sets if is_self_join else large_sets

    def generate_candidates(sets: DataFrame) -> DataFrame:
        pairs = _containment_candidates(sets, large_sets)
        return (
            pairs.filter(col("small_id") != col("large_id")) if is_self_join else pairs
        )

    def select_smallest(pairs: DataFrame) -> DataFrame:
        best = F.min(struct("large_size", "large_id")).alias("best")
        return pairs.groupBy("small_id").agg(best).select("small_id", "best.*")

    def verify(pairs: DataFrame) -> DataFrame:
        return _with_set_structs(pairs, small_sets, large_sets).select(
            *pairs.columns, _is_contained().alias("is_true")
        )

    best_candidates = materialize(
        verify(select_smallest(generate_candidates(small_sets)))
    )
    confirmed = best_candidates.filter("is_true").drop("is_true")
    false_positives = best_candidates.filter("NOT is_true")
    if false_positives.isEmpty():
        return confirmed
    fallback_pairs = verify(
        generate_candidates(
            materialize(
                small_sets.join(
                    false_positives.selectExpr("small_id AS set_id"), "set_id"
                )
            )
        )
    )
    return confirmed.union(select_smallest(fallback_pairs.filter("is_true")))


def _with_prefix_keys(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate join keys by prefix filtering.

    Similar sets differ in only a few fields, so their rarest shared tokens are in a short prefix of both.
    """
    size = col("large_size")
    smaller_size = col("smaller_size")
    min_overlap = ceil(
        (size + smaller_size)
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    ).cast("int")
    padded = concat("rest", array_repeat(lit(-1).cast("bigint"), _RAREST_SHARED - 1))
    keyed = signatures.withColumns(
        {
            "key": xxhash64("key", smaller_size),
            "rest": padded,
            "slack": size - min_overlap,
        }
    )
    for _ in range(_RAREST_SHARED):
        keyed = _extend_join_key(keyed, col("slack") + 1).withColumn(
            "slack", col("slack") - col("skipped")
        )
    return keyed.select(signatures.columns)


def _with_hash_bucket_keys(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each set's tokens into hash buckets and generate one join key per bucket.

    There are more buckets than allowed differences, so similar sets have at least one identical bucket.
    """

    def bucket_count(size: Column) -> Column:
        return (
            floor(
                size
                * (threshold.denominator - threshold.numerator)
                / threshold.numerator
            )
            + 1
        )

    smaller_size = col("smaller_size")
    n_buckets = bucket_count(smaller_size)

    def bucket_key(index: Column) -> Column:
        return xxhash64(
            "key",
            n_buckets,
            index,
            F.filter("rest", lambda token: token % n_buckets == index),
        )

    is_max_size_for_bucket_count = (smaller_size == col("large_size")) | (
        n_buckets < bucket_count(smaller_size + 1)
    )
    keys = transform(sequence(lit(0), n_buckets - 1), bucket_key)
    return signatures.filter(is_max_size_for_bucket_count).withColumn(
        "key", explode(keys)
    )


def find_similar_pairs(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return all row pairs with a Jaccard ``similarity`` of at least ``min_similarity``.

    Each pair appears once, as the structs ``small`` and ``large``. Every set gets join keys for each
    possible size of the smaller set in a matching pair.
    """
    threshold = Fraction(str(min_similarity))
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("large_size")
    smaller_size = col("smaller_size")
    candidate_sizes = sequence(ceil(size * numerator / denominator).cast("int"), size)
    signatures = _build_signatures(sets, _tokens_by_rarity(sets), "large").withColumn(
        "smaller_size", explode(candidate_sizes)
    )
    prefix_keyed = _with_prefix_keys(
        signatures.filter(smaller_size <= _NARROW), threshold
    )
    bucket_keyed = _with_hash_bucket_keys(
        signatures.filter((size > _NARROW) & (smaller_size > _NARROW)), threshold
    )

    large = prefix_keyed.union(bucket_keyed).drop("rest")
    small = large.filter(size == smaller_size).toDF(
        *(name.replace("large_", "small_") for name in large.columns)
    )
    hamming_distance = reduce(
        add, (bit_count(left.bitwiseXOR(right)) for left, right in _signature_words())
    )
    signature_filter = hamming_distance * (denominator + numerator) <= (
        col("small_size") + size
    ) * (denominator - numerator)
    is_ordered = array("small_size", "small_id") < array("large_size", "large_id")
    pairs = _with_set_structs(
        _join_candidates(small, large, signature_filter & is_ordered).distinct(),
        sets,
        sets,
    )

    intersection_size = F.size(array_intersect("small.fields", "large.fields"))
    union_size = F.size("small.fields") + F.size("large.fields") - intersection_size
    is_similar = _same_source() & (
        intersection_size * denominator >= union_size * numerator
    )
    return pairs.filter(is_similar).withColumn(
        "similarity", intersection_size / union_size
    )


def find_one_field_extensions(sets: DataFrame) -> DataFrame:
    """Return all row pairs, as the structs ``small`` and ``large``, where ``large`` is ``small`` plus one field.

    A set's join key is the XOR of its field hashes, so removing a field takes a single XOR.
    """
    set_hash = aggregate(
        "fields",
        xxhash64("data_source"),
        lambda acc, field: acc.bitwiseXOR(xxhash64(field)),
    )
    keyed = sets.select("set_id", F.size("fields"), set_hash, "fields")
    small = keyed.toDF("small_id", "small_size", "key", "small_fields")
    large = (
        keyed.toDF("large_id", "large_size", "whole", "large_fields")
        .withColumn("left_out", explode("large_fields"))
        .withColumn("key", col("whole").bitwiseXOR(xxhash64("left_out")))
    )
    candidates = _join_candidates(
        small, large, col("large_size") - col("small_size") == 1
    )
    return _with_set_structs(candidates, sets, sets).filter(_is_contained())
