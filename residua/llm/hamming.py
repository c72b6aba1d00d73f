"""Link 64-bit fingerprints within a small Hamming distance, using pivot distance tables.

Each table row holds one fingerprint's Hamming distances to fixed reference fingerprints, the
pivots. By the triangle inequality, the largest difference between two rows is a lower bound on the
distance between their fingerprints. This prunes nearly all pairs, and the remaining candidates are verified.

A single table over all fingerprints would still require an all-pairs comparison, so each table covers a
bucket (cell) of bounded size. If the bits that vary in a cell are partitioned into ``max_distance + 1``
bands, any pair within ``max_distance`` matches exactly on at least one band. Oversized cells are split
by band until none remain, without losing any links.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    transform,
)

from residua.functions.values import bitset_word
from residua.llm.texts import slice_bounds
from residua.operators.joins import join_skewed
from residua.scratch import materialize

PIVOTS = np.random.default_rng(0).integers(0, 2**64, size=32, dtype=np.uint64)

_PIVOTS_PER_STEP = 8
_MEMBERS_PER_SLICE = 100_000


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint (row) to each pivot (column)."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps every element directly to the smallest in its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_cell_links(
    cell_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one link per member, preserving the components of each cell's pairs within ``max_distance``."""
    distances = compute_pivot_distances(fingerprints)
    # Sort by cell and distance to the first pivot, so each row's candidates are the rows immediately after it.
    sort_key = cell_ids * 256 + distances[:, 0]
    order = np.lexsort([fingerprints, sort_key])
    sort_key = sort_key[order]
    fingerprints = fingerprints[order]
    chunks = [
        np.ascontiguousarray(chunk.T)
        for chunk in np.hsplit(distances[order], len(PIVOTS) // _PIVOTS_PER_STEP)
    ]
    indices = np.arange(len(sort_key))
    n_candidates = (
        np.searchsorted(sort_key, sort_key + max_distance, side="right") - indices - 1
    )

    roots, active = indices.copy(), indices
    for lag in range(1, n_candidates.max(initial=0) + 1):
        active = active[n_candidates[active] >= lag]
        left = active[roots[active] != roots[active + lag]]
        for chunk in chunks:
            left = left[
                np.abs(chunk.take(left, axis=1) - chunk.take(left + lag, axis=1)).max(
                    axis=0
                )
                <= max_distance
            ]
        left = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + lag])
            <= max_distance
        ]
        roots = _union_sets(roots, left, left + lag)

    signed = fingerprints.view(np.int64)
    component_min = signed.copy()
    np.minimum.at(component_min, roots, signed)
    is_linked = signed != component_min[roots]
    return signed[is_linked], component_min[roots][is_linked]


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for start, end in slice_bounds(sizes, _MEMBERS_PER_SLICE):
            cell_ids = np.repeat(np.arange(start, end), sizes[start:end])
            fingerprints = (
                batch["members"][start:end].flatten().to_numpy().view(np.uint64)
            )
            yield pa.record_batch(
                list(find_cell_links(cell_ids, fingerprints, max_distance)),
                names=["left", "right"],
            )


def _partition_mask(varying_bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of a mask round-robin across ``n_bands`` masks."""
    bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get(varying_bits, bit) == 1
    )
    return transform(
        sequence(lit(0), lit(n_bands - 1)),
        lambda band: bitset_word(
            F.filter(bits, lambda _, index: index % n_bands == band), 0
        ),
    )


def _split_oversized_cells(members: DataFrame) -> DataFrame:
    """Assign each member to one cell per band in ``hands``. A cell's key is a ``mask`` and the masked ``bits``."""
    exploded = members.select("fingerprint", "varying", explode("hands").alias("hand"))
    mask = bitwise_not("varying").bitwiseOR(col("hand"))
    return exploded.select(
        mask.alias("mask"),
        mask.bitwiseAND(col("fingerprint")).alias("bits"),
        "fingerprint",
    )


def _build_bounded_cells(
    fingerprints: DataFrame, n_bands: int, max_cell_size: int
) -> DataFrame:
    """Group fingerprints into cells of 2 to ``max_cell_size`` members so that every close pair shares a cell."""
    cell_key = ["mask", "bits"]
    is_oversized = col("size") > max_cell_size
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    band_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    band_masks = lit(np.array(band_masks, np.uint64).view(np.int64))
    members = _split_oversized_cells(
        fingerprints.withColumns(
            {"varying": lit(-1).cast("bigint"), "hands": band_masks}
        )
    )
    levels = []
    while True:
        cells = members.groupBy(*cell_key).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(
            cells.filter(is_oversized).withColumn(
                "hands", _partition_mask(col("varying"), n_bands)
            )
        )
        joined = join_skewed(members, oversized, cell_key, "left")
        bounded = (
            joined.filter(col("size").isNull())
            .groupBy(*cell_key)
            .agg(collect_list("fingerprint").alias("members"))
        )
        levels.append(bounded.select("members").filter(size("members") > 1))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        members = materialize(
            _split_oversized_cells(joined.filter(is_oversized)).distinct()
        )


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = 1024
) -> DataFrame:
    """Return links (left, right) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a single ``fingerprint`` column of distinct values, and is scanned several times.
    ``max_cell_size`` affects how the work is partitioned, never the components. It is clamped to at least
    ``2 ** max_distance``, because smaller cells may vary in too few bits to be split.
    """
    cells = _build_bounded_cells(
        fingerprints, max_distance + 1, max(max_cell_size, 2**max_distance)
    )
    return cells.mapInArrow(
        partial(_link_cells, max_distance), "left bigint, right bigint"
    )
