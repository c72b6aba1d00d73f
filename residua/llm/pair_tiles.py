"""Count pairs of frequency ranks by direct addressing into a tiled matrix.

Rank 0 is the most frequent item, so most pairs fall into a few tiles near the matrix origin. Those tiles
are counted in dense arrays. Pairs in the remaining tiles are sorted into sparse coordinate (COO) format.
"""

import numpy as np
import pyarrow as pa

TILE_BITS = 8
# A tile is dense if it has at least one pair per this many cells. This also bounds the size of the dense arrays.
MAX_CELLS_PER_PAIR = 8

_RANK_BITS = 31
_BAND_BITS = _RANK_BITS - TILE_BITS
_CELL_BITS = 2 * TILE_BITS
_SIDE_MASK, _BAND_MASK, _CELL_MASK = (
    (1 << bits) - 1 for bits in (TILE_BITS, _BAND_BITS, _CELL_BITS)
)


def encode_pair_addresses(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of ranks below 2**31 into an address: tile id in the high bits, cell offset in the low bits."""
    tile_ids = (left >> TILE_BITS) << _BAND_BITS | right >> TILE_BITS
    return (
        tile_ids << _CELL_BITS | (left & _SIDE_MASK) << TILE_BITS | right & _SIDE_MASK
    )


def decode_pair_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack addresses into left and right ranks. Inverse of ``encode_pair_addresses``."""
    tile_ids = addresses >> _CELL_BITS
    left = (tile_ids >> _BAND_BITS) << TILE_BITS | addresses >> TILE_BITS & _SIDE_MASK
    return left, (tile_ids & _BAND_MASK) << TILE_BITS | addresses & _SIDE_MASK


def count_pairs(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses and their counts, with addresses in dense tiles first."""
    encoded_tiles = pa.array(addresses >> _CELL_BITS).dictionary_encode()
    tile_ids = encoded_tiles.dictionary.to_numpy()
    tile_indices = encoded_tiles.indices.to_numpy()
    is_dense = (
        np.bincount(tile_indices, minlength=len(tile_ids)) * MAX_CELLS_PER_PAIR
        > _CELL_MASK
    )
    in_dense_tile = is_dense[tile_indices]

    # Lay out the dense tiles contiguously in one array so that a single pass counts them all.
    tile_offsets = (np.cumsum(is_dense) - 1) << _CELL_BITS
    dense_counts = np.bincount(
        tile_offsets[tile_indices[in_dense_tile]]
        | addresses[in_dense_tile] & _CELL_MASK
    )
    nonzero_cells = np.flatnonzero(dense_counts)
    dense_addresses = (
        tile_ids[is_dense][nonzero_cells >> _CELL_BITS] << _CELL_BITS
        | nonzero_cells & _CELL_MASK
    )

    sparse_addresses, sparse_counts = np.unique(
        addresses[~in_dense_tile], return_counts=True
    )
    return (
        np.r_[dense_addresses, sparse_addresses],
        np.r_[dense_counts[nonzero_cells], sparse_counts],
    )
