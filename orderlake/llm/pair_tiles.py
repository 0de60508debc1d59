"""Count id pairs by partitioning the co-occurrence matrix into square tiles.

A pair's 64-bit address packs the tile row and column (24 bits each), followed by the row and column within the tile.
Ids are frequency ranks, so most occurrences fall into a few dense tiles at the top left, which are counted by direct
indexing. The remaining tiles are very sparse and are aggregated by sorting their coordinate lists.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned

from orderlake.llm.arrays import sum_by_key

MAX_ID = 2**32 - 1
TILE_SIZE = 256
_CELLS_PER_TILE = TILE_SIZE * TILE_SIZE
# With at least this many entries, scanning every cell of a tile is cheaper than sorting.
_DENSE_ENTRIES = _CELLS_PER_TILE // 16
# Number of leading tile rows and columns to search for dense tiles.
_CORNER = 255


def encode_pair_addresses(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(np.int64)
    right = right.astype(np.int64)
    return (left >> 8) << 40 | (right >> 8) << 16 | (left & 0xFF) << 8 | (right & 0xFF)


def decode_pair_address(address: Column) -> tuple[Column, Column]:
    """Return the left and right ids packed by `encode_pair_addresses`."""

    def extract_bits(lowest_bit: int, num_bits: int) -> Column:
        return shiftrightunsigned(address, lowest_bit).bitwiseAND(2**num_bits - 1)

    return extract_bits(40, 24) * TILE_SIZE + extract_bits(8, 8), extract_bits(
        16, 24
    ) * TILE_SIZE + extract_bits(0, 8)


def count_pairs(
    addresses: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses and their summed weights, or their counts if `weights` is None."""
    tile_rows, tile_columns = (
        np.minimum(addresses >> shift & 0xFFFFFF, _CORNER) for shift in (40, 16)
    )
    tile_ids = tile_rows * (_CORNER + 1) + tile_columns
    tile_counts = np.bincount(tile_ids, minlength=(_CORNER + 1) ** 2).reshape(
        _CORNER + 1, -1
    )
    dense_rows, dense_columns = np.nonzero(
        tile_counts[:_CORNER, :_CORNER] >= _DENSE_ENTRIES
    )
    tile_to_slot = np.full(tile_counts.shape, -1)
    tile_to_slot[dense_rows, dense_columns] = np.arange(len(dense_rows))
    slots = tile_to_slot.ravel()[tile_ids]
    dense_indices = np.flatnonzero(slots >= 0)
    sparse_indices = np.flatnonzero(slots < 0)

    cells = (
        slots[dense_indices] * _CELLS_PER_TILE
        + addresses[dense_indices] % _CELLS_PER_TILE
    )
    cell_counts = np.bincount(
        cells, None if weights is None else weights[dense_indices]
    )
    nonzero = np.flatnonzero(cell_counts)
    dense_addresses = (
        encode_pair_addresses(dense_rows * TILE_SIZE, dense_columns * TILE_SIZE)[
            nonzero // _CELLS_PER_TILE
        ]
        + nonzero % _CELLS_PER_TILE
    )
    sparse_addresses, sparse_counts = sum_by_key(
        addresses[sparse_indices], None if weights is None else weights[sparse_indices]
    )
    return np.concatenate([dense_addresses, sparse_addresses]), np.concatenate(
        [cell_counts[nonzero].astype(np.int64), sparse_counts]
    )
