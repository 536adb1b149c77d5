"""DartMinHash: weighted MinHash signatures from hashed darts (Christiani, 2020).

For each element, a Poisson process seeded only by the element's hash generates points ("darts") in
the (weight, rank) quadrant. A dart hits a weighted set if it falls within its element's weight.
Each dart is hashed to one signature bucket, which keeps the dart with the lowest rank, so two sets
collide in a bucket with probability equal to their weighted Jaccard similarity.

The quadrant is divided into regions that double in size along both axes, and each region into
unit-area cells. Cells are only visited up to a rank at which all buckets are likely to be filled,
so the cost is roughly the number of elements plus ``size * log(size)``, rather than their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from tapehouse.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, concat_ranges

_EMPTY_HASH = np.iinfo(np.uint64).max
# Inverse CDF of Poisson(1): maps 16 bits of a cell's hash to its dart count.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    set_count: int,
    size: int,
) -> np.ndarray:
    """Compute a signature of ``size`` uint64 values for each of ``set_count`` weighted sets.

    The three parallel arrays hold each element's set id, hash and positive weight. Each signature
    value packs the lowest-ranked dart's float32 rank in the high bits and 32 bits of its hash in
    the low bits. The signature of an empty set has all bits set.
    """
    signatures = np.full((set_count, size), _EMPTY_HASH)
    total_weights = np.bincount(set_ids, weights, set_count)
    target_darts = size * (math.log(size) + 2)
    while len(set_ids):
        for element_idx, ranks, darts in _generate_darts(
            elements, weights, target_darts / total_weights[set_ids]
        ):
            buckets = ((darts * GOLDEN_RATIO_64 >> 32) * size >> 32).view(np.int64)
            values = ranks.view(np.uint32).astype(np.uint64) << 32 | darts >> 32
            np.minimum.at(
                signatures.reshape(-1), set_ids[element_idx] * size + buckets, values
            )
        incomplete = (signatures == _EMPTY_HASH).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        target_darts *= 2
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple]:
    """Yield element indices, ranks and hashes of the darts within the weight and rank limits."""
    for row_id, active_idx, left, bottom, width, height, num_cells in _iter_cell_rows(
        weights, rank_limits
    ):
        cell_counts = np.minimum(
            np.ceil((weights[active_idx] - left) / width), num_cells
        ).astype(np.int64)
        element_idx = np.repeat(active_idx, cell_counts)
        column = concat_ranges(0, cell_counts)
        seeds = mix64(
            elements[element_idx]
            + (column.view(np.uint64) + (row_id << 32)) * GOLDEN_RATIO_64
        )
        dart_counts = _POISSON_COUNT_TABLE[(seeds >> 48).view(np.int64)].astype(
            np.int64
        )
        cell_idx = parent_indices(dart_counts)
        darts = mix64(seeds[cell_idx] + concat_ranges(1, dart_counts).view(np.uint64))

        x, y = darts.view(np.uint32).reshape(-1, 2).T * 2.0**-32
        element_idx = element_idx[cell_idx]
        ranks = bottom + y * height
        in_bounds = (left + (column[cell_idx] + x) * width < weights[element_idx]) & (
            ranks < rank_limits[element_idx]
        )
        in_bounds = np.flatnonzero(in_bounds)
        yield element_idx[in_bounds], ranks[in_bounds].astype(np.float32), darts[
            in_bounds
        ]


def _iter_cell_rows(weights: np.ndarray, rank_limits: np.ndarray) -> Iterator[tuple]:
    """Yield each row of cells that overlaps at least one element's weight and rank range.

    Each tuple holds the row id, the indices of those elements, the row's lower-left corner, the
    cell width and height, and the cell count. Region ``(i, j)`` starts at weight ``2**i - 1`` and
    rank ``2**j - 1``, and has ``2**i`` rows of ``2**j`` cells.
    """
    for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
        left = 2**weight_level - 1
        active_idx = np.flatnonzero(weights > left)
        for row in count():
            rank_level, row_in_region = divmod(row, 2**weight_level)
            height = 2.0 ** (rank_level - weight_level)
            bottom = 2**rank_level - 1 + row_in_region * height
            active_idx = active_idx[rank_limits[active_idx] > bottom]
            if not len(active_idx):
                break
            yield row << 6 | weight_level, active_idx, left, bottom, 1 / height, height, 2**rank_level
