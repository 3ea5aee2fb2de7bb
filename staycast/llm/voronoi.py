"""Voronoi partitioning for a metric-space similarity join within a single task.

Jaccard distance satisfies the triangle inequality. Let ``x`` be nearest to pivot ``i`` and ``y`` to
pivot ``j``. If they are within ``radius`` of each other, then ``x`` is at most ``2 * radius``
further from ``j`` than from ``i``, and vice versa for ``y``. The join therefore decomposes into one
join per region, plus one join between the boundary windows of each pair of regions (Jacox and
Samet, 2008). Every matching pair falls in exactly one subregion, which can be split recursively.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from staycast.llm.shingles import SimilarityRule

NUM_PIVOTS = 4
# A split only justifies its distance computations if at most this fraction of pairs remains.
MAX_REMAINING_PAIR_FRACTION = 0.75
_MAX_LEAF_PAIRS = 32
_ROUNDING_TOLERANCE = 1e-9


class BitSets:
    """Sets stored as rows of bits. Members unique to one set count towards its size but use no bit."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        _, inverse, counts = np.unique(members, return_inverse=True, return_counts=True)
        is_shared = counts[inverse] > 1
        columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[is_shared]
        self._bits = np.zeros(
            (len(self.sizes), np.sum(counts > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self._bits, (rows, columns >> 6), 1 << (columns & 63).astype(np.uint64)
        )

    def overlaps(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of ``row`` with each of ``other_rows``."""
        intersection_sizes = np.bitwise_count(
            self._bits[other_rows] & self._bits[row]
        ).sum(axis=1, dtype=np.int64)
        return (
            intersection_sizes,
            self.sizes[row] + self.sizes[other_rows] - intersection_sizes,
        )

    def distances(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance matrix, indexed by ``(row, pivot)``."""
        return 1 - np.column_stack(
            [np.divide(*self.overlaps(pivot, rows)) for pivot in pivots]
        )


class Region(NamedTuple):
    """Candidate pairs between ``left`` and ``right``, or within ``left`` if ``right`` is None."""

    left: np.ndarray
    right: np.ndarray | None = None

    @property
    def rows(self) -> np.ndarray:
        return self.left if self.right is None else np.concatenate(self)

    @property
    def n_pairs(self) -> int:
        size = len(self.left)
        return size * (size - 1) // 2 if self.right is None else size * len(self.right)


def split(
    region: Region, distances: np.ndarray, tie_breakers: np.ndarray, radius: float
) -> dict[str, Region]:
    """Split a region into named subregions, given its rows' distances to the pivots.

    ``tie_breakers`` holds a random value per row, used to choose among equidistant pivots.
    """
    n_pivots = distances.shape[1]
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    pivot_ranks = (np.arange(n_pivots) + tie_breakers[:, None] % n_pivots) % n_pivots
    nearest_pivots = np.where(excess_distances == 0, pivot_ranks, n_pivots).argmin(
        axis=1
    )
    in_window = excess_distances <= 2 * radius + _ROUNDING_TOLERANCE
    rows = region.rows
    is_left = np.arange(len(excess_distances)) < len(region.left)

    subregions = {}
    for i, j in product(range(n_pivots), repeat=2):
        mask_i = (nearest_pivots == i) & in_window[:, j]
        mask_j = (nearest_pivots == j) & in_window[:, i]
        name = f"{i}-{j}"
        if region.right is not None:
            subregions[name] = Region(rows[mask_i & is_left], rows[mask_j & ~is_left])
        elif i <= j:
            subregions[name] = Region(rows[mask_i], rows[mask_j] if i < j else None)
    return subregions


def _iter_leaf_regions(
    sets: BitSets, region: Region, radius: float, rng: np.random.Generator
) -> Iterator[Region]:
    if region.n_pairs > _MAX_LEAF_PAIRS:
        distances = sets.distances(
            region.rows, rng.choice(region.rows, NUM_PIVOTS, replace=False)
        )
        subregions = split(
            region, distances, rng.permutation(len(distances)), radius
        ).values()
        if (
            sum(subregion.n_pairs for subregion in subregions)
            <= MAX_REMAINING_PAIR_FRACTION * region.n_pairs
        ):
            for subregion in subregions:
                yield from _iter_leaf_regions(sets, subregion, radius, rng)
            return
    if region.n_pairs:
        yield region


def find_links(
    sets: BitSets, region: Region, rule: SimilarityRule
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, matches)`` tuples, covering each matching pair in the region exactly once."""
    for leaf in _iter_leaf_regions(sets, region, rule.radius, np.random.default_rng(0)):
        for next_index, row in enumerate(leaf.left, 1):
            candidates = leaf.left[next_index:] if leaf.right is None else leaf.right
            intersection_sizes, union_sizes = sets.overlaps(row, candidates)
            if len(
                matches := candidates[
                    100 * intersection_sizes >= rule.percent * union_sizes
                ]
            ):
                yield row, matches
