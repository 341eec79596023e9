"""A vantage-point tree over 64-bit fingerprints, with build and search vectorized per level."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_N_DISTANCES = 65
_LEAF_SIZE = 8
_QUERY_BATCH_SIZE = 4096
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    A point goes to the left child if its Hamming distance from the node's ``vantage`` is at most
    the node's ``radius``. Distances count only the bits in ``mask``.
    """

    mask: np.uint64
    depth: int
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, mask: int, depth: int) -> "VantageTree":
        """Build a tree, splitting each node at the median distance from one of its points."""
        tree = cls(
            np.uint64(mask),
            depth,
            np.zeros(1 << depth, np.uint64),
            np.zeros(1 << depth, np.int16),
        )
        points = np.random.default_rng(0).permutation(np.sort(points))
        nodes = np.ones(len(points), np.int64)
        for width in (1 << level for level in range(depth)):
            tree.vantage[nodes] = points
            distances = tree._distances(points, nodes)
            bins = (nodes - width) * _N_DISTANCES + distances
            cum_counts = (
                np.bincount(bins, minlength=width * _N_DISTANCES)
                .reshape(width, -1)
                .cumsum(1)
            )
            tree.radius[width : 2 * width] = np.abs(
                2 * cum_counts - cum_counts[:, -1:]
            ).argmin(1)
            nodes = 2 * nodes + (distances > tree.radius[nodes])
        return tree

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        indices, leaves = self.leaves_near(points, 0)
        return leaves[np.argsort(indices)]

    def leaves_near(
        self, points: np.ndarray, search_radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every leaf that may hold a match within ``search_radius``.

        By the triangle inequality, a match's distance from a vantage point differs from the query's
        by at most ``search_radius``, so both subtrees are searched only near a boundary.
        """
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            margins = self._distances(points[indices], nodes) - self.radius[nodes]
            inner = margins <= search_radius
            outer = margins > -search_radius
            indices = np.concatenate([indices[inner], indices[outer]])
            nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
        return indices, nodes - (1 << self.depth)

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage[nodes]) & self.mask)


def candidates(
    points: np.ndarray, queries: np.ndarray, mask: int, search_radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate (query, point) pairs.

    Every pair within ``search_radius`` under ``mask`` appears exactly once.
    """
    tree = VantageTree.fit(points, mask, (len(points) // _LEAF_SIZE).bit_length())
    point_leaves = tree.leaf_of(points)
    points = points[np.argsort(point_leaves)]
    leaf_sizes = np.bincount(point_leaves, minlength=1 << tree.depth)
    leaf_ends = leaf_sizes.cumsum()
    for query_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[query_start : query_start + _QUERY_BATCH_SIZE]
        query_indices, leaves = tree.leaves_near(query_batch, search_radius)
        visit_ends = leaf_sizes[leaves].cumsum()
        for start in range(0, visit_ends[-1], _COMPARISON_BATCH_SIZE):
            comparisons = np.arange(
                start, min(start + _COMPARISON_BATCH_SIZE, visit_ends[-1])
            )
            visits = np.searchsorted(visit_ends, comparisons, "right")
            point_indices = leaf_ends[leaves[visits]] - (
                visit_ends[visits] - comparisons
            )
            yield query_batch[query_indices[visits]], points[point_indices]
