"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node splits its points at a radius around one of them (Yianilos, 1993). By the triangle
inequality, both points of a close pair lie at nearly the same distance from that vantage point. So
if the inner branch also includes the points just beyond the radius, each close pair shares at least
one branch, and all other pairs across the two branches are pruned.

Distances between random fingerprints concentrate around 32, so a standard tree has a large overlap
that compounds at each level. But a pair within 3 bits is within 1 bit in one half of the
fingerprint. One tree per half therefore finds the same pairs, with half the overlap at each level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

HALF_MASKS = (2**32 - 1, 2**64 - 2**32)

_ALL_BITS = 2**64 - 1
_VANTAGE_TRIALS = 6
_LEAF_POINTS = 192
_COMPARISON_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class DistanceCriterion:
    """Hamming limits for one tree: ``distance`` overall, and half that in the bitmask ``half``."""

    half: int
    distance: int

    @property
    def bounds(self) -> list[tuple[int, int]]:
        """The (bitmask, maximum Hamming distance) constraints that a matching pair satisfies."""
        return [(self.half, self.distance // 2), (_ALL_BITS, self.distance)]


@dataclass(frozen=True)
class Split:
    """A split on Hamming distance to ``vantage`` under ``mask``, at ``radius`` with ``overlap``."""

    vantage: int
    mask: int
    radius: int
    overlap: int

    @classmethod
    def best(
        cls, points: np.ndarray, criterion: DistanceCriterion, max_pair_ratio: float
    ) -> "Split | None":
        """Sample a few vantage points and choose the split with the fewest candidate pairs."""
        vantages = points[:: -(-len(points) // _VANTAGE_TRIALS)]
        min_pairs = max_pair_ratio * len(points) ** 2
        best_split = None
        for mask, overlap in criterion.bounds:
            distances = np.bitwise_count((vantages[:, None] ^ points) & np.uint64(mask))
            cum_counts = np.cumsum(
                [np.bincount(row, minlength=129) for row in distances], axis=1
            )
            pair_counts = (
                cum_counts[:, overlap : overlap + 64] ** 2
                + (len(points) - cum_counts[:, :64]) ** 2
            )
            trial, radius = divmod(int(pair_counts.argmin()), 64)
            if pair_counts[trial, radius] < min_pairs:
                min_pairs = pair_counts[trial, radius]
                best_split = cls(int(vantages[trial]), mask, radius, overlap)
        return best_split

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. A point can be in both."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.mask)
        )
        return distances <= self.radius + self.overlap, distances > self.radius


@dataclass(frozen=True)
class VantageTree:
    """Maps each internal node id to its split and first child id. The root is node 0."""

    nodes: dict[int, tuple[Split, int]]

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        criterion: DistanceCriterion,
        leaf_size: int,
        max_pair_ratio: float = 1.5,
    ) -> "VantageTree":
        """Build a tree whose leaves have at most ``leaf_size`` points or are too dense to split.

        A node is too dense if its branches together would hold over ``max_pair_ratio`` times its
        pairs. A ratio above 1 splits dense clusters into smaller leaves but adds comparisons.
        """
        nodes, stack = {}, [(0, points)]
        while stack:
            node, subset = stack.pop()
            if len(subset) > leaf_size and (
                split := Split.best(subset, criterion, max_pair_ratio)
            ):
                child = 2 * len(nodes) + 1
                nodes[node] = split, child
                stack += enumerate(
                    (subset[mask] for mask in split.branches(subset)), child
                )
        return cls(nodes)

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route arbitrary points through the tree, yielding each non-empty leaf and its indices."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node in self.nodes:
                split, child = self.nodes[node]
                stack += enumerate(
                    (indices[mask] for mask in split.branches(points[indices])), child
                )
            elif len(indices):
                yield node, indices


def cluster_close_points(
    points: np.ndarray, criterion: DistanceCriterion
) -> np.ndarray:
    """Label each point with the smallest index in its connected component of close pairs."""
    roots = np.arange(len(points))
    edges, num_edges = [np.zeros((2, 0), int)], 0
    for _, leaf in VantageTree.grow(points, criterion, _LEAF_POINTS, 0.95).leaves(
        points
    ):
        batch_size = max(1, _COMPARISON_BATCH_SIZE // len(leaf))
        for start in range(0, len(leaf), batch_size):
            rows = leaf[start : start + batch_size]
            columns = leaf[start:]
            distances = np.bitwise_count(points[rows, None] ^ points[columns])
            row, column = np.divmod(
                np.flatnonzero(distances <= criterion.distance), len(columns)
            )
            edges.append(np.array([rows[row], columns[column]])[:, row < column])
            num_edges += edges[-1].shape[1]
            if num_edges > _COMPARISON_BATCH_SIZE:
                roots = _union_components(roots, np.hstack(edges))
                edges = edges[:1]
                num_edges = 0
    return _union_components(roots, np.hstack(edges))


def _union_components(parents: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components by union-find, linking to the smaller root and applying path compression."""
    while True:
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return parents
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
