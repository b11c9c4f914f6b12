"""A cover tree over integer-valued points that assigns entire subtrees to their nearest centroid.

The tree follows Beygelzimer, Kakade and Langford (2006), and its use in Lloyd's algorithm follows Lang and Schubert
(2023). It is built and searched breadth-first, so NumPy can vectorize over all nodes of a level.
"""

import io
from typing import NamedTuple

import numpy as np

from commensa.llm import batches

LEAF_POINTS = 8

# Square roots introduce rounding error, so a centroid is pruned only if it exceeds the bound by more than this factor.
_ROUNDING_SAFETY_FACTOR = 1 + 1e-12


class Assignment(NamedTuple):
    """The root ``nodes`` of subtrees that partition the points, and the nearest centroid for each subtree."""

    nodes: np.ndarray
    centres: np.ndarray
    n_distances: int


class CoverTree(NamedTuple):
    """An array-backed cover tree. ``points`` is the input permuted by ``order`` so that every subtree is contiguous.

    Node ``i`` holds ``sizes[i]`` points starting at ``starts[i]``. The first is its *pivot*, and every point is within
    squared distance ``squared_radii[i]`` of it. Node 0 is the root, and nodes are numbered in level order. The
    children of a node cover its points at half its radius, and their pivots are more than that distance apart.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    squared_radii: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> "CoverTree":
        """Build a tree from non-empty ``points``. Nodes with at most ``leaf_points`` points get one child per point."""
        order, levels = np.arange(len(points)), []
        starts = np.zeros(1, np.int64)
        sizes = np.array([len(points)])
        while len(starts):
            nodes, offsets = batches.expand_counts(sizes)
            positions = starts[nodes] + offsets
            level_points = points.take(order[positions], axis=0)
            sq_dists = _squared_distances(
                level_points,
                level_points.take(np.arange(len(positions)) - offsets, axis=0),
            )
            squared_radii = np.maximum.reduceat(sq_dists, np.flatnonzero(offsets == 0))

            # A node of identical points is never split, regardless of its size.
            to_split = np.flatnonzero(squared_radii[nodes])
            pivots = np.arange(len(positions))
            to_cover = to_split[sizes[nodes[to_split]] > leaf_points]
            pivots[to_cover] = to_cover[
                _assign_pivots(
                    level_points[to_cover],
                    nodes[to_cover],
                    squared_radii[nodes[to_cover]] // 4,
                )
            ]
            by_child = to_split[np.argsort(pivots[to_split], kind="stable")]
            order[positions[to_split]] = order[positions[by_child]]

            child_starts = np.flatnonzero(np.diff(pivots[by_child], prepend=-1))
            levels.append(
                (
                    starts,
                    sizes,
                    squared_radii,
                    np.bincount(nodes[to_split[child_starts]], minlength=len(sizes)),
                )
            )
            starts = positions[to_split[child_starts]]
            sizes = np.diff(child_starts, append=len(to_split))
        return cls(points[order], order, *map(np.concatenate, zip(*levels)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream).astype(np.int64) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting each array to the smallest dtype that fits."""
        stream = io.BytesIO()
        for values in self:
            np.save(
                stream, values.astype(np.min_scalar_type(-1 - np.abs(values).max()))
            )
        return stream.getvalue()

    def assign(self, centroids: np.ndarray) -> Assignment:
        """Assign subtrees to their nearest centroid, breaking ties by the lowest centroid index.

        Traversal stops when one candidate remains or all points in a node are identical. By the triangle inequality, a
        centroid more than two radii further from the pivot than the nearest one cannot be nearest to any point in the
        subtree, so it is pruned from the children's candidates.
        """
        first_children = np.cumsum(self.n_children) - self.n_children + 1
        nodes = np.zeros(1, np.int64)
        candidates = np.arange(len(centroids))
        n_candidates = np.array([len(centroids)])
        assignments, n_distances = [], 0
        while len(nodes):
            group_starts = batches.counts_to_offsets(n_candidates)[:-1]
            pivots = self.starts[nodes].repeat(n_candidates)
            sq_dists = _squared_distances(
                self.points.take(pivots, axis=0), centroids.take(candidates, axis=0)
            )
            n_distances += len(sq_dists)
            min_sq_dists = np.minimum.reduceat(sq_dists, group_starts)
            is_nearest = sq_dists == min_sq_dists.repeat(n_candidates)
            nearest = np.minimum.reduceat(
                np.where(is_nearest, candidates, len(centroids)), group_starts
            )
            prune_bounds = (
                np.sqrt(min_sq_dists) + 2 * np.sqrt(self.squared_radii[nodes])
            ) ** 2 * _ROUNDING_SAFETY_FACTOR
            keep_mask = sq_dists <= prune_bounds.repeat(n_candidates)
            n_remaining = np.add.reduceat(keep_mask, group_starts)

            is_ambiguous = (n_remaining > 1) & (self.squared_radii[nodes] > 0)
            assignments.append((nodes[~is_ambiguous], nearest[~is_ambiguous]))
            parents, offsets = batches.expand_counts(
                self.n_children[nodes] * is_ambiguous
            )
            nodes = first_children[nodes[parents]] + offsets
            n_candidates = n_remaining[parents]
            child_indices, offsets = batches.expand_counts(n_candidates)
            candidates = candidates[keep_mask][
                batches.counts_to_offsets(n_remaining)[parents[child_indices]] + offsets
            ]
        return Assignment(*map(np.concatenate, zip(*assignments)), n_distances)

    def totals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each centroid. Prefix sums avoid traversing subtrees."""
        nodes, nearest, _ = self.assign(centroids)
        prefix_sums = np.cumsum(np.insert(self.points, 0, 0, axis=0), axis=0)
        starts = self.starts[nodes]
        sizes = self.sizes[nodes]
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        np.add.at(counts, nearest, sizes)
        np.add.at(sums, nearest, prefix_sums[starts + sizes] - prefix_sums[starts])
        return counts, sums

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, in the original input order."""
        nodes, nearest, _ = self.assign(centroids)
        node_order = np.argsort(self.starts[nodes])
        labels = np.empty_like(self.order)
        labels[self.order] = nearest[node_order].repeat(self.sizes[nodes[node_order]])
        return labels


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return np.einsum("ij,ij->i", differences, differences)


def _assign_pivots(
    points: np.ndarray, nodes: np.ndarray, squared_radii: np.ndarray
) -> np.ndarray:
    """Greedily assign each point a pivot. In each of the sorted ``nodes``, the first uncovered point is the next pivot."""
    pivots = np.empty_like(nodes)
    uncovered = np.arange(len(nodes))
    while len(uncovered):
        node_starts = np.flatnonzero(np.diff(nodes[uncovered], prepend=-1))
        pivots[uncovered] = new_pivots = uncovered[node_starts].repeat(
            np.diff(node_starts, append=len(uncovered))
        )
        uncovered = uncovered[
            _squared_distances(
                points.take(uncovered, axis=0), points.take(new_pivots, axis=0)
            )
            > squared_radii[uncovered]
        ]
    return pivots
