"""Exact top-k inner products between two sets of sparse vectors, using dual-tree search (Ram and Gray, 2012).

All values are non-negative, and every node in either tree stores the element-wise maximum of the vectors in its
subtree. The inner product of two nodes is therefore an upper bound on the scores of all their pairs, and is exact for
two leaves. A pair of nodes is pruned if its bound is below the k-th best score of every item in it.
"""

from typing import NamedTuple

import numpy as np

from commensa.llm import batches

ITEM_FANOUT = 4
DOCUMENT_FANOUT = 8


class SparseRows(NamedTuple):
    """Integer vectors in CSR format: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``coordinates`` and ``values``."""

    bounds: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    @property
    def n_rows(self) -> int:
        """The number of vectors."""
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        offsets = batches.counts_to_offsets(sizes)
        indices = np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(sizes)
        return SparseRows(offsets, self.coordinates[indices], self.values[indices])

    def maxima(self, fanout: int) -> "SparseRows":
        """Return the element-wise maximum of each group of ``fanout`` consecutive rows."""
        keys = (np.arange(self.n_rows) // fanout).repeat(
            np.diff(self.bounds)
        ) << 32 | self.coordinates
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        keys = keys[order[group_starts]]
        offsets = np.searchsorted(keys >> 32, np.arange(-(-self.n_rows // fanout) + 1))
        return SparseRows(
            offsets,
            keys & 0xFFFFFFFF,
            np.maximum.reduceat(self.values[order], group_starts),
        )


def build_tree_levels(leaves: SparseRows, fanout: int) -> list[SparseRows]:
    """Build tree levels from ``leaves`` up to a separate root. Pruning works best when adjacent rows are similar."""
    levels = [leaves, leaves.maxima(fanout)]
    while levels[-1].n_rows > 1:
        levels.append(levels[-1].maxima(fanout))
    return levels


class DualTreeSearch:
    """Track the top ``k`` documents per item, by descending score and then ascending id. Vectors must be non-empty.

    Scores below an item's entry in ``min_scores`` are ignored.
    """

    def __init__(self, items: SparseRows, k: int, min_scores: np.ndarray):
        self._items = build_tree_levels(items, ITEM_FANOUT)
        self._scores, self._ids = np.zeros((2, items.n_rows, k), np.int64)
        # Per-item score thresholds, padded to a full tree with unreachable sentinel values.
        self._needed = np.full(
            ITEM_FANOUT ** (len(self._items) - 1), np.iinfo(np.int64).max
        )
        self._needed[: items.n_rows] = min_scores
        self._siblings = np.zeros(
            (DOCUMENT_FANOUT, items.coordinates.max() + 1), np.int64
        )
        self.n_scored = 0

    def add(self, documents: SparseRows, ids: np.ndarray) -> None:
        """Update the top k with a batch of documents, whose coordinate indices must not exceed the items' maximum."""
        levels = build_tree_levels(documents, DOCUMENT_FANOUT)
        self._descend(levels[:-1], 0, len(self._items) - 1, np.zeros(1, np.int64), ids)

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, document id and score of every populated top-k entry."""
        items, ranks = np.nonzero(self._scores)
        return items, self._ids[items, ranks], self._scores[items, ranks]

    def _descend(
        self,
        doc_levels: list[SparseRows],
        node: int,
        item_level: int,
        item_nodes: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Search the children of document ``node``, stored in ``doc_levels[-1]``, against the unpruned ``item_nodes``."""
        # Descend the item tree one level ahead, because a bound for one item is much tighter than a bound for several.
        while item_level > max(len(doc_levels) - 2, 0):
            item_level -= 1
            item_nodes = _children(item_nodes, ITEM_FANOUT, self._items[item_level])
        children = _children(np.array([node]), DOCUMENT_FANOUT, doc_levels[-1])
        upper_bounds = self._products(
            doc_levels[-1].take(children), self._items[item_level].take(item_nodes)
        )
        if len(doc_levels) == 1:
            self._offer(item_nodes, ids[children], upper_bounds.T)
            return
        # Visit the child with the highest bound first, since its scores raise the pruning thresholds for the others.
        for child_index in np.argsort(-upper_bounds.max(axis=1)):
            thresholds = self._needed.reshape(-1, ITEM_FANOUT**item_level)[
                item_nodes
            ].min(axis=1)
            if len(candidates := item_nodes[upper_bounds[child_index] >= thresholds]):
                self._descend(
                    doc_levels[:-1], children[child_index], item_level, candidates, ids
                )

    def _products(self, siblings: SparseRows, items: SparseRows) -> np.ndarray:
        indices = (
            np.arange(siblings.n_rows).repeat(np.diff(siblings.bounds)),
            siblings.coordinates,
        )
        self._siblings[indices] = siblings.values
        terms = (
            self._siblings[: siblings.n_rows].take(items.coordinates, axis=1)
            * items.values
        )
        self._siblings[indices] = 0
        return np.add.reduceat(terms, items.bounds[:-1], axis=1)

    def _offer(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.n_scored += scores.size
        scores = scores * (scores >= self._needed[items, None])
        if not len(to_update := np.flatnonzero(scores.any(axis=1))):
            return
        items = items[to_update]
        scores = np.hstack([self._scores[items], scores[to_update]])
        ids = np.hstack([self._ids[items], np.tile(ids, (len(items), 1))])
        top_k = (
            np.arange(len(items))[:, None],
            np.lexsort((ids, -scores))[:, : self._scores.shape[1]],
        )
        self._scores[items], self._ids[items] = scores[top_k], ids[top_k]
        self._needed[items] = np.maximum(self._needed[items], self._scores[items, -1])


def _children(nodes: np.ndarray, fanout: int, level: SparseRows) -> np.ndarray:
    children = (nodes[:, None] * fanout + np.arange(fanout)).ravel()
    return children[children < level.n_rows]
