"""Set similarity join within a single task, using an R-tree over the sets' count vectors.

Based on Zhang et al., "An efficient framework for exact set similarity search using tree structure
indexes" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loanmart.llm.words import Runs, mix64

_LEAF_SIZE = 64
_TOKENS_PER_GROUP = 3
_MAX_GROUPS = 512
_COLUMN_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Node:
    """An R-tree node: member sets, their size range and the upper corner of their bounding box."""

    members: np.ndarray
    smallest: int
    largest: int
    corner: np.ndarray
    children: tuple["Node", ...]


class CountTree:
    """Index for finding pairs of sets with a Jaccard similarity of at least `percent` / 100.

    Tokens are hashed into groups, and each set is represented by its vector of counts per group.
    The sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The
    same sum over two nodes' upper corners bounds every pair under those nodes. Exact intersections
    are computed only for pairs that pass the bound.
    """

    def __init__(self, sets: Runs, percent: int):
        self._sets = sets
        self._sizes = sets.sizes
        self._percent = percent
        n_groups = min(
            len(sets.values) // len(sets) // _TOKENS_PER_GROUP + 1, _MAX_GROUPS
        )
        flat_indices = sets.owners * n_groups + (
            mix64(sets.values) % np.uint64(n_groups)
        ).view(np.int64)
        counts = np.bincount(flat_indices, minlength=len(sets) * n_groups)
        self._points = counts.astype(np.int32).reshape(len(sets), n_groups)

    def index(self, members: np.ndarray) -> Node:
        """Bulk-load a tree, splitting on set size while it can prune, then on the widest axis."""
        points = self._points[members]
        sizes = self._sizes[members]
        corner = points.max(axis=0)
        min_size = sizes.min()
        max_size = sizes.max()
        children = ()
        if len(members) > _LEAF_SIZE:
            widest_axis = points[:, np.argmax(corner - points.min(axis=0))]
            split_key = (
                sizes if 100 * min_size < self._percent * max_size else widest_axis
            )
            halves = np.array_split(members[np.argsort(split_key, kind="stable")], 2)
            children = tuple(map(self.index, halves))
        return Node(members, min_size, max_size, corner, children)

    def candidates(
        self, left: Node, right: Node
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct pairs that pass the overlap bound, in one batch per pair of leaves."""
        max_overlap = min(
            np.minimum(left.corner, right.corner).sum(), left.largest, right.largest
        )
        if not self._enough(max_overlap, left.smallest + right.smallest):
            return
        if left is right and left.children:
            low, high = left.children
            child_pairs = [(low, low), (low, high), (high, high)]
        elif left.children or right.children:
            child_pairs = [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
        else:
            yield self._leaf_candidates(left, right)
            return
        for a, b in child_pairs:
            yield from self.candidates(a, b)

    def verify(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
        return self._enough(
            intersection_sizes(self._sets, a, b), self._sizes[a] + self._sizes[b]
        )

    def _leaf_candidates(
        self, left: Node, right: Node
    ) -> tuple[np.ndarray, np.ndarray]:
        a, b = left.members, right.members
        max_overlaps = np.minimum(self._points[a, None], self._points[b]).sum(axis=2)
        is_candidate = self._enough(max_overlaps, self._sizes[a, None] + self._sizes[b])
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        return a[rows], b[columns]

    def _enough(self, overlap, summed_sizes):
        return 100 * overlap >= self._percent * (summed_sizes - overlap)


def intersection_sizes(sets: Runs, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the intersection size of sets `a[i]` and `b[i]` using an incidence matrix product."""
    set_ids, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    selected_sets = sets.take(set_ids)
    _, columns, doc_freqs = np.unique(
        selected_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    entry_mask = is_shared[columns]
    rows = selected_sets.owners[entry_mask]
    columns = np.cumsum(is_shared)[columns[entry_mask]] - 1
    counts = np.zeros((len(set_ids), len(set_ids)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        width = min(is_shared.sum() - start, _COLUMN_BATCH_SIZE)
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(set_ids), width), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts[inverse[: len(a)], inverse[len(a) :]]
