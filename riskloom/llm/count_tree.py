"""An R-tree of count vectors for finding similar sets within a single task of a similarity join.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. Two
sets can't share more tokens in a group than the smaller of their counts, so the sum of the
element-wise minima is an upper bound on their overlap. Computed against the upper corner of a
bounding box, it bounds the overlap with every set in that box.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.blocks import lengths_to_offsets, concat_ranges

MAX_LEAF_SIZE = 16

# Fewer tokens per group give a tighter overlap bound.
TOKENS_PER_GROUP = 4


class TreeNode(NamedTuple):
    """An R-tree node. Pruning needs only the bounding box's upper corner and the minimum set size."""

    upper: np.ndarray
    least_size: int
    members: np.ndarray
    children: list


class TokenSets:
    """Sets of hashed tokens, stored as a flat `tokens` array and the size of each set."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes.astype(np.int64)
        self._tokens = tokens.view(np.uint64)
        self._starts = lengths_to_offsets(sizes)[:-1]
        distinct, self._codes = np.unique(tokens, return_inverse=True)
        self._columns = np.zeros(len(distinct), np.int64)

    def count_vectors(self) -> np.ndarray:
        n_groups = max(8, int(self.sizes.mean()) // TOKENS_PER_GROUP)
        groups = ((self._tokens >> 20) % n_groups).astype(np.int64)
        flat_indices = (
            np.repeat(np.arange(len(self.sizes)) * n_groups, self.sizes) + groups
        )
        counts = np.bincount(flat_indices, minlength=len(self.sizes) * n_groups)
        return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, n_groups)

    def overlaps(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return exact pairwise intersection sizes. Pass the shorter list of sets as `right_ids`."""
        right_codes = np.unique(self._codes_of(right_ids))
        # Tokens that appear in none of the right-hand sets map to column 0, which is dropped.
        self._columns[right_codes] = np.arange(1, len(right_codes) + 1)
        left, right = (
            self._incidence(set_ids, len(right_codes) + 1)[:, 1:]
            for set_ids in (left_ids, right_ids)
        )
        self._columns[right_codes] = 0
        return (left @ right.T).astype(np.int64)

    def _codes_of(self, set_ids: np.ndarray) -> np.ndarray:
        return self._codes[concat_ranges(self._starts[set_ids], self.sizes[set_ids])]

    def _incidence(self, set_ids: np.ndarray, n_cols: int) -> np.ndarray:
        # float32 represents integers exactly up to 2 ** 24.
        matrix = np.zeros(
            (len(set_ids), n_cols), np.float32 if n_cols < 1 << 24 else np.float64
        )
        row_starts = np.repeat(np.arange(len(set_ids)) * n_cols, self.sizes[set_ids])
        matrix.ravel()[row_starts + self._columns[self._codes_of(set_ids)]] = 1
        return matrix


def meets_jaccard_threshold(
    overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check whether the intersection of two sets is at least `min_percent` of their union."""
    return 100 * overlap >= min_percent * (size_a + size_b - overlap)


def build_tree(points: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> TreeNode:
    """Bulk-load a tree top-down, splitting each node at the median of its widest dimension."""
    upper, children = points[members].max(axis=0), []
    if len(members) > MAX_LEAF_SIZE:
        split_dim = np.argmax(upper - points[members].min(axis=0))
        sorted_members = members[np.argsort(points[members, split_dim], kind="stable")]
        children = [
            build_tree(points, sizes, half)
            for half in np.array_split(sorted_members, 2)
        ]
    return TreeNode(upper, sizes[members].min(), members, children)


def search_tree(
    node: TreeNode,
    points: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each leaf reached, yield its unpruned probes, its members and a candidate pair mask."""
    node_bounds = np.minimum(points[probes], node.upper).sum(axis=1, dtype=np.int64)
    probes = probes[
        meets_jaccard_threshold(
            node_bounds,
            sizes[probes],
            np.maximum(node_bounds, node.least_size),
            min_percent,
        )
    ]
    if not len(probes):
        return
    for child in node.children:
        yield from search_tree(child, points, sizes, probes, min_percent)
    if not node.children:
        pair_bounds = np.minimum(points[probes, None], points[node.members]).sum(
            axis=2, dtype=np.int64
        )
        yield probes, node.members, meets_jaccard_threshold(
            pair_bounds, sizes[probes, None], sizes[node.members], min_percent
        )
