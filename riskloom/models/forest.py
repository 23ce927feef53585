"""Flat-array representation of a stored tree model, for vectorised traversal of row batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.schemas import FEATURES, LEAF

# Traversing this many (tree, row) pairs at a time keeps the working arrays in the CPU cache.
PAIRS_PER_TRAVERSAL = 8_192


class Forest(NamedTuple):
    """A tree ensemble whose leaf values sum to the log-odds of default.

    A row goes from a node to `left` if its `feature` is below `threshold`, else to `left + 1`.
    A leaf's threshold is NaN and its `left` points to itself, so rows that reach it stay there.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> Forest:
        """Build a forest from a model's `model_trees` rows. Node n has children 2n and 2n + 1."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        feature_ids = pc.index_in(nodes["feature"], pa.array([*FEATURES, LEAF]))
        if feature_ids.null_count:
            raise ValueError(
                "the model splits on a feature that the store doesn't have"
            )
        is_leaf = feature_ids.to_numpy() == len(FEATURES)
        tree_no = nodes["tree_no"].to_numpy()
        node_no = nodes["node_no"].to_numpy()
        value = nodes["node_value"].to_numpy()
        node_index = {
            node: i for i, node in enumerate(zip(tree_no.tolist(), node_no.tolist()))
        }
        split_nodes = [node for node, leaf in zip(node_index, is_leaf) if not leaf]
        if any(
            (tree, 2 * n + side) not in node_index
            for tree, n in split_nodes
            for side in (0, 1)
        ):
            raise ValueError("the model has a split that lacks one of its branches")
        left = np.arange(len(value))
        left[~is_leaf] = [node_index[tree, 2 * n] for tree, n in split_nodes]
        return cls(
            roots=np.flatnonzero(node_no == 1),
            feature=np.where(is_leaf, 0, feature_ids.to_numpy()).astype(np.intp),
            threshold=np.where(is_leaf, np.nan, value),
            left=left,
            value=value,
            depth=int(node_no.max(initial=2)).bit_length() - 1,
        )

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample in `features`, of shape (n_features, n_samples).

        Trees are summed sequentially, so a sample's result never depends on the rest of its batch.
        """
        total = np.zeros(features.shape[1])
        for leaves in self.leaves(features):
            total += self.value[leaves]
        return total

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf index of every sample (column) in `features`."""
        n_rows = features.shape[1]
        flat = features.ravel()
        row_ids = np.arange(n_rows)
        offsets = self.feature * n_rows
        trees_per_pass = max(1, PAIRS_PER_TRAVERSAL // max(n_rows, 1))
        for start in range(0, len(self.roots), trees_per_pass):
            node = self.roots[start : start + trees_per_pass, None]
            for _ in range(self.depth):
                node = self.left[node] + (
                    flat[offsets[node] + row_ids] >= self.threshold[node]
                )
            yield from node
