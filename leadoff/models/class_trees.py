"""A random forest tree: per-block label histograms for its last level, and splits from their sum."""

import math
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """Node arrays in level order. Values up to `cut` go to `left`, and the rest to `left + 1`.

    A leaf points to itself. `share` is the positive rate, and `gain` is the decrease in Gini
    impurity weighted by the node's row count.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray
    gain: np.ndarray

    @classmethod
    def leaves(cls, first_node: int, rates: np.ndarray) -> "Tree":
        node_ids = first_node + np.arange(len(rates))
        return cls(
            0 * node_ids, np.full(len(rates), 255, np.uint8), node_ids, rates, 0 * rates
        )

    def level_starts(self) -> list[int]:
        starts, end = [0], 1
        while end < len(self.left):
            starts, end = [*starts, end], int(self.left[starts[-1] : end].max()) + 2
        return starts

    def descend(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given its offset into the flattened `values`."""
        nodes = np.zeros(len(offsets), np.intp)
        for _ in self.level_starts()[1:]:
            goes_right = values.take(
                self.feature.take(nodes) + offsets
            ) > self.cut.take(nodes)
            nodes = self.left.take(nodes)
            nodes += goes_right
        return nodes


class TreeGrower(NamedTuple):
    """Grows trees on binned features. All sampling is seeded, so task retries are deterministic."""

    n_features: int
    n_bins: int
    min_leaf_rows: int
    seed: int

    def counts(self, tree_id: int, tree: Tree, blocks: list[tuple]) -> np.ndarray:
        """Count the tree's bootstrap rows by candidate feature, last-level node, bin and label.

        Each block holds a key (a tuple of integers), `bins[row, feature]` and labels.
        """
        first_node, candidates = self._last_level(tree_id, tree)
        counts = np.zeros((*candidates.shape, self.n_bins, 2), np.uint32)
        for key, bins, labels in blocks:
            rng = np.random.default_rng([self.seed % 2**64, tree_id, 1, *key])
            weights = np.bincount(rng.integers(len(labels), size=len(labels))).astype(
                np.uint32
            )
            rows = np.flatnonzero(weights > 0)
            values = bins.ravel()
            nodes = tree.descend(values, rows * self.n_features) - first_node
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            row_offsets = rows * self.n_features
            row_weights = weights.take(rows)
            cells = nodes * (2 * self.n_bins) + labels.take(rows)
            for histogram, features in zip(counts, candidates):
                feature_bins = values.take(features.take(nodes) + row_offsets)
                np.add.at(histogram.ravel(), cells + 2 * feature_bins, row_weights)
        return counts.astype(np.min_scalar_type(counts.max()))

    def deepened(self, tree_id: int, tree: Tree, counts: np.ndarray) -> Tree:
        """Return the tree with each last-level node's best split applied, if its gain is positive."""
        first_node, candidates = self._last_level(tree_id, tree)
        left = counts.swapaxes(0, 1).cumsum(axis=2, dtype=float)
        left = left.reshape(len(left), -1, 2)
        totals, right = left[:, -1], left[:, -1:] - left
        n_left = left.sum(axis=2)
        n_right = right.sum(axis=2)
        split_weights = 2 * n_left * n_right / np.maximum(n_left + n_right, 1)
        gains = split_weights * (_positive_rate(left) - _positive_rate(right)) ** 2
        gains[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        nodes = np.flatnonzero(gains.max(axis=1) > 0)
        best = gains.argmax(axis=1)[nodes]

        child_counts = np.stack([left[nodes, best], right[nodes, best]], axis=1)
        children = Tree.leaves(len(tree.left), _positive_rate(child_counts).ravel())
        new_tree = Tree(*map(np.concatenate, zip(tree, children)))
        parents = first_node + nodes
        new_tree.share[first_node : len(tree.left)] = _positive_rate(totals)
        new_tree.feature[parents] = candidates[best // self.n_bins, nodes]
        new_tree.cut[parents], new_tree.left[parents] = (
            best % self.n_bins,
            children.left[::2],
        )
        new_tree.gain[parents] = gains[nodes, best]
        return new_tree

    def _last_level(self, tree_id: int, tree: Tree) -> tuple[int, np.ndarray]:
        """Return the last level's first node and its candidate features, as `[candidate, node]`."""
        first_node = tree.level_starts()[-1]
        rng = np.random.default_rng([self.seed % 2**64, tree_id, 2, first_node])
        shuffled = rng.random((self.n_features, len(tree.left) - first_node)).argsort(
            axis=0
        )
        return first_node, shuffled[: math.ceil(math.sqrt(self.n_features))]


def _positive_rate(counts: np.ndarray) -> np.ndarray:
    return counts[..., 1] / np.maximum(counts[..., 0] + counts[..., 1], 1)
