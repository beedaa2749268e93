"""Numerical routines for one boosting round: per-block residual histograms and split finding.

A histogram holds, for each feature and bin, the count, sum and sum of squares of a node's
residuals. Per-block histograms sum to the histogram of the full dataset.
"""

import copy
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from leadoff.models.draws import FeatureSampler

# A tree is an array of nodes. Bins up to `cut` go to `left`, and the rest to `left + 1`.
# In a leaf, `left` is 0.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "i4"),
        ("left", "i4"),
        ("gain", "f8"),
        ("totals", "f8", 3),
    ]
)
# Minimum node size at which paired histograms and histogram subtraction pay off.
_LARGE_NODE_ROWS = 4096
# Rows are aggregated in chunks of this size, which fit in the CPU cache.
_CHUNK_SIZE = 2**15
# Rows per slice. Spark streams slices to a task one at a time, reusing the same buffers.
_SLICE_ROWS = 2**16


class FoldLearner(NamedTuple):
    """A model trained on the rows outside `fold`.

    Blocks are binned by the cut points of all models. `own_bin[feature, bin]` maps each shared bin
    to this model's bin.
    """

    fold: int
    own_bin: np.ndarray
    rate: float
    depth: int
    feature_share: float
    min_leaf_rows: int
    seed: int

    @property
    def width(self) -> int:
        return int(self.own_bin.max()) + 1

    def own_bins(self, bins: np.ndarray) -> np.ndarray:
        return np.stack(
            [lookup.take(column) for lookup, column in zip(self.own_bin, bins)]
        )

    def weight(self, round_number: int) -> float:
        return self.rate if round_number else 1.0

    def step(self, tree: np.ndarray, round_number: int, bins: np.ndarray) -> np.ndarray:
        """Return the tree's contribution to each row's margin."""
        return _take_unchecked(
            means(tree["totals"]) * self.weight(round_number),
            _assign_leaves(tree, bins),
        )


class Block(NamedTuple):
    """Rows from partitions of the given `sizes`, with each learner's margins after `rounds` rounds.

    `draws` holds the bit-packed row sample masks, starting at the byte for the next round. If the
    block starts mid-partition, `skipped` maps each fold to the draws consumed by earlier rows.
    """

    bins: np.ndarray
    signs: np.ndarray
    folds: np.ndarray
    draws: np.ndarray
    sizes: np.ndarray
    margins: Sequence[np.ndarray] = ()
    rounds: int = 0
    skipped: Mapping[int, int] = {}

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        """Concatenate blocks to which no tree has been applied yet."""
        return cls(
            *(
                np.concatenate(arrays, axis=-1)
                for arrays in zip(*(b[:5] for b in blocks))
            )
        )

    def after(
        self, learners: Sequence[FoldLearner], trees: Sequence[list], end_round: int
    ) -> "Block":
        """Apply each learner's next `trees`, keeping the sample masks up to `end_round`."""
        margins = list(self.margins) or [np.zeros(len(self.signs)) for _ in learners]
        for i, learner in enumerate(learners):
            for round_number, tree in enumerate(trees[i], self.rounds):
                margins[i] = margins[i] + learner.step(tree, round_number, self.bins)
        rounds = self.rounds + len(trees[0])
        first_byte = self.rounds // 8
        masks = self.draws[
            rounds // 8 - first_byte : math.ceil(end_round / 8) - first_byte
        ]
        return self._replace(draws=masks, margins=margins, rounds=rounds)

    def held_out_losses(
        self, learner: FoldLearner, trees: list, start_round: int
    ) -> np.ndarray:
        """Return the total log loss on the held-out fold after each of `trees[start_round:]`."""
        rows = np.flatnonzero(self.folds == learner.fold)
        losses = np.zeros(len(trees))
        bins = self.bins.take(rows, axis=1)
        signs = self.signs[rows]
        margins = np.zeros(len(rows))
        for round_number, tree in enumerate(trees if len(rows) else ()):
            margins += learner.step(tree, round_number, bins)
            if round_number >= start_round:
                losses[round_number] = np.logaddexp(0, -2.0 * signs * margins).sum()
        return losses[start_round:]

    def is_drawn(self, learner: FoldLearner) -> np.ndarray:
        """Return a boolean mask of the rows sampled for the learner's next tree."""
        return self._own_draws(0, learner) & 1 << self.rounds % 8 > 0

    def slices(self, learners: Sequence[FoldLearner]) -> Iterator["Slice"]:
        """Split the block into small slices. `learners` must be indexed by fold."""
        masks = np.array(
            [
                [self._own_draws(i, learner) for learner in learners]
                for i in range(len(self.draws))
            ]
        )
        n_slices = math.ceil(len(self.signs) / _SLICE_ROWS)
        columns = self.bins, self.signs, self.folds, masks, *self.margins
        for parts in zip(
            *(np.array_split(column, n_slices, axis=-1) for column in columns)
        ):
            bins, signs, folds, slice_masks, *margins = map(np.ascontiguousarray, parts)
            yield Slice(
                bins,
                signs,
                folds,
                slice_masks,
                np.array([len(signs)]),
                margins,
                self.rounds,
            )

    def _own_draws(self, byte_index: int, learner: FoldLearner) -> np.ndarray:
        """Align one byte of the sample masks to the learner's training rows. Other rows get 0."""
        aligned = np.zeros(len(self.folds), np.uint8)
        bounds = np.cumsum(self.sizes)[:-1]
        masks = self.draws[byte_index, self.skipped.get(learner.fold, 0) :]
        by_partition = (
            np.split(column, bounds) for column in (aligned, self.folds, masks)
        )
        for out, folds, partition_masks in zip(*by_partition):
            rows = np.flatnonzero(folds != learner.fold)
            out[rows] = partition_masks[: len(rows)]
        return aligned


class Slice(Block):
    """A small block whose `draws[byte, fold, row]` are already aligned for each fold's learner."""

    def _own_draws(self, byte_index: int, learner: FoldLearner) -> np.ndarray:
        return self.draws[byte_index, learner.fold]


class OwnBins:
    """A block's shared `bins`, remapped to one learner's bins.

    All rows are remapped eagerly unless `packed_pairs` is given. Learners can share the packed
    pairs, and each then remaps only the rows it needs, two features at a time.
    """

    def __init__(
        self, learner: FoldLearner, bins: np.ndarray, packed_pairs: list | None = None
    ):
        self._learner = learner
        self._bins = bins
        self._paired = packed_pairs
        self._tables = None
        if packed_pairs is None:
            self._bins = learner.own_bins(bins)
            self._paired = pack_bin_pairs(self._bins, learner.width)
        else:
            first, second = (
                learner.own_bin[features]
                for features in _feature_pair_indices(len(bins))
            )
            self._tables = (
                first[:, :, None] * np.uint16(learner.width) + second[:, None]
            )

    def of(self, bins: np.ndarray, packed_pairs: list | None) -> "OwnBins":
        """Return the learner's bins for another block, reusing the lookup tables."""
        if self._tables is None:
            return OwnBins(self._learner, bins, packed_pairs)
        clone = copy.copy(self)
        clone._bins, clone._paired = bins, packed_pairs
        return clone

    def singly(self, rows: np.ndarray) -> np.ndarray:
        bins = self._bins.take(rows, axis=1)
        return bins if self._tables is None else self._learner.own_bins(bins)

    def in_pairs(self, rows: np.ndarray) -> Iterable[np.ndarray]:
        pairs = (_take_unchecked(column, rows) for column in self._paired)
        return (
            pairs if self._tables is None else map(_take_unchecked, self._tables, pairs)
        )


class PairedHistograms:
    """Accumulates histograms for the given `nodes` over any number of blocks.

    To reduce the number of additions, each pair of features shares a table, and the sum and sum of
    squares are packed into one complex number.
    """

    def __init__(self, learner: FoldLearner, nodes: Sequence[int]):
        self.nodes = nodes
        self._n_features = len(learner.own_bin)
        self._width = learner.width
        shape = math.ceil(self._n_features / 2), len(nodes) * self._width**2
        self._counts = np.zeros(shape, np.uint32)
        self._sums = np.zeros(shape, complex)
        self._starts = np.zeros(max(nodes, default=0) + 1, np.min_scalar_type(shape[1]))
        self._starts[list(nodes)] = range(0, shape[1], self._width**2)

    def add(
        self, nodes: np.ndarray, pairs: Iterable[np.ndarray], residuals: np.ndarray
    ) -> None:
        offsets = _take_unchecked(self._starts, nodes)
        moments = residuals.astype(complex)
        moments.imag = residuals * residuals
        for pair, count, total in zip(pairs, self._counts, self._sums):
            cells = (offsets + pair).astype(np.intp)
            np.add.at(count, cells, np.uint32(1))
            np.add.at(total, cells, moments)

    def histograms(self) -> np.ndarray:
        shape = len(self._sums), len(self.nodes), self._width, self._width
        counts = self._counts.reshape(shape)
        sums = self._sums.reshape(shape)
        result = np.empty((self._n_features, len(self.nodes), self._width, 3))
        for features, axis in zip(_feature_pair_indices(self._n_features), (3, 2)):
            count = counts.sum(axis, np.uint32)
            moments = sums.sum(axis)
            result[features] = np.stack([count, moments.real, moments.imag], axis=-1)
        return result.swapaxes(0, 1)


class BlockResiduals:
    """Residuals of the rows in a block that are sampled for a learner's next tree."""

    def __init__(
        self,
        block: Block,
        learner: FoldLearner,
        margins: np.ndarray,
        learner_bins: OwnBins,
    ):
        self._block = block
        self._margins = margins
        self._own_bins = learner_bins
        self._learner = learner
        self._is_drawn = block.is_drawn(learner)

    def histograms(self, tree: np.ndarray, nodes: Sequence[int]) -> np.ndarray:
        result = np.empty((len(nodes), len(self._block.bins), self._learner.width, 3))
        leaves = _assign_leaves(tree, self._block.bins)
        large_indices = []
        for i, node in enumerate(nodes):
            in_node = (leaves == node) & self._is_drawn
            if np.count_nonzero(in_node) < _LARGE_NODE_ROWS:
                rows = np.flatnonzero(in_node)
                _fill_histogram(result[i], self._own_bins.singly(rows), self._of(rows))
            else:
                large_indices.append(i)
        if large_indices:
            acc = PairedHistograms(self._learner, [nodes[i] for i in large_indices])
            self.add_to(acc, leaves)
            result[large_indices] = acc.histograms()
        return result

    def add_to(self, acc: PairedHistograms, leaves: np.ndarray) -> None:
        """Accumulate the sampled rows whose leaf is in `acc.nodes`, in a single pass."""
        in_nodes = np.zeros(len(leaves), bool)
        for node in acc.nodes:
            in_nodes |= leaves == node
        rows = np.flatnonzero(in_nodes & self._is_drawn)
        for start in range(0, len(rows), _CHUNK_SIZE):
            chunk = rows[start : start + _CHUNK_SIZE]
            acc.add(
                _take_unchecked(leaves, chunk),
                self._own_bins.in_pairs(chunk),
                self._of(chunk),
            )

    def _of(self, rows: np.ndarray) -> np.ndarray:
        """Compute the rows' residuals. The first tree is fitted to the labels, coded as -1 and 1."""
        signs = _take_unchecked(self._block.signs, rows).astype(float)
        if not self._block.rounds:
            return signs
        return (
            4 * signs / (1 + np.exp(2 * signs * _take_unchecked(self._margins, rows)))
        )


class RegressionTreeBuilder:
    """Grows a regression tree one level at a time, given histograms for the nodes in `wanted`."""

    def __init__(self, learner: FoldLearner, round_number: int):
        n_features = len(learner.own_bin)
        n_candidates = math.ceil(learner.feature_share * n_features)
        self._samples = FeatureSampler(
            learner.seed + round_number, n_features, n_candidates
        )
        self._learner, self._level = learner, 0
        self.tree = np.zeros(1, NODE_DTYPE)
        self.wanted = [0]
        # Histogram subtraction: a large node's histogram is its parent's minus its sibling's.
        self._open, self._derived = [0], {}

    def deepen(self, histograms: np.ndarray) -> None:
        node_histograms = dict(zip(self.wanted, histograms))
        for node, (parent_histogram, sibling) in self._derived.items():
            difference = parent_histogram - node_histograms[sibling]
            node_histograms[node] = difference * (difference[..., :1] > 0)
        splits = self._best_splits(
            np.stack([node_histograms[node] for node in self._open])
        )
        self._level += 1
        children, frontier, self._derived = [], [], {}
        for node, feature, learner_cut, gain, child_totals, is_impure in zip(
            self._open, *splits
        ):
            if gain <= 0 or self._level > self._learner.depth:
                continue
            left = len(self.tree) + len(children)
            cut = self._learner.own_bin[feature].searchsorted(learner_cut, "right") - 1
            self.tree[node] = feature, cut, left, gain, self.tree["totals"][node]
            children += [(0, 0, 0, 0.0, totals) for totals in child_totals]
            if self._level < self._learner.depth:
                frontier += [left + side for side in (0, 1) if is_impure[side]]
                larger = int(child_totals[1][0] > child_totals[0][0])
                if all(is_impure) and child_totals[larger][0] >= _LARGE_NODE_ROWS:
                    self._derived[left + larger] = (
                        node_histograms[node],
                        left + 1 - larger,
                    )
        self.tree, self._open = (
            np.concatenate([self.tree, np.array(children, NODE_DTYPE)]),
            frontier[::-1],
        )
        self.wanted = [node for node in self._open if node not in self._derived]

    def _best_splits(self, histograms: np.ndarray) -> list[list]:
        """Find each node's best split: feature, bin, gain, child totals and child impurity flags."""
        nodes = np.arange(len(histograms))
        candidates = self._samples.take(len(histograms))
        left = histograms[nodes[:, None], candidates].cumsum(axis=2)
        right = left[:, :, -1:] - left
        if not self._level:
            first_splittable = (
                self._learner.own_bin[candidates[0], -1].astype(bool).argmax()
            )
            self.tree["totals"][0] = (
                left[0, first_splittable, 0] + right[0, first_splittable, 0]
            )
        n_rows = np.maximum(left[..., 0] + right[..., 0], 1)
        gains = variances(self.tree["totals"][self._open])[:, None, None]
        for side in (left, right):
            gains = gains - side[..., 0] / n_rows * variances(side)
        gains[np.minimum(left[..., 0], right[..., 0]) < self._learner.min_leaf_rows] = (
            -np.inf
        )
        best = nodes, *np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1), gains.shape[2]
        )
        child_totals = np.stack([left[best], right[best]], axis=1)
        is_impure = np.abs(variances(child_totals)) >= np.finfo(float).eps
        return [
            arr.tolist()
            for arr in (
                candidates[best[:2]],
                best[2],
                gains[best],
                child_totals,
                is_impure,
            )
        ]


def compute_level_histograms(
    learners: Sequence[FoldLearner], requests: Sequence[tuple], blocks: Iterable[Block]
) -> np.ndarray:
    """Aggregate each learner's `(tree, nodes)` request over `blocks` and concatenate the results."""
    accumulators = [
        PairedHistograms(learner, nodes)
        for learner, (_, nodes) in zip(learners, requests)
    ]
    learner_bins = []
    for block in blocks:
        bins = block.bins, pack_bin_pairs(block.bins, learners[0].own_bin.shape[1])
        learner_bins = [prev.of(*bins) for prev in learner_bins] or [
            OwnBins(learner, *bins) for learner in learners
        ]
        for *learner_args, (tree, nodes), acc in zip(
            learners, block.margins, learner_bins, requests, accumulators
        ):
            if nodes:
                BlockResiduals(block, *learner_args).add_to(
                    acc, _assign_leaves(tree, block.bins)
                )
    return np.concatenate([acc.histograms() for acc in accumulators])


def means(totals: np.ndarray) -> np.ndarray:
    return totals[..., 1] / np.maximum(totals[..., 0], 1)


def variances(totals: np.ndarray) -> np.ndarray:
    count = np.maximum(totals[..., 0], 1)
    return (totals[..., 2] - totals[..., 1] ** 2 / count) / count


def pack_bin_pairs(bins: np.ndarray, n_bins: int) -> list[np.ndarray] | None:
    """Pack each feature pair's bins into a 16-bit integer. Return None if `n_bins` is too large."""
    if n_bins > 2**8:
        return None
    return [
        bins[a] * np.uint16(n_bins) + bins[b]
        for a, b in zip(*_feature_pair_indices(len(bins)))
    ]


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Look up indices known to be valid. NumPy is faster when it need not raise on invalid ones."""
    return values.take(places, mode="wrap")


def _feature_pair_indices(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's first and second feature index. A leftover feature pairs with itself."""
    first_indices = np.arange(0, n_features, 2)
    return first_indices, np.minimum(first_indices + 1, n_features - 1)


def _assign_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf. For shallow trees, comparing byte columns is faster than lookups."""
    splits = list(zip(*(tree[name].tolist() for name in ("feature", "cut", "left"))))
    return _assign_subtree_leaves(0, splits, bins, np.min_scalar_type(len(tree)).type)


def _assign_subtree_leaves(
    node: int, splits: list[tuple], bins: np.ndarray, dtype: type
) -> np.ndarray:
    feature, cut, left = splits[node]
    if not left:
        return np.full(bins.shape[1], node, dtype)
    goes_right = (bins[feature] > cut).view(np.uint8)
    if not (splits[left][-1] or splits[left + 1][-1]):
        return goes_right + dtype(left)
    left_leaves, leaves = (
        _assign_subtree_leaves(child, splits, bins, dtype) for child in (left, left + 1)
    )
    leaves ^= left_leaves
    leaves *= goes_right
    leaves ^= left_leaves
    return leaves


def _fill_histogram(
    histogram: np.ndarray, bins: np.ndarray, residuals: np.ndarray
) -> None:
    flat = histogram.reshape(-1, 3)
    cells = (bins + np.arange(0, len(flat), histogram.shape[1])[:, None]).ravel()
    tiled_residuals = np.tile(residuals, len(bins))
    for i, weights in enumerate(
        (None, tiled_residuals, tiled_residuals * tiled_residuals)
    ):
        flat[:, i] = np.bincount(cells, weights, len(flat))
