"""Tests that optimized residual histograms match directly computed sums."""

from unittest import mock

import numpy as np
import pytest

from leadoff.models.residuals import (
    NODE_DTYPE,
    Block,
    FoldLearner,
    OwnBins,
    BlockResiduals,
    compute_level_histograms,
    pack_bin_pairs,
)


@pytest.mark.parametrize(
    ("n_bins", "shares_pairs"), [(150, False), (256, True), (400, True)]
)
def test_single_pass_over_large_nodes_matches_naive_sums(n_bins, shares_pairs):
    rng, n_rows = np.random.default_rng(3), 30_000
    bins = rng.integers(n_bins, size=(5, n_rows)).astype(np.min_scalar_type(n_bins - 1))
    bin_maps = np.sort(rng.integers(32, size=(5, n_bins))).astype(np.uint8)
    signs = rng.choice([-1, 1], n_rows)
    margins = rng.normal(size=n_rows)
    folds = rng.integers(5, size=n_rows)
    all_rows_mask = np.full((1, n_rows), 255, np.uint8)
    block = Block(bins, signs, folds, all_rows_mask, np.array([n_rows]), rounds=1)
    learner = FoldLearner(0, bin_maps, 0.05, 3, 1.0, 1, 0)

    tree = np.zeros(5, NODE_DTYPE)
    mid_bin = n_bins // 2
    tree[0], tree[2] = (1, mid_bin, 1, 0, 0), (4, 9, 3, 0, 0)
    learner_bins = OwnBins(
        learner, bins, pack_bin_pairs(bins, n_bins) if shares_pairs else None
    )
    with mock.patch.object(
        learner_bins, "in_pairs", wraps=learner_bins.in_pairs
    ) as in_pairs_spy:
        actual = BlockResiduals(block, learner, margins, learner_bins).histograms(
            tree, [4, 3, 1]
        )
    assert in_pairs_spy.call_count == 1

    leaves = np.where(bins[1] <= mid_bin, 1, np.where(bins[4] <= 9, 3, 4))
    residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    for histogram, node in zip(actual, [4, 3, 1], strict=True):
        mask = (leaves == node) & (folds != 0)
        for sums, bin_map, column in zip(
            histogram, bin_maps, bins[:, mask], strict=True
        ):
            expected = [
                np.bincount(bin_map[column], residuals[mask] ** n, len(sums))
                for n in range(3)
            ]
            np.testing.assert_allclose(sums.T, expected, rtol=0, atol=1e-10)


@pytest.mark.parametrize("n_bins", [150, 400])
def test_slice_histograms_sum_to_block_histograms(n_bins):
    rng, n_rows = np.random.default_rng(5), 140_000
    bins = rng.integers(n_bins, size=(3, n_rows)).astype(np.min_scalar_type(n_bins - 1))
    signs = rng.choice([-1, 1], n_rows)
    folds = rng.integers(2, size=n_rows)
    draws = rng.integers(256, size=(2, n_rows + 9))
    margins = rng.normal(size=(3, n_rows))
    fold_offsets = {0: 0, 1: 4, -1: 9}
    block = Block(
        bins, signs, folds, draws, np.array([n_rows]), margins, 7, fold_offsets
    )
    learners = [
        FoldLearner(
            fold,
            np.sort(rng.integers(32, size=(3, n_bins), dtype=np.uint8)),
            1,
            3,
            1,
            1,
            0,
        )
        for fold in fold_offsets
    ]
    slices = list(block.slices(learners))
    assert [len(chunk.signs) for chunk in slices] == [46_667, 46_667, 46_666]

    tree = np.zeros(3, NODE_DTYPE)
    tree[0], tree["totals"][1:] = (1, n_bins // 3, 1, 0, 0), [[2, 1, 1], [4, -1, 1]]
    block, *slices = (
        chunk.after(learners, [[tree, tree]] * 3, 16) for chunk in (block, *slices)
    )
    requests = [(tree, [2, 1]), (tree, []), (tree, [1])]
    expected = [
        BlockResiduals(block, learner, margins, OwnBins(learner, bins)).histograms(
            *request
        )
        for learner, margins, request in zip(
            learners, block.margins, requests, strict=True
        )
    ]
    actual = compute_level_histograms(learners, requests, iter(slices))
    np.testing.assert_array_equal(actual, np.concatenate(expected))
