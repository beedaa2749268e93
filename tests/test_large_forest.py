"""Tests for LargeForest: splits are checked against brute force and scores against MLlib."""

import numpy as np
import pytest

from leadoff.models import trees
from leadoff.models.class_trees import TreeGrower, Tree
from leadoff.models.large_forest import LargeForest
from leadoff.models.trees import Forest, TreeModel
from tests.test_boosters import INPUTS, make_synthetic_rows, scores


def test_splits_maximize_gain_over_candidate_features_on_bootstrap_sample():
    rng = np.random.default_rng(3)
    grower = TreeGrower(7, 6, 15, 42)
    bins = rng.integers(6, size=(2, 300, 7), dtype=np.uint8)
    labels = (bins[..., :3].sum(axis=2) > rng.integers(15, size=(2, 300))).astype(
        np.int8
    )
    blocks = [((n,), bins[n], labels[n]) for n in range(2)]
    bootstrap_indices = [
        np.random.default_rng([42, 0, 1, n]).integers(300, size=300) for n in range(2)
    ]
    x, y = (
        np.concatenate([array[n][bootstrap_indices[n]] for n in range(2)])
        for array in (bins, labels)
    )

    def gini_gain(node_mask: np.ndarray, left_mask: np.ndarray) -> float:
        subsets = y[node_mask], y[node_mask & left_mask], y[node_mask & ~left_mask]
        if min(map(len, subsets)) < 15:
            return 0
        parent_impurity, *child_impurities = (
            2 * len(s) * s.mean() * (1 - s.mean()) for s in subsets
        )
        return parent_impurity - sum(child_impurities)

    tree, node_masks = Tree.leaves(0, np.zeros(1)), {0: np.ones(600, bool)}
    for _ in range(5):
        first_node, candidate_features = grower._last_level(0, tree)
        tree = grower.deepened(0, tree, grower.counts(0, tree, blocks))
        for node, features in enumerate(candidate_features.T, first_node):
            node_mask, left_mask = (
                node_masks[node],
                x[:, tree.feature[node]] <= tree.cut[node],
            )
            best_gain = max(
                gini_gain(node_mask, x[:, feature] <= cut)
                for feature in features
                for cut in range(6)
            )
            assert len(set(features)) == 3
            assert [tree.gain[node], gini_gain(node_mask, left_mask)] == pytest.approx(
                [best_gain, best_gain]
            )
            if (left := tree.left[node]) != node:
                node_masks |= {
                    left: node_mask & left_mask,
                    left + 1: node_mask & ~left_mask,
                }
    assert len(tree.level_starts()) == 6
    assert tree.share == pytest.approx(
        [y[node_masks[node]].mean() for node in range(len(node_masks))]
    )


def test_large_forest_matches_mllib_and_round_trips_through_save(
    spark, monkeypatch, tmp_path
):
    df = make_synthetic_rows(spark, 12_000)
    forest = Forest(trees=60, depth=4)
    mllib_model = forest.fit(df, INPUTS, ["id"])
    monkeypatch.setattr(trees, "MAX_ROWS_PER_TASK", 6_000)
    model = forest.fit(df, INPUTS, ["id"])
    assert isinstance(model.ensemble, LargeForest) and model.n_trees == 60
    model_scores = scores(model, df)
    assert np.abs(model_scores - scores(mllib_model, df)).mean() < 0.015
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=0.1)
    assert sum(model.importances().values()) == pytest.approx(1)
    assert model.importances()["constant"] == 0

    model.save(spark, str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert (
        scores(loaded, df) == model_scores
    ).all() and loaded.importances() == model.importances()


def test_medium_sized_table_uses_large_forest(spark):
    model = Forest(trees=3, depth=2).fit(
        make_synthetic_rows(spark, 50_001), INPUTS, ["id"]
    )
    assert isinstance(model.ensemble, LargeForest)
    assert [len(tree.level_starts()) for tree in model.ensemble.trees] == [3, 3, 3]
