"""Tests that boosting on binned blocks builds the same trees as MLlib in far fewer Spark jobs."""

import gc
import threading
from dataclasses import replace
from unittest import mock
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from leadoff.models import boosters
from leadoff.models.boosting import Boosting, search_rounds
from leadoff.models.draws import draw_row_sample_masks
from leadoff.models.fitting import build_training_matrix
from leadoff.models.inputs import ModelInputs
from leadoff.models.trees import TreeModel
from leadoff.operators.splits import assign_stratified_folds

INPUTS = ModelInputs.of(
    ["a", "b", "few", "gappy", "constant", "noise", "skewed"], fill=0.0
)


def make_synthetic_rows(spark, n_rows: int):
    columns = (
        "hash(id, 1) / 2e9 AS a",
        "hash(id, 2) / 2e9 AS b",
        "pmod(hash(id, 3), 5) AS few",
        "if(id % 3 = 0, null, hash(id, 4) / 2e9) AS gappy",
        "1 AS constant",
        "hash(id, 5) AS noise",
        "exp(hash(id, 6) / 4e8) AS skewed",
    )
    label = "int(a * b + few / 9 + nvl(gappy, 0) / 3 > hash(id, 7) / 1e9) AS label"
    return spark.range(n_rows).selectExpr("id", *columns).selectExpr("*", label)


def scores(model: TreeModel, df) -> np.ndarray:
    return model.score(df).select("p_run").toArrow()[0].to_numpy()


def run_with_job_count(spark, func):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    ("n_rows", "per_task"), [(900, 10**6), (26_000, 10**6), (26_000, 9_000)]
)
def test_losses_and_trees_match_mllib(spark, monkeypatch, n_rows, per_task):
    monkeypatch.setattr(boosters, "MAX_ROWS_PER_TASK", per_task)
    df = make_synthetic_rows(spark, n_rows)
    folds = assign_stratified_folds(df, ["id"], 2)
    model, search = Boosting(rounds=3).fit_on_folds(folds, INPUTS, ["id"], 2)

    matrix = build_training_matrix(folds.rows, INPUTS, ["id"], n_rows, keep=["fold"])
    sampling_params = {"subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"}
    mllib = GBTClassifier(
        maxIter=3, stepSize=0.05, minInstancesPerNode=20, seed=42, **sampling_params
    )
    loss_curves = [
        mllib.fit(matrix.filter(f"fold != {n}")).evaluateEachIteration(
            matrix.filter(f"fold = {n}")
        )
        for n in range(2)
    ]
    np.testing.assert_allclose(
        search.losses, np.mean(loss_curves, axis=0) / 2, rtol=1e-10
    )
    expected = TreeModel(INPUTS, mllib.setMaxIter(search.best_round).fit(matrix))
    np.testing.assert_allclose(scores(model, df), scores(expected, df), rtol=1e-10)
    assert model.importances() == pytest.approx(expected.importances(), rel=1e-9)


def test_row_sampling_matches_spark_rand_and_is_vectorized(spark):
    mask_exprs = ", ".join(f"rand({42 + 3 + 1 + i}) < 0.8" for i in range(11))
    expected = (
        spark.range(5_001, numPartitions=1)
        .selectExpr(f"array({mask_exprs})")
        .toArrow()[0]
    )
    with mock.patch.object(np, "packbits", wraps=np.packbits) as packbits_spy:
        masks = draw_row_sample_masks(42, 3, 5_001, 11, 0.8)
    assert np.unpackbits(masks, 0, 11, "little").T.tolist() == expected.to_pylist()
    assert packbits_spy.call_count < 10


def test_distributed_folds_share_jobs_and_build_identical_trees(spark, monkeypatch):
    df = make_synthetic_rows(spark, 12_000)
    boosting = Boosting(rounds=22, depth=2, patience=3)
    folds = assign_stratified_folds(df, ["id"], 5)

    def fit():
        return boosting.fit_on_folds(folds, INPUTS, ["id"], 5)

    (model, search), n_jobs = run_with_job_count(spark, fit)
    assert search.last_round == 22 and n_jobs < 40

    monkeypatch.setattr(boosters, "MAX_ROWS_PER_TASK", 6_000)
    monkeypatch.setattr(boosters, "_ROUNDS_PER_STRETCH", 16)
    (distributed_model, distributed_search), n_distributed_jobs = run_with_job_count(
        spark, fit
    )
    assert n_distributed_jobs < 40 + 22 * 2
    np.testing.assert_allclose(distributed_search.losses, search.losses, rtol=1e-10)
    np.testing.assert_allclose(
        scores(distributed_model, df), scores(model, df), rtol=1e-10
    )


def test_margins_are_precomputed_for_tree_levels_and_lineage_stays_short(
    spark, monkeypatch
):
    df = make_synthetic_rows(spark, 900).selectExpr("*", "int(id % 2) AS fold")
    matrix = build_training_matrix(df, INPUTS, ["id"], 900, keep=["fold"])
    boosting = Boosting(rounds=11, depth=1)
    get_cached_rdds = spark._jsc.getPersistentRDDs
    with boosting._boosters(matrix, 2) as single_task:
        expected = single_task.mean_losses(11)
        cached_before = set(get_cached_rdds())

    monkeypatch.setattr(boosters, "MAX_ROWS_PER_TASK", 800)
    monkeypatch.setattr(boosters, "_ROUNDS_PER_STRETCH", 3)
    monkeypatch.setattr(boosters, "_STRETCHES_PER_ERA", 2)
    with boosting._boosters(matrix, 2) as distributed:
        np.testing.assert_allclose(distributed.mean_losses(11), expected, rtol=1e-10)
        assert set(distributed._latest.map(lambda block: block.rounds).collect()) == {
            10
        }
        assert distributed._latest.toDebugString().count(b"PythonRDD[") < 8
    assert set(get_cached_rdds()) <= cached_before


def test_rows_are_balanced_across_cores_when_input_has_fewer_partitions(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(boosters, "MAX_ROWS_PER_TASK", 20_000 // cores)
    df = make_synthetic_rows(spark, 26_000).selectExpr("*", "0 AS fold")
    matrix = build_training_matrix(df, INPUTS, ["id"], 26_000, keep=["fold"])
    with Boosting(rounds=1)._boosters(matrix, 0) as distributed:
        sizes = (
            distributed._blocks.map(lambda block: len(block.signs))
            .glom()
            .map(sum)
            .collect()
        )
    assert sum(sizes) == 26_000 and sizes == pytest.approx(
        [26_000 / cores] * cores, rel=0.05
    )


def test_fit_releases_concurrency_slot_before_building_ensemble(spark, monkeypatch):
    lock = threading.Lock()
    df = make_synthetic_rows(spark, 90)
    boosting = Boosting(rounds=1, depth=1)
    monkeypatch.setattr("leadoff.models.boosting.fit_slots", lock)
    monkeypatch.setattr(boosters, "boosted_ensemble", lambda *_: lock.locked())
    assert boosting.fit(df, INPUTS, ["id"]).ensemble is False
    assert boosting.fit_cross_validated(df, INPUTS, ["id"], 2)[0].ensemble is False


@pytest.mark.parametrize("best", [30, 143, 245, 310, 390])
def test_search_limits_early_stopping_overshoot_when_rounds_are_expensive(best):
    get_losses = mock.Mock(
        side_effect=lambda n: [abs(i - best) for i in range(1, n + 1)]
    )
    search = search_rounds(get_losses, 41, 500, 20, rounds_are_dear=True)
    assert get_losses.call_args.args[0] <= search.last_round * 17 / 16
    assert (
        search == search_rounds(get_losses, 41, 500, 20) and search.best_round == best
    )


def test_workers_freeze_gc_to_avoid_rescanning_library_objects(spark, monkeypatch):
    monkeypatch.setattr(boosters, "MAX_ROWS_PER_TASK", 800)
    # A unique environment forces fresh Python workers that no other test has used.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_POOL", uuid4().hex)
    df = make_synthetic_rows(spark, 900).selectExpr("*", "0 AS fold")
    matrix = build_training_matrix(df, INPUTS, ["id"], 900, keep=["fold"])
    with Boosting(rounds=1)._boosters(matrix, 0) as distributed:
        distributed.grow(1)
        assert distributed._latest.map(lambda _: gc.get_freeze_count()).max() > 10_000


@pytest.mark.parametrize(
    ("a", "label", "complaint"),
    [("double('inf')", "1", "finite"), ("1", "2", "0 or 1")],
)
def test_fit_rejects_invalid_rows_and_sampling_rates(spark, a, label, complaint):
    df = spark.range(9).selectExpr("id", f"{a} AS a", f"{label} AS label")
    with pytest.raises(Exception, match=complaint):
        Boosting(rounds=1).fit(df, INPUTS, ["id"])
    with pytest.raises(ValueError, match="shares"):
        replace(Boosting(), row_share=0).fit(df, INPUTS, ["id"])
