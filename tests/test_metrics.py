"""Tests for forecast metrics and calibration against their mathematical definitions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadoff.functions.probability import (
    confidence_tier,
    decision_columns,
    format_decimal,
)
from leadoff.operators import metrics
from leadoff.operators.isotonic import fit_isotonic_map
from leadoff.plans import evaluation
from leadoff.sources.schemas import FORECAST_LOG
from leadoff.sources.tables import create_small_dataframe
from tests.support import read_csv_rows, append_rows, compute_pairwise_auc, values

pytestmark = pytest.mark.usefixtures("many_partitions")

SCORED_COLUMNS = {"model_name": "string", "p_run": "double", "actual": "int"}
MODEL_KEY = ["model_name"]


def make_forecasts(model_name: str, size: int, transform=lambda p: p) -> list[tuple]:
    rng = np.random.default_rng(size)
    p = rng.random(size)
    return [
        (model_name, float(transform(x)), int(label))
        for x, label in zip(p, rng.random(size) < p)
    ]


def test_confusion_metrics_match_known_counts(spark):
    confusion_counts = {(0.5, 1): 381, (0.9, 0): 184, (0.49, 1): 123, (0.1, 0): 181}
    rows = [
        ("m", *cell) for cell, count in confusion_counts.items() for _ in range(count)
    ]
    result = metrics.confusion_metrics(
        create_small_dataframe(spark, rows, SCORED_COLUMNS), []
    ).first()
    assert result[:4] == (381, 184, 123, 181)
    assert result[4:] == pytest.approx(
        (0.646720, 0.674336, 0.755952, 0.712816), abs=1e-6
    )


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    coarse_rows = make_forecasts("coarse", 400, lambda p: round(p, 1))
    rows = [
        *coarse_rows,
        ("flat", 0.3, 0),
        ("flat", 0.3, 1),
        ("sure", 0.2, 1),
        ("sure", 0.9, 1),
    ]
    auc_df = metrics.roc_auc(
        create_small_dataframe(spark, rows, SCORED_COLUMNS), MODEL_KEY
    )
    _, scores, labels = zip(*coarse_rows)
    assert dict(values(auc_df, "model_name", "roc_auc")) == {
        "coarse": pytest.approx(compute_pairwise_auc(labels, scores)),
        "flat": 0.5,
        "sure": None,
    }


def test_metrics_are_finite_for_extreme_probabilities(spark):
    scored_df = create_small_dataframe(
        spark, [("m", 0.0, 1), ("m", 0.0, 0)], SCORED_COLUMNS
    )
    assert metrics.log_loss(scored_df, []).first() == (
        2,
        1,
        pytest.approx(-math.log(1e-15) / 2),
    )
    result = metrics.evaluate(scored_df, []).first()
    assert (result.precision, result.recall, result.f1) == (0, 0, 0)
    assert result.log_loss == pytest.approx(-math.log(1e-15) / 2)


def test_auc_estimate_is_accurate_for_tied_clustered_and_small_samples(spark):
    rows = [
        *make_forecasts("spread", 20_000),
        *make_forecasts("tied", 9_000, lambda p: round(p * 3) / 3),
        *make_forecasts("clustered", 7_000, lambda p: 0.4 + p * 1e-9),
        *make_forecasts("few", 7),
        ("sure", 0.5, 1),
    ]
    scored_df = create_small_dataframe(spark, rows, SCORED_COLUMNS).repartition(6)
    exact_df = metrics.roc_auc(scored_df, MODEL_KEY)
    estimated_df = metrics.estimate_roc_auc(scored_df, MODEL_KEY)
    for exact, estimate in zip(
        sorted(exact_df.collect()), sorted(estimated_df.collect()), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.roc_auc_estimate == pytest.approx(exact.roc_auc, abs=0.002)


def test_forecast_log_auc_estimate_is_close_to_exact(spark, small):
    exact = dict(
        values(evaluation.roc_auc_by_model(spark, small), "model_name", "roc_auc")
    )
    estimates = values(
        evaluation.approx_roc_auc(spark, small), "model_name", "roc_auc_estimate"
    )
    assert dict(estimates) == pytest.approx(exact, abs=0.002)


def assert_isotonic(points):
    """Assert that the fit at i is the max over a <= i of the min over b >= i of the mean of a..b."""
    for _, group in points.groupby("model_name"):
        group = group.sort_values("p_run")
        assert list(group.point_no) == list(range(1, len(group) + 1))
        cum_rows, cum_positives = (
            np.append(0, group[name].cumsum()) for name in ("n_rows", "n_positive")
        )
        expected = np.zeros(len(group))
        for a in range(len(group)):
            means = (cum_positives[a + 1 :] - cum_positives[a]) / (
                cum_rows[a + 1 :] - cum_rows[a]
            )
            expected[a:] = np.maximum(
                expected[a:], np.minimum.accumulate(means[::-1])[::-1]
            )
        np.testing.assert_allclose(group.calibrated, expected, atol=1e-12)


@pytest.mark.parametrize("fan_in", [2, 32])
def test_isotonic_pools_merge_across_partitions(spark, fan_in):
    inverted_rows = make_forecasts("backwards", 300, lambda p: 1 - p)
    rows = [
        *inverted_rows,
        *make_forecasts("tied", 500, lambda p: round(p, 1)),
        ("single", 0.5, 1),
    ]
    assert_isotonic(
        fit_isotonic_map(
            create_small_dataframe(spark, rows, SCORED_COLUMNS), MODEL_KEY, fan_in
        ).toPandas()
    )


def test_forecast_log_calibration_maps_match_isotonic_regression(spark, small):
    assert_isotonic(evaluation.isotonic_calibration_map(spark, small).toPandas())


def test_tier_bounds_and_decision_threshold_are_inclusive(spark):
    p = F.col("p")
    df = create_small_dataframe(
        spark, [(x,) for x in (None, 0.25, 0.35, 0.5, 0.65, 0.75)], {"p": "double"}
    )
    predictions_df = df.withColumns({**decision_columns(p), "tier": confidence_tier(p)})
    assert values(predictions_df, "p", "prediction", "tier") == [
        (None, None, None),
        (0.25, "NO_RUN", "High NO_RUN"),
        (0.35, "NO_RUN", "Moderate NO_RUN"),
        (0.5, "RUN", "Low Confidence"),
        (0.65, "RUN", "Moderate RUN"),
        (0.75, "RUN", "High RUN"),
    ]


def test_format_decimal_rounds_half_up_despite_floating_point_error(spark):
    df = create_small_dataframe(
        spark, [(0.0,), (0.0625,), (1 - 0.8765,), (1.0,), (None,)], {"p": "double"}
    )
    formatted = [row[0] for row in df.select(format_decimal(F.col("p"))).collect()]
    assert formatted == ["0.000", "0.063", "0.124", "1.000", None]


def write_forecast_log(data_dir, model_names, outcomes=(0, 1)) -> str:
    rows = [
        {"model_name": name, "p_run": 0.2 + 0.6 * actual, "actual": actual}
        for name in model_names
        for actual in outcomes
    ]
    return append_rows(
        data_dir,
        FORECAST_LOG,
        [{"forecast_id": i, **row} for i, row in enumerate(rows)],
    )


@pytest.mark.parametrize(
    ("names", "asked", "winner"),
    [
        (["boosted", "forest", "another"], None, "forest"),
        (["zeta", "another"], None, "another"),
        (["logistic", "boosted"], "boosted", "boosted"),
    ],
)
def test_best_model_tie_break_prefers_simpler_model(
    spark, tmp_path, names, asked, winner
):
    best_model_df = evaluation.best_model_by_auc(
        spark, write_forecast_log(tmp_path, names), str(tmp_path), asked
    )
    assert values(best_model_df, "model_name", "roc_auc") == [(winner, 1.0)] * 2
    header = list(read_csv_rows(tmp_path / "predictions")[0])
    assert header == ["actual", "predicted_proba", "predicted_class"]


def test_no_best_model_is_selected_without_both_classes(spark, tmp_path):
    assert (
        evaluation.best_model_by_auc(
            spark, write_forecast_log(tmp_path, ["forest"], [1])
        ).count()
        == 0
    )
