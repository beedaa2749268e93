"""Tests for model training, data leakage and persistence."""

import inspect
import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadoff.models.boosting import Boosting, search_rounds
from leadoff.models.fitting import build_training_matrix
from leadoff.models.inputs import ModelInputs
from leadoff.models.samples import SAMPLE_ORDER
from leadoff.models.trees import Forest, TreeModel
from leadoff.sources.schemas import MEASURES, TRAINING_HALVES
from leadoff.sources.tables import create_small_dataframe
from tests.support import (
    NAN,
    assert_same_rows,
    append_rows,
    read_arrow_table,
    values,
)

# Small ensembles exercise the same code paths as the full-size defaults.
FAST_BOOSTING = Boosting(rounds=4, depth=3, patience=2)
SMALL_FOREST = Forest(trees=20, depth=5)


@pytest.fixture(scope="module")
def samples(small):
    return (
        read_arrow_table(small, TRAINING_HALVES)
        .to_pandas()
        .sort_values(list(SAMPLE_ORDER))
    )


def write_relabelled_copy(data_dir: str, output_dir, relabel) -> str:
    """Write a copy of the training table with `relabel` applied to its time-ordered labels."""
    table = read_arrow_table(data_dir, TRAINING_HALVES).sort_by(
        [(name, "ascending") for name in SAMPLE_ORDER]
    )
    labels = pa.array(relabel(table["label"].to_numpy()), pa.int32())
    return append_rows(
        output_dir,
        TRAINING_HALVES,
        table.drop_columns("label").append_column("label", labels),
    )


def test_inputs_handle_constant_all_null_and_missing_columns(spark):
    columns = dict.fromkeys(["x", "constant", "empty"], "double")
    df = create_small_dataframe(
        spark, [(1.0, 0.1, None), (3.0, 0.1, NAN), (NAN, 0.1, None)], columns
    )
    feature_names = [*columns, "absent"]
    scaled_df = ModelInputs.of(feature_names).standardized(df).apply(df)
    assert values(scaled_df, *feature_names) == [
        (x, 0, None, None) for x in (None, -1, 1)
    ]
    imputed_df = ModelInputs.of(feature_names).mean_filled(df).apply(df)
    assert values(imputed_df, *feature_names) == [(x, 0.1, 0, 0) for x in (1, 2, 3)]


@settings(database=None)
@given(
    losses=st.lists(st.integers(0, 9), min_size=1, max_size=40),
    first_try=st.integers(1, 50),
    patience=st.integers(1, 8),
)
def test_round_search_is_independent_of_initial_round_count(
    losses, first_try, patience
):
    search = search_rounds(
        lambda rounds: losses[:rounds], first_try, len(losses), patience
    )
    stop_rounds = [
        n
        for n in range(1, len(losses) + 1)
        if n - 1 - np.argmin(losses[:n]) >= patience
    ]
    assert search.losses == tuple(losses[: min(stop_rounds, default=len(losses))])
    assert search.last_round == min(search.best_round + patience, len(losses))


def test_search_loss_matches_log_loss_of_model_with_same_round_count(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 7 AS x", "int(id % 7 + id % 4 > 5) AS label"
    )
    inputs = ModelInputs.of(["x"], fill=0.0)
    estimator = replace(FAST_BOOSTING, row_share=1.0, patience=9)
    _, search = estimator.fit_early_stopped(df, inputs, ["id"])
    three_round_model = replace(estimator, rounds=3).fit(
        df.where("id < 400"), inputs, ["id"]
    )
    loss_df = three_round_model.score(df.where("id >= 400")).selectExpr(
        "avg(-ln(abs(1 - label - p_run)))"
    )
    assert search.losses[2] == pytest.approx(loss_df.first()[0])


def test_fit_is_independent_of_input_partitioning(spark):
    df = spark.range(600).selectExpr(
        "id", "hash(id) AS x", "int(hash(id, 1) > 0) AS label"
    )
    inputs = ModelInputs.of(["x"], fill=0.0)
    first, second = (
        FAST_BOOSTING.fit(train_df, inputs, ["id"])
        for train_df in (df, df.repartition(3))
    )
    assert_same_rows(first.score(df), second.score(df))


def test_training_partition_count_is_independent_of_core_count(spark, monkeypatch):
    df = spark.range(50_000).selectExpr("id", "0 AS label")
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        matrix = build_training_matrix(df, ModelInputs.of(["id"]), ["id"], 50_000)
        assert matrix.rdd.getNumPartitions() == 5


def test_loading_partially_saved_model_raises(spark, tmp_path):
    (tmp_path / "model.json").write_text("")
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        TreeModel.load(spark, str(tmp_path))
