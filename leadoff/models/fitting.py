"""Helpers for running many iterative fits: input partitioning and concurrency limits."""

import math
import threading
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from leadoff.models.inputs import FEATURES, ModelInputs
from leadoff.workspace import materialize

CONCURRENT_FITS = 8
# A fit scans its input thousands of times, so each task must justify its scheduling overhead.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
_SMALL_FIT_TASKS = 16

fit_slots = threading.BoundedSemaphore(CONCURRENT_FITS)


class Scorer(Protocol):
    def score(self, df: DataFrame, output_col: str = "p_run") -> DataFrame:
        """Add the positive-class probability as `output_col`."""


# Takes a labelled DataFrame, the model inputs, and the key columns that identify a row.
Learner = Callable[[DataFrame, ModelInputs, Sequence[str]], Scorer]


def build_training_matrix(
    df: DataFrame,
    inputs: ModelInputs,
    key_cols: Sequence[str],
    n_rows: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Materialize labels and feature vectors, hash-partitioned and sorted by `key_cols`.

    Tree learners sample rows by position, so materializing the order makes a fit reproducible
    on a cluster of any size, even if an executor is lost partway through.
    """
    if n_rows == 0:
        raise ValueError("there are no rows to learn from")
    min_partitions = min(math.ceil(n_rows / MIN_ROWS_PER_TASK), _SMALL_FIT_TASKS)
    n_partitions = max(min_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))
    vectors_df = df.select(
        *dict.fromkeys([*key_cols, "label", *keep]), inputs.vector(df)
    )
    partitioned_df = vectors_df.repartition(
        n_partitions, *key_cols
    ).sortWithinPartitions(*key_cols)
    return materialize(partitioned_df.select("label", FEATURES, *keep))


def fit(estimator: Estimator, df: DataFrame) -> Model:
    """Fit once a slot is free. Concurrency is limited because each running fit caches its input."""
    with fit_slots:
        return estimator.fit(df)
