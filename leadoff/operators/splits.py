"""Exact, deterministic train/test splits and cross-validation folds."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.operators.ordering import NumberedRows, number_rows

SEED = 42
TRAIN, TEST = "train", "test"


class Fold(NamedTuple):
    """A fold that trains on rows numbered up to `train_end` and tests on the rest up to `test_end`."""

    number: int
    train_end: int
    test_end: int


def get_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == TEST)


def split_in_order(
    df: DataFrame, order: Sequence[str], train_fraction: float = 0.8
) -> DataFrame:
    """Add `row_no` and `split`, using the first `train_fraction` of rows (rounded down) for training."""
    numbered = number_rows(df, order)
    train_end = math.floor(numbered.size * Fraction(str(train_fraction)))
    return numbered.rows.withColumn("split", _split(F.col("row_no") <= train_end))


def compute_expanding_folds(n_rows: int, n_folds: int) -> list[Fold]:
    """Return folds that test on the last `n_folds` equal blocks, or no folds if those are empty."""
    test_size = n_rows // (n_folds + 1)
    starts = [n_rows - (n_folds - i) * test_size for i in range(n_folds)]
    return [
        Fold(i, start, start + test_size) for i, start in enumerate(starts) if test_size
    ]


def with_test_fold(df: DataFrame, order: Sequence[str], n_folds: int) -> DataFrame:
    """Add `row_no` and `fold`, the row's expanding-window test fold (-1 for training-only rows).

    Returns an empty DataFrame if there are too few rows to build the folds.
    """
    numbered = number_rows(df, order)
    folds = compute_expanding_folds(numbered.size, n_folds)
    test_fold = sum(
        ((F.col("row_no") > fold.train_end).cast("int") for fold in folds), F.lit(-1)
    )
    return numbered.rows.withColumn("fold", test_fold).filter(F.lit(bool(folds)))


def expand_folds(df: DataFrame, order: Sequence[str], n_folds: int) -> DataFrame:
    """Explode each row across its expanding-window folds, adding `row_no`, `fold` and `split`."""
    assigned_df = with_test_fold(df, order, n_folds).withColumnRenamed(
        "fold", "_tested_in"
    )
    folds = F.sequence(F.greatest("_tested_in", F.lit(0)), F.lit(n_folds - 1))
    return (
        assigned_df.withColumn("fold", F.explode(folds))
        .withColumn("split", _split(F.col("fold") > F.col("_tested_in")))
        .drop("_tested_in")
    )


def count_by_class(df: DataFrame) -> dict[int, int]:
    """Count rows per `label`, raising ValueError if any label is not 0 or 1."""
    n_invalid, *class_counts = df.selectExpr(
        "count_if(label IS NULL OR label NOT IN (0, 1))",
        "count_if(label = 0)",
        "count_if(label = 1)",
    ).first()
    if n_invalid:
        raise ValueError(f"label must be 0 or 1, but is not in {n_invalid} rows")
    return dict(enumerate(class_counts))


def value_for_label(values: Mapping[int, int]) -> Column:
    """Return a column that maps each row's label to its entry in `values`."""
    return F.when(F.col("label") == 1, values[1]).otherwise(values[0]).cast("bigint")


def allocate_test_counts(
    class_counts: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate test rows to classes by the largest remainder method; ties go to the lower label."""
    total = sum(class_counts.values())
    n_test = math.ceil(total * Fraction(str(test_fraction)))
    quotas = {
        label: Fraction(n_test * count, total or 1)
        for label, count in class_counts.items()
    }
    n_remaining = n_test - sum(map(math.floor, quotas.values()))
    round_up_labels = sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))[
        :n_remaining
    ]
    return {
        label: math.floor(quota) + (label in round_up_labels)
        for label, quota in quotas.items()
    }


def split_stratified(
    df: DataFrame, key: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign a stratified random train/test split, adding `split`, `n_label` and `n_label_test`."""
    shuffled_df = _shuffle_within_classes(df, key, seed).rows
    class_counts = count_by_class(shuffled_df)
    rank_in_class = F.col("_draw") - value_for_label({0: 0, 1: class_counts[0]})
    test_count = value_for_label(allocate_test_counts(class_counts, test_fraction))
    columns = {
        "split": _split(rank_in_class > test_count),
        "n_label": value_for_label(class_counts),
        "n_label_test": test_count,
    }
    return shuffled_df.withColumns(columns).drop("_draw")


def assign_stratified_folds(
    df: DataFrame, key: Sequence[str], n_folds: int, seed: int = SEED
) -> NumberedRows:
    """Assign each row a random `fold`, with fold sizes and class counts differing by at most one."""
    shuffled = _shuffle_within_classes(df, key, seed)
    if shuffled.size < n_folds:
        raise ValueError(f"{shuffled.size} rows are too few for {n_folds} folds")
    assigned_df = shuffled.rows.withColumn(
        "fold", ((F.col("_draw") - 1) % n_folds).cast("int")
    )
    return NumberedRows(assigned_df.drop("_draw"), shuffled.size)


def with_balanced_weights(df: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
    """Add `n_class`, `class_share` and a `weight` that gives both classes equal total weight."""
    total = F.lit(sum(class_counts.values()))
    n_class = value_for_label(class_counts)
    return df.withColumns(
        {
            "n_class": n_class,
            "class_share": F.try_divide(n_class, total),
            "weight": F.try_divide(total, 2 * n_class),
        }
    )


def _shuffle_within_classes(
    df: DataFrame, key: Sequence[str], seed: int
) -> NumberedRows:
    """Order each class by a seeded hash of the key, independent of storage order and partitioning."""
    return number_rows(df, ["label", F.xxhash64(F.lit(seed), *key), *key], "_draw")


def _split(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)
