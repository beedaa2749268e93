"""Tests that train/test splits and folds have exact sizes regardless of input partitioning."""

import pytest
from pyspark.sql import functions as F

from leadoff.operators.splits import (
    Fold,
    count_by_class,
    assign_stratified_folds,
    expand_folds,
    compute_expanding_folds,
    allocate_test_counts,
    get_test_rows,
    split_in_order,
    split_stratified,
    get_train_rows,
)
from leadoff.plans.preparation import stratified_split
from tests.support import values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def labelled(spark):
    return spark.range(1_003).selectExpr("id", "int(id % 5 < 2) AS label")


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 1_826, 1: 2_518}, {0: 365, 1: 504}),
        ({0: 7, 1: 7}, {0: 2, 1: 1}),
        ({0: 0, 1: 11}, {0: 0, 1: 3}),
        ({0: 10, 1: 5}, {0: 2, 1: 1}),
        ({0: 0, 1: 0}, {0: 0, 1: 0}),
    ],
)
def test_allocate_test_counts_uses_largest_remainder(sizes, quotas):
    assert allocate_test_counts(sizes, 0.2) == quotas


def test_stratified_split_depends_on_seed_but_not_row_order(labelled):
    def sample_test_ids(df, **options):
        test_df = get_test_rows(split_stratified(df, ["id"], **options))
        return [i for (i,) in values(test_df, "id")]

    baseline_ids = sample_test_ids(labelled)
    assert len(baseline_ids) == 201
    assert 420 < sum(baseline_ids) / len(baseline_ids) < 580
    assert (
        sample_test_ids(labelled.repartition(7).sortWithinPartitions(F.desc("id")))
        == baseline_ids
    )
    assert len(set(sample_test_ids(labelled, seed=1)) & set(baseline_ids)) < 80


def test_stratified_split_reports_correct_class_counts(spark, small):
    split_pdf = stratified_split(spark, small).toPandas()
    assert split_pdf.sample_id.is_unique
    assert (split_pdf.split == "test").sum() == -(-len(split_pdf) // 5)
    for _, group in split_pdf.groupby("label"):
        assert set(group.n_label) == {len(group)}
        assert set(group.n_label_test) == {(group.split == "test").sum()}


def test_stratified_folds_are_balanced_in_size_and_labels(labelled):
    fold_stats_df = (
        assign_stratified_folds(labelled, ["id"], 3)
        .rows.groupBy("fold")
        .agg(F.count("*"), F.sum("label"))
    )
    _, sizes, positives = zip(*fold_stats_df.collect())
    assert sorted(sizes) == [334, 334, 335]
    assert max(positives) - min(positives) <= 1


def test_train_size_is_rounded_down_without_floating_point_error(spark):
    # In double precision, 0.57 * 100 is slightly less than 57.
    assert get_train_rows(split_in_order(spark.range(100), ["id"], 0.57)).count() == 57
    assert get_train_rows(split_in_order(spark.range(4_344), ["id"])).count() == 3_475


def test_expanding_folds_assign_remainder_to_first_training_window():
    assert compute_expanding_folds(14, 2) == [Fold(0, 6, 10), Fold(1, 10, 14)]
    assert compute_expanding_folds(4_344, 5)[0] == Fold(0, 724, 1_448)


def test_expanding_folds_are_empty_with_too_few_rows(spark):
    assert expand_folds(spark.range(5), ["id"], 5).count() == 0


def test_non_binary_labels_raise(spark):
    with pytest.raises(ValueError, match="label must be 0 or 1"):
        count_by_class(spark.range(3).selectExpr("id AS label"))
