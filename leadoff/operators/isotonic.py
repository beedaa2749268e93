"""Exact isotonic regression of outcomes on scores, for any number of groups at once.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each slice
of the sorted scores is therefore pooled independently, then adjacent slices are merged recursively.
A slice's pools have strictly increasing positive rates, so m predictions yield O(m^(2/3)) pools in
the worst case, and a few dozen in practice.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadoff.operators.joins import lookup_join
from leadoff.operators.metrics import count_labels_by_score
from leadoff.operators.ordering import SLICE_ID, with_running_totals
from leadoff.workspace import materialize

SLICES_PER_MERGE = 32


def fit_isotonic_map(
    scored_df: DataFrame, by: Sequence[str], fan_in: int = SLICES_PER_MERGE
) -> DataFrame:
    """Return `point_no`, `n_rows`, `n_positive` and `calibrated` per group and distinct `p_run`."""
    numbered_df = with_running_totals(
        count_labels_by_score(scored_df, by), by, ["p_run"], {"point_no": F.lit(1)}
    )
    n_rows = (F.col("n_positive") + F.col("n_negative")).alias("n_rows")
    points_df = numbered_df.select(
        *by, SLICE_ID, "point_no", "p_run", n_rows, "n_positive"
    )
    return _calibrate(points_df, by, fan_in).drop(SLICE_ID, "pool")


def _calibrate(points_df: DataFrame, by: Sequence[str], fan_in: int) -> DataFrame:
    pooled_df = materialize(_pool_adjacent_violators(points_df, [*by, SLICE_ID]))
    if not pooled_df.agg(F.max(SLICE_ID)).first()[0]:
        return pooled_df
    parent_slice = F.floor(F.col(SLICE_ID) / fan_in).alias(SLICE_ID)
    pool_totals_df = pooled_df.groupBy(
        *by, parent_slice, F.col("pool").alias("point_no")
    ).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
    rates_df = _calibrate(pool_totals_df, by, fan_in).select(
        *by, F.col("point_no").alias("pool"), "calibrated"
    )
    return lookup_join(pooled_df.drop("calibrated"), rates_df, [*by, "pool"])


def _pool_adjacent_violators(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `pool` (the pool's first `point_no`) and `calibrated` (its positive rate) to each point."""

    def pool_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("point_no")
        pool_starts = np.arange(len(group))
        sizes = group["n_rows"].to_numpy()
        positives = group["n_positive"].to_numpy()
        # Each pass merges every run of non-increasing rates.
        while not (is_increasing := np.diff(positives / sizes, prepend=-1) > 0).all():
            run_starts = np.flatnonzero(is_increasing)
            pool_starts = pool_starts[run_starts]
            sizes = np.add.reduceat(sizes, run_starts)
            positives = np.add.reduceat(positives, run_starts)
        pool_indices = np.repeat(
            np.arange(len(pool_starts)), np.diff(pool_starts, append=len(group))
        )
        with_pool = group.append_column(
            "pool", group["point_no"].take(pool_starts[pool_indices])
        )
        return with_pool.append_column(
            "calibrated", pa.array((positives / sizes)[pool_indices])
        )

    schema = (
        StructType(list(points_df.schema))
        .add("pool", "long")
        .add("calibrated", "double")
    )
    return points_df.groupBy(*by).applyInArrow(pool_group, schema)
