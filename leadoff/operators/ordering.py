"""Row numbers and running totals over groups of any size.

A window function sends an entire group to one task. These operators instead range-partition the
rows into slices of roughly equal size, regardless of key skew. Each slice is processed
independently, and only one total per slice is needed to combine the results.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.operators.joins import broadcast_if_small
from leadoff.workspace import materialize

SLICE_ID = "_slice"
_POSITION = "_place"
_PIECE = "_piece"
_CARRY_IN = "_carry"
_SPLIT = "_split"
_OFFSET = "_shift"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1
# Captured at scan time: a row's file split, and a counter that is consecutive within that split.
FILE_POSITION = "_place_in_file"
FILE_POSITION_SQL = (
    "struct(struct(_metadata.file_path, _metadata.file_block_start) AS split,"
    f" monotonically_increasing_id() AS counter) AS {FILE_POSITION}"
)


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> NumberedRows:
    """Add a global 1-based row number in `order`, which should have no ties."""
    partitioned_df = _range_partition_and_sort(df, order)
    slice_sizes = dict(partitioned_df.groupBy(SLICE_ID).count().collect())
    offsets = [1]
    for slice_id in range(max(slice_sizes, default=0)):
        offsets.append(offsets[-1] + slice_sizes.get(slice_id, 0))
    slice_start = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(SLICE_ID)
    ]
    numbered_df = partitioned_df.withColumn(
        output_col, slice_start + F.col(_POSITION)
    ).drop(SLICE_ID, _POSITION)
    return NumberedRows(numbered_df, sum(slice_sizes.values()))


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Replace FILE_POSITION with a 1-based row number, ordered by file path and position in file.

    The rows are not shuffled, and the numbers do not depend on how files were split among tasks.
    """
    df = materialize(df)
    split = F.col(FILE_POSITION)["split"].alias(_SPLIT)
    counter = F.col(FILE_POSITION)["counter"]
    splits_df = df.groupBy(split).agg(
        F.count("*").alias("size"), F.max(counter).alias("last")
    )
    split_ends_df = with_running_totals(splits_df, [], [_SPLIT], {"end": F.col("size")})
    offsets_df = broadcast_if_small(
        split_ends_df.select(_SPLIT, (F.col("end") - F.col("last")).alias(_OFFSET))
    )
    numbered_df = (
        df.select("*", split)
        .join(offsets_df, _SPLIT)
        .withColumn(output_col, counter + F.col(_OFFSET))
    )
    return numbered_df.drop(FILE_POSITION, _SPLIT, _OFFSET)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute cumulative sums of non-null `values` within each group, in `order`.

    Each value adds `<name>`, its sum up to and including the current row, and `<name>_total`, its
    sum over the group. The SLICE_ID column, which increases with `order`, is kept for callers that
    do further per-slice processing.
    """
    partitioned_df = _range_partition_and_sort(df, [*by, *order]).withColumn(
        _PIECE, F.struct(*by, SLICE_ID)
    )
    subtotals_df = partitioned_df.groupBy(*by, SLICE_ID).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    group_window = Window.partitionBy(*by).orderBy(SLICE_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in values
    ]
    offsets_df = subtotals_df.select(
        F.struct(*by, SLICE_ID).alias(_PIECE),
        F.struct(*offsets).alias(_CARRY_IN),
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in values],
    )
    running_window = (
        Window.partitionBy(_PIECE)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(_CARRY_IN)[name] + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(offsets_df, _PIECE)
        .withColumns(totals)
        .drop(_PIECE, _POSITION, _CARRY_IN)
    )


def number_within_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in `order`."""
    return with_running_totals(df, by, order, {output_col: F.lit(1)}).drop(
        SLICE_ID, f"{output_col}_total"
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort `df`, then materialize it because sampled range bounds can vary."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        sorted_df.withColumns({SLICE_ID: F.spark_partition_id(), _POSITION: position})
    )
