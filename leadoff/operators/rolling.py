"""Rolling window aggregates over the most recent rows of each series."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadoff.operators.columns import union_tagged
from leadoff.operators.joins import broadcast_if_small
from leadoff.operators.ordering import number_rows
from leadoff.operators.selection import get_last_n_rows, top_rows
from leadoff.workspace import materialize

BLOCK_ROWS = 1_000
IS_AFFECTED = "_is_reached"
_POSITION = "_position"
_BLOCK = "_block"


class RowFrame(NamedTuple):
    """Window frame bounds as offsets from the current row, both inclusive."""

    start: int
    end: int


def last(n: int) -> RowFrame:
    """Return a frame of the current row and up to `n - 1` preceding rows."""
    return RowFrame(1 - n, 0)


def preceding_frame(n: int) -> RowFrame:
    """Return a frame of up to `n` preceding rows, excluding the current row to avoid target leakage."""
    return RowFrame(-n, -1)


Measures = Mapping[RowFrame, Mapping[str, Column]]


def rolling(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Measures,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the aggregates in `measures`, each over its window frame, for series of any length.

    The sorted rows are split into blocks of `block_rows`. Each block overlaps the previous one by
    the maximum lookback, so results match those of a plain window while no task holds more than
    one block of any series.
    """
    lookback = max(-frame.start for frame in measures)
    block_rows = max(block_rows, lookback)
    primary_block = F.expr(f"{_POSITION} div {block_rows}")
    last_block = F.expr(f"({_POSITION} + {lookback}) div {block_rows}")
    numbered_df = number_rows(rows, [*by, *order], _POSITION).rows
    blocks_df = numbered_df.withColumn(
        _BLOCK, F.explode(F.sequence(primary_block, last_block))
    )
    block_window = Window.partitionBy(_BLOCK, *by).orderBy(_POSITION)
    windowed_df = blocks_df.withColumns(_build_window_columns(block_window, measures))
    return windowed_df.filter(F.col(_BLOCK) == primary_block).drop(_BLOCK, _POSITION)


def rolling_daily(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: Measures,
) -> DataFrame:
    """Like `rolling`, but with a single shuffle, for series limited to one or two rows per day."""
    return rows.withColumns(
        _build_window_columns(Window.partitionBy(*by).orderBy(*order), measures)
    )


def select_rows_to_recompute(
    rows: DataFrame,
    changes_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Select the rows needed to incrementally recompute frames that look back `lookback` rows.

    `changes_df` holds the series key and sort key of each inserted, updated or deleted row.
    IS_AFFECTED is true from a series' first change until `lookback` rows after its last. The other
    returned rows immediately precede that range and only provide lookback context. The rest of a
    series is not shuffled, regardless of its length.
    """
    series_key = F.struct(*by).alias("_series")
    sort_key = F.struct(*order)
    bounds_df = changes_df.groupBy(series_key).agg(
        F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
    )
    joined_df = rows.select("*", series_key).join(
        broadcast_if_small(bounds_df), "_series"
    )
    # Literal bounds on the first sort column, which is never null, let the scans skip files.
    earliest, latest = changes_df.agg(F.min(order[0]), F.max(order[0])).first()
    earlier_df = joined_df.filter(F.col(order[0]) <= F.lit(latest))
    later_df = joined_df.filter(F.col(order[0]) >= F.lit(earliest))
    preceding_df = get_last_n_rows(
        earlier_df.filter(sort_key < F.col("_first")), by, order, lookback
    )
    following_df = top_rows(
        later_df.filter(sort_key > F.col("_last")), by, order, lookback
    )
    affected_df = later_df.filter(
        sort_key.between(F.col("_first"), F.col("_last"))
    ).union(following_df)
    tagged_df = union_tagged({True: affected_df, False: preceding_df}, IS_AFFECTED)
    return materialize(tagged_df.drop("_series", "_first", "_last"))


def _build_window_columns(
    base_window: WindowSpec, measures: Measures
) -> dict[str, Column]:
    columns = {}
    for frame, aggregates in measures.items():
        window = base_window.rowsBetween(*frame)
        columns |= {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
    return columns
