"""Top-N row selection per key.

Spark applies the window group limit within each map task before the shuffle, so even a hot key
holding a third of the table shuffles only a few rows per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.operators.columns import alias_columns, unique_column_name


def top_rows(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "",
) -> DataFrame:
    """Return the first `n` rows per key. If `rank` is set, keep the row number in that column."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    rank_col = rank or unique_column_name(rows, "_rank")
    top_df = rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return top_df if rank else top_df.drop(rank_col)


def get_last_n_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows per key, by ascending `order`."""
    return top_rows(rows, by, [F.desc(name) for name in order], n)


def get_latest_records(
    rows: DataFrame, by: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version_col`."""
    return get_last_n_rows(rows, by, [version_col], 1)


def summarize_last(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key, with `measures` aggregated over its last `n` rows."""
    return (
        get_last_n_rows(rows, by, order, n).groupBy(*by).agg(*alias_columns(measures))
    )
