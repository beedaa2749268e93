"""Many-to-one joins that tolerate key skew on the larger side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.operators.columns import unique_column_name
from leadoff.workspace import materialize

BROADCAST_ROWS = 1_000_000
_KEY = "_lookup_key"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key. Null keys never match.

    A 'left_semi' or 'left_anti' join only filters `df`, so duplicate lookup keys are allowed.

    Adaptive query execution (AQE) broadcasts `lookup_df` if its runtime size allows and otherwise
    splits skewed partitions, but only when both sides of the join come directly from their own
    shuffles. Joining on a struct copy of the key guarantees this, because an aggregation before or
    after the join can no longer share the join's partitioning.
    """
    join_key = F.struct(*on)
    keyed_lookup_df = (
        lookup_df.dropna(subset=list(on)).withColumn(_KEY, join_key).drop(*on)
    )
    return df.withColumn(_KEY, join_key).join(keyed_lookup_df, _KEY, how).drop(_KEY)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `df` with a null-safe semi join (or 'left_anti' join) on all columns of `keys_df`."""
    key_col = unique_column_name(df, _KEY)
    join_key = F.struct(*keys_df.columns)
    return (
        df.withColumn(key_col, join_key)
        .join(keys_df.select(join_key.alias(key_col)), key_col, how)
        .drop(key_col)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    AQE would only switch to a broadcast join after shuffling the other side.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df
