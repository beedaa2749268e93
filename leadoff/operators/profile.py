"""Column-level data profiles, each computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.operators.columns import nan_to_null_sql

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def null_profile(df: DataFrame) -> DataFrame:
    """Count null or NaN values per column, ranked from most to fewest missing."""
    value_exprs = {
        name: nan_to_null_sql(name) if dtype in ("double", "float") else f"`{name}`"
        for name, dtype in df.dtypes
    }
    agg_exprs = [
        f"count({expr}) AS n_present, '{name}' AS column_name"
        for name, expr in value_exprs.items()
    ]
    return _aggregate_and_rank(df, agg_exprs, "missing_rank").selectExpr(
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "try_divide(n_rows - n_present, n_rows) AS missing_share",
        "missing_rank",
    )


def top_null_columns(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the `null_profile` of columns with missing values, up to `limit` columns."""
    missing_df = null_profile(df).filter(F.col("n_missing") > 0)
    return (
        missing_df
        if limit is None
        else missing_df.filter(F.col("missing_rank") <= limit)
    )


def mean_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the mean of each column's non-missing values, ranked ascending with nulls last."""
    value_exprs = {name: nan_to_null_sql(name) for name in names}
    agg_exprs = [
        f"isnull(avg({expr})) AS sort_key, avg({expr}) AS mean_value,"
        f" '{name}' AS feature, count({expr}) AS n_present"
        for name, expr in value_exprs.items()
    ]
    return _aggregate_and_rank(df, agg_exprs, "mean_rank").selectExpr(
        "feature",
        "n_present",
        "n_rows - n_present AS n_missing",
        "mean_value",
        "mean_rank",
    )


def quantile_profile(
    df: DataFrame,
    by: Sequence[str],
    names: Sequence[str],
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Estimate quantiles of non-missing values per group and column, using mergeable sketches."""
    levels_sql = (
        f"array({', '.join(str(percentile / 100) for percentile in percentiles)})"
    )
    agg_exprs = [
        f"struct('{name}' AS feature, count({nan_to_null_sql(name)}) AS n_present,"
        f" percentile_approx({nan_to_null_sql(name)}, {levels_sql}, {QUANTILE_ACCURACY}) AS found)"
        for name in names
    ]
    summary_df = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(agg_exprs)}) AS entries")
    )
    return summary_df.select(*by, F.inline("entries")).select(
        *by,
        "feature",
        "n_present",
        *[
            F.get("found", i).alias(f"q{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def _aggregate_and_rank(
    df: DataFrame, agg_exprs: Sequence[str], rank_col: str
) -> DataFrame:
    """Aggregate each of `agg_exprs` into a struct, then explode to rows ranked by their fields."""
    structs_sql = ", ".join(f"struct({expr})" for expr in agg_exprs)
    summary_df = df.selectExpr(
        "count(1) AS n_rows", f"sort_array(array({structs_sql})) AS entries"
    )
    exploded_df = summary_df.select(
        "n_rows", F.posexplode("entries").alias("place", "entry")
    )
    return exploded_df.select("n_rows", "entry.*", (F.col("place") + 1).alias(rank_col))
