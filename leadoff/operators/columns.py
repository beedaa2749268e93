"""Shuffle-free transformations: selecting, renaming and filling columns, and unions."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.functions.conversions import merge_schemas, cast_sql


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return f"`{name.replace('`', '``')}`"


def double_literal_sql(value: float | None) -> str:
    """Return a SQL expression for `value` as a double, without loss of precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def nan_to_null_sql(name: str) -> str:
    """Return a SQL expression that casts a column to double and replaces NaN with null.

    Expressions over many columns are built as SQL strings: parsing one takes a single JVM call,
    where the Column API would take a dozen.
    """
    return f"nanvl(double({quoted(name)}), null)"


def nan_to_null(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Replace NaN with null in `names`, as NaN propagates through means and passes every `>=`."""
    if not names:
        return df
    return df.selectExpr(
        *[
            f"{nan_to_null_sql(c)} AS {quoted(c)}" if c in names else quoted(c)
            for c in df.columns
        ]
    )


def rename_with_affixes(
    df: DataFrame, names: Iterable[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix and suffix to the columns in `names` to avoid name collisions in a join."""
    return df.withColumnsRenamed({name: f"{prefix}{name}{suffix}" for name in names})


def rename_conflicting_columns(
    df: DataFrame, names: Iterable[str], prefix: str
) -> DataFrame:
    """Prepend `prefix` to each column that conflicts with `names`, repeating until it is unique."""
    reserved_names = {name.lower() for name in names}
    used_names = reserved_names | {column.lower() for column in df.columns}
    new_names = []
    for column in df.columns:
        if column.lower() in reserved_names:
            while column.lower() in used_names:
                column = prefix + column
            used_names.add(column.lower())
        new_names.append(column)
    return df if new_names == df.columns else df.toDF(*new_names)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name` with underscores appended until it matches no column in `df`."""
    used_names = {column.lower() for column in df.columns}
    while name.lower() in used_names:
        name += "_"
    return name


def move_columns_last(df: DataFrame, names: Collection[str]) -> DataFrame:
    return df.select(*[name for name in df.columns if name not in names], *names)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and losslessly cast columns to match `schema`, filling missing columns with null."""
    dtypes = df.dtypes
    if dtypes == list(schema.items()):
        return df
    source_columns = {name.lower(): (quoted(name), dtype) for name, dtype in dtypes}
    cast_exprs = {
        name: cast_sql(*source_columns.get(name.lower(), ("NULL", "void")), dtype, name)
        for name, dtype in schema.items()
    }
    return df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items()]
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null.

    Mismatched types are widened to one that preserves every value: '007' stays '007'.
    """
    batches = list(batches)
    schema = merge_schemas(dict(df.dtypes) for df in batches)
    return reduce(DataFrame.union, (conform_to_schema(df, schema) for df in batches))


def union_tagged(batches: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, storing each row's batch key in `tag_col`."""
    return union_batches(
        df.withColumn(tag_col, F.lit(key)) for key, df in batches.items()
    )
