"""Validate that data files contain the required columns.

Spark reads a column missing from a file as null, and a null `runs` would become a false label.
Every file is therefore checked on the executors.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from leadoff.operators.columns import quoted
from leadoff.sources.files import literal_path
from leadoff.sources.schemas import MissingColumnsError

# A sentinel for each common data type, lower than any value expected in a feed.
_SENTINEL_LITERALS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "double": "-1.7E308D",
    "string": "'\x01 absent column'",
    "date": "DATE'1600-01-01'",
    "timestamp": "TIMESTAMP'1900-01-02 00:00:00Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ'1900-01-02 00:00:00'",
    "void": "NULL",
}


def check_parquet_files(
    spark: SparkSession, paths: Sequence[str], required: Mapping[str, str], **options
) -> None:
    """Raise if any file lacks a column in `required`, a mapping of column names to types.

    Missing columns default to a sentinel value. Filtering for sentinels reads only the footer of a
    valid file, because its column statistics rule them out.
    """
    # The text source returns a single value column followed by the partition columns.
    partition_columns = spark.read.load(list(paths), "text", **options).columns[1:]
    required = {
        name: dtype for name, dtype in required.items() if name not in partition_columns
    }
    schema = build_sentinel_schema(required, required)
    has_sentinel = F.lit(False)
    for name, dtype in required.items():
        has_sentinel |= _is_sentinel(name, dtype)
    df = spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(*paths)
    for (file_uri,) in (
        df.filter(has_sentinel).select("_metadata.file_path").distinct().collect()
    ):
        file_columns = {
            name.lower() for name in spark.read.parquet(literal_path(file_uri)).columns
        }
        _raise_if_missing(
            file_uri, [name for name in required if name.lower() not in file_columns]
        )


def build_sentinel_schema(
    columns: Mapping[str, str], required: Collection[str]
) -> StructType:
    """Build a Parquet read schema in which missing required columns default to a sentinel."""
    schema = StructType()
    for name, dtype in columns.items():
        metadata = (
            {"EXISTS_DEFAULT": _get_sentinel_literal(dtype)}
            if name in required
            else None
        )
        schema.add(name, DataType.fromDDL(dtype), metadata=metadata)
    return schema


def guard_missing_columns(df: DataFrame, required: Mapping[str, str]) -> DataFrame:
    """Make rows read with `build_sentinel_schema` raise when a column their file lacks is used."""

    def guard_column(name: str, dtype: str) -> Column:
        message = F.concat(
            "_metadata.file_path", F.lit(f" lacks required columns: {name}")
        )
        return F.when(_is_sentinel(name, dtype), F.raise_error(message)).otherwise(
            df[quoted(name)]
        )

    return df.withColumns(
        {name: guard_column(name, dtype) for name, dtype in required.items()}
    )


def collect_json_key_sets(
    spark: SparkSession, paths: list[str]
) -> dict[str, list[str]]:
    """Return the distinct key sets of JSON Lines files, each keyed by a representative file."""
    key = F.explode(F.json_object_keys("value")).alias("key")
    keys_df = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), key
    )
    by_file = keys_df.groupBy("file").agg(
        F.sort_array(F.collect_set("key")).alias("keys")
    )
    return {
        file: keys
        for keys, file in by_file.groupBy("keys").agg(F.min("file")).collect()
    }


def check_json_files(
    keys_by_file: Mapping[str, Collection[str]], required: Collection[str]
) -> None:
    """Raise unless each required key appears at least once in every file. Null values count."""
    for file, keys in keys_by_file.items():
        _raise_if_missing(file, [name for name in required if name not in keys])


def _is_sentinel(name: str, dtype: str) -> Column:
    return F.col(quoted(name)) == F.expr(_get_sentinel_literal(dtype))


def _get_sentinel_literal(dtype: str) -> str:
    """Return the SQL literal of the sentinel for `dtype`.

    Any value works for uncommon types, since matches are verified against the file's schema.
    """
    return _SENTINEL_LITERALS.get(dtype, f"CAST(-1 AS {dtype})")


def _raise_if_missing(file: str, missing_columns: Sequence[str]) -> None:
    if missing_columns:
        raise MissingColumnsError(file, missing_columns)
