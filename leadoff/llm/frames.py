"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.workspace import materialize
from leadoff.workspace import share_package as share_package

BROADCAST_VALUES = 2_000_000
_MIN_ROW_BYTES = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    struct_col = unique_column_name(rows, "record")
    rows = rows.withColumn(struct_col, struct)
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def left_join_lookup(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join `table` on its `key` column, adding its other columns (null where unmatched)."""
    join_key = unique_column_name(rows, "key")
    table = table.withColumnRenamed("key", join_key)
    value_cols = [column for column in table.columns if column != join_key]
    return (
        rows.withColumn(join_key, key)
        .drop(*value_cols)
        .join(table, join_key, "left")
        .drop(join_key)
    )


def fetch_rows_by_key(rows: DataFrame, key: Column, requests: DataFrame) -> DataFrame:
    """Deduplicate `rows` by `key` and join to the `key` column of `requests`, in one shuffle."""
    join_key = unique_column_name(rows, "key")
    deduplicated = rows.withColumn(join_key, key).dropDuplicates([join_key])
    return deduplicated.join(
        requests.withColumnRenamed("key", join_key), join_key
    ).drop(join_key)


def prepare_lookup_table(table: DataFrame, width: Column | int) -> DataFrame:
    """Materialize the smaller side of a join, and add a broadcast hint if it is small enough.

    `width` is the number of 8-byte values per row. A larger table uses a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    table = settle(table)
    n_values = table.agg(F.sum(F.lit(width))).first()[0] or 0
    return F.broadcast(table) if n_values <= BROADCAST_VALUES else table


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and delete the upstream shuffle files, which are no longer needed."""
    with releasing_shuffles(rows.sparkSession):
        # A DataFrame captures this setting when it is created.
        rows_with_cleanup = rows.select("*")
    return materialize(rows_with_cleanup)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each table written in this block once its write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def estimate_row_bytes() -> Column:
    """Estimate a document's size in a shard, with a minimum since even empty rows take space."""
    return F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_BYTES))


def estimate_shard_count(
    rows: DataFrame, shard_bytes: int, size: str | None = None
) -> int:
    """Estimate the number of `shard_bytes` shards from text sizes, or column `size` if given."""
    return math.ceil(
        (rows.agg(F.sum(size or estimate_row_bytes())).first()[0] or 1) / shard_bytes
    )
