"""Read and write CSV files with headers, using a dialect that round-trips strings losslessly."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from leadoff.operators.columns import quoted
from leadoff.sources.csv_records import (
    RECORD,
    has_unclosed_quote,
    read_multiline_records,
)
from leadoff.sources.files import literal_path, get_max_partition_bytes
from leadoff.sources.schemas import SchemaError, TableSchema, ddl
from leadoff.workspace import new_run_dir

log = logging.getLogger(__name__)

# Quoted line breaks make a file costly to split, so files are kept small enough for one task.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_COMPRESSED_SUFFIX_PATTERN = r"\.(deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, **options
) -> None:
    """Write `df` to a CSV directory, overwriting any existing output.

    With `partition_by`, uses dynamic partition overwrite: only partitions in `df` are replaced.
    """
    writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS, **options)
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.csv(path)
    log.info("wrote %s", path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a stored table with `write_csv`, gzipping the files if it exceeds ROWS_PER_FILE rows.

    As uncompressed CSV, a feed is about 30 times the size of its Parquet files.
    """
    write_csv(df, path, **(_FAST_GZIP_OPTIONS if df.count() > ROWS_PER_FILE else {}))


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` and return the saved copy to avoid recomputing it downstream."""
    write_csv(df, path)
    # Use a null sentinel that matches no field, so quoted empty strings stay distinct from nulls.
    reader = csv_reader(df.sparkSession).options(lineSep="\n", nullValue=uuid4().hex)
    return reader.schema(df.schema).csv(path)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that fails on malformed rows and mismatched headers."""
    return spark.read.options(**_READ_OPTIONS)


def group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[list[str], bool]]:
    """Group files by header and by whether they contain multiline records.

    Spark's CSV parser cannot split a file with multiline records. This check reads the files as
    plain text, so even a single file is scanned in parallel.
    """
    line = F.col("value")
    is_first_split = F.col("_metadata.file_block_start") == 0
    header_hash = F.first(
        F.when(is_first_split & (line != ""), F.xxhash64(line)), ignorenulls=True
    )
    has_open_quote = has_unclosed_quote(line)
    by_file = spark.read.text(list(paths)).groupBy("_metadata.file_path")
    file_summaries = by_file.agg(
        header_hash.alias("header"), F.max(has_open_quote).alias("spans_lines")
    )
    groups = (
        file_summaries.groupBy("header", "spans_lines")
        .agg(F.collect_list("file_path"))
        .collect()
    )
    return sorted(
        (sorted(map(literal_path, uris)), is_multiline)
        for _, is_multiline, uris in groups
    )


def load_csv(
    spark: SparkSession, paths: Sequence[str], layout: Mapping[str, str], **options
) -> DataFrame:
    """Load files that share a header. `layout` lists their columns in order, then partition columns.

    Uncompressed files larger than the maximum partition size are split across tasks. The
    `multiLine` option specifies whether records may span lines. The result includes `_metadata`.
    """
    if not (options["multiLine"] and _has_large_file(spark, paths)):
        df = csv_reader(spark).load(list(paths), "csv", ddl(layout), **options)
        return df.select("*", "_metadata")
    partition_columns = spark.read.load(list(paths), "text", **options).columns[1:]
    partition_schema = {name: layout[name] for name in partition_columns}
    data_schema = {
        name: dtype for name, dtype in layout.items() if name not in partition_schema
    }
    parsed = F.from_csv(RECORD, ddl(data_schema), {**_DIALECT, "mode": "FAILFAST"})
    records = read_multiline_records(
        spark, paths, partition_schema, **options
    ).withColumn(RECORD, parsed)
    return records.select(f"{RECORD}.*", *map(quoted, partition_schema), "_metadata")


def read_csv(
    spark: SparkSession,
    path: str,
    table: TableSchema | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by header name. Types are inferred only without a `table`.

    The line separator is auto-detected unless `line_end` is set; setting it preserves carriage
    returns in quoted fields. Large files are split across tasks, even with multiline records.
    """
    groups = group_files_by_header(spark, [path])
    options = {"multiLine": any(is_multiline for _, is_multiline in groups)}
    if line_end:
        options["lineSep"] = line_end
    reader = csv_reader(spark).options(**options)
    header = reader.csv(path).columns
    is_large_multiline = options["multiLine"] and _has_large_file(spark, [path])
    if (
        is_large_multiline
        and len(
            {tuple(reader.csv(group_paths[0]).columns) for group_paths, _ in groups}
        )
        > 1
    ):
        raise SchemaError(f"the files of {path} differ in their header")
    if table is not None:
        table.check_names(header)
        column_types = {name: table.columns.get(name, "string") for name in header}
    elif is_large_multiline:
        raw_df = load_csv(spark, [path], dict.fromkeys(header, "string"), **options)
        column_types = _infer_column_types(raw_df.drop("_metadata"))
    else:
        return reader.csv(path, inferSchema=True)
    return load_csv(spark, [path], column_types, **options).drop("_metadata")


def _has_large_file(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Check for an uncompressed file over the maximum partition size, using only the file listing."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    should_split = (F.col("length") > get_max_partition_bytes(spark)) & ~F.col(
        "path"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    return not files_df.filter(should_split).isEmpty()


def _infer_column_types(raw_df: DataFrame) -> dict[str, str]:
    """Run Spark's schema inference on a temporary CSV copy with line breaks replaced."""
    path = new_run_dir(raw_df.sparkSession)
    single_line_columns = [
        F.translate(quoted(name), "\r\n", "__").alias(name) for name in raw_df.columns
    ]
    write_csv(raw_df.select(*single_line_columns), path)
    reader = csv_reader(raw_df.sparkSession)
    return dict(reader.csv(path, inferSchema=True, multiLine=False).dtypes)
