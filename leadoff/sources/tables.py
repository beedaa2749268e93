"""Table I/O. Inputs are read with their declared schema from Parquet, CSV or JSON Lines."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadoff.functions.conversions import INTEGER_TYPES, cast_sql, infer_type_sql
from leadoff.operators.columns import nan_to_null, quoted, union_batches
from leadoff.sources import files, layouts
from leadoff.sources.feeds import FORMATS, Feeds, Source
from leadoff.sources.file_groups import FileGroup, group_csv_files, group_parquet_files
from leadoff.sources.manifests import Manifest
from leadoff.sources.schemas import SchemaError, TableSchema, ddl, is_readable_as


def read_table(
    spark: SparkSession,
    source: Source,
    table: TableSchema,
    extras: bool = False,
    marks: Sequence[str] = (),
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read the declared columns, failing fast if any file lacks a required one.

    A column's type may differ between files. Declared columns are cast to their declared types,
    and a lossy cast fails the job. With `extras`, undeclared columns are appended using their
    common type across files, and Parquet may also store declared numeric columns as strings.

    A path without a format suffix is a merged table or plain Parquet. `marks` are SQL expressions
    for additional columns and may reference `_metadata`. `only` limits the read to the given files.
    """
    feeds = Feeds.of(source)
    table_path, paths = resolve_table_paths(spark, feeds, table)
    options = {}
    if paths == [table_path] and files.is_directory(spark, table_path):
        # Preserve partition columns even when reading individual files.
        options["basePath"] = table_path
    paths_by_format = defaultdict(list)
    for path in paths if only is None else only:
        paths_by_format[
            _detect_format(path) or _detect_format(table_path) or ".parquet"
        ].append(path)

    dfs = [
        mapping.read(spark, marks)
        for suffix, format_paths in paths_by_format.items()
        for mapping in _COLUMN_RESOLVERS[suffix](
            spark, feeds, table, format_paths, extras, options
        )
    ]
    if not dfs:
        return create_small_dataframe(spark, [], table.columns)
    return nan_to_null(union_batches(dfs), table.measured)


def resolve_table_paths(
    spark: SparkSession, feeds: Feeds, table: TableSchema
) -> tuple[str, list[str]]:
    """Return the table path and the paths to read: that path, or a merged table's current files."""
    path = feeds.path(spark, table)
    if (
        not path.endswith(FORMATS)
        and (manifest := Manifest.latest(spark, path)).version
    ):
        return path, [f"{path}/{name}" for name in manifest.files]
    return path, [path]


def stream_table(
    spark: SparkSession, source: Source, table: TableSchema, files_per_batch: int
) -> DataFrame:
    """Stream a table's Parquet files as they arrive. Declared columns must have consistent types.

    Existing files are validated up front. A later file fails the stream if it lacks a required
    column that the stream uses; once that file is fixed, a restart ingests it.
    """
    feeds = Feeds.of(source)
    path = feeds.path(spark, table)
    mapping, *other_mappings = _resolve_parquet_columns(
        spark, feeds, table, [path], extras=False, options={}
    )
    if any(other.required != mapping.required for other in other_mappings):
        raise SchemaError(
            f"a stream cannot follow {path}, whose files differ in their types"
        )
    if files.is_file(spark, path):
        # File streams require a directory or glob, so wrap a single file name in a glob.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    read_schema = layouts.build_sentinel_schema(mapping.layout, mapping.required)
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    validated_df = layouts.guard_missing_columns(reader.parquet(path), mapping.required)
    return nan_to_null(mapping.declared(validated_df), table.measured)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return the saved copy.

    Unlike a checkpoint, which inherits a size estimate, the copy gives the planner its actual size.
    """
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids starting Python workers."""
    rows = list(rows)
    arrays = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(arrays), ddl(columns)).coalesce(1)


class _ColumnMapping:
    """Maps a file group's stored headers and types to a table's declared schema."""

    def __init__(
        self, feeds: Feeds, table: TableSchema, group: FileGroup, extras: bool
    ):
        self._table = table
        self._group = group
        stored_types = group.columns
        self._headers = {feeds.column(table, header): header for header in stored_types}
        if duplicates := sorted(set(stored_types) - set(self._headers.values())):
            raise SchemaError(
                f"{table.name} has another column for each of: {', '.join(duplicates)}"
            )
        table.check_names(self._headers)
        if group.format == "parquet":
            table.check_types(
                {name: stored_types[header] for name, header in self._headers.items()},
                extras,
            )
        self._extras = [
            name for name in self._headers if extras and name not in table.columns
        ]
        # The read schema. CSV is parsed by position, so its schema must include every column.
        self.layout = {
            header: self._read_type(stored_types[header], table.columns.get(name))
            for name, header in self._headers.items()
            if extras or name in table.columns or group.format == "csv"
        }
        self.required = {
            self._headers[n]: self.layout[self._headers[n]] for n in table.required
        }

    def read(self, spark: SparkSession, marks: Sequence[str]) -> DataFrame:
        df = self._group.read(spark, self.layout)
        if self._group.format == "csv" and self._extras:
            headers = [self._headers[name] for name in self._extras]
            dtypes = df.selectExpr(
                *[infer_type_sql(quoted(header)) for header in headers]
            ).first()
            casts = {
                header: df[quoted(header)].try_cast(dtype)
                for header, dtype in zip(headers, dtypes)
            }
            df = df.withColumns(casts)
        return self.declared(df, marks)

    def declared(self, df: DataFrame, marks: Sequence[str] = ()) -> DataFrame:
        exprs = {name: f"null::{dtype}" for name, dtype in self._table.columns.items()}
        for name, dtype in self._table.columns.items():
            if header := self._headers.get(name):
                exprs[name] = cast_sql(quoted(header), self.layout[header], dtype, name)
        exprs |= {name: quoted(self._headers[name]) for name in self._extras}
        aliased_exprs = [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
        return df.selectExpr(*aliased_exprs, *marks)

    def _read_type(self, stored_type: str, declared_type: str | None) -> str:
        """Return the declared type if the reader converts losslessly, otherwise the stored type."""
        if declared_type is None:
            return stored_type
        if self._group.format == "parquet":
            return (
                declared_type
                if is_readable_as(stored_type, declared_type)
                else stored_type
            )
        if self._group.format == "csv" and declared_type == "double":
            # Other tools write nan and inf, which the CSV parser rejects.
            return "string"
        return "string" if declared_type in INTEGER_TYPES else declared_type


def _resolve_parquet_columns(
    spark: SparkSession,
    feeds: Feeds,
    table: TableSchema,
    paths: list[str],
    extras: bool,
    options: dict,
) -> list[_ColumnMapping]:
    mappings = []
    for group in group_parquet_files(spark, paths, **options):
        mappings.append(mapping := _ColumnMapping(feeds, table, group, extras))
        if len(group.paths) > 1 or not files.is_file(spark, group.paths[0]):
            layouts.check_parquet_files(spark, group.paths, mapping.required, **options)
    return mappings


def _resolve_csv_columns(
    spark: SparkSession,
    feeds: Feeds,
    table: TableSchema,
    paths: list[str],
    extras: bool,
    options: dict,
) -> list[_ColumnMapping]:
    return [
        _ColumnMapping(feeds, table, group, extras)
        for group in group_csv_files(spark, paths, **options)
    ]


def _resolve_json_columns(
    spark: SparkSession,
    feeds: Feeds,
    table: TableSchema,
    paths: list[str],
    extras: bool,
    options: dict,
) -> list[_ColumnMapping]:
    key_sets = layouts.collect_json_key_sets(spark, paths)
    options = {**options, "mode": "FAILFAST"}
    stored_types = {
        key: "string" for keys in key_sets.values() for key in keys
    } or dict(table.columns)
    if extras:
        stored_types |= spark.read.options(**options).json(paths).dtypes
    mapping = _ColumnMapping(
        feeds, table, FileGroup("json", paths, stored_types, options), extras
    )
    layouts.check_json_files(key_sets, mapping.required)
    return [mapping]


def _detect_format(path: str) -> str | None:
    return next(
        (suffix for suffix in PurePosixPath(path).suffixes[::-1] if suffix in FORMATS),
        None,
    )


_COLUMN_RESOLVERS = {
    ".parquet": _resolve_parquet_columns,
    ".csv": _resolve_csv_columns,
    ".json": _resolve_json_columns,
}
