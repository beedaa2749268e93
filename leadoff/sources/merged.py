"""A Parquet table that supports atomic upserts and stays readable if a write is interrupted."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.functions.conversions import merge_schemas
from leadoff.operators.columns import (
    conform_to_schema,
    quoted,
    unique_column_name,
    union_batches,
)
from leadoff.operators.joins import filter_by_keys
from leadoff.sources.manifests import FileStats, Manifest
from leadoff.sources.schemas import ddl
from leadoff.sources.tables import save_table, create_small_dataframe
from leadoff.workspace import materialize

ROWS_PER_FILE = 1_000_000
# A merge compacts a partition's small files (under a quarter full) once there are this many.
_SMALL_FILES = 64
# Below this many keys, files are pruned by individual key; otherwise by the keys' min/max range.
_LISTED_KEYS = 10_000


def month_partition(date_column: str) -> Column:
    """Return the usual yyyyMM partition value. New games and corrections span few recent months."""
    return F.year(date_column) * 100 + F.month(date_column)


class MergedTable:
    """A single-writer, copy-on-write table whose first column is its non-null leading key column.

    A merge rewrites only the files that contain its keys, then commits a manifest of the live
    files. The manifest also records the writer's progress, so data and progress update atomically.
    Files are never deleted. Each file holds a single value of `partition`, an integer expression
    with bounded cardinality.

    A merge may add columns or widen their types; older files keep their schema and are cast on
    read. With `logs_keys`, every merge also logs its keys, so downstream tables can update
    incrementally using `changed_keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition: Column,
        rows_per_file: int = ROWS_PER_FILE,
        logs_keys: bool = False,
    ):
        self.path = path
        self.spark = spark
        self._leading = next(iter(columns))
        self._partition = F.coalesce(partition, F.lit(0))
        self._rows_per_file = rows_per_file
        self._logs_keys = logs_keys
        self._manifest = Manifest.latest(spark, path)
        self._layouts = self._manifest.layouts or [dict(columns)]

    @property
    def columns(self) -> dict[str, str]:
        return self._layouts[-1]

    @property
    def progress(self) -> dict:
        return self._manifest.progress

    @property
    def version(self) -> int:
        """The number of committed merges."""
        return self._manifest.version

    def read(self) -> DataFrame:
        """Return a snapshot as of the last committed merge. Later merges do not affect it."""
        return self._read(self._manifest.files)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, skipping files that cannot contain them."""
        return filter_by_keys(self._read(self._near(keys)), keys)

    def changed_keys(self, columns: Sequence[str], since_version: int) -> DataFrame:
        """Return the distinct values of the key `columns` in all merges after `since_version`."""
        versions = range(since_version + 1, self.version + 1)
        key_logs = [
            Manifest.at(self.spark, self.path, version).keys for version in versions
        ]
        key_schema = {name: self.columns[name] for name in columns}
        if not all(key_logs):
            return self.read().select(*columns).distinct()
        paths = [f"{self.path}/{name}" for name in key_logs]
        return self.spark.read.load(paths, "parquet", ddl(key_schema)).distinct()

    def upsert(self, df: DataFrame, on: Sequence[str], **progress) -> None:
        """Insert the rows of `df`, replacing existing rows that match on the key columns `on`."""
        df = self._conform(df)
        self._replace(df.select(*on), df, progress)

    def replace(self, keys: DataFrame, df: DataFrame, **progress) -> None:
        """Replace all rows matching `keys` with `df`. Keys without new rows are deleted."""
        self._replace(keys, self._conform(df), progress)

    def accumulate(
        self,
        batch_df: DataFrame,
        on: Sequence[str],
        aggregate_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> DataFrame:
        """Aggregate a micro-batch into the table exactly once and return the batch's rows.

        `aggregate_fn` reduces rows with the table's schema to one row per key.
        """
        batch_df, last_batch_id = self._conform(batch_df), self.progress.get(
            "batch_id", -1
        )
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id}, ahead of the stream's checkpoint"
            )
        if batch_id > last_batch_id:
            self.merge(
                batch_df.select(*on),
                lambda existing_df: self._in_few_files(
                    aggregate_fn(existing_df.unionByName(batch_df))
                ),
                batch_id=batch_id,
            )
        return batch_df

    def merge(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        schema_updates: Mapping[str, str] | None = None,
        **progress,
    ) -> DataFrame:
        """Rewrite the files that contain any of `keys` and return the rows written.

        `merge_fn` receives the rows of those files and returns their replacement. Both its input
        and the returned rows use the table schema merged with `schema_updates`.
        """
        version = self.version + 1
        columns = merge_schemas([self.columns, schema_updates or {}])
        self._check_widening(columns)
        schemas = (
            self._layouts if columns == self.columns else [*self._layouts, columns]
        )
        commit_id = f"{version:08d}-{uuid4().hex}"
        key_log = f"keys/{commit_id}" if self._logs_keys else None
        if key_log:
            keys = save_table(keys, f"{self.path}/{key_log}")

        files_to_rewrite = self._holders(keys) | self._crumbs()
        merged_df = conform_to_schema(
            merge_fn(self._read(files_to_rewrite, columns)), columns
        )
        new_files = self._write(merged_df, f"data/{commit_id}", layout=len(schemas) - 1)
        retained_files = {
            name: stats
            for name, stats in self._manifest.files.items()
            if name not in files_to_rewrite
        }
        manifest = Manifest(
            version, retained_files | new_files, progress, schemas, key_log
        )
        manifest.publish(self.spark, self.path)
        self._manifest, self._layouts = manifest, schemas
        return self._read(new_files)

    def live_files(self) -> list[str]:
        """Return the files in the current snapshot. Other files under `data` may be expired."""
        return sorted(f"{self.path}/{name}" for name in self._manifest.files)

    def _check_widening(self, columns: Mapping[str, str]) -> None:
        """Fail now, not on every later read, if a stored bigint cannot widen exactly to double."""
        type_changes = {
            name: (dtype, columns[name]) for name, dtype in self.columns.items()
        }
        widened_columns = {
            name: "double"
            for name, dtypes in type_changes.items()
            if dtypes == ("bigint", "double")
        }
        if widened_columns:
            existing_df = self._read(self._manifest.files, widened_columns)
            existing_df.select(
                *[F.max(quoted(name)) for name in widened_columns]
            ).first()

    def _near(self, keys: DataFrame) -> list[str]:
        """Return the files whose min/max range for the leading column overlaps `keys`."""
        file_stats = self._manifest.files.items()
        if not file_stats:
            return []
        key_values = sorted(
            row[0] for row in keys.select(self._leading).distinct().take(_LISTED_KEYS)
        )
        if len(key_values) == _LISTED_KEYS:
            min_key, max_key = keys.agg(
                F.min(self._leading), F.max(self._leading)
            ).first()
            return [
                name
                for name, stats in file_stats
                if stats.low <= max_key and min_key <= stats.high
            ]
        return [
            name
            for name, stats in file_stats
            if bisect_left(key_values, stats.low) < bisect_right(key_values, stats.high)
        ]

    def _holders(self, keys: DataFrame) -> set[str]:
        """Return the files that contain any of `keys`."""
        if not (candidate_files := self._near(keys)):
            return set()
        key_schema = {name: self.columns[name] for name in keys.columns}
        file_keys_df = (
            self._scan(candidate_files, key_schema)
            .select("*", _file_path_column())
            .distinct()
        )
        matched_files_df = filter_by_keys(file_keys_df, keys).select("file").distinct()
        return {_to_relative_path(path) for (path,) in matched_files_df.collect()}

    def _crumbs(self) -> set[str]:
        small_files = defaultdict(set)
        for name, stats in self._manifest.files.items():
            if stats.rows < self._rows_per_file / 4:
                small_files[name.split("/")[-2]].add(name)
        return {
            name
            for names in small_files.values()
            if len(names) >= _SMALL_FILES
            for name in names
        }

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema and materialize it in the table's Spark session.

        Streaming micro-batches arrive in a separate session with adaptive query execution disabled.
        """
        return materialize(
            self._read(()).unionByName(conform_to_schema(df, self.columns))
        )

    def _replace(self, keys: DataFrame, df: DataFrame, progress: dict) -> None:
        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            return self._in_few_files(
                filter_by_keys(existing_df, keys, "left_anti").unionByName(df)
            )

        self.merge(keys, replace_matching_rows, **progress)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        partition_column = unique_column_name(df, "part")
        return df.withColumn(partition_column, self._partition).hint(
            "rebalance", partition_column
        )

    def _read(
        self, relative_paths: Collection[str], columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        columns, files_by_schema = columns or self.columns, defaultdict(list)
        if not relative_paths:
            return create_small_dataframe(self.spark, [], columns)
        for path in relative_paths:
            files_by_schema[self._manifest.files[path].layout].append(path)
        scans = (
            self._scan(paths, self._layouts[schema_index])
            for schema_index, paths in files_by_schema.items()
        )
        return union_batches(conform_to_schema(df, columns) for df in scans)

    def _scan(
        self, relative_paths: Collection[str], layout: Mapping[str, str]
    ) -> DataFrame:
        paths = [f"{self.path}/{path}" for path in sorted(relative_paths)]
        return self.spark.read.schema(ddl(layout)).parquet(*paths)

    def _write(
        self, df: DataFrame, output_dir: str, layout: int
    ) -> dict[str, FileStats]:
        partition_column = unique_column_name(df, "part")
        sorted_df = df.withColumn(
            partition_column, self._partition
        ).sortWithinPartitions(partition_column, self._leading)
        writer = sorted_df.write.partitionBy(partition_column).option(
            "maxRecordsPerFile", self._rows_per_file
        )
        writer.parquet(f"{self.path}/{output_dir}")
        leading_key_df = self._scan(
            [output_dir], {self._leading: self.columns[self._leading]}
        )
        stats_df = _compute_file_stats(leading_key_df, self._leading)
        return {
            _to_relative_path(path): FileStats(*stats, layout)
            for path, *stats in stats_df.collect()
        }


def _compute_file_stats(df: DataFrame, column: str) -> DataFrame:
    """Return the path, row count, and min and max of `column` for each scanned file.

    Rows are grouped by a hash of the path, because the full path is too long to be an efficient
    grouping key. Only the first row of each file carries the path itself.
    """
    path = F.col("_metadata.file_path")
    is_first_row = F.col("_metadata.row_index") == 0
    partial_stats = df.groupBy(
        F.xxhash64(path).alias("file"), F.when(is_first_row, path).alias("path")
    ).agg(
        F.count("*").alias("size"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    aggregations = F.max("path"), F.sum("size"), F.min("low"), F.max("high")
    return partial_stats.groupBy("file").agg(*aggregations).drop("file")


def _file_path_column() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _to_relative_path(path: str) -> str:
    return path[path.rindex("/data/") + 1 :]
