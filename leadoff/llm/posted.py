"""Parquet tables that tasks read directly from the shared directory, in full or by partition.

Each table is stored on disk once, whereas a shuffle would store a copy per task. Unlike a
broadcast, it never passes through a single process and does not need to fit in memory.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from leadoff.llm.frames import releasing_shuffles, share_package
from leadoff.sources import files
from leadoff.workspace import new_run_dir

_BATCH_ROWS = 256


@dataclass(frozen=True)
class PostedTable:
    """A fully written, immutable Parquet directory, so retried tasks read the same data."""

    uri: str

    @classmethod
    def of(cls, df: DataFrame, partition_col: str | None = None) -> "PostedTable":
        """Write `df`, optionally partitioned by an integer column for reading with `part`."""
        path = new_run_dir(df.sparkSession)
        with releasing_shuffles(df.sparkSession):
            (df.repartition(partition_col) if partition_col else df).write.parquet(
                path, partitionBy=partition_col
            )
        return cls(files.uri(df.sparkSession, path))

    def part(self, partition_col: str, value: int) -> pa.Table:
        """Read one partition, which must be non-empty. The result omits the partition column."""
        return pa.Table.from_batches(
            PostedTable(f"{self.uri}/{partition_col}={value}")._batches()
        )

    def blocks(self, block_bytes: int) -> Iterator[pa.Table]:
        """Yield all rows as tables, flushing once the buffered batches reach `block_bytes`."""
        buffer, buffer_bytes = [], 0
        for batch in self._batches():
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def _batches(self) -> Iterator[pa.RecordBatch]:
        filesystem, directory = _resolve_filesystem(self.uri)
        entries = filesystem.get_file_info(fs.FileSelector(directory))
        for path in sorted(
            entry.path for entry in entries if entry.extension == "parquet"
        ):
            with filesystem.open_input_file(path) as source:
                yield from pq.ParquetFile(source).iter_batches(
                    _BATCH_ROWS, use_threads=False
                )


def tasks_can_read_shared_folder(spark: SparkSession) -> bool:
    """Check whether a task can read the shared directory through Arrow.

    Arrow supports fewer filesystems than Spark.
    """
    share_package(spark)
    path = f"{new_run_dir(spark)}/probe"
    files.write_text(spark, path, "")
    uri = files.uri(spark, path)

    def check_access(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch({"found": [_is_readable(uri)]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_access, "found boolean")
        .collect()[0]
        .found
    )


def _is_readable(uri: str) -> bool:
    try:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.open_input_file(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
