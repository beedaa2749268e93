"""Track which files of a feed a job has already ingested.

Arrival timestamps are not sufficient: a file may arrive late, or share its timestamp with a file
that was already read.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadoff.sources.feeds import Feeds, Source
from leadoff.sources.files import literal_path
from leadoff.sources.schemas import TableSchema, ddl
from leadoff.sources.tables import create_small_dataframe, resolve_table_paths
from leadoff.workspace import materialize

# Fingerprint of a row's source file, for change detection. Requires rows read directly from files.
FILE_STAMP = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_LEDGER_SCHEMA = {"file": "string", "stamp": "bigint"}
_MOST_PARTS = 16


class FileLedger:
    """Compare a snapshot of a feed's file listing with a persisted ledger of ingested files.

    The ledger is stored under `ledger_dir` in a few `parts`. A job commits the part names together
    with the rows derived from the files, so both update atomically. The listing and the ledger are
    compared with joins, and only the paths about to be read are collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        table: TableSchema,
        ledger_dir: str,
        parts: Sequence[str],
    ):
        self._spark = spark
        self._folder = ledger_dir
        self.parts = list(parts)
        _, paths = resolve_table_paths(spark, Feeds.of(source), table)
        files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        entries = files_df.selectExpr(
            "_metadata.file_path AS file", f"{FILE_STAMP} AS stamp"
        )
        self._present = materialize(entries)

    def new_files(self) -> list[str]:
        """Return the files that are not in the ledger or have changed since they were recorded."""
        return _collect_paths(self._unrecorded())

    def recorded_files(self) -> list[str]:
        return _collect_paths(self.entries())

    def has_lost_files(self) -> bool:
        """Return whether any recorded file has been modified or deleted."""
        return not self.entries().join(self._present, "stamp", "left_anti").isEmpty()

    def record(self) -> list[str]:
        """Write ledger entries for the new files and return the part names to commit."""
        entries = self._unrecorded()
        retained_parts = self.parts
        part_name = uuid4().hex
        if len(retained_parts) >= _MOST_PARTS:
            entries = entries.unionByName(self.entries())
            retained_parts = []
        entries.write.parquet(f"{self._folder}/{part_name}")
        self.parts = [*retained_parts, part_name]
        return self.parts

    def entries(self) -> DataFrame:
        """Return the path (`file`) and fingerprint (`stamp`) of every ingested file."""
        if not self.parts:
            return create_small_dataframe(self._spark, [], _LEDGER_SCHEMA)
        paths = [f"{self._folder}/{part_name}" for part_name in self.parts]
        return self._spark.read.schema(ddl(_LEDGER_SCHEMA)).parquet(*paths)

    def _unrecorded(self) -> DataFrame:
        if not self.parts:
            return self._present
        return self._present.join(self.entries(), "stamp", "left_anti")


def _collect_paths(entries: DataFrame) -> list[str]:
    return sorted(literal_path(uri) for (uri,) in entries.select("file").collect())
