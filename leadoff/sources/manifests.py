"""Versioned manifests that list the data files in each snapshot of a merged table."""

import json
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from leadoff.sources import files


class FileStats(NamedTuple):
    """A file's row count, min and max of the table's first column, and schema index."""

    rows: int
    low: int | str
    high: int | str
    layout: int = 0


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. Version 0 means the table has not been written yet.

    `layouts` is the schema history, with the current schema last. `keys` is the directory holding
    the keys of the merge that produced this snapshot, if they were logged. Paths in `keys` and
    `files` are relative to the table directory.
    """

    version: int = 0
    files: dict[str, FileStats] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    layouts: list[dict[str, str]] = field(default_factory=list)
    keys: str | None = None

    @classmethod
    def latest(cls, spark: SparkSession, table_path: str) -> "Manifest":
        names = files.list_directory(spark, f"{table_path}/_manifests")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return cls.at(spark, table_path, max(versions)) if versions else cls()

    @classmethod
    def at(cls, spark: SparkSession, table_path: str, version: int) -> "Manifest":
        payload = json.loads(files.read_text(spark, _path(table_path, version)))
        file_stats = {
            name: FileStats(*stats) for name, stats in payload["files"].items()
        }
        return cls(**payload | {"version": version, "files": file_stats})

    def publish(self, spark: SparkSession, table_path: str) -> None:
        files.write_text_atomic(
            spark, _path(table_path, self.version), json.dumps(vars(self))
        )


def _path(table_path: str, version: int) -> str:
    return f"{table_path}/_manifests/{version:08d}.json"
