"""Locations and column name mappings for a job's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

from leadoff.sources import files
from leadoff.sources.editions import resolve_current_output
from leadoff.sources.manifests import Manifest
from leadoff.sources.schemas import TableSchema

FORMATS = (".parquet", ".csv", ".json")


@dataclass(frozen=True)
class Feeds:
    """A data directory with per-table path overrides (`paths`) and header-to-column `renames`."""

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def of(cls, source: "Source") -> "Feeds":
        return source if isinstance(source, cls) else cls(source)

    def with_path(self, table: TableSchema, path: str) -> "Feeds":
        return replace(self, paths={**self.paths, table.name: path})

    def path(self, spark: SparkSession, table: TableSchema) -> str:
        """Return the table's path override, its entry in `folder`, or `folder` if that is a table.

        A path in a versioned directory resolves to the same table name in the current version.
        """
        if table.name in self.paths:
            return resolve_current_output(spark, self.paths[table.name].rstrip("/"))
        folder = self.folder.rstrip("/")
        if folder.endswith(FORMATS):
            return resolve_current_output(spark, folder)
        for suffix in FORMATS:
            if files.exists(spark, path := f"{folder}/{table.name}{suffix}"):
                return path
        if Manifest.latest(spark, folder).version:
            return folder
        raise FileNotFoundError(
            f"{folder} holds no {table.name} table ({', '.join(FORMATS)})"
        )

    def state(self, spark: SparkSession, table: TableSchema) -> str:
        """Return a fingerprint of the table's files and column renames."""
        renames = sorted(self.renames.get(table.name, {}).items())
        return f"{files.fingerprint_path(spark, self.path(spark, table))}, renaming {renames}"

    def column(self, table: TableSchema, header: str) -> str:
        """Map a header to a column via `renames`, then the schema, defaulting to the header."""
        return self.renames.get(table.name, {}).get(header) or table.column_for(header)


type Source = str | Feeds
