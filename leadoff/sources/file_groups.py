"""Group a table's files so that each group can be read with a single schema.

Feed schemas drift between extracts: columns are added or dropped, and an integer column becomes a
double in any month with missing values. A multi-file Spark read requires one set of types, or one
header for CSV. Every file is therefore inspected on the executors, and each group is then read
with its own schema.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.sources.csv_files import csv_reader, group_files_by_header, load_csv
from leadoff.sources.files import literal_path
from leadoff.sources.schemas import ddl


class FileGroup(NamedTuple):
    """Files whose stored `columns` have matching types. In text formats, all types are string."""

    format: str
    paths: Sequence[str]
    columns: Mapping[str, str]
    options: Mapping[str, object]

    def read(self, spark: SparkSession, layout: Mapping[str, str]) -> DataFrame:
        if self.format == "csv":
            return load_csv(spark, self.paths, layout, **self.options)
        return spark.read.load(
            list(self.paths), self.format, ddl(layout), **self.options
        )


def group_csv_files(
    spark: SparkSession, paths: Sequence[str], **options
) -> list[FileGroup]:
    """Group CSV files by header and by whether they have line breaks in quoted fields."""
    header_groups = group_files_by_header(spark, paths)
    groups = []
    for group_paths, multi_line in header_groups or [(paths, True)]:
        group_paths = group_paths if len(header_groups) > 1 else paths
        read_options = {**options, "multiLine": multi_line}
        header = (
            csv_reader(spark).options(**read_options).csv(list(group_paths)).columns
        )
        groups.append(
            FileGroup("csv", group_paths, dict.fromkeys(header, "string"), read_options)
        )
    return groups


def group_parquet_files(
    spark: SparkSession, paths: Sequence[str], **options
) -> list[FileGroup]:
    """Return as few groups as the stored types allow. A file may lack some of its group's columns.

    Corrupt files are assigned to the first group, so only jobs that need their rows fail.
    """
    if (columns := _stored_columns(spark, paths, options)) is not None:
        return [FileGroup("parquet", paths, columns, options)]
    groups: list[FileGroup] = []
    for compatible_paths, columns in _split_by_compatible_schema(spark, paths, options):
        group = next(
            (
                candidate
                for candidate in groups
                if _are_schemas_compatible(candidate.columns, columns)
            ),
            None,
        )
        if group is None:
            groups.append(group := FileGroup("parquet", [], {}, options))
        group.paths.extend(compatible_paths)
        group.columns.update(columns)
    return groups


def _split_by_compatible_schema(
    spark: SparkSession, paths: Sequence[str], options: Mapping
) -> Iterator[tuple[list[str], dict[str, str]]]:
    """Yield all files in groups with compatible types, each with its merged schema.

    Files that only Spark can open are recursively bisected in name order until their footer schemas
    merge. The job count thus scales with the number of type changes, not the number of files.
    """

    def infer_schema(files: list[str]) -> dict[str, str] | None:
        try:
            return _stored_columns(spark, files, options)
        except AnalysisException:
            return {}

    def bisect_files(files: list[str]) -> Iterator[tuple[list[str], dict[str, str]]]:
        if (columns := infer_schema(files)) is not None or len(files) == 1:
            yield files, columns or {}
        else:
            yield from bisect_files(files[: len(files) // 2])
            yield from bisect_files(files[len(files) // 2 :])

    for files, has_same_schema in _group_by_footer_schema(spark, paths):
        yield from (
            [(files, infer_schema(files[:1]))]
            if has_same_schema
            else bisect_files(files)
        )


def _stored_columns(
    spark: SparkSession, paths: Sequence[str], options: Mapping
) -> dict[str, str] | None:
    """Return the merged schema of the files, or None if their types conflict."""
    reader = spark.read.options(mergeSchema=True, ignoreCorruptFiles=True, **options)
    try:
        return dict(reader.parquet(*paths).dtypes)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _are_schemas_compatible(left: Mapping[str, str], right: Mapping[str, str]) -> bool:
    columns = {*left.items(), *right.items()}
    return len(columns) == len({name.lower() for name, _ in columns})


def _group_by_footer_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[list[str], bool]]:
    """Return (paths, True) per footer schema, and (paths, False) for files Arrow cannot open."""

    def read_footer_schema(uri: str) -> str | None:
        try:
            fields = pq.read_metadata(re.sub("^s3a:", "s3:", uri)).schema
        except (OSError, pa.ArrowException):
            return None
        return repr(
            [
                (field.path, field.physical_type, str(field.logical_type))
                for field in fields
            ]
        )

    def read_footer_schemas(uris: pa.Array) -> pa.Array:
        return pa.array(map(read_footer_schema, uris.to_pylist()), pa.string())

    files_df = spark.read.load(list(paths), "binaryFile").select("_metadata.file_path")
    by_schema = files_df.groupBy(
        F.arrow_udf(read_footer_schemas, "string")("file_path")
    )
    groups = by_schema.agg(F.collect_list("file_path")).collect()
    return sorted(
        (sorted(map(literal_path, uris)), schema is not None) for schema, uris in groups
    )
