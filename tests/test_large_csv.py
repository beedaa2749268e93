"""Tests for reading large multiline CSV files, compared with Spark's single-task reader."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from leadoff.operators.ordering import FILE_POSITION_SQL, number_in_file_order
from leadoff.sources.csv_files import csv_reader, read_csv
from leadoff.sources.deliveries import FILE_STAMP
from leadoff.sources.schemas import SchemaError, TableSchema
from leadoff.sources.tables import read_table

NOTES = TableSchema("notes", {"id": "int", "note": "string", "remark": "string"})
# Synthetic text fragments, some of which resemble field delimiters or complete records.
CSV_EDGE_CASE_FRAGMENTS = [
    "\n",
    "\n\n",
    '"',
    '""',
    ",",
    '",',
    ',"',
    "1,a,b\n",
    "id,note,remark\n",
    " é ",
    "\\",
]


@pytest.fixture(autouse=True)
def small_splits(configured, many_partitions):
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(split_conf):
        yield


def make_note_rows(start_id: int, count: int) -> list[tuple]:
    """Generate rows of edge-case text, including one note that spans several input splits."""
    rng = random.Random(start_id)
    rows = [
        (
            row_id,
            *[
                "".join(rng.choices(CSV_EDGE_CASE_FRAGMENTS, k=rng.randint(1, 5)))
                for _ in range(2)
            ],
        )
        for row_id in range(start_id, start_id + count)
    ]
    rows[count // 2] = (start_id + count // 2, "7,plain,line\n" * 500, "long")
    return rows


def write(path, rows, line_end: str = "\n", header=tuple(NOTES.columns)) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline=line_end) as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def test_parallel_read_matches_single_task_rows_and_inferred_schema(spark, tmp_path):
    path = write(tmp_path / "notes.csv", make_note_rows(1, 300))
    with open(path, "a") as file:
        file.write('\n301,5" of rain,"bare\rreturn"\n302,,""\n303,6" of snow,"no\nend"')
    actual_df = read_csv(spark, path)
    expected_df = csv_reader(spark).csv(path, inferSchema=True)
    assert actual_df.dtypes == expected_df.dtypes == list(NOTES.columns.items())
    assert (
        sorted(actual_df.collect()) == expected_df.collect()
        and actual_df.count() == 303
    )
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 2


def test_mixed_line_endings_preserve_row_order_file_metadata_and_partition_values(
    spark, tmp_path
):
    table_dir = tmp_path / "notes.csv"
    april_rows = make_note_rows(1, 150)
    may_rows = make_note_rows(151, 150)
    write(table_dir / "month=4" / "a.csv", april_rows)
    write(table_dir / "month=5" / "b.csv", may_rows, "\r\n")
    metadata_exprs = [FILE_POSITION_SQL, f"{FILE_STAMP} AS stamp"]
    df = read_table(spark, str(table_dir), NOTES, extras=True, marks=metadata_exprs)
    actual = sorted(number_in_file_order(df, "position").collect())
    assert [row[:3] for row in actual] == april_rows + may_rows
    assert [row.position for row in actual] == list(range(1, 301))
    assert [row.month for row in actual] == [4] * 150 + [5] * 150
    expected_stamps = (
        spark.read.load(str(table_dir), "binaryFile").selectExpr(FILE_STAMP).collect()
    )
    assert {(row.stamp,) for row in actual} == set(expected_stamps)


def test_malformed_record_or_header_mismatch_raises(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", [*make_note_rows(1, 20), (21, "too", "many", "fields")]
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, path, NOTES).collect()
    write(tmp_path / "b.csv", [(22, "a", "b")], header=("id", "remark", "note"))
    with pytest.raises(SchemaError, match="differ in their header"):
        read_csv(spark, str(tmp_path), NOTES)


def test_cr_line_endings_require_explicit_line_end(spark, tmp_path):
    rows = [(row_id, "two\rlines", "x") for row_id in range(300)]
    path = write(tmp_path / "notes.csv", rows, "\r")
    with pytest.raises(Exception, match="give the line end"):
        read_csv(spark, path, NOTES)
    assert sorted(read_csv(spark, path, NOTES, line_end="\r").collect()) == rows
