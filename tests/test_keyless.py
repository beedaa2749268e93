"""Tests for training files without key columns and parallel reads of a single CSV file."""

import numpy as np
import pyarrow as pa
import pyarrow.csv as pv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from leadoff.models.boosting import Boosting
from leadoff.models.samples import Samples
from leadoff.models.trees import Forest
from leadoff.operators.splits import split_stratified
from leadoff.sources.csv_files import csv_reader, group_files_by_header, read_csv
from leadoff.sources.schemas import PREDICTORS, TRAINING_HALVES
from tests.support import assert_same_rows, read_arrow_table, values

# Small ensembles exercise the same code paths as the full-size defaults.
FAST_BOOSTING = Boosting(rounds=1, depth=2, min_leaf_rows=5, feature_share=1)
SMALL_FOREST = Forest(trees=5, min_leaf_rows=5)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}
# Column names used internally during training.
COLLIDING_COLUMNS = (
    "weight",
    "fold",
    "split",
    "row_no",
    "game_pk",
    "team",
    "sample_id",
    "_draw",
    "p_run",
)


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def write_halves_csv(directory, table: pa.Table) -> str:
    pv.write_csv(table, directory / "halves.csv")
    return str(directory / "halves.csv")


@pytest.fixture(scope="module")
def keyless(tiny) -> pa.Table:
    """An odd number of keyless half-innings, with one predictor using the provider's header."""
    halves = read_arrow_table(tiny, TRAINING_HALVES).select(
        [*PREDICTORS[:-1], "pitcher", "label"]
    )[:201]
    is_home_team = read_arrow_table(tiny, TRAINING_HALVES)["is_home_team"][:201].cast(
        pa.bool_()
    )
    renamed = halves.rename_columns({"k_per9_season": "K/9_season"})
    return renamed.append_column("is_home_team", is_home_team)


def test_parallel_csv_read_matches_unsplit_read(spark, configured, tmp_path):
    notes = [
        "a,b",
        '"',
        '5" of rain',
        " padded ",
        "",
        None,
        "# no comment",
        "ends in \\",
    ]
    path = write_halves_csv(
        tmp_path, pa.table({"id": range(2_000), "note": notes * 250})
    )
    with configured(SMALL_SPLITS_CONF):
        assert count_nonempty_partitions(read_csv(spark, path)) > 5
        assert_same_rows(
            read_csv(spark, path), csv_reader(spark).csv(path, inferSchema=True)
        )


@pytest.mark.parametrize(
    ("record", "spans_lines"),
    [
        ('"a ""b"", c",5" of rain,x', False),
        (f'"{"long " * 50_000}",b,c', False),
        ('a,"two\nlines",c', True),
        ('a,"bare\rreturn",c', True),
        ('5" of rain,"two\nlines",6" of snow', True),
    ],
    ids=range(5),
)
def test_detects_multiline_csv_records(
    spark, configured, tmp_path, record, spans_lines
):
    path = tmp_path / "notes.csv"
    path.write_bytes("\n".join(["a,b,c", *["1,2,3"] * 2_000, record, "4,5,6"]).encode())
    with configured(SMALL_SPLITS_CONF):
        assert [
            is_multiline
            for _, is_multiline in group_files_by_header(spark, [str(path)])
        ] == [spans_lines]
        assert len(read_csv(spark, str(path)).collect()) == 2_002


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_sample_ids_game_pairing_and_holdout_are_independent_of_partitioning(
    spark, configured, tmp_path, suffix
):
    row_numbers = np.arange(1, 3_002)
    table = pa.table(
        {"pitcher": row_numbers, "label": row_numbers % 3 // 2, "x": row_numbers % 7}
    )
    input_dir = tmp_path / f"halves.{suffix}"
    input_dir.mkdir()
    for name, part in (("a", table[:301]), ("b", table[301:])):
        if suffix == "csv":
            pv.write_csv(part, input_dir / f"{name}.csv")
        else:
            pq.write_table(part, input_dir / f"{name}.parquet", row_group_size=100)

    def read_samples() -> tuple[int, list[tuple]]:
        samples = Samples.read(spark, str(input_dir), "*")
        split_df = split_stratified(samples.rows, ["sample_id"])
        columns = "sample_id", "pitcher", "game_pk", "inning_topbot", "split"
        return count_nonempty_partitions(samples.rows), values(split_df, *columns)

    baseline_partitions, baseline_rows = read_samples()
    with configured(SMALL_SPLITS_CONF):
        small_split_partitions, small_split_rows = read_samples()
    assert (
        small_split_partitions > 2 * baseline_partitions
        and small_split_rows == baseline_rows
    )
    sides = ["Bot", "Top"]
    assert [row[:4] for row in baseline_rows] == [
        (n, n, (n + 1) // 2, sides[n % 2]) for n in row_numbers
    ]
