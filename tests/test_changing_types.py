"""Schema evolution: added, dropped or retyped columns are ingested losslessly or rejected."""

import datetime as dt
import itertools
import json
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pyarrow.csv as pv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadoff.functions.conversions import common_type, infer_type_sql
from leadoff.operators.columns import conform_to_schema, union_batches
from leadoff.plans.backfill import pitch_backfill
from leadoff.plans.form import half_inning_labels
from leadoff.plans.ingest import (
    changing_schema_merge,
    current_pitches,
    pitch_corrections_upsert,
    pitch_csv_roundtrip,
    pitch_validation,
    wide_feed_ingest,
)
from leadoff.sources.deliveries import FileLedger
from leadoff.sources.feeds import Feeds
from leadoff.sources.schemas import PARK_FACTORS, PITCHES, TEAMS, SchemaError
from leadoff.sources.tables import read_table
from tests.support import (
    NAN,
    make_arrow_table,
    parse_date,
    parse_utc_timestamp,
    append_rows,
    make_pitch,
    read_arrow_table,
    values,
)

LATE_TIMESTAMP = parse_utc_timestamp("2025-05-10T07:00")


def make_pitch_batch(*rows: dict, **columns) -> pa.Table:
    """Build a pitch table, adding extra columns or replacing declared ones with another type."""
    table = make_arrow_table(PITCHES, rows)
    table = table.drop_columns([name for name in columns if name in table.column_names])
    return reduce(
        lambda acc, name: acc.append_column(name, pa.array(columns[name])),
        columns,
        table,
    )


def write_input_file(base_dir: Path, name: str, table: pa.Table) -> None:
    path = base_dir / "landing" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    (pv.write_csv if path.suffix == ".csv" else pq.write_table)(table, path)


def merge(spark, base_dir: Path):
    return changing_schema_merge(
        spark, str(base_dir / "landing"), str(base_dir / "store")
    )


def cast_values(spark, column, dtype: str) -> list:
    df = spark.createDataFrame(pa.table({"it's": column})).coalesce(1)
    return [value for (value,) in conform_to_schema(df, {"it's": dtype}).collect()]


PITCH_BATCHES = [
    make_pitch_batch(
        make_pitch(pitch_seq=1),
        make_pitch(pitch_seq=4),
        spin=[7, 8],
        tag=[7, 8],
        only_here=[True, False],
    ),
    make_pitch_batch(
        make_pitch(pitch_seq=2),
        runs=[NAN],
        inning=[1.0],
        spin=[7.5],
        tag=[0.25],
        des=[NAN],
    ),
    make_pitch_batch(
        make_pitch(pitch_seq=3),
        make_pitch(pitch_seq=4, landed_at=LATE_TIMESTAMP),
        tag=["007", "high"],
    ),
]
EXPECTED_MERGED_ROWS = [
    (1, 0, 7.0, "7"),
    (2, None, 7.5, "0.25"),
    (3, 0, None, "007"),
    (4, 0, None, "high"),
]


def test_common_type_is_order_independent():
    dtypes = ("void", "int", "bigint", "float", "double", "boolean", "date", "string")
    for triple in itertools.combinations_with_replacement(dtypes, 3):
        assert (
            len(
                {reduce(common_type, order) for order in itertools.permutations(triple)}
            )
            == 1
        )


def test_double_to_string_stays_decimal_around_scientific_notation_thresholds(spark):
    strings = ["0.000999", "0.001", "0.0010001", "0.002", "9999999.999", "10000000.001"]
    strings += [f"-{text}" for text in strings]
    assert cast_values(spark, [float(text) for text in strings], "string") == strings


def test_cast_to_string_uses_canonical_format(spark):
    numbers = [7.0, -0.25, 1e-4, 12345678.5, 1e15, 0.1 + 0.2, 1e300, 1e-30, NAN, None]
    assert cast_values(spark, numbers, "string") == [
        *(
            "7",
            "-0.25",
            "0.0001",
            "12345678.5",
            "1000000000000000",
            "0.30000000000000004",
        ),
        *("1.0E300", "1.0E-30", None, None),
    ]
    assert cast_values(spark, [LATE_TIMESTAMP], "string") == ["2025-05-10 07:00:00Z"]
    assert cast_values(spark, [[1, 2]], "string") == ["[1,2]"]


def test_lossless_casts_succeed(spark):
    assert cast_values(spark, [7.0, NAN, None], "int") == [7, None, None]
    assert cast_values(spark, ["7", "7.0", "True", "nan", ""], "int") == [
        7,
        7,
        1,
        None,
        None,
    ]
    assert cast_values(spark, [2**53, -(2**60)], "double") == [2.0**53, -(2.0**60)]
    assert cast_values(spark, [dt.datetime(2024, 5, 4)], "date") == [
        parse_date("2024-05-04")
    ]


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        *[(value, "int") for value in (1.5, 2**31, float("inf"), "high", "1.5")],
        *[(value, "double") for value in (2**53 + 1, 2**63 - 1)],
        (dt.datetime(2024, 5, 4, 12), "date"),
    ],
)
def test_lossy_cast_raises_with_column_name(spark, configured, value, kind):
    with configured({"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(
            PySparkException, match=f"column it's cannot be kept exactly as {kind}"
        ):
            cast_values(spark, [value], kind)


def test_union_preserves_leading_zeros_and_ignores_column_name_case(spark):
    batches = [
        spark.sql(f"SELECT {sql}") for sql in ("7 tag, 1 n", "'007' TAG, 0.5D n")
    ]
    assert values(union_batches(batches), "tag", "n") == [("007", 0.5), ("7", 1.0)]


def test_jobs_read_directory_with_mixed_file_schemas(spark, tiny, tmp_path):
    for batch in PITCH_BATCHES:
        append_rows(tmp_path / "a feed", PITCHES, batch)
    feeds = Feeds(tiny, {"pitches": f"{tmp_path}/a feed/pitches.parquet"})
    output_dir = tmp_path / "out"
    columns = ("pitch_seq", "runs", "spin", "tag")
    expected = [*EXPECTED_MERGED_ROWS, (4, 0, 8.0, "8")]

    months = pitch_backfill(
        spark,
        feeds,
        str(output_dir),
        parse_date("2024-05-01"),
        parse_date("2024-05-31"),
    )
    assert values(months, "status", "n_rows") == [("loaded", 5)]
    assert (
        values(spark.read.parquet(f"{output_dir}/pitches_by_month.parquet"), *columns)
        == expected
    )
    assert values(pitch_validation(spark, feeds), "pitch_seq", "reasons") == [
        (2, "runs")
    ]
    assert values(pitch_csv_roundtrip(spark, feeds), *columns) == expected
    assert values(wide_feed_ingest(spark, feeds), *columns) == expected
    file_paths = sorted(map(str, (tmp_path / "a feed" / "pitches.parquet").iterdir()))
    assert values(wide_feed_ingest(spark, tiny, file_paths), *columns) == expected
    assert values(half_inning_labels(spark, feeds), "label") == [(0,)]


def test_partition_columns_are_preserved_when_files_are_read_in_groups(spark, tmp_path):
    for batch in PITCH_BATCHES:
        pq.write_to_dataset(batch, tmp_path / "pitches.parquet", ["game_date"])
    pitches = read_table(spark, str(tmp_path), PITCHES)
    assert values(pitches, "game_date") == [(parse_date("2024-05-04"),)] * 5


def test_failed_ingest_preserves_previous_outputs(spark, tiny, tmp_path):
    def ingest(batch: pa.Table):
        path = f"{append_rows(tmp_path, PITCHES, batch)}/pitches.parquet"
        return wide_feed_ingest(spark, tiny, [path], output_dir=str(tmp_path / "out"))

    previous_df = ingest(PITCH_BATCHES[0])
    with pytest.raises(PySparkException, match="column runs"):
        ingest(make_pitch_batch(make_pitch(), runs=["high"]))
    output_feeds = Feeds(tiny, {"pitches": f"{tmp_path}/out/pitches_by_month.parquet"})
    assert read_table(spark, output_feeds, PITCHES).count() == previous_df.count() == 2


def test_duplicate_team_abbreviation_does_not_fan_out_join(spark, tiny, tmp_path):
    first_park, second_park, *_ = read_arrow_table(tiny, PARK_FACTORS).to_pylist()
    teams = [
        {"team_id": team_id, "team_abbr": "HOM", "park_id": park["park_id"]}
        for team_id, park in ((9, second_park), (3, first_park))
    ]
    append_rows(tmp_path, TEAMS, teams)
    append_rows(tmp_path, PARK_FACTORS, [first_park, second_park])
    df = wide_feed_ingest(spark, append_rows(tmp_path, PITCHES, [make_pitch()]))
    assert values(df, "park_id") == [(first_park["park_id"],)]


@pytest.mark.parametrize("runs", [["0", "1", "2"], ["2", "10", "0"], ["012"]])
def test_merge_is_independent_of_batch_order(spark, tmp_path, runs):
    for run_index, run in enumerate(runs):
        for batch_index in run:
            write_input_file(
                tmp_path,
                f"pull [{run_index}]/{batch_index}.parquet",
                PITCH_BATCHES[int(batch_index)],
            )
        merged_df = merge(spark, tmp_path)
    extra_columns = {"spin": "double", "tag": "string", "only_here": "boolean"}
    assert dict(merged_df.dtypes) == {**PITCHES.columns, **extra_columns}
    assert values(merged_df, "pitch_seq", "runs", "spin", "tag") == EXPECTED_MERGED_ROWS
    assert values(merged_df.filter("only_here IS NOT NULL"), "pitch_seq") == [(1,)]
    reloaded_df = read_table(
        spark, f"{tmp_path}/store/current_pitches", PITCHES, extras=True
    )
    assert (
        values(reloaded_df, "pitch_seq", "runs", "spin", "tag") == EXPECTED_MERGED_ROWS
    )


def test_type_widening_rewrites_no_files_and_rejected_batch_is_not_committed(
    spark, tmp_path
):
    write_input_file(
        tmp_path,
        "0.parquet",
        make_pitch_batch(make_pitch(), code=[7], serial=[2**53 + 1]),
    )
    merge(spark, tmp_path)
    (original_file,) = current_pitches(spark, f"{tmp_path}/store").live_files()
    for batch, error, message in (
        (
            make_pitch_batch(make_pitch(game_pk=2), serial=[0.5]),
            PySparkException,
            "column serial",
        ),
        (
            make_pitch_batch(make_pitch(game_pk=2), runs=[0.5]),
            PySparkException,
            "column runs",
        ),
        (
            make_pitch_batch(make_pitch(game_pk=2), runs=[parse_date("2024-05-04")]),
            SchemaError,
            "runs is date",
        ),
        (
            make_pitch_batch(make_pitch(game_pk=2)).drop_columns("runs"),
            SchemaError,
            "required columns: runs",
        ),
    ):
        write_input_file(tmp_path, "1.parquet", batch)
        with pytest.raises(error, match=message):
            merge(spark, tmp_path)
        assert current_pitches(spark, f"{tmp_path}/store").version == 1

    write_input_file(
        tmp_path,
        "1.parquet",
        make_pitch_batch(make_pitch(game_pk=2), code=["x"], runs=["1"], des=[None]),
    )
    actual = values(merge(spark, tmp_path), "code", "serial", "runs")
    assert actual == [("7", 2**53 + 1, 0), ("x", None, 1)]
    assert original_file in current_pitches(spark, f"{tmp_path}/store").live_files()


def test_merges_csv_batches_with_different_headers_and_integral_floats(spark, tmp_path):
    write_input_file(
        tmp_path,
        "april.csv",
        make_pitch_batch(make_pitch(pitch_seq=1), runs=["2.0"], tag=["007"], spin=[7]),
    )
    may_batch = make_pitch_batch(make_pitch(pitch_seq=2), spin=[7.5])
    write_input_file(
        tmp_path, "may.csv", may_batch.select(may_batch.column_names[::-1])
    )
    write_input_file(
        tmp_path, "june.parquet", make_pitch_batch(make_pitch(pitch_seq=3), tag=[3])
    )
    actual = values(merge(spark, tmp_path), "pitch_seq", "runs", "spin", "tag")
    assert actual == [(1, 2, 7.0, "007"), (2, 0, 7.5, None), (3, 0, None, "3")]


def test_upsert_preserves_undeclared_columns_with_any_name(spark, tmp_path):
    names = ("part", "file", "_run", "_rank", "a.b", "_lookup_key")
    append_rows(
        tmp_path,
        PITCHES,
        make_pitch_batch(make_pitch(), **dict.fromkeys(names, ["kept"]), empty=[None]),
    )
    merged_df = pitch_corrections_upsert(
        spark, append_rows(tmp_path, PITCHES, [make_pitch()]), cuts=()
    )
    (row,) = merged_df.collect()
    assert [row[name] for name in (*names, "empty")] == ["kept"] * len(names) + [None]


def test_merge_skips_processed_files_and_manifest_stays_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leadoff.sources.deliveries._MOST_PARTS", 2)
    files_read = []

    def spy_read_table(*args, only, **kwargs):
        files_read.append([Path(path).name for path in only])
        return read_table(*args, only=only, **kwargs)

    monkeypatch.setattr("leadoff.features.pitches.read_table", spy_read_table)
    batches = [range(10, 40), [40], [], [41]]
    for batch in batches:
        for game in batch:
            write_input_file(
                tmp_path, f"{game}.parquet", make_pitch_batch(make_pitch(game_pk=game))
            )
        merge(spark, tmp_path)
    assert files_read == [
        [f"{game}.parquet" for game in batch] for batch in batches if batch
    ]

    table = current_pitches(spark, f"{tmp_path}/store")
    landing = Feeds("", {"pitches": f"{tmp_path}/landing"})
    ledger = FileLedger(
        spark, landing, PITCHES, f"{table.path}/ledger", table.progress["ledger"]
    )
    assert ledger.entries().count() == table.read().count() == 32
    assert table.version == 3 and len(json.dumps(table.progress)) < 100


def test_type_inference_does_not_cast_fractional_strings_to_integers(spark):
    expected_types = {
        "-0": "bigint",
        str(-(2**63)): "bigint",
        **dict.fromkeys(["0.25", "7.0", "1e3", "NaN"], "double"),
        **dict.fromkeys(["007", "+7", "1" * 20], "string"),
    }
    df = spark.createDataFrame(pa.table({"text": [*expected_types, str(2**63)]}))
    type_sql = infer_type_sql("text")
    inferred_df = df.groupBy("text").agg(F.expr(type_sql))
    assert dict(inferred_df.collect()) == expected_types | {str(2**63): "string"}
    strict_expr = F.expr(type_sql.replace("try_cast", "cast"))
    assert (
        dict(
            df.filter(df.text.isin(*expected_types))
            .groupBy("text")
            .agg(strict_expr)
            .collect()
        )
        == expected_types
    )
