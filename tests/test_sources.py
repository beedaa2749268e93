"""Tests for schema-validated reads, CSV round trips, saved stages and the checkpoint directory."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.csv as pv
import pyarrow.parquet as pq
import pytest

from leadoff.operators.columns import union_tagged
from leadoff.plans.form import half_inning_labels
from leadoff.plans.ingest import pitch_csv_roundtrip
from leadoff.plans.schedule import schedule_matchups
from leadoff.sources import files
from leadoff.sources.csv_files import read_csv, save_csv
from leadoff.sources.feeds import Feeds
from leadoff.sources.schemas import (
    GAME_SCHEDULE,
    PITCHER_SEASONS,
    PITCHES,
    TEAMS,
    SchemaError,
)
from leadoff.sources.tables import read_table, create_small_dataframe
from leadoff.workspace import new_run_dir, get_checkpoint_dir
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    parse_date,
    parse_utc_timestamp,
    append_rows,
    make_pitch,
    read_arrow_table,
    values,
)

# Synthetic scorer's notes, each covering a different CSV edge case.
EDGE_CASE_NOTES = [
    "NA",
    "null",
    " padded ",
    "\t",
    "a,b",
    '"',
    '""',
    '"quoted" start',
    "ends in a backslash \\",
    '\\"',
    "two\nlines",
    "windows\r\nline",
    "bare\rreturn",
    "\n",
    "# no comment",
    "記録 ⚾ ñ",
    "long " * 5_000,
]


def test_missing_required_column_fails_fast(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        PITCHES,
        make_arrow_table(PITCHES, [make_pitch()]).drop_columns("runs"),
    )
    with pytest.raises(SchemaError, match="lacks required columns: runs"):
        half_inning_labels(spark, data_dir)


@pytest.mark.parametrize(
    "name", ["runs", "pitcher", "events", "game_date", "landed_at"]
)
def test_missing_column_in_one_file_fails_directory_read(spark, tmp_path, name):
    table = make_arrow_table(PITCHES, [make_pitch(runs=1)])
    for batch in (table, table.drop_columns(name), table):
        data_dir = append_rows(tmp_path / "a feed", PITCHES, batch)
    with pytest.raises(
        SchemaError, match=f"0001.parquet lacks required columns: {name}"
    ):
        half_inning_labels(spark, data_dir)


@pytest.mark.parametrize("n_sound_files", [0, 1])
def test_json_file_missing_required_column_raises(spark, tmp_path, n_sound_files):
    valid_row = make_pitch(events=None)
    invalid_row = {name: value for name, value in valid_row.items() if name != "runs"}
    (tmp_path / "pitches.json").mkdir()
    for i, row in enumerate([*[valid_row] * n_sound_files, invalid_row]):
        (tmp_path / "pitches.json" / f"{i}.json").write_text(
            json.dumps(row, default=str)
        )
    with pytest.raises(SchemaError, match="lacks required columns: runs"):
        half_inning_labels(spark, str(tmp_path))


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_provider_and_custom_column_aliases_are_resolved(spark, tmp_path, suffix):
    headers = [
        "Name",
        "IDfg",
        "Year",
        "ERA",
        "WHIP",
        "FIP",
        "K/9",
        "BB/9",
        "xFIP",
        "CSW%",
        "xERA",
    ]
    row = ["A. Player", 7, 2024, *[n + 0.5 for n in range(8)]]
    rates = pa.table([[x] for x in row], headers)
    path = tmp_path / f"rates.{suffix}"
    if suffix == "json":
        path.write_text(json.dumps(rates.to_pylist()[0]))
    else:
        write = pv.write_csv if suffix == "csv" else pq.write_table
        write(rates.set_column(2, "Year", rates["Year"].cast(pa.int32())), path)
    table_name = PITCHER_SEASONS.name
    feeds = Feeds(
        "/elsewhere", {table_name: str(path)}, {table_name: {"Year": "season"}}
    )
    result_df = read_table(spark, feeds, PITCHER_SEASONS, extras=True)
    assert dict(result_df.dtypes) == {**PITCHER_SEASONS.columns, "Name": "string"}
    assert result_df.collect() == [(*row[1:], row[0])]


def test_column_type_mismatch_raises(spark, tmp_path):
    table = (
        make_arrow_table(PITCHES, [make_pitch()])
        .drop_columns("runs")
        .append_column("runs", [["1"]])
    )
    with pytest.raises(SchemaError, match="runs is string, not int"):
        read_table(spark, append_rows(tmp_path, PITCHES, table), PITCHES)


def test_optional_narrower_and_extra_columns_are_accepted(spark, tmp_path):
    table = make_arrow_table(PITCHES, [make_pitch()]).drop_columns(["des", "batter"])
    table = table.append_column("batter", pa.array([7], pa.int32())).append_column(
        "spin", [[2_200]]
    )
    pitches_df = read_table(spark, append_rows(tmp_path, PITCHES, table), PITCHES)
    assert dict(pitches_df.dtypes) == PITCHES.columns
    assert values(pitches_df, "batter", "des") == [(7, None)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no teams table"):
        read_table(spark, str(tmp_path), TEAMS)


def test_csv_columns_are_matched_by_name_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "teams.csv"
    path.write_bytes(
        b'park_id,city,team_abbr,team,team_id\r\n,x,OWL,"Owls, North",3\r\n'
    )
    assert read_table(spark, str(tmp_path), TEAMS).collect() == [
        (3, "Owls, North", "OWL", None)
    ]
    assert dict(read_csv(spark, str(path)).dtypes)["team_id"] == "int"


def test_csv_doubles_accept_alternative_nan_and_infinity_literals(spark, tmp_path):
    def round_trip_speeds(*speeds: str):
        table = make_arrow_table(
            PITCHES, [make_pitch(pitch_seq=n) for n in range(len(speeds))]
        )
        table = table.drop_columns("release_speed").append_column(
            "release_speed", pa.array(speeds)
        )
        pv.write_csv(table, tmp_path / "pitches.csv")
        return values(
            read_table(spark, str(tmp_path), PITCHES), "pitch_seq", "release_speed"
        )

    expected = [None, None, None, float("-inf"), 0.1 + 0.2]
    assert round_trip_speeds("nan", "NaN", "", "-inf", "0.30000000000000004") == list(
        enumerate(expected)
    )
    with pytest.raises(Exception, match="fast in column release_speed"):
        round_trip_speeds("fast")


def test_csv_header_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "clubs.csv").write_text("team_id,team\n3,Owls\n")
    with pytest.raises(SchemaError, match="team_abbr, park_id"):
        read_table(spark, str(tmp_path / "clubs.csv"), TEAMS)


def test_pitch_csv_round_trip_preserves_values_in_non_utc_time_zone(
    spark, configured, tmp_path
):
    high_precision_fields = {
        "game_pk": 2**63 - 1,
        "landed_at": parse_utc_timestamp("2024-11-03T05:30:00.000001"),
    }
    rows = [
        make_pitch(pitch_seq=i, des=note, **high_precision_fields)
        for i, note in enumerate(EDGE_CASE_NOTES)
    ]
    rows += [make_pitch(release_speed=0.1 + 0.2)] * 2
    data_dir = append_rows(
        tmp_path, PITCHES, [*rows, make_pitch(pitch_seq=99, des="", release_speed=NAN)]
    )
    with configured({"spark.sql.session.timeZone": "America/New_York"}):
        pitch_csv_roundtrip(spark, data_dir, str(tmp_path))
        rerun_df = pitch_csv_roundtrip(spark, data_dir, str(tmp_path))
        assert_same_rows(
            rerun_df, make_arrow_table(PITCHES, [*rows, make_pitch(pitch_seq=99)])
        )
        assert rerun_df.count() == rerun_df.select("des").count() == len(rows) + 1


@pytest.mark.parametrize("rows", [[(1, ""), (2, None), (3, "x")], []])
def test_save_csv_distinguishes_empty_string_from_null(spark, tmp_path, rows):
    saved_df = save_csv(
        create_small_dataframe(spark, rows, {"id": "int", "text": "string"}),
        str(tmp_path / "t"),
    )
    assert values(saved_df, "id", "text") == rows


def test_schedule_can_be_read_from_json(spark, tiny, tmp_path):
    lines = [
        json.dumps(row, default=str)
        for row in read_arrow_table(tiny, GAME_SCHEDULE).to_pylist()
    ]
    (tmp_path / "game_schedule.json").write_text("\n".join(lines))
    today = parse_date("2025-06-01")
    slate_df = schedule_matchups(spark, str(tmp_path), today)
    assert values(slate_df.dropDuplicates(["game_date"]), "game_date") == [(today,)]
    assert_same_rows(slate_df, schedule_matchups(spark, tiny, today))


def test_batches_are_unioned_by_name_and_tagged(spark):
    batches = {2023: spark.sql("SELECT 1 a, 2 b"), 2024: spark.sql("SELECT 3 b, 4 c")}
    combined_df = union_tagged(batches, "season")
    assert values(combined_df, "season", "a", "b", "c") == [
        (2023, 1, 2, None),
        (2024, None, 3, 4),
    ]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "manifest.json")
    files.write_text_atomic(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, path, "second")
    assert files.read_text(spark, path) == "first"


def test_run_dir_is_under_session_checkpoint_dir(spark):
    assert new_run_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_without_checkpoint_dir_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    configured_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert configured_dirs == [checkpoint_dir] and checkpoint_dir.startswith(
        str(tmp_path)
    )
