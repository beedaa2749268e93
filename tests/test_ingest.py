"""Tests for pitch ingestion, validation and merging, including failure recovery and reruns."""

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadoff.features.pitches import deduplicate_pitches, merge_pitches
from leadoff.operators.selection import top_rows
from leadoff.plain_sql import load_statement
from leadoff.plans.backfill import split_into_months, pitch_backfill
from leadoff.plans.ingest import (
    pitch_corrections_upsert,
    pitch_csv_roundtrip,
    pitch_validation,
    pitcher_season_load,
    wide_feed_ingest,
)
from leadoff.plans.team_refresh import incremental_team_form_refresh
from leadoff.sources.editions import resolve_current_version
from leadoff.sources.feeds import Feeds
from leadoff.sources.merged import MergedTable, _compute_file_stats, month_partition
from leadoff.sources.schemas import PITCHES
from leadoff.sources.tables import create_small_dataframe
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    parse_date,
    parse_utc_timestamp,
    append_rows,
    make_pitch,
    pitches,
    run_sql,
    read_arrow_table,
    values,
)

LATE = parse_utc_timestamp("2025-05-10T07:00")
LATER = parse_utc_timestamp("2025-05-20T07:00")


def list_data_files(directory) -> set:
    return set(directory.rglob("*-*.parquet"))


def test_split_into_months_clips_to_date_range_without_gaps(spark):
    date_range = [(parse_date("2023-01-31"), parse_date("2023-03-01"))]
    months = split_into_months(
        create_small_dataframe(spark, date_range, {"start": "date", "end": "date"})
    )
    assert values(months, "month_start", "month_end") == [
        (parse_date("2023-01-31"), parse_date("2023-01-31")),
        (parse_date("2023-02-01"), parse_date("2023-02-28")),
        (parse_date("2023-03-01"), parse_date("2023-03-01")),
    ]


@pytest.mark.parametrize("broken_month", [0, 1])
def test_backfill_reports_corrupt_month_and_retries_only_that_month(
    spark, tmp_path, broken_month
):
    dates = [parse_date(f"2024-0{month}-10") for month in (4, 5, 6)]
    feed_dir = tmp_path / "pitches.parquet"
    output_dir = tmp_path / "out"
    source_table = make_arrow_table(
        PITCHES, [make_pitch(game_date=date) for date in dates]
    )
    pq.write_to_dataset(source_table, feed_dir, ["game_date"])
    (corrupt_file,) = list_data_files(feed_dir / f"game_date={dates[broken_month]}")
    original_bytes = corrupt_file.read_bytes()
    # Truncate the file to simulate an interrupted transfer.
    corrupt_file.write_bytes(original_bytes[:100])

    def run_backfill() -> list[tuple]:
        months = pitch_backfill(
            spark,
            str(feed_dir),
            str(output_dir),
            parse_date("2024-04-01"),
            parse_date("2024-07-15"),
        )
        return [row[1:] for row in values(months, "month_start", "status", "n_rows")]

    expected = [("loaded", 1)] * 3 + [("empty", 0)]
    assert run_backfill() == [
        ("failed", 0) if i == broken_month else row for i, row in enumerate(expected)
    ]
    files_before = list_data_files(output_dir)
    corrupt_file.write_bytes(original_bytes)
    assert run_backfill() == expected
    assert len(files_before) == 2 and files_before < list_data_files(output_dir)


def test_backfill_extends_and_reloads_single_month_partition(spark, tmp_path):
    dates = ["2024-04-10", "2024-05-03", "2024-05-20"]
    data_dir = append_rows(
        tmp_path, PITCHES, [make_pitch(game_date=parse_date(text)) for text in dates]
    )
    table_path = tmp_path / "out" / "pitches_by_month.parquet"

    def backfill_and_count(start: str, end: str, **options) -> int:
        pitch_backfill(
            spark,
            data_dir,
            str(table_path.parent),
            parse_date(start),
            parse_date(end),
            **options,
        )
        return spark.read.parquet(str(table_path)).count()

    assert backfill_and_count("2024-04-01", "2024-05-10") == 2
    assert backfill_and_count("2024-05-11", "2024-05-31") == 3
    append_rows(
        tmp_path, PITCHES, [make_pitch(game_date=parse_date(text)) for text in dates]
    )
    assert backfill_and_count("2024-05-01", "2024-05-31") == 5
    files_before = list_data_files(table_path)
    assert (
        backfill_and_count("2024-05-01", "2024-05-31") == 5
        and list_data_files(table_path) == files_before
    )
    assert backfill_and_count("2024-05-01", "2024-05-31", reload=True) == 5
    assert list_data_files(table_path) & files_before == list_data_files(
        table_path / "month=2024-04-01"
    )


def test_backfill_updates_both_months_when_source_rows_move(spark, tmp_path):
    def run_backfill() -> list[tuple]:
        date_range = parse_date("2024-05-01"), parse_date("2024-06-30")
        months = pitch_backfill(spark, data_dir, str(tmp_path), *date_range)
        return [row[1:] for row in values(months, "month_start", "status", "n_rows")]

    data_dir = append_rows(tmp_path / "in", PITCHES, [make_pitch()])
    assert run_backfill() == [("loaded", 1), ("empty", 0)]
    replacement = make_arrow_table(
        PITCHES, [make_pitch(game_date=parse_date("2024-06-02"))] * 2
    )
    pq.write_table(replacement, f"{data_dir}/pitches.parquet/0000.parquet")
    assert run_backfill() == [("empty", 0), ("loaded", 2)]


def test_undeclared_columns_are_preserved_in_storage_validation_and_export(
    spark, tiny, tmp_path
):
    valid_table, invalid_table = (
        make_arrow_table(PITCHES, [row]) for row in (make_pitch(), make_pitch(runs=-1))
    )
    downcast_table = invalid_table.drop_columns("batter").append_column(
        "batter", pa.array([20], pa.int32())
    )
    extended_table = valid_table.append_column("spin.rate", [[2_200]]).append_column(
        "month", [[5]]
    )
    append_rows(tmp_path, PITCHES, extended_table)
    append_rows(tmp_path, PITCHES, downcast_table.append_column("fielders", [[[4, 6]]]))
    feeds = Feeds(tiny, {"pitches": str(tmp_path / "pitches.parquet")})
    output_dir = tmp_path / "out"

    def read_output(name: str, *columns: str) -> list[tuple]:
        return values(spark.read.parquet(str(output_dir / f"{name}.parquet")), *columns)

    pitch_backfill(
        spark,
        feeds,
        str(output_dir),
        parse_date("2024-05-01"),
        parse_date("2024-05-31"),
    )
    extra_columns = ("`spin.rate`", "feed_month", "fielders")
    assert read_output("pitches_by_month", *extra_columns) == [
        (None, None, [4, 6]),
        (2_200, 5, None),
    ]
    pitch_validation(spark, feeds, str(output_dir))
    assert read_output("quarantined_pitches", "fielders") == [([4, 6],)]
    exported = values(pitch_csv_roundtrip(spark, feeds), "`spin.rate`", "fielders")
    assert exported == [(None, "[4,6]"), (2_200, None)]

    file_paths = [str(path) for path in (tmp_path / "pitches.parquet").iterdir()]
    for _ in range(2):
        df = wide_feed_ingest(spark, tiny, file_paths, output_dir=str(output_dir))
    actual = values(df, *extra_columns, "reasons")
    assert actual == [(None, None, [4, 6], "runs"), (2_200, 5, None, None)]
    (accepted_row,) = read_csv_rows(
        f"{resolve_current_version(spark, str(output_dir))}/accepted_pitches.csv"
    )
    assert accepted_row["spin.rate"] == "2200" and list(accepted_row) == df.columns[:-1]


def test_union_of_accepted_and_quarantined_pitches_equals_input(spark, tiny, tmp_path):
    pitch_validation(spark, tiny, str(tmp_path))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted_pitches.parquet"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_pitches.parquet"))
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        read_arrow_table(tiny, PITCHES),
    )


def test_season_load_is_idempotent_and_reports_null_counts_descending(
    spark, small, tmp_path
):
    first_load = pitcher_season_load(spark, small, str(tmp_path)).toArrow()
    assert_same_rows(pitcher_season_load(spark, small, str(tmp_path)), first_load)
    report = read_csv_rows(tmp_path / "reports" / "pitcher_season_gaps")
    null_counts = [int(row["n_missing"]) for row in report]
    assert null_counts == sorted(
        filter(None, (c.null_count for c in first_load.columns)), reverse=True
    )


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_deduplication_distinguishes_pitches_with_bitmask_collisions(
    spark, max_broadcast
):
    distinct = [make_pitch(pitch_seq=seq) for seq in (-64, -1, 0, 63, 64, 128)]
    corrected = make_pitch(pitch_seq=63, runs=None, landed_at=LATE)
    raw_df = pitches(spark, *distinct, distinct[1], corrected, corrected)
    deduplicated_df = deduplicate_pitches(raw_df, max_broadcast)
    expected = [row for row in distinct if row["pitch_seq"] != 63]
    assert_same_rows(deduplicated_df, make_arrow_table(PITCHES, [*expected, corrected]))


def test_deduplication_ranks_only_duplicate_keys(spark):
    originals = [make_pitch(pitch_seq=seq) for seq in range(66)]
    corrections = {
        seq: make_pitch(pitch_seq=seq, runs=1, landed_at=LATE)
        for seq in (5, 63, 64, 65)
    }
    raw_df = pitches(
        spark,
        *originals,
        *corrections.values(),
        originals[64],
        originals[65],
        originals[65],
    )
    with mock.patch(
        "leadoff.features.pitches.top_rows", wraps=top_rows
    ) as top_rows_spy:
        deduplicated_df = deduplicate_pitches(raw_df)
    assert {row.pitch_seq for row in top_rows_spy.call_args.args[0].collect()} == set(
        corrections
    )
    assert_same_rows(
        deduplicated_df,
        make_arrow_table(
            PITCHES, [*(dict(enumerate(originals)) | corrections).values()]
        ),
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: MergedTable(
        spark, str(tmp_path), PITCHES.columns, month_partition("game_date")
    )


def test_merge_moves_corrected_pitch_across_partitions_and_ignores_stale_version(
    spark, open_table
):
    original = make_pitch()
    unrelated = make_pitch(game_pk=2, game_date=parse_date("2024-08-01"))
    moved = make_pitch(game_date=parse_date("2024-06-01"), landed_at=LATE)
    merge_pitches(open_table(), pitches(spark, original, unrelated))
    unrelated_file = open_table().live_files()[-1]
    for batch in (moved, original, moved):
        merge_pitches(open_table(), pitches(spark, batch))
        assert_same_rows(
            open_table().read(), make_arrow_table(PITCHES, [moved, unrelated])
        )
    assert unrelated_file in open_table().live_files()


def test_single_correction_rewrites_only_one_file_in_partition(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), PITCHES.columns, month_partition("game_date"), 10
    )
    month_rows = [
        make_pitch(game_pk=game, pitch_seq=seq)
        for seq in range(5)
        for game in range(20)
    ]
    merge_pitches(table, pitches(spark, *month_rows).coalesce(1))
    files_before = set(table.live_files())
    month_rows[7] |= {"runs": 1, "landed_at": LATE}
    merge_pitches(table, pitches(spark, month_rows[7]))
    assert (len(files_before), len(files_before - set(table.live_files()))) == (10, 1)
    assert_same_rows(table.read(), make_arrow_table(PITCHES, month_rows))


def test_file_stats_are_aggregated_by_path_across_input_splits(
    spark, configured, tmp_path
):
    for name, keys in {"long": range(900, 0, -1), "short": [7]}.items():
        pq.write_table(pa.table({"key": keys}), tmp_path / name, row_group_size=100)
    with configured({"spark.sql.files.maxPartitionBytes": "2k"}):
        file_stats = _compute_file_stats(
            spark.read.parquet(str(tmp_path)), "key"
        ).collect()
    actual = sorted((path.rpartition("/")[2], *stats) for path, *stats in file_stats)
    assert actual == [("long", 900, 1, 900), ("short", 1, 7, 7)]


def test_small_files_are_compacted_above_threshold(spark, open_table, monkeypatch):
    monkeypatch.setattr("leadoff.sources.merged._SMALL_FILES", 2)
    for game, n_files in enumerate([1, 2, 1]):
        open_table().upsert(pitches(spark, make_pitch(game_pk=game)), ["game_pk"])
        assert len(open_table().live_files()) == n_files
    assert values(open_table().read(), "game_pk") == [(0,), (1,), (2,)]


def test_failed_merge_leaves_last_commit_readable(spark, open_table):
    open_table().upsert(pitches(spark, make_pitch()), ["game_pk"], batch_id=0)
    batch = pitches(spark, make_pitch(runs=1))
    with pytest.raises(PySparkException, match="stopped"):
        open_table().merge(
            batch.select("game_pk"),
            lambda df: df.withColumn("runs", F.raise_error("stopped").cast("int")),
            batch_id=1,
        )
    assert open_table().progress == {"batch_id": 0}
    assert_same_rows(open_table().read(), make_arrow_table(PITCHES, [make_pitch()]))


def test_upsert_rerun_ingests_new_files(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "in",
        PITCHES,
        [make_pitch(), make_pitch(pitch_seq=2, landed_at=LATE)],
    )
    pitch_corrections_upsert(spark, data_dir, str(tmp_path))
    append_rows(tmp_path / "in", PITCHES, [make_pitch(runs=1, landed_at=LATER)])
    # This file arrives last, but its landed_at predates every row already merged.
    append_rows(
        tmp_path / "in",
        PITCHES,
        [make_pitch(game_pk=2, landed_at=parse_utc_timestamp("2024-05-01"))],
    )
    rerun_df = pitch_corrections_upsert(spark, data_dir, str(tmp_path))
    assert_matches_sql(rerun_df, "pitch_corrections_upsert", data_dir)


def test_merge_is_independent_of_session_config(spark, configured, tiny):
    base_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
    }
    with configured({**base_conf, "spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_matches_sql(
            pitch_corrections_upsert(spark, tiny), "pitch_corrections_upsert", tiny
        )


def test_team_form_refresh_propagates_late_arriving_pitches_to_later_games(
    spark, tmp_path
):
    def make_game_pitch(game_pk: int, **overrides) -> dict:
        defaults = {
            "game_date": parse_date(f"2024-04-{game_pk:02d}"),
            "pitch_seq": 2,
            "events": "single",
        }
        return make_pitch(game_pk=game_pk, **{**defaults, **overrides})

    def refresh():
        return incremental_team_form_refresh(spark, str(tmp_path / "in"), str(tmp_path))

    initial_rows = [
        *map(make_game_pitch, range(2, 15)),
        make_game_pitch(20, away_team="OTH"),
    ]
    # An earlier pitch reassigns game 2 to another team, and game 1 arrives late.
    late_rows = [
        make_game_pitch(2, pitch_seq=1, away_team="OTH", landed_at=LATE),
        make_game_pitch(1, landed_at=LATE),
    ]
    data_dir = append_rows(tmp_path / "in", PITCHES, initial_rows + late_rows)
    for _ in range(2):
        assert_matches_sql(refresh(), "incremental_team_form_refresh", data_dir)

    append_rows(
        tmp_path / "in",
        PITCHES,
        [make_game_pitch(3, pitch_seq=3, events="field_out", landed_at=LATER)],
    )
    changed_df = refresh().filter("change_kind <> 'unchanged'")
    assert values(changed_df, "game_pk", "change_kind") == [
        (n, "updated") for n in range(4, 14)
    ]


def test_team_form_refresh_matches_full_rebuild_after_source_file_changes(
    spark, tmp_path
):
    def assert_refresh_equals_rebuild() -> None:
        refreshed = incremental_team_form_refresh(spark, data_dir, str(tmp_path))
        rebuilt = run_sql(data_dir, load_statement("incremental_team_form_refresh"))
        assert_same_rows(
            refreshed.drop("change_kind"), rebuilt.drop_columns("change_kind")
        )

    games = [
        make_pitch(game_pk=game_pk, events="walk", landed_at=LATE)
        for game_pk in range(4)
    ]
    data_dir = append_rows(tmp_path / "in", PITCHES, [make_pitch(), games[2]])
    assert_refresh_equals_rebuild()
    # Add a second file for the latest batch and another for a much older batch.
    append_rows(tmp_path / "in", PITCHES, [games[3]])
    append_rows(tmp_path / "in", PITCHES, [make_pitch(pitch_seq=2, events="single")])
    assert_refresh_equals_rebuild()
    pq.write_table(
        make_arrow_table(PITCHES, games[:1]), f"{data_dir}/pitches.parquet/0000.parquet"
    )
    assert_refresh_equals_rebuild()
