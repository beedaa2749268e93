"""Streams reach the batch answer whatever the arrival order, batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadoff.sources.merged import MergedTable
from leadoff.sources.schemas import FORECAST_LOG, LINESCORE_RESPONSES, PITCHES
from leadoff.streaming.labels import stream_half_inning_labels
from leadoff.streaming.linescores import stream_linescore_upsert
from leadoff.streaming.pitcher_form import stream_pitcher_recent_form
from leadoff.streaming.scoreboard import stream_forecast_scoreboard
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    parse_date,
    parse_utc_timestamp,
    append_rows,
    make_pitch,
    read_arrow_table,
    values,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configured):
    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_half_inning_labels, PITCHES),
        (stream_pitcher_recent_form, PITCHES),
        (stream_linescore_upsert, LINESCORE_RESPONSES),
        (stream_forecast_scoreboard, FORECAST_LOG),
    ],
)
def test_a_stop_just_after_a_merge_loses_and_doubles_nothing(
    spark, tiny, tmp_path, monkeypatch, job, table
):
    rows = read_arrow_table(tiny, table).to_pylist()
    random.Random(5).shuffle(rows)
    for part in range(3):
        data_dir = append_rows(tmp_path / "in", table, rows[part::3])
    merge = MergedTable.merge

    def merge_and_stop(self, *arguments, batch_id):
        rewritten = merge(self, *arguments, batch_id=batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped before the stream recorded the batch")
        return rewritten

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(MergedTable, "merge", merge_and_stop)
        job(spark, data_dir, str(tmp_path), files_per_batch=1)
    result = job(spark, data_dir, str(tmp_path), files_per_batch=1)
    assert_matches_sql(result, job.__name__, data_dir)
    # Only the scoreboard keeps state, one entry per model and day.
    assert any(tmp_path.glob("*/checkpoint/state")) == (
        job is stream_forecast_scoreboard
    )


def test_a_half_vanishes_when_corrections_take_all_its_pitches(spark, tmp_path):
    def labels_after(*rows) -> list[tuple]:
        data_dir = append_rows(tmp_path / "in", PITCHES, rows)
        labels = stream_half_inning_labels(spark, data_dir, str(tmp_path))
        return values(labels, "half_inning", "label")

    original = make_pitch(runs=1)
    bottom = make_pitch(pitch_seq=2, inning_topbot="Bot")
    assert labels_after(original, bottom) == [("Bot_1st", 0), ("Top_1st", 1)]
    assert labels_after(
        make_pitch(inning=2, landed_at=parse_utc_timestamp("2024-09-01"))
    ) == [("Bot_1st", 0)]
    assert labels_after(original) == [("Bot_1st", 0)]


def test_a_file_without_runs_stops_a_running_stream_until_it_is_mended(
    spark, tmp_path, monkeypatch
):
    data_dir = append_rows(tmp_path / "in", PITCHES, [make_pitch()])
    home_run = make_arrow_table(
        PITCHES, [make_pitch(pitch_seq=2, events="home_run", runs=1)]
    )
    replace = MergedTable.replace

    def replace_and_deliver(self, *arguments, batch_id):
        assert batch_id == 0, "the faulty file was labelled"
        replace(self, *arguments, batch_id=batch_id)
        append_rows(tmp_path / "in", PITCHES, home_run.drop_columns("runs"))

    refused = pytest.raises(
        StreamingQueryException, match="0001.parquet lacks .*: runs"
    )
    with monkeypatch.context() as patch, refused:
        patch.setattr(MergedTable, "replace", replace_and_deliver)
        stream_half_inning_labels(spark, data_dir, str(tmp_path), follow=True)
    pq.write_table(home_run, f"{data_dir}/pitches.parquet/0001.parquet")
    labels = stream_half_inning_labels(spark, data_dir, str(tmp_path))
    assert values(labels, "n_pitches", "label") == [(2, 1)]


def test_a_late_pitch_can_move_an_outing_into_the_season_before(spark, tmp_path):
    def form_after(*rows) -> list[tuple]:
        data_dir = append_rows(tmp_path / "in", PITCHES, rows)
        form = stream_pitcher_recent_form(spark, data_dir, str(tmp_path))
        return values(form, "season", "batters_faced", "runs_allowed")

    resumed = [
        make_pitch(game_date=parse_date("2025-01-02"), batter=b, post_bat_score=3)
        for b in (1, 10**9)
    ]
    begun = [
        make_pitch(game_date=parse_date("2024-12-31"), batter=b) for b in (1, 2, None)
    ]
    assert form_after(*resumed) == [(2025, 2, 0)]
    assert form_after(*begun) == [(2024, 3, 3)]
