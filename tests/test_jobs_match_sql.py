"""Tests that job results match their reference SQL queries."""

import random
from pathlib import Path

import pytest

from leadoff.cli import discover_jobs
from leadoff.sources import schemas
from tests.support import NAN, assert_matches_sql, append_rows, read_arrow_table

pytestmark = pytest.mark.usefixtures("many_partitions")

# Each entry is (table, nullable columns, whether duplicate rows are allowed).
DIRTY_DATA_SPECS = [
    (
        schemas.PITCHES,
        "inning inning_topbot pitcher batter events post_bat_score runs",
        True,
    ),
    (schemas.GAME_SCHEDULE, "status home_probable_pitcher away_probable_pitcher", True),
    (schemas.TEAMS, "park_id", False),
    (schemas.PARK_FACTORS, "run_factor hr_factor", False),
    (schemas.PLAYERS, "key_fangraphs name_first", False),
    (schemas.ID_OVERRIDES, "", True),
    (schemas.PITCHER_SEASONS, " ".join(schemas.PROVIDER_RATES), True),
    (schemas.STAT_RESPONSES, "pitcher team_id payload", False),
    (schemas.LINESCORE_RESPONSES, "payload", False),
    (schemas.WEATHER_RESPONSES, "payload", False),
    (schemas.TRAINING_HALVES, " ".join(["pitcher", *schemas.MEASURES]), False),
    (schemas.FORECAST_LOG, "p_run actual", False),
]


@pytest.fixture(scope="module")
def rough(small, tmp_path_factory) -> str:
    """The small tables with added nulls, NaNs and duplicates, shuffled into two files each."""
    data_dir: Path = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for table, nullable_columns, allow_duplicates in DIRTY_DATA_SPECS:
        rows = read_arrow_table(small, table).to_pylist()
        for row in rows:
            # Seed from the row contents so that duplicate rows stay identical.
            row_rng = random.Random(repr(row))
            for name in nullable_columns.split():
                if row_rng.random() < 1 / 30:
                    as_nan = table.columns[name] == "double" and row_rng.random() < 0.5
                    row[name] = NAN if as_nan else None
        if allow_duplicates:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        append_rows(data_dir, table, rows[::2])
        append_rows(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "pitch_backfill",
        "pitch_corrections_upsert",
        "incremental_team_form_refresh",
        "fold_pitcher_encoding",
        "daily_forecast_report",
        "stream_half_inning_labels",
    ],
)
def test_job_matches_sql_on_empty_input(spark, tmp_path, name):
    for table, _, _ in DIRTY_DATA_SPECS:
        data_dir = append_rows(tmp_path, table, [])
    assert_matches_sql(discover_jobs()[name](spark, data_dir), name, data_dir)
