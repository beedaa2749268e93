"""Tests for daily runs, the end-to-end training-to-report pipeline and historical replay."""

import datetime as dt

import numpy as np
import pyarrow.compute as pc
import pytest
from leadoff.features.replay import (
    SCORING_HOUR,
    get_listings_as_of_game_date,
    with_api_rates_as_of,
)
from leadoff.models.boosting import Boosting
from leadoff.plans.backtest import replayed_slate_features, walk_forward_backtest
from leadoff.plans.form import team_first_inning_offense
from leadoff.plans.full_run import raw_to_report_run
from leadoff.plans.readers import read_history
from leadoff.plans.reports import daily_forecast_report
from leadoff.sources import schemas
from leadoff.sources.feeds import Feeds
from leadoff.sources.responses import PITCHER_SEASON_FIELDS
from leadoff.sources.schemas import FORECAST_LOG, MEASURES, PITCHES
from leadoff.sources.tables import read_table, create_small_dataframe
from tests.support import (
    assert_same_rows,
    parse_date,
    parse_utc_timestamp,
    append_rows,
    read_arrow_table,
    values,
)

# Small ensembles exercise the same code paths as the full-size defaults.
FAST_BOOSTING = Boosting(rounds=2, depth=4)


def test_daily_report_overwrite_preserves_other_date_partitions(spark, tmp_path):
    def write_report(source_dir: str, *games) -> None:
        common_fields = {"model_name": "boosted", "home_name": "Owls, North"}
        rows = [
            {
                "forecast_id": 2 * game_id + half_index,
                "game_id": game_id,
                "game_date": parse_date(date),
                "p_run": p,
            }
            | {"inning_topbot": half, "away_name": f"Club {game_id}", **common_fields}
            for game_id, date, *probabilities in games
            for half_index, (half, p) in enumerate(zip(("Top", "Bot"), probabilities))
        ]
        daily_forecast_report(
            spark, append_rows(tmp_path / source_dir, FORECAST_LOG, rows), str(tmp_path)
        )

    def read_report_lines(date: str) -> list[str]:
        (path,) = (tmp_path / "daily_reports" / f"game_date={date}").glob("*.csv")
        return path.read_text().splitlines()[1:]

    write_report(
        "first",
        (1, "2022-05-01", 0.0625),
        (2, "2022-05-01", 0.5, 0.5),
        (3, "2022-05-02", 0.1),
    )
    write_report("second", (4, "2022-05-02", 1.0))
    assert read_report_lines("2022-05-01") == [
        '"Club 2 @ Owls, North",0.500,0.500,0.500,0.500,0.750,0.250',
        '"Club 1 @ Owls, North",0.063,0.938,,,,',
    ]
    assert read_report_lines("2022-05-02") == ['"Club 4 @ Owls, North",1.000,0.000,,,,']


def make_morning_timestamp(date: dt.date) -> dt.datetime:
    return dt.datetime.combine(date, dt.time(SCORING_HOUR), dt.UTC)


def test_api_response_fills_missing_rates_only_from_morning_after_fetch(spark):
    rate_columns = dict.fromkeys(PITCHER_SEASON_FIELDS, "double")
    key_columns = {"pitcher": "long", "season": "int"}
    half_innings_df = create_small_dataframe(
        spark,
        [
            (1, 2025, parse_date(f"2025-04-0{n}"), None, 1.1, None, None)
            for n in (1, 2, 3)
        ],
        {**key_columns, "game_date": "date", **rate_columns},
    )
    responses_df = create_small_dataframe(
        spark,
        [
            (1, 2024, n, parse_utc_timestamp(f"2025-04-0{n}T12:00"), *[float(n)] * 4)
            for n in (1, 2)
        ],
        {
            **key_columns,
            "response_id": "long",
            "fetched_at": "timestamp",
            **rate_columns,
        },
    )
    filled = values(
        with_api_rates_as_of(half_innings_df, responses_df),
        "game_date",
        "era_season",
        "whip_season",
    )
    assert [row[1:] for row in filled] == [(None, 1.1), (1, 1.1), (2, 1.1)]


def test_replay_uses_point_in_time_schedule_players_and_rates(spark, tiny, tmp_path):
    def write_history(
        table: schemas.TableSchema, common_fields: dict, *versions: tuple[str, dict]
    ) -> tuple[str, str]:
        history_table = schemas.HISTORY_TABLES[table.name]
        rows = [
            {
                "version_id": i,
                "landed_at": parse_utc_timestamp(f"2025-04-{landed_at}"),
                **common_fields,
                **changes,
            }
            for i, (landed_at, changes) in enumerate(versions)
        ]
        return (
            history_table.name,
            f"{append_rows(tmp_path, history_table, rows)}/{history_table.name}.parquet",
        )

    def make_listing(game_id: int, probable_pitcher: str = "Al Bo") -> dict:
        date = parse_date(f"2025-04-0{game_id}")
        return {
            "game_id": game_id,
            "game_date": date,
            "home_probable_pitcher": probable_pitcher,
        }

    paths = [
        write_history(
            schemas.GAME_SCHEDULE,
            {"home_name": "Owls", "away_name": "Bees", "away_probable_pitcher": "TBD"},
            *[("01T00:00", make_listing(game_id)) for game_id in (1, 2, 3, 4)],
            ("03T12:00", make_listing(3, "Replaced Atnoon")),
            ("05T12:00", make_listing(5)),
        ),
        write_history(
            schemas.PLAYERS,
            {"name_first": "al", "name_last": "bo"},
            ("01T13:00", {"key_mlbam": 9, "key_fangraphs": 90}),
            ("03T13:00", {"key_mlbam": 8, "key_fangraphs": 80}),
        ),
        write_history(
            schemas.PITCHER_SEASONS,
            {"idfg": 90, "season": 2024},
            ("01T00:00", {"fip": 3.0}),
            ("03T11:59", {"fip": 4.0}),
        ),
    ]
    replayed_df = replayed_slate_features(spark, Feeds(tiny, dict(paths)))
    assert values(replayed_df, "game_id", "pitcher", "fip_season") == [
        (2, 9, 3.0),
        (3, 9, 4.0),
        (4, 8, None),
    ]
    afternoon_df = replayed_slate_features(
        spark, Feeds(tiny, dict(paths)), morning_hour=14
    )
    assert values(afternoon_df, "game_id", "pitcher") == [
        (1, 9),
        (2, 9),
        (4, 8),
        (5, 8),
    ]


def test_table_without_history_is_treated_as_always_valid(spark, tiny, tmp_path):
    schedule = read_arrow_table(tiny, schemas.GAME_SCHEDULE)
    data_dir = append_rows(tmp_path, schemas.GAME_SCHEDULE, schedule)
    listings_df = get_listings_as_of_game_date(
        read_history(spark, data_dir, schemas.GAME_SCHEDULE)
    )
    assert_same_rows(
        listings_df, read_table(spark, tiny, schemas.GAME_SCHEDULE).distinct()
    )
