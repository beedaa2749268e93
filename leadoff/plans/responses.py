"""Typed tables parsed from raw statistics, linescore and weather API responses."""

from pyspark.sql import DataFrame, SparkSession

from leadoff.features.schedule import get_runs_by_side
from leadoff.features.seasons import build_serving_rates
from leadoff.plans.readers import read_linescores, read_provider_rates
from leadoff.sources.feeds import Source
from leadoff.sources.responses import (
    parse_game_logs,
    parse_pitcher_seasons,
    parse_team_seasons,
    parse_weather,
)
from leadoff.sources.schemas import GAME_SCHEDULE, STAT_RESPONSES, WEATHER_RESPONSES
from leadoff.sources.tables import read_table


def game_log_rows(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flatten the latest game logs into one row per pitcher and game."""
    return parse_game_logs(read_table(spark, data_dir, STAT_RESPONSES))


def pitcher_season_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each pitcher's eight season rates used for serving, four from each source."""
    api_rates = parse_pitcher_seasons(read_table(spark, data_dir, STAT_RESPONSES))
    return build_serving_rates(api_rates, read_provider_rates(spark, data_dir), "left")


def linescore_first_inning_runs(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Extract each side's first-inning runs from the latest linescore of every game."""
    schedule = read_table(spark, data_dir, GAME_SCHEDULE)
    runs_by_side = get_runs_by_side(read_linescores(spark, data_dir), schedule)
    return runs_by_side.select("game_id", "side", "game_date", "team_id", "runs_1st")


def team_season_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's season on-base, slugging, strikeout and walk rates."""
    return parse_team_seasons(read_table(spark, data_dir, STAT_RESPONSES))


def daily_weather(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate the latest hourly weather for each date and location into daily means."""
    return parse_weather(read_table(spark, data_dir, WEATHER_RESPONSES))
