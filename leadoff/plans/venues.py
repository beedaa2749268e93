"""Ballpark and weather enrichment for tracked and scheduled games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.schedule import LISTING_KEY, get_listings
from leadoff.features.venues import with_home_park, with_weather
from leadoff.sources.feeds import Source
from leadoff.sources.responses import WEATHER_FIELDS, parse_weather
from leadoff.sources.schemas import (
    GAME_SCHEDULE,
    PARK_FACTORS,
    PITCHES,
    TEAMS,
    WEATHER_RESPONSES,
)
from leadoff.sources.tables import read_table


def game_park_factors(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join every game in the pitch data to its home ballpark and park factors."""
    pitches = read_table(spark, data_dir, PITCHES)
    games = pitches.groupBy("game_pk", "home_team").agg(
        F.min("game_date").alias("game_date")
    )
    teams = read_table(spark, data_dir, TEAMS)
    parks = read_table(spark, data_dir, PARK_FACTORS)
    return with_home_park(games, teams, parks, home="home_team", team_key="team_abbr")


def game_conditions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join every scheduled game to its park factors and that day's weather at the park."""
    games = get_listings(
        read_table(spark, data_dir, GAME_SCHEDULE).select(*LISTING_KEY, "home_id")
    )
    teams = read_table(spark, data_dir, TEAMS)
    parks = read_table(spark, data_dir, PARK_FACTORS)
    games_with_parks = with_home_park(
        games, teams, parks, home="home_id", team_key="team_id"
    )
    weather = parse_weather(read_table(spark, data_dir, WEATHER_RESPONSES))
    return with_weather(games_with_parks, weather).select(
        *LISTING_KEY, "park_id", "run_factor", "hr_factor", *WEATHER_FIELDS
    )
