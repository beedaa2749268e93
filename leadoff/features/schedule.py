"""Schedule transformations: listings, first-inning matchups and completed games per team."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.functions.halves import (
    BOT,
    TOP,
    select_by_batting_side,
    half_inning_name,
    in_half,
    is_home_team,
)
from leadoff.operators.selection import get_latest_records

LISTING_KEY = ("game_id", "game_date")
LISTING_ORDER = ("game_date", "game_id")
# Statuses indicating that play took place on the listed date.
PLAYED_STATUSES = ("Final", "Completed Early", "Suspended")


def get_listings(schedule: DataFrame, game_date: dt.date | None = None) -> DataFrame:
    """Return distinct listings (one per game and listed date), optionally filtered to `game_date`."""
    if game_date is not None:
        schedule = schedule.filter(F.col("game_date") == game_date)
    return schedule.distinct()


def filter_both_starters_known(games: DataFrame) -> DataFrame:
    has_both_starters = (F.col("home_probable_pitcher") != "") & (
        F.col("away_probable_pitcher") != ""
    )
    return games.filter(has_both_starters)


def explode_listing_halves(games: DataFrame) -> DataFrame:
    """Explode each listing into two halves with the batting `team` and opposing `pitcher_name`."""
    halves = games.withColumn("inning_topbot", F.explode(F.lit([TOP, BOT])))
    starter = F.when(in_half(TOP), F.col("home_probable_pitcher"))
    return halves.select(
        *LISTING_KEY,
        "inning_topbot",
        half_inning_name().alias("half_inning"),
        select_by_batting_side("away_name", "home_name").alias("team"),
        starter.otherwise(F.col("away_probable_pitcher")).alias("pitcher_name"),
        "home_name",
        "away_name",
        is_home_team().alias("is_home_team"),
        F.year("game_date").alias("season"),
    )


def get_matchups(schedule: DataFrame, game_date: dt.date | None = None) -> DataFrame:
    """Return the halves that can be forecast: those of games with both probable pitchers listed."""
    return explode_listing_halves(
        filter_both_starters_known(get_listings(schedule, game_date))
    )


def get_first_inning_dates(schedule: DataFrame) -> DataFrame:
    """Return each game's earliest date of play. Rescheduled or resumed games have several listings."""
    played = schedule.filter(F.col("status").isin(*PLAYED_STATUSES))
    return played.groupBy("game_id").agg(F.min("game_date").alias("game_date"))


def explode_team_sides(games: DataFrame) -> DataFrame:
    """Explode each listing into one row per participating `team_id`."""
    return games.withColumn(
        "team_id", F.explode(F.array_distinct(F.array("home_id", "away_id")))
    )


def get_final_team_sides(schedule: DataFrame) -> DataFrame:
    """Return one row per participating `team_id` for each listing with status Final."""
    final_games = schedule.filter(F.col("status") == "Final").select(
        *LISTING_KEY, "home_id", "away_id"
    )
    return explode_team_sides(get_listings(final_games))


def with_team_first_inning_runs(
    team_games: DataFrame, linescores: DataFrame
) -> DataFrame:
    """Return each team's `runs_1st` per listing, or null if there is no usable linescore."""
    runs_if_home = F.when(F.col("team_id") == F.col("home_id"), F.col("home_runs"))
    runs = runs_if_home.otherwise(F.col("away_runs")).alias("runs_1st")
    return team_games.join(linescores, "game_id", "left").select(
        "team_id", *LISTING_KEY, runs
    )


def recent_run_aggs() -> dict[str, Column]:
    """Return aggregates for `with_team_first_inning_runs` rows. The mean skips missing linescores."""
    return {
        "n_games": F.count("game_id"),
        "n_linescores": F.count("runs_1st"),
        "runs_rolling10_team": F.avg("runs_1st"),
    }


def get_runs_by_side(linescores: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return non-null runs per game and side, with the date and teams from the latest listing."""
    latest_listings = get_latest_records(
        schedule.select(*LISTING_KEY, "home_id", "away_id"), ["game_id"], "game_date"
    )
    stack_expr = "stack(2, 'home', home_id, home_runs, 'away', away_id, away_runs)"
    return (
        linescores.join(latest_listings, "game_id", "left")
        .selectExpr(*LISTING_KEY, f"{stack_expr} AS (side, team_id, runs_1st)")
        .filter(F.col("runs_1st").isNotNull())
    )
