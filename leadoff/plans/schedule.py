"""Scheduled game jobs: matchups, name resolution, and recent form as of the scheduled date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.identities import (
    UNKNOWN,
    resolve_team_names,
    search_teams,
    with_override_pitcher_id,
    with_pitcher_id,
)
from leadoff.features.pitchers import GAME_LOG_ORDER, RECENT_OUTINGS, mean_count_aggs
from leadoff.features.schedule import (
    LISTING_KEY,
    LISTING_ORDER,
    get_final_team_sides,
    explode_listing_halves,
    get_listings,
    get_matchups,
    recent_run_aggs,
    explode_team_sides,
    with_team_first_inning_runs,
)
from leadoff.features.seasons import SEASON_KEY
from leadoff.features.teams import RECENT_HALVES
from leadoff.functions.names import name_words
from leadoff.operators.asof import summarize_before
from leadoff.operators.joins import lookup_join
from leadoff.plans.readers import read_linescores
from leadoff.sources.feeds import Feeds, Source
from leadoff.sources.responses import parse_game_logs
from leadoff.sources.schemas import (
    GAME_SCHEDULE,
    ID_OVERRIDES,
    PLAYERS,
    SEARCH_TERMS,
    STAT_RESPONSES,
    TEAMS,
)
from leadoff.sources.tables import read_table, create_small_dataframe
from leadoff.workspace import materialize

_MAX_NAMES_IN_ERROR = 50


class UnknownTeamError(LookupError):
    """Raised when a name or search term has no match in the teams table."""


def schedule_matchups(
    spark: SparkSession, data_dir: Source, day: dt.date | None = None
) -> DataFrame:
    """Explode each game with two probable pitchers into half-innings, for all dates or one day."""
    return get_matchups(read_table(spark, data_dir, GAME_SCHEDULE), day)


def probable_pitcher_ids(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Resolve every pitcher name in the schedule to an ID using the players table."""
    probables = F.explode(F.array("home_probable_pitcher", "away_probable_pitcher"))
    scheduled_pitchers = read_table(spark, data_dir, GAME_SCHEDULE).select(
        probables.alias("pitcher_name")
    )
    names = scheduled_pitchers.filter(F.col("pitcher_name") != "").distinct()
    return with_pitcher_id(names, read_table(spark, data_dir, PLAYERS))


def override_pitcher_ids(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Map probable pitchers to IDs using the manual override table, dropping unmatched rows."""
    halves = explode_listing_halves(
        get_listings(read_table(spark, data_dir, GAME_SCHEDULE))
    )
    scheduled_pitchers = halves.select(*LISTING_KEY, "inning_topbot", "pitcher_name")
    return with_override_pitcher_id(
        scheduled_pitchers, read_table(spark, data_dir, ID_OVERRIDES)
    )


def team_name_resolution(
    spark: SparkSession, data_dir: Source, strict: bool = False
) -> DataFrame:
    """Resolve every team name in the schedule. With `strict`, raise if any is unmatched."""
    games = get_listings(read_table(spark, data_dir, GAME_SCHEDULE))
    scheduled_teams = games.select(
        F.explode(F.array("home_name", "away_name")).alias("team_name")
    )
    name_counts = scheduled_teams.groupBy("team_name").agg(
        F.count("*").alias("n_listings")
    )
    resolved_df = resolve_team_names(name_counts, read_table(spark, data_dir, TEAMS))
    if strict:
        resolved_df = materialize(resolved_df)
        _raise_on_unknown_teams(
            resolved_df.filter(F.col("matched_by") == UNKNOWN).select("team_name")
        )
    return resolved_df.select(
        "team_name", "matched_by", "team_abbr", "team_id", "n_listings"
    )


def team_name_search(
    spark: SparkSession,
    data_dir: Source,
    terms: Sequence[str] = (),
    term_table: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Search teams by name or abbreviation substring, and report the match count for each term.

    Searches for `terms`, or the `term` column of the table at `term_table`, or by default every
    team name in the schedule and each of its words. With `strict`, raises if any term has no match.
    """
    if terms:
        terms_df = create_small_dataframe(spark, zip(terms), SEARCH_TERMS.columns)
    elif term_table:
        feeds = Feeds.of(data_dir).with_path(SEARCH_TERMS, term_table)
        terms_df = read_table(spark, feeds, SEARCH_TERMS)
    else:
        name = F.explode(F.array("home_name", "away_name")).alias("name")
        names = read_table(spark, data_dir, GAME_SCHEDULE).select(name).distinct()
        name_terms = F.array_append(name_words(names.name), names.name)
        terms_df = names.select(F.explode(name_terms).alias("term"))
    results = search_teams(terms_df, read_table(spark, data_dir, TEAMS))
    if strict:
        results = materialize(results)
        _raise_on_unknown_teams(results.filter("n_matches = 0").select("term"))
    return results


def asof_pitcher_form(
    spark: SparkSession, data_dir: Source, games: int = RECENT_OUTINGS
) -> DataFrame:
    """Average each probable pitcher's most recent same-season game logs before the game date."""
    scheduled_halves = explode_listing_halves(
        get_listings(read_table(spark, data_dir, GAME_SCHEDULE))
    )
    resolved_df = with_pitcher_id(
        scheduled_halves, read_table(spark, data_dir, PLAYERS)
    )
    matched_df = resolved_df.dropna(subset="pitcher")
    halves = materialize(matched_df.select(*LISTING_KEY, "inning_topbot", *SEASON_KEY))
    game_logs = parse_game_logs(read_table(spark, data_dir, STAT_RESPONSES))
    aggs = {"n_games": F.count("split_no"), **mean_count_aggs()}
    recent_form = summarize_before(
        halves, game_logs, SEASON_KEY, GAME_LOG_ORDER, games, aggs
    )
    return (
        lookup_join(halves, recent_form, [*SEASON_KEY, "game_date"])
        .drop("season")
        .fillna({"n_games": 0})
    )


def asof_team_runs(
    spark: SparkSession, data_dir: Source, games: int = RECENT_HALVES
) -> DataFrame:
    """Average each team's first-inning runs over its most recent completed games before each date."""
    schedule = read_table(spark, data_dir, GAME_SCHEDULE)
    history = with_team_first_inning_runs(
        get_final_team_sides(schedule), read_linescores(spark, data_dir)
    )
    runs = summarize_before(
        explode_team_sides(schedule),
        history,
        ["team_id"],
        LISTING_ORDER,
        games,
        recent_run_aggs(),
    )
    return runs.fillna(0, ["n_games", "n_linescores"])


def _raise_on_unknown_teams(names: DataFrame) -> None:
    if example_names := [
        name for (name,) in names.orderBy(*names.columns).take(_MAX_NAMES_IN_ERROR)
    ]:
        raise UnknownTeamError(
            f"{names.count()} unknown team names, starting with {example_names}"
        )
