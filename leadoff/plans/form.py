"""Derive labels, per-game stats and rolling pitcher, batter and team features from pitches."""

from pyspark.sql import DataFrame, SparkSession

from leadoff.features.batters import (
    compute_batter_rolling_rates,
    aggregate_batter_daily_stats,
)
from leadoff.features.halves import build_half_labels, half_lines
from leadoff.features.identities import with_provider_id
from leadoff.features.pitchers import (
    OUTING_KEY,
    pitcher_lines,
    with_lagged_pitcher_stats,
    with_lagged_xera,
    with_rolling_pitcher_stats,
)
from leadoff.features.pitches import with_event_flags, with_outing_date
from leadoff.features.seasons import SEASON_KEY
from leadoff.features.teams import (
    OFFENSE_COUNTS,
    aggregate_team_daily_stats,
    with_daily_offense,
    with_lagged_offense,
)
from leadoff.functions.events import EVENT_FLAGS
from leadoff.functions.halves import HALF_KEY, half_inning_name
from leadoff.operators.columns import move_columns_last
from leadoff.operators.joins import lookup_join
from leadoff.plans.readers import read_provider_rates
from leadoff.sources.csv_files import save_csv
from leadoff.sources.feeds import Source
from leadoff.sources.schemas import PITCHER_COUNTS, PITCHES, PLAYERS, TEAM_RATES
from leadoff.sources.tables import read_table
from leadoff.workspace import new_run_dir


def pitch_event_flags(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Enrich each pitch with its batting team, half-inning, season, outing date and event flags."""
    pitches = with_event_flags(with_outing_date(read_table(spark, data_dir, PITCHES)))
    base_columns = ("game_pk", "pitch_seq", "landed_at", "pitcher", "events")
    context_columns = ("season", "bat_team", "half_inning", "game_date_start")
    return pitches.select(*base_columns, *context_columns, *EVENT_FLAGS)


def half_inning_labels(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Label each first-inning half by whether a run scored, and save the labels as CSV."""
    halves = build_half_labels(read_table(spark, data_dir, PITCHES))
    labels = halves.select("game_pk", half_inning_name().alias("half_inning"), "label")
    return save_csv(labels, f"{output_dir or new_run_dir(spark)}/half_inning_labels")


def half_inning_context(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the date, starter, batting team and provider ID of every first-inning half."""
    team_columns = ("home_team", "away_team", "team", "is_home_team")
    halves = half_lines(read_table(spark, data_dir, PITCHES))
    context = halves.select(*HALF_KEY, "game_date", "season", *team_columns, "pitcher")
    return with_provider_id(context, read_table(spark, data_dir, PLAYERS))


def pitcher_game_form(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute each pitcher's per-game stats with three-game rolling means, and save them as CSV."""
    game_stats = pitcher_lines(read_table(spark, data_dir, PITCHES)).drop("season")
    return save_csv(
        with_rolling_pitcher_stats(game_stats),
        f"{output_dir or new_run_dir(spark)}/pitcher_form",
    )


def pitcher_lagged_form(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each pitcher's lagged stats for each game, using previous games only."""
    game_stats = pitcher_lines(read_table(spark, data_dir, PITCHES)).drop("season")
    return with_lagged_pitcher_stats(game_stats).drop(*PITCHER_COUNTS)


def pitcher_lagged_xera(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Join the season's expected ERA to each outing and average it over previous outings."""
    game_stats = pitcher_lines(read_table(spark, data_dir, PITCHES))
    outings = game_stats.select(*OUTING_KEY, "game_date_start", "season")
    rates = read_provider_rates(spark, data_dir).select(*SEASON_KEY, "xera_season")
    return with_lagged_xera(lookup_join(outings, rates, SEASON_KEY))


def batter_day_lines(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate each batter's plate appearance outcomes per day."""
    return aggregate_batter_daily_stats(read_table(spark, data_dir, PITCHES))


def batter_rolling_form(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute each batter's rates over the last five playing days, and save them as CSV."""
    rolling_rates = compute_batter_rolling_rates(
        aggregate_batter_daily_stats(read_table(spark, data_dir, PITCHES))
    )
    return save_csv(rolling_rates, f"{output_dir or new_run_dir(spark)}/batter_form")


def team_game_lines(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate each team's first-inning batting per game, keeping doubleheader games separate."""
    halves = half_lines(read_table(spark, data_dir, PITCHES))
    return halves.select(*HALF_KEY, "team", "game_date", *OFFENSE_COUNTS)


def team_first_inning_offense(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute each team's daily first-inning stats with rolling rates, and save them as CSV."""
    offense = with_daily_offense(
        aggregate_team_daily_stats(read_table(spark, data_dir, PITCHES))
    )
    renamed = offense.withColumnsRenamed(
        {rate: rate.removesuffix("_team") for rate in TEAM_RATES}
    )
    return save_csv(renamed, f"{output_dir or new_run_dir(spark)}/team_offense")


def team_lagged_offense(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each team's lagged first-inning batting stats per game, with that game's run label."""
    halves = half_lines(read_table(spark, data_dir, PITCHES))
    game_stats = halves.select(*HALF_KEY, "team", "game_date", *OFFENSE_COUNTS, "label")
    return move_columns_last(
        with_lagged_offense(game_stats).drop(*OFFENSE_COUNTS), ["label"]
    )
