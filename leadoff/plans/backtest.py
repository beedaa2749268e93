"""Backtest forecasts by replaying past slates with point-in-time data as of each morning."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.concurrency import run_concurrently
from leadoff.features.replay import (
    SCORING_HOUR,
    build_version_history,
    get_listings_as_of_game_date,
    shift_ingestion_times,
    with_api_rates_as_of,
    with_provider_rates_as_of,
    with_pitcher_id_as_of,
    with_rolling_features_as_of,
)
from leadoff.features.schedule import LISTING_KEY, get_first_inning_dates, get_matchups
from leadoff.features.slate import with_team_abbr
from leadoff.functions.events import run_label
from leadoff.functions.halves import BOT, HALF_KEY, TOP, select_by_batting_side, in_half
from leadoff.functions.probability import is_graded
from leadoff.models.boosting import Boosting
from leadoff.models.encoding import PitcherEncoder
from leadoff.models.forecaster import Forecaster, ModelSet
from leadoff.operators.asof import VALID_FROM, VALID_TO
from leadoff.operators.columns import union_batches
from leadoff.operators.metrics import evaluate
from leadoff.plans.defaults import HISTORY_END, SHORT_BOOSTING
from leadoff.plans.readers import read_history
from leadoff.sources.csv_files import save_csv, write_csv
from leadoff.sources.feeds import Source
from leadoff.sources.responses import (
    parse_linescore_snapshots,
    parse_pitcher_season_snapshots,
)
from leadoff.sources.schemas import (
    GAME_SCHEDULE,
    LINESCORE_RESPONSES,
    PITCHER_SEASONS,
    PITCHES,
    PLAYERS,
    PREDICTORS,
    STAT_RESPONSES,
    TEAMS,
)
from leadoff.sources.tables import read_table, save_table, create_small_dataframe
from leadoff.workspace import materialize, new_run_dir

_HALF_COLUMNS = (*LISTING_KEY, "inning_topbot", "team_abbr", "pitcher")
_FORECAST_SCHEMA = {
    "game_id": "bigint",
    **dict.fromkeys(["game_date", "trained_on"], "date"),
    **dict.fromkeys(["n_train_halves", "n_train_games"], "bigint"),
    **dict.fromkeys(["p_run_top", "p_run_bot", "p_run_total"], "double"),
}


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: Source,
    work_dir: str | None = None,
    end: dt.date = HISTORY_END,
    morning_hour: int = SCORING_HOUR,
    retrain_months: int = 6,
    boosting: Boosting = SHORT_BOOSTING,
) -> DataFrame:
    """Forecast every slate through `end` using data as of `morning_hour` UTC, and evaluate it.

    Every `retrain_months`, on `trained_on`, the encoder and both models are retrained on earlier
    half-innings whose outcome was known that morning. Returns one row per listing. A probability is
    null if a required half-inning was not replayed or its model's training data had only one class.
    An actual is null unless the first inning was played on that date and its linescore has been
    ingested. The replayed features, each period's model set, the graded forecasts and their metrics
    are written to `work_dir`.
    """
    work_dir = work_dir or new_run_dir(spark)
    features = replayed_slate_features(spark, data_dir, end, morning_hour)
    halves = save_table(features, f"{work_dir}/replayed_features.parquet")
    halves = halves.withColumn("trained_on", _period_start(retrain_months))
    outcomes = _OutcomeHistory(spark, data_dir, morning_hour)

    def forecast_period(start: dt.date) -> DataFrame:
        prior_halves = halves.filter(F.col("game_date") < start).join(
            outcomes.on(start), [*LISTING_KEY]
        )
        train_df = prior_halves.withColumn(
            "label", select_by_batting_side("actual_top", "actual_bot")
        )
        train_df = materialize(train_df.dropna(subset="label"))
        train_df = train_df.withColumnRenamed("game_id", "game_pk")
        encoder = PitcherEncoder.fit(train_df)
        models = ModelSet(
            encoder, Forecaster.fit(train_df, HALF_KEY, encoder, boosting.fit)
        )
        models.publish(spark, f"{work_dir}/models/{start}")
        n_halves, n_games = train_df.select(
            F.count("*"), F.count_distinct("game_pk")
        ).first()
        train_counts = {
            "n_train_halves": F.lit(n_halves),
            "n_train_games": F.lit(n_halves - n_games),
        }
        return _score_listings(
            models, halves.filter(F.col("trained_on") == start)
        ).withColumns(train_counts)

    period_starts = [
        row.trained_on for row in halves.select("trained_on").distinct().collect()
    ]
    period_forecasts = run_concurrently(
        spark, [partial(forecast_period, start) for start in sorted(period_starts)]
    )
    forecasts = union_batches(
        [create_small_dataframe(spark, [], _FORECAST_SCHEMA), *period_forecasts]
    )
    graded = forecasts.join(outcomes.on(dt.date.max), [*LISTING_KEY], "left")
    graded = save_csv(graded, f"{work_dir}/forecasts")
    write_csv(_evaluate_by_period(graded), f"{work_dir}/reports/backtest_metrics")
    return graded


def replayed_slate_features(
    spark: SparkSession,
    data_dir: Source,
    end: dt.date = HISTORY_END,
    morning_hour: int = SCORING_HOUR,
) -> DataFrame:
    """Rebuild the features of every slate through `end` from data ingested by that morning.

    The same cutoff applies to the listings, the player register and the season rates, provided
    their version history was retained.
    """
    schedule, players, seasons = (
        shift_ingestion_times(read_history(spark, data_dir, table), morning_hour)
        for table in (GAME_SCHEDULE, PLAYERS, PITCHER_SEASONS)
    )
    pitches, responses = (
        shift_ingestion_times(read_table(spark, data_dir, table), morning_hour)
        for table in (PITCHES, STAT_RESPONSES)
    )
    slates = get_matchups(
        get_listings_as_of_game_date(schedule.filter(F.col("game_date") <= end))
    )
    slates_with_teams = with_team_abbr(slates, read_table(spark, data_dir, TEAMS))
    slates_with_pitchers = with_pitcher_id_as_of(slates_with_teams, players).dropna(
        subset="pitcher"
    )
    halves = materialize(
        slates_with_pitchers.select(
            *_HALF_COLUMNS, "idfg", "inning", "season", "is_home_team"
        )
    )
    tracked_features = with_provider_rates_as_of(
        with_rolling_features_as_of(halves, pitches), seasons
    )
    features = with_api_rates_as_of(
        tracked_features, parse_pitcher_season_snapshots(responses)
    )
    return features.select(*_HALF_COLUMNS, *PREDICTORS)


class _OutcomeHistory:
    """Version history of first-inning results and the listings on which they were played."""

    def __init__(self, spark: SparkSession, source: Source, morning_hour: int):
        responses = shift_ingestion_times(
            read_table(spark, source, LINESCORE_RESPONSES), morning_hour
        )
        scores = build_version_history(
            parse_linescore_snapshots(responses),
            ["game_id"],
            "response_id",
            "fetched_at",
        )
        schedule_versions = shift_ingestion_times(
            read_history(spark, source, GAME_SCHEDULE), morning_hour
        )
        statuses = schedule_versions.select(
            *LISTING_KEY, "status", "version_id", "landed_at"
        )
        self._scores = materialize(scores)
        self._statuses = materialize(
            build_version_history(statuses, LISTING_KEY, "version_id", "landed_at")
        )

    def on(self, day: dt.date) -> DataFrame:
        """Return the three actuals for each listing with a result as of the morning of `day`."""
        is_effective = (F.col(VALID_FROM) <= day) & (
            (F.col(VALID_TO) > day) | F.isnull(VALID_TO)
        )
        played_listings = get_first_inning_dates(self._statuses.filter(is_effective))
        top_label = run_label(F.col("away_runs"))
        bot_label = run_label(F.col("home_runs"))
        actuals = {
            "actual_top": top_label,
            "actual_bot": bot_label,
            "actual_total": top_label.bitwiseOR(bot_label),
        }
        outcomes = played_listings.join(
            self._scores.filter(is_effective), "game_id"
        ).withColumns(actuals)
        return outcomes.select(*LISTING_KEY, *actuals)


def _period_start(period_months: int) -> Column:
    month_index_sql = "(year(game_date) * 12 + month(game_date) - 1)"
    return F.expr(
        f"add_months(trunc(game_date, 'month'), -({month_index_sql} % {period_months}))"
    )


def _score_listings(models: ModelSet, halves: DataFrame) -> DataFrame:
    """Return one row per listing with the run probabilities for each half and the full inning."""
    keyed = halves.withColumn("listing", F.struct(*LISTING_KEY))
    encoded = materialize(models.encoder.apply(keyed))
    probability_aggs = [
        F.max(F.when(in_half(half), F.col("p_run"))).alias(f"p_run_{half.lower()}")
        for half in (TOP, BOT)
    ]
    games = (
        models.forecaster.half_model.score(encoded)
        .groupBy("listing", "trained_on")
        .agg(*probability_aggs)
    )
    games = games.join(
        models.forecaster.score_innings(encoded, "listing"), "listing", "left"
    )
    return materialize(games.select("listing.*", "*").drop("listing"))


def _evaluate_by_period(graded: DataFrame) -> DataFrame:
    targets = {"top": "half", "bot": "half", "total": "whole"}
    stack_args = ", ".join(
        f"'{target}', p_run_{suffix}, actual_{suffix}"
        for suffix, target in targets.items()
    )
    unpivoted = graded.selectExpr(
        "trained_on", f"stack(3, {stack_args}) AS (target, p_run, actual)"
    )
    return evaluate(unpivoted.filter(is_graded()), ["trained_on", "target"])
