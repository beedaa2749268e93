"""Predictions, game-level probabilities and daily reports built from the forecast log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.reports import (
    FIGURES,
    pivot_halves,
    with_complements,
    with_figures_as_text,
    with_independent_total,
    with_report_rank,
)
from leadoff.functions.halves import select_by_batting_side
from leadoff.functions.probability import (
    THRESHOLD,
    confidence_tier,
    decision_columns,
    is_probability,
    round_probability,
)
from leadoff.operators.selection import get_latest_records, top_rows
from leadoff.plans.outputs import write_daily_game_reports
from leadoff.sources.feeds import Source
from leadoff.sources.schemas import FORECAST_LOG
from leadoff.sources.tables import read_table
from leadoff.workspace import materialize, new_run_dir


def forecast_decisions(
    spark: SparkSession, data_dir: Source, threshold: float = THRESHOLD
) -> DataFrame:
    """Derive a prediction, confidence and tier from each probability, or nulls if it is invalid."""
    p_run = F.col("p_run")
    forecasts = read_table(spark, data_dir, FORECAST_LOG)
    cleaned_df = forecasts.select(
        "forecast_id", F.when(is_probability(p_run), p_run).alias("p_run")
    )
    return cleaned_df.withColumns(
        {**decision_columns(p_run, threshold), "tier": confidence_tier(p_run)}
    )


def game_probabilities(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Pivot each game's two half-inning forecasts and combine them as independent events."""
    forecasts = read_table(spark, data_dir, FORECAST_LOG)
    games = pivot_halves(forecasts, ["model_name", "game_id"], "forecast_id")
    return with_complements(with_independent_total(games))


def daily_forecast_report(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    model_name: str = "boosted",
) -> DataFrame:
    """Write one model's ranked game report for every logged day, rounded to three decimals."""
    forecasts = read_table(spark, data_dir, FORECAST_LOG).filter(
        F.col("model_name") == model_name
    )
    pivoted_df = pivot_halves(forecasts, ["game_date", "game_id"], "forecast_id")
    games = with_complements(with_independent_total(pivoted_df))
    rounded_df = games.withColumn(
        "p_run_total", round_probability(F.col("p_run_total"))
    )
    ranked_df = materialize(with_report_rank(rounded_df, ["game_date"]))
    write_daily_game_reports(
        ranked_df, f"{output_dir or new_run_dir(spark)}/daily_reports"
    )
    report = with_figures_as_text(ranked_df)
    return report.select("game_date", "game_id", "report_rank", "matchup", *FIGURES)


def daily_top_halves(spark: SparkSession, data_dir: Source, top: int = 5) -> DataFrame:
    """Return the top half-innings per model and day, ranked by their latest valid run probability."""
    valid_df = read_table(spark, data_dir, FORECAST_LOG).filter(
        is_probability(F.col("p_run"))
    )
    latest_df = get_latest_records(
        valid_df, ["model_name", "game_id", "inning_topbot"], "forecast_id"
    )
    order_by = [F.desc("p_run"), "game_id", "inning_topbot"]
    ranked_df = top_rows(
        latest_df, ["model_name", "game_date"], order_by, top, rank="day_rank"
    )
    team = select_by_batting_side("away_name", "home_name").alias("team")
    return ranked_df.select(
        "model_name", "game_date", "day_rank", "game_id", "inning_topbot", team, "p_run"
    )
