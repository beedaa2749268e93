"""Daily accuracy and log loss per model, from a stream of logged forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.functions.probability import (
    is_graded,
    outcome_probability,
    predicted_class,
    negative_log_likelihood,
)
from leadoff.sources.feeds import Source
from leadoff.sources.merged import MergedTable
from leadoff.sources.schemas import FORECAST_LOG
from leadoff.sources.tables import stream_table
from leadoff.streaming.runner import FILES_PER_BATCH, run_stream
from leadoff.workspace import new_run_dir

_SCOREBOARD_KEY = ("model_name", "game_date")
_OUTPUT_COLUMNS = {
    "model_name": "string",
    "game_date": "date",
    **dict.fromkeys(["n_rows", "n_graded", "n_correct"], "bigint"),
    **dict.fromkeys(["accuracy", "log_loss"], "double"),
}


def stream_forecast_scoreboard(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert each model's daily accuracy and log loss; late rows count toward their game date."""
    job_dir = f"{output_dir or new_run_dir(spark)}/streamed_scoreboard"
    table = MergedTable(spark, f"{job_dir}/days", _OUTPUT_COLUMNS, F.year("game_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, _SCOREBOARD_KEY, batch_id=batch_id)

    forecasts = stream_table(spark, data_dir, FORECAST_LOG, files_per_batch)
    run_stream(
        _compute_daily_scores(forecasts), f"{job_dir}/checkpoint", process_batch, follow
    )
    return table.read()


def _compute_daily_scores(forecasts: DataFrame) -> DataFrame:
    p_run = F.when(is_graded(), F.col("p_run"))
    actual = F.col("actual")
    n_graded = F.count(p_run)
    n_correct = F.count_if(predicted_class(p_run) == actual)
    return forecasts.groupBy(*_SCOREBOARD_KEY).agg(
        F.count("*").alias("n_rows"),
        n_graded.alias("n_graded"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_graded).alias("accuracy"),
        F.avg(negative_log_likelihood(outcome_probability(p_run, actual))).alias(
            "log_loss"
        ),
    )
