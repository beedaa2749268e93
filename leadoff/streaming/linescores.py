"""First-inning outcomes from a stream of linescore snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.sources.feeds import Source
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.responses import parse_linescore_snapshots
from leadoff.sources.schemas import LINESCORE_RESPONSES
from leadoff.sources.tables import stream_table
from leadoff.streaming.runner import FILES_PER_BATCH, run_stream
from leadoff.workspace import new_run_dir

_OUTPUT_COLUMNS = {
    **dict.fromkeys(
        ["game_id", "response_id", "n_responses", "away_runs", "home_runs"], "bigint"
    ),
    "outcome": "string",
    "first_fetched_on": "date",
}


def stream_linescore_upsert(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert each game's first-inning outcome from its latest snapshot, in any arrival order.

    The stream itself is stateless: each micro-batch is merged into the games table.
    """
    job_dir = f"{output_dir or new_run_dir(spark)}/streamed_linescores"
    table = MergedTable(
        spark, f"{job_dir}/games", _OUTPUT_COLUMNS, month_partition("first_fetched_on")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        initial_aggs = {
            "n_responses": F.lit(1),
            "first_fetched_on": F.to_date("fetched_at"),
        }
        games = _resolve_outcomes(
            parse_linescore_snapshots(batch_df).withColumns(initial_aggs)
        )
        table.accumulate(games, ["game_id"], _resolve_outcomes, batch_id)

    responses = stream_table(spark, data_dir, LINESCORE_RESPONSES, files_per_batch)
    run_stream(responses, f"{job_dir}/checkpoint", process_batch, follow)
    return table.read().drop("first_fetched_on")


def _resolve_outcomes(summaries: DataFrame) -> DataFrame:
    games = summaries.groupBy("game_id").agg(
        F.sum("n_responses").alias("n_responses"),
        F.max(F.struct("response_id", "away_runs", "home_runs")).alias("newest"),
        F.min("first_fetched_on").alias("first_fetched_on"),
    )
    away_runs = F.col("newest.away_runs")
    home_runs = F.col("newest.home_runs")
    outcome = (
        F.when((away_runs > 0) | (home_runs > 0), "RUN")
        .when(away_runs.isNotNull() & home_runs.isNotNull(), "NO_RUN")
        .otherwise("OPEN")
    )
    return games.select("*", "newest.*", outcome.alias("outcome")).drop("newest")
