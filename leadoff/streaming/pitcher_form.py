"""Recent-form features per pitcher from a stream of pitches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.pitchers import (
    OUTING_KEY,
    OUTING_ORDER,
    RECENT_OUTINGS,
    pitcher_count_aggs,
    mean_count_aggs,
)
from leadoff.features.seasons import SEASON_KEY
from leadoff.functions.events import score_gain
from leadoff.operators.columns import alias_columns
from leadoff.operators.joins import lookup_join
from leadoff.operators.selection import summarize_last
from leadoff.sources.feeds import Source
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.schemas import PITCHER_COUNTS, PITCHES
from leadoff.sources.tables import stream_table
from leadoff.streaming.runner import FILES_PER_BATCH, run_stream
from leadoff.workspace import materialize, new_run_dir

# Stored outings are bucketed by batter ID range to bound the size of each row's batter set.
_BATTER_BUCKET_SIZE = 16_384
_SUM_COLUMNS = ("hits_allowed", "walks", "strikeouts")
_PARTIAL_KEY = (*OUTING_KEY, "batter_range")
_PARTIAL_COLUMNS = {
    **dict.fromkeys([*_PARTIAL_KEY, *_SUM_COLUMNS], "bigint"),
    "batters": "array<bigint>",
    "game_date_start": "date",
    "low_score": "int",
    "high_score": "int",
}
_FORM_COLUMNS = {
    "pitcher": "bigint",
    "season": "int",
    "n_games": "bigint",
    "last_game_pk": "bigint",
    "last_game_date": "date",
    **dict.fromkeys(PITCHER_COUNTS, "double"),
}


def stream_pitcher_recent_form(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain a serving table of each pitcher's averages over the last five outings per season.

    The stream itself is stateless: each micro-batch is merged into the outings table. Form is then
    recomputed for the affected pitchers from the batch's earliest season onward, because a late
    pitch can move an outing to an earlier season but never to a later one.
    """
    job_dir = f"{output_dir or new_run_dir(spark)}/streamed_pitcher_form"
    partials_table = MergedTable(
        spark,
        f"{job_dir}/outings",
        _PARTIAL_COLUMNS,
        month_partition("game_date_start"),
    )
    form_table = MergedTable(spark, f"{job_dir}/form", _FORM_COLUMNS, F.col("season"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_partials = partials_table.accumulate(
            _aggregate_outing_partials(batch_df),
            _PARTIAL_KEY,
            _merge_partials,
            batch_id,
        )
        start_date = updated_partials.select(
            F.trunc(F.min("game_date_start"), "year")
        ).first()[0]
        if start_date is None:
            return
        affected_pitchers = materialize(updated_partials.select("pitcher").distinct())

        def read_affected_rows(table: MergedTable, date_column: str) -> DataFrame:
            recent_df = table.read().filter(F.col(date_column) >= start_date)
            return lookup_join(recent_df, affected_pitchers, ["pitcher"], "left_semi")

        stale_keys = read_affected_rows(form_table, "last_game_date").select(
            *SEASON_KEY
        )
        form_table.replace(
            stale_keys,
            _compute_recent_form(read_affected_rows(partials_table, "game_date_start")),
            batch_id=batch_id,
        )

    pitches = stream_table(spark, data_dir, PITCHES, files_per_batch)
    run_stream(pitches, f"{job_dir}/checkpoint", process_batch, follow)
    return form_table.read()


def _aggregate_outing_partials(pitches: DataFrame) -> DataFrame:
    batter_range = F.expr(
        f"coalesce(batter div {_BATTER_BUCKET_SIZE}, 0) AS batter_range"
    )
    return (
        pitches.dropna(subset="pitcher")
        .groupBy(*OUTING_KEY, batter_range)
        .agg(
            *alias_columns(pitcher_count_aggs()),
            F.collect_set("batter").alias("batters"),
            F.min("game_date").alias("game_date_start"),
            F.min("post_bat_score").alias("low_score"),
            F.max("post_bat_score").alias("high_score"),
        )
    )


def _merge_partials(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_PARTIAL_KEY).agg(
        *[F.sum(column).alias(column) for column in _SUM_COLUMNS],
        F.array_distinct(F.flatten(F.collect_list("batters"))).alias("batters"),
        F.min("game_date_start").alias("game_date_start"),
        F.min("low_score").alias("low_score"),
        F.max("high_score").alias("high_score"),
    )


def _compute_recent_form(parts: DataFrame) -> DataFrame:
    outings = parts.groupBy(*OUTING_KEY).agg(
        F.min("game_date_start").alias("game_date_start"),
        F.year(F.min("game_date_start")).alias("season"),
        *[F.sum(column).alias(column) for column in _SUM_COLUMNS],
        F.sum(F.array_size("batters")).alias("batters_faced"),
        score_gain("low_score", "high_score").alias("runs_allowed"),
    )
    aggs = {
        "n_games": F.count("*"),
        "last_game_pk": F.max(F.struct(*OUTING_ORDER))["game_pk"],
        "last_game_date": F.max("game_date_start"),
        **mean_count_aggs(),
    }
    return summarize_last(outings, SEASON_KEY, OUTING_ORDER, RECENT_OUTINGS, aggs)
