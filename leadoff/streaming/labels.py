"""First-inning labels from a pitch stream that may contain duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.pitches import PITCH_KEY, filter_first_inning, merge_pitches
from leadoff.functions.events import run_label, runs_scored
from leadoff.functions.halves import half_inning_name
from leadoff.sources.feeds import Source
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.schemas import PITCHES
from leadoff.sources.tables import stream_table
from leadoff.streaming.runner import FILES_PER_BATCH, run_stream
from leadoff.workspace import materialize, new_run_dir

_VERSION_COLUMNS = {
    name: PITCHES.columns[name]
    for name in (
        *PITCH_KEY,
        "game_date",
        "inning",
        "inning_topbot",
        "runs",
        "landed_at",
    )
}
_LABEL_COLUMNS = {
    "game_pk": "bigint",
    "half_inning": "string",
    "n_pitches": "bigint",
    "runs_scored": "bigint",
    "label": "int",
    "last_landed_at": "timestamp",
    "game_date": "date",
}


def stream_half_inning_labels(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update first-inning labels using only the latest version of each pitch.

    A correction can move a pitch into or out of the first inning, so a few columns of every pitch
    are retained. That is too large for a state store, so it is stored in a table, and each
    micro-batch relabels only the affected games. Both merges are idempotent.
    """
    job_dir = f"{output_dir or new_run_dir(spark)}/streamed_labels"
    versions_table = MergedTable(
        spark, f"{job_dir}/pitches", _VERSION_COLUMNS, month_partition("game_date")
    )
    labels_table = MergedTable(
        spark, f"{job_dir}/labels", _LABEL_COLUMNS, month_partition("game_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_pitches = merge_pitches(versions_table, batch_df, batch_id=batch_id)
        affected_games = materialize(latest_pitches.select("game_pk").distinct())
        labels_table.replace(
            affected_games,
            _label_half_innings(filter_first_inning(latest_pitches)),
            batch_id=batch_id,
        )

    pitches = stream_table(spark, data_dir, PITCHES, files_per_batch).select(
        *_VERSION_COLUMNS
    )
    run_stream(pitches, f"{job_dir}/checkpoint", process_batch, follow)
    return labels_table.read().drop("game_date")


def _label_half_innings(pitches: DataFrame) -> DataFrame:
    return pitches.groupBy("game_pk", half_inning_name().alias("half_inning")).agg(
        F.count("*").alias("n_pitches"),
        runs_scored().alias("runs_scored"),
        run_label(runs_scored()).alias("label"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("game_date").alias("game_date"),
    )
