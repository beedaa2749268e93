"""Incremental updates of the training table from raw pitch files, with change tracking."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.concurrency import run_concurrently
from leadoff.features.pitches import merge_new_pitch_files
from leadoff.features.seasons import shift_to_next_season, get_provider_rates
from leadoff.features.training import ROW_IDENTITY, TRUSTED_COLUMNS, with_sample_id
from leadoff.features.upkeep import (
    HALF_STATS_SPEC,
    OUTING_STATS_SPEC,
    TrainingFeatureStore,
)
from leadoff.functions.halves import HALF_KEY
from leadoff.operators.joins import broadcast_if_small
from leadoff.plans.defaults import DELIVERY_CUTOFFS, HISTORY_END, HISTORY_START
from leadoff.plans.ingest import current_pitches
from leadoff.sources.feeds import Feeds, Source
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.schemas import MEASURES, PITCHER_SEASONS, PLAYERS, TRAINING_HALVES
from leadoff.sources.tables import read_table, save_table
from leadoff.workspace import new_run_dir

_OUTPUT_COLUMNS = (*ROW_IDENTITY, *TRUSTED_COLUMNS)
_STORED_SCHEMA = {
    name: TRAINING_HALVES.columns[name] for name in (*_OUTPUT_COLUMNS, "sample_id")
}
_RATE_INPUTS = (PLAYERS, PITCHER_SEASONS)
_TOLERANCE = 1e-9


def delivery_to_training_run(
    spark: SparkSession,
    data_dir: Source,
    work_dir: str | None = None,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    first_load_before: dt.datetime = DELIVERY_CUTOFFS[-1],
) -> DataFrame:
    """Upsert new files into the pitches table and incrementally update the training table.

    Returns the point-in-time rows plus those deleted by the latest update, with `change_kind`
    showing how that update affected each row. The first run makes two updates: one for data that
    landed before `first_load_before`, then one for the rest. An update matches a full rebuild, but
    processes only the newly ingested games and the later half-innings whose rolling form or season
    rates changed. `work_dir` holds `current_pitches`, the intermediate stats and rates tables,
    `training_table` (which training jobs can read) and each update's `changes`.
    """
    work_dir, feeds = work_dir or new_run_dir(spark), Feeds.of(data_dir)
    rate_input_states = [feeds.state(spark, table) for table in _RATE_INPUTS]
    rates = shift_to_next_season(
        get_provider_rates(*[read_table(spark, feeds, t) for t in _RATE_INPUTS])
    )
    pitch_table = current_pitches(spark, work_dir)
    feature_store = TrainingFeatureStore(spark, work_dir)
    training_table = MergedTable(
        spark,
        f"{work_dir}/training_table",
        _STORED_SCHEMA,
        month_partition("game_date"),
    )

    def publish() -> None:
        update_id = training_table.progress.get("update", 0) + 1
        steps = [
            partial(
                HALF_STATS_SPEC.follow,
                feature_store.halves,
                pitch_table,
                update=update_id,
            ),
            partial(
                OUTING_STATS_SPEC.follow,
                feature_store.outings,
                pitch_table,
                update=update_id,
            ),
            partial(
                feature_store.follow_rates, rates, rate_input_states, update=update_id
            ),
        ]
        run_concurrently(spark, steps)
        processed_versions = training_table.progress.get(
            "parts", [0] * len(feature_store.versions)
        )
        if processed_versions == feature_store.versions:
            return
        games = broadcast_if_small(feature_store.changed_games(processed_versions))
        changes = _diff_halves(
            training_table.read_matching(games), feature_store.training_rows(games)
        )
        changes = save_table(changes, f"{work_dir}/changes/{update_id}")
        upserts = with_sample_id(changes.filter(F.col("change_kind") != "deleted"))
        training_table.replace(
            changes.select(*HALF_KEY),
            upserts,
            update=update_id,
            parts=feature_store.versions,
        )

    def filter_date_range(df: DataFrame) -> DataFrame:
        return df.filter(F.col("game_date").between(start, end))

    merge_new_pitch_files(
        pitch_table,
        feeds,
        [first_load_before],
        filter_date_range,
        f"{start} to {end}",
        publish,
    )
    publish()

    changes = spark.read.parquet(
        f"{work_dir}/changes/{training_table.progress['update']}"
    )
    unchanged_df = training_table.read().join(changes, list(HALF_KEY), "left_anti")
    return changes.union(unchanged_df.select(*_OUTPUT_COLUMNS, F.lit("unchanged")))


def _diff_halves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the half-innings that differ between the two tables, with their latest values."""
    value_columns = [name for name in _OUTPUT_COLUMNS if name not in HALF_KEY]
    old, new = F.col("old"), F.col("new")

    def has_changed(name: str) -> Column:
        if name in MEASURES:
            return (old[name] != new[name]) & (
                F.abs(old[name] - new[name]) > _TOLERANCE
            )
        return old[name] != new[name]

    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(has_changed("label"), "relabelled")
        .when(F.greatest(*map(has_changed, value_columns)), "updated")
        .otherwise("unchanged")
    )
    old_df = before.select(*HALF_KEY, F.struct(*value_columns).alias("old"))
    new_df = after.select(*HALF_KEY, F.struct(*value_columns).alias("new"))
    changed_df = old_df.join(new_df, list(HALF_KEY), "full").filter(
        ~old.eqNullSafe(new)
    )
    latest_df = changed_df.withColumn("latest", F.coalesce(new, old))
    return latest_df.select(*HALF_KEY, "latest.*", change_kind.alias("change_kind"))
