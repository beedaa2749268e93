"""Raw feed ingestion jobs: validation, upserts, unions and CSV export."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.pitches import failed_check_names, merge_new_pitch_files
from leadoff.features.venues import home_parks
from leadoff.operators.columns import (
    rename_conflicting_columns,
    nan_to_null,
    quoted,
    union_batches,
    union_tagged,
)
from leadoff.operators.joins import broadcast_if_small, lookup_join
from leadoff.operators.profile import top_null_columns
from leadoff.plans.backfill import with_month
from leadoff.plans.defaults import DELIVERY_CUTOFFS, HISTORY_END, HISTORY_START
from leadoff.sources.csv_files import export_csv, read_csv, save_csv, write_csv
from leadoff.sources.editions import new_edition
from leadoff.sources.feeds import Feeds, Source
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.schemas import PARK_FACTORS, PITCHER_SEASONS, PITCHES, TEAMS
from leadoff.sources.tables import read_table, save_table
from leadoff.workspace import new_run_dir


def pitcher_season_load(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    first_season: int = HISTORY_START.year,
    last_season: int = HISTORY_END.year,
) -> DataFrame:
    """Union the provider's season pitching tables into one CSV table and write a null report."""
    output_dir = output_dir or new_run_dir(spark)
    stats_df = read_table(spark, data_dir, PITCHER_SEASONS)
    seasons = range(first_season, last_season + 1)
    combined_df = union_tagged(
        {s: stats_df.filter(F.col("season") == s) for s in seasons}, "season"
    )
    saved_df = save_csv(combined_df, f"{output_dir}/combined_pitcher_seasons")
    write_csv(top_null_columns(saved_df), f"{output_dir}/reports/pitcher_season_gaps")
    return saved_df


def pitch_csv_roundtrip(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Export all pitches to CSV and read the export back.

    Other tools cannot distinguish null, NaN and empty strings in CSV, so all three are written as
    empty fields. The files are gzipped if there are over a million pitches.
    """
    path = f"{output_dir or new_run_dir(spark)}/pitch_export.csv"
    pitches = _flatten_for_csv(
        _replace_nan_with_null(read_table(spark, data_dir, PITCHES, extras=True))
    )
    export_csv(pitches, path)
    return read_csv(
        spark, path, replace(PITCHES, columns=dict(pitches.dtypes)), line_end="\n"
    )


def pitch_validation(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Split raw pitches into accepted and quarantined tables, and return the quarantined rows."""
    pitches = read_table(spark, data_dir, PITCHES, extras=True)
    _, quarantined_df = _validate_and_quarantine(
        pitches, output_dir or new_run_dir(spark)
    )
    return quarantined_df.select(
        "game_pk", "pitch_seq", "game_date", "landed_at", "reasons"
    )


def wide_feed_ingest(
    spark: SparkSession,
    data_dir: Source,
    deliveries: Sequence[str] = (),
    park_table: str | None = None,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Store, validate and export batches with differing schemas, keeping all pitch and park columns.

    `deliveries` and `park_table` are paths that default to the tables in `data_dir`. Missing
    columns and NaN values become null, and conflicting types are widened to a common type.
    Returns the accepted rows plus the quarantined rows with their `reasons`. Each run writes a new
    output version, which replaces the previous one only once it is complete.
    The CSV files are gzipped if over a million rows are accepted.
    """
    output_dir, feeds = output_dir or new_run_dir(spark), Feeds.of(data_dir)
    if park_table:
        feeds = feeds.with_path(PARK_FACTORS, park_table)
    teams = read_table(spark, feeds, TEAMS)
    parks = _replace_nan_with_null(read_table(spark, feeds, PARK_FACTORS, extras=True))
    parks = rename_conflicting_columns(parks, PITCHES.columns, "park_")
    sources = [feeds.with_path(PITCHES, path) for path in deliveries] or [feeds]
    raw_df = union_batches(
        read_table(spark, source, PITCHES, extras=True) for source in sources
    )

    in_range_df = with_month(
        _replace_nan_with_null(raw_df).filter(F.col("game_date").between(start, end))
    )
    park_lookup = broadcast_if_small(home_parks(teams, parks, "home_team", "team_abbr"))
    with new_edition(spark, output_dir) as folder:
        path = f"{folder}/pitches_by_month.parquet"
        in_range_df.write.parquet(path, partitionBy="month")
        stored_df = spark.read.schema(in_range_df.schema).parquet(path).drop("month")
        enriched_df = lookup_join(
            rename_conflicting_columns(stored_df, parks.columns, "feed_"),
            park_lookup,
            ["home_team"],
        )
        accepted_df, quarantined_df = _validate_and_quarantine(enriched_df, folder)
        export_csv(_flatten_for_csv(accepted_df), f"{folder}/accepted_pitches.csv")
    return union_batches([accepted_df, quarantined_df])


def pitch_corrections_upsert(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    cuts: Sequence[dt.datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Upsert new files into the current pitches table, which other jobs can read.

    The initial load runs in batches bounded by the timestamps in `cuts`. The table keeps every
    source column and a ledger of merged files, so later runs ingest only unprocessed files.
    """
    table = current_pitches(spark, output_dir or new_run_dir(spark))
    merge_new_pitch_files(table, data_dir, cuts)
    return table.read()


def changing_schema_merge(
    spark: SparkSession, data_dir: Source, store_dir: str | None = None
) -> DataFrame:
    """Upsert batches into the current pitches table with schema evolution.

    `data_dir` may be a plain landing directory with Parquet, CSV and JSON files at any depth.
    Declared columns keep their types. Other columns widen to double if they mix integers and
    doubles, and to string if any batch has strings. NaN becomes null, as does a column missing from
    the batch that holds a row's latest version. A value that cannot be stored losslessly fails the
    run and leaves the table unchanged.
    """
    feeds = Feeds.of(data_dir)
    try:
        feeds.path(spark, PITCHES)
    except FileNotFoundError:
        feeds = feeds.with_path(PITCHES, feeds.folder)
    table = current_pitches(spark, store_dir or new_run_dir(spark))
    merge_new_pitch_files(table, feeds, prepare=_replace_nan_with_null)
    return table.read()


def current_pitches(spark: SparkSession, folder: str) -> MergedTable:
    """Return the stored table that holds the latest version of every pitch."""
    path = f"{folder}/current_pitches"
    return MergedTable(
        spark, path, PITCHES.columns, month_partition("game_date"), logs_keys=True
    )


def _validate_and_quarantine(
    pitches: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Save and return the accepted rows and the quarantined rows with their failure `reasons`."""
    checked_df = rename_conflicting_columns(pitches, ["reasons"], "feed_").withColumn(
        "reasons", failed_check_names()
    )
    is_valid = F.col("reasons") == ""
    return (
        save_table(
            checked_df.filter(is_valid).drop("reasons"),
            f"{folder}/accepted_pitches.parquet",
        ),
        save_table(
            checked_df.filter(~is_valid), f"{folder}/quarantined_pitches.parquet"
        ),
    )


def _replace_nan_with_null(rows: DataFrame) -> DataFrame:
    return nan_to_null(
        rows, [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    )


def _flatten_for_csv(rows: DataFrame) -> DataFrame:
    """Serialize nested columns as JSON and replace empty strings with null for CSV output."""
    conversions = {}
    for name, dtype in rows.dtypes:
        if dtype == "string":
            conversions[name] = F.nullif(quoted(name), F.lit(""))
        elif dtype.startswith(("array", "map", "struct")):
            conversions[name] = F.to_json(quoted(name))
    return rows.withColumns(conversions)
