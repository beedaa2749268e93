"""Pitch-level deduplication, incremental merges, event flags and data quality checks."""

import datetime as dt
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.functions.conversions import to_string_sql
from leadoff.functions.events import FEED_CODES, EventCodes
from leadoff.functions.halves import (
    select_by_batting_side,
    half_inning_name,
    in_first_inning,
    in_known_half,
)
from leadoff.operators.columns import quoted, unique_column_name, union_batches
from leadoff.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    filter_by_keys,
)
from leadoff.operators.selection import top_rows
from leadoff.sources.deliveries import FileLedger
from leadoff.sources.feeds import Source
from leadoff.sources.merged import MergedTable
from leadoff.sources.schemas import PITCHES
from leadoff.sources.tables import read_table
from leadoff.workspace import materialize

PITCH_KEY = ("game_pk", "pitch_seq")
# SQL expression for a pitch's bit within its 64-pitch bucket.
_PITCH_BIT_SQL = "shiftleft(1L, pitch_seq & 63)"


def filter_first_inning(pitches: DataFrame) -> DataFrame:
    return pitches.filter(in_first_inning())


def deduplicate_pitches(
    pitches: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the latest version of each pitch by `landed_at`.

    Two extracts of the same version may differ in columns outside the declared schema. These break
    ties, compared as strings in column name order, so non-null values win over nulls and the result
    does not depend on extract order.

    Duplicates are rare, so they are flagged in one bitmap per 64-pitch bucket. If the buckets with
    duplicates are few enough to broadcast, only flagged pitches are shuffled and ranked, and the
    rest pass through unchanged.
    """
    extra_columns = sorted(
        (n.lower(), dtype) for n, dtype in pitches.dtypes if n not in PITCHES.columns
    )
    sort_exprs = [
        "landed_at",
        *[to_string_sql(quoted(name), dtype) for name, dtype in extra_columns],
    ]

    def keep_latest(df: DataFrame) -> DataFrame:
        return top_rows(df, PITCH_KEY, [F.expr(expr).desc() for expr in sort_exprs], 1)

    bucket_key = ["game_pk", unique_column_name(pitches, "_run")]
    bucketed = pitches.withColumn(bucket_key[1], F.shiftright("pitch_seq", 6))
    duplicate_bitmaps = materialize(_build_duplicate_bitmaps(bucketed, bucket_key))
    if duplicate_bitmaps.count() > max_broadcast_rows:
        return keep_latest(pitches)
    game_col, bucket_col, bitmap_col = (
        unique_column_name(pitches, name) for name in ("_game", "_number", "_marks")
    )
    duplicate_bitmaps = F.broadcast(
        duplicate_bitmaps.toDF(game_col, bucket_col, bitmap_col)
    )
    is_flagged = F.expr(
        f"game_pk = {game_col} AND {bucket_key[1]} = {bucket_col} AND {bitmap_col} & {_PITCH_BIT_SQL} != 0"
    )
    deduplicated = keep_latest(
        bucketed.join(duplicate_bitmaps, is_flagged, "left_semi")
    )
    return (
        bucketed.join(duplicate_bitmaps, is_flagged, "left_anti")
        .union(deduplicated)
        .drop(bucket_key[1])
    )


def _build_duplicate_bitmaps(
    pitches: DataFrame, bucket_key: Sequence[str]
) -> DataFrame:
    """Return each bucket that has duplicates, with a bitmap flagging at least the duplicated pitches.

    A pitch that appears twice cancels its own bit under XOR. If such pairs do not account for all
    the extra rows, every pitch in the bucket is flagged.
    """
    agg_exprs = (
        "count(1) AS n",
        f"bit_or({_PITCH_BIT_SQL}) AS seen",
        f"bit_xor({_PITCH_BIT_SQL}) AS odd",
    )
    buckets = (
        pitches.groupBy(*bucket_key)
        .agg(*map(F.expr, agg_exprs))
        .filter("n > bit_count(seen)")
    )
    bitmap_expr = (
        "if(n = bit_count(seen) + bit_count(seen ^ odd), seen ^ odd, seen) AS marks"
    )
    return buckets.selectExpr(*bucket_key, bitmap_expr)


def merge_pitches(table: MergedTable, batch: DataFrame, **progress) -> DataFrame:
    """Upsert `batch` with all its columns and return the current pitches of the affected games."""
    game_keys = materialize(batch.select("game_pk").distinct())

    def upsert(existing: DataFrame) -> DataFrame:
        return deduplicate_pitches(union_batches([existing, batch]))

    return filter_by_keys(
        table.merge(game_keys, upsert, dict(batch.dtypes), **progress), game_keys
    )


def merge_new_pitch_files(
    table: MergedTable,
    source: Source,
    batch_boundaries: Sequence[dt.datetime] = (),
    prepare: Callable[[DataFrame], DataFrame] = lambda pitches: pitches,
    scope: str = "",
    after_batch: Callable[[], object] = lambda: None,
) -> None:
    """Merge pitch files not yet in the table's ledger, regardless of their rows' ingestion times.

    Only new files are read. The initial load is split into batches by ingestion time. Files are
    recorded with the final batch, and rerunning a batch after an interruption is idempotent. If
    `prepare` filters rows, `scope` identifies the filter: files recorded under a different scope
    are merged again.
    """
    ledger_entries = (
        table.progress.get("ledger", []) if table.progress.get("scope") == scope else []
    )
    ledger = FileLedger(
        table.spark, source, PITCHES, f"{table.path}/ledger", ledger_entries
    )
    new_paths = ledger.new_files()
    if ledger_entries and not new_paths:
        return
    new_pitches = prepare(
        read_table(table.spark, source, PITCHES, extras=True, only=new_paths)
    )
    for since, until in pairwise(
        [None, *([] if ledger_entries else sorted(batch_boundaries)), None]
    ):
        batch = new_pitches.filter(ingested_between(since, until))
        merge_pitches(
            table,
            batch,
            scope=scope,
            ledger=ledger_entries if until else ledger.record(),
        )
        after_batch()


def ingested_between(since: dt.datetime | None, until: dt.datetime | None) -> Column:
    """Return a predicate for `since <= landed_at < until`. None leaves that end unbounded."""
    landed_at = F.col("landed_at")
    return (landed_at >= since if since else F.lit(True)) & (
        landed_at < until if until else F.lit(True)
    )


def with_event_flags(pitches: DataFrame, codes: EventCodes = FEED_CODES) -> DataFrame:
    """Add the season, the batting team, the first-inning half's name and the outcome flags."""
    return pitches.withColumns(
        {
            "season": F.year("game_date"),
            "bat_team": select_by_batting_side("away_team", "home_team"),
            "half_inning": F.when(in_first_inning(), half_inning_name()),
            **codes.flags(),
        }
    )


def with_outing_date(pitches: DataFrame) -> DataFrame:
    """Add `game_date_start`, the pitcher's earliest date in the game.

    It differs from `game_date` only for the rare outing that spans a suspension. Only those outings
    are joined back, which avoids shuffling the pitches as long as the lookup can be broadcast.
    """
    has_pitcher = F.col("pitcher").isNotNull()
    outing_dates = (
        pitches.filter(has_pitcher)
        .groupBy("game_pk", "pitcher")
        .agg(
            F.min("game_date").alias("game_date_start"),
            F.max("game_date").alias("game_date_end"),
        )
    )
    suspended = outing_dates.filter("game_date_start < game_date_end").drop(
        "game_date_end"
    )
    return lookup_join(
        pitches, broadcast_if_small(suspended), ["game_pk", "pitcher"]
    ).withColumn(
        "game_date_start",
        F.when(has_pitcher, F.coalesce("game_date_start", "game_date")),
    )


def failed_check_names() -> Column:
    """Return the comma-separated names of the checks a pitch fails, or an empty string if none."""
    checks = {
        "inning": F.col("inning") >= 1,
        "half": in_known_half(),
        "pitcher": F.col("pitcher").isNotNull(),
        "batter": F.col("batter").isNotNull(),
        "runs": F.col("runs") >= 0,
        "score": F.col("post_bat_score") >= 0,
    }
    failures = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in checks.items()
    ]
    return F.concat_ws(",", *failures)
