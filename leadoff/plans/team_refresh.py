"""Incremental refresh of the team form table without reprocessing old pitches.

Each half-inning row stores its own totals and first pitch sequence number alongside its rolling
form. New pitches are merged into those aggregates, and form is recomputed only for the affected
teams, from the earliest affected date onward.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.pitches import filter_first_inning, ingested_between
from leadoff.features.teams import HALF_ORDER, RECENT_HALVES
from leadoff.functions.events import FEED_CODES
from leadoff.functions.halves import HALF_KEY, select_by_batting_side
from leadoff.operators.columns import union_tagged
from leadoff.operators.joins import broadcast_if_small, lookup_join
from leadoff.operators.rolling import preceding_frame, rolling
from leadoff.operators.selection import get_last_n_rows
from leadoff.plans.defaults import DELIVERY_CUTOFFS
from leadoff.sources.deliveries import FileLedger
from leadoff.sources.feeds import Source
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.schemas import PITCHES
from leadoff.sources.tables import read_table
from leadoff.workspace import materialize, new_run_dir

_HALF_TOTALS_SCHEMA = {
    "game_pk": "bigint",
    "inning_topbot": "string",
    "team": "string",
    "game_date": "date",
    "first_pitch": "int",
    "own_on_base": "bigint",
    "own_pa": "bigint",
}
_FORM_SCHEMA = {"n_previous": "bigint", "on_base": "bigint", "pa": "bigint"}
# The ID of the refresh that last changed the row, and whether it was an insert or an update.
_CHANGE_SCHEMA = {"changed_in": "int", "change_kind": "string"}


def incremental_team_form_refresh(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    first_load_before: dt.datetime = DELIVERY_CUTOFFS[-1],
) -> DataFrame:
    """Update the team form table with the pitches that landed since the last run.

    If the table does not exist, it is first built from data that landed before `first_load_before`.
    `change_kind` shows how the latest refresh with new pitches affected each row. A ledger tracks
    processed files. If any of them is modified or deleted, the table is rebuilt from the feed.
    """
    path = f"{output_dir or new_run_dir(spark)}/team_form"
    table = MergedTable(
        spark,
        path,
        _HALF_TOTALS_SCHEMA | _FORM_SCHEMA | _CHANGE_SCHEMA,
        month_partition("game_date"),
    )
    ledger = FileLedger(
        spark, data_dir, PITCHES, f"{path}/ledger", table.progress.get("ledger", [])
    )

    def read_pitches(paths: list[str]) -> DataFrame:
        return filter_first_inning(read_table(spark, data_dir, PITCHES, only=paths))

    if not table.progress:
        _run_initial_load(
            table, read_pitches(ledger.new_files()), ledger.record(), first_load_before
        )
    elif not ledger.parts or ledger.has_lost_files():
        ledger.parts.clear()
        _run_full_rebuild(table, read_pitches(ledger.new_files()), ledger.record())

    unprocessed_df = read_pitches(ledger.new_files())
    if cutoff := table.progress.get("landed_before"):
        is_deferred = ingested_between(dt.datetime.fromisoformat(cutoff), None)
        unprocessed_df = unprocessed_df.union(
            read_pitches(ledger.recorded_files()).filter(is_deferred)
        )
    if not unprocessed_df.isEmpty():
        _run_incremental_refresh(table, unprocessed_df, ledger.record())

    latest_change_kind = F.when(
        F.col("changed_in") == table.progress["refresh"], F.col("change_kind")
    )
    return table.read().select(
        *HALF_KEY,
        "team",
        "game_date",
        *_FORM_SCHEMA,
        F.try_divide("on_base", "pa").alias("obp_team"),
        F.coalesce(latest_change_kind, F.lit("unchanged")).alias("change_kind"),
    )


def _run_initial_load(
    table: MergedTable, pitches: DataFrame, ledger: list[str], cutoff: dt.datetime
) -> None:
    halves = _merge_partial_aggregates(
        _compute_partial_aggregates(pitches.filter(ingested_between(None, cutoff)))
    )
    change_defaults = {"changed_in": F.lit(0), "change_kind": F.lit("unchanged")}
    form_df = _with_rolling_form(halves).withColumns(change_defaults)
    table.upsert(
        form_df, HALF_KEY, ledger=ledger, landed_before=cutoff.isoformat(), refresh=0
    )


def _run_full_rebuild(
    table: MergedTable, pitches: DataFrame, ledger: list[str]
) -> None:
    stored_df = table.read()
    refresh = table.progress["refresh"] + 1
    current_df = materialize(
        _with_rolling_form(
            _merge_partial_aggregates(_compute_partial_aggregates(pitches))
        )
    )
    changes = materialize(_detect_changes(stored_df, current_df, refresh))
    deleted_df = stored_df.join(current_df, list(HALF_KEY), "left_anti")
    keys = changes.select(*HALF_KEY).union(deleted_df.select(*HALF_KEY))
    table.replace(keys, changes, ledger=ledger, refresh=refresh)


def _run_incremental_refresh(
    table: MergedTable, pitches: DataFrame, ledger: list[str]
) -> None:
    stored_df = table.read()
    new_totals = materialize(_compute_partial_aggregates(pitches))
    old_totals = stored_df.select(*_HALF_TOTALS_SCHEMA).join(
        new_totals, list(HALF_KEY), "left_semi"
    )
    # A late-arriving first pitch can change a half-inning's team or date, so refresh old and new.
    changed_halves = old_totals.unionByName(
        _merge_partial_aggregates(old_totals.unionByName(new_totals))
    )
    start_dates = changed_halves.groupBy("team").agg(F.min("game_date").alias("since"))
    history = lookup_join(stored_df, broadcast_if_small(start_dates), ["team"], "inner")

    affected_df = history.filter("game_date >= since")
    lookback_df = get_last_n_rows(
        history.filter("game_date < since"), ["team"], HALF_ORDER, RECENT_HALVES
    )
    halves = _merge_partial_aggregates(
        affected_df.select(*_HALF_TOTALS_SCHEMA).unionByName(new_totals)
    )
    form_df = _with_rolling_form(
        union_tagged(
            {True: halves, False: lookback_df.select(*_HALF_TOTALS_SCHEMA)},
            "is_affected",
        )
    )

    refresh = table.progress["refresh"] + 1
    changes = _detect_changes(affected_df, form_df.filter("is_affected"), refresh)
    table.upsert(changes, HALF_KEY, ledger=ledger, refresh=refresh)


def _detect_changes(
    stored_df: DataFrame, current_df: DataFrame, refresh: int
) -> DataFrame:
    """Return new and changed rows. A change to only a row's own totals is not marked 'updated'."""
    output_values = F.struct("team", "game_date", *_FORM_SCHEMA)
    all_values = F.struct(*_HALF_TOTALS_SCHEMA, *_FORM_SCHEMA)
    old_df = stored_df.select(
        *HALF_KEY,
        output_values.alias("was_shown"),
        all_values.alias("was"),
        *_CHANGE_SCHEMA,
    )
    change_kind = F.when(F.isnull("was"), "inserted").when(
        output_values != F.col("was_shown"), "updated"
    )
    changes = current_df.join(old_df, list(HALF_KEY), "left").filter(
        ~all_values.eqNullSafe(F.col("was"))
    )
    return changes.withColumns(
        {
            "changed_in": F.when(change_kind.isNotNull(), refresh).otherwise(
                F.col("changed_in")
            ),
            "change_kind": F.coalesce(change_kind, "change_kind"),
        }
    )


def _compute_partial_aggregates(pitches: DataFrame) -> DataFrame:
    """Compute partial half-inning totals that can be merged with each other and with stored totals."""
    counts = FEED_CODES.counts()
    team = select_by_batting_side("away_team", "home_team").alias("team")
    return pitches.groupBy(*HALF_KEY, team, "game_date").agg(
        F.min("pitch_seq").alias("first_pitch"),
        (counts["hits"] + counts["walks"]).alias("own_on_base"),
        counts["pa"].alias("own_pa"),
    )


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*HALF_KEY).agg(
        *[
            F.min(F.struct("first_pitch", name))[name].alias(name)
            for name in ("team", "game_date")
        ],
        F.min("first_pitch").alias("first_pitch"),
        F.sum("own_on_base").alias("own_on_base"),
        F.sum("own_pa").alias("own_pa"),
    )


def _with_rolling_form(halves: DataFrame) -> DataFrame:
    aggs = {
        "n_previous": F.count("*"),
        "on_base": F.sum("own_on_base"),
        "pa": F.sum("own_pa"),
    }
    form_df = rolling(
        halves, ["team"], HALF_ORDER, {preceding_frame(RECENT_HALVES): aggs}
    )
    return form_df.fillna(0, list(_FORM_SCHEMA))
