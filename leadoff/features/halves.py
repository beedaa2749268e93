"""Context, batting stats and run labels for each half of the first inning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.features.pitches import filter_first_inning
from leadoff.functions.events import (
    BATTING_COUNTS,
    FEED_CODES,
    EventCodes,
    run_label,
    runs_scored,
    score_gain,
)
from leadoff.functions.halves import (
    BOT,
    HALF_KEY,
    TOP,
    select_by_batting_side,
    in_half,
    is_home_team,
)
from leadoff.operators.columns import alias_columns, quoted, rename_with_affixes
from leadoff.operators.selection import top_rows

HALF_PREFIXES = {TOP: "top_", BOT: "bot_"}
_CONTEXT_COLUMNS = ("game_date", "pitcher", "home_team", "away_team")


def build_half_labels(pitches: DataFrame) -> DataFrame:
    """Return one row per first-inning half with both run measures and `label` (1 if a run scored)."""
    return (
        filter_first_inning(pitches)
        .groupBy(*HALF_KEY)
        .agg(
            runs_scored().alias("runs_scored"),
            score_gain().alias("runs_1st"),
            run_label(runs_scored()).alias("label"),
        )
    )


def half_lines(
    pitches: DataFrame, codes: EventCodes = FEED_CODES, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per first-inning half with its context columns, batting stats and `label`.

    Context comes from the half's first pitch, so a pitching change does not replace the starter.
    Selecting it requires a sort, so pitches are pre-aggregated by context to reduce the input.
    """
    group_keys = [*HALF_KEY, *also_by]
    partial_stats = (
        filter_first_inning(pitches)
        .groupBy(*group_keys, *_CONTEXT_COLUMNS)
        .agg(
            F.min("pitch_seq").alias("pitch_seq"),
            F.sum("runs").alias("runs"),
            F.min("post_bat_score").alias("low_score"),
            F.max("post_bat_score").alias("high_score"),
            *alias_columns(codes.counts()),
        )
    )
    half_stats = partial_stats.groupBy(*group_keys).agg(
        *[
            _first_non_null_by_pitch_order(F.col(name)).alias(name)
            for name in _CONTEXT_COLUMNS
        ],
        _first_non_null_by_pitch_order(
            select_by_batting_side("away_team", "home_team")
        ).alias("team"),
        score_gain("low_score", "high_score").alias("runs_1st"),
        *[F.sum(count).alias(count) for count in BATTING_COUNTS],
        run_label(runs_scored()).alias("label"),
    )
    return half_stats.withColumns(
        {
            "inning": F.lit(1),
            "season": F.year("game_date"),
            "is_home_team": is_home_team(),
        }
    )


def pivot_halves(
    halves: DataFrame,
    game_key: str,
    columns: Sequence[str],
    dedup_order: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per game with `columns` as `top_*` and `bot_*`, dropping games missing a half.

    If `dedup_order` is given, each half is deduplicated by keeping the first row in that order.
    """
    half_dfs = []
    for half, prefix in HALF_PREFIXES.items():
        half_df = halves.filter(in_half(half))
        if dedup_order:
            half_df = top_rows(half_df, [game_key], dedup_order, 1)
        half_dfs.append(
            rename_with_affixes(
                half_df.select(game_key, *map(quoted, columns)), columns, prefix
            )
        )
    top, bot = half_dfs
    return top.join(bot, game_key)


def pivoted_column_names(names: Sequence[str]) -> tuple[str, ...]:
    return tuple(prefix + name for prefix in HALF_PREFIXES.values() for name in names)


def build_inning_labels(
    halves: DataFrame, columns: Sequence[str], dedup_order: Sequence[str] = ()
) -> DataFrame:
    """Pivot halves to one row per game, with the top half's date and `label` 1 if either scored."""
    pivoted = pivot_halves(
        halves, "game_pk", [*columns, "game_date", "label"], dedup_order
    )
    return pivoted.select(
        "game_pk",
        F.col("top_game_date").alias("game_date"),
        *map(quoted, pivoted_column_names([*columns, "label"])),
        F.greatest("top_label", "bot_label").alias("label"),
    )


def unpivot_halves(games: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the `top_*` and `bot_*` versions of `columns` into two rows per game."""
    half_structs = [
        f"struct('{half}' AS inning_topbot, {', '.join(f'{prefix}{c} AS {c}' for c in columns)})"
        for half, prefix in HALF_PREFIXES.items()
    ]
    return games.selectExpr(
        "game_pk", "game_date", f"inline(array({', '.join(half_structs)}))"
    )


def _first_non_null_by_pitch_order(value: Column) -> Column:
    """Aggregate to the first non-null value by `pitch_seq`, breaking ties by the smallest value."""
    return F.min(
        F.when(value.isNotNull(), F.struct("pitch_seq", value.alias("value")))
    )["value"]
