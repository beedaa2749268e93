"""Per-game pitcher stats and rolling features over recent games."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.functions.events import FEED_CODES, EventCodes, score_gain
from leadoff.operators.columns import move_columns_last, alias_columns
from leadoff.operators.rolling import last, preceding_frame, rolling
from leadoff.sources.schemas import PITCHER_COUNTS

OUTING_KEY = ("game_pk", "pitcher")
OUTING_ORDER = ("game_date_start", "game_pk")
GAME_LOG_ORDER = ("game_date", "split_no")
RECENT_OUTINGS = 5


def pitcher_count_aggs(codes: EventCodes = FEED_CODES) -> dict[str, Column]:
    """Return aggregate expressions for the pitcher counts that are simple sums over pitches."""
    counts = codes.counts()
    return {
        "hits_allowed": counts["hits"],
        "walks": counts["walks"],
        "strikeouts": counts["strikeouts"],
    }


def pitcher_lines(
    pitches: DataFrame, codes: EventCodes = FEED_CODES, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate all innings to one row per outing with its start date, season and PITCHER_COUNTS."""
    outings = (
        pitches.filter(F.col("pitcher").isNotNull())
        .groupBy(*OUTING_KEY, *also_by)
        .agg(
            F.min("game_date").alias("game_date_start"),
            *alias_columns(pitcher_count_aggs(codes)),
            F.count_distinct("batter").alias("batters_faced"),
            score_gain().alias("runs_allowed"),
        )
    )
    return outings.withColumn("season", F.year("game_date_start"))


def mean_count_aggs(prefix: str = "", suffix: str = "") -> dict[str, Column]:
    """Return a mean aggregate expression for each of PITCHER_COUNTS."""
    return {f"{prefix}{count}{suffix}": F.avg(count) for count in PITCHER_COUNTS}


def xera_mean_agg() -> dict[str, Column]:
    return {"xera_rolling": F.avg("xera_season")}


def with_rolling_pitcher_stats(outings: DataFrame, games: int = 3) -> DataFrame:
    """Add each count's mean over the last `games` outings, including the current one."""
    window_aggs = {last(games): mean_count_aggs(suffix=f"_rolling{games}")}
    return rolling(outings, ["pitcher"], OUTING_ORDER, window_aggs)


def with_lagged_pitcher_stats(
    outings: DataFrame,
    games: int = RECENT_OUTINGS,
    short_games: int = 3,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add long- and short-window means and mean strikeout and walk rates over previous outings.

    `extra_aggs` are additional aggregates to compute over the long window in the same pass.
    """
    window_aggs = {
        preceding_frame(n): mean_count_aggs(suffix=f"_rolling{n}")
        for n in (games, short_games)
    }
    long_window_aggs = {
        "k_pct": F.avg(F.try_divide("strikeouts", "batters_faced")),
        "bb_pct": F.avg(F.try_divide("walks", "batters_faced")),
        **(extra_aggs or {}),
    }
    window_aggs[preceding_frame(games)] |= long_window_aggs
    return move_columns_last(
        rolling(outings, ["pitcher"], OUTING_ORDER, window_aggs), long_window_aggs
    )


def with_lagged_xera(outings: DataFrame, games: int = RECENT_OUTINGS) -> DataFrame:
    """Add `xera_rolling`, the mean `xera_season` of the previous outings."""
    return rolling(
        outings, ["pitcher"], OUTING_ORDER, {preceding_frame(games): xera_mean_agg()}
    )


def compute_pregame_means(outings: DataFrame, games: int = RECENT_OUTINGS) -> DataFrame:
    """Replace each outing's counts with their means over the previous outings of that season."""
    return rolling(
        outings,
        ["pitcher", "season"],
        OUTING_ORDER,
        {preceding_frame(games): mean_count_aggs()},
    )
