"""Team first-inning offense: daily stats, rolling rates and lagged pregame features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.features.pitches import filter_first_inning
from leadoff.functions.events import (
    BATTING_COUNTS,
    FEED_CODES,
    EventCodes,
    batting_rates,
    score_gain,
)
from leadoff.functions.halves import select_by_batting_side, half_inning_name
from leadoff.operators.columns import alias_columns
from leadoff.operators.rolling import (
    RowFrame,
    last,
    preceding_frame,
    rolling,
    rolling_daily,
)

HALF_ORDER = ("game_date", "game_pk", "inning_topbot")
DAY_ORDER = ("game_date", "half_inning")
RECENT_HALVES = 10
OFFENSE_COUNTS = ("runs_1st", *BATTING_COUNTS)

# Maps each per-half count to the column name of its lagged mean.
LAGGED_MEANS = {
    "runs_1st": "runs_rolling",
    "hits": "hits_rolling",
    "walks": "walks_rolling",
    "total_bases": "tb_rolling",
    "pa": "pa_rolling",
    "abs": "ab_rolling",
    "strikeouts": "k_rolling",
}

_SUM_COLUMNS = {count: f"_summed_{count}" for count in BATTING_COUNTS}


def offense_aggs() -> dict[str, Column]:
    """Return aggregates over a team's recent halves, which `with_team_rates` turns into features."""
    sums = {total: F.sum(count) for count, total in _SUM_COLUMNS.items()}
    return {"runs_rolling10_team": F.avg("runs_1st"), **sums}


def with_team_rates(totals: DataFrame) -> DataFrame:
    """Replace the sums from `offense_aggs` with on-base, slugging, strikeout and walk rates."""
    return totals.withColumns(_team_rates(_SUM_COLUMNS)).drop(*_SUM_COLUMNS.values())


def aggregate_team_daily_stats(
    pitches: DataFrame, codes: EventCodes = FEED_CODES
) -> DataFrame:
    """Aggregate OFFENSE_COUNTS per team, date and half, combining games that share those keys."""
    team = select_by_batting_side("away_team", "home_team").alias("team")
    daily_stats = (
        filter_first_inning(pitches)
        .groupBy(team, "game_date", "inning_topbot")
        .agg(score_gain().alias("runs_1st"), *alias_columns(codes.counts()))
    )
    half_inning = half_inning_name().alias("half_inning")
    return daily_stats.select("team", "game_date", half_inning, *OFFENSE_COUNTS)


def with_daily_offense(daily_stats: DataFrame) -> DataFrame:
    """Add the five team features over the last RECENT_HALVES daily rows, including the current one."""
    window_aggs = {last(RECENT_HALVES): offense_aggs()}
    return with_team_rates(rolling_daily(daily_stats, ["team"], DAY_ORDER, window_aggs))


def with_game_offense(halves: DataFrame, frame: RowFrame) -> DataFrame:
    """Add the five team features over a window frame of the team's per-game halves."""
    return with_team_rates(
        rolling(halves, ["team"], HALF_ORDER, {frame: offense_aggs()})
    )


def with_lagged_offense(
    halves: DataFrame, games: int = RECENT_HALVES, short_games: int = 7
) -> DataFrame:
    """Add long- and short-window means of previous halves' counts, plus long-window rates."""
    window_aggs: dict[RowFrame, dict[str, Column]] = {}
    for n, suffix in ((games, ""), (short_games, short_games)):
        for count, name in LAGGED_MEANS.items():
            window_aggs.setdefault(preceding_frame(n), {})[f"{name}{suffix}"] = F.avg(
                count
            )
    rates = _team_rates(LAGGED_MEANS)
    ops = rates["obp_team"] + rates["slg_team"]
    extra_bases = F.col("tb_rolling") - F.col("hits_rolling")
    rates |= {
        "iso_team": F.try_divide(extra_bases, "ab_rolling"),
        "ops_team": ops,
        # Approximate wOBA by weighting on-base and slugging equally.
        "woba_team": ops / 2,
    }
    return rolling(halves, ["team"], HALF_ORDER, window_aggs).withColumns(rates)


def _team_rates(columns: dict[str, str]) -> dict[str, Column]:
    return {
        f"{name}_team": rate
        for name, rate in batting_rates(columns).items()
        if name != "avg"
    }
