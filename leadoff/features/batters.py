"""Daily batter stats and rolling batting rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.functions.events import (
    BATTING_COUNTS,
    FEED_CODES,
    EventCodes,
    batting_rates,
)
from leadoff.operators.columns import alias_columns
from leadoff.operators.rolling import last, rolling_daily


def aggregate_batter_daily_stats(
    pitches: DataFrame, codes: EventCodes = FEED_CODES
) -> DataFrame:
    """Aggregate BATTING_COUNTS per batter and date. A doubleheader counts as one day."""
    with_batter = pitches.filter(F.col("batter").isNotNull())
    return with_batter.groupBy("batter", "game_date").agg(
        *alias_columns(codes.counts())
    )


def compute_batter_rolling_rates(daily_stats: DataFrame, days: int = 5) -> DataFrame:
    """Compute rates from counts summed over the last `days` playing days, including the current one."""
    sum_columns = {count: f"rolling_{count}" for count in BATTING_COUNTS}
    window_aggs = {
        last(days): {total: F.sum(count) for count, total in sum_columns.items()}
    }
    totals = rolling_daily(daily_stats, ["batter"], ["game_date"], window_aggs)
    return totals.select(
        "batter", "game_date", *alias_columns(batting_rates(sum_columns)), "rolling_pa"
    )
