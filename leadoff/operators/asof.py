"""As-of joins: point-in-time aggregates over each key's most recent events before a given date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.operators.joins import lookup_join
from leadoff.operators.rolling import preceding_frame, rolling
from leadoff.operators.selection import get_last_n_rows, summarize_last

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def summarize_before(
    dates_df: DataFrame,
    history_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each key and date in `dates_df`, aggregate its last `n` strictly earlier events.

    `order` starts with the date column, which both DataFrames must have. The measures are null if
    there are no earlier events. Only a day's last `n` events can ever be selected, so pruning the
    rest caps each key's timeline at `n` events per day. Dates are never joined to events.
    """
    date_col, *tie_breakers = order
    events_df = get_last_n_rows(
        history_df, [*by, date_col], tie_breakers, n
    ).withColumn("_is_event", F.lit(True))
    as_of_df = (
        dates_df.select(*by, date_col).distinct().withColumn("_is_event", F.lit(False))
    )
    timeline_df = events_df.dropna(subset=[*by, date_col]).unionByName(
        as_of_df, allowMissingColumns=True
    )

    event_window = (
        Window.partitionBy(*by, "_is_event").orderBy(*order).rowsBetween(1 - n, 0)
    )
    state = F.struct(
        *[measure.over(event_window).alias(name) for name, measure in measures.items()]
    )
    # As-of rows sort before same-day events, so they are forward-filled only from earlier dates.
    fill_window = Window.partitionBy(*by).orderBy(date_col, "_is_event", *tie_breakers)
    filled_state = F.last("_state", True).over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.repartition(*by)
        .withColumn("_state", F.when(F.col("_is_event"), state))
        .withColumn("_state", filled_state)
        .filter(~F.col("_is_event"))
        .select(*by, date_col, "_state.*")
    )


def summarize_as_known(
    dates_df: DataFrame,
    history_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Like `summarize_before`, but for late-arriving or revised events.

    Each history row is an event version, valid from VALID_FROM (inclusive) to VALID_TO (exclusive,
    null for the current version). Dates with no known events produce no row.

    A version can be pruned once `n` later events have their final versions. It is matched only to
    dates before that point, giving about `n` pairs per date regardless of history length.
    """
    date_col = order[0]
    versions_df = history_df.dropna(subset=[*by, date_col]).withColumn(
        "_from", F.greatest(VALID_FROM, F.date_add(date_col, 1))
    )
    finalized_dates = F.collect_list(F.when(F.col(VALID_TO).isNull(), F.col("_from")))
    # Superseded versions also occupy the frame; too few final versions only reduces pruning.
    lookahead = {preceding_frame(2 * n): {"_settled": finalized_dates}}
    lookahead_df = rolling(versions_df, by, [F.desc(name) for name in order], lookahead)
    expiry_date = F.least(
        VALID_TO, F.get(F.sort_array("_settled"), n - 1), F.expr("date'9999-12-31'")
    )
    active_df = (
        lookahead_df.withColumn("_until", expiry_date)
        .drop("_settled")
        .filter("_from < _until")
    )

    dates_by_key_df = dates_df.groupBy(*by).agg(F.collect_set(date_col).alias("_days"))
    valid_dates = F.filter(
        "_days", lambda day: (day >= F.col("_from")) & (day < F.col("_until"))
    )
    pairs_df = lookup_join(active_df, dates_by_key_df, by, "inner").withColumn(
        "_day", F.explode(valid_dates)
    )
    summary_df = summarize_last(
        pairs_df.drop("_days"), [*by, "_day"], order, n, measures
    )
    return summary_df.withColumnRenamed("_day", date_col)
