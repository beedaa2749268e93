"""Tests for row numbers, running totals, rolling windows and as-of joins against plain Python."""

import datetime as dt
import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadoff.operators.asof import summarize_as_known, summarize_before
from leadoff.operators.ordering import (
    number_rows,
    number_within_groups,
    with_running_totals,
)
from leadoff.operators.rolling import last, preceding_frame, rolling, rolling_daily
from leadoff.operators.selection import get_latest_records, summarize_last
from leadoff.sources.tables import create_small_dataframe
from tests.support import parse_date, values

pytestmark = pytest.mark.usefixtures("many_partitions")

SERIES_COLUMNS = {"key": "string", "step": "bigint", "x": "bigint"}
EVENT_COLUMNS = {"key": "string", "on": "date", "id": "bigint"}
VERSION_COLUMNS = {
    **EVENT_COLUMNS,
    "x": "int",
    "valid_from": "date",
    "valid_to": "date",
}
START_DATE = parse_date("2024-04-01")


def sample_skewed_key(rng: random.Random) -> str | None:
    return rng.choices(["hot", "b", "c", None], [6, 2, 1, 1])[0]


def after(days: int) -> dt.date:
    return START_DATE + dt.timedelta(days)


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    df = spark.range(5_000, numPartitions=5).selectExpr("id", "id * 7919 % 13 AS tied")
    numbered = number_rows(df, [F.desc("tied"), "id"])
    expected = sorted(range(5_000), key=lambda i: (-(i * 7919 % 13), i))
    assert numbered.size == 5_000
    assert values(numbered.rows, "row_no", "id") == list(enumerate(expected, 1))


def test_numbering_and_rolling_handle_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], SERIES_COLUMNS)
    assert number_rows(empty_df, ["step"]).size == 0
    assert number_within_groups(empty_df, ["key"], ["step"], "place").count() == 0
    assert (
        rolling(empty_df, ["key"], ["step"], {last(3): {"mean": F.avg("x")}}).count()
        == 0
    )


def test_running_totals_span_partitions_and_keep_null_keys(spark):
    rng = random.Random(1)
    rows = [(sample_skewed_key(rng), step, rng.randint(-5, 9)) for step in range(800)]
    series_df = create_small_dataframe(spark, rows, SERIES_COLUMNS)
    totals_df = with_running_totals(series_df, ["key"], ["step"], {"sum": F.col("x")})
    expected = []
    for key in {row[0] for row in rows}:
        _, steps, amounts = zip(*[row for row in rows if row[0] == key])
        expected += [
            (step, total, sum(amounts))
            for step, total in zip(steps, accumulate(amounts))
        ]
    assert values(totals_df, "step", "sum", "sum_total") == sorted(expected)


@pytest.mark.parametrize("roll", [rolling, rolling_daily])
def test_rolling_windows_do_not_cross_keys(spark, roll):
    rows = [
        (key, step, step * scale)
        for key, scale in (("a", 1), ("b", 10))
        for step in (1, 2, 3)
    ]
    aggs_by_frame = {
        preceding_frame(3): {"before": F.avg("x")},
        last(3): {"so_far": F.avg("x")},
    }
    result_df = roll(
        create_small_dataframe(spark, rows, SERIES_COLUMNS),
        ["key"],
        ["step"],
        aggs_by_frame,
    )
    _, _, lagged_means, inclusive_means = zip(
        *values(result_df, "key", "step", "before", "so_far")
    )
    assert lagged_means == (None, 1, 1.5, None, 10, 15)
    assert inclusive_means == (1, 1.5, 2, 10, 15, 20)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    keys=st.lists(
        st.sampled_from(["hot", "hot", "hot", "b", None]), min_size=1, max_size=60
    ),
    n=st.integers(1, 6),
    block_rows=st.integers(1, 15),
)
def test_rolling_matches_plain_window_for_any_block_size(spark, keys, n, block_rows):
    df = create_small_dataframe(
        spark, [(key, step, step) for step, key in enumerate(keys)], SERIES_COLUMNS
    )
    frame_values = F.collect_list("x")
    aggs_by_frame = {
        preceding_frame(n): {"lagged": frame_values},
        last(n): {"recent": frame_values},
    }
    result_df = rolling(df.repartition(3), ["key"], ["step"], aggs_by_frame, block_rows)
    expected = []
    for step, key in enumerate(keys):
        prior_steps = [i for i in range(step) if keys[i] == key]
        expected.append((step, prior_steps[-n:], [*prior_steps, step][-n:]))
    assert values(result_df, "step", "lagged", "recent") == expected


def test_get_latest_records_keeps_whole_row_including_nulls(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 5), ("a", 2, None), ("a", 2, None), ("b", 1, 7)],
        SERIES_COLUMNS,
    )
    assert values(get_latest_records(df, ["key"], "step"), "key", "x") == [
        ("a", None),
        ("b", 7),
    ]


def test_summarize_last_selects_rows_before_skipping_nulls(spark):
    df = create_small_dataframe(
        spark, [("a", 1, 100), ("a", 2, None), ("a", 3, 4)], SERIES_COLUMNS
    )
    summary_df = summarize_last(df, ["key"], ["step"], 2, {"mean": F.avg("x")})
    assert values(summary_df, "mean") == [(4,)]


def test_summarize_before_uses_only_strictly_earlier_dates(spark):
    rng = random.Random(2)
    events = [
        (sample_skewed_key(rng), after(rng.randrange(3, 25)), i) for i in range(300)
    ]
    events.append(("b", None, 300))
    key_dates = [
        (key, after(offset))
        for key in ("hot", "b", "c", "new", None)
        for offset in range(28)
    ]
    summary_df = summarize_before(
        create_small_dataframe(
            spark, key_dates + key_dates, {"key": "string", "on": "date"}
        ),
        create_small_dataframe(spark, events, EVENT_COLUMNS),
        ["key"],
        ["on", "id"],
        4,
        {"ids": F.collect_list("id")},
    )
    actual = {(row.key, row.on): row.ids for row in summary_df.collect()}
    assert summary_df.count() == len(key_dates)
    for key, as_of in key_dates:
        prior_events = sorted(
            e[1:] for e in events if key and e[0] == key and e[1] and e[1] < as_of
        )
        assert actual[key, as_of] == ([i for _, i in prior_events[-4:]] or None)


def test_late_revised_and_deleted_events_count_only_within_validity_interval(spark):
    rng = random.Random(3)
    versions = []
    for i in range(250):
        key, event_day = sample_skewed_key(rng), rng.randrange(25)
        arrival_day = event_day + rng.choice([0, 1, 1, 1, 9])
        revision_day = arrival_day + rng.randint(1, 8) if rng.random() < 0.3 else None
        versions.append(
            (
                key,
                after(event_day),
                i,
                i,
                after(arrival_day),
                revision_day and after(revision_day),
            )
        )
        if revision_day and rng.random() < 0.8:
            versions.append(
                (key, after(event_day), i, i + 1_000, after(revision_day), None)
            )
    key_dates = [
        (key, after(offset)) for key in ("hot", "b", "c") for offset in range(45)
    ]
    summary_df = summarize_as_known(
        create_small_dataframe(spark, key_dates, {"key": "string", "on": "date"}),
        create_small_dataframe(spark, versions, VERSION_COLUMNS),
        ["key"],
        ["on", "id"],
        3,
        {"xs": F.sort_array(F.collect_list("x"))},
    )
    expected = []
    for key, as_of in key_dates:
        valid_versions = sorted(
            (event_date, i, x)
            for event_key, event_date, i, x, valid_from, valid_to in versions
            if event_key == key
            and event_date < as_of
            and valid_from <= as_of < (valid_to or dt.date.max)
        )
        if valid_versions:
            expected.append((key, as_of, sorted(x for _, _, x in valid_versions[-3:])))
    assert values(summary_df, "key", "on", "xs") == sorted(expected)
