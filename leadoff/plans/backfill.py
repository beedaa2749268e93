"""Backfill a date range of ingested pitches into a table partitioned by month."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.operators.columns import rename_conflicting_columns
from leadoff.plans.defaults import HISTORY_END, HISTORY_START
from leadoff.sources import files
from leadoff.sources.deliveries import FILE_STAMP
from leadoff.sources.feeds import Source
from leadoff.sources.schemas import PITCHES
from leadoff.sources.tables import read_table, save_table, create_small_dataframe
from leadoff.workspace import new_run_dir

log = logging.getLogger(__name__)

# Batched months share a feed scan unless a read fails; an interruption loses at most one batch.
MONTHS_PER_BATCH = 12
# Spark's error class for an input file that is missing, corrupt or malformed.
_READ_FAILURE = "FAILED_READ_FILE"
_SOURCE_STAMP = "_source_file_stamp"


class MonthRange(NamedTuple):
    """An inclusive range of requested or stored dates within one calendar month."""

    first: dt.date
    last: dt.date

    @property
    def name(self) -> str:
        return f"{self.first:%Y-%m}"


def pitch_backfill(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    reload: bool = False,
) -> DataFrame:
    """Write the pitches in a date range to monthly partitions and return a summary per month.

    All feed columns are kept. A completed month is rewritten only if its source files have changed
    or `reload` is set, so the job can resume after an interruption and each month can be replaced
    independently. A month that cannot be read is reported as 'failed' and is retried on the next
    run.
    """
    if start > end:
        raise ValueError(f"the span starts on {start}, after its end on {end}")
    store = _MonthlyStore(
        spark, f"{output_dir or new_run_dir(spark)}/pitches_by_month.parquet"
    )
    pitches = read_table(
        spark, data_dir, PITCHES, extras=True, marks=[f"{FILE_STAMP} {_SOURCE_STAMP}"]
    )
    months = split_into_months(
        create_small_dataframe(spark, [(start, end)], {"start": "date", "end": "date"})
    )

    target_months = [
        store.with_stored_days(MonthRange(*row)) for row in months.collect()
    ]
    failed_months = []
    for batch in batched(target_months, MONTHS_PER_BATCH):
        failed_months += _load(store, pitches, batch, reload)
    return _summarize_month_status(
        months,
        store.read().filter(F.col("game_date").between(start, end)),
        failed_months,
    )


def split_into_months(spans: DataFrame) -> DataFrame:
    """Split each range from `start` through `end` into calendar months, clipped to the range."""
    months_sql = (
        "explode(sequence(trunc(start, 'month'), end, interval 1 month)) AS month"
    )
    return spans.selectExpr("start", "end", months_sql).select(
        F.greatest("month", "start").alias("month_start"),
        F.least(F.last_day("month"), "end").alias("month_end"),
    )


def with_month(pitches: DataFrame) -> DataFrame:
    """Add the `month` partition column, renaming any feed column that conflicts with it."""
    renamed = rename_conflicting_columns(pitches, ["month"], "feed_")
    return renamed.withColumn("month", F.trunc("game_date", "month"))


class _MonthlyStore:
    """A pitch table partitioned by month.

    Each completed month has a marker file with its date range and source file fingerprint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        names = files.list_directory(spark, f"{path}/_loaded")
        self._markers = {
            name: files.read_text(spark, f"{path}/_loaded/{name}") for name in names
        }

    def with_stored_days(self, requested: MonthRange) -> MonthRange:
        """Extend `requested` to cover the month's stored dates, so an overwrite keeps them."""
        stored_bounds = map(
            dt.date.fromisoformat, self._markers.get(requested.name, "").split()[:2]
        )
        bounds = [*requested, *stored_bounds]
        return MonthRange(min(bounds), max(bounds))

    def update(
        self, pitches: DataFrame, months: Sequence[MonthRange], reload: bool
    ) -> None:
        month_name = F.date_format("game_date", "yyyy-MM").alias("name")
        file_stamps = pitches.filter(_in_month_ranges(months)).select(
            "game_date", F.col(_SOURCE_STAMP).alias("file")
        )
        fingerprints = (
            file_stamps.distinct()
            .groupBy(month_name)
            .agg(F.expr("bit_xor(DISTINCT file)"))
        )
        fingerprints = dict(fingerprints.collect())
        markers = {
            month: f"{month.first} {month.last} {fingerprints.get(month.name)}"
            for month in months
        }
        stale_months = [
            month
            for month in months
            if reload or markers[month] != self._markers.get(month.name)
        ]

        if non_empty_months := [
            month for month in stale_months if month.name in fingerprints
        ]:
            writer = with_month(
                pitches.filter(_in_month_ranges(non_empty_months)).drop(_SOURCE_STAMP)
            ).write
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self._path, mode="overwrite", partitionBy="month")
        for month in stale_months:
            partition_path = f"{self._path}/month={month.name}-01"
            if month not in non_empty_months and files.exists(
                self._spark, partition_path
            ):
                save_table(
                    create_small_dataframe(self._spark, [], PITCHES.columns),
                    partition_path,
                )
            files.write_text(
                self._spark, f"{self._path}/_loaded/{month.name}", markers[month]
            )

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return create_small_dataframe(
                self._spark, [], {**PITCHES.columns, "month": "date"}
            )
        return self._spark.read.schema(f"{PITCHES.ddl}, month date").parquet(self._path)


def _in_month_ranges(months: Sequence[MonthRange]) -> Column:
    return reduce(or_, (F.col("game_date").between(*month) for month in months))


def _load(
    store: _MonthlyStore, pitches: DataFrame, months: Sequence[MonthRange], reload: bool
) -> list[MonthRange]:
    """Load `months` as a batch, retrying individually on a read error; return those that fail."""
    try:
        store.update(pitches, months, reload)
    except (Py4JJavaError, PySparkException) as error:
        if _READ_FAILURE not in str(error):
            raise
        if len(months) > 1:
            return [
                failed
                for month in months
                for failed in _load(store, pitches, [month], reload)
            ]
        log.exception("could not load %s to %s; going on without it", *months[0])
        return list(months)
    return []


def _summarize_month_status(
    months: DataFrame, stored_pitches: DataFrame, failed_months: Sequence[MonthRange]
) -> DataFrame:
    has_failed = F.col("month").isin(
        [month.first.replace(day=1) for month in failed_months]
    )
    game_stats = (
        stored_pitches.filter(~has_failed)
        .groupBy("month", "game_pk")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("events").alias("n_plate_appearances"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    month_stats = game_stats.groupBy("month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_games"),
        F.sum("n_plate_appearances").alias("n_plate_appearances"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    count_columns = ["n_rows", "n_games", "n_plate_appearances"]
    status = (
        F.when(has_failed, "failed")
        .when(F.col("n_rows") > 0, "loaded")
        .otherwise("empty")
    )
    return (
        months.withColumn("month", F.trunc("month_start", "month"))
        .join(month_stats, "month", "left")
        .fillna(0, count_columns)
        .select(
            *months.columns,
            status.alias("status"),
            *count_columns,
            "first_date",
            "last_date",
        )
    )
