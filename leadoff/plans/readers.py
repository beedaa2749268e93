"""Readers for derived inputs shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from leadoff.features.seasons import get_provider_rates
from leadoff.functions.probability import is_graded
from leadoff.sources.feeds import Source
from leadoff.sources.responses import parse_linescores
from leadoff.sources.schemas import (
    FORECAST_LOG,
    HISTORY_TABLES,
    LINESCORE_RESPONSES,
    PITCHER_SEASONS,
    PLAYERS,
    TRAINING_HALVES,
    TableSchema,
)
from leadoff.sources.tables import read_table

log = logging.getLogger(__name__)


def read_samples(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Read the labelled half-innings. SAMPLE_KEY is unique and SAMPLE_ORDER sorts them by time."""
    return read_table(spark, data_dir, TRAINING_HALVES)


def read_provider_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    return get_provider_rates(
        read_table(spark, data_dir, PLAYERS),
        read_table(spark, data_dir, PITCHER_SEASONS),
    )


def read_history(
    spark: SparkSession, data_dir: Source, table: TableSchema
) -> DataFrame:
    """Read a table's version history, falling back to its current rows backdated to the epoch."""
    try:
        return read_table(spark, data_dir, HISTORY_TABLES[table.name])
    except FileNotFoundError:
        log.warning(
            "%s has no history, so the past is replayed with its present rows",
            table.name,
        )
        default_version_exprs = "0L AS version_id", "timestamp_seconds(0) AS landed_at"
        return read_table(spark, data_dir, table).selectExpr(
            "*", *default_version_exprs
        )


def read_linescores(spark: SparkSession, data_dir: Source) -> DataFrame:
    return parse_linescores(read_table(spark, data_dir, LINESCORE_RESPONSES))


def read_graded_forecasts(spark: SparkSession, data_dir: Source) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_LOG).filter(is_graded())
