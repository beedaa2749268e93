"""Pitcher season rates from the external provider and the stats API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadoff.features.identities import get_provider_ids
from leadoff.operators.columns import rename_with_affixes
from leadoff.sources.responses import PITCHER_SEASON_FIELDS
from leadoff.sources.schemas import PROVIDER_RATES, SEASON_RATES

SEASON_KEY = ("pitcher", "season")


def get_provider_rates(players: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return the provider's SEASON_RATES, one row per `pitcher` and `season`."""
    deduplicated = seasons.dropDuplicates(["idfg", "season"])
    renamed = rename_with_affixes(deduplicated, PROVIDER_RATES, suffix="_season")
    return (
        get_provider_ids(players)
        .join(renamed, "idfg")
        .select(*SEASON_KEY, *SEASON_RATES)
    )


def shift_to_next_season(rates: DataFrame) -> DataFrame:
    """Key each season's rates by the following season, when they first become available."""
    return rates.withColumn("season", F.col("season") + 1)


def build_serving_rates(
    api_rates: DataFrame, provider_rates: DataFrame, how: str
) -> DataFrame:
    """Join the API's four rates with the provider's other four, using join type `how`."""
    provider_only_rates = provider_rates.drop(*PITCHER_SEASON_FIELDS)
    return api_rates.join(provider_only_rates, list(SEASON_KEY), how).select(
        *SEASON_KEY, *SEASON_RATES
    )
