"""Point-in-time features for past slates, using only data ingested before each scoring run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.features.halves import half_lines
from leadoff.features.pitchers import RECENT_OUTINGS, mean_count_aggs, pitcher_lines
from leadoff.features.schedule import LISTING_KEY
from leadoff.features.seasons import SEASON_KEY, shift_to_next_season
from leadoff.features.teams import (
    HALF_ORDER,
    OFFENSE_COUNTS,
    RECENT_HALVES,
    offense_aggs,
    with_team_rates,
)
from leadoff.functions.names import name_parts
from leadoff.operators.asof import VALID_FROM, VALID_TO, summarize_as_known
from leadoff.operators.columns import rename_with_affixes
from leadoff.operators.joins import broadcast_if_small, lookup_join
from leadoff.operators.selection import get_latest_records
from leadoff.sources.responses import PITCHER_SEASON_FIELDS
from leadoff.sources.schemas import PROVIDER_RATES

# The hour of the day, in UTC, at which a slate is scored.
SCORING_HOUR = 12
_VALIDITY_COLUMNS = (VALID_FROM, VALID_TO)


def first_scoring_date_after(timestamp_col: str) -> Column:
    """Return the date of the first scoring run that can see data ingested at `timestamp_col`."""
    epoch_days = F.floor((F.unix_seconds(timestamp_col) - SCORING_HOUR * 3600) / 86_400)
    return F.date_from_unix_date(epoch_days.cast("int") + 1)


def shift_ingestion_times(df: DataFrame, hour: int) -> DataFrame:
    """Shift ingestion times so that a run at SCORING_HOUR sees the same data as a run at `hour`."""
    if hour == SCORING_HOUR:
        return df
    timestamp_col = "landed_at" if "landed_at" in df.columns else "fetched_at"
    offset_micros = (SCORING_HOUR - hour) * 3_600_000_000
    return df.withColumn(
        timestamp_col, F.timestamp_micros(F.unix_micros(timestamp_col) + offset_micros)
    )


def build_game_snapshots(pitches: DataFrame) -> DataFrame:
    """Build a snapshot of each game's pitches for every scoring date with new data for that game.

    A snapshot contains all rows ingested so far and is valid until the next one. Most games have
    a single snapshot, which needs no lookup, and no game has more than one per day.
    """
    dated = pitches.withColumn("_known_on", first_scoring_date_after("landed_at"))
    snapshot_dates = dated.groupBy("game_pk").agg(
        F.collect_set("_known_on").alias("_mornings")
    )
    sorted_dates = F.sort_array("_mornings")
    intervals = F.transform(
        sorted_dates, lambda day, i: _validity_interval(day, F.get(sorted_dates, i + 1))
    )
    visible_intervals = F.filter(
        intervals, lambda interval: interval[VALID_FROM] >= F.col("_known_on")
    )
    revised_games = (
        snapshot_dates.filter(F.array_size("_mornings") > 1)
        .withColumn("_known_on", F.explode("_mornings"))
        .select("game_pk", "_known_on", visible_intervals.alias("_editions"))
    )
    default_intervals = F.array(
        _validity_interval(F.col("_known_on"), F.lit(None).cast("date"))
    )
    joined = lookup_join(
        dated, broadcast_if_small(revised_games), ["game_pk", "_known_on"]
    )
    return joined.select(
        *pitches.columns, F.inline(F.coalesce("_editions", default_intervals))
    )


def get_listings_as_of_game_date(versions: DataFrame) -> DataFrame:
    """Return each listing's latest version, if any, as of the scoring run on its game date."""
    available = versions.filter(
        first_scoring_date_after("landed_at") <= F.col("game_date")
    )
    return get_latest_records(available, LISTING_KEY, "version_id").drop(
        "version_id", "landed_at"
    )


def with_pitcher_id_as_of(halves: DataFrame, player_versions: DataFrame) -> DataFrame:
    """Resolve `pitcher_name` to `pitcher` and `idfg` using the player register as of scoring time."""
    name_columns = name_parts(F.col("pitcher_name"))
    player_history = build_version_history(
        player_versions, ["key_mlbam"], "version_id", "landed_at"
    )
    ids = F.struct(
        F.col("key_mlbam").alias("pitcher"), F.col("key_fangraphs").alias("idfg")
    )
    # Ambiguous names resolve to the smallest id, so one row per name and validity interval is enough.
    grouped = player_history.groupBy(
        *[F.lower(part).alias(part) for part in name_columns], *_VALIDITY_COLUMNS
    )
    id_lookup = grouped.agg(F.min(ids).alias("ids")).select(
        *name_columns, "ids.*", *_VALIDITY_COLUMNS
    )
    return _join_as_of(
        halves.withColumns(name_columns), id_lookup, list(name_columns)
    ).drop(*name_columns)


def with_provider_rates_as_of(
    halves: DataFrame, season_versions: DataFrame
) -> DataFrame:
    """Add the provider's prior-season rates as of each half's scoring time."""
    join_keys = ["idfg", "season"]
    rates = rename_with_affixes(
        shift_to_next_season(season_versions), PROVIDER_RATES, suffix="_season"
    )
    return _join_as_of(
        halves,
        build_version_history(rates, join_keys, "version_id", "landed_at"),
        join_keys,
    )


def with_rolling_features_as_of(halves: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add rolling pitcher and team features as they would have been served on each half's date."""
    snapshots = build_game_snapshots(pitches)

    outings = pitcher_lines(snapshots, also_by=_VALIDITY_COLUMNS)
    outings = outings.withColumnRenamed("game_date_start", "game_date")
    pitcher_features = summarize_as_known(
        halves,
        outings,
        SEASON_KEY,
        ["game_date", "game_pk"],
        RECENT_OUTINGS,
        mean_count_aggs(),
    )

    half_stats = half_lines(snapshots, also_by=_VALIDITY_COLUMNS).select(
        F.col("team").alias("team_abbr"),
        *HALF_ORDER,
        *_VALIDITY_COLUMNS,
        *OFFENSE_COUNTS,
    )
    offense_totals = summarize_as_known(
        halves, half_stats, ["team_abbr"], HALF_ORDER, RECENT_HALVES, offense_aggs()
    )

    enriched = lookup_join(halves, pitcher_features, [*SEASON_KEY, "game_date"])
    return lookup_join(
        enriched, with_team_rates(offense_totals), ["team_abbr", "game_date"]
    )


def with_api_rates_as_of(halves: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Fill null prior-season rates from the latest API response as of each half's scoring time."""
    api_columns = {rate: f"answered_{rate}" for rate in PITCHER_SEASON_FIELDS}
    api_rates = shift_to_next_season(snapshots).withColumnsRenamed(api_columns)
    history = build_version_history(api_rates, SEASON_KEY, "response_id", "fetched_at")
    filled_rates = {
        rate: F.coalesce(rate, api_col) for rate, api_col in api_columns.items()
    }
    return (
        _join_as_of(halves, history, SEASON_KEY)
        .withColumns(filled_rates)
        .drop(*api_columns.values())
    )


def build_version_history(
    versions: DataFrame, keys: Sequence[str], version_col: str, timestamp_col: str
) -> DataFrame:
    """Build a Type 2 SCD history of each key's values, with validity intervals in scoring dates.

    Of the versions ingested before a scoring run, the one with the highest `version_col` is current.
    """
    value_columns = [
        name
        for name in versions.columns
        if name not in (*keys, version_col, timestamp_col)
    ]
    daily_latest = versions.groupBy(
        *keys, first_scoring_date_after(timestamp_col).alias(VALID_FROM)
    ).agg(F.max(F.struct(version_col, *value_columns)).alias("version"))
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    history = daily_latest.withColumns(
        {
            "version": F.max("version").over(window),
            VALID_TO: F.lead(VALID_FROM).over(window),
        }
    )
    return history.select(*keys, "version.*", *_VALIDITY_COLUMNS).drop(version_col)


def _join_as_of(
    halves: DataFrame, history: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each half to the version valid on its game date, taking the smallest if several match."""
    value_columns = [
        name for name in history.columns if name not in (*join_keys, *_VALIDITY_COLUMNS)
    ]
    versions_by_key = history.groupBy(*join_keys).agg(
        F.collect_list(F.struct(*value_columns, *_VALIDITY_COLUMNS)).alias("_known")
    )
    game_date = F.col("game_date")

    def is_valid(version: Column) -> Column:
        return (version[VALID_FROM] <= game_date) & F.coalesce(
            game_date < version[VALID_TO], F.lit(True)
        )

    joined = lookup_join(halves, versions_by_key, join_keys).withColumn(
        "_known", F.array_min(F.filter("_known", is_valid))
    )
    return joined.select(*halves.columns, *[f"_known.{name}" for name in value_columns])


def _validity_interval(start: Column, end: Column) -> Column:
    return F.struct(start.alias(VALID_FROM), end.alias(VALID_TO))
