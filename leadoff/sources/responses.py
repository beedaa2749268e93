"""Parse raw responses from the statistics, linescore and weather APIs into typed tables.

Only the latest response to each request is kept, even if it cannot be parsed: falling back to an
older one would silently serve stale data. Payloads are parsed before deduplication so that the
shuffle carries a few numbers rather than the JSON text.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.functions.payloads import (
    array_mean,
    parse_decimal,
    parse_iso_date,
    parse_integer,
    with_parsed_json,
)
from leadoff.operators.selection import get_latest_records

# Mappings from output columns to their source fields in the API payloads.
GAME_LOG_FIELDS = {
    "hits_allowed": "hits",
    "walks": "baseOnBalls",
    "strikeouts": "strikeOuts",
    "batters_faced": "battersFaced",
    "runs_allowed": "runs",
}
PITCHER_SEASON_FIELDS = {
    "era_season": "era",
    "whip_season": "whip",
    "k_per9_season": "strikeoutsPer9Inn",
    "bb_per9_season": "walksPer9Inn",
}
TEAM_SEASON_FIELDS = ("plateAppearances", "strikeOuts", "baseOnBalls", "obp", "slg")
WEATHER_FIELDS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "pressure": "pressure_msl",
    "wind_speed": "windspeed_10m",
    "wind_dir": "winddirection_10m",
}

WEATHER_REQUEST_KEY = ("game_date", "latitude", "longitude")
_SPLITS_PATH = "stats[0].splits"
_INNING_SCHEMA = "struct<home:struct<runs:variant>,away:struct<runs:variant>>"
_MIN_ERROR_STATUS = 400


def parse_game_logs(responses: DataFrame) -> DataFrame:
    """Return one row per pitcher, season and logged game, numbered in payload order."""

    def parse_split(split: Column) -> Column:
        stat = split["stat"]
        counts = [
            parse_integer(stat[field]).alias(name)
            for name, field in GAME_LOG_FIELDS.items()
        ]
        return F.struct(parse_iso_date(split["date"]).alias("game_date"), *counts)

    schema = f"array<struct<date:string,stat:{_build_struct_ddl(GAME_LOG_FIELDS.values(), 'variant')}>>"
    parsed_df = _answers(responses, "pitcher_game_log", "pitcher", _SPLITS_PATH, schema)
    logs = _get_latest_responses(
        parsed_df.withColumn("answer", F.transform("answer", parse_split)), "pitcher"
    )
    games = logs.select(
        "pitcher", "season", F.posexplode("answer").alias("place", "game")
    )
    return games.select(
        "pitcher", "season", (F.col("place") + 1).alias("split_no"), "game.*"
    )


def parse_pitcher_season_snapshots(responses: DataFrame) -> DataFrame:
    """Return the pitcher's season ERA, WHIP, K/9 and BB/9 from every response."""
    parsed_df = _parse_first_split_stats(
        responses, "pitcher_season", "pitcher", PITCHER_SEASON_FIELDS.values()
    )
    rates = {
        name: parse_decimal(F.col("answer")[field])
        for name, field in PITCHER_SEASON_FIELDS.items()
    }
    return parsed_df.withColumns(rates).drop("answer")


def parse_pitcher_seasons(responses: DataFrame) -> DataFrame:
    """Return the latest reported ERA, WHIP, K/9 and BB/9 for each pitcher and season."""
    latest_df = _get_latest_responses(
        parse_pitcher_season_snapshots(responses), "pitcher"
    )
    return latest_df.drop("response_id", "fetched_at")


def parse_team_seasons(responses: DataFrame) -> DataFrame:
    """Return on-base, slugging, strikeout and walk rates for each team and season."""
    stat = F.col("answer")
    plate_appearances = parse_decimal(F.coalesce(stat["plateAppearances"], F.lit("1")))

    def compute_rate(field: str) -> Column:
        count = parse_decimal(F.coalesce(stat[field], F.lit("0")))
        return F.when(stat.isNotNull(), F.try_divide(count, plate_appearances))

    parsed_df = _parse_first_split_stats(
        responses, "team_season", "team_id", TEAM_SEASON_FIELDS
    )
    return _get_latest_responses(parsed_df, "team_id").select(
        "team_id",
        "season",
        parse_decimal(stat["obp"]).alias("obp_team"),
        parse_decimal(stat["slg"]).alias("slg_team"),
        compute_rate("strikeOuts").alias("k_rate_team"),
        compute_rate("baseOnBalls").alias("bb_rate_team"),
    )


def parse_linescore_snapshots(responses: DataFrame) -> DataFrame:
    """Return the home and away first-inning runs from every linescore response."""
    return with_parsed_json(
        responses, "inning", F.col("payload"), "innings[0]", _INNING_SCHEMA
    ).select(
        "game_id",
        "response_id",
        "fetched_at",
        parse_integer(F.col("inning.away.runs")).alias("away_runs"),
        parse_integer(F.col("inning.home.runs")).alias("home_runs"),
    )


def parse_linescores(responses: DataFrame) -> DataFrame:
    """Return the latest home and away first-inning runs for each game."""
    snapshots = parse_linescore_snapshots(responses).drop("fetched_at")
    return get_latest_records(snapshots, ["game_id"], "response_id").drop("response_id")


def parse_weather(responses: DataFrame) -> DataFrame:
    """Return the daily mean of each hourly series, with one row per date and location."""
    schema = _build_struct_ddl(WEATHER_FIELDS.values(), "variant")
    body = F.when(F.col("http_status") < _MIN_ERROR_STATUS, F.col("payload"))
    daily_means = with_parsed_json(responses, "hourly", body, "hourly", schema).select(
        "response_id",
        *WEATHER_REQUEST_KEY,
        *[
            array_mean(F.col("hourly")[field]).alias(name)
            for name, field in WEATHER_FIELDS.items()
        ],
    )
    return get_latest_records(daily_means, WEATHER_REQUEST_KEY, "response_id")


def _answers(
    responses: DataFrame, kind: str, id_column: str, json_path: str, schema: str
) -> DataFrame:
    filtered_df = responses.filter(
        (F.col("kind") == kind) & F.col(id_column).isNotNull()
    )
    parsed_df = with_parsed_json(
        filtered_df, "answer", F.col("payload"), json_path, schema
    )
    return parsed_df.select(id_column, "season", "response_id", "fetched_at", "answer")


def _parse_first_split_stats(
    responses: DataFrame, kind: str, id_column: str, fields: Iterable[str]
) -> DataFrame:
    return _answers(
        responses,
        kind,
        id_column,
        f"{_SPLITS_PATH}[0].stat",
        _build_struct_ddl(fields, "string"),
    )


def _get_latest_responses(responses: DataFrame, id_column: str) -> DataFrame:
    return get_latest_records(responses, [id_column, "season"], "response_id")


def _build_struct_ddl(fields: Iterable[str], dtype: str) -> str:
    return f"struct<{','.join(f'{field}:{dtype}' for field in fields)}>"
