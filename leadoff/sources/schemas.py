"""Declared schemas for all input tables, and the feature column lists used by the models."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from leadoff.functions.conversions import is_convertible
from leadoff.operators.columns import quoted

# Stored types that can be read as the declared type without loss.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """Raised when an input lacks a required column or stores it with the wrong type."""


class MissingColumnsError(SchemaError):
    def __init__(self, source_name: str, names: Collection[str]):
        super().__init__(f"{source_name} lacks required columns: {', '.join(names)}")
        self.names = names


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def is_readable_as(stored_type: str, declared_type: str) -> bool:
    """Return whether Spark's Parquet reader can losslessly read the stored type as declared."""
    return stored_type in (declared_type, *_NARROWER_TYPES.get(declared_type, ()))


@dataclass(frozen=True)
class TableSchema:
    """Schema of an input table, including its optional columns and those where NaN means null.

    Column names match case-insensitively. `headers` maps lowercase provider aliases to columns.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    measured: tuple[str, ...] = ()
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def column_for(self, header: str) -> str:
        """Return the declared column name for a header, or the header itself if none matches."""
        name = self.headers.get(header.lower(), header.lower())
        return name if name in self.columns else header

    def check_names(self, actual_columns: Collection[str]) -> None:
        missing = [name for name in self.required if name not in actual_columns]
        if missing:
            raise MissingColumnsError(self.name, missing)

    def check_types(
        self, actual_types: Mapping[str, str], allow_strings: bool = False
    ) -> None:
        """Raise SchemaError if a stored type is incompatible with its declared type."""
        mismatches = [
            f"{name} is {actual_types[name]}, not {dtype}"
            for name, dtype in self.columns.items()
            if not is_convertible(actual_types.get(name, dtype), dtype)
            or (actual_types.get(name) == "string" != dtype and not allow_strings)
        ]
        if mismatches:
            raise SchemaError(
                f"{self.name} has wrongly typed columns: {'; '.join(mismatches)}"
            )


PITCHER_COUNTS = (
    "hits_allowed",
    "walks",
    "strikeouts",
    "batters_faced",
    "runs_allowed",
)
PROVIDER_RATES = ("era", "whip", "fip", "k_per9", "bb_per9", "xfip", "csw_pct", "xera")
# The season provider's headers that differ from the column names by more than case.
_PROVIDER_HEADER_ALIASES = {"k/9": "k_per9", "bb/9": "bb_per9", "csw%": "csw_pct"}
SEASON_RATES = tuple(f"{rate}_season" for rate in PROVIDER_RATES)
TEAM_RATES = (
    "runs_rolling10_team",
    "obp_team",
    "slg_team",
    "k_rate_team",
    "bb_rate_team",
)
MEASURES = (*PITCHER_COUNTS, *SEASON_RATES, *TEAM_RATES)
PREDICTORS = ("inning", "season", *MEASURES, "is_home_team")
SERVING_FEATURES = (*PREDICTORS, "pitcher_te")

PITCHES = TableSchema(
    "pitches",
    {
        "game_pk": "bigint",
        "game_date": "date",
        "pitch_seq": "int",
        "inning": "int",
        "inning_topbot": "string",
        "home_team": "string",
        "away_team": "string",
        "pitcher": "bigint",
        "batter": "bigint",
        "events": "string",
        "post_bat_score": "int",
        "runs": "int",
        "pitch_type": "string",
        "release_speed": "double",
        "des": "string",
        "landed_at": "timestamp",
    },
    optional=("pitch_type", "release_speed", "des"),
)

GAME_SCHEDULE = TableSchema(
    "game_schedule",
    {
        "game_id": "bigint",
        "game_date": "date",
        "status": "string",
        "home_id": "bigint",
        "away_id": "bigint",
        "home_name": "string",
        "away_name": "string",
        "home_probable_pitcher": "string",
        "away_probable_pitcher": "string",
    },
)

TEAMS = TableSchema(
    "teams",
    {"team_id": "bigint", "team": "string", "team_abbr": "string", "park_id": "bigint"},
)

SEARCH_TERMS = TableSchema("search_terms", {"term": "string"})

PARK_FACTORS = TableSchema(
    "park_factors",
    {
        "park_id": "bigint",
        "park_name": "string",
        "latitude": "double",
        "longitude": "double",
        "run_factor": "double",
        "hr_factor": "double",
    },
    measured=("run_factor", "hr_factor"),
)

PLAYERS = TableSchema(
    "players",
    {
        "key_mlbam": "bigint",
        "key_fangraphs": "bigint",
        "name_first": "string",
        "name_last": "string",
    },
)

ID_OVERRIDES = TableSchema(
    "id_overrides", {"pitcher_key": "string", "pitcher": "bigint"}
)

PITCHER_SEASONS = TableSchema(
    "pitcher_seasons",
    {"idfg": "bigint", "season": "int", **dict.fromkeys(PROVIDER_RATES, "double")},
    measured=PROVIDER_RATES,
    headers=_PROVIDER_HEADER_ALIASES,
)

STAT_RESPONSES = TableSchema(
    "stat_responses",
    {
        "response_id": "bigint",
        "kind": "string",
        "pitcher": "bigint",
        "team_id": "bigint",
        "season": "int",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)

LINESCORE_RESPONSES = TableSchema(
    "linescore_responses",
    {
        "response_id": "bigint",
        "game_id": "bigint",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)

WEATHER_RESPONSES = TableSchema(
    "weather_responses",
    {
        "response_id": "bigint",
        "game_date": "date",
        "latitude": "double",
        "longitude": "double",
        "http_status": "int",
        "fetched_at": "timestamp",
        "payload": "string",
    },
)

TRAINING_HALVES = TableSchema(
    "training_halves",
    {
        "sample_id": "bigint",
        "game_pk": "bigint",
        "game_date": "date",
        "inning_topbot": "string",
        "team": "string",
        "pitcher": "bigint",
        "inning": "int",
        "season": "int",
        **dict.fromkeys(MEASURES, "double"),
        "is_home_team": "int",
        "label": "int",
    },
    measured=MEASURES,
    headers={
        f"{header}_season": f"{name}_season"
        for header, name in _PROVIDER_HEADER_ALIASES.items()
    },
)

# A user-supplied training file, which needs no key and may contain any extra columns.
LABELLED_HALVES = TableSchema("training_halves", {"pitcher": "bigint", "label": "int"})

FORECAST_LOG = TableSchema(
    "forecast_log",
    {
        "forecast_id": "bigint",
        "model_name": "string",
        "game_id": "bigint",
        "game_date": "date",
        "inning_topbot": "string",
        "away_name": "string",
        "home_name": "string",
        "p_run": "double",
        "actual": "int",
        "logged_at": "timestamp",
    },
)


def _build_history_schema(name: str, table: TableSchema) -> TableSchema:
    """Build a history schema with one full row per version; a higher `version_id` is newer."""
    columns = {"version_id": "bigint", **table.columns, "landed_at": "timestamp"}
    return replace(table, name=name, columns=columns)


HISTORY_TABLES = {
    GAME_SCHEDULE.name: _build_history_schema("schedule_versions", GAME_SCHEDULE),
    PLAYERS.name: _build_history_schema("player_versions", PLAYERS),
    PITCHER_SEASONS.name: _build_history_schema(
        "pitcher_season_versions", PITCHER_SEASONS
    ),
}
TABLE_NAMES = {
    table.name
    for table in (
        *(
            PITCHES,
            GAME_SCHEDULE,
            TEAMS,
            PARK_FACTORS,
            PLAYERS,
            ID_OVERRIDES,
            PITCHER_SEASONS,
        ),
        *(
            STAT_RESPONSES,
            LINESCORE_RESPONSES,
            WEATHER_RESPONSES,
            TRAINING_HALVES,
            FORECAST_LOG,
        ),
        *HISTORY_TABLES.values(),
        SEARCH_TERMS,
    )
}
