"""Incrementally maintained intermediate tables between stored pitches and the training table.

Each is a merged table that checkpoints the source version it has processed and reads the keys
changed since that version. An interruption between any two steps therefore loses no data, and a
new batch aggregates only its own games' pitches and recomputes only the rolling windows that its
rows enter or leave.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.halves import half_lines
from leadoff.features.pitchers import (
    OUTING_KEY,
    OUTING_ORDER,
    RECENT_OUTINGS,
    mean_count_aggs,
    pitcher_lines,
)
from leadoff.features.seasons import SEASON_KEY
from leadoff.features.teams import (
    HALF_ORDER,
    OFFENSE_COUNTS,
    RECENT_HALVES,
    with_game_offense,
)
from leadoff.features.training import complete_rows
from leadoff.functions.halves import HALF_KEY
from leadoff.operators.columns import conform_to_schema
from leadoff.operators.joins import broadcast_if_small, lookup_join, filter_by_keys
from leadoff.operators.rolling import (
    IS_AFFECTED,
    preceding_frame,
    rolling,
    select_rows_to_recompute,
)
from leadoff.sources.merged import MergedTable, month_partition
from leadoff.sources.schemas import (
    PITCHER_COUNTS,
    SEASON_RATES,
    TEAM_RATES,
    TRAINING_HALVES,
)
from leadoff.workspace import materialize

_HALF_COLUMNS = (
    *HALF_KEY,
    "game_date",
    "team",
    "inning",
    "pitcher",
    "season",
    "is_home_team",
    "label",
)
_RECENT_PREFIX = "recent_"


@dataclass(frozen=True)
class RollingStatsSpec:
    """Defines a table of per-game stats aggregated from pitches, with pre-game rolling features.

    `roll` adds the `form` columns from at most `reach` preceding rows of the same `series`.
    """

    name: str
    key: tuple[str, ...]
    own: Mapping[str, str]
    total: Callable[[DataFrame], DataFrame]
    series: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    form: tuple[str, ...]
    roll: Callable[[DataFrame], DataFrame]

    def open(self, spark: SparkSession, base_dir: str) -> MergedTable:
        schema = {**self.own, **dict.fromkeys(self.form, "double")}
        path = f"{base_dir}/{self.name}"
        return MergedTable(
            spark, path, schema, month_partition(self.order[0]), logs_keys=True
        )

    def follow(self, table: MergedTable, pitches: MergedTable, **progress) -> None:
        """Incrementally update the stats and rolling features to the current `pitches` version."""
        last_version = table.progress.get("pitches", 0)
        if last_version == pitches.version:
            return
        game_keys = broadcast_if_small(pitches.changed_keys(["game_pk"], last_version))
        stats_df = materialize(
            conform_to_schema(self.total(pitches.read_matching(game_keys)), self.own)
        )
        if table.version:
            changed_df = materialize(
                symmetric_difference(table.read_matching(game_keys), stats_df)
            )
            other_games_df = filter_by_keys(
                table.read(), game_keys, "left_anti"
            ).select(*self.own)
            recompute_df = select_rows_to_recompute(
                other_games_df.union(stats_df),
                changed_df,
                self.series,
                self.order,
                self.reach,
            )
            updates_df = materialize(self.roll(recompute_df).filter(IS_AFFECTED))
            keys = updates_df.select(*self.key).union(changed_df.select(*self.key))
        else:
            keys = stats_df.select(*self.key)
            updates_df = self.roll(stats_df)
        table.replace(keys, updates_df, pitches=pitches.version, **progress)


HALF_STATS_SPEC = RollingStatsSpec(
    name="half_lines",
    key=HALF_KEY,
    own={name: TRAINING_HALVES.columns[name] for name in _HALF_COLUMNS}
    | dict.fromkeys(OFFENSE_COUNTS, "bigint"),
    total=half_lines,
    series=("team",),
    order=HALF_ORDER,
    reach=RECENT_HALVES,
    form=TEAM_RATES,
    roll=lambda df: with_game_offense(df, preceding_frame(RECENT_HALVES)),
)
OUTING_STATS_SPEC = RollingStatsSpec(
    name="pitcher_lines",
    key=OUTING_KEY,
    own={
        "game_pk": "bigint",
        "pitcher": "bigint",
        "game_date_start": "date",
        "season": "int",
    }
    | dict.fromkeys(PITCHER_COUNTS, "bigint"),
    total=pitcher_lines,
    series=SEASON_KEY,
    order=OUTING_ORDER,
    reach=RECENT_OUTINGS,
    form=tuple(_RECENT_PREFIX + count for count in PITCHER_COUNTS),
    roll=lambda df: rolling(
        df,
        SEASON_KEY,
        OUTING_ORDER,
        {preceding_frame(RECENT_OUTINGS): mean_count_aggs(_RECENT_PREFIX)},
    ),
)


class TrainingFeatureStore:
    """The half-inning, outing and season-rate tables in `base_dir` used to build training rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.halves = HALF_STATS_SPEC.open(spark, base_dir)
        self.outings = OUTING_STATS_SPEC.open(spark, base_dir)
        schema = {
            "pitcher": "bigint",
            "season": "int",
            **dict.fromkeys(SEASON_RATES, "double"),
        }
        path = f"{base_dir}/season_rates"
        self.rates = MergedTable(spark, path, schema, F.col("season"), logs_keys=True)

    @property
    def versions(self) -> list[int]:
        return [self.halves.version, self.outings.version, self.rates.version]

    def follow_rates(
        self, rates_df: DataFrame, source_state: list[str], **progress
    ) -> None:
        """Sync the stored rates with `rates_df`, unless its files' `source_state` is unchanged."""
        if source_state != self.rates.progress.get("state"):
            rates_df = materialize(rates_df)
            keys = materialize(
                symmetric_difference(self.rates.read(), rates_df).select(*SEASON_KEY)
            )
            self.rates.replace(
                keys, filter_by_keys(rates_df, keys), state=source_state, **progress
            )

    def changed_games(self, since_versions: list[int]) -> DataFrame:
        """Return the games whose training rows may have changed since the given `versions`."""
        game_keys = self.halves.changed_keys(["game_pk"], since_versions[0])
        game_keys = game_keys.union(
            self.outings.changed_keys(["game_pk"], since_versions[1])
        )
        if since_versions[0] and since_versions[2] < self.rates.version:
            changed_rate_keys = broadcast_if_small(
                self.rates.changed_keys(SEASON_KEY, since_versions[2])
            )
            game_keys = game_keys.union(
                filter_by_keys(self.halves.read(), changed_rate_keys).select("game_pk")
            )
        return game_keys.distinct()

    def training_rows(self, game_keys: DataFrame) -> DataFrame:
        """Build the point-in-time training rows for the given games."""
        recent_cols = [
            F.col(_RECENT_PREFIX + count).alias(count) for count in PITCHER_COUNTS
        ]
        outings_df = self.outings.read_matching(game_keys).select(
            *OUTING_KEY, *recent_cols
        )
        halves_df = self.halves.read_matching(game_keys).select(
            *_HALF_COLUMNS, *TEAM_RATES
        )
        joined_df = lookup_join(
            lookup_join(halves_df, outings_df, OUTING_KEY),
            self.rates.read(),
            SEASON_KEY,
        )
        return complete_rows(joined_df)


def symmetric_difference(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return rows in exactly one of two duplicate-free DataFrames, using `after_df`'s columns."""
    combined_df = before_df.select(*after_df.columns).union(after_df)
    return (
        combined_df.groupBy(*after_df.columns).count().filter("count = 1").drop("count")
    )
