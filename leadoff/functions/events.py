"""Outcome flags and counts for plate appearances, and the batting rates derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_FLAGS = ("is_hit", "is_bb", "is_k", "is_ab", "is_pa", "total_bases")
BATTING_COUNTS = ("hits", "walks", "strikeouts", "abs", "pa", "total_bases")


@dataclass(frozen=True)
class EventCodes:
    """The feed's event codes by outcome. Any other code counts only as a plate appearance."""

    bases_by_hit: Mapping[str, int]
    walks: tuple[str, ...]
    strikeouts: tuple[str, ...]
    outs_in_play: tuple[str, ...]

    def flags(self) -> dict[str, Column]:
        """Return per-pitch 0/1 flags for each outcome, plus total bases. Values are never null."""
        events = F.col("events")
        hit_codes = tuple(self.bases_by_hit)
        total_bases = F.when(events.isNull(), 0)
        for code, n_bases in self.bases_by_hit.items():
            total_bases = total_bases.when(events == code, n_bases)
        return {
            "is_hit": _event_flag(hit_codes),
            "is_bb": _event_flag(self.walks),
            "is_k": _event_flag(self.strikeouts),
            "is_ab": _event_flag(hit_codes + self.strikeouts + self.outs_in_play),
            "is_pa": events.isNotNull().cast("int"),
            "total_bases": total_bases.otherwise(0),
        }

    def counts(self) -> dict[str, Column]:
        """Return aggregates that sum the flags over a group of pitches, keyed by BATTING_COUNTS."""
        return dict(zip(BATTING_COUNTS, map(F.sum, self.flags().values()), strict=True))


# The event codes of the pitch feed. Walks include batters hit by a pitch.
FEED_CODES = EventCodes(
    bases_by_hit={"single": 1, "double": 2, "triple": 3, "home_run": 4},
    walks=("walk", "hit_by_pitch"),
    strikeouts=("strikeout",),
    outs_in_play=("field_out", "force_out", "grounded_into_double_play"),
)


def score_gain(
    min_col: str = "post_bat_score", max_col: str = "post_bat_score"
) -> Column:
    """Return an aggregate for the increase in the batting team's score over a group of pitches.

    Scores are recorded after each pitch, so a run on the group's first pitch is missed. Labels
    sum the `runs` column instead.
    """
    return F.coalesce(F.max(max_col).cast("bigint") - F.min(min_col), F.lit(0))


def runs_scored() -> Column:
    """Return an aggregate that sums the runs over a group of pitches, or 0 if all are null."""
    return F.coalesce(F.sum("runs"), F.lit(0))


def run_label(runs: Column) -> Column:
    return (runs > 0).cast("int")


def batting_rates(count_cols: Mapping[str, str]) -> dict[str, Column]:
    """Return the standard batting rates, given the column name for each of BATTING_COUNTS."""
    hits, walks, strikeouts, at_bats, plate_appearances, total_bases = (
        F.col(count_cols[count]) for count in BATTING_COUNTS
    )
    return {
        "avg": F.try_divide(hits, at_bats),
        "obp": F.try_divide(hits + walks, plate_appearances),
        "slg": F.try_divide(total_bases, at_bats),
        "k_rate": F.try_divide(strikeouts, plate_appearances),
        "bb_rate": F.try_divide(walks, plate_appearances),
    }


def _event_flag(codes: tuple[str, ...]) -> Column:
    return F.when(F.col("events").isin(*codes), 1).otherwise(0)
