"""Half-inning column expressions. In the top half, the away team bats against the home pitcher."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOP, BOT = "Top", "Bot"
HALF_KEY = ("game_pk", "inning_topbot")


def in_half(half: str) -> Column:
    return F.col("inning_topbot") == half


def in_known_half() -> Column:
    return F.col("inning_topbot").isin(TOP, BOT)


def in_first_inning() -> Column:
    return (F.col("inning") == 1) & in_known_half()


def select_by_batting_side(away_col: str, home_col: str) -> Column:
    """Return `away_col` in the top half and `home_col` otherwise."""
    return F.when(in_half(TOP), F.col(away_col)).otherwise(F.col(home_col))


def is_home_team() -> Column:
    return in_half(BOT).cast("int")


def half_inning_name() -> Column:
    """Return 'Top_1st' or 'Bot_1st'."""
    return F.concat("inning_topbot", F.lit("_1st"))


def parse_half_inning_name(half_inning: Column) -> Column:
    """Invert `half_inning_name` to get a join key for saved tables; null if unrecognized."""
    return F.nullif(F.regexp_extract(half_inning, f"^({TOP}|{BOT})", 1), F.lit(""))


def matchup_label() -> Column:
    return F.concat("away_name", F.lit(" @ "), "home_name")
