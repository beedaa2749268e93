"""Name and id resolution across the schedule, player register and teams table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadoff.functions.names import name_key, name_parts
from leadoff.operators.joins import lookup_join
from leadoff.operators.substrings import join_on_substring

# Team name matching rules in priority order, strictest first.
TEAM_MATCH_RULES = ("name", "abbr", "search")
UNKNOWN = "unknown"


def get_provider_ids(players: DataFrame) -> DataFrame:
    """Map each registered `pitcher` to the season stats provider's id, `idfg`, which may be null."""
    return players.select(
        F.col("key_mlbam").alias("pitcher"), F.col("key_fangraphs").alias("idfg")
    )


def with_provider_id(df: DataFrame, players: DataFrame) -> DataFrame:
    return lookup_join(df, get_provider_ids(players), ["pitcher"])


def with_pitcher_id(df: DataFrame, players: DataFrame) -> DataFrame:
    """Resolve `pitcher_name` to `pitcher`, the smallest id of the `n_matches` players with that name."""
    name_columns = name_parts(F.col("pitcher_name"))
    id_lookup = players.groupBy(
        *[F.lower(part).alias(part) for part in name_columns]
    ).agg(F.min("key_mlbam").alias("pitcher"), F.count("*").alias("n_matches"))
    resolved = lookup_join(df.withColumns(name_columns), id_lookup, list(name_columns))
    return resolved.drop(*name_columns).fillna({"n_matches": 0})


def with_override_pitcher_id(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Keep rows whose `pitcher_name` has a manual override, adding `pitcher_key` and `pitcher`."""
    id_lookup = overrides.groupBy("pitcher_key").agg(F.min("pitcher").alias("pitcher"))
    keyed = df.withColumn("pitcher_key", name_key(F.col("pitcher_name")))
    return lookup_join(keyed, id_lookup, ["pitcher_key"], "inner")


def with_exact_team_match(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `team_id` and `team_abbr` by matching `team` exactly against full team names."""
    team_lookup = teams.groupBy("team").agg(_min_team_struct()).select("team", "club.*")
    return lookup_join(df, team_lookup, ["team"])


def resolve_team_names(names: DataFrame, teams: DataFrame) -> DataFrame:
    """Add `matched_by`, `team_abbr` and `team_id` to a table with one row per `team_name`."""
    name = F.col("team")
    abbr = F.col("team_abbr")
    input_name = F.col("team_name")
    aliases = _explode_aliases(
        (0, name), (1, abbr), (2, name_key(name)), (2, name_key(abbr))
    )
    team_lookup = (
        teams.select("team_id", "team_abbr", aliases)
        .groupBy("rule", "alias")
        .agg(_min_team_struct())
    )
    candidates = names.select(
        "*",
        _explode_aliases((0, input_name), (1, input_name), (2, name_key(input_name))),
    )

    match_struct = F.when(F.col("club").isNotNull(), F.struct("rule", "club"))
    grouped = lookup_join(candidates, team_lookup, ["rule", "alias"]).groupBy(
        *names.columns
    )
    rule_name = F.get(F.lit(list(TEAM_MATCH_RULES)), F.col("hit.rule"))
    return grouped.agg(F.min(match_struct).alias("hit")).select(
        *names.columns,
        F.coalesce(rule_name, F.lit(UNKNOWN)).alias("matched_by"),
        "hit.club.team_abbr",
        "hit.club.team_id",
    )


def search_teams(terms: DataFrame, teams: DataFrame) -> DataFrame:
    """Search teams by substring, returning one row per distinct lowercased and trimmed `term`.

    `n_matches` counts the teams whose name or abbreviation contains the term. The best match is
    returned: an exact abbreviation match, otherwise the smallest `team_id`. Null and blank terms
    are dropped.
    """
    search_terms = (
        terms.select(name_key(F.col("term")).alias("term"))
        .filter("term <> ''")
        .distinct()
    )
    aliases = F.array(F.lower("team"), F.lower("team_abbr")).alias("spellings")
    team_lookup = teams.select("team_id", "team", "team_abbr", aliases)
    abbr_differs = ~F.lower("team_abbr").eqNullSafe(F.col("term"))
    best_match = F.min(F.struct(abbr_differs, "team_id", "team", "team_abbr")).alias(
        "club"
    )
    matches = join_on_substring(
        search_terms, team_lookup, "team_id", "spellings"
    ).groupBy("term")
    matches = search_terms.join(
        matches.agg(F.count("*").alias("n_matches"), best_match), "term", "left"
    )
    output_columns = "term", "n_matches", "club.team_id", "club.team", "club.team_abbr"
    return matches.select(*output_columns).fillna({"n_matches": 0})


def _min_team_struct() -> Column:
    return F.min(F.struct("team_id", "team_abbr")).alias("club")


def _explode_aliases(*aliases: tuple[int, Column]) -> Column:
    """Explode to one row per alias, tagged with its rule's index in TEAM_MATCH_RULES."""
    structs = [
        F.struct(F.lit(rule).alias("rule"), text.alias("alias"))
        for rule, text in aliases
    ]
    return F.inline(F.array(*structs))
