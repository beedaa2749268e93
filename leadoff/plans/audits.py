"""Data quality jobs that reconcile the feeds and profile the model inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.halves import build_half_labels, half_lines
from leadoff.features.identities import (
    get_provider_ids,
    with_pitcher_id,
    with_provider_id,
)
from leadoff.features.pitchers import mean_count_aggs, pitcher_lines
from leadoff.features.schedule import explode_listing_halves, get_listings
from leadoff.features.seasons import SEASON_KEY
from leadoff.features.training import all_present
from leadoff.functions.halves import HALF_KEY, select_by_batting_side
from leadoff.functions.names import name_parts
from leadoff.operators.columns import alias_columns
from leadoff.operators.joins import lookup_join
from leadoff.operators.profile import mean_profile, null_profile, quantile_profile
from leadoff.plans.readers import read_linescores, read_samples
from leadoff.sources.feeds import Source
from leadoff.sources.responses import parse_game_logs
from leadoff.sources.schemas import (
    GAME_SCHEDULE,
    MEASURES,
    PITCHER_SEASONS,
    PITCHES,
    PLAYERS,
    PREDICTORS,
    PROVIDER_RATES,
    STAT_RESPONSES,
)
from leadoff.sources.tables import read_table

# An HLL sketch with 2^14 buckets takes 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def pitch_null_profile(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the missing values in every column of the pitch feed, highest count first."""
    return null_profile(read_table(spark, data_dir, PITCHES))


def feature_means(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Rank the predictors by mean to detect dead or incorrectly scaled features."""
    return mean_profile(read_samples(spark, data_dir), PREDICTORS)


def approx_feature_quantiles(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each measure's quantiles per season to detect drift that the mean would miss."""
    return quantile_profile(read_samples(spark, data_dir), ["season"], MEASURES)


def approx_distinct_players(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate distinct counts of games, pitchers, batters and pitcher-batter pairs per season."""

    def estimate_distinct(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    pair_hash = F.when(
        all_present(("pitcher", "batter")), F.xxhash64("pitcher", "batter")
    )
    pitches = read_table(spark, data_dir, PITCHES)
    return pitches.groupBy(F.year("game_date").alias("season")).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct("game_pk").alias("games_estimate"),
        estimate_distinct("pitcher").alias("pitchers_estimate"),
        estimate_distinct("batter").alias("batters_estimate"),
        estimate_distinct(pair_hash).alias("pairs_estimate"),
    )


def training_join_coverage(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count the half-innings per season that match each lookup used to build the training table."""
    halves = half_lines(read_table(spark, data_dir, PITCHES))
    starters = halves.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("n"), F.sum("label").alias("runs")
    )
    provider_seasons = (
        read_table(spark, data_dir, PITCHER_SEASONS)
        .groupBy("idfg", "season")
        .agg(
            F.bool_or(all_present(("era", "whip"))).alias("has_key_rates"),
            F.bool_or(all_present(PROVIDER_RATES)).alias("has_all_rates"),
        )
    )
    starters_with_ids = with_provider_id(starters, read_table(spark, data_dir, PLAYERS))
    coverage_checks = {
        "n_with_pitcher": F.isnotnull("pitcher"),
        "n_mapped": F.isnotnull("idfg"),
        "n_with_season": F.isnotnull("has_key_rates"),
        "n_with_key_rates": F.col("has_key_rates"),
        "n_with_all_rates": F.col("has_all_rates"),
    }
    return (
        lookup_join(starters_with_ids, provider_seasons, ["idfg", "season"])
        .groupBy("season")
        .agg(
            F.sum("n").alias("n_halves"),
            F.sum("runs").alias("n_run"),
            (F.sum("runs") / F.sum("n")).alias("run_share"),
            *[
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in coverage_checks.items()
            ],
        )
    )


def starters_without_season_stats(spark: SparkSession, data_dir: Source) -> DataFrame:
    """List the first-inning pitchers and seasons with no season statistics, and the reason."""
    pitches = read_table(spark, data_dir, PITCHES).filter(
        "inning = 1 AND pitcher IS NOT NULL"
    )
    starters = pitches.groupBy("pitcher", F.year("game_date").alias("season")).agg(
        F.count_distinct("game_pk").alias("n_games"),
        F.max("game_date").alias("last_date"),
    )
    provider_ids = get_provider_ids(read_table(spark, data_dir, PLAYERS))
    starters_with_ids = lookup_join(
        starters, provider_ids.withColumn("registered", F.lit(True)), ["pitcher"]
    )
    provider_seasons = (
        read_table(spark, data_dir, PITCHER_SEASONS).select("idfg", "season").distinct()
    )
    reason = (
        F.when(F.isnull("registered"), "not_registered")
        .when(F.isnull("idfg"), "no_provider_id")
        .otherwise("no_season_row")
    )
    unmatched = lookup_join(
        starters_with_ids, provider_seasons, ["idfg", "season"], "left_anti"
    )
    return unmatched.select(*SEASON_KEY, reason.alias("reason"), "n_games", "last_date")


def probable_starter_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare each half-inning's probable pitcher, as resolved at serving time, with its starter.

    A 'namesake' verdict means the IDs differ but the starter's registered name matches the listed
    name, so the error is in the ID lookup rather than the listing.
    """
    halves = half_lines(read_table(spark, data_dir, PITCHES))
    actual_starters = halves.select(
        *HALF_KEY, "game_date", F.col("pitcher").alias("starter")
    )
    listed_starters = explode_listing_halves(
        get_listings(read_table(spark, data_dir, GAME_SCHEDULE))
    ).selectExpr(
        "game_id AS game_pk",
        "inning_topbot",
        "game_date",
        "pitcher_name",
        "true AS is_listed",
    )
    players = read_table(spark, data_dir, PLAYERS)
    resolved = with_pitcher_id(
        lookup_join(actual_starters, listed_starters, [*HALF_KEY, "game_date"]), players
    )
    joined = lookup_join(
        resolved, players.withColumnRenamed("key_mlbam", "starter"), ["starter"]
    )

    name = F.col("pitcher_name")
    probable = F.col("pitcher")
    starter = F.col("starter")
    first_name_matches, last_name_matches = (
        F.lower(column) == part for column, part in name_parts(name).items()
    )
    verdict = (
        F.when(F.isnull("is_listed"), "unlisted")
        .when(name.isNull() | (name == ""), "unnamed")
        .when(probable.isNull(), "unresolved")
        .when(starter.isNull(), "no_starter")
        .when(probable == starter, "match")
        .when(first_name_matches & last_name_matches, "namesake")
        .otherwise("other_pitcher")
    )
    audit_columns = probable.alias("probable"), verdict.alias("verdict")
    return joined.select(*actual_starters.columns, name, *audit_columns)


def label_linescore_reconciliation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Reconcile each half-inning's summed runs and score increase with the official linescore."""
    halves = build_half_labels(read_table(spark, data_dir, PITCHES))
    linescores = read_linescores(spark, data_dir).withColumnRenamed(
        "game_id", "game_pk"
    )
    summed_runs = F.col("runs_scored")
    range_runs = F.col("runs_1st")
    linescore_runs = select_by_batting_side("away_runs", "home_runs")
    verdict = (
        F.when(linescore_runs.isNull(), "no_linescore")
        .when((summed_runs > 0) != (linescore_runs > 0), "label_differs")
        .when(summed_runs != linescore_runs, "sum_differs")
        .when(range_runs != linescore_runs, "range_differs")
        .otherwise("agree")
    )
    return halves.join(linescores, "game_pk", "left").select(
        *HALF_KEY,
        summed_runs.alias("summed_runs"),
        range_runs.alias("range_runs"),
        linescore_runs.alias("linescore_runs"),
        verdict.alias("verdict"),
    )


def pitcher_source_drift(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compare the pitcher counts derived from the pitch feed with those from the game logs."""

    def aggregate_season_means(games: DataFrame, source: str) -> DataFrame:
        mean_aggs = alias_columns(mean_count_aggs(prefix=f"{source}_"))
        return games.groupBy(*SEASON_KEY).agg(
            F.count("*").alias(f"n_{source}"), *mean_aggs
        )

    tracked_means = aggregate_season_means(
        pitcher_lines(read_table(spark, data_dir, PITCHES)), "tracked"
    )
    logged_means = aggregate_season_means(
        parse_game_logs(read_table(spark, data_dir, STAT_RESPONSES)), "logged"
    )
    return tracked_means.join(logged_means, list(SEASON_KEY)).select(
        *SEASON_KEY,
        "n_tracked",
        "n_logged",
        *mean_count_aggs("tracked_"),
        *mean_count_aggs("logged_"),
    )
