"""End-to-end pipeline from raw pitches through model training to the daily report."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.schedule import get_matchups
from leadoff.features.seasons import get_provider_rates
from leadoff.features.slate import identified_halves, with_tracked_features
from leadoff.features.training import complete_rows
from leadoff.functions.halves import HALF_KEY
from leadoff.models.boosting import Boosting
from leadoff.models.encoding import PitcherEncoder
from leadoff.models.forecaster import ENCODER_FOLDER, Forecaster
from leadoff.plans.defaults import (
    HISTORY_END,
    HISTORY_START,
    SLATE_DATE,
    TUNED_BOOSTING,
)
from leadoff.plans.outputs import write_game_report
from leadoff.plans.training_table import TRAINING_INPUTS, staged_join, staged_lines
from leadoff.sources.feeds import Source
from leadoff.sources.schemas import GAME_SCHEDULE, TEAMS
from leadoff.sources.stages import Stages
from leadoff.sources.tables import read_table
from leadoff.workspace import new_run_dir

_INPUT_TABLES = (*TRAINING_INPUTS, GAME_SCHEDULE, TEAMS)


def raw_to_report_run(
    spark: SparkSession,
    data_dir: Source,
    work_dir: str | None = None,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
    day: dt.date = SLATE_DATE,
    boosting: Boosting = TUNED_BOOSTING,
) -> DataFrame:
    """Train on the pitches from `start` through `end`, and write the ranked report for `day`.

    Training and scoring share the same point-in-time feature definitions. Each stage is saved under
    `work_dir`, and a rerun resumes from the first incomplete stage.
    """
    pitches, players, seasons, schedule, teams = (
        read_table(spark, data_dir, table) for table in _INPUT_TABLES
    )
    settings = {"start": start, "end": end, "day": day, "boosting": boosting}
    stages = Stages(
        spark, work_dir or new_run_dir(spark), data_dir, _INPUT_TABLES, **settings
    )

    halves, outings = staged_lines(
        stages, pitches.filter(F.col("game_date").between(start, end))
    )
    rates = get_provider_rates(players, seasons)
    joined = staged_join(stages, halves, outings, players, rates, point_in_time=True)
    train_df = stages.table("training_table", lambda: complete_rows(joined))

    encoder_path = stages.run(
        ENCODER_FOLDER, lambda path: PitcherEncoder.fit(train_df).save(path)
    )
    encoder = PitcherEncoder.load(spark, encoder_path)

    def fit_and_save_models(path: str) -> None:
        Forecaster.fit(train_df, HALF_KEY, encoder, boosting.fit_tuned).save(
            spark, path
        )

    def build_slate_features() -> DataFrame:
        scheduled_halves = identified_halves(
            get_matchups(schedule, day), players, teams
        )
        return encoder.apply(
            with_tracked_features(scheduled_halves, day, outings, halves, rates)
        )

    models_path = stages.run("models", fit_and_save_models)
    slate_features = stages.table("slate_features", build_slate_features)
    ranked_games = stages.table(
        "ranked_games",
        lambda: Forecaster.load(spark, models_path).rank_games(slate_features),
    )
    stages.run("report", lambda path: write_game_report(ranked_games, path))
    return ranked_games
