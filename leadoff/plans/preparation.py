"""Training data preprocessing: feature alignment, imputation, scaling, encoding and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadoff.features.halves import pivoted_column_names, build_inning_labels
from leadoff.models.encoding import PitcherEncoder, encode_from_earlier_folds
from leadoff.models.forecaster import ENCODER_FOLDER
from leadoff.models.inputs import ModelInputs
from leadoff.models.samples import SAMPLE_KEY, SAMPLE_ORDER
from leadoff.models.targets import HALF
from leadoff.models.validation import TIME_FOLDS
from leadoff.operators.splits import (
    count_by_class,
    expand_folds,
    split_in_order,
    split_stratified,
    get_train_rows,
    with_balanced_weights,
    with_test_fold,
)
from leadoff.plans.readers import read_samples
from leadoff.sources.feeds import Source
from leadoff.sources.schemas import MEASURES, PREDICTORS, SERVING_FEATURES
from leadoff.workspace import new_run_dir


def aligned_feature_matrix(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Align the samples to the half-inning model's feature list, filling missing values with 0."""
    n_filled = F.expr(" + ".join(f"int({name} IS NULL)" for name in PREDICTORS))
    samples = read_samples(spark, data_dir).withColumn("n_filled", n_filled)
    return HALF.inputs.apply(samples).select(
        "sample_id", *SERVING_FEATURES, "label", "n_filled"
    )


def whole_inning_pairs(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Pivot each game's two half-innings into one whole-inning training row."""
    samples = ModelInputs.of(PREDICTORS).apply(read_samples(spark, data_dir))
    games = build_inning_labels(samples, PREDICTORS, SAMPLE_KEY)
    return games.select(
        "game_pk", "game_date", *pivoted_column_names(PREDICTORS), "label"
    )


def mean_imputation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Impute missing values in each measure column with the column mean."""
    samples = read_samples(spark, data_dir)
    inputs = ModelInputs.of(MEASURES).mean_filled(samples, fallback=None)
    return inputs.apply(samples).select("sample_id", *MEASURES, "label")


def standardized_features(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Standardize all rows using means and standard deviations fitted on the earliest 80% only."""
    split_df = split_in_order(read_samples(spark, data_dir), SAMPLE_ORDER)
    inputs = ModelInputs.of(PREDICTORS).standardized(get_train_rows(split_df))
    return inputs.apply(split_df).select("sample_id", "split", *PREDICTORS)


def pitcher_encoder_export(
    spark: SparkSession, data_dir: Source, model_dir: str | None = None
) -> DataFrame:
    """Fit the pitcher encoder, save it as JSON, and return its encodings as loaded for serving."""
    path = f"{model_dir or new_run_dir(spark)}/{ENCODER_FOLDER}"
    PitcherEncoder.fit(read_samples(spark, data_dir)).save(path)
    encoder = PitcherEncoder.load(spark, path)
    return encoder.means.withColumn(
        "global_mean", F.lit(encoder.global_mean).cast("double")
    )


def fold_pitcher_encoding(
    spark: SparkSession, data_dir: Source, n_folds: int = TIME_FOLDS
) -> DataFrame:
    """Target-encode each test row's pitcher from the rows before its fold to avoid label leakage."""
    samples = read_samples(spark, data_dir).select(*SAMPLE_ORDER, "pitcher", "label")
    encoded_df = encode_from_earlier_folds(
        with_test_fold(samples, SAMPLE_ORDER, n_folds)
    )
    return encoded_df.select(
        "sample_id", "fold", "pitcher", "label", "n_seen", "pitcher_te"
    )


def stratified_split(
    spark: SparkSession, data_dir: Source, test_share: float = 0.2
) -> DataFrame:
    """Create a reproducible random train/test split that preserves the class ratio exactly."""
    samples = read_samples(spark, data_dir).select("sample_id", "label")
    return split_stratified(samples, SAMPLE_KEY, test_share)


def chronological_split(
    spark: SparkSession, data_dir: Source, train_share: float = 0.8
) -> DataFrame:
    """Split the samples chronologically, using the earliest for training and the rest for testing."""
    samples = read_samples(spark, data_dir).select(*SAMPLE_ORDER, "label")
    split_df = split_in_order(samples, SAMPLE_ORDER, train_share)
    return split_df.select("sample_id", "game_date", "label", "row_no", "split")


def expanding_folds(
    spark: SparkSession, data_dir: Source, n_folds: int = TIME_FOLDS
) -> DataFrame:
    """Assign the samples to expanding-window folds for time series cross-validation."""
    samples = read_samples(spark, data_dir).select(*SAMPLE_ORDER)
    folds = expand_folds(samples, SAMPLE_ORDER, n_folds)
    return folds.select("fold", "sample_id", "row_no", "split")


def balanced_class_weights(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report the class balance, and weight each row so that both classes have equal total weight."""
    samples = read_samples(spark, data_dir).select("sample_id", "label")
    return with_balanced_weights(samples, count_by_class(samples))
