"""Evaluate logged forecasts. Only those with a valid probability and an outcome are included."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadoff.functions.probability import confidence_tier, predicted_class
from leadoff.operators import metrics
from leadoff.operators.isotonic import fit_isotonic_map
from leadoff.plans.defaults import MODEL_NAMES
from leadoff.plans.outputs import PREDICTION_COLUMNS, as_predictions, write_predictions
from leadoff.plans.readers import read_graded_forecasts
from leadoff.sources.feeds import Source
from leadoff.workspace import new_run_dir

_MODEL_KEY = ["model_name"]


def classification_metrics(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each model's confusion matrix counts, accuracy, precision, recall and F1."""
    return metrics.confusion_metrics(read_graded_forecasts(spark, data_dir), _MODEL_KEY)


def roc_auc_by_model(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(read_graded_forecasts(spark, data_dir), _MODEL_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each model's ROC AUC from compact sketches, without sorting the forecast log."""
    return metrics.estimate_roc_auc(read_graded_forecasts(spark, data_dir), _MODEL_KEY)


def log_loss_by_model(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each model's log loss, which stays finite for probabilities of exactly 0 or 1."""
    return metrics.log_loss(read_graded_forecasts(spark, data_dir), _MODEL_KEY)


def roc_curve_points(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each model's ROC curve, using every distinct score as a threshold."""
    return metrics.roc_curve(read_graded_forecasts(spark, data_dir), _MODEL_KEY)


def monthly_model_backtest(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the six evaluation metrics per model and month."""
    forecasts = read_graded_forecasts(spark, data_dir)
    forecasts_with_month = forecasts.withColumn(
        "month_start", F.trunc("game_date", "month")
    )
    return metrics.evaluate(forecasts_with_month, [*_MODEL_KEY, "month_start"])


def isotonic_calibration_map(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Fit each model's isotonic calibration from logged probability to observed run frequency."""
    return fit_isotonic_map(read_graded_forecasts(spark, data_dir), _MODEL_KEY)


def tier_hit_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each model's prediction accuracy per confidence tier."""
    p_run = F.col("p_run")
    forecasts = read_graded_forecasts(spark, data_dir)
    tier_stats = forecasts.groupBy(
        *_MODEL_KEY, confidence_tier(p_run).alias("tier")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(p_run).alias("mean_p_run"),
        F.avg("actual").alias("run_rate"),
        F.avg((predicted_class(p_run) == F.col("actual")).cast("int")).alias(
            "hit_rate"
        ),
    )
    model_row_count = F.sum("n_rows").over(Window.partitionBy(*_MODEL_KEY))
    return tier_stats.withColumn("tier_share", F.col("n_rows") / model_row_count)


def best_model_by_auc(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Publish the predictions of the model with the highest ROC AUC, or of `model_name` if set."""
    forecasts = read_graded_forecasts(spark, data_dir)
    if model_name is None:
        candidates = metrics.roc_auc(forecasts, _MODEL_KEY).dropna(subset="roc_auc")
    else:
        candidates = metrics.roc_auc(
            forecasts.filter(F.col("model_name") == model_name), _MODEL_KEY
        )
    best_row = (
        metrics.select_best_model(candidates, MODEL_NAMES)
        .select("model_name", "roc_auc")
        .first()
    )
    best_name, best_auc = best_row or (None, None)

    predictions = as_predictions(
        forecasts.filter(F.col("model_name") == F.lit(best_name))
    )
    write_predictions(predictions, output_dir or new_run_dir(spark))
    auc = F.lit(best_auc).cast("double").alias("roc_auc")
    return predictions.select("forecast_id", "model_name", auc, *PREDICTION_COLUMNS)
