"""Evaluation metrics for binary classification.

Inputs hold the predicted probability in `p_run` and the label, 0 or 1, in `actual`. Metrics are
grouped by the `by` columns, which may be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadoff.functions.probability import (
    THRESHOLD,
    outcome_probability,
    negative_log_likelihood,
)
from leadoff.operators.columns import alias_columns
from leadoff.operators.ordering import with_running_totals

METRICS = ("accuracy", "roc_auc", "f1", "precision", "recall", "log_loss")
_SKETCH_POINTS = 1_000
_SKETCH_ACCURACY = 2_000


def confusion_metrics(
    scored_df: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, and positive-class precision, recall and F1."""
    counts_df = (
        _with_label_counts(scored_df)
        .groupBy(*by)
        .agg(*alias_columns(_confusion_counts(threshold)))
    )
    return counts_df.withColumns(_confusion_rates())


def log_loss(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean cross-entropy and count predictions that gave the true label probability 0."""
    true_label_prob = outcome_probability(F.col("p_run"), F.col("actual"))
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count_if(true_label_prob == 0).alias("n_certain_wrong"),
        F.avg(negative_log_likelihood(true_label_prob)).alias("log_loss"),
    )


def count_labels_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_positive` and `n_negative` per distinct score, collapsing tied scores early."""
    return scored_df.groupBy(*by, "p_run").agg(
        F.count_if(F.col("actual") == 1).alias("n_positive"),
        F.count_if(F.col("actual") == 0).alias("n_negative"),
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score, from the highest."""
    return _cumulative_counts_by_score(scored_df, by).select(
        *by,
        "point_no",
        F.col("p_run").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is absent."""
    return (
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            _roc_auc_expr().alias("roc_auc"),
        )
    )


def evaluate(
    scored_df: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute `n_rows` and all METRICS in a single pass over the predictions."""
    p = F.col("p_run")
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    n_rows = F.sum(positives + negatives)
    loss = F.sum(
        positives * negative_log_likelihood(p)
        + negatives * negative_log_likelihood(1 - p)
    )
    totals_df = (
        _cumulative_counts_by_score(scored_df, by)
        .groupBy(*by)
        .agg(
            n_rows.alias("n_rows"),
            _roc_auc_expr().alias("roc_auc"),
            F.try_divide(loss, n_rows).alias("log_loss"),
            *alias_columns(_confusion_counts(threshold)),
        )
    )
    return totals_df.withColumns(_confusion_rates()).select(*by, "n_rows", *METRICS)


def estimate_roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.002 from one quantile sketch per class, without a full sort.

    Each class is approximated by 1,000 evenly spaced quantiles of its scores. This shifts its CDF,
    and therefore the AUC, by at most 0.001, regardless of clustered or tied scores.
    """
    sketches_df = scored_df.groupBy(*by, "actual").agg(
        F.count("*").alias("class_size"),
        F.expr(
            f"percentile_approx(p_run, {_quantile_levels_sql()}, {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    quantiles_df = _with_label_counts(
        sketches_df.withColumn("p_run", F.explode("quantiles"))
    )
    score_window = Window.partitionBy(*by).orderBy(F.desc("p_run"))
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    positives_above = (
        F.sum("n_positive").over(score_window)
        - F.sum("n_positive").over(tie_window) / 2
    )
    n_pairs = F.sum("n_positive") * F.sum("n_negative")
    return (
        quantiles_df.withColumn("ahead", positives_above)
        .groupBy(*by)
        .agg(
            F.try_divide(F.expr("sum(n_negative * ahead)"), n_pairs).alias(
                "roc_auc_estimate"
            ),
            F.expr("max(n_positive * class_size) AS n_positive"),
            F.expr("max(n_negative * class_size) AS n_negative"),
        )
        .select(*by, "n_positive", "n_negative", "roc_auc_estimate")
    )


def select_best_model(
    metrics_df: DataFrame, preference: Sequence[str], metric: str = "roc_auc"
) -> DataFrame:
    """Return the row with the highest `metric`, breaking ties by `preference`, then `model_name`."""
    preference_rank = F.nullif(
        F.array_position(F.lit(list(preference)), F.col("model_name")), F.lit(0)
    )
    order = [F.desc_nulls_last(metric), preference_rank.asc_nulls_last(), "model_name"]
    return metrics_df.orderBy(*order).limit(1)


def _quantile_levels_sql() -> str:
    midpoints = ((point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS))
    return f"array({', '.join(f'{level}D' for level in midpoints)})"


def _with_label_counts(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumns(
        {"n_positive": F.col("actual"), "n_negative": 1 - F.col("actual")}
    )


def _cumulative_counts_by_score(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the positives (`tp`) and negatives (`fp`) at or above each distinct score."""
    values = {
        "point_no": F.lit(1),
        "tp": F.col("n_positive"),
        "fp": F.col("n_negative"),
    }
    return with_running_totals(
        count_labels_by_score(scored_df, by), by, [F.desc("p_run")], values
    )


def _roc_auc_expr() -> Column:
    """Build the ROC AUC aggregate. Exact decimal pair counts keep equal AUCs tied and cannot overflow."""
    twice_concordant_sql = "sum(cast(n_negative AS decimal(18)) * cast(2 * tp - n_positive AS decimal(18)))"
    return F.expr(
        f"try_divide(double({twice_concordant_sql}), 2D * sum(n_positive) * sum(n_negative))"
    )


def _confusion_counts(threshold: float) -> dict[str, Column]:
    prediction = (F.col("p_run") >= threshold).cast("int")
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    return {
        "tp": F.sum(prediction * positives),
        "fp": F.sum(prediction * negatives),
        "fn": F.sum((1 - prediction) * positives),
        "tn": F.sum((1 - prediction) * negatives),
    }


def _confusion_rates() -> dict[str, Column]:
    ratios = {
        "accuracy": "tp + tn, tp + fp + fn + tn",
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1": "2 * tp, 2 * tp + fp + fn",
    }
    return {
        name: F.expr(f"coalesce(try_divide({ratio}), 0D)")
        for name, ratio in ratios.items()
    }
