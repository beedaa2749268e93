"""Derive predictions, confidence tiers, inning totals, losses and text from run probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
# Probabilities are clipped to [LOSS_CLIP, 1 - LOSS_CLIP] to keep the log loss finite.
LOSS_CLIP = 1e-15


def is_probability(p: Column) -> Column:
    """Check that `p` is in [0, 1]. False for NaN, which Spark orders above every number."""
    return p.between(0.0, 1.0)


def is_graded() -> Column:
    """Check that a logged forecast has a valid probability and a known outcome."""
    return is_probability(F.col("p_run")) & F.col("actual").isin(0, 1)


def predicted_class(p: Column, threshold: float = THRESHOLD) -> Column:
    return (p >= threshold).cast("int")


def decision_columns(p: Column, threshold: float = THRESHOLD) -> dict[str, Column]:
    """Return the no-run probability, the prediction, its 0-1 confidence and the threshold used."""
    return {
        "p_no_run": 1 - p,
        "prediction": F.when(p >= threshold, "RUN").when(p < threshold, "NO_RUN"),
        "confidence": 2 * F.abs(p - 0.5),
        "threshold": F.lit(float(threshold)),
    }


def confidence_tier(p: Column) -> Column:
    return (
        F.when(p >= 0.75, "High RUN")
        .when(p >= 0.65, "Moderate RUN")
        .when(p <= 0.25, "High NO_RUN")
        .when(p <= 0.35, "Moderate NO_RUN")
        .when(p.isNotNull(), "Low Confidence")
    )


def inning_run_probability(p_top: Column, p_bot: Column) -> Column:
    """Return the probability of a run in the inning, assuming its halves are independent."""
    return 1 - (1 - p_top) * (1 - p_bot)


def outcome_probability(p: Column, actual: Column) -> Column:
    """Return the predicted probability of the actual outcome."""
    return F.when(actual == 1, p).otherwise(1 - p)


def negative_log_likelihood(p_outcome: Column) -> Column:
    """Return the log loss for the actual outcome's predicted probability, preserving nulls."""
    clipped = F.least(F.greatest(p_outcome, F.lit(LOSS_CLIP)), F.lit(1 - LOSS_CLIP))
    return F.when(p_outcome.isNotNull(), -F.log(clipped))


def round_probability(p: Column) -> Column:
    """Round to 12 exact decimal places so floating-point noise cannot affect ties or rounding."""
    return p.cast("decimal(13,12)")


def format_decimal(p: Column, digits: int = 3) -> Column:
    """Format with exactly `digits` decimal places, rounding half up, independent of locale."""
    return F.round(round_probability(p), digits).cast("string")
