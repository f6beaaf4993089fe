"""Column expressions that map margins to probabilities and sentiment labels, and count labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.schemas import (
    DEFAULT_CHANNEL,
    FAILED_VERSION,
    LABELS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
)

# Default thresholds for bundles that do not specify their own.
POS_THRESHOLD = 0.65
NEG_THRESHOLD = 0.35

_MIN_PROBABILITY = 1e-15


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1 / (1 + F.exp(-margin))


def sentiment_label(
    p_pos: Column, pos_threshold: Column | float, neg_threshold: Column | float
) -> Column:
    """Classify a probability as positive, negative or neutral.

    Both thresholds are inclusive, and positive takes precedence if they overlap.
    """
    return (
        F.when(F.isnan(p_pos), NEUTRAL)
        .when(p_pos >= pos_threshold, POSITIVE)
        .when(p_pos <= neg_threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def sentiment_score(label: Column) -> Column:
    """Return 1 for positive, -1 for negative and 0 otherwise."""
    return F.when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)


def log_loss(p_pos: Column, is_positive: Column) -> Column:
    """Compute the per-row log loss, clipping the probability to keep the result finite."""
    p_true = F.when(is_positive, p_pos).otherwise(1 - p_pos)
    return -F.log(F.greatest(p_true, F.lit(_MIN_PROBABILITY)))


def has_label(label: str) -> Column:
    """Check whether ``sentiment_label`` equals the given label."""
    return F.col("sentiment_label") == label


def is_failed() -> Column:
    """Check whether ``model_version`` holds the fallback value for a failed prediction."""
    return F.col("model_version") == FAILED_VERSION


def label_counts() -> list[Column]:
    """Return the aggregate expressions ``n_negative``, ``n_neutral`` and ``n_positive``."""
    return [F.count_if(has_label(label)).alias(f"n_{label}") for label in LABELS]


def channel_or_default() -> Column:
    """Return ``channel`` with nulls replaced by the default channel."""
    return F.coalesce("channel", F.lit(DEFAULT_CHANNEL)).alias("channel")
