"""Classification metrics for model bundles, computed from labelled lines with predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import has_label, log_loss
from moodmill.models.bundle import read_bundle, read_bundles
from moodmill.operators.corpus import is_positive, read_labelled_lines
from moodmill.operators.scoring import predict, predict_with_each
from moodmill.plans.ranking import top_per_group
from moodmill.plans.running import sum_before, with_running_totals
from moodmill.schemas import LABELS, NEUTRAL

_MISTAKE_SALT_BUCKETS = 64


def _round_for_ranking(value: Column) -> Column:
    """Quantise a value into a sort key so that floating-point noise does not break ties."""
    return F.rint(value * 1e9).cast("bigint")


def is_correct(p_pos: Column) -> Column:
    """Return whether the more probable class matches the true label."""
    return (p_pos >= 0.5) == is_positive()


def area_under_curve(
    predictions: DataFrame, group_cols: Sequence[str], **mean_metrics: Column
) -> DataFrame:
    """Compute ``n_lines``, the mean of each given metric, and the exact ROC ``auc`` per group.

    AUC is null for groups with only one class. Running totals avoid a pairwise join: at each
    distinct probability, positives outrank all lower-scored negatives and tie with equal ones.
    """
    histogram = predictions.groupBy(
        *group_cols, _round_for_ranking(F.col("p_pos")).alias("level")
    ).agg(
        F.count_if(is_positive()).alias("positives"),
        F.count_if(~is_positive()).alias("negatives"),
        *(F.sum(value).alias(name) for name, value in mean_metrics.items()),
    )
    ranked = with_running_totals(
        histogram, group_cols, ["level"], below=sum_before(F.col("negatives"))
    )
    u_statistic = F.sum(F.col("positives") * (F.col("below") + F.col("negatives") / 2))
    n_lines = F.sum("positives") + F.sum("negatives")
    return ranked.groupBy(*group_cols).agg(
        n_lines.alias("n_lines"),
        *((F.sum(name) / n_lines).alias(name) for name in mean_metrics),
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def evaluate_model_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, Brier score, log loss and AUC per bundle and corpus file."""
    p_pos = F.col("p_pos")
    error = p_pos - is_positive().cast("double")
    return area_under_curve(
        predictions,
        ["model_version", "corpus_file"],
        accuracy=is_correct(p_pos).cast("bigint"),
        brier=error * error,
        log_loss=log_loss(p_pos, is_positive()),
    )


def evaluate_confusion(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix per bundle and corpus file, including zero-count cells."""
    group_cols = ["model_version", "corpus_file", "label"]
    cells = [
        F.struct(
            F.lit(label).alias("sentiment_label"),
            F.count_if(has_label(label)).alias("n_lines"),
            (F.count_if(has_label(label)) / F.count("*")).alias("share_of_label"),
            F.avg(F.when(has_label(label), F.col("confidence"))).alias(
                "mean_confidence"
            ),
        )
        for label in LABELS
    ]
    return (
        predictions.groupBy(*group_cols)
        .agg(F.array(*cells).alias("cells"))
        .select(*group_cols, F.inline("cells"))
    )


def find_confident_errors(predictions: DataFrame, per_label: int = 100) -> DataFrame:
    """Return the most confident misclassifications per true label, ignoring neutral predictions."""
    misclassified = predictions.where(
        ~has_label(NEUTRAL) & (F.col("sentiment_label") != F.col("label"))
    )
    order = [_round_for_ranking(F.col("confidence")).desc(), "line_id"]
    ranked = top_per_group(
        misclassified,
        ["label"],
        order,
        per_label,
        "mistake_rank",
        _MISTAKE_SALT_BUCKETS,
    )
    return ranked.select("label", "mistake_rank", "line_id", "text", "confidence")


def predict_corpus_per_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled corpus with every bundle in ``data_dir``."""
    return predict_with_each(
        read_labelled_lines(spark, data_dir), read_bundles(spark, data_dir)
    )


def score_corpus_with_served_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the labelled corpus with the served bundle in ``data_dir``."""
    return predict(read_labelled_lines(spark, data_dir), read_bundle(spark, data_dir))


def evaluate_model_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for every bundle on the corpus."""
    return evaluate_model_metrics(predict_corpus_per_bundle(spark, data_dir))


def evaluate_confusion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every bundle on the corpus."""
    return evaluate_confusion(predict_corpus_per_bundle(spark, data_dir))


def confident_mistakes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's most confident misclassifications on the corpus."""
    return find_confident_errors(score_corpus_with_served_bundle(spark, data_dir))
