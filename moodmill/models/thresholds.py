"""Evaluate and select decision thresholds.

Predictions are pre-aggregated into a histogram on the threshold grid, which avoids processing
every line once per candidate.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.decisions import has_label, sentiment_score
from moodmill.models.bundle import Bundle, read_bundles
from moodmill.models.evaluation import score_corpus_with_served_bundle
from moodmill.operators.corpus import TEST, TRAIN, read_labelled_lines
from moodmill.operators.scoring import predict_with_each
from moodmill.plans.projection import literal_table
from moodmill.schemas import NEGATIVE, NEUTRAL, POSITIVE
from moodmill.sources.tables import read_table

POS_PERCENTS = range(50, 100, 5)
NEG_PERCENTS = range(5, 55, 5)

_THRESHOLD_STEPS = 1000
# Candidate thresholds for each class, in thousandths.
_CANDIDATE_STEPS = {POSITIVE: range(500, 1000), NEGATIVE: range(1, 501)}


def floor_step(p: Column, steps: int) -> Column:
    """Return the largest k with ``k / steps <= p``, compared directly to avoid rounding errors."""
    nearest = F.rint(p * steps).cast("int")
    return nearest - (nearest / steps > p).cast("int")


def ceil_step(p: Column, steps: int) -> Column:
    """Return the smallest k with ``k / steps >= p``, compared directly to avoid rounding errors."""
    nearest = F.rint(p * steps).cast("int")
    return nearest + (nearest / steps < p).cast("int")


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute coverage and accuracy for every threshold pair on a five-percent grid."""
    p_pos = F.col("p_pos")
    histogram = predictions.groupBy(
        "label",
        floor_step(p_pos, 100).alias("floor"),
        ceil_step(p_pos, 100).alias("ceiling"),
    ).agg(F.count("*").alias("n"))
    spark = predictions.sparkSession
    empty_bin = literal_table(spark, [(NEGATIVE, 0, 0, 0)], histogram.schema.toDDL())
    predicted_label = (
        F.when(F.col("floor") >= F.col("pos_percent"), POSITIVE)
        .when(F.col("ceiling") <= F.col("neg_percent"), NEGATIVE)
        .otherwise(NEUTRAL)
    )

    def count_lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    n_correct = count_lines(predicted_label == F.col("label"))
    n_non_neutral = count_lines(predicted_label != NEUTRAL)
    return (
        histogram.union(empty_bin)
        .withColumn("pos_percent", F.explode(F.lit(list(POS_PERCENTS))))
        .withColumn("neg_percent", F.explode(F.lit(list(NEG_PERCENTS))))
        .groupBy("pos_percent", "neg_percent")
        .agg(
            *(
                count_lines(predicted_label == label).alias(f"n_{label}")
                for label in (POSITIVE, NEUTRAL, NEGATIVE)
            ),
            n_correct.alias("n_correct"),
            F.try_divide(n_non_neutral, F.sum("n")).alias("coverage"),
            F.try_divide(n_correct, n_non_neutral).alias("accuracy"),
        )
    )


def _with_strictest_step(predictions: DataFrame) -> DataFrame:
    """Return a row per line and eligible ``side``, with the strictest threshold ``step`` it meets."""
    p_pos = F.col("p_pos")
    steps = {
        POSITIVE: F.least(
            floor_step(p_pos, _THRESHOLD_STEPS), F.lit(_CANDIDATE_STEPS[POSITIVE][-1])
        ),
        NEGATIVE: F.greatest(
            ceil_step(p_pos, _THRESHOLD_STEPS), F.lit(_CANDIDATE_STEPS[NEGATIVE][0])
        ),
    }
    sides = (
        F.struct(F.lit(side).alias("side"), step.alias("step"))
        for side, step in steps.items()
    )
    exploded = predictions.select("*", F.inline(F.array(*sides)))
    return exploded.where(
        F.when(F.col("side") == POSITIVE, p_pos >= 0.5).otherwise(p_pos <= 0.5)
    )


def _count_candidate_predictions(
    lines: DataFrame, bundles: Sequence[Bundle]
) -> DataFrame:
    """Count total and correct predictions per candidate threshold on the train and test splits."""
    # List candidates explicitly, since the best one may not be the strictest step of any line.
    candidates = literal_table(
        lines.sparkSession,
        [
            (bundle.model_version, side, step)
            for bundle, side in itertools.product(bundles, _CANDIDATE_STEPS)
            for step in _CANDIDATE_STEPS[side]
        ],
        "model_version string, side string, step int",
    )
    count_conditions = {}
    for split in (TRAIN, TEST):
        count_conditions[f"n_{split}"] = F.col("corpus_file") == split
        count_conditions[f"right_{split}"] = count_conditions[f"n_{split}"] & (
            F.col("label") == F.col("side")
        )
    looseness = F.when(F.col("side") == POSITIVE, -F.col("step")).otherwise(
        F.col("step")
    )
    cumulative_window = Window.partitionBy("model_version", "side").orderBy("looseness")
    return (
        _with_strictest_step(predict_with_each(lines, bundles))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*candidates.columns)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("looseness", looseness)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_conditions}
        )
    )


def choose_thresholds(
    lines: DataFrame, bundles: Sequence[Bundle], min_precision_percent: int = 95
) -> DataFrame:
    """Select the least strict threshold per bundle and class that meets the precision target.

    Selection uses the training split; the test split is only for evaluation. Values are null
    for a class with no qualifying threshold.
    """
    n_train = F.col("n_train")
    meets_precision = (n_train > 0) & (
        F.col("right_train") * 100 >= n_train * min_precision_percent
    )
    threshold_metrics = F.struct(
        (F.col("step") / _THRESHOLD_STEPS).alias("threshold"),
        "n_train",
        F.try_divide("right_train", "n_train").alias("train_precision"),
        "n_test",
        F.try_divide("right_test", "n_test").alias("test_precision"),
    )
    return (
        _count_candidate_predictions(lines, bundles)
        .groupBy("model_version", "side")
        .agg(
            F.max_by(
                threshold_metrics, F.when(meets_precision, F.col("looseness"))
            ).alias("chosen")
        )
        .select("model_version", "side", "chosen.*")
    )


def reclassify_stored_reviews(
    reviews: DataFrame, pos_threshold: float = 0.8, neg_threshold: float = 0.2
) -> DataFrame:
    """Apply stricter thresholds to reviews using their stored confidence, without rescoring."""
    confidence = F.col("confidence")
    meets_threshold = (has_label(POSITIVE) & (confidence >= pos_threshold)) | (
        has_label(NEGATIVE) & (confidence >= 1 - neg_threshold)
    )
    label = F.when(meets_threshold, F.col("sentiment_label")).otherwise(NEUTRAL)
    return reviews.select(
        "store_id",
        F.col("sentiment_label").alias("old_label"),
        label.alias("sentiment_label"),
        sentiment_score(label).alias("sentiment_score"),
        "confidence",
        (label != F.col("sentiment_label")).alias("changed"),
    )


def threshold_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the served model's coverage/accuracy trade-off as the neutral band varies."""
    return threshold_sweep(score_corpus_with_served_bundle(spark, data_dir))


def choose_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bundle's least strict thresholds that reach 95% precision on the corpus."""
    return choose_thresholds(
        read_labelled_lines(spark, data_dir), read_bundles(spark, data_dir)
    )


def reclassify_stored_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify stored reviews, requiring a confidence of 0.8 for a non-neutral label."""
    return reclassify_stored_reviews(read_table(spark, data_dir, "stored_reviews"))
