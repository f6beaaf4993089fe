"""Compare candidate bundles with the served bundle."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import (
    channel_or_default,
    has_label,
    sentiment_label,
    sigmoid,
)
from moodmill.models.bundle import CANDIDATE_VERSION, Bundle, read_bundle, read_bundles
from moodmill.models.evaluation import is_correct
from moodmill.operators.corpus import read_labelled_lines
from moodmill.operators.messages import decode_events
from moodmill.operators.sampling import DEFAULT_SEED, sample_per_group
from moodmill.operators.scoring import score_texts, with_margins
from moodmill.schemas import LABELS, NEUTRAL
from moodmill.sources.tables import read_table
from moodmill.sources.topics import archived_topic


def compare_model_versions(events: DataFrame, old: Bundle, new: Bundle) -> DataFrame:
    """Compute per-channel agreement and Cohen's kappa between two bundles on the same events."""
    p_old, p_new = F.col("p_old"), F.col("p_new")
    predictions = (
        with_margins(events, [old, new])
        .withColumns(
            {
                "p_old": sigmoid(F.col("margins")[0]),
                "p_new": sigmoid(F.col("margins")[1]),
            }
        )
        .select(
            channel_or_default(),
            sentiment_label(p_old, old.pos_threshold, old.neg_threshold).alias("old"),
            sentiment_label(p_new, new.pos_threshold, new.neg_threshold).alias("new"),
            F.abs(p_old - p_new).alias("shift"),
        )
    )
    old_label, new_label = F.col("old"), F.col("new")
    # Use exact integer arithmetic so that chance-level agreement gives a kappa of exactly 0.
    count_type = "decimal(18,0)"
    n_records = F.count("*").cast(count_type)
    n_agree = F.count_if(old_label == new_label).cast(count_type)
    chance_agreement = sum(
        F.count_if(old_label == label).cast(count_type)
        * F.count_if(new_label == label).cast(count_type)
        for label in LABELS
    )
    kappa = F.try_divide(
        (n_records * n_agree - chance_agreement).cast("double"),
        (n_records * n_records - chance_agreement).cast("double"),
    )
    return predictions.groupBy("channel").agg(
        F.count("*").alias("n_records"),
        F.count_if(old_label == new_label).alias("n_agree"),
        F.count_if(
            (old_label != new_label) & (old_label != NEUTRAL) & (new_label != NEUTRAL)
        ).alias("n_flipped"),
        F.avg("shift").alias("mean_abs_shift"),
        kappa.alias("kappa"),
    )


def _bootstrap_interval(value_counts: Column, resamples: int, seed: int) -> Column:
    """Bootstrap a 95% confidence interval for the mean of values -1, 0 and 1, given their counts.

    Resampling the lines with replacement is equivalent to drawing those three counts from a
    multinomial distribution, so the lines never need to be rescanned.
    """

    def compute_interval(counts: np.ndarray) -> np.ndarray:
        n_lines = counts.sum()
        samples = np.random.default_rng(seed).multinomial(
            n_lines, counts / n_lines, resamples
        )
        return np.percentile(samples @ np.array([-1, 0, 1]) / n_lines, [2.5, 97.5])

    @F.pandas_udf("array<double>")
    def compute_intervals(counts_per_bundle: pd.Series) -> pd.Series:
        return counts_per_bundle.map(compute_interval)

    return compute_intervals(value_counts)


def bootstrap_model_gap(
    lines: DataFrame,
    served: Bundle,
    candidates: Sequence[Bundle],
    resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each candidate's accuracy gain over the served bundle, with a bootstrap interval."""
    versions = F.lit([bundle.model_version for bundle in candidates]).cast(
        "array<string>"
    )
    scored = with_margins(lines, [*candidates, served]).select(
        "label", "margins", F.posexplode(versions).alias("position", "model_version")
    )

    def is_correct_at(position: Column | int) -> Column:
        return is_correct(sigmoid(F.get("margins", position))).cast("int")

    difference = F.col("difference")
    gaps = (
        scored.withColumn(
            "difference",
            is_correct_at(F.col("position")) - is_correct_at(len(candidates)),
        )
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_lines"),
            F.avg(difference).alias("accuracy_gap"),
            F.array(*(F.count_if(difference == value) for value in (-1, 0, 1))).alias(
                "tallies"
            ),
        )
    )
    interval = _bootstrap_interval(F.col("tallies"), resamples, seed)
    return gaps.withColumns({"gap_low": interval[0], "gap_high": interval[1]}).drop(
        "tallies"
    )


def estimate_sentiment_shares(
    stored_reviews: DataFrame,
    bundle: Bundle,
    per_channel: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate a bundle's label distribution for each channel by scoring a stratified sample."""
    reviews = stored_reviews.select("store_id", channel_or_default(), "text")
    sample = sample_per_group(reviews, "channel", per_channel, "store_id", seed)
    shares = (
        F.avg(has_label(label).cast("double")).alias(f"{label}_share")
        for label in LABELS
    )
    return (
        score_texts(sample, bundle)
        .groupBy("channel", F.col("group_size").alias("n_rows"))
        .agg(F.count("*").alias("n_sampled"), *shares)
    )


def compare_model_versions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served and candidate models on the raw topic."""
    events = decode_events(archived_topic(data_dir).scan(spark), ["text", "channel"])
    candidate = read_bundle(spark, data_dir, CANDIDATE_VERSION)
    return compare_model_versions(events, read_bundle(spark, data_dir), candidate)


def bootstrap_model_gap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap every other bundle's accuracy gain over the served bundle on the corpus."""
    served = read_bundle(spark, data_dir)
    candidates = [
        b
        for b in read_bundles(spark, data_dir)
        if b.model_version != served.model_version
    ]
    return bootstrap_model_gap(read_labelled_lines(spark, data_dir), served, candidates)


def estimate_sentiment_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candidate model's label distribution on the stored reviews."""
    candidate = read_bundle(spark, data_dir, CANDIDATE_VERSION)
    return estimate_sentiment_shares(
        read_table(spark, data_dir, "stored_reviews"), candidate
    )
