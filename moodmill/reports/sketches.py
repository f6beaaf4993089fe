"""Approximate reports that use fixed-size, mergeable sketches to avoid shuffling distinct values."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import has_label, is_failed
from moodmill.functions.text import tokens
from moodmill.functions.times import utc_day
from moodmill.plans.projection import with_column_once
from moodmill.plans.workspace import run_folder
from moodmill.schemas import NEGATIVE
from moodmill.sources.tables import read_table, read_texts, write_table

# 2^15 registers: at most 32 KB per sketch, with a standard error below 0.6 percent.
_HLL_PRECISION = 15

PERCENT_POINTS = (5, 25, 50, 75, 95)
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch of this size has a count error of at most 0.022 percent of the total.
_TRACKED_PHRASES = 12_000
_SKETCH_MERGE_TASKS = 256


def daily_customer_sketches(stored: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches per storage date of all customers and of negative reviewers."""
    # Hash the ID first, because the sketch would ignore an empty string.
    customer_hash = F.xxhash64("customer_id")
    negative_customer_hash = F.when(has_label(NEGATIVE), customer_hash)
    return (
        stored.where(F.isnotnull("customer_id"))
        .groupBy(utc_day(F.col("stored_at")).alias("stored_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(customer_hash, _HLL_PRECISION).alias("active"),
            F.hll_sketch_agg(negative_customer_hash, _HLL_PRECISION).alias("unhappy"),
        )
    )


def _estimate_distinct_customers(sketch_col: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))


def estimate_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct ``customers`` and ``unhappy`` customers in an inclusive date range."""
    return sketches.where(F.col("stored_day").between(start_date, end_date)).agg(
        _estimate_distinct_customers("active").alias("customers"),
        _estimate_distinct_customers("unhappy").alias("unhappy"),
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily active customers, plus active and unhappy customers over the trailing week."""
    is_current_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("stored_day", "days_later").alias("stored_day"))
        .agg(
            F.max(F.when(is_current_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("active"))).alias(
                "customers"
            ),
            _estimate_distinct_customers("active").alias("customers_7d"),
            _estimate_distinct_customers("unhappy").alias("unhappy_7d"),
        )
        .where(F.isnotnull("n_rows"))
    )


def approx_confidence_quantiles(stored: DataFrame) -> DataFrame:
    """Estimate five confidence quantiles by model version and label, within 0.05% rank error."""
    group_cols = ["model_version", "sentiment_label"]
    fractions = [percent / 100 for percent in PERCENT_POINTS]
    quantiles = F.percentile_approx("confidence", fractions, _QUANTILE_ACCURACY)
    quantile_map = F.map_from_arrays(F.lit(list(PERCENT_POINTS)), "quantiles")
    return (
        stored.where(~is_failed())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .select(
            *group_cols,
            "n_rows",
            F.explode(quantile_map).alias("percent_point", "confidence"),
        )
        .select(*group_cols, "percent_point", "n_rows", "confidence")
    )


def approx_frequent_phrases(stored: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find bigrams estimated to make up at least ``min_share`` of all bigrams in negative reviews.

    Each partition builds one sketch. Sketches are merged in two stages, as there may be very many.
    """
    negative_reviews = stored.where(has_label(NEGATIVE))
    bigrams = (
        with_column_once(negative_reviews, "tokens", tokens(F.col("text")))
        .select("tokens", F.posexplode("tokens").alias("position", "token"))
        .where(F.col("position") > 0)
        .select(
            F.concat_ws(" ", F.get("tokens", F.col("position") - 1), "token").alias(
                "phrase"
            ),
            (F.spark_partition_id() % _SKETCH_MERGE_TASKS).alias("merge_task"),
        )
    )
    partial_sketches = bigrams.groupBy("merge_task").agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(phrase, {_TRACKED_PHRASES})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows instead of failing the sketch merge.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_PHRASES})").alias("sketch"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_TRACKED_PHRASES})"))
    bigram_counts = merged.select(estimates.alias("phrase", "est_count"), "n_total")
    return bigram_counts.where(F.col("est_count") >= F.col("n_total") * min_share)


def approx_active_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the store and use them to estimate daily and weekly active customers."""
    sketches = daily_customer_sketches(read_table(spark, data_dir, "stored_reviews"))
    return approx_active_customers(
        write_table(sketches, run_folder(spark, "customer-sketches"))
    )


def approx_confidence_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles for each model version and label in the store."""
    return approx_confidence_quantiles(read_table(spark, data_dir, "stored_reviews"))


def approx_frequent_phrases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in stored negative reviews."""
    return approx_frequent_phrases(read_texts(spark, data_dir, "stored_reviews"))
