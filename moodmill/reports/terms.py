"""Term reports for stored reviews: distinctive terms per label and trending complaint terms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.decisions import has_label
from moodmill.functions.text import tokens
from moodmill.plans.ranking import top_per_group
from moodmill.reports.sentiment import with_event_day
from moodmill.schemas import NEGATIVE, POSITIVE
from moodmill.sources.tables import read_texts

_BASELINE_DAYS = 7


def _explode_distinct_tokens() -> Column:
    return F.explode(F.array_distinct(tokens(F.col("text")))).alias("token")


def distinctive_terms(
    stored: DataFrame, per_label: int = 50, min_rows: int = 5
) -> DataFrame:
    """Return the top negative and positive tokens, ranked by smoothed odds over the other label."""
    counts = (
        stored.where(has_label(NEGATIVE) | has_label(POSITIVE))
        .select("sentiment_label", _explode_distinct_tokens())
        .groupBy("token")
        .agg(
            *(
                F.count_if(has_label(label)).alias(label)
                for label in (NEGATIVE, POSITIVE)
            )
        )
    )
    label_structs = (
        F.struct(
            F.lit(label).alias("sentiment_label"),
            F.col(label).alias("n_with"),
            F.col(other_label).alias("n_other"),
        )
        for label, other_label in ((NEGATIVE, POSITIVE), (POSITIVE, NEGATIVE))
    )
    terms = (
        counts.select("token", F.inline(F.array(*label_structs)))
        .where(F.col("n_with") >= min_rows)
        .withColumn("odds", (F.col("n_with") + 1) / (F.col("n_other") + 1))
    )
    order_by = [F.desc("odds"), F.desc("n_with"), "token"]
    ranked = top_per_group(terms, ["sentiment_label"], order_by, per_label, "term_rank")
    return ranked.select(
        "sentiment_label", "term_rank", "token", "n_with", "n_other", "odds"
    )


def rising_complaint_terms(
    stored: DataFrame, per_day: int = 10, min_rows: int = 3
) -> DataFrame:
    """Return each day's top trending tokens in negative reviews relative to the prior seven days."""
    daily_counts = (
        with_event_day(stored.where(has_label(NEGATIVE)))
        .select("event_day", _explode_distinct_tokens())
        .groupBy("token", "event_day")
        .agg(F.count("*").alias("n_today"))
    )
    token_window = Window.partitionBy("token").orderBy(F.unix_date("event_day"))
    n_baseline = F.zeroifnull(
        F.sum("n_today").over(token_window.rangeBetween(-_BASELINE_DAYS, -1))
    )
    growth_ratio = (
        _BASELINE_DAYS * F.col("n_today") / (F.col("n_before") + _BASELINE_DAYS)
    )
    terms = daily_counts.withColumn("n_before", n_baseline).where(
        F.col("n_today") >= min_rows
    )
    order_by = [F.desc("rise"), F.desc("n_today"), "token"]
    terms = terms.withColumn("rise", growth_ratio)
    ranked = top_per_group(terms, ["event_day"], order_by, per_day, "term_rank")
    return ranked.select(
        "event_day", "term_rank", "token", "n_today", "n_before", "rise"
    )


def distinctive_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most distinctive terms each for stored negative and positive reviews."""
    return distinctive_terms(read_texts(spark, data_dir, "stored_reviews"))


def rising_complaint_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 trending terms per day in stored negative reviews."""
    return rising_complaint_terms(read_texts(spark, data_dir, "stored_reviews"))
