"""Customer reports: profiles, latest reviews, streaks, recoveries and point-in-time features.

A guest account can heavily skew the data, so no job here sorts a customer's full history in one
task. Each job aggregates, keeps the top N rows per partition, or uses ``plans.running``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.decisions import channel_or_default, has_label, is_failed
from moodmill.functions.times import DAY_MICROS, event_time
from moodmill.plans.lookup import broadcast_if_small
from moodmill.plans.projection import with_column_once
from moodmill.plans.ranking import last_per_key, top_per_group
from moodmill.plans.running import (
    max_before,
    min_before,
    sum_before,
    with_running_totals,
)
from moodmill.plans.workspace import materialize, run_folder
from moodmill.schemas import NEGATIVE, POSITIVE
from moodmill.sources.tables import read_table, write_table

RECENT_PERIOD_MICROS = 30 * DAY_MICROS
NO_REVIEW = "none"


def customer_reviews(stored: DataFrame, *extra_cols: str) -> DataFrame:
    """Return scored reviews with a customer and event time, keeping the latest row per event.

    Only ``store_id``, ``customer_id``, ``event_time``, ``sentiment_label`` and ``extra_cols`` are
    returned. Unused columns are pruned before the shuffle.
    """
    scored_df = stored.where(~is_failed() & F.isnotnull("customer_id"))
    timestamped_df = with_column_once(
        scored_df, "event_time", event_time(F.col("timestamp_utc"))
    )
    output_cols = [
        "store_id",
        "customer_id",
        "event_time",
        "sentiment_label",
        *extra_cols,
    ]
    # Key rows with a null event_id by store_id so they are not treated as duplicates.
    fallback_key = F.when(F.isnull("event_id"), F.col("store_id")).alias("own_key")
    keyed_df = timestamped_df.where(F.isnotnull("event_time")).select(
        "event_id", fallback_key, "stored_at", *output_cols
    )
    return last_per_key(
        keyed_df, ["event_id", "own_key"], ["stored_at", "store_id"]
    ).select(*output_cols)


def customer_sentiment_profile(stored: DataFrame) -> DataFrame:
    """Return one row per customer: counts, mean score, first and last review, and main channel."""
    channel_stats_df = (
        customer_reviews(stored, "channel", "sentiment_score")
        .groupBy("customer_id", channel_or_default())
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(has_label(NEGATIVE)).alias("n_negative"),
            F.count_if(has_label(POSITIVE)).alias("n_positive"),
            F.sum("sentiment_score").alias("score_sum"),
            F.min("event_time").alias("first_at"),
            F.max(F.struct("event_time", "store_id", "sentiment_label")).alias(
                "latest"
            ),
        )
    )
    # Range partitioning suits the final aggregation as well as hashing, and lets lookups skip files.
    by_customer = channel_stats_df.repartitionByRange("customer_id").groupBy(
        "customer_id"
    )
    return by_customer.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_reviews", "n_negative", "n_positive")
        ),
        (F.sum("score_sum") / F.sum("n_reviews")).alias("mean_score"),
        F.min("first_at").alias("first_at"),
        F.max("latest")["event_time"].alias("last_at"),
        F.max("latest")["sentiment_label"].alias("last_label"),
        F.min_by("channel", F.struct(-F.col("n_reviews"), "channel")).alias(
            "main_channel"
        ),
    )


def latest_customer_reviews(stored: DataFrame, per_customer: int = 5) -> DataFrame:
    """Return each customer's latest reviews by event time, ranked in ``recency_rank``.

    Ranking runs on a narrow projection, and the text is then joined back on ``store_id``.
    """
    reviews_df = customer_reviews(stored)
    newest_first = [F.desc("event_time"), F.desc("store_id")]
    latest_df = top_per_group(
        reviews_df, ["customer_id"], newest_first, per_customer, "recency_rank"
    )
    texts_df = stored.select("store_id", "text", "confidence")
    joined_df = texts_df.join(broadcast_if_small(materialize(latest_df)), "store_id")
    detail_cols = ["store_id", "event_time", "text", "sentiment_label", "confidence"]
    return joined_df.select("customer_id", "recency_rank", *detail_cols)


def negative_streaks(stored: DataFrame, min_length: int = 3) -> DataFrame:
    """Find each customer's streaks of consecutive negative reviews, open if no review follows.

    Uses gaps and islands: the running count of preceding non-negative reviews assigns the same
    group number to a streak and to the review that ends it.
    """
    is_negative = has_label(NEGATIVE)
    numbered_df = with_running_totals(
        customer_reviews(stored),
        ["customer_id"],
        ["event_time", "store_id"],
        run_no=sum_before((~is_negative).cast("int")),
    )
    first_negative = F.min(F.when(is_negative, F.struct("event_time", "store_id")))
    streaks_df = numbered_df.groupBy("customer_id", "run_no").agg(
        first_negative["store_id"].alias("first_store_id"),
        F.count_if(is_negative).alias("n_reviews"),
        first_negative["event_time"].alias("started_at"),
        F.max(F.when(is_negative, F.col("event_time"))).alias("ended_at"),
        F.bool_and(is_negative).alias("is_open"),
    )
    return streaks_df.where(F.col("n_reviews") >= min_length).select(
        "first_store_id",
        "customer_id",
        "n_reviews",
        "started_at",
        "ended_at",
        "is_open",
    )


def complaint_recovery(stored: DataFrame) -> DataFrame:
    """For each negative review, find the customer's next positive review and the time until it."""
    non_neutral_df = customer_reviews(stored).where(
        has_label(NEGATIVE) | has_label(POSITIVE)
    )
    # Order by descending time, negatives first on ties, so only strictly later positives match.
    reverse_time_df = non_neutral_df.select(
        "store_id",
        "customer_id",
        "event_time",
        (-F.unix_micros("event_time")).alias("countdown"),
        has_label(POSITIVE).alias("is_praise"),
    )
    positive_review = F.when(F.col("is_praise"), F.struct("event_time", "store_id"))
    paired_df = with_running_totals(
        reverse_time_df,
        ["customer_id"],
        ["countdown", "is_praise", "store_id"],
        next=min_before(positive_review),
    )
    return paired_df.where(~F.col("is_praise")).select(
        "store_id",
        "customer_id",
        F.col("event_time").alias("complained_at"),
        F.col("next.store_id").alias("recovery_store_id"),
        (F.unix_micros("next.event_time") - F.unix_micros("event_time")).alias(
            "wait_micros"
        ),
    )


def churn_signals(stored: DataFrame) -> DataFrame:
    """Compute point-in-time customer features as of just before each review.

    Each review is exploded into three markers: a window start 30 days earlier, a window end at its
    event time, and an increment, sorted last, that adds it to the running totals. Subtracting the
    start totals from the end totals gives the 30-day aggregates. This avoids a self-join and
    excludes reviews with the same timestamp from each other's history.
    """
    window_start, window_end, increment = range(3)
    marker_time = F.col("at")
    marker_type = F.col("kind")

    def build_marker(type_id: int, lookback_micros: int = 0) -> Column:
        time_micros = F.unix_micros("event_time") - lookback_micros
        return F.struct(time_micros.alias("at"), F.lit(type_id).alias("kind"))

    markers_df = customer_reviews(stored, "sentiment_score").select(
        "store_id",
        "customer_id",
        "sentiment_score",
        has_label(NEGATIVE).cast("int").alias("is_negative"),
        F.inline(
            F.array(
                build_marker(window_start, RECENT_PERIOD_MICROS),
                build_marker(window_end),
                build_marker(increment),
            )
        ),
    )
    boundary_totals_df = with_running_totals(
        markers_df,
        ["customer_id"],
        ["at", "kind", "store_id"],
        reviews=sum_before(F.when(marker_type == increment, 1)),
        negatives=sum_before(F.when(marker_type == increment, F.col("is_negative"))),
        scores=sum_before(F.when(marker_type == increment, F.col("sentiment_score"))),
        previous_at=max_before(F.when(marker_type == increment, marker_time)),
    ).where(marker_type != increment)

    def sum_in_window(total_col: str) -> Column:
        return F.sum(
            F.when(marker_type == window_end, F.col(total_col)).otherwise(
                -F.col(total_col)
            )
        )

    return boundary_totals_df.groupBy("store_id", "customer_id").agg(
        F.timestamp_micros(F.max(marker_time)).alias("event_time"),
        F.max("reviews").alias("n_before"),
        sum_in_window("reviews").alias("n_30d"),
        sum_in_window("negatives").alias("n_negative_30d"),
        F.try_divide(sum_in_window("scores"), sum_in_window("reviews")).alias(
            "mean_score_30d"
        ),
        (F.max(marker_time) - F.max("previous_at")).alias("gap_micros"),
    )


def churn_by_sentiment(stored: DataFrame, churn_labels: DataFrame) -> DataFrame:
    """Compute churn counts and rates by the sentiment of each customer's first and last review.

    Each ``customer_id`` in ``churn_labels`` with a non-null ``churned`` counts once; customers
    without reviews are labeled "none". ``churn_lift`` is the group's churn rate divided by the
    overall rate, or null if no customer churned.
    """
    valid_labels_df = churn_labels.dropna(subset=["customer_id", "churned"])
    customers_df = valid_labels_df.groupBy("customer_id").agg(
        F.bool_or("churned").alias("churned")
    )
    sort_key = F.struct("event_time", "store_id")
    first_last_sentiment_df = (
        customer_reviews(stored)
        .groupBy("customer_id")
        .agg(
            F.min_by("sentiment_label", sort_key).alias("first_label"),
            F.max_by("sentiment_label", sort_key).alias("last_label"),
        )
    )
    churn_counts_df = (
        customers_df.join(first_last_sentiment_df, "customer_id", "left")
        .fillna(NO_REVIEW, ["first_label", "last_label"])
        .groupBy("first_label", "last_label")
        .agg(
            F.count("*").alias("n_customers"), F.count_if("churned").alias("n_churned")
        )
    )
    global_window = Window.partitionBy()
    overall_rate = F.sum("n_churned").over(global_window) / F.sum("n_customers").over(
        global_window
    )
    churn_rate = F.col("n_churned") / F.col("n_customers")
    return churn_counts_df.withColumns(
        {"churn_rate": churn_rate, "churn_lift": F.try_divide(churn_rate, overall_rate)}
    )


def customer_sentiment_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer profiles sorted by ``customer_id`` for fast lookups, and read them back."""
    profiles_df = customer_sentiment_profile(
        read_table(spark, data_dir, "stored_reviews")
    )
    return write_table(
        profiles_df.sortWithinPartitions("customer_id"), run_folder(spark, "profiles")
    )


def latest_customer_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest reviews for each customer in the store."""
    return latest_customer_reviews(read_table(spark, data_dir, "stored_reviews"))


def negative_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more negative reviews in the store."""
    return negative_streaks(read_table(spark, data_dir, "stored_reviews"))


def complaint_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each negative review in the store was followed by a positive one."""
    return complaint_recovery(read_table(spark, data_dir, "stored_reviews"))


def churn_signals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time customer features for every review in the store."""
    return churn_signals(read_table(spark, data_dir, "stored_reviews"))


def churn_by_sentiment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed churn rates by each customer's first and last sentiment label."""
    stored, churn_labels = (
        read_table(spark, data_dir, name) for name in ("stored_reviews", "churn_labels")
    )
    return churn_by_sentiment(stored, churn_labels)
