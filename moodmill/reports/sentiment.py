"""Dashboard reports that aggregate stored sentiment by day, channel, metadata and week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.decisions import channel_or_default, has_label, is_failed
from moodmill.functions.times import event_time, utc_day, utc_week
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import with_column_once
from moodmill.plans.workspace import materialize, run_folder
from moodmill.schemas import LABELS, NEGATIVE
from moodmill.sources.tables import read_table, write_table

# Aggregation levels of the summary, indexed by Spark's grouping ID over (day, channel).
_GRAINS = ["day_channel", "day", "channel", "total"]
# Boundaries between the confidence bands in the drift report.
_BAND_EDGES = (0.6, 0.9)


def with_event_day(stored: DataFrame) -> DataFrame:
    """Add the UTC event date as ``event_day`` and drop rows without an event time."""
    dated = with_column_once(
        stored, "event_day", utc_day(event_time(F.col("timestamp_utc")))
    )
    return dated.where(F.isnotnull("event_day"))


def _count_aggregates() -> dict[str, Column]:
    label_counts = {
        f"n_{label}": F.count_if(~is_failed() & has_label(label)) for label in LABELS
    }
    return {"n_rows": F.count("*"), "n_failed": F.count_if(is_failed()), **label_counts}


def _aggregate_per_customer(stored: DataFrame, *group_cols: Column) -> DataFrame:
    """Pre-aggregate the counts and sums ``_summary_aggregates`` needs by group and customer."""
    score = F.when(~is_failed(), F.col("sentiment_score"))
    return stored.groupBy(*group_cols, "customer_id").agg(
        *(count.alias(name) for name, count in _count_aggregates().items()),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("n_scores"),
    )


def _summary_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _count_aggregates()),
        F.try_divide(F.sum("score_sum"), F.sum("n_scores")).alias("mean_score"),
        F.count_distinct("customer_id").alias("n_customers"),
    ]


def sentiment_by_channel(stored: DataFrame) -> DataFrame:
    """Compute counts, mean score and distinct customers by channel.

    Failed predictions are never counted as neutral.
    """
    return (
        _aggregate_per_customer(stored, channel_or_default())
        .groupBy("channel")
        .agg(*_summary_aggregates())
    )


def sentiment_rollup(stored: DataFrame) -> DataFrame:
    """Compute counts, mean score and distinct customers by day and channel.

    Includes subtotals and a grand total. Rows without an event time fall back to their storage
    date. Failed predictions are never counted as neutral.
    """
    day = utc_day(F.coalesce(event_time(F.col("timestamp_utc")), "stored_at")).alias(
        "review_day"
    )
    grain = F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain")
    cube = _aggregate_per_customer(stored, day, channel_or_default()).cube(
        "review_day", "channel"
    )
    summary = cube.agg(grain, *_summary_aggregates())
    return summary.select("grain", *summary.drop("grain").columns)


def sentiment_trend(stored: DataFrame) -> DataFrame:
    """Compute each channel's daily mean score and its current and prior seven-day rolling means."""
    daily = (
        with_event_day(stored.where(~is_failed()))
        .groupBy(channel_or_default(), "event_day")
        .agg(F.count("*").alias("n_rows"), F.sum("sentiment_score").alias("score_sum"))
    )
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date("event_day"))
    trailing_week = channel_window.rangeBetween(-6, 0)
    prior_week = channel_window.rangeBetween(-13, -7)
    return daily.select(
        "channel",
        "event_day",
        "n_rows",
        (F.col("score_sum") / F.col("n_rows")).alias("mean_score"),
        F.sum("n_rows").over(trailing_week).alias("n_rows_7d"),
        (
            F.sum("score_sum").over(trailing_week) / F.sum("n_rows").over(trailing_week)
        ).alias("mean_score_7d"),
        (F.sum("score_sum").over(prior_week) / F.sum("n_rows").over(prior_week)).alias(
            "mean_score_prior_7d"
        ),
    )


def sentiment_by_metadata(stored: DataFrame) -> DataFrame:
    """Compute sentiment per metadata entry, with its negative share relative to that of its key."""
    entries = (
        stored.where(~is_failed())
        .select(
            "sentiment_label",
            "sentiment_score",
            F.explode("metadata").alias("meta_key", "meta_value"),
        )
        .where(F.isnotnull("meta_value"))
    )
    entry_stats = entries.groupBy("meta_key", "meta_value").agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_label(NEGATIVE)).alias("n_negative"),
        F.avg("sentiment_score").alias("mean_score"),
    )
    per_value = materialize(entry_stats).rows
    # Join instead of using a window: a key such as an order number has one value per review.
    key_share = (F.sum("n_negative") / F.sum("n_rows")).alias("key_share")
    per_key = per_value.groupBy("meta_key").agg(key_share)
    lift = F.try_divide(F.col("n_negative") / F.col("n_rows"), F.col("key_share"))
    joined = lookup(per_value, per_key, ["meta_key"])
    return joined.withColumn("negative_lift", lift).drop("key_share")


def prediction_drift(stored: DataFrame) -> DataFrame:
    """Compute the week-over-week population stability index (PSI).

    Predictions are grouped into nine bins by label and confidence band, with add-one smoothing.
    """
    band = sum((F.col("confidence") >= edge).cast("int") for edge in _BAND_EDGES)
    bins = [
        has_label(label) & (band == b)
        for label in LABELS
        for b in range(len(_BAND_EDGES) + 1)
    ]
    shares = F.array(
        *((F.count_if(in_bin) + 1) / (F.count("*") + len(bins)) for in_bin in bins)
    )
    summary = F.struct(
        F.count("*").alias("n_rows"),
        F.avg("confidence").alias("mean_confidence"),
        shares.alias("shares"),
    )
    week_offset = F.col("weeks_later")
    # Emit each week twice: as the current week and as the baseline for the next one.
    week_pairs = (
        stored.where(~is_failed())
        .groupBy(utc_week(F.col("stored_at")).alias("week"))
        .agg(summary.alias("summary"))
        .withColumn("weeks_later", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("week", week_offset * 7).alias("week_start"))
        .agg(
            F.max(F.when(week_offset == 0, F.col("summary"))).alias("this"),
            F.max(F.when(week_offset == 1, F.col("summary"))).alias("previous"),
        )
    )

    def compute_bin_psi(bin_index: int) -> Column:
        current = F.col("this.shares")[bin_index]
        previous = F.col("previous.shares")[bin_index]
        return (current - previous) * F.log(current / previous)

    psi = sum(map(compute_bin_psi, range(len(bins)))).alias("stability_index")
    weeks_with_data = week_pairs.where(F.isnotnull("this"))
    return weeks_with_data.select(
        "week_start", "this.n_rows", "this.mean_confidence", psi
    )


def sentiment_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard summary table for stored reviews and read it back."""
    summary = sentiment_rollup(read_table(spark, data_dir, "stored_reviews"))
    return write_table(summary, run_folder(spark, "summary"))


def sentiment_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily sentiment trend for each channel in the store."""
    return sentiment_trend(read_table(spark, data_dir, "stored_reviews"))


def sentiment_by_metadata_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down stored complaints by source, product, locale and any other metadata key."""
    return sentiment_by_metadata(read_table(spark, data_dir, "stored_reviews"))


def prediction_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week drift in the stored predictions."""
    return prediction_drift(read_table(spark, data_dir, "stored_reviews"))
