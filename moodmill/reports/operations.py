"""Operational reports: per-stage row counts, sink reconciliation, latency and scorer outages."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.decisions import is_failed
from moodmill.functions.text import strip
from moodmill.functions.times import HOUR_MICROS, event_time, utc_day, utc_hour
from moodmill.operators.corpus import parse_labeled_lines
from moodmill.operators.messages import decode_events, decode_json
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import union_all, with_column_once
from moodmill.plans.running import sum_before, with_running_totals
from moodmill.sources.review_csv import parse_csv_files
from moodmill.sources.tables import read_table

LATENCY_PERCENTILES = (50, 95, 99)
# Bins one percent wide cover every possible delay with fewer than 9,000 bins.
_LATENCY_BIN_WIDTH = 0.01


def count_rows_and_failures(
    enriched: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count the enriched rows and failed predictions in each group."""
    counts = F.count("*").alias("n_rows"), F.count_if(is_failed()).alias("n_errors")
    return enriched.groupBy(*group_cols).agg(*counts)


def run_counts(
    corpus: DataFrame,
    csv_files: DataFrame,
    raw: DataFrame,
    stored: DataFrame,
    enriched: DataFrame,
) -> DataFrame:
    """Count the total, valid and invalid rows at each of the five pipeline stages."""
    stages = {
        "corpus": (parse_labeled_lines(corpus), F.isnotnull("label")),
        "producer": (parse_csv_files(csv_files, ["text"]), strip(F.col("text")) != ""),
        "raw_topic": (decode_events(raw, ["event_id"]), ~F.col("malformed")),
        "store": (stored, ~is_failed()),
        "enriched_topic": (
            decode_json(enriched, {"model_version": "string"}),
            ~is_failed(),
        ),
    }
    counts = (
        df.select(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_if(is_valid).alias("n_ok"),
        )
        for stage, (df, is_valid) in stages.items()
    )
    return union_all(counts).withColumn("n_bad", F.col("n_rows") - F.col("n_ok"))


def reconcile_sinks(
    raw: DataFrame, stored: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Return per-dataset counts and a delivery status for each event still retained in a topic."""
    datasets = {
        "n_raw": decode_events(raw, ["event_id"]),
        "n_store": stored,
        "n_topic": decode_events(enriched, ["event_id"]),
    }
    occurrences = union_all(
        df.select("event_id", F.lit(name).alias("place"))
        for name, df in datasets.items()
    )
    n_raw, n_store, n_topic = map(F.col, datasets)
    status = (
        F.when(n_raw == 0, "no_source")
        .when((n_store == 0) & (n_topic == 0), "missing_both")
        .when(n_store == 0, "missing_store")
        .when(n_topic == 0, "missing_topic")
        .when(F.greatest(n_store, n_topic) > n_raw, "duplicated")
        .otherwise("delivered")
    )
    return (
        occurrences.where(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(*(F.count_if(F.col("place") == name).alias(name) for name in datasets))
        .where(n_raw + n_topic > 0)
        .withColumn("status", status)
    )


def _reaches_percentile(count: Column, percent: int) -> Column:
    return count * 100 >= F.col("n_rows") * percent


def _percentile_bins(delays: DataFrame) -> DataFrame:
    """Return the bins containing a percentile, with daily totals and preceding row counts."""
    delay, n = F.col("delay"), F.col("n")
    histogram = delays.groupBy("stored_day", "bin").agg(
        F.count("*").alias("n"),
        F.count_if(delay < 0).alias("n_ahead"),
        F.count_if(delay > HOUR_MICROS).alias("n_over_hour"),
        F.max(delay).alias("max_micros"),
    )
    day_window = Window.partitionBy("stored_day")
    n_before = F.col("before_bin")
    contains_percentile = (
        _reaches_percentile(n_before + n, p) & ~_reaches_percentile(n_before, p)
        for p in LATENCY_PERCENTILES
    )
    totals = {
        "before_bin": F.sum(n).over(day_window.orderBy("bin")) - n,
        "n_rows": F.sum(n).over(day_window),
        "n_ahead": F.sum("n_ahead").over(day_window),
        "n_over_hour": F.sum("n_over_hour").over(day_window),
        "max_micros": F.max("max_micros").over(day_window),
    }
    return (
        histogram.withColumns(totals)
        .where(reduce(operator.or_, contains_percentile))
        .drop("n")
    )


def enrichment_latency(stored: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the delay between a review's creation and its storage.

    A histogram locates the bin containing each percentile, so only delays in those bins are ranked.
    """
    delay = F.col("delay")
    elapsed = F.unix_micros("stored_at") - F.unix_micros(
        event_time(F.col("timestamp_utc"))
    )
    bin_index = F.floor(F.signum(delay) * F.log1p(F.abs(delay)) / _LATENCY_BIN_WIDTH)
    delays = (
        with_column_once(stored, "delay", elapsed)
        .where(delay.isNotNull())
        .select(
            utc_day(F.col("stored_at")).alias("stored_day"),
            bin_index.alias("bin"),
            "delay",
        )
    )
    bins = _percentile_bins(delays)
    bin_keys = ["stored_day", "bin"]
    delay_counts = (
        lookup(delays, bins, bin_keys)
        .groupBy(*bins.columns, "delay")
        .agg(F.count("*").alias("n"))
    )
    ranked = with_running_totals(
        delay_counts, bin_keys, ["delay"], shorter=sum_before(F.col("n"))
    )
    cumulative_count = F.col("before_bin") + F.col("shorter") + F.col("n")
    percentiles = (
        F.min(F.when(_reaches_percentile(cumulative_count, percent), delay)).alias(
            f"p{percent}_micros"
        )
        for percent in LATENCY_PERCENTILES
    )
    by_day = ranked.groupBy("stored_day", "n_rows", "n_ahead", "n_over_hour")
    return by_day.agg(*percentiles, F.max("max_micros").alias("max_micros"))


def scorer_outages(stored: DataFrame) -> DataFrame:
    """Find consecutive hours in which most predictions failed and count the affected customers."""
    hourly = stored.withColumn("hour", F.unix_micros(utc_hour(F.col("stored_at"))))
    outage_hours = count_rows_and_failures(hourly, ["hour"]).where(
        F.col("n_errors") * 2 > F.col("n_rows")
    )
    # These windows process only one row per outage hour, regardless of traffic volume.
    outage_id = F.col("hour") / HOUR_MICROS - F.row_number().over(
        Window.orderBy("hour")
    )
    outage_window = Window.partitionBy("outage_no")
    outages = outage_hours.withColumn("outage_no", outage_id).select(
        "hour",
        F.timestamp_micros(F.min("hour").over(outage_window)).alias("outage_start"),
        F.timestamp_micros(F.max("hour").over(outage_window) + HOUR_MICROS).alias(
            "outage_end"
        ),
        F.sum("n_rows").over(outage_window).alias("n_rows"),
        F.sum("n_errors").over(outage_window).alias("n_failed"),
    )
    return (
        lookup(hourly.where(is_failed()), outages, ["hour"])
        .groupBy(*outages.drop("hour").columns)
        .agg(F.count_distinct("customer_id").alias("n_customers"))
    )


def store_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and failed predictions written to the store each day."""
    stored = read_table(spark, data_dir, "stored_reviews")
    return count_rows_and_failures(
        stored, [utc_day(F.col("stored_at")).alias("stored_day")]
    )


def run_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for all five pipeline stages in a data directory."""
    table_names = (
        "corpus_lines",
        "review_files",
        "reviews_raw",
        "stored_reviews",
        "reviews_enriched",
    )
    return run_counts(*(read_table(spark, data_dir, name) for name in table_names))


def reconcile_sinks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store and the enriched topic against the raw topic."""
    table_names = ("reviews_raw", "stored_reviews", "reviews_enriched")
    return reconcile_sinks(*(read_table(spark, data_dir, name) for name in table_names))


def enrichment_latency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from review creation to storage."""
    return enrichment_latency(read_table(spark, data_dir, "stored_reviews"))


def scorer_outages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scorer outages from the fallback predictions in the store."""
    return scorer_outages(read_table(spark, data_dir, "stored_reviews"))
