"""Streaming sentiment aggregates per channel: hourly counts and negative sentiment alerts.

Each batch is scored, aggregated by hour and channel, and merged into a table. Late events still
update their hour, no streaming state is kept, and the model's size is not limited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.decisions import channel_or_default, has_label, label_counts
from moodmill.functions.times import event_time, utc_hour
from moodmill.models.bundle import Bundle
from moodmill.operators.messages import decode_events
from moodmill.operators.scoring import enrich_events
from moodmill.plans.projection import with_column_once
from moodmill.schemas import NEGATIVE
from moodmill.sources.batches import KeyedTable, MergedTable, make_sum_merge
from moodmill.streaming.replay import replay_raw_topic
from moodmill.streaming.runner import Batch, StreamRun

ALERT_WINDOW, ALERT_SLIDE = "6 hours", "1 hour"
ALERT_MIN_EVENTS = 20
ALERT_NEGATIVE_PERCENT = 40


def _hourly_sums_table(path: str) -> MergedTable:
    schema = (
        "hour_start timestamp, channel string, n_events bigint, "
        "n_negative bigint, n_neutral bigint, n_positive bigint, confidence_sum double"
    )
    return MergedTable(path, schema, make_sum_merge("hour_start", "channel"))


def read_hours(spark: SparkSession, output: str) -> DataFrame:
    """Return the counts and mean confidence by event-time hour and channel."""
    sums = _hourly_sums_table(output).read(spark)
    mean = F.col("confidence_sum") / F.col("n_events")
    return sums.withColumn("mean_confidence", mean).drop("confidence_sum")


def start_hourly_sentiment(
    records: DataFrame, bundle: Bundle, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the table read by ``read_hours``. Records without an event time are dropped."""
    events = decode_events(records, ["text", "channel", "timestamp_utc"])
    with_hour = with_column_once(
        events, "hour_start", utc_hour(event_time(F.col("timestamp_utc")))
    )

    def update_sums(batch: Batch) -> None:
        sums = (
            enrich_events(batch.rows, bundle)
            .groupBy("hour_start", "channel")
            .agg(
                F.count("*").alias("n_events"),
                *label_counts(),
                F.sum("confidence").alias("confidence_sum"),
            )
        )
        _hourly_sums_table(output).write(sums, batch.name)

    valid_events = with_hour.where(F.isnotnull("hour_start"))
    return run.start(
        valid_events.select("hour_start", channel_or_default(), "text"), update_sums
    )


def _window_sums_table(output: str) -> MergedTable:
    schema = "start_micros bigint, channel string, n_events bigint, n_negative bigint"
    merge = make_sum_merge("start_micros", "channel")
    return MergedTable(f"{output}/windows", schema, merge, sort_key="start_micros")


def _alert_table(output: str) -> KeyedTable:
    schema = (
        "window_start timestamp, channel string, n_events bigint, "
        "n_negative bigint, negative_share double, is_alert boolean"
    )
    return KeyedTable(f"{output}/alerts", schema, ["window_start", "channel"])


def _is_alert(n_events: Column, n_negative: Column) -> Column:
    return (n_events >= ALERT_MIN_EVENTS) & (
        n_negative * 100 >= n_events * ALERT_NEGATIVE_PERCENT
    )


def _evaluate_alerts(sums: DataFrame) -> DataFrame:
    n_events = F.col("n_events")
    n_negative = F.col("n_negative")
    return sums.select(
        F.timestamp_micros("start_micros").alias("window_start"),
        "channel",
        n_events,
        n_negative,
        (n_negative / n_events).alias("negative_share"),
        _is_alert(n_events, n_negative).alias("is_alert"),
    )


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """Return the share of negative events by sliding arrival-time window and channel."""
    return _evaluate_alerts(_window_sums_table(output).read(spark))


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return one row for each window and channel with an active alert."""
    return _alert_table(output).read(spark).where("is_alert")


def start_negative_alerts(
    records: DataFrame, bundle: Bundle, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the tables read by ``read_windows`` and ``read_alerts``.

    An alert is cleared if later records bring its window's negative share below the threshold. Each
    batch reads only the time range of the windows it updates.
    """
    events = decode_events(records, ["text", "channel"]).where(F.isnotnull("text"))
    windows = _window_sums_table(output)
    join_keys = ["start_micros", "channel"]

    def update_alerts(batch: Batch) -> None:
        window_start = F.unix_micros(
            F.window("appended_at", ALERT_WINDOW, ALERT_SLIDE)["start"]
        )
        n_negative = F.count_if(has_label(NEGATIVE))
        deltas = (
            enrich_events(batch.rows, bundle)
            .groupBy(window_start.alias("start_micros"), "channel")
            .agg(F.count("*").alias("n_events"), n_negative.alias("n_negative"))
        )
        with batch.with_rows(deltas).cached():
            time_range = tuple(
                deltas.agg(F.min("start_micros"), F.max("start_micros")).first()
            )
            if None in time_range:
                return
            windows.write(deltas, batch.name)
            totals = windows.merge(windows.changes(deltas.sparkSession, time_range))
            updated = totals.join(
                deltas.toDF(*join_keys, "new_events", "new_negative"), join_keys
            )
            previous = F.expr("n_events - new_events"), F.expr(
                "n_negative - new_negative"
            )
            needs_upsert = _is_alert(*previous) | _is_alert(
                F.col("n_events"), F.col("n_negative")
            )
            _alert_table(output).upsert(
                _evaluate_alerts(updated.where(needs_upsert)), batch.name
            )

    return run.start(
        events.select("appended_at", channel_or_default(), "text"), update_alerts
    )


def stream_hourly_sentiment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic and return the hourly sentiment aggregates."""
    output = replay_raw_topic(spark, data_dir, start_hourly_sentiment)
    return read_hours(spark, output)


def stream_negative_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic and return all sliding windows with their alert status."""
    output = replay_raw_topic(spark, data_dir, start_negative_alerts)
    return read_windows(spark, output)
