"""Streaming customer aggregates: contact sessions and time-decayed sentiment (mood)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.decisions import has_label
from moodmill.functions.times import HOUR_MICROS, MINUTE_MICROS, event_time
from moodmill.models.bundle import Bundle
from moodmill.operators.messages import decode_events
from moodmill.operators.scoring import enrich_events
from moodmill.plans.projection import with_column_once
from moodmill.schemas import NEGATIVE
from moodmill.sources.batches import MergedTable
from moodmill.streaming.replay import replay_raw_topic
from moodmill.streaming.runner import Batch, StreamRun

SESSION_GAP_MICROS = 30 * MINUTE_MICROS
MOOD_HALF_LIFE_MICROS = 168 * HOUR_MICROS
# About ten years. Weights double every half-life, and this keeps their sum well below overflow.
_HALF_LIVES_PER_ERA = 512
_MESSAGE_TYPE = "struct<at: bigint, record_id: bigint, sentiment_label: string>"


def _merge_sessions(parts: DataFrame) -> DataFrame:
    """Merge each customer's partial sessions that overlap or fall within the session gap."""
    window = Window.partitionBy("customer_id").orderBy("first")
    previous_end = F.max("last.at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn("opens", F.col("first.at") - previous_end > SESSION_GAP_MICROS)
        .withColumn("session_no", F.count_if("opens").over(window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_negative").alias("n_negative"),
        )
        .drop("session_no")
    )


def _session_table(path: str) -> MergedTable:
    schema = (
        f"customer_id string, first {_MESSAGE_TYPE}, last {_MESSAGE_TYPE}, "
        "n_events bigint, n_negative bigint"
    )
    return MergedTable(path, schema, _merge_sessions)


def start_customer_sessions(
    records: DataFrame, bundle: Bundle, output: str, run: StreamRun
) -> StreamingQuery:
    """Sessionize each customer's events into the table read by ``read_sessions``.

    Spark's session windows would drop late records and sort all of a customer's events in one task.
    Instead, events are pre-aggregated into time buckets as long as the session gap. Events in one
    bucket always share a session, and a customer has at most 48 rows a day. Partial sessions from
    later batches extend or merge earlier sessions.
    """
    events = decode_events(records, ["customer_id", "text", "timestamp_utc"])
    timestamped = with_column_once(
        events, "at", F.unix_micros(event_time(F.col("timestamp_utc")))
    )
    table = _session_table(output)

    def update_sessions(batch: Batch) -> None:
        message = F.struct("at", "record_id", "sentiment_label")
        bucket_start = F.col("at") - F.pmod("at", F.lit(SESSION_GAP_MICROS))
        partial_sessions = (
            enrich_events(batch.rows, bundle)
            .groupBy("customer_id", bucket_start.alias("slot"))
            .agg(
                F.min(message).alias("first"),
                F.max(message).alias("last"),
                F.count("*").alias("n_events"),
                F.count_if(has_label(NEGATIVE)).alias("n_negative"),
            )
        )
        table.write(_merge_sessions(partial_sessions), batch.name)

    valid_events = timestamped.dropna(subset=["customer_id", "at"])
    return run.start(
        valid_events.select("record_id", "customer_id", "text", "at"), update_sessions
    )


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return all sessions, including open ones, with their first and last sentiment labels."""
    sessions = _session_table(output).read(spark)
    return sessions.select(
        "customer_id",
        F.timestamp_micros("first.at").alias("started_at"),
        F.timestamp_micros("last.at").alias("ended_at"),
        "n_events",
        "n_negative",
        F.col("first.sentiment_label").alias("first_label"),
        F.col("last.sentiment_label").alias("last_label"),
    )


def _merge_moods(parts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("n_events", "weight", "negative_weight")
    )
    return parts.groupBy("customer_id", "era").agg(
        F.max("latest").alias("latest"), *sums
    )


def _mood_table(path: str) -> MergedTable:
    schema = (
        f"customer_id string, era bigint, latest {_MESSAGE_TYPE}, "
        "n_events bigint, weight double, negative_weight double"
    )
    return MergedTable(path, schema, _merge_moods)


def _recency_weight(offset_micros: Column) -> Column:
    """Return the weight of a message relative to one that arrived ``offset_micros`` earlier."""
    return F.pow(2.0, offset_micros / MOOD_HALF_LIFE_MICROS)


def start_customer_mood(
    records: DataFrame, bundle: Bundle, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain each customer's mood in the table read by ``read_moods``.

    Uses forward decay: newer messages get larger weights, so old weights never need updating. The
    mood reduces to two sums, which are pre-aggregated before the shuffle and are independent of
    arrival order. Weights reset at the start of each fixed-length era to prevent overflow.
    """
    events = decode_events(records, ["customer_id", "text"]).dropna(
        subset=["customer_id", "text"]
    )
    offset = F.pmod("at", F.lit(_HALF_LIVES_PER_ERA * MOOD_HALF_LIFE_MICROS))

    def update_moods(batch: Batch) -> None:
        messages = enrich_events(batch.rows, bundle).select(
            "customer_id",
            (F.col("at") - offset).alias("era"),
            F.struct("at", "record_id", "sentiment_label").alias("latest"),
            F.lit(1).alias("n_events"),
            _recency_weight(offset).alias("weight"),
            (_recency_weight(offset) * has_label(NEGATIVE).cast("int")).alias(
                "negative_weight"
            ),
        )
        _mood_table(output).write(_merge_moods(messages), batch.name)

    arrival_time = F.unix_micros("appended_at").alias("at")
    return run.start(
        events.select("record_id", "customer_id", "text", arrival_time), update_moods
    )


def read_moods(spark: SparkSession, output: str) -> DataFrame:
    """Return each customer's latest sentiment and time-decayed share of negative messages."""
    decay = _recency_weight(
        F.col("era") - F.max("era").over(Window.partitionBy("customer_id"))
    )
    era_sums = _mood_table(output).read(spark).withColumn("fading", decay)
    return era_sums.groupBy("customer_id").agg(
        F.sum("n_events").alias("n_events"),
        F.timestamp_micros(F.max("latest")["at"]).alias("last_seen"),
        F.max("latest")["sentiment_label"].alias("last_label"),
        F.expr("sum(negative_weight * fading) / sum(weight * fading)").alias(
            "negativity"
        ),
    )


def stream_customer_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic and return the contact sessions."""
    output = replay_raw_topic(spark, data_dir, start_customer_sessions)
    return read_sessions(spark, output)


def stream_customer_mood_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic and return each customer's mood."""
    output = replay_raw_topic(spark, data_dir, start_customer_mood)
    return read_moods(spark, output)
