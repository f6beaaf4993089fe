"""Validate the stream before scoring and route each record to one of three tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.times import HOUR_MICROS
from moodmill.models.bundle import Bundle
from moodmill.operators.messages import decode_events
from moodmill.operators.validation import validate_review_events
from moodmill.schemas import EVENT_TYPES, PREDICTION_TYPES, ddl
from moodmill.sources.batches import BatchTable
from moodmill.streaming.delivery import Sink, start_delivery, table_sink
from moodmill.streaming.replay import replay_raw_topic
from moodmill.streaming.runner import StreamRun

ON_TIME = "on_time"
LATE = "late"
INVALID = "invalid"
ALLOWED_LATENESS_MICROS = HOUR_MICROS

_POSITION_TYPES = {"record_id": "bigint", "appended_at": "timestamp"}
_ROUTE_TYPES = {
    ON_TIME: _POSITION_TYPES | EVENT_TYPES | PREDICTION_TYPES,
    LATE: _POSITION_TYPES | EVENT_TYPES | PREDICTION_TYPES,
    INVALID: _POSITION_TYPES
    | {"event_id": "string", "errors": "string", "value": "binary"},
}


def route_table(output: str, route: str) -> BatchTable:
    """Return a route's table: enriched events, or raw payloads and errors for invalid records."""
    return BatchTable(f"{output}/{route}", ddl(_ROUTE_TYPES[route]))


def _route_sink(output: str, route: str) -> Sink:
    return table_sink(
        route_table(output, route),
        lambda df: df.where(F.col("route") == route).select(*_ROUTE_TYPES[route]),
    )


def start_routing(
    records: DataFrame, bundle: Bundle, output: str, run: StreamRun
) -> StreamingQuery:
    """Route a stream to the on-time, late and quarantine tables under ``output``."""
    is_valid = F.col("is_valid")
    is_late = (
        F.unix_micros("appended_at") - F.unix_micros("event_time")
        > ALLOWED_LATENESS_MICROS
    )
    routed = validate_review_events(decode_events(records)).withColumns(
        {
            "route": F.when(~is_valid, INVALID).when(is_late, LATE).otherwise(ON_TIME),
            "text": F.when(is_valid, F.col("text")),
            "value": F.when(~is_valid, F.col("value")),
        }
    )
    sinks = {route: _route_sink(output, route) for route in _ROUTE_TYPES}
    return start_delivery(routed, bundle, sinks, run)


def read_routes(spark: SparkSession, output: str) -> DataFrame:
    """Return each record's route and, for valid records, its prediction."""
    on_time, late, invalid = (
        route_table(output, route).read(spark).withColumn("route", F.lit(route))
        for route in _ROUTE_TYPES
    )
    combined = on_time.union(late).unionByName(invalid, allowMissingColumns=True)
    return combined.select(
        "record_id", "route", "event_id", "sentiment_label", "confidence"
    )


def stream_route_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic into the three route tables and return their contents."""
    output = replay_raw_topic(spark, data_dir, start_routing)
    return read_routes(spark, output)
