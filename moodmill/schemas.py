"""Schemas and constants for review events, shared by topics, stores and reports."""

EVENT_TYPES = {
    "event_id": "string",
    "customer_id": "string",
    "text": "string",
    "channel": "string",
    "timestamp_utc": "string",
    "metadata": "map<string,string>",
}
PREDICTION_TYPES = {
    "sentiment_label": "string",
    "sentiment_score": "int",
    "confidence": "double",
    "model_version": "string",
}
EVENT_FIELDS = tuple(EVENT_TYPES)
PREDICTION_FIELDS = tuple(PREDICTION_TYPES)

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)

# Channel used when an event does not specify one.
DEFAULT_CHANNEL = "app"

# Fallback values for events whose prediction failed.
FAILED_VERSION = "error"
FALLBACK_PREDICTION = {
    "sentiment_label": NEUTRAL,
    "sentiment_score": 0,
    "confidence": 0.0,
    "model_version": FAILED_VERSION,
}


def ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to Spark SQL types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


RECORD_SCHEMA = "record_id bigint, topic_shard int, topic_offset bigint, appended_at timestamp, value binary"
ENRICHED_SCHEMA = ddl(EVENT_TYPES | PREDICTION_TYPES)
STORE_SCHEMA = f"store_id bigint, stored_at timestamp, {ENRICHED_SCHEMA}"
