"""Decode topic messages into events, and encode and publish events as messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.plans.projection import with_column_once
from moodmill.plans.workspace import RowCounter
from moodmill.schemas import EVENT_FIELDS, EVENT_TYPES, PREDICTION_FIELDS, ddl
from moodmill.sources.topics import Topic, archived_topic

ENRICHED_FIELDS = EVENT_FIELDS + PREDICTION_FIELDS

_CORRUPT_RECORD_COLUMN = "_unparsed_message"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_MAP = EVENT_TYPES["metadata"]
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
# Matches doubles that Java formatted in scientific notation or may have rounded.
_REFORMATTED_NUMBER_PATTERN = r"\A-?(?:\d\.\d+E-?\d+|(?=.{16})\d+\.\d+)\z"


def _parse(message: Column, field_types: dict[str, str]) -> Column:
    return F.from_json(
        message,
        ddl(field_types | {_CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_JSON_OPTIONS,
    )


def _restore_number_literals(
    parsed: Column, message: Column, field_types: dict[str, str]
) -> Column:
    """Restore the original text of numbers that the parser reformatted in string fields.

    This affects very large, very small and high-precision decimals. Only messages that may
    contain one are reparsed, with all their numbers quoted.
    """
    string_fields = [name for name, dtype in field_types.items() if dtype == "string"]
    map_fields = [name for name, dtype in field_types.items() if dtype == _STRING_MAP]
    if not string_fields + map_fields:
        return parsed
    quoted_message = F.regexp_replace(message, _STRING_OR_NUMBER, '"$1$2"')

    def restore_value(value: Column, original: Column) -> Column:
        return F.coalesce(
            F.when(value.rlike(_REFORMATTED_NUMBER_PATTERN), original), value
        )

    def restore_fields(variant: Column) -> Column:
        restored = parsed
        originals = {
            name: F.try_variant_get(variant, f"$.{name}", field_types[name])
            for name in string_fields + map_fields
        }
        for name in string_fields:
            restored = restored.withField(
                name, restore_value(parsed[name], originals[name])
            )
        for name in map_fields:
            entries = F.transform_values(
                parsed[name], lambda k, v: restore_value(v, originals[name][k])
            )
            restored = restored.withField(name, entries)
        return restored

    needs_reparse = F.lit(False)
    for name in string_fields:
        needs_reparse |= parsed[name].rlike(_REFORMATTED_NUMBER_PATTERN)
    for name in map_fields:
        needs_reparse |= F.exists(
            F.map_values(parsed[name]), lambda v: v.rlike(_REFORMATTED_NUMBER_PATTERN)
        )
    restored = F.transform(F.array(F.try_parse_json(quoted_message)), restore_fields)[0]
    return F.when(needs_reparse, restored).otherwise(parsed)


def decode_json(
    df: DataFrame, field_types: dict[str, str], json_col: str = "value"
) -> DataFrame:
    """Parse ``json_col`` and add the requested top-level fields and a ``malformed`` flag.

    Anything other than a single JSON object is malformed and yields null fields. Unknown keys are
    dropped. Non-string values in string fields become JSON text; other type mismatches become null.
    """
    parsed = F.col("_parsed")
    message = F.col(json_col).cast("string")
    # The parser flags both type mismatches and truncated messages as corrupt, and keeps any fields
    # read before the truncation. To tell them apart, reparse only those with a permissive schema.
    is_invalid_json = _parse(message, {"anything": "string"})[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull()
    is_malformed = parsed.isNull() | F.when(
        parsed[_CORRUPT_RECORD_COLUMN].isNotNull(), is_invalid_json
    ).otherwise(False)
    return (
        with_column_once(df, "_parsed", _parse(message, field_types))
        .transform(
            with_column_once,
            "_parsed",
            _restore_number_literals(parsed, message, field_types),
        )
        .withColumn("malformed", is_malformed)
        .select(
            *df.columns,
            *(
                F.when(~F.col("malformed"), parsed[name]).alias(name)
                for name in field_types
            ),
            "malformed",
        )
    )


def decode_events(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add event fields and ``malformed`` to topic records. Requesting fewer fields is faster."""
    return decode_json(records, {name: EVENT_TYPES[name] for name in fields})


def scan_event_log(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read an entire topic as decoded events with their shards and offsets."""
    return decode_events(topic.scan(spark))


def json_message(fields: Sequence[str]) -> Column:
    """Serialize the given columns as single-line JSON, omitting null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def encode_events(events: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Encode events as JSON messages in a ``value`` column, including only the given fields."""
    return events.select(json_message(fields).alias("value"))


def publish_events(
    events: DataFrame, fields: Sequence[str], topic: Topic, batch_name: str
) -> int:
    """Publish the given fields of each event as one message and return the message count."""
    counter = RowCounter(encode_events(events, fields))
    topic.publish(counter.rows, batch_name)
    return counter.total


def publish_raw_events(events: DataFrame, topic: Topic, batch_name: str) -> int:
    """Publish the six raw fields of each event and return the message count."""
    return publish_events(events, EVENT_FIELDS, topic, batch_name)


def publish_enriched_events(
    enriched_events: DataFrame, topic: Topic, batch_name: str
) -> int:
    """Publish events with their predictions, excluding store keys, and return the message count."""
    return publish_events(enriched_events, ENRICHED_FIELDS, topic, batch_name)


def scan_event_log_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topic from the earliest offset as decoded events with shards and offsets."""
    events = scan_event_log(spark, archived_topic(data_dir))
    return events.select(
        "record_id", "topic_shard", "topic_offset", *EVENT_FIELDS, "malformed"
    )


def decode_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the enriched topic using the six-field event schema."""
    events = decode_events(archived_topic(data_dir, "reviews_enriched").scan(spark))
    return events.select("record_id", *EVENT_FIELDS, "malformed")


def encode_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode raw messages in canonical form: compact JSON with only declared, non-null fields."""
    events = scan_event_log(spark, archived_topic(data_dir))
    return events.select("record_id", json_message(EVENT_FIELDS).alias("message"))
