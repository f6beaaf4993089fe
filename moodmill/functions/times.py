"""Timestamp parsing, formatting and UTC truncation, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS
_ISO_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_OFFSET_LENGTH = len("+00:00")


def event_time(text: Column) -> Column:
    """Parse an ISO-8601 datetime string into a timestamp, returning null if it is invalid.

    Strings without an offset are treated as UTC. The format is validated with a regex because
    Spark's cast is too lenient: it would accept a bare year or a number as a timestamp.
    """
    offset_sign = F.substring(text, -_OFFSET_LENGTH, 1)
    has_offset = offset_sign.isin("+", "-")
    local_datetime = F.when(
        has_offset, F.left(text, F.length(text) - _OFFSET_LENGTH)
    ).otherwise(F.substring_index(text, "Z", 1))
    minutes = F.substring(text, -5, 2).try_cast("bigint") * 60
    minutes += F.substring(text, -2, 2).try_cast("bigint")
    offset = (
        F.when(offset_sign == "+", minutes)
        .when(offset_sign == "-", -minutes)
        .otherwise(0)
    )
    local_micros = F.unix_micros(
        F.concat(local_datetime, F.lit("Z")).try_cast("timestamp")
    )
    return F.when(
        text.rlike(_ISO_TIME), F.timestamp_micros(local_micros - offset * MINUTE_MICROS)
    )


def iso_utc(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC (``+00:00``) with microsecond precision."""
    # Unlike date_format, to_csv takes the time zone as an option.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.when(instant.isNotNull(), F.to_csv(F.struct(instant), options))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(_HOUR_SECONDS))
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _DAY_SECONDS).cast("int")
    )


def utc_week(instant: Column) -> Column:
    """Return the start date (Monday) of the UTC week containing a timestamp."""
    return F.trunc(utc_day(instant), "week")
