"""UTC timestamp helpers. All arithmetic uses epoch values, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from voltwarden.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# Valid timestamp range (years 1 to 9999) in epoch seconds. Values outside it are treated as corrupt.
EARLIEST_SECOND = -62_135_596_800
LATEST_SECOND = 253_402_300_799

# Timestamp format for text files, with microsecond precision and a UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def format_utc_hour(timestamp: ColumnOrName) -> Column:
    """Format the UTC hour as two digits for use in partition directory names."""
    return lpad(utc_hour(timestamp).cast("string"), 2, "0")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``, the format used in hashed IDs."""
    timestamp_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    fraction = lpad(pmod(unix_micros(timestamp), lit(MICROS)).cast("string"), 6, "0")
    return concat(timestamp_ntz.cast("string"), lit("."), fraction)


def from_utc_text(text: ColumnOrName) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` string, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside years 1 to 9999."""
    seconds = as_column(seconds)
    return when(
        seconds.between(EARLIEST_SECOND, LATEST_SECOND), timestamp_seconds(seconds)
    )


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside years 1 to 9999."""
    millis = as_column(millis)
    return when(
        millis.between(EARLIEST_SECOND * 1000, LATEST_SECOND * 1000 + 999),
        timestamp_millis(millis),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating both to the second."""
    return unix_seconds(end) - unix_seconds(start)


def to_whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, truncating toward zero."""
    return (seconds / MINUTE).cast("bigint")
