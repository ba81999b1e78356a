"""Strict timestamp parsing and UTC calendar arithmetic that ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24

# Durations in seconds.
HOUR = 3600
DAY = HOURS_PER_DAY * HOUR

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or a UTC offset as a timestamp; return null for anything else.

    The regex validates the format, and the cast rejects invalid dates and offsets.
    """
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp_ltz"),
    )


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return null for anything else."""
    text_with_zone = F.concat(text, F.lit("Z"))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text_with_zone.try_cast("timestamp_ltz"),
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the bucket index: the number of whole ``bucket_seconds`` intervals since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Truncate the timestamp to the start of its time bucket."""
    return F.timestamp_seconds(time_bucket(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc(timestamp: Column | str) -> Column:
    """Format the timestamp as ISO 8601 in UTC, e.g. ``2024-03-04T09:05:00Z``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("Z"))
