"""Timestamp parsing and hour arithmetic. Malformed input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

# Timestamp and date formats used by the source feeds.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr(f"INTERVAL '{count:d}' HOUR")


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def is_on_the_hour(timestamp: Column) -> Column:
    return F.unix_micros(timestamp) % MICROS_PER_HOUR == 0


def hour_ending(timestamp: Column) -> Column:
    """Return the end of a timestamp's hourly window: 09:59:59 maps to 10:00, and 10:00:00 to 11:00."""
    return from_epoch_hour(to_epoch_hour(timestamp) + 1)


def hour_ceiling(timestamp: Column) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    return hour_ending(timestamp - F.expr("INTERVAL 1 MICROSECOND"))


def format_week_start(timestamp: Column) -> Column:
    """Format the Monday of a timestamp's week as ``yyyy-MM-dd``."""
    return F.trunc(timestamp.cast("date"), "week").cast("string")


def bar_timestamp(date: Column, time: Column) -> Column:
    """Build a timestamp from an integer ``yyyyMMdd`` and an unpadded integer ``HHmmss``, where 100 is 00:01:00."""

    def split_fields(number: Column) -> list[Column]:
        return [
            (number / 10_000).cast("int"),
            (number / 100).cast("int") % 100,
            number % 100,
        ]

    in_range = (
        date.between(1000_01_01, 9999_12_31)
        & time.between(0, 23_59_59)
        & (time % 100 < 60)
    )
    return F.when(
        in_range, F.try_make_timestamp(*split_fields(date), *split_fields(time))
    )


def parse_server_time(text: Column, time_format: str, hour_offset: int) -> Column:
    """Parse a trading server's local time and add a fixed offset, with no daylight saving adjustment."""
    if time_format.endswith("a"):
        # Spark's parser also accepts lowercase "am" and "pm", which no server emits.
        text = F.when(text.endswith("AM") | text.endswith("PM"), text)
    local_time = F.try_to_timestamp(text, F.lit(time_format))
    return F.timestamp_micros(F.unix_micros(local_time) + hour_offset * MICROS_PER_HOUR)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset, preserving fractional seconds."""
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
