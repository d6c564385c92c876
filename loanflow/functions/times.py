"""UTC date and time arithmetic on timestamps.

Spark's date functions use the session time zone. These functions use epoch seconds instead, so
dates and hours are UTC in any session and are unaffected by daylight saving time.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_seconds(lit(to_epoch_day(day) * DAY))


def to_epoch_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(to_epoch_period(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(to_epoch_period(timestamp, HOUR), lit(24)).cast("int")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with both truncated to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def timestamp_from_day_offset(day: date, seconds: Column) -> Column:
    """Return midnight UTC on ``day`` plus ``seconds``, or null outside the years 1 to 9999."""
    day_start = to_epoch_day(day) * DAY
    earliest = to_epoch_day(date.min) * DAY
    latest = (to_epoch_day(date.max) + 1) * DAY - 1
    in_range = seconds.between(earliest - day_start, latest - day_start)
    return when(in_range, timestamp_seconds(seconds.cast("long") + day_start))


def format_event_time(timestamp: Column | str) -> Column:
    """An instant as UTC text like ``2026-05-01 00:01:01``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_iso_time(timestamp: Column | str) -> Column:
    """An instant as UTC text like ``2026-05-01T00:01:01Z``."""
    return concat(replace(format_event_time(timestamp), lit(" "), lit("T")), lit("Z"))
