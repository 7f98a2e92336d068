"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tickflow.functions.numbers import ColumnOrName, as_column, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_FIRST_MONDAY_OFFSET = 4 * DAY

# Just below the point where timestamp microseconds overflow, leaving headroom to add a window.
_MAX_SECONDS = 9_000_000_000_000

# About three thousand years.
_MAX_PLAUSIBLE_MILLIS = 10**14


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return duration_micros(dt - EPOCH)


def epoch_millis(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (dt - EPOCH) // MILLISECOND


def datetime_from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def fits_timestamp(millis: ColumnOrName) -> Column:
    """Check whether epoch milliseconds are within the supported timestamp range."""
    return as_column(millis).between(-1000 * _MAX_SECONDS, 1000 * _MAX_SECONDS)


def from_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp. Out-of-range values yield null, not an error."""
    return when(fits_timestamp(millis), timestamp_millis(millis))


def long_to_timestamp(value: ColumnOrName) -> Column:
    """Clamp any integer and interpret it as epoch microseconds, for time-based operators."""
    return timestamp_micros(_clamp(value, _MAX_SECONDS * duration_micros(SECOND)))


def to_sortable_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch millis to a timestamp. Implausible values (e.g. nanos) only preserve order."""
    offset_micros = 999 * _clamp(millis, _MAX_PLAUSIBLE_MILLIS)
    return timestamp_micros(unix_micros(long_to_timestamp(millis)) + offset_micros)


def _clamp(value: ColumnOrName, bound: int) -> Column:
    value = as_column(value)
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds, possibly fractional, to a timestamp; null if out of range or NaN."""
    seconds = as_column(seconds)
    in_range = seconds.between(-_MAX_SECONDS, _MAX_SECONDS)
    return when(in_range, timestamp_micros(floor(seconds * duration_micros(SECOND))))


def shift(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, with no daylight-saving adjustment."""
    return timestamp_micros(unix_micros(timestamp) + duration_micros(duration))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Floor a timestamp to its bucket start. Buckets align to UTC midnight, and weeks to Monday."""
    micros = unix_micros(timestamp)
    since_origin = (
        micros if interval % WEEK else micros - duration_micros(_FIRST_MONDAY_OFFSET)
    )
    return timestamp_micros(micros - pmod(since_origin, lit(duration_micros(interval))))


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Floor a datetime to the start of its epoch-aligned bucket."""
    return EPOCH + (dt - EPOCH) // interval * interval


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), duration_micros(DAY)).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor_div(
        pmod(unix_micros(timestamp), lit(duration_micros(DAY))), duration_micros(HOUR)
    ).cast("int")


def in_time_range(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in ``[start, end)``."""
    return (as_column(timestamp) >= lit(start)) & (as_column(timestamp) < lit(end))
