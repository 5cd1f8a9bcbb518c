"""Timetable time parsing and wall-clock arithmetic, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    floor,
    lit,
    regexp_extract,
    replace,
    when,
)

HOUR = 3600
DAY = 24 * HOUR
FEED_TIME_ZONE = "Europe/Amsterdam"

# Maximum number of distinct timetable times, as hours have at most two digits. Operators that
# pre-aggregate to one row per second rely on this to bound their window partition size.
TIMETABLE_SECONDS = 100 * HOUR

_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def parse_time_seconds(time: Column) -> Column:
    """Parse ``H:MM:SS`` (may exceed 24:00) as seconds into the operation date; null if invalid."""
    digits = when(time.rlike(_TIME_PATTERN), replace(time, lit(":")).cast("int"))
    hours = (digits / 10_000).cast("int")
    minutes = (digits / 100).cast("int") % 100
    return hours * HOUR + minutes * 60 + digits % 100


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of day (0-23) of a timetable time."""
    return (floor(seconds / HOUR) % 24).cast("int")


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, ignoring fractional seconds and UTC offset; null if invalid."""
    return regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal without a time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add seconds to a wall-clock timestamp or a date's midnight, ignoring DST transitions."""
    return timestamp.cast("timestamp_ntz") + lit(seconds).cast("interval second")


def first_date_not_before(cutoff: datetime, seconds: Column) -> Column:
    """Return the earliest operation date on which a timetable time is at or after ``cutoff``."""
    padded_cutoff = cutoff + timedelta(days=1) - timedelta.resolution
    return add_seconds(timestamp_ntz_literal(padded_cutoff), -seconds).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def service_day_start_utc(operation_date: Column, time_zone: str) -> Column:
    """Return the start of the service day in UTC, defined as local noon minus twelve hours.

    This is local midnight, except on days with a DST transition.
    """
    noon = add_seconds(operation_date, 12 * HOUR)
    return add_seconds(convert_timezone(lit(time_zone), lit("UTC"), noon), -12 * HOUR)
