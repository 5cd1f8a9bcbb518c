"""Parse delivery headers and select the current calendars.

Creation times are compared as strings against the feed's local time. UTC offsets are not applied,
and future timestamps count as fresh.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    to_date,
    when,
)

from transitloom.functions import wire
from transitloom.operators.common.keys import first_per_key
from transitloom.sources.archive import CALENDAR, Archive

MAX_CALENDAR_AGE_DAYS = 3


def parse_delivery_headers(archive: Archive) -> DataFrame:
    """Return the files with ``delivery_type``, ``subscription``, ``created`` and ``wrong_type``.

    ``wrong_type`` is true if the header is missing or does not match the file's folder.
    """
    expected_type = concat(lit(archive.type_prefix), "folder")
    return (
        archive.header_lines()
        .withColumns(wire.parse_header_fields(col("header_line")))
        .withColumn("wrong_type", ~col("delivery_type").eqNullSafe(expected_type))
        .drop("header_line")
    )


def is_calendar() -> Column:
    """Check whether a row has the calendar folder, the matching type and a complete header."""
    return (col("folder") == CALENDAR) & ~col("wrong_type") & col("created").isNotNull()


def get_calendar_headers(archive: Archive) -> DataFrame:
    """Return the headers of all calendars, including stale ones."""
    return parse_delivery_headers(archive.in_folder(CALENDAR)).where(is_calendar())


def is_fresh(as_of: datetime) -> Column:
    """Check whether a header is at most ``MAX_CALENDAR_AGE_DAYS`` old at local time ``as_of``."""
    cutoff = as_of.replace(tzinfo=None) - timedelta(days=MAX_CALENDAR_AGE_DAYS)
    return col("created") >= cutoff.isoformat()


def get_latest_calendars(calendars: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest created calendar per subscription, breaking ties by smallest file name."""
    return first_per_key(
        calendars, ["subscription", *extra_keys], desc("created"), "file_name"
    )


def current_calendars(calendars: DataFrame, as_of: datetime) -> DataFrame:
    """Build the calendar index: the latest fresh calendar, if any, for each subscription."""
    fresh = calendars.where(is_fresh(as_of))
    return get_latest_calendars(fresh).select("subscription", "file_name", "created")


def get_current_calendars_by_day(
    calendars: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build a point-in-time calendar index as of the start of each day in a range.

    Each day uses only the files that had landed by then. A subscription whose calendars had all
    expired appears with a null ``file_name`` and ``created``.
    """
    available_from = greatest(date_add(to_date("landed_at"), 1), lit(first_day))
    cutoff = concat(
        date_sub("as_of_date", MAX_CALENDAR_AGE_DAYS).cast("string"), lit("T00:00:00")
    )
    fresh = col("created") >= cutoff
    daily_calendars = (
        calendars.where(available_from <= lit(last_day))
        .withColumn("as_of_date", explode(sequence(available_from, lit(last_day))))
        .select(
            "as_of_date",
            "subscription",
            when(fresh, col("file_name")).alias("file_name"),
            when(fresh, col("created")).alias("created"),
        )
    )
    return get_latest_calendars(daily_calendars, "as_of_date")
