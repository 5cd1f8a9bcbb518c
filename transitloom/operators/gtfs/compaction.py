"""Compact GTFS service representations: shared calendars, weekly calendars and frequencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    count,
    date_from_unix_date,
    element_at,
    get,
    lag,
    lead,
    lit,
    sequence,
    size,
    transform,
    unix_date,
)

from transitloom.functions import gtfs, ids
from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.operators.timetable.journeys import (
    get_calls,
    collect_dates_by_key,
    collect_ordered_calls,
    get_operating_dates,
)
from transitloom.schema import GROUP_KEY, JOURNEY_KEY
from transitloom.sources.timetable import Timetable


def find_shared_calendars(timetable: Timetable) -> DataFrame:
    """Map each service to the minimum service ID with identical dates, which can replace it."""
    services = _get_service_dates(timetable)
    shared_calendars = services.groupBy("dates").agg(
        F.min("service_id").alias("shared_service_id"), count("*").alias("services")
    )
    return services.join(with_partitioning_barrier(shared_calendars), "dates").select(
        "service_id", "shared_service_id", "services", size("dates").alias("dates")
    )


def build_weekly_calendar(timetable: Timetable) -> DataFrame:
    """Encode each service's dates as the weekdays on which it usually runs, plus exception dates.

    Array sizes are bounded by the number of days between the service's first and last date.
    """

    def count_weekday(dates_column: str, weekday: Column) -> Column:
        return size(F.filter(dates_column, lambda day: F.weekday(day) == weekday))

    def format_dates(dates: Column) -> Column:
        return transform(dates, gtfs.gtfs_date)

    weekday_mask = transform(
        sequence(lit(0), lit(6)),
        lambda weekday: 2 * count_weekday("dates", weekday)
        > count_weekday("period", weekday),
    )
    return (
        _get_service_dates(timetable)
        .withColumn("period", _date_range(array_min("dates"), array_max("dates")))
        .withColumn("usual", weekday_mask)
        .withColumn(
            "weekly", F.filter("period", lambda day: get("usual", F.weekday(day)))
        )
        .select(
            "service_id",
            concat_ws("", col("usual").cast("array<int>")).alias("weekdays"),
            gtfs.gtfs_date(array_min("dates")).alias("start_date"),
            gtfs.gtfs_date(array_max("dates")).alias("end_date"),
            format_dates(array_except("dates", "weekly")).alias("added_dates"),
            format_dates(array_except("weekly", "dates")).alias("removed_dates"),
        )
    )


def build_frequencies(timetable: Timetable) -> DataFrame:
    """Find series of three or more identical journeys with a constant headway.

    Journeys with the same start time are first aggregated into one row, which limits each window
    partition to one row per timetable second. A shared start time ends a series; its
    highest-numbered journey may begin the next.
    """
    pattern_key = [*GROUP_KEY, "lineplanningnumber", "fortifyordernumber", "profile"]
    starts = (
        _build_journey_profiles(timetable)
        .groupBy(*pattern_key, "start")
        .agg(
            count("*").alias("together"), F.max("journeynumber").alias("journeynumber")
        )
    )

    pattern_window = Window.partitionBy(pattern_key).orderBy("start")
    start = col("start")
    headway = col("headway_secs")
    previous_headway = start - lag(start).over(pattern_window)
    next_headway = lead(start).over(pattern_window) - start
    is_mid_series = (previous_headway == next_headway) & (col("together") == 1)
    interval_count = ((col("last_start") - start) / headway).cast("bigint")
    return (
        starts.withColumns({"headway_secs": next_headway, "mid_series": is_mid_series})
        .where(~col("mid_series").eqNullSafe(True))
        .withColumn("last_start", lead(start).over(pattern_window))
        .where(interval_count >= 2)
        .select(
            ids.trip_id().alias("trip_id"),
            start.alias("first_start"),
            "last_start",
            "headway_secs",
            (interval_count + 1).alias("journeys"),
        )
    )


def _get_service_dates(timetable: Timetable) -> DataFrame:
    groups = collect_dates_by_key(get_operating_dates(timetable), GROUP_KEY)
    return groups.select(ids.service_id().alias("service_id"), "dates")


def _build_journey_profiles(timetable: Timetable) -> DataFrame:
    """Serialize each timed regular journey's stops and time offsets into a ``profile`` string."""
    start = col("start")

    def serialize_call(call: Column) -> Column:
        offsets = array(call["arr"] - start, call["dep"] - start)
        return concat(call["userstopcode"], offsets.cast("string"))

    profile = array_join(transform("calls", serialize_call), ids.SEPARATOR)
    return (
        get_calls(timetable)
        .where(col("fortifyordernumber") == 0)
        .groupBy(JOURNEY_KEY)
        .agg(collect_ordered_calls("arr", "dep").alias("calls"))
        .withColumn("start", col("calls")[0]["dep"])
        .where(start <= element_at("calls", -1)["arr"])
        .select(*JOURNEY_KEY, start, profile.alias("profile"))
    )


def _date_range(start_date: Column, end_date: Column) -> Column:
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )
