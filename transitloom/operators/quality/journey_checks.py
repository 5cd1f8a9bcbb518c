"""Journey checks: invalid flags and times, implausible speeds, double bookings and service gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    size,
    sort_array,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.calls import is_flagged_first, is_flagged_last
from transitloom.functions.ids import route_id
from transitloom.operators.timetable.journeys import (
    journey_window,
    get_calls,
    get_hops_with_length,
    expand_by_operating_date,
)
from transitloom.schema import GROUP_KEY, JOURNEY_KEY, PASSTIME, ROUTE_KEY, VALIDITY
from transitloom.sources.timetable import Timetable

MAX_SPEED_KMH = 150

# Some operators publish times at minute precision, so shorter run times are meaningless.
_MIN_RUN_SECONDS = 60


def speed_kmh() -> Column:
    """Return a hop's speed in km/h from its length and run time."""
    return 3.6 * col("length") / greatest("run_time", lit(_MIN_RUN_SECONDS))


def find_invalid_journeys(timetable: Timetable) -> DataFrame:
    """Return the affected call count and first occurrence for each journey and fault type."""
    window = journey_window()
    stop_order = col("userstopordernumber")
    arr = col("arr")
    dep = col("dep")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_stop_order = lag(stop_order).over(window)
    fault_conditions = {
        "first_flag": prev_stop_order.isNull() != is_flagged_first(),
        "last_flag": lead(stop_order).over(window).isNull() != is_flagged_last(),
        "repeated_order": prev_stop_order == stop_order,
        "unreadable_time": arr.isNull() | dep.isNull(),
        "negative_dwell": dep < arr,
        "backward_time": arr < F.max(greatest(arr, dep)).over(preceding_window),
    }
    return (
        get_calls(timetable)
        .withColumns(fault_conditions)
        .unpivot(["trip_id", stop_order], list(fault_conditions), "fault", "found")
        .where("found")
        .groupBy("trip_id", "fault")
        .agg(count("*").alias("calls"), F.min(stop_order).alias("first_order_number"))
    )


def find_speed_violations(
    timetable: Timetable, limit_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return each route's stop pairs where the scheduled speed exceeds ``limit_kmh``."""
    return (
        get_hops_with_length(timetable)
        .where((col("run_time") >= 0) & (speed_kmh() > limit_kmh))
        .groupBy("route_id", col("stop_id").alias("from_stop_id"), "to_stop_id")
        .agg(count("*").alias("fast_hops"), F.max(speed_kmh()).alias("max_speed_kmh"))
    )


def find_double_bookings(timetable: Timetable) -> DataFrame:
    """Return journey numbers that run under multiple service levels on the same date.

    To limit fan-out, journeys are joined only to dates on which their route has multiple levels.
    """
    route_level_key = [*GROUP_KEY, "lineplanningnumber"]
    route_day_key = [*ROUTE_KEY, "operationdate"]
    active_levels = expand_by_operating_date(
        timetable[PASSTIME].select(route_level_key).distinct(), timetable
    )
    multi_level_days = (
        active_levels.groupBy(route_day_key).count().where(col("count") > 1)
    )
    overlaps = active_levels.join(
        with_partitioning_barrier(multi_level_days), route_day_key, "semi"
    )
    journey_number_cols = ["journeynumber", "fortifyordernumber"]
    return (
        timetable[PASSTIME]
        .select(JOURNEY_KEY)
        .distinct()
        .join(overlaps, route_level_key)
        .groupBy(route_id().alias("route_id"), *journey_number_cols, "operationdate")
        .agg(sort_array(collect_set("localservicelevelcode")).alias("levels"))
        .where(size("levels") > 1)
    )


def find_service_gaps(timetable: Timetable, min_days: int = 3) -> DataFrame:
    """Return each route's service gaps of at least ``min_days`` within the timetable period."""
    dates = timetable[VALIDITY]
    first_day = dates.select(F.min("operationdate")).scalar()
    sentinel_day = dates.select(date_add(F.max("operationdate"), 1)).scalar()

    # Give every route a sentinel date one day after the period so trailing gaps are detected.
    days_with_sentinel = explode(array("operationdate", "closing_day"))
    service_days = (
        timetable[PASSTIME]
        .select(*GROUP_KEY, "lineplanningnumber")
        .distinct()
        .join(dates, GROUP_KEY, "left")
        .withColumn("closing_day", sentinel_day)
        .select(route_id().alias("route_id"), days_with_sentinel.alias("day"))
        .dropna(subset="day")
        .distinct()
    )
    prev_service_day = lag("day").over(Window.partitionBy("route_id").orderBy("day"))
    return (
        service_days.withColumn("day_before", prev_service_day)
        .select(
            "route_id",
            coalesce(date_add("day_before", 1), first_day).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .where(col("gap_days") >= min_days)
    )
