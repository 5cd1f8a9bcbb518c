"""Shared transformations for journeys, visits, departures, arrivals and hops.

A journey is the only unit ever sorted or collected in a single task, since its three-digit order
numbers bound its size. It is keyed by ``trip_id`` rather than its five key columns, so that Spark
cannot reuse an earlier partitioning by service group or route, either of which may be skewed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lead,
    row_number,
    sort_array,
    struct,
    when,
)

from transitloom.functions import geo, ids
from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.calls import call_seconds, departure_time, is_public
from transitloom.functions.clock import parse_time_seconds
from transitloom.functions.wire import empty_as_null
from transitloom.schema import (
    CALL_ORDER,
    GROUP_KEY,
    JOURNEY_KEY,
    LINE,
    PASSTIME,
    ROUTE_KEY,
    TIMING_POINT,
    USER_STOP,
    VALIDITY,
)
from transitloom.session import hint_lookup_join
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

UNKNOWN_TYPE = "UNKNOWN"


def journey_window() -> WindowSpec:
    """Return a window partitioned by journey and sorted in call order."""
    return Window.partitionBy("trip_id").orderBy(*CALL_ORDER)


def collect_ordered_calls(*columns: str) -> Column:
    """Aggregate a journey's calls into an ordered array of structs containing ``columns``."""
    return sort_array(collect_list(struct(*CALL_ORDER, *columns)))


def get_calls(timetable: Timetable) -> DataFrame:
    """Return all passtimes with ``trip_id``, ``route_id``, and ``arr`` and ``dep`` in seconds."""
    derived_columns = {
        "trip_id": ids.trip_id(),
        "route_id": ids.route_id(),
        **call_seconds(),
    }
    return timetable[PASSTIME].withColumns(derived_columns)


def get_journeys(timetable: Timetable) -> DataFrame:
    """Return one row per journey, with its key, ids, ``start`` and ``end``.

    ``direction`` and ``wheelchairaccessible`` come from the journey's first call.
    """
    return aggregate_journeys(timetable[PASSTIME]).drop("calls")


def aggregate_journeys(passtimes: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate by journey and ``extra_keys`` into the ``get_journeys`` columns and a call count."""
    departure = departure_time().alias("departure")
    first_call = F.min(
        struct(*CALL_ORDER, departure, "linedirection", "wheelchairaccessible")
    )
    last_call = F.max(struct(*CALL_ORDER, "targetarrivaltime"))
    return (
        passtimes.groupBy(*JOURNEY_KEY, *extra_keys)
        .agg(
            first_call.alias("first"),
            last_call.alias("last"),
            count("*").alias("calls"),
        )
        .select(
            *JOURNEY_KEY,
            *extra_keys,
            "calls",
            ids.trip_id().alias("trip_id"),
            ids.route_id().alias("route_id"),
            parse_time_seconds(col("first.departure")).alias("start"),
            parse_time_seconds(col("last.targetarrivaltime")).alias("end"),
            col("first.linedirection").alias("direction"),
            "first.wheelchairaccessible",
        )
    )


def get_timed_journeys(timetable: Timetable) -> DataFrame:
    """Return the journeys whose start and end times parse and satisfy ``start <= end``."""
    return get_journeys(timetable).where(col("start") <= col("end"))


def get_user_stops(timetable: Timetable) -> DataFrame:
    """Map each operator's stop code to its ``stop_id``."""
    return timetable[USER_STOP].select(
        *USER_STOP.key, col("timingpointcode").alias("stop_id")
    )


def get_visits(timetable: Timetable) -> DataFrame:
    """Return the public calls at known user stops, with their ``stop_id``."""
    return (
        get_calls(timetable)
        .where(is_public())
        .join(get_user_stops(timetable), USER_STOP.key)
    )


def get_visits_with_places(timetable: Timetable) -> DataFrame:
    """Return visits with a ``place``: the stop's station if it has one, otherwise the stop itself.

    ``town`` is null if the timing point is missing. ``x`` and ``y`` are null without coordinates.
    """
    x = col("locationx_ew")
    y = col("locationy_ns")
    station_id = ids.station_id(empty_as_null(col("stopareacode")))
    timing_points = timetable[TIMING_POINT].withColumnRenamed(
        "dataownercode", "timingpointdataownercode"
    )
    # Materialize first, or Spark overestimates this join's size and broadcasts the calls instead.
    stops = materialize(
        timetable[USER_STOP]
        .join(timing_points, ["timingpointdataownercode", "timingpointcode"], "left")
        .select(
            *USER_STOP.key,
            col("timingpointcode").alias("stop_id"),
            coalesce(station_id, "timingpointcode").alias("place"),
            col("timingpointtown").alias("town"),
            when(geo.has_coordinates(x, y), x).alias("x"),
            when(geo.has_coordinates(x, y), y).alias("y"),
        )
    )
    return (
        get_calls(timetable)
        .where(is_public())
        .join(hint_lookup_join(stops), USER_STOP.key)
    )


def with_passenger_times(visits: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to each visit and null out times that passengers cannot use.

    These are the arrival at a journey's first visit and the departure from its last.
    """
    position = row_number().over(journey_window())
    has_next_visit = lead("trip_id").over(journey_window()).isNotNull()
    return visits.withColumns(
        {
            "position": position,
            "arr": when(position > 1, col("arr")),
            "dep": when(has_next_visit, col("dep")),
        }
    )


def get_departures(visits: DataFrame) -> DataFrame:
    """Return the visits at which a passenger can board at a known time."""
    return with_passenger_times(visits).where(col("dep").isNotNull())


def build_hops(visits: DataFrame, *lead_columns: str) -> DataFrame:
    """Return each visit except a journey's last, with ``hop_no`` and the ``run_time`` to the next.

    The next visit's ``lead_columns`` are added with the prefix ``to_``.
    """
    next_visit_columns = {
        f"to_{name}": lead(name).over(journey_window()) for name in lead_columns
    }
    return (
        visits.withColumns(
            {
                **next_visit_columns,
                "hop_no": row_number().over(journey_window()),
                "run_time": lead("arr").over(journey_window()) - col("dep"),
                "continues": lead("trip_id").over(journey_window()).isNotNull(),
            }
        )
        .where("continues")
        .drop("continues")
    )


def get_hops_with_length(timetable: Timetable) -> DataFrame:
    """Return hops with ``to_stop_id`` and ``length`` in metres (null if a stop lacks coordinates)."""
    length = geo.grid_distance(col("x"), col("y"), col("to_x"), col("to_y"))
    return build_hops(
        get_visits_with_places(timetable), "stop_id", "x", "y"
    ).withColumn("length", length)


def filter_by_operating_date(timetable: Timetable, operating_date: date) -> Timetable:
    """Filter the timetable to the journeys that run on ``operating_date``."""
    active_groups = timetable[VALIDITY].where(col("operationdate") == operating_date)
    active_passtimes = with_partitioning_barrier(
        timetable[PASSTIME].join(active_groups, GROUP_KEY, "semi")
    )
    return timetable.replacing({PASSTIME: active_passtimes})


def get_operating_dates(timetable: Timetable) -> DataFrame:
    """Return each group's operating dates, deduplicated because a journey runs once per date."""
    return with_partitioning_barrier(
        timetable[VALIDITY].select(VALIDITY.columns).distinct()
    )


def expand_by_operating_date(df: DataFrame, timetable: Timetable) -> DataFrame:
    """Repeat each row for every ``operationdate`` of its group. Aggregate ``df`` beforehand."""
    return df.join(get_operating_dates(timetable), GROUP_KEY)


def collect_dates_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Collect the sorted operating ``dates`` per ``key``. The calendar bounds the array size."""
    dates = sort_array(collect_list("operationdate"))
    return with_partitioning_barrier(df.groupBy(key).agg(dates.alias("dates")))


def with_date_count(
    df: DataFrame, timetable: Timetable, how: str = "inner"
) -> DataFrame:
    """Add each group's date count as ``dates``, so rows can be weighted instead of exploded."""
    date_counts = (
        get_operating_dates(timetable).groupBy(GROUP_KEY).agg(count("*").alias("dates"))
    )
    return df.join(with_partitioning_barrier(date_counts), GROUP_KEY, how).fillna(
        0, "dates"
    )


def with_transport_type(df: DataFrame, timetable: Timetable) -> DataFrame:
    """Add the ``transporttype`` of each row's line, or ``UNKNOWN`` if the line is missing."""
    transport_types = timetable[LINE].select(*ROUTE_KEY, "transporttype")
    return df.join(transport_types, ROUTE_KEY, "left").fillna(
        UNKNOWN_TYPE, "transporttype"
    )
