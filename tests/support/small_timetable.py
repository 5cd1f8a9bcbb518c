"""Builders for small handwritten timetables with a single data owner, ``x``."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tests.support.rows import create_timetable
from transitloom.queries.defaults import SERVICE_DAY
from transitloom.schema import PASSTIME, TIMING_POINT, USER_STOP, VALIDITY
from transitloom.sources.timetable import Timetable


def make_journey(
    journey_number: int,
    *stop_times: tuple,
    line: str = "1",
    level: str = "g",
    relief: int = 0,
) -> list[dict]:
    """Build a journey's calls from ``(stop, seconds)`` pairs; None produces an unparseable time."""

    def format_time(seconds: int | None) -> str:
        if seconds is None:
            return "??"
        return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"

    return [
        {
            "localservicelevelcode": level,
            "lineplanningnumber": line,
            "journeynumber": journey_number,
            "fortifyordernumber": relief,
            "userstopordernumber": stop_order,
            "userstopcode": stop,
            "targetarrivaltime": format_time(seconds),
            "targetdeparturetime": format_time(seconds),
        }
        for stop_order, (stop, seconds) in enumerate(stop_times, start=1)
    ]


def create_small_timetable(
    spark: SparkSession,
    journeys: Iterable[list],
    dates: Mapping[str, Sequence[date]] | None = None,
    positions: Mapping[str, tuple[int, int]] | None = None,
) -> Timetable:
    """Create a timetable containing the journeys and their stops.

    By default, only service group ``g`` runs, on ``SERVICE_DAY``.
    """
    calls = [call for journey in journeys for call in journey]
    stops = sorted({call["userstopcode"] for call in calls})
    rows_by_table = {
        PASSTIME: calls,
        USER_STOP: [{"userstopcode": stop, "timingpointcode": stop} for stop in stops],
        TIMING_POINT: [
            {"timingpointcode": stop, "locationx_ew": x, "locationy_ns": y}
            for stop, (x, y) in (positions or {}).items()
        ],
        VALIDITY: [
            {"localservicelevelcode": level, "operationdate": day}
            for level, days in (dates or {"g": [SERVICE_DAY]}).items()
            for day in days
        ],
    }
    return create_timetable(spark, rows_by_table)
