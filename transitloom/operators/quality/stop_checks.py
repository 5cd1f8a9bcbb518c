"""Data quality checks for the published platforms and positions of stops and stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    min_by,
    size,
    sort_array,
    struct,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.calls import platform_code
from transitloom.functions.geo import grid_distance
from transitloom.operators.gtfs.stops import area_centres, area_members
from transitloom.operators.timetable.journeys import get_visits
from transitloom.schema import TIMING_POINT
from transitloom.sources.timetable import Timetable


def find_platform_conflicts(timetable: Timetable) -> DataFrame:
    """Return stops whose visits use multiple valid platform codes, with the most frequent code."""
    most_frequent_code = min_by("code", struct(-col("uses"), "code"))
    return (
        get_visits(timetable)
        .select("stop_id", platform_code().alias("code"))
        .dropna(subset="code")
        .groupBy("stop_id", "code")
        .agg(count("*").alias("uses"))
        .groupBy("stop_id")
        .agg(
            sort_array(collect_list("code")).alias("platform_codes"),
            F.sum("uses").alias("visits"),
            most_frequent_code.alias("usual_code"),
            F.max("uses").alias("usual_visits"),
        )
        .where(size("platform_codes") > 1)
    )


def compute_area_spread(timetable: Timetable) -> DataFrame:
    """Return each stop area's published centre and the ``radius`` to its farthest member."""
    points = timetable[TIMING_POINT]
    centres = area_centres(points)
    distance = grid_distance(
        col("locationx_ew"), col("locationy_ns"), col("centre_x"), col("centre_y")
    )
    return (
        with_partitioning_barrier(
            area_members(points).join(
                with_partitioning_barrier(centres), "stopareacode"
            )
        )
        .groupBy(centres.columns)
        .agg(F.max(distance).alias("radius"))
    )
