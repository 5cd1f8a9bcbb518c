"""Service coverage within walking distance of each grid cell.

To avoid exploding every departure across nearby cells, departures are pre-aggregated to one row
per stop and route, and journeys to their distinct sets of departure positions.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
)

from transitloom.functions.clock import hour_of_day
from transitloom.functions.geo import grid_distance
from transitloom.operators.timetable.journeys import (
    get_departures,
    get_visits_with_places,
    filter_by_operating_date,
)
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

_CELL_KEY = ["cell_x", "cell_y"]


def compute_grid_coverage(
    timetable: Timetable, day: date, cell_size_metres: int = 100, walk_metres: int = 400
) -> DataFrame:
    """Return grid cells, keyed by lower-left corner, with a departure near their centre.

    Each row has distinct counts of ``stops``, ``routes`` and ``journeys``, the number of clock
    hours with a departure (``service_hours``), and the ``nearest_metres`` to a stop.
    """

    def explode_to_nearby_cells(df: DataFrame) -> DataFrame:
        radius_cells = math.ceil(walk_metres / cell_size_metres)

        def explode_corners(axis: str) -> Column:
            origin = floor(col(axis) / cell_size_metres) * cell_size_metres
            radius_metres = radius_cells * cell_size_metres
            return explode(
                sequence(
                    origin - radius_metres,
                    origin + radius_metres,
                    lit(cell_size_metres),
                )
            )

        centre = (col(corner) + cell_size_metres / 2 for corner in _CELL_KEY)
        return (
            df.withColumn("cell_x", explode_corners("x"))
            .withColumn("cell_y", explode_corners("y"))
            .withColumn("metres", grid_distance(col("x"), col("y"), *centre))
            .where(col("metres") <= walk_metres)
        )

    hour_bit = call_function("shiftleft", lit(1), hour_of_day(col("dep")))
    departures = materialize(
        get_departures(get_visits_with_places(filter_by_operating_date(timetable, day)))
        .dropna(subset="x")
        .select("x", "y", "stop_id", "route_id", "trip_id", hour_bit.alias("hours"))
    )
    stop_route_hours = departures.groupBy("x", "y", "stop_id", "route_id").agg(
        bit_or("hours").alias("hours")
    )
    cell_metrics = (
        explode_to_nearby_cells(stop_route_hours)
        .groupBy(_CELL_KEY)
        .agg(
            count_distinct("stop_id").alias("stops"),
            count_distinct("route_id").alias("routes"),
            bit_count(bit_or("hours")).alias("service_hours"),
            F.min("metres").alias("nearest_metres"),
        )
    )
    paths = (
        departures.groupBy("trip_id")
        .agg(sort_array(collect_set(struct("x", "y"))).alias("positions"))
        .groupBy("positions")
        .agg(F.min("trip_id").alias("path_id"), count("*").alias("journeys"))
    )
    journey_counts = (
        explode_to_nearby_cells(
            paths.select("path_id", "journeys", inline("positions"))
        )
        .select(*_CELL_KEY, "path_id", "journeys")
        .distinct()
        .groupBy(_CELL_KEY)
        .agg(F.sum("journeys").alias("journeys"))
    )
    return cell_metrics.join(journey_counts, _CELL_KEY).select(
        *_CELL_KEY, "stops", "routes", "journeys", "service_hours", "nearest_metres"
    )
