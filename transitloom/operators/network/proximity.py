"""Stop proximity searches, using a square grid index to limit comparisons to nearby cells."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from transitloom.functions import geo, ids
from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.wire import empty_as_null
from transitloom.operators.common.graphs import connected_components
from transitloom.schema import TIMING_POINT
from transitloom.session import get_parallelism
from transitloom.sources.timetable import Timetable

# Cell IDs are assigned in column-major order, and coordinates are 32-bit.
_CELLS_PER_COLUMN = 1 << 32
_POINTS_PER_TILE = 256


def find_walking_transfers(
    timetable: Timetable, max_metres: int = 250, metres_per_second: float = 1.0
) -> DataFrame:
    """Return all ordered pairs of distinct stops within ``max_metres``, with their walking time.

    Dense cells are salted into tiles to spread them across tasks. The number of candidate pairs
    is within a constant factor of the number returned.
    """
    points = _assign_grid_cells(timetable, max_metres).select(
        "timingpointcode", "x", "y", "cell"
    )
    tile_counts = with_partitioning_barrier(
        points.groupBy("cell").agg(ceil(count("*") / _POINTS_PER_TILE).alias("tiles"))
    )
    point = struct(col("timingpointcode").alias("stop_id"), "x", "y")
    targets = points.join(tile_counts, "cell").select(
        "cell", pmod(xxhash64(point), "tiles").alias("tile"), point.alias("target")
    )
    origins = (
        points.withColumn(
            "cell", _explode_cell_offsets(list(product((-1, 0, 1), repeat=2)))
        )
        .join(tile_counts, "cell")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .select("cell", "tile", point.alias("origin"))
    )

    num_partitions = get_parallelism(points.sparkSession)
    join_keys = ["cell", "tile"]
    origin, target = col("origin"), col("target")
    metres = geo.grid_distance(origin["x"], origin["y"], target["x"], target["y"])
    return (
        origins.repartition(num_partitions, *join_keys)
        .join(targets, join_keys)
        .where((metres <= max_metres) & (origin["stop_id"] != target["stop_id"]))
        .groupBy(
            origin["stop_id"].alias("from_stop_id"),
            target["stop_id"].alias("to_stop_id"),
        )
        .agg(F.min(metres).alias("metres"))
        .withColumn("walk_seconds", ceil(col("metres") / metres_per_second).cast("int"))
    )


def propose_stations(timetable: Timetable, max_metres: int = 60) -> DataFrame:
    """Group timing points into stations by single-linkage clustering within ``max_metres``.

    Cells are sized so that all points in a cell are within range of each other. Connected
    components can then run on cells, which avoids a pairwise join of points in dense cells.
    """
    cell_size = math.isqrt(max_metres**2 // 2) + 1
    points = _assign_grid_cells(timetable, cell_size)
    edges = _find_neighbouring_cells(points, cell_size, max_metres)
    nodes = points.select(*TIMING_POINT.key, "stopareacode", col("cell").alias("node"))
    members = connected_components(nodes, edges)
    stations = members.groupBy("leader").agg(
        F.min(ids.composite_id("timingpointcode", "dataownercode")).alias("station_id"),
        count("*").alias("members"),
        count_distinct(empty_as_null(col("stopareacode"))).alias("area_codes"),
    )
    return members.join(with_partitioning_barrier(stations), "leader").select(
        *TIMING_POINT.key, "station_id", "members", "area_codes"
    )


def _assign_grid_cells(timetable: Timetable, cell_size: int) -> DataFrame:
    x, y = col("x"), col("y")
    return (
        timetable[TIMING_POINT]
        .withColumnsRenamed({"locationx_ew": "x", "locationy_ns": "y"})
        .where(geo.has_coordinates(x, y))
        .withColumn(
            "cell", floor(x / cell_size) * _CELLS_PER_COLUMN + floor(y / cell_size)
        )
    )


def _explode_cell_offsets(offsets: list[tuple[int, int]]) -> Column:
    cells = (col("cell") + (dx * _CELLS_PER_COLUMN + dy) for dx, dy in offsets)
    return explode(array(*cells))


def _find_neighbouring_cells(
    points: DataFrame, cell_size: int, max_metres: int
) -> DataFrame:
    """Return cell pairs ``(a, b)`` that have points within ``max_metres`` of each other.

    Only boundary points, the outermost in their row or column of a cell, can form the closest
    pair. Coordinates are whole metres, so a cell contributes at most ``4 * cell_size`` positions.
    """

    def is_boundary(axis: str, fixed_axis: str) -> Column:
        window = Window.partitionBy("cell", fixed_axis)
        return col(axis).isin(F.min(axis).over(window), F.max(axis).over(window))

    boundary_points = (
        points.select("cell", "x", "y")
        .distinct()
        .repartition("cell")
        .withColumn(
            "on_rim",
            is_boundary("x", fixed_axis="y") | is_boundary("y", fixed_axis="x"),
        )
        .where("on_rim")
    )
    radius = math.ceil(max_metres / cell_size)
    forward_offsets = [
        offset
        for offset in product(range(-radius, radius + 1), repeat=2)
        if offset > (0, 0)
    ]
    probes = boundary_points.select(
        struct("cell", "x", "y").alias("origin"),
        _explode_cell_offsets(forward_offsets).alias("cell"),
    )
    metres = geo.grid_distance(col("origin.x"), col("origin.y"), col("x"), col("y"))
    return (
        probes.join(boundary_points, "cell")
        .where(metres <= max_metres)
        .select(col("origin.cell").alias("a"), col("cell").alias("b"))
    )
