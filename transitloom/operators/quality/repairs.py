"""Propose imputed values for unparseable times and invalid positions from neighbouring stops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.geo import grid_distance
from transitloom.operators.timetable.journeys import (
    journey_window,
    get_visits_with_places,
)
from transitloom.schema import CALL_ORDER
from transitloom.sources.scratch import iterate_until_converged, materialize
from transitloom.sources.timetable import Timetable

_DEFAULT_HOP_METRES = 500
_DEFAULT_METRES_PER_SECOND = 8
_HOP_KEY = ["previous_stop", "stop_id"]
_VERDICT_SCHEMA = (
    "struct<finding: string, neighbours: bigint, position: struct<x: int, y: int>>"
)


def impute_times(timetable: Timetable) -> DataFrame:
    """Return visits with an unparseable time, with imputed ``arr`` and ``dep`` and the ``method``.

    If the visit's other time is valid, it is ``copied``. Otherwise the time is ``interpolated``
    by distance between the nearest timed visits. At either end of a journey it is ``extrapolated``
    from the nearest timed visit, using each hop's median run time on other journeys or else its
    length. Negative estimates are clamped to midnight. Only journeys with no times are ``unknown``.
    """
    window = journey_window()
    x, y, arr, dep = (col(name) for name in ("x", "y", "arr", "dep"))
    hop_metres = ceil(grid_distance(x, y, lag(x).over(window), lag(y).over(window)))
    visits = materialize(
        get_visits_with_places(timetable).select(
            "trip_id",
            *CALL_ORDER,
            "stop_id",
            arr,
            dep,
            lag("stop_id").over(window).alias("previous_stop"),
            (arr - lag(dep).over(window)).alias("run_time"),
            greatest(coalesce(hop_metres, lit(_DEFAULT_HOP_METRES)), lit(1)).alias(
                "step"
            ),
        )
    )
    median_run_times = visits.where(col("run_time") >= 0).groupBy(_HOP_KEY)
    median_run_times = median_run_times.agg(F.median("run_time").alias("usual"))
    hop_seconds = floor(coalesce("usual", col("step") / _DEFAULT_METRES_PER_SECOND))

    def build_anchor(time: Column) -> Column:
        return when(time.isNotNull(), struct(time.alias("time"), "metres", "seconds"))

    def extrapolate_from(anchor_col: str) -> Column:
        return col(f"{anchor_col}.time") + col("seconds") - col(f"{anchor_col}.seconds")

    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    prev_anchor = last(build_anchor(coalesce(dep, arr)), ignorenulls=True).over(
        preceding_window
    )
    next_anchor = first(build_anchor(coalesce(arr, dep)), ignorenulls=True).over(
        following_window
    )
    interpolated = expr(
        "before.time + (after.time - before.time) * (metres - before.metres)"
        " DIV (after.metres - before.metres)"
    )
    extrapolated = coalesce(extrapolate_from("before"), extrapolate_from("after"))
    estimate = coalesce(
        interpolated, when(extrapolated < 0, 0).otherwise(extrapolated)
    ).cast("int")
    method = (
        when(coalesce(arr, dep).isNotNull(), "copied")
        .when(interpolated.isNotNull(), "interpolated")
        .when(extrapolated.isNotNull(), "extrapolated")
        .otherwise("unknown")
    )

    has_missing_time = arr.isNull() | dep.isNull()
    return (
        visits.join(
            visits.where(has_missing_time).select("trip_id").distinct(),
            "trip_id",
            "semi",
        )
        .join(with_partitioning_barrier(median_run_times), _HOP_KEY, "left")
        .withColumns(
            {
                "metres": F.sum("step").over(window),
                "seconds": F.sum(hop_seconds).over(window),
            }
        )
        .withColumns({"before": prev_anchor, "after": next_anchor})
        .where(has_missing_time)
        .select(
            "trip_id",
            *CALL_ORDER,
            coalesce(arr, dep, estimate).alias("arr"),
            coalesce(dep, arr, estimate).alias("dep"),
            method.alias("method"),
        )
    )


def impute_positions(timetable: Timetable, max_metres: int = 20_000) -> DataFrame:
    """Propose positions for served stops that are ``unlocated``, ``swapped`` or ``remote``.

    A stop is suspect if it has no position, or if all its located neighbours along journeys are
    beyond ``max_metres``. Only trusted or resolved ``neighbours`` are used. Phase one resolves
    stops within range of one, as stored or with the axes swapped. Phase two assigns the rest their
    neighbours' median position, or the neighbour closest to it if it is out of range of them all.
    Resolved positions propagate iteratively; unreachable stops get no proposal.
    """
    point, neighbour = col("point"), col("near")
    visit = struct("stop_id", "x", "y")
    adjacent = array(
        lag(visit).over(journey_window()), lead(visit).over(journey_window())
    )
    edges = materialize(
        get_visits_with_places(timetable)
        .select(visit.alias("point"), adjacent.alias("adjacent"))
        .select(point, explode("adjacent").alias("near"))
        .withColumn("near", when(neighbour["stop_id"] != point["stop_id"], neighbour))
        .distinct()
    )
    is_outlier = F.min(_distance_metres(point, neighbour)) > max_metres
    outlier_flags = edges.groupBy("point").agg(is_outlier.alias("is_far"))
    state = materialize(
        outlier_flags.where(point["x"].isNull() | col("is_far")).select(
            point, lit(None).cast(_VERDICT_SCHEMA).alias("verdict")
        )
    )
    edges = materialize(edges.join(state, "point", "semi"))
    for allow_imputation in (False, True):
        state = _resolve_suspect_positions(state, edges, max_metres, allow_imputation)

    default_fault = when(point["x"].isNull(), "unlocated").otherwise("remote")
    return state.select(
        "point.*",
        coalesce("verdict.finding", default_fault).alias("fault"),
        coalesce("verdict.neighbours", lit(0)).alias("neighbours"),
        col("verdict.position.x").alias("proposed_x"),
        col("verdict.position.y").alias("proposed_y"),
    ).where(col("fault") != "sound")


def _resolve_suspect_positions(
    state: DataFrame, edges: DataFrame, max_metres: int, allow_imputation: bool
) -> DataFrame:
    """Iteratively assign a ``verdict`` to suspect stops until no more can be resolved."""
    point = col("point")
    neighbour_pos = col("at")
    median = col("median")
    stored = _position_struct(point["x"], point["y"])
    swapped = _position_struct(point["y"], point["x"])

    def is_in_range(position: Column) -> Column:
        return F.min(_distance_metres(position, neighbour_pos)) <= max_metres

    def build_verdict(finding: str | None, position: Column) -> Column:
        return struct(lit(finding), count("*"), position).cast(_VERDICT_SCHEMA)

    verdict = when(is_in_range(stored), build_verdict("sound", stored))
    verdict = verdict.when(is_in_range(swapped), build_verdict("swapped", swapped))
    if allow_imputation:
        nearest_pos = F.min(
            struct(_distance_metres(median, neighbour_pos), neighbour_pos)
        )["at"]
        imputed_pos = when(is_in_range(median), median).otherwise(nearest_pos)
        verdict = verdict.otherwise(build_verdict(None, imputed_pos))

    def update_verdicts(stops: DataFrame) -> DataFrame:
        neighbour_verdicts = stops.select(
            point.alias("near"), "verdict", lit(True).alias("was_doubted")
        )
        stored_neighbour_pos = _position_struct(col("near.x"), col("near.y"))
        trusted_pos = when(col("was_doubted"), col("verdict.position")).otherwise(
            stored_neighbour_pos
        )
        trusted_neighbours = (
            edges.join(stops.where(col("verdict").isNull()), "point", "semi")
            .join(neighbour_verdicts, "near", "left")
            .select(point, trusted_pos.alias("at"))
            .where(neighbour_pos["x"].isNotNull())
        )
        median_pos = _position_struct(
            *(F.median(neighbour_pos[axis]).cast("int") for axis in "xy")
        )
        medians = with_partitioning_barrier(
            trusted_neighbours.groupBy("point").agg(median_pos.alias("median"))
        )
        new_verdicts = (
            trusted_neighbours.join(medians, "point")
            .groupBy(point, median)
            .agg(verdict.alias("new"))
        )
        return stops.join(new_verdicts, "point", "left").select(
            point,
            coalesce("verdict", "new").alias("verdict"),
            col("new").isNotNull().alias("is_new"),
        )

    return iterate_until_converged(
        state.withColumn("is_new", lit(True)), update_verdicts, col("is_new")
    )


def _position_struct(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def _distance_metres(point_a: Column, point_b: Column) -> Column:
    return grid_distance(point_a["x"], point_a["y"], point_b["x"], point_b["y"])
