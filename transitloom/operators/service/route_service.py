"""Route-level service metrics: headways and stop sequence variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, regexp_extract, struct

from transitloom.operators.common.ordering import number_rows
from transitloom.operators.timetable.journeys import (
    collect_ordered_calls,
    get_journeys,
    expand_by_operating_date,
    get_timed_journeys,
    get_visits,
    with_date_count,
)
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable


def compute_headways(timetable: Timetable) -> DataFrame:
    """Compute the service span, headways and expected wait per route, direction and date.

    The expected wait assumes passengers arrive at random times. The window runs over distinct
    start times, so its partition size is bounded by the number of seconds in a timetable.
    """
    route_day_key = ["route_id", "direction", "operationdate"]
    headway = col("start") - lag("start").over(
        Window.partitionBy(route_day_key).orderBy("start")
    )
    headway_squared = col("headway").cast("bigint") * col("headway")
    return (
        expand_by_operating_date(get_timed_journeys(timetable), timetable)
        .groupBy(*route_day_key, "start")
        .count()
        .withColumn("headway", headway)
        .groupBy(route_day_key)
        .agg(
            F.sum("count").alias("journeys"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.min("headway").alias("min_headway"),
            F.max("headway").alias("max_headway"),
            avg("headway").alias("mean_headway"),
            (F.sum(headway_squared) / (2 * F.sum("headway"))).alias("expected_wait"),
        )
    )


def rank_route_variants(timetable: Timetable) -> DataFrame:
    """Rank the distinct stop sequences of each route and direction by number of runs."""
    stop_sequences = (
        get_visits(timetable)
        .groupBy("trip_id")
        .agg(collect_ordered_calls("stop_id")["stop_id"].alias("stop_ids"))
    )
    variant_counts = materialize(
        with_date_count(get_journeys(timetable), timetable, "left")
        .join(stop_sequences, "trip_id")
        .groupBy("route_id", "direction", "stop_ids")
        .agg(
            count("*").alias("journeys"),
            F.sum("dates").alias("runs"),
            F.min("trip_id").alias("first_trip_id"),
        )
    )
    # Split tied variants into blocks by service level and journey number prefix.
    trip_id_prefix = regexp_extract("first_trip_id", r"^(?:[^|]*\|){3}..", 0)
    block_key = struct(-col("runs"), -col("journeys"), trip_id_prefix)
    partition_key = ["route_id", "direction"]
    ranked = number_rows(
        variant_counts, partition_key, block_key, ["first_trip_id"], "variant_rank"
    )
    return ranked.select(
        *partition_key, col("variant_rank").cast("int"), "stop_ids", "journeys", "runs"
    )
