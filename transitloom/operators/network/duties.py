"""Assign a day's journeys to the minimum number of vehicle duties (blocks).

Each route has a FIFO queue of vehicles at each terminus. A new vehicle is allocated only when the
queue is empty, which no other assignment could avoid. Queue state is derived from cumulative
counts per second, avoiding pairwise comparison of journeys.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.operators.common.graphs import compute_chain_positions
from transitloom.operators.timetable.journeys import (
    get_visits_with_places,
    filter_by_operating_date,
    get_timed_journeys,
)
from transitloom.schema import CALL_ORDER
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

_QUEUE_KEY = ["route_id", "place"]


def assign_vehicle_blocks(
    timetable: Timetable, operating_date: date, layover_seconds: int = 300
) -> DataFrame:
    """Return each journey's ``block_id`` and ``block_position``, with its route's block count."""
    if layover_seconds <= 0:
        raise ValueError(
            "Without a layover, a journey of no duration could follow itself."
        )
    events = materialize(
        _build_terminus_events(
            filter_by_operating_date(timetable, operating_date), layover_seconds
        )
    )
    chain_positions = compute_chain_positions(_match_predecessors(events))
    block_counts = chain_positions.groupBy("route_id").agg(
        count_if(col("depth") == 0).alias("route_blocks")
    )
    return chain_positions.join(
        with_partitioning_barrier(block_counts), "route_id"
    ).select(
        col("node").alias("trip_id"),
        "route_id",
        "route_blocks",
        col("head").alias("block_id"),
        (col("depth") + 1).alias("block_position"),
    )


def _build_terminus_events(timetable: Timetable, layover_seconds: int) -> DataFrame:
    """Emit two events per journey: its departure and its vehicle's release after the layover."""
    termini = (
        get_visits_with_places(timetable)
        .groupBy("trip_id")
        .agg(
            min_by("place", struct(*CALL_ORDER)).alias("first_place"),
            max_by("place", struct(*CALL_ORDER)).alias("last_place"),
        )
    )

    def build_event(
        place_column: str, event_time: Column, is_departure: bool
    ) -> Column:
        return struct(
            col(place_column).alias("place"),
            event_time.alias("second"),
            lit(is_departure).alias("takes"),
        )

    events = array(
        build_event("first_place", col("start"), is_departure=True),
        build_event("last_place", col("end") + layover_seconds, is_departure=False),
    )
    trips = get_timed_journeys(timetable).join(termini, "trip_id")
    return trips.select("trip_id", "route_id", inline(events))


def _match_predecessors(events: DataFrame) -> DataFrame:
    """Match each journey (``node``) to its vehicle's ``previous`` journey, if any.

    Released vehicles are enqueued with increasing sequence numbers (``ticket``). Each departure
    dequeues the next number; departures that find the queue empty do not consume one.
    """
    is_departure = col("takes")
    queue_window = Window.partitionBy(_QUEUE_KEY).orderBy("second")
    preceding_window = queue_window.rowsBetween(Window.unboundedPreceding, -1)
    shortfall = greatest(
        F.max(col("taken") - col("freed")).over(preceding_window), lit(0)
    )
    queue_state = (
        events.groupBy(*_QUEUE_KEY, "second")
        .agg(
            count_if(is_departure).alias("taking"),
            count_if(~is_departure).alias("freeing"),
        )
        .withColumn("taken", F.sum("taking").over(queue_window))
        .withColumn("freed", F.sum("freeing").over(queue_window))
        .withColumn("last_called", col("taken") - col("taking") - shortfall)
        .withColumn("last_drawn", col("freed") - col("freeing"))
    )

    rank_in_second = row_number().over(
        Window.partitionBy(*_QUEUE_KEY, "second", is_departure).orderBy("trip_id")
    )
    sequence_number = rank_in_second + when(is_departure, col("last_called")).otherwise(
        col("last_drawn")
    )
    sequenced_events = events.join(
        with_partitioning_barrier(queue_state), [*_QUEUE_KEY, "second"]
    ).select(
        *_QUEUE_KEY,
        "trip_id",
        is_departure,
        when(sequence_number <= col("freed"), sequence_number).alias("ticket")
    )

    # Fall back to the trip ID so unmatched departures are not grouped together under a null key.
    match_key = coalesce(col("ticket").cast("string"), "trip_id")
    return (
        sequenced_events.groupBy(*_QUEUE_KEY, match_key.alias("holder"))
        .agg(
            F.max(when(is_departure, col("trip_id"))).alias("node"),
            F.max(when(~is_departure, col("trip_id"))).alias("previous"),
        )
        .dropna(subset="node")
        .select("node", "previous", "route_id")
    )
