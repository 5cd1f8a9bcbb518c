"""Network topology analysis, independent of the time of day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.operators.common.graphs import connected_components
from transitloom.operators.common.page_rank import page_rank
from transitloom.operators.timetable.journeys import (
    journey_window,
    collect_ordered_calls,
    get_visits_with_places,
    with_date_count,
    with_transport_type,
)
from transitloom.schema import GROUP_KEY
from transitloom.sources.scratch import iterate_until_converged, materialize
from transitloom.sources.timetable import Timetable


def find_network_components(timetable: Timetable) -> DataFrame:
    """Return each place's connected component, labelled by its minimum place ID, and its size."""
    edges = materialize(_build_edges(timetable).select("a", "b").distinct())
    places = connected_components(_get_nodes(edges), edges)
    components = places.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return places.join(with_partitioning_barrier(components), "leader").select(
        col("node").alias("place"), "component", "component_size"
    )


def compute_place_page_rank(timetable: Timetable) -> DataFrame:
    """Compute the PageRank of each place, weighting edges by the number of vehicle traversals."""
    group_edge_counts = _build_edges(timetable).groupBy(*GROUP_KEY, "a", "b").count()
    edges = materialize(
        with_date_count(group_edge_counts, timetable, "left")
        .groupBy("a", "b")
        .agg(F.sum(col("count") * col("dates")).alias("weight"))
    )
    active_edges = edges.where((col("a") != col("b")) & (col("weight") > 0))
    return page_rank(_get_nodes(edges), active_edges).withColumnRenamed("node", "place")


def count_rides_from_rail(timetable: Timetable) -> DataFrame:
    """Return each place's minimum ``rides`` from the rail network and the source ``rail_place``.

    Runs a breadth-first search over the distinct stop sequences. A running minimum along each
    sequence updates all downstream places at once, which avoids enumerating place pairs.
    """
    sequence_stops = materialize(_get_distinct_sequences(timetable))
    has_rail_service = bool_or("by_train")
    source_label = struct(lit(0).alias("rides"), col("place").alias("rail_place"))
    initial_state = sequence_stops.groupBy("place").agg(
        when(has_rail_service, source_label).alias("best"),
        has_rail_service.alias("just_reached"),
    )
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def expand_frontier(places: DataFrame) -> DataFrame:
        next_label = col("best").withField("rides", col("best.rides") + 1)
        frontier = places.where("just_reached").select(
            "place", next_label.alias("boarded")
        )
        candidates = (
            sequence_stops.join(frontier, "place", "left")
            .select("place", F.min("boarded").over(preceding_window).alias("offer"))
            .dropna(subset="offer")
            .groupBy("place")
            .agg(F.min("offer").alias("offer"))
        )
        return places.join(candidates, "place", "left").select(
            "place",
            coalesce("best", "offer").alias("best"),
            (col("best").isNull() & col("offer").isNotNull()).alias("just_reached"),
        )

    return iterate_until_converged(
        initial_state, expand_frontier, col("just_reached")
    ).select("place", "best.*")


def _get_distinct_sequences(timetable: Timetable) -> DataFrame:
    """Return the distinct place sequences of journeys, one row per position, with a train flag."""
    is_train = col("transporttype") == "TRAIN"
    return (
        with_transport_type(get_visits_with_places(timetable), timetable)
        .groupBy("trip_id", is_train.alias("by_train"))
        .agg(collect_ordered_calls("place")["place"].alias("places"))
        .select("places", "by_train")
        .distinct()
        .withColumn("sequence_id", monotonically_increasing_id())
        .select(
            "sequence_id", "by_train", posexplode("places").alias("position", "place")
        )
    )


def _build_edges(timetable: Timetable) -> DataFrame:
    """Build an edge from each visit's place ``a`` to the next ``b``; last visits get a self-loop."""
    next_place = coalesce(lead("place").over(journey_window()), "place")
    return get_visits_with_places(timetable).select(
        *GROUP_KEY, col("place").alias("a"), next_place.alias("b")
    )


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(col("a").alias("node")).distinct()
