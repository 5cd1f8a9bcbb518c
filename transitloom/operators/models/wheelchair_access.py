"""Estimate a journey's wheelchair accessibility from journeys that use the same vehicles.

Vehicles are assigned by route, so the route's proportion of accessible journeys is the strongest
predictor. For routes with few labelled journeys, the estimate is smoothed towards the operator's
fleet of that transport type, which is in turn smoothed towards the network average.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.operators.timetable.journeys import get_journeys, with_transport_type
from transitloom.schema import ROUTE_KEY
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

_FLEET_KEY = ["dataownercode", "transporttype"]

# Weight of the prior, as a pseudo-count of journeys.
_PRIOR_JOURNEYS = 2


def predict_unknown(timetable: Timetable, is_held_out: Column) -> DataFrame:
    """Estimate the accessibility ``probability`` of unlabelled and held-out journeys."""
    accessibility = col("wheelchairaccessible")
    known_access = when(
        accessibility.isin("ACCESSIBLE", "NOTACCESSIBLE"), accessibility == "ACCESSIBLE"
    )
    trips = materialize(
        get_journeys(timetable).select(
            *ROUTE_KEY,
            "trip_id",
            known_access.alias("known_access"),
            (is_held_out | known_access.isNull()).alias("wanted"),
        )
    )
    estimates = _estimate_route_probabilities(trips, timetable).dropna(
        subset="probability"
    )
    return (
        trips.where("wanted")
        .join(with_partitioning_barrier(estimates), ROUTE_KEY)
        .select("trip_id", "known_access", "probability")
    )


def _estimate_route_probabilities(trips: DataFrame, timetable: Timetable) -> DataFrame:
    """Compute each route's smoothed ``probability``, or null if there is no training data."""
    training_label = when(~col("wanted"), col("known_access"))
    route_counts = trips.groupBy(ROUTE_KEY).agg(
        count_if(training_label).alias("accessible"),
        count(training_label).alias("known"),
    )
    routes = with_transport_type(route_counts, timetable)
    fleet_counts = routes.groupBy(_FLEET_KEY).agg(
        F.sum("accessible").alias("fleet_accessible"),
        F.sum("known").alias("fleet_known"),
    )

    def smooth_rate(accessible_column: str, total_column: str, prior: Column) -> Column:
        return (col(accessible_column) + _PRIOR_JOURNEYS * prior) / (
            col(total_column) + _PRIOR_JOURNEYS
        )

    network_rate = trips.select(avg(training_label.cast("int"))).scalar()
    fleet_rate = smooth_rate("fleet_accessible", "fleet_known", network_rate)
    route_rate = smooth_rate("accessible", "known", fleet_rate)
    return routes.join(with_partitioning_barrier(fleet_counts), _FLEET_KEY).select(
        *ROUTE_KEY, route_rate.alias("probability")
    )
