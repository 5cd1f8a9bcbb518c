"""Cluster stops by hourly departure profile, such as all-day, peak-only or night service."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    lit,
    transform,
)

from transitloom.functions.clock import hour_of_day
from transitloom.operators.timetable.journeys import (
    get_departures,
    get_visits,
    with_date_count,
)
from transitloom.schema import GROUP_KEY
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable


def build_hourly_profiles(timetable: Timetable) -> DataFrame:
    """Compute each stop's ``departures``, hourly distribution (``profile``) and ``peak_hour``."""
    counts_per_group = (
        get_departures(get_visits(timetable))
        .groupBy(*GROUP_KEY, "stop_id", hour_of_day(col("dep")).alias("hour"))
        .count()
    )
    hourly_totals = (expr(f"sum(if(hour = {hour}, runs, 0))") for hour in range(24))
    peak_hour = array_position("by_hour", array_max("by_hour")).cast("int") - 1
    return (
        with_date_count(counts_per_group, timetable)
        .withColumn("runs", col("count") * col("dates"))
        .groupBy("stop_id")
        .agg(F.sum("runs").alias("departures"), array(*hourly_totals).alias("by_hour"))
        .select(
            "stop_id",
            "departures",
            peak_hour.alias("peak_hour"),
            transform("by_hour", lambda count: count / col("departures")).alias(
                "profile"
            ),
        )
    )


def cluster_stops(
    timetable: Timetable, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each stop a ``cluster_id`` using k-means on its profile, weighting stops equally."""
    profiles = materialize(build_hourly_profiles(timetable))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0)).drop("profile")
    vectors = profiles.withColumn("profile", array_to_vector(col("profile")))
    k_means = KMeans(
        k=num_clusters, seed=seed, featuresCol="profile", predictionCol="cluster_id"
    )
    return k_means.fit(vectors).transform(vectors).drop("profile")
