"""Remove unreferenced feed records and invalid ones that would make a journey planner reject it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.clock import parse_time_seconds
from transitloom.operators.common.keys import first_per_key, union_by_name
from transitloom.session import hint_lookup_join, repartition_by_row_count
from transitloom.sources.feed import Feed
from transitloom.sources.scratch import iterate_until_converged, materialize

# The ID column used to report removals for each file.
ENTITY_IDS = {
    "agency.txt": "agency_id",
    "calendar_dates.txt": "service_id",
    "routes.txt": "route_id",
    "stops.txt": "stop_id",
    "trips.txt": "trip_id",
    "stop_times.txt": "trip_id",
    "shapes.txt": "shape_id",
}


def clean_feed(feed: Feed) -> Feed:
    """Remove broken references, duplicate IDs, invalid trips and unused records from ``feed``.

    Deletes first cascade from stops and routes to stop times. Deduplication keeps the row that
    sorts first for each ID. Trips with fewer than two remaining stop times are dropped, followed
    by all unreferenced records. References to missing parent stations are set to null. The
    operation is idempotent.
    """
    stops_with_coordinates = feed["stops.txt"].dropna(subset=["stop_lon", "stop_lat"])
    stops = materialize(_deduplicate_by_key(stops_with_coordinates, "stop_id"))
    routes = _semi_join(feed["routes.txt"], feed["agency.txt"], "agency_id")
    matched_trips = _semi_join(feed["trips.txt"], routes, "route_id")
    matched_trips = _semi_join(matched_trips, feed["calendar_dates.txt"], "service_id")
    trips = materialize(_deduplicate_by_key(matched_trips, "trip_id"))

    arrival, departure = (
        parse_time_seconds(col(f"{event}_time")) for event in ("arrival", "departure")
    )
    parseable_stop_times = feed["stop_times.txt"].where(
        arrival.isNotNull() & departure.isNotNull()
    )
    valid_stop_times = _semi_join(
        _semi_join(parseable_stop_times, stops, "stop_id"), trips, "trip_id"
    )
    valid_stop_times = repartition_by_row_count(
        valid_stop_times, "trip_id", feed["stop_times.txt"].count()
    )
    stop_times = materialize(
        _deduplicate_by_key(valid_stop_times, "trip_id", "stop_sequence")
    )
    multi_stop_trips = stop_times.groupBy("trip_id").count().where(col("count") > 1)
    trips = materialize(_semi_join(trips, multi_stop_trips, "trip_id"))
    stop_times = _semi_join(stop_times, trips, "trip_id")

    routes = _semi_join(routes, trips, "route_id")
    result = {
        **feed,
        "agency.txt": _semi_join(feed["agency.txt"], routes, "agency_id"),
        "calendar_dates.txt": _semi_join(
            feed["calendar_dates.txt"], trips, "service_id"
        ),
        "routes.txt": routes,
        "stops.txt": _filter_used_stops(stops, stop_times),
        "trips.txt": trips,
        "stop_times.txt": stop_times,
    }
    if "shapes.txt" in feed:
        result["shapes.txt"] = _semi_join(feed["shapes.txt"], trips, "shape_id")
    return result


def summarize_removals(original: Feed, cleaned: Feed) -> DataFrame:
    """Count ``removed_rows`` and ``kept_rows`` for each file and ``entity_id`` with removals."""
    entity_rows = union_by_name(
        feed[name]
        .select(lit(name), ENTITY_IDS[name], lit(is_cleaned))
        .toDF("file", "id", "kept")
        for feed, is_cleaned in ((original, False), (cleaned, True))
        for name in feed.keys() & ENTITY_IDS.keys()
    )
    original_count = count_if(~col("kept"))
    cleaned_count = count_if("kept")
    return (
        entity_rows.groupBy(
            col("file").alias("file_name"), col("id").alias("entity_id")
        )
        .agg(
            (original_count - cleaned_count).alias("removed_rows"),
            cleaned_count.alias("kept_rows"),
        )
        .where(col("removed_rows") > 0)
    )


def _semi_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    distinct_keys = with_partitioning_barrier(lookup.select(join_key).distinct())
    return df.join(hint_lookup_join(distinct_keys), join_key, "semi").select(df.columns)


def _deduplicate_by_key(df: DataFrame, *key: str) -> DataFrame:
    return first_per_key(df, key, *df.columns)


def _filter_used_stops(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Keep stops referenced by ``stop_times`` or as the parent station of a retained stop."""

    def build_flag_lookup(
        df: DataFrame, column: str, join_key: str, flag_column: str
    ) -> DataFrame:
        return with_partitioning_barrier(
            df.select(
                col(column).alias(join_key), lit(True).alias(flag_column)
            ).distinct()
        )

    def flag_parents(df: DataFrame) -> DataFrame:
        parents = build_flag_lookup(df, "parent_station", "stop_id", "is_parent")
        return df.drop("is_parent").join(parents, "stop_id", "left")

    is_unused = col("is_served").isNull() & col("is_parent").isNull()
    flagged_stops = stops.join(
        build_flag_lookup(stop_times, "stop_id", "stop_id", "is_served"),
        "stop_id",
        "left",
    )
    used_stops = iterate_until_converged(
        flag_parents(flagged_stops),
        lambda df: flag_parents(df.where(~is_unused)),
        is_unused,
    )
    return (
        used_stops.join(
            build_flag_lookup(used_stops, "stop_id", "parent_station", "is_there"),
            "parent_station",
            "left",
        )
        .withColumn("parent_station", when(col("is_there"), col("parent_station")))
        .select(stops.columns)
    )
