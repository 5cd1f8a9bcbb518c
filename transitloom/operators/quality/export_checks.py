"""Checks for rows dropped or duplicated by the export, and for integrity across feed files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.functions.calls import is_public
from transitloom.functions.ids import route_id
from transitloom.operators.common.keys import union_by_name
from transitloom.operators.gtfs.trips import headsigns, pattern_origins
from transitloom.operators.timetable.journeys import get_user_stops
from transitloom.schema import DESTINATION, PASSTIME, PATTERN_KEY, USER_STOP
from transitloom.session import repartition_by_row_count
from transitloom.sources.feed import Feed
from transitloom.sources.timetable import Timetable

# Constraints on feed IDs. Columns are referenced as file.column.
FOREIGN_KEY_RULES = {
    "unknown_agency": ("routes.agency_id", "agency.agency_id"),
    "unknown_route": ("trips.route_id", "routes.route_id"),
    "unknown_service": ("trips.service_id", "calendar_dates.service_id"),
    "unknown_trip": ("stop_times.trip_id", "trips.trip_id"),
    "unknown_stop": ("stop_times.stop_id", "stops.stop_id"),
    "unknown_parent": ("stops.parent_station", "stops.stop_id"),
}
UNIQUE_RULES = {"repeated_stop": "stops.stop_id", "repeated_trip": "trips.trip_id"}


def audit_export_losses(timetable: Timetable) -> DataFrame:
    """Count each route's calls dropped from the stop times, by reason, and its duplicate rows."""
    passtimes = timetable[PASSTIME]
    origin_counts = (
        pattern_origins(passtimes)
        .groupBy(PATTERN_KEY)
        .agg(F.count("*").alias("origins"))
    )
    outcomes = {
        "infopoints": ~col("public"),
        "no_destination": col("headsign").isNull(),
        "no_user_stop": col("stop_id").isNull(),
        "no_origin": col("origins").isNull(),
        "exported": lit(True),
    }

    def sum_for_outcome(outcome: str, amount: Column) -> Column:
        return F.sum(when(col("outcome") == outcome, amount).otherwise(0))

    calls = col("calls")
    return (
        passtimes.groupBy(
            *PATTERN_KEY, "destinationcode", "userstopcode", is_public().alias("public")
        )
        .agg(F.count("*").alias("calls"))
        .join(with_partitioning_barrier(origin_counts), PATTERN_KEY, "left")
        .join(headsigns(timetable), DESTINATION.key, "left")
        .join(get_user_stops(timetable), USER_STOP.key, "left")
        .withColumn(
            "outcome",
            coalesce(*(when(condition, name) for name, condition in outcomes.items())),
        )
        .groupBy(route_id().alias("route_id"))
        .agg(
            F.sum(calls).alias("calls"),
            *(sum_for_outcome(outcome, calls).alias(outcome) for outcome in outcomes),
            sum_for_outcome("exported", calls * (col("origins") - 1)).alias(
                "extra_rows"
            ),
        )
    )


def find_origin_conflicts(timetable: Timetable) -> DataFrame:
    """Return patterns without exactly one origin, whose stop times get dropped or duplicated."""
    passtimes = timetable[PASSTIME]
    origins = (
        pattern_origins(passtimes)
        .groupBy(PATTERN_KEY)
        .agg(sort_array(collect_list("origin")).alias("origins"))
    )
    return (
        passtimes.groupBy(PATTERN_KEY)
        .agg(
            count_distinct("journeynumber", "fortifyordernumber").alias("journeys"),
            count_if(is_public()).alias("public_calls"),
        )
        .join(origins, PATTERN_KEY, "left")
        .withColumn("origins", coalesce("origins", array()))
        .where(size("origins") != 1)
        .select(*PATTERN_KEY, "origins", "journeys", "public_calls")
    )


def check_feed_integrity(feed: Feed) -> DataFrame:
    """Return foreign key and uniqueness violations as ``(rule, offending_id, row_count)``.

    Each ID is counted across all columns it can appear in, so a single aggregation evaluates
    every rule without joining files.
    """
    id_columns = sorted(
        {column for foreign_key in FOREIGN_KEY_RULES.values() for column in foreign_key}
    )
    stop_sequences = feed["stop_times.txt"].select("trip_id", "stop_sequence")
    duplicate_sequences = (
        repartition_by_row_count(
            stop_sequences.dropna(subset="trip_id"), "trip_id", stop_sequences.count()
        )
        .groupBy("trip_id", "stop_sequence")
        .count()
        .where(col("count") > 1)
        .select(lit("repeats").alias("found_in"), col("trip_id").alias("offending_id"))
    )

    def count_in(column: str) -> Column:
        return count_if(col("found_in") == column)

    stop_time_count = count_in("stop_times.trip_id")
    trip_count = count_in("trips.trip_id")
    violation_counts = {
        **{
            rule: when(count_in(target) == 0, count_in(source))
            for rule, (source, target) in FOREIGN_KEY_RULES.items()
        },
        **{
            rule: when(count_in(column) > 1, count_in(column))
            for rule, column in UNIQUE_RULES.items()
        },
        "repeated_sequence": when(count_in("repeats") > 0, stop_time_count),
        "short_trip": when(stop_time_count < 2, trip_count),
    }
    return (
        _unpivot_ids(feed, id_columns)
        .unionByName(duplicate_sequences)
        .dropna(subset="offending_id")
        .groupBy("offending_id")
        .agg(*(count.alias(rule) for rule, count in violation_counts.items()))
        .unpivot("offending_id", list(violation_counts), "rule", "row_count")
        .where(col("row_count") > 0)
        .select("rule", "offending_id", "row_count")
    )


def _unpivot_ids(feed: Feed, columns: list[str]) -> DataFrame:
    """Unpivot the given columns to one row per value, with the source column in ``found_in``."""
    entries_by_file: dict[str, list[Column]] = {}
    for column in columns:
        file, name = column.split(".")
        entries_by_file.setdefault(f"{file}.txt", []).extend([lit(column), col(name)])
    return union_by_name(
        feed[file].select(
            explode(create_map(entries)).alias("found_in", "offending_id")
        )
        for file, entries in entries_by_file.items()
    )
