"""Daily service metrics per operator: dated journeys, volumes, fleet peaks and coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from transitloom.functions.clock import (
    DAY,
    FEED_TIME_ZONE,
    add_seconds,
    service_day_start_utc,
)
from transitloom.operators.timetable.journeys import (
    get_hops_with_length,
    expand_by_operating_date,
    get_operating_dates,
    get_timed_journeys,
    get_visits,
    with_transport_type,
)
from transitloom.schema import GROUP_KEY
from transitloom.sources.timetable import Timetable

# A sketch with 2**14 registers has a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def expand_journeys_by_date(
    timetable: Timetable, time_zone: str = FEED_TIME_ZONE
) -> DataFrame:
    """Return one row per timed journey and operating date, with UTC start and end timestamps."""
    day_start = service_day_start_utc(col("operationdate"), time_zone)
    operating_dates = get_operating_dates(timetable).withColumn("day_start", day_start)
    dated_journeys = get_timed_journeys(timetable).join(operating_dates, GROUP_KEY)
    return dated_journeys.select(
        "trip_id",
        "operationdate",
        "route_id",
        add_seconds(col("day_start"), col("start")).alias("start_utc"),
        add_seconds(col("day_start"), col("end")).alias("end_utc"),
    )


def compute_volume_totals(timetable: Timetable) -> DataFrame:
    """Roll up journey count, vehicle time and distance by operator, transport type and date."""
    journey_lengths = (
        get_hops_with_length(timetable)
        .groupBy("trip_id")
        .agg(F.sum("length").alias("metres"))
    )
    line_totals = (
        get_timed_journeys(timetable)
        .join(journey_lengths, "trip_id", "left")
        .groupBy(*GROUP_KEY, "lineplanningnumber")
        .agg(
            count("*").alias("journeys"),
            F.sum(col("end") - col("start")).alias("vehicle_seconds"),
            coalesce(F.sum("metres") / 1000, lit(0.0)).alias("vehicle_km"),
        )
    )
    dimensions = ["dataownercode", "transporttype", "operationdate"]
    measures = ["journeys", "vehicle_seconds", "vehicle_km"]
    depth = len(dimensions) - bit_count(grouping_id())
    return (
        expand_by_operating_date(with_transport_type(line_totals, timetable), timetable)
        .rollup(dimensions)
        .agg(depth.alias("depth"), *(F.sum(name).alias(name) for name in measures))
        .select("depth", *dimensions, *measures)
    )


def compute_fleet_peaks(timetable: Timetable) -> DataFrame:
    """Return peak concurrent journeys and the earliest peak time per operator and calendar day.

    Journeys are split at midnight, so each day is swept independently with at most one row per second.
    """

    def build_event(second: Column, delta: int) -> Column:
        return struct(second.alias("second"), lit(delta).alias("change"))

    start = col("start")
    end = col("end")
    midnight = col("days_later") * DAY
    days_spanned = sequence((start / DAY).cast("int"), ((end - 1) / DAY).cast("int"))
    events = array(
        build_event(greatest(start - midnight, lit(0)), 1),
        build_event(least(end - midnight, lit(DAY)), -1),
    )
    deltas = (
        get_timed_journeys(timetable)
        .where(start < end)
        .withColumn("days_later", explode(days_spanned))
        .select(*GROUP_KEY, "days_later", inline(events))
    )

    owner_day_key = ["dataownercode", "calendar_day"]
    concurrent_journeys = F.sum("change").over(
        Window.partitionBy(owner_day_key).orderBy("second")
    )
    peak_second = max_by("second", col("under_way") * DAY - col("second"))
    return (
        expand_by_operating_date(deltas, timetable)
        .withColumn("calendar_day", date_add("operationdate", "days_later"))
        .groupBy(*owner_day_key, "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("under_way", concurrent_journeys)
        .groupBy(owner_day_key)
        .agg(
            F.max("under_way").alias("peak_vehicles"),
            add_seconds(col("calendar_day"), peak_second).alias("peak_at"),
        )
    )


def compute_operator_coverage(timetable: Timetable) -> DataFrame:
    """Count distinct stops (approximate) and journeys (exact) over a cube of operator and date.

    Each service group is pre-aggregated to a HyperLogLog sketch and a count before being joined
    to its dates. Journey counts are additive because each journey belongs to exactly one group.
    """
    stop_sketches = (
        get_visits(timetable)
        .groupBy(GROUP_KEY)
        .agg(hll_sketch_agg(xxhash64("stop_id"), _HLL_LG_CONFIG_K).alias("stops"))
    )
    trip_counts = (
        get_visits(timetable)
        .groupBy(GROUP_KEY)
        .agg(count_distinct("trip_id").alias("trips"))
    )
    owner_day_key = ["dataownercode", "operationdate"]
    first_date = F.min("operationdate").over(Window.partitionBy(GROUP_KEY))
    first_date_trips = when(col("operationdate") == first_date, col("trips"))
    scope = lit(["owner_day", "owner", "day", "all"])[grouping_id().cast("int")]
    is_date_rolled_up = grouping("operationdate") == 1
    return (
        stop_sketches.join(trip_counts, GROUP_KEY)
        .join(get_operating_dates(timetable), GROUP_KEY)
        .withColumn("new_trips", first_date_trips)
        .groupBy(owner_day_key)
        .agg(
            hll_union_agg("stops").alias("stops"),
            *(F.sum(name).alias(name) for name in ("trips", "new_trips")),
        )
        .cube(owner_day_key)
        .agg(
            scope.alias("scope"),
            hll_sketch_estimate(hll_union_agg("stops")).alias("stops"),
            when(is_date_rolled_up, F.sum("new_trips"))
            .otherwise(F.sum("trips"))
            .alias("journeys"),
        )
        .select("scope", *owner_day_key, "stops", "journeys")
    )
