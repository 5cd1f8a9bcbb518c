"""Stop-level and town-level service metrics.

Departures are never exploded across all their dates, and are aggregated to one row per second
before any window. Even at a hub, the row count is bounded by the number of seconds in a timetable.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    row_number,
    shiftright,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from transitloom.functions.barriers import with_inlining_barrier
from transitloom.functions.clock import (
    HOUR,
    TIMETABLE_SECONDS,
    first_date_not_before,
    add_seconds,
)
from transitloom.operators.common.keys import top_n_per_key
from transitloom.operators.gtfs.trips import headsigns
from transitloom.operators.timetable.journeys import (
    collect_dates_by_key,
    get_departures,
    get_operating_dates,
    get_visits_with_places,
    get_visits,
    with_date_count,
)
from transitloom.schema import CALL_ORDER, DESTINATION, GROUP_KEY
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

DATED_ROWS_PER_TASK = 500_000


def get_next_departures(
    timetable: Timetable, start_time: datetime, limit: int = 5
) -> DataFrame:
    """Return the next ``limit`` departures per stop at or after the local ``start_time``.

    Includes overnight runs from the previous operating date. A departure can only qualify if its
    next run is in the stop's top ``limit``, so candidates are selected by next run first and only
    those are exploded across their later dates.
    """
    min_operating_date = (start_time - timedelta(seconds=TIMETABLE_SECONDS)).date()
    active_dates = get_operating_dates(timetable).where(
        col("operationdate") >= min_operating_date
    )
    dates_by_group = collect_dates_by_key(active_dates, GROUP_KEY)

    def select_earliest_departures(df: DataFrame, operation_date: Column) -> DataFrame:
        departs_at = add_seconds(col("operationdate"), col("dep"))
        runs = df.withColumn("operationdate", operation_date).withColumn(
            "departs_at", departs_at
        )
        order_by = ["departs_at", "trip_id", "operationdate", *CALL_ORDER]
        return top_n_per_key(runs, ["stop_id"], order_by, limit, "board_rank")

    upcoming_dates = F.filter("dates", lambda day: day >= col("first_day"))
    upcoming_departures = (
        get_departures(get_visits(timetable))
        .join(dates_by_group, GROUP_KEY)
        .withColumn("first_day", first_date_not_before(start_time, col("dep")))
        .withColumn("dates", with_inlining_barrier(F.slice(upcoming_dates, 1, limit)))
    )
    candidates = select_earliest_departures(
        upcoming_departures, explode(F.slice("dates", 1, 1))
    )
    return (
        select_earliest_departures(candidates, explode("dates"))
        .join(headsigns(timetable), DESTINATION.key, "left")
        .select(
            "stop_id",
            "board_rank",
            "departs_at",
            "trip_id",
            "operationdate",
            "headsign",
        )
    )


def summarize_daily_stop_service(timetable: Timetable) -> DataFrame:
    """Compute departure and route counts, service span and rolling-hour peak per stop and date.

    Dates on which the same groups serve a stop have identical results, and each stop has only a
    few such service patterns. Each is computed once, on its first date, and joined to the rest.

    Dates are joined by group and stop to avoid skew from large groups. Rows are repartitioned
    before the date explode, with the partition count based on the exploded row count.
    """
    departures = materialize(
        get_departures(get_visits(timetable)).select(
            *GROUP_KEY, "stop_id", "route_id", "dep"
        )
    )
    group_stop_key = [*GROUP_KEY, "stop_id"]
    dates_by_group = collect_dates_by_key(get_operating_dates(timetable), GROUP_KEY)
    group_stops = materialize(
        departures.groupBy(group_stop_key).count().join(dates_by_group, GROUP_KEY)
    )
    date_map = materialize(_map_to_representative_dates(group_stops))
    sample_dates = collect_dates_by_key(
        date_map.where(col("operationdate") == col("sample_date")), ["stop_id"]
    )
    group_stop_samples = materialize(
        group_stops.join(
            sample_dates.withColumnRenamed("dates", "samples"), "stop_id"
        ).select(
            *group_stop_key,
            "count",
            array_intersect("samples", "dates").alias("samples"),
        )
    )
    num_partitions = _estimate_task_count(
        group_stop_samples, col("count") * size("samples")
    )
    departures_with_samples = departures.repartition(
        num_partitions, *group_stop_key
    ).join(
        group_stop_samples.drop("count")
        .repartition(num_partitions, *group_stop_key)
        .hint("merge"),
        group_stop_key,
    )
    sample_date_columns = {"sample_date": explode("samples")}
    stop_day_key = ["stop_id", "sample_date"]

    # Subtracting two running totals takes linear time; a sliding frame is recomputed for every row.
    def running_total(offset: int) -> Column:
        window = Window.partitionBy(stop_day_key).orderBy("dep")
        return F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    by_stop_day = departures_with_samples.withColumns(sample_date_columns).groupBy(
        stop_day_key
    )
    totals = by_stop_day.agg(
        count("*").alias("departures"),
        count_distinct("route_id").alias("routes"),
        F.min("dep").alias("first_dep"),
        F.max("dep").alias("last_dep"),
    )
    peaks = (
        departures_with_samples.repartition(num_partitions, "stop_id", "dep")
        .withColumns(sample_date_columns)
        .groupBy(*stop_day_key, "dep")
        .count()
        .repartition(num_partitions, *stop_day_key)
        .withColumn(
            "in_past_hour", running_total(0) - coalesce(running_total(-HOUR), lit(0))
        )
        .groupBy(stop_day_key)
        .agg(F.max("in_past_hour").alias("peak_hour_departures"))
    )
    return date_map.join(totals.join(peaks, stop_day_key), stop_day_key).drop(
        "sample_date"
    )


def find_busiest_stops(timetable: Timetable, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` stops by number of departures over the whole period.

    Counts are exact, as partial aggregation already limits the shuffle to a row per stop and task.
    """
    group_counts = (
        get_departures(get_visits(timetable)).groupBy(*GROUP_KEY, "stop_id").count()
    )
    order_by = [desc("departures"), "stop_id"]
    busiest_stops = (
        with_date_count(group_counts, timetable)
        .groupBy("stop_id")
        .agg(F.sum(col("count") * col("dates")).alias("departures"))
        .orderBy(order_by)
        .limit(limit)
    )
    rank = row_number().over(Window.orderBy(order_by))
    return busiest_stops.select("stop_id", rank.alias("stop_rank"), "departures")


def summarize_accessibility_by_town(timetable: Timetable) -> DataFrame:
    """Compute each town's share of wheelchair-accessible departures and count stops with none."""
    normalized_town = lower(trim("town")).alias("town")
    group_counts = (
        get_departures(get_visits_with_places(timetable))
        .dropna(subset="town")
        .groupBy(*GROUP_KEY, "town", "stop_id", "wheelchairaccessible")
        .count()
    )
    run_count = col("count") * col("dates")

    def count_runs_with_status(status: str) -> Column:
        return F.sum(
            when(col("wheelchairaccessible") == status, run_count).otherwise(0)
        )

    return (
        with_date_count(group_counts, timetable)
        .groupBy(normalized_town, "stop_id")
        .agg(
            F.sum(run_count).alias("departures"),
            count_runs_with_status("ACCESSIBLE").alias("accessible"),
            count_runs_with_status("NOTACCESSIBLE").alias("not_accessible"),
        )
        .groupBy("town")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("departures", "accessible", "not_accessible")
            ),
            (F.sum("accessible") / F.sum("departures")).alias("accessible_share"),
            count("*").alias("stops"),
            count_if(col("accessible") == 0).alias("stops_without_access"),
        )
    )


def _estimate_task_count(df: DataFrame, fanout: Column) -> int:
    """Estimate the number of tasks needed when each row of ``df`` expands to ``fanout`` rows."""
    required_tasks = math.ceil(
        (df.select(F.sum(fanout)).first()[0] or 0) / DATED_ROWS_PER_TASK
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, required_tasks)


def _map_to_representative_dates(group_stops: DataFrame) -> DataFrame:
    """Map each stop and date to the first date on which the same set of groups serves the stop.

    A hub has too many groups to collect, so the set is fingerprinted by four sums of 32-bit hashes.
    """
    hashes = array(
        *(shiftright(xxhash64(lit(seed), *GROUP_KEY), 32) for seed in range(4))
    )
    fingerprint = struct(*(F.sum(col("hashes")[seed]) for seed in range(4)))
    representative_date = F.min("operationdate").over(
        Window.partitionBy("stop_id", "groups")
    )
    return (
        group_stops.repartition(
            _estimate_task_count(group_stops, size("dates")), "stop_id"
        )
        .withColumn("hashes", hashes)
        .withColumn("operationdate", explode("dates"))
        .groupBy("stop_id", "operationdate")
        .agg(fingerprint.alias("groups"))
        .select("stop_id", "operationdate", representative_date.alias("sample_date"))
    )
