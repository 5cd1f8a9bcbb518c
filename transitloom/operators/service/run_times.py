"""Scheduled run time statistics between consecutive stops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, percentile_approx, when

from transitloom.functions.clock import hour_of_day
from transitloom.operators.timetable.journeys import (
    build_hops,
    get_visits,
    with_transport_type,
)
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def compute_stop_pair_run_times(timetable: Timetable) -> DataFrame:
    """Compute exact run time statistics per stop pair, using a histogram to avoid sorting hops."""
    pair_key = ["from_stop_id", "to_stop_id"]
    histogram = materialize(
        build_hops(get_visits(timetable), "stop_id")
        .where(col("run_time") >= 0)
        .groupBy(
            col("stop_id").alias("from_stop_id"), "to_stop_id", "route_id", "run_time"
        )
        .count()
    )
    totals = histogram.groupBy(pair_key).agg(
        F.sum("count").alias("hops"), count_distinct("route_id").alias("routes")
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("so_far") >= percent * col("total"), col("run_time"))
        )

    pair_window = Window.partitionBy(pair_key)
    statistics = (
        histogram.groupBy(*pair_key, "run_time")
        .agg(F.sum("count").alias("count"))
        .withColumn("so_far", F.sum("count").over(pair_window.orderBy("run_time")))
        .withColumn("total", F.sum("count").over(pair_window))
        .groupBy(pair_key)
        .agg(
            F.min("run_time").alias("min_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("run_time").alias("max_seconds"),
            (F.sum(col("run_time") * col("count")) / F.sum("count")).alias(
                "mean_seconds"
            ),
        )
    )
    return totals.join(statistics, pair_key)


def estimate_run_time_quantiles(
    timetable: Timetable, accuracy: int = 1000
) -> DataFrame:
    """Estimate run time quantiles per transport type and hour.

    The relative rank error is at most ``1 / accuracy``. The groups are few and very large, so
    tasks shuffle mergeable sketches instead of rows.
    """
    approx_quantiles = percentile_approx("run_time", list(QUANTILES.values()), accuracy)
    return (
        with_transport_type(
            build_hops(get_visits(timetable)).where(col("run_time") >= 0), timetable
        )
        .groupBy("transporttype", hour_of_day(col("dep")).alias("hour_of_day"))
        .agg(
            count("*").alias("hops"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
