"""Queries that report on the scheduled service in a stored timetable."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from transitloom.functions.geo import reproject
from transitloom.operators.service import (
    coverage,
    operator_service,
    route_service,
    run_times,
    signs,
    stop_service,
)
from transitloom.plans.exporting import export_dated_journeys
from transitloom.queries.defaults import BOARD_TIME, SERVICE_DAY
from transitloom.schema import TIMING_POINT
from transitloom.sources.scratch import scratch_path
from transitloom.sources.timetable import Timetable


def reproject_timing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each timing point to WGS84 longitude and latitude."""
    points_df = Timetable.read(spark, data_dir)[TIMING_POINT]
    return reproject(points_df, "locationx_ew", "locationy_ns").select(
        *TIMING_POINT.key, "lon", "lat"
    )


def destination_via_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full sign text for each destination, with its via destinations in order."""
    return signs.build_sign_texts(Timetable.read(spark, data_dir))


def dated_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per journey and date with UTC times, handling midnight rollover and DST."""
    return export_dated_journeys(
        Timetable.read(spark, data_dir), scratch_path(spark, "journeys")
    )


def departure_boards(
    spark: SparkSession, data_dir: str, board_time: datetime = BOARD_TIME
) -> DataFrame:
    """Return the next five departures at each stop."""
    return stop_service.get_next_departures(Timetable.read(spark, data_dir), board_time)


def stop_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departures, routes, first and last times and peak hour per stop and day."""
    return stop_service.summarize_daily_stop_service(Timetable.read(spark, data_dir))


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stops by departure count over the whole timetable period."""
    return stop_service.find_busiest_stops(Timetable.read(spark, data_dir))


def town_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wheelchair-accessible service per town and count the stops without any."""
    return stop_service.summarize_accessibility_by_town(Timetable.read(spark, data_dir))


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily service span, headways and expected wait time."""
    return route_service.compute_headways(Timetable.read(spark, data_dir))


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's distinct stop sequences, with the main variant per direction first."""
    return route_service.rank_route_variants(Timetable.read(spark, data_dir))


def hop_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned run time between each pair of consecutive stops."""
    return run_times.compute_stop_pair_run_times(Timetable.read(spark, data_dir))


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate run time quantiles by transport type and hour of day."""
    return run_times.estimate_run_time_quantiles(Timetable.read(spark, data_dir))


def service_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum journeys, vehicle time and km by operator, transport type and day, with subtotals."""
    return operator_service.compute_volume_totals(Timetable.read(spark, data_dir))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of vehicles in service per operator and day."""
    return operator_service.compute_fleet_peaks(Timetable.read(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate served stop and journey counts per operator and day to detect coverage drops."""
    return operator_service.compute_operator_coverage(Timetable.read(spark, data_dir))


def service_coverage_grid(
    spark: SparkSession, data_dir: str, day: date = SERVICE_DAY
) -> DataFrame:
    """Compute a day's service volume within walking distance of each 100-metre grid cell."""
    return coverage.compute_grid_coverage(Timetable.read(spark, data_dir), day)
