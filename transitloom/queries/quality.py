"""Queries that run data quality checks on a stored timetable and propose repairs."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators.quality import (
    export_checks,
    journey_checks,
    references,
    repairs,
    stop_checks,
)
from transitloom.sources.timetable import Timetable


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that are missing from the referenced table."""
    return references.find_orphans(Timetable.read(spark, data_dir))


def export_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored calls with exported stop times per route, explaining each difference."""
    return export_checks.audit_export_losses(Timetable.read(spark, data_dir))


def pattern_origin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journey patterns whose stop times the export would drop or duplicate."""
    return export_checks.find_origin_conflicts(Timetable.read(spark, data_dir))


def journey_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journeys with invalid stop flags, sequence numbers or times."""
    return journey_checks.find_invalid_journeys(Timetable.read(spark, data_dir))


def implausible_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop pairs with implausibly high speeds, which indicate wrong coordinates or times."""
    return journey_checks.find_speed_violations(Timetable.read(spark, data_dir))


def double_booked_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journey numbers that run more than once on a date because service groups overlap."""
    return journey_checks.find_double_bookings(Timetable.read(spark, data_dir))


def route_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in a route's service."""
    return journey_checks.find_service_gaps(Timetable.read(spark, data_dir))


def platform_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops whose calls have conflicting platforms, making the exported one arbitrary."""
    return stop_checks.find_platform_conflicts(Timetable.read(spark, data_dir))


def station_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's centre and farthest stop to help detect misplaced stops."""
    return stop_checks.compute_area_spread(Timetable.read(spark, data_dir))


def repaired_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unparseable call times, which GTFS consumers would otherwise reject."""
    return repairs.impute_times(Timetable.read(spark, data_dir))


def repaired_stop_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute positions for served stops with missing, swapped or outlier coordinates."""
    return repairs.impute_positions(Timetable.read(spark, data_dir))
