"""Queries that train machine learning models on a stored timetable.

The supervised models hold out a fixed fifth of the labelled examples and return them with their
true labels, so that prediction quality can be evaluated on every run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from transitloom.operators.models import (
    run_time,
    stop_profiles,
    transport_type,
    wheelchair_access,
)
from transitloom.sources.timetable import Timetable


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and planned run times for held-out routes."""
    return run_time.predict_held_out(
        Timetable.read(spark, data_dir), _is_held_out_route()
    )


def transport_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each route's transport type from its speeds and stop spacing."""
    return transport_type.predict_unknown(
        Timetable.read(spark, data_dir), _is_held_out_route()
    )


def wheelchair_access_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of wheelchair access for journeys with unknown accessibility."""
    is_held_out = col("journeynumber") % 5 == 0
    return wheelchair_access.predict_unknown(
        Timetable.read(spark, data_dir), is_held_out
    )


def stop_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops by their time-of-day departure profile."""
    return stop_profiles.cluster_stops(Timetable.read(spark, data_dir))


def _is_held_out_route() -> Column:
    return substring("lineplanningnumber", -1, 1).isin("2", "7")
