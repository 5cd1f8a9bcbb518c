"""Predict hop run times to repair invalid times and estimate times for new routes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p, upper, when

from transitloom.functions.clock import TIMETABLE_SECONDS, hour_of_day
from transitloom.operators.quality.journey_checks import MAX_SPEED_KMH, speed_kmh
from transitloom.operators.timetable.journeys import (
    get_hops_with_length,
    with_transport_type,
)
from transitloom.schema import ROUTE_KEY
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

_FEATURES = ["log_length", "dataownercode", "mode", "hour"]
_MIN_SPEED_KMH = 1
_IMPLAUSIBLE_WEIGHT = 1e-4


def build_hop_features(timetable: Timetable) -> DataFrame:
    """Build model features for hops with a known length and a non-negative run time."""
    valid_hops = get_hops_with_length(timetable).where(
        col("length").isNotNull() & (col("run_time") >= 0)
    )
    return with_transport_type(valid_hops, timetable).select(
        *ROUTE_KEY,
        "trip_id",
        "hop_no",
        "length",
        "run_time",
        log1p("length").alias("log_length"),
        upper("transporttype").alias("mode"),
        hour_of_day(col("dep")).cast("string").alias("hour"),
    )


def fit(features: DataFrame) -> PipelineModel:
    """Fit log run time by least squares, so operator, type and hour have multiplicative effects.

    Implausible speeds indicate bad stop coordinates or times, so those hops get near-zero weight.
    """
    is_plausible = speed_kmh().between(_MIN_SPEED_KMH, MAX_SPEED_KMH)
    training_columns = {
        "label": log1p("run_time"),
        "weight": when(is_plausible, 1.0).otherwise(_IMPLAUSIBLE_WEIGHT),
    }
    stages = [
        FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=512),
        LinearRegression(solver="normal", regParam=1e-4, weightCol="weight"),
    ]
    return Pipeline(stages=stages).fit(features.withColumns(training_columns))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to ``[0, TIMETABLE_SECONDS]``."""
    seconds = least(greatest(expm1("prediction"), lit(0.0)), lit(TIMETABLE_SECONDS))
    return model.transform(features).select(
        *features.columns, seconds.alias("predicted_seconds")
    )


def predict_held_out(timetable: Timetable, is_held_out: Column) -> DataFrame:
    """Predict hop run times for the held-out routes after training on all other routes."""
    features = materialize(build_hop_features(timetable))
    training_data = features.where(~is_held_out)
    if training_data.isEmpty():
        predictions = training_data.withColumn("predicted_seconds", lit(0.0))
    else:
        predictions = predict(fit(training_data), features.where(is_held_out))
    return predictions.select(
        "trip_id",
        "hop_no",
        col("run_time").alias("actual_seconds"),
        "predicted_seconds",
    )
