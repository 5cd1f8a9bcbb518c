"""Infer a route's transport type from its hop statistics, so the export need not drop it."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, percentile_approx, when

from transitloom.functions.gtfs import ROUTE_TYPES
from transitloom.operators.timetable.journeys import (
    get_hops_with_length,
    with_transport_type,
)
from transitloom.schema import ROUTE_KEY
from transitloom.sources.scratch import materialize
from transitloom.sources.timetable import Timetable

_TYPES = list(ROUTE_TYPES)
_QUARTILES = [0.25, 0.5, 0.75]
_MEASURES = ("speed", "length", "run_time")
_FEATURES = [
    f"{measure}_q{quartile}" for measure in _MEASURES for quartile in (1, 2, 3)
]


def build_route_features(timetable: Timetable) -> DataFrame:
    """Build quartile features for each route, along with its ``known_type``, if any.

    Quartiles are robust to outliers caused by bad stop coordinates.
    """
    quartiles = (
        percentile_approx(measure, _QUARTILES, 1000)[index]
        for measure in _MEASURES
        for index in range(len(_QUARTILES))
    )
    routes = (
        get_hops_with_length(timetable)
        .where((col("length") > 0) & (col("run_time") > 0))
        .withColumn("speed", col("length") / col("run_time"))
        .groupBy("route_id", *ROUTE_KEY)
        .agg(
            *(
                value.alias(name)
                for value, name in zip(quartiles, _FEATURES, strict=True)
            )
        )
    )
    raw_type = col("transporttype")
    return with_transport_type(routes, timetable).select(
        *routes.columns, when(raw_type.isin(_TYPES), raw_type).alias("known_type")
    )


def fit(features: DataFrame, seed: int = 1) -> PipelineModel:
    """Train a random forest on routes with a ``known_type``."""
    label = array_position(lit(_TYPES), col("known_type")) - 1
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed),
    ]
    return Pipeline(stages=stages).fit(features.withColumn("label", label))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the ``predicted_type`` of each route."""
    predicted_type = get(lit(_TYPES), col("prediction").cast("int"))
    return model.transform(features).select(
        *features.columns, predicted_type.alias("predicted_type")
    )


def predict_unknown(timetable: Timetable, is_held_out: Column) -> DataFrame:
    """Predict the type of unlabelled routes and of routes held out for evaluation."""
    features = materialize(build_route_features(timetable))
    needs_prediction = is_held_out | col("known_type").isNull()
    training_data = features.where(~needs_prediction)
    if training_data.isEmpty():
        predictions = training_data.withColumn("predicted_type", col("known_type"))
    else:
        predictions = predict(fit(training_data), features.where(needs_prediction))
    return predictions.select("route_id", "known_type", "predicted_type")
