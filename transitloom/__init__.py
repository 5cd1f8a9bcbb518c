"""Spark pipelines that convert raw public-transport timetables into a validated GTFS feed."""

__version__ = "0.1.0"
