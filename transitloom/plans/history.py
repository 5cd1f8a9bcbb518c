"""Point-in-time reconstruction of past timetables, e.g. as a baseline for measuring punctuality."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, greatest, lit, to_date

from transitloom.operators.archive import selection
from transitloom.operators.archive.headers import (
    get_calendar_headers,
    get_current_calendars_by_day,
)
from transitloom.operators.archive.records import (
    get_planning_file_groups,
    read_valid_records,
)
from transitloom.operators.archive.snapshot import from_source_files
from transitloom.operators.common.keys import first_per_key
from transitloom.operators.timetable.journeys import aggregate_journeys
from transitloom.schema import GROUP_KEY, JOURNEY_KEY, PASSTIME, VALIDITY
from transitloom.session import run_concurrently
from transitloom.sources.archive import TYPE_PREFIX, Archive, FolderArchive
from transitloom.sources.scratch import materialize, scratch_scope
from transitloom.sources.timetable import save_table

HISTORICAL_TIMETABLE = "historical_timetable"


def rebuild_past_days(
    spark: SparkSession,
    calendar_dir: str,
    planning_dir: str,
    first_day: date,
    last_day: date,
    target_dir: str,
    landing_times: DataFrame | None = None,
    type_prefix: str = TYPE_PREFIX,
) -> DataFrame:
    """Write each day's journeys, partitioned by ``operationdate``, and return the table.

    Each day uses only files that landed before it began, so later files never change its result.
    Landing time defaults to the file's modification time. ``landing_times`` overrides it with a
    ``landed_at`` per ``folder`` and ``file_name``, which is needed once an archive has been copied.
    """
    with scratch_scope(spark):
        archive = FolderArchive.scan(spark, [calendar_dir], [planning_dir], type_prefix)
        if landing_times is not None:
            overrides = landing_times.select(
                "folder", "file_name", col("landed_at").alias("noted")
            )
            files = archive.files.join(overrides, ["folder", "file_name"], "left")
            files = files.withColumn("landed_at", coalesce("noted", "landed_at")).drop(
                "noted"
            )
            archive = FolderArchive(materialize(files), type_prefix=type_prefix)
        journeys = get_point_in_time_journeys(archive, first_day, last_day).hint(
            "rebalance", "operationdate"
        )
        return save_table(journeys, target_dir, HISTORICAL_TIMETABLE, "operationdate")


def get_point_in_time_journeys(
    archive: Archive, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per day and journey, reading each group version only once across all days."""
    inputs = (
        _get_scheduled_groups(archive, first_day, last_day),
        _get_latest_versions_by_day(archive, first_day),
    )
    scheduled_groups, versions = run_concurrently(
        archive.spark, [partial(materialize, df) for df in inputs]
    )
    source_files = materialize(
        scheduled_groups.join(versions, GROUP_KEY)
        .where(col("known_from") <= col("operationdate"))
        .groupBy(*GROUP_KEY, "operationdate")
        .agg(F.max("file_name").alias("source_file"))
    )
    records = read_valid_records(
        selection.filter_planning_files(archive, source_files, "source_file"), PASSTIME
    )
    selected_records = from_source_files(records, source_files).withColumnRenamed(
        "file_name", "source_file"
    )
    # Repartition by journey so that deduplication and aggregation share one shuffle.
    by_journey = selected_records.repartition(*JOURNEY_KEY, "source_file")
    calls = first_per_key(by_journey, [*PASSTIME.key, "source_file"], "line_no")
    return (
        aggregate_journeys(calls, "source_file")
        .join(source_files, [*GROUP_KEY, "source_file"])
        .select(
            "operationdate",
            "trip_id",
            "route_id",
            "source_file",
            "calls",
            col("start").alias("start_seconds"),
            col("end").alias("end_seconds"),
        )
    )


def _get_scheduled_groups(
    archive: Archive, first_day: date, last_day: date
) -> DataFrame:
    """Return the groups scheduled on each ``operationdate`` by the calendars current that day."""
    daily_calendars = get_current_calendars_by_day(
        get_calendar_headers(archive), first_day, last_day
    )
    calendar_files = materialize(
        daily_calendars.select("file_name", col("as_of_date").alias("operationdate"))
    )
    dates = read_valid_records(
        selection.filter_calendar_files(archive, calendar_files), VALIDITY
    )
    return (
        dates.join(calendar_files, calendar_files.columns, "semi")
        .select(VALIDITY.columns)
        .distinct()
    )


def _get_latest_versions_by_day(archive: Archive, first_day: date) -> DataFrame:
    """Return the latest file, by name, for each group and ``known_from`` date."""
    known_from = greatest(date_add(to_date("landed_at"), 1), lit(first_day))
    return (
        get_planning_file_groups(archive)
        .join(
            archive.files.select("delivery_id", known_from.alias("known_from")),
            "delivery_id",
        )
        .groupBy(*GROUP_KEY, "known_from")
        .agg(F.max("file_name").alias("file_name"))
    )
