"""Queries on the raw deliveries: inventory, freshness, data quality and change history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from transitloom.operators.archive import (
    headers,
    history,
    inspection,
    records,
    selection,
)
from transitloom.operators.archive.resends import find_resent_files
from transitloom.operators.archive.sections import read_section_records
from transitloom.plans.history import rebuild_past_days
from transitloom.plans.importing import QUARANTINE
from transitloom.plans.indexes import index_calendars, index_planning
from transitloom.plans.retention import plan_retention
from transitloom.queries.defaults import (
    AS_OF,
    FIRST_IMPORT_DAY,
    restore_download_folders,
)
from transitloom.schema import GROUP_KEY, LINE, PASSTIME, VALIDITY
from transitloom.sources.archive import CALENDAR, PLANNING, FolderArchive, TableArchive
from transitloom.sources.scratch import materialize, scratch_path
from transitloom.sources.timetable import save_table


def retention_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each archive file as still needed, obsolete or misplaced."""
    folders = restore_download_folders(TableArchive.read(spark, data_dir))
    plan = plan_retention(spark, *folders, as_of, scratch_path(spark, "retention"))
    return plan.select("folder", "file_name", "verdict")


def calendar_index(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest calendar for each subscription, if it is at most three days old."""
    folders = restore_download_folders(
        TableArchive.read(spark, data_dir).in_folder(CALENDAR)
    )
    return index_calendars(
        spark, folders.calendar_dir, as_of, scratch_path(spark, "indexes")
    )


def planning_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning index after replaying earlier runs and incrementally adding new files."""
    index_dir = scratch_path(spark, "indexes")
    folders = restore_download_folders(
        TableArchive.read(spark, data_dir).in_folder(PLANNING), index_dir
    )
    index = index_planning(spark, [folders.planning_dir], index_dir)
    return index.select(*GROUP_KEY, "file_name", "run_no")


def read_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines of the gzip deliveries, with their file name and line position."""
    calendar_dir, planning_dir = restore_download_folders(
        TableArchive.read(spark, data_dir)
    )
    archive = FolderArchive.scan(spark, [calendar_dir], [planning_dir])
    return archive.lines_with("folder", "file_name").withColumnRenamed(
        "line_no", "line_position"
    )


def delivery_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delivery's header and size, and whether it is empty, headerless or misplaced."""
    return inspection.build_delivery_catalogue(TableArchive.read(spark, data_dir))


def delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with their subscription, table and column labels, and nulls decoded."""
    return read_section_records(TableArchive.read(spark, data_dir))


def delivery_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that a load would reject, and list their rule violations."""
    validated_records = records.validate_records(TableArchive.read(spark, data_dir))
    invalid_records = records.get_invalid_records(validated_records, "delivery_id")
    quarantine = save_table(
        invalid_records, scratch_path(spark, "rejected"), QUARANTINE
    )
    violations = records.explode_violations(quarantine)
    return violations.select(
        "delivery_id", "line_no", "column_name", "table_name", "rule"
    )


def delivery_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each delivery, distinguishing exact duplicates from conflicts."""
    return inspection.find_duplicate_keys(TableArchive.read(spark, data_dir))


def label_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift for each column layout that senders use."""
    return inspection.detect_schema_drift(TableArchive.read(spark, data_dir))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier file and can be skipped."""
    return find_resent_files(TableArchive.read(spark, data_dir))


def subscription_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report whether each subscription has a fresh calendar and planning for all its groups."""
    archive = TableArchive.read(spark, data_dir)
    calendars = materialize(headers.get_calendar_headers(archive))
    current = headers.current_calendars(calendars, as_of)
    return selection.get_subscription_status(
        archive, calendars, current, records.get_planning_file_groups(archive)
    )


def calendar_index_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_IMPORT_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the calendars selected by each past day's import, showing when subscriptions lapsed."""
    calendars = headers.get_calendar_headers(TableArchive.read(spark, data_dir))
    return headers.get_current_calendars_by_day(calendars, first_day, as_of.date())


def historical_timetable(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_IMPORT_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the journeys planned for each past day, as of the start of that day."""
    archive = TableArchive.read(spark, data_dir)
    target_dir = scratch_path(spark, "history")
    folders = restore_download_folders(archive)
    return rebuild_past_days(
        spark, *folders, first_day, as_of.date(), target_dir, archive.files
    )


def line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each line's number, name and type."""
    planning = TableArchive.read(spark, data_dir).in_folder(PLANNING)
    return history.build_line_history(records.read_valid_records(planning, LINE))


def journey_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journeys that each new version of a group adds, removes, reroutes or retimes."""
    planning = TableArchive.read(spark, data_dir).in_folder(PLANNING)
    passtimes = records.read_valid_records(planning, PASSTIME)
    return history.diff_journey_versions(
        passtimes, records.get_planning_file_groups(planning)
    )


def calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operating dates that each calendar adds or cancels."""
    archive = TableArchive.read(spark, data_dir).in_folder(CALENDAR)
    dates = records.read_valid_records(archive, VALIDITY)
    return history.diff_calendar_dates(dates, headers.get_calendar_headers(archive))
