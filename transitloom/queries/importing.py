"""Queries for full and per-table delivery imports, and for maintaining a stored timetable."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transitloom.functions.ids import composite_id
from transitloom.operators.archive import selection
from transitloom.operators.archive.headers import (
    get_calendar_headers,
    current_calendars,
)
from transitloom.operators.archive.records import (
    get_planning_file_groups,
    read_valid_records,
)
from transitloom.operators.archive.snapshot import CurrentDeliveries
from transitloom.operators.common.keys import union_by_name
from transitloom.operators.timetable.upkeep import service_changes
from transitloom.plans import maintenance
from transitloom.plans.importing import import_deliveries, store_history, store_tables
from transitloom.queries.defaults import (
    AS_OF,
    EARLIER_INDEX_RUNS,
    restore_download_folders,
)
from transitloom.schema import DIMENSIONS, PASSTIME, TIMING_POINT, VALIDITY, Table
from transitloom.sources.archive import Archive, TableArchive
from transitloom.sources.scratch import materialize, scratch_path
from transitloom.sources.timetable import Timetable


def import_file_selection(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the candidate file and the actual source file for each required service group."""
    archive = TableArchive.read(spark, data_dir)
    calendars_df, planning_index_df = _build_indexes(archive, as_of)
    dates_df = read_valid_records(
        selection.filter_calendar_files(archive, calendars_df), VALIDITY
    )
    return selection.select_files(dates_df, planning_index_df)


def import_missing_groups(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return groups with operating dates but no planning, and a subscription that needs each."""
    return selection.missing_groups(
        _find_unplanned_dates(TableArchive.read(spark, data_dir), as_of)
    )


def import_incomplete_subscriptions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return subscriptions with missing planning data and the number of groups affected."""
    unplanned_df = _find_unplanned_dates(TableArchive.read(spark, data_dir), as_of)
    return selection.incomplete_subscriptions(unplanned_df)


def import_validity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Import the deduplicated operating dates from all current deliveries."""
    return _import_tables(spark, data_dir, as_of, [VALIDITY])[0]


def import_passtimes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Import current passtimes, loading each required group in full from one selected delivery."""
    return _import_tables(spark, data_dir, as_of, [PASSTIME])[0]


def import_dimensions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Union the latest row per key of the eight dimension tables, as text to share one schema."""
    dimension_dfs = _import_tables(spark, data_dir, as_of, DIMENSIONS)
    return union_by_name(
        df.select(
            lit(table.section).alias("table_name"),
            composite_id(*table.key).alias("row_key"),
            composite_id(*table.columns).alias("row_text"),
            "source_file",
        )
        for table, df in zip(DIMENSIONS, dimension_dfs, strict=True)
    )


def import_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a full import from gzip files and return loaded and rejected row counts per table."""
    report_df = _import_files(spark, data_dir, as_of, skip_infopoints=False)
    return report_df.select("table_name", "loaded_rows", "unsound_rows")


def import_snapshot_skip_infopoints(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a full import without dummy calls and return loaded and skipped row counts per table."""
    report_df = _import_files(spark, data_dir, as_of, skip_infopoints=True)
    return report_df.select("table_name", "loaded_rows", "skipped_rows")


def import_service_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the routes and upcoming dates whose journey counts an import would change."""
    archive = TableArchive.read(spark, data_dir)
    tables = [PASSTIME, VALIDITY]
    deliveries = CurrentDeliveries.read(
        archive, *_build_indexes(archive, as_of), tables
    )
    imported_timetable = Timetable.of(
        {table: deliveries.merged(table) for table in tables}
    )
    return service_changes(
        Timetable.read(spark, data_dir), imported_timetable, as_of.date()
    )


def load_passtime_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered passtime versions as typed rows with their source file and line."""
    archive = TableArchive.read(spark, data_dir)
    return store_history(archive, PASSTIME, scratch_path(spark, "history"))


def merge_passtime_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into a copy of the stored passtimes by group and return change counts."""
    target = maintenance.open_passtime_table(spark, scratch_path(spark, PASSTIME.name))
    target.seed(Timetable.read(spark, data_dir)[PASSTIME])
    return maintenance.merge_passtimes(TableArchive.read(spark, data_dir), target)


def upsert_timing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivered timing points into a copy of the stored table and return it."""
    target = maintenance.open_timing_point_table(
        spark, scratch_path(spark, TIMING_POINT.name)
    )
    target.seed(Timetable.read(spark, data_dir)[TIMING_POINT])
    return maintenance.upsert_latest_timing_points(
        TableArchive.read(spark, data_dir), target
    )


def prune_unused_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop user stops and timing points with no public calls and report which are retained."""
    return maintenance.prune_stops(
        Timetable.read(spark, data_dir), scratch_path(spark, "pruned")
    )


def expire_past_services(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Expire past service and report the retained and removed dates and calls per group."""
    timetable = Timetable.read(spark, data_dir)
    return maintenance.expire_service(
        timetable, as_of.date(), scratch_path(spark, "trimmed")
    )


def _build_indexes(archive: Archive, as_of: datetime) -> tuple[DataFrame, DataFrame]:
    """Build the calendar and planning indexes, simulating the earlier planning index runs."""
    planning_df = selection.with_run_numbers(
        get_planning_file_groups(archive), archive.files, EARLIER_INDEX_RUNS
    )
    return current_calendars(get_calendar_headers(archive), as_of), planning_df


def _find_unplanned_dates(archive: Archive, as_of: datetime) -> DataFrame:
    calendars_df = materialize(current_calendars(get_calendar_headers(archive), as_of))
    dates_df = read_valid_records(
        selection.filter_calendar_files(archive, calendars_df), VALIDITY
    )
    return selection.find_unplanned_dates(
        dates_df, calendars_df, get_planning_file_groups(archive)
    )


def _import_tables(
    spark: SparkSession, data_dir: str, as_of: datetime, tables: Sequence[Table]
) -> list[DataFrame]:
    archive = TableArchive.read(spark, data_dir)
    return store_tables(
        archive, *_build_indexes(archive, as_of), tables, scratch_path(spark, "tables")
    )


def _import_files(
    spark: SparkSession, data_dir: str, as_of: datetime, skip_infopoints: bool
) -> DataFrame:
    index_dir = scratch_path(spark, "indexes")
    snapshot_dir = scratch_path(spark, "snapshot")
    folders = restore_download_folders(TableArchive.read(spark, data_dir), index_dir)
    return import_deliveries(
        spark,
        *folders,
        as_of,
        snapshot_dir,
        index_dir=index_dir,
        skip_infopoints=skip_infopoints
    )
