"""GTFS export queries. Single-file queries write the file as CSV and return it as read back."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transitloom.functions.clock import timestamp_ntz_literal
from transitloom.operators.gtfs import compaction, feed
from transitloom.operators.gtfs.stops import stops
from transitloom.operators.gtfs.trips import stop_times, trips
from transitloom.operators.quality.export_checks import check_feed_integrity
from transitloom.plans.exporting import clean_feed, export_feed
from transitloom.plans.publishing import PublishRequest, publish_feed
from transitloom.plans.releases import ReleaseLog
from transitloom.queries.defaults import (
    AS_OF,
    STALE_AS_OF,
    PUBLICATION,
    restore_download_folders,
    owner_settings,
)
from transitloom.sources.archive import TableArchive
from transitloom.sources.feed import read_feed, read_feed_file, write_feed_file
from transitloom.sources.restore import DeliveryFolders, restore_folders
from transitloom.sources.scratch import scratch_path
from transitloom.sources.timetable import Timetable


def gtfs_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``agency.txt`` with the operators that have a website."""
    timetable = Timetable.read(spark, data_dir)
    settings = owner_settings(spark, data_dir)
    return _round_trip_feed_file(
        feed.agency(timetable, settings, PUBLICATION), "agency.txt"
    )


def gtfs_feed_info(
    spark: SparkSession, data_dir: str, publication: feed.Publication = PUBLICATION
) -> DataFrame:
    """Export ``feed_info.txt`` with the feed's publisher, date range and version."""
    return _round_trip_feed_file(
        feed.feed_info(Timetable.read(spark, data_dir), publication), "feed_info.txt"
    )


def gtfs_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``calendar_dates.txt`` with the operating dates of each service group."""
    return _round_trip_feed_file(
        feed.calendar_dates(Timetable.read(spark, data_dir)), "calendar_dates.txt"
    )


def gtfs_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``routes.txt`` with the lines that have a known transport type."""
    return _round_trip_feed_file(
        feed.routes(Timetable.read(spark, data_dir)), "routes.txt"
    )


def gtfs_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``stops.txt`` with stations and served stops in WGS84 coordinates."""
    return _round_trip_feed_file(stops(Timetable.read(spark, data_dir)), "stops.txt")


def gtfs_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``trips.txt`` with headsign, direction, wheelchair and bicycle codes per journey."""
    timetable = Timetable.read(spark, data_dir)
    settings = owner_settings(spark, data_dir)
    return _round_trip_feed_file(trips(timetable, settings), "trips.txt")


def gtfs_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export public calls with repaired final departures, headsign changes and boarding rules."""
    return _round_trip_feed_file(
        stop_times(Timetable.read(spark, data_dir)), "stop_times.txt"
    )


def gtfs_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored timetable and return the headers and row counts of the seven files."""
    export_report_df = _export(spark, data_dir, scratch_path(spark, "feed"))
    return export_report_df.select("file_name", "header", "row_count")


def gtfs_feed_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored timetable and check the output for duplicate ids and orphan references."""
    feed_dir = scratch_path(spark, "feed")
    _export(spark, data_dir, feed_dir)
    return check_feed_integrity(read_feed(spark, feed_dir))


def archive_to_gtfs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full pipeline from gzip deliveries to GTFS and return row and id counts per file."""
    calendar_dir, planning_dir = restore_download_folders(
        TableArchive.read(spark, data_dir)
    )
    request = PublishRequest(
        calendar_dir=calendar_dir,
        planning_dir=planning_dir,
        as_of=as_of,
        feed_dir=scratch_path(spark, "feed"),
        publication=PUBLICATION,
        work_dir=scratch_path(spark, "work"),
        allow_empty=True,
    )
    release = publish_feed(spark, request, owner_settings(spark, data_dir))
    return release.written.select("file_name", "row_count", "distinct_ids")


def guarded_feed_release(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Simulate four releases to one feed and report each outcome and the resulting live feed.

    The first omits the last day's files and the second includes all files. The last two exercise
    the release guard: the third swaps the input folders and the fourth has only stale calendars.
    """
    archive = TableArchive.read(spark, data_dir)
    settings = owner_settings(spark, data_dir)
    download_dir = scratch_path(spark, "downloads")
    calendar_dir, planning_dir = DeliveryFolders.under(download_dir)
    base_request = PublishRequest(
        calendar_dir=calendar_dir,
        planning_dir=planning_dir,
        as_of=as_of,
        feed_dir=scratch_path(spark, "feed"),
        publication=PUBLICATION,
        work_dir=scratch_path(spark, "work"),
    )
    log = ReleaseLog(spark, base_request.work_dir)
    landed_before_cutoff = col("landed_at") < timestamp_ntz_literal(
        as_of - timedelta(days=1)
    )
    restore_folders(archive.where(landed_before_cutoff), download_dir)
    log.publish(base_request, settings)
    restore_folders(archive.where(~landed_before_cutoff), download_dir)
    log.publish(base_request, settings)
    log.publish(
        replace(base_request, calendar_dir=planning_dir, planning_dir=calendar_dir),
        settings,
    )
    log.publish(replace(base_request, as_of=STALE_AS_OF), settings)
    return log.entries().drop("refusal")


def gtfs_feed_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored timetable, clean the feed until it is consistent and report removals."""
    feed_dir = scratch_path(spark, "feed")
    _export(spark, data_dir, feed_dir)
    return clean_feed(spark, feed_dir, scratch_path(spark, "cleaned"))


def gtfs_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed with shapes and return each shape point with its cumulative distance."""
    feed_dir = scratch_path(spark, "feed")
    _export(spark, data_dir, feed_dir, shapes=True)
    return read_feed(spark, feed_dir)["shapes.txt"]


def gtfs_shared_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with identical operating dates, which can share one service id."""
    return compaction.find_shared_calendars(Timetable.read(spark, data_dir))


def gtfs_weekly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's dates as a weekly pattern with exceptions."""
    return compaction.build_weekly_calendar(Timetable.read(spark, data_dir))


def gtfs_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of identical journeys that run at a constant headway."""
    return compaction.build_frequencies(Timetable.read(spark, data_dir))


def _round_trip_feed_file(df: DataFrame, file_name: str) -> DataFrame:
    feed_dir = scratch_path(df.sparkSession, "feed")
    write_feed_file(df, feed_dir, file_name)
    return read_feed_file(df.sparkSession, feed_dir, file_name)


def _export(
    spark: SparkSession, data_dir: str, feed_dir: str, shapes: bool = False
) -> DataFrame:
    timetable = Timetable.read(spark, data_dir)
    settings = owner_settings(spark, data_dir)
    return export_feed(timetable, settings, feed_dir, PUBLICATION, shapes)
