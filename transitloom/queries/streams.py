"""Queries that replay a stored archive through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.plans.indexes import PlanningIndex
from transitloom.queries.defaults import AS_OF, restore_download_folders
from transitloom.schema import GROUP_KEY
from transitloom.sources.archive import CALENDAR, PLANNING, Archive, TableArchive
from transitloom.sources.scratch import scratch_path
from transitloom.streaming import monitors, tables
from transitloom.streaming.deliveries import DeliveryStream, FolderWatcher

_REPLAY_BATCHES = 3


def stream_planning_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the planning folder as a stream and return passtime counts per file and group."""
    archive = TableArchive.read(spark, data_dir).in_folder(PLANNING)
    folders = restore_download_folders(archive)
    files_per_batch = archive.files.count() // _REPLAY_BATCHES + 1
    log_dir = scratch_path(spark, "landings")
    index_dir = scratch_path(spark, "indexes")
    watcher = FolderWatcher(spark, log_dir, [], [folders.planning_dir], files_per_batch)
    tables.index_planning(watcher.stream(), index_dir).awaitTermination()
    return (
        PlanningIndex(spark, index_dir)
        .entries()
        .select(*GROUP_KEY, "file_name", "passtime_records")
    )


def stream_current_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subscription's current operating dates, handling out-of-order calendars."""
    stream = _replay(TableArchive.read(spark, data_dir).in_folder(CALENDAR))
    target_dir = scratch_path(spark, "dates")
    tables.follow_calendars(stream, target_dir, AS_OF).awaitTermination()
    return tables.get_current_dates_table(spark, target_dir).read()


def stream_passtime_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed passtimes by replacing whole groups, ignoring older versions."""
    stream = _replay(TableArchive.read(spark, data_dir).in_folder(PLANNING))
    target_dir = scratch_path(spark, "passtimes")
    tables.follow_planning(stream, target_dir).awaitTermination()
    return tables.read_current_passtimes(spark, target_dir)


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records into history and count loaded and quarantined rows per delivery and table."""
    archive = TableArchive.read(spark, data_dir)
    target_dir = scratch_path(spark, "history")
    tables.ingest(_replay(archive), target_dir).awaitTermination()
    report_df = tables.get_load_report_table(spark, target_dir).read()
    return report_df.join(archive.files, ["folder", "file_name"]).select(
        "delivery_id", "table_name", "loaded_rows", "quarantined_rows"
    )


def stream_planning_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each group's first calendar delivery and its planning delivery."""
    stream = _replay(TableArchive.read(spark, data_dir))
    target_dir = scratch_path(spark, "waits")
    monitors.watch_planning_waits(stream, target_dir).awaitTermination()
    return monitors.read_planning_waits(spark, target_dir)


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery volume and latency over six-hour windows of creation time."""
    stream = _replay(TableArchive.read(spark, data_dir))
    target_dir = scratch_path(spark, "volume")
    monitors.watch_volume(stream, target_dir).awaitTermination()
    return monitors.read_delivery_windows(spark, target_dir)


def stream_calendar_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's calendar freshness periods and gaps that would empty its feed."""
    stream = _replay(TableArchive.read(spark, data_dir).in_folder(CALENDAR))
    target_dir = scratch_path(spark, "freshness")
    monitors.watch_freshness(stream, target_dir).awaitTermination()
    return monitors.read_calendar_gaps(spark, target_dir)


def _replay(archive: Archive) -> DeliveryStream:
    return DeliveryStream.replay(
        archive, scratch_path(archive.spark, "downloads"), _REPLAY_BATCHES
    )
