"""Default parameters and input helpers for the predefined queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transitloom.functions.clock import HOUR, timestamp_ntz_literal
from transitloom.operators.gtfs.feed import Publication
from transitloom.plans.indexes import PlanningIndex
from transitloom.sources.archive import Archive
from transitloom.sources.restore import DeliveryFolders, restore_folders
from transitloom.sources.scratch import scratch_path
from transitloom.sources.settings import read_owner_settings
from transitloom.sources.timetable import get_table_path

AS_OF = datetime(2024, 3, 25)
STALE_AS_OF = datetime(2024, 5, 1)
FIRST_IMPORT_DAY = date(2024, 3, 5)
EARLIER_INDEX_RUNS = (datetime(2024, 3, 14), datetime(2024, 3, 23))
SERVICE_DAY = date(2024, 3, 26)
MORNING_PEAK = 8 * HOUR
BOARD_TIME = datetime(2024, 3, 27, 0, 10)
PUBLICATION = Publication("Example Transit Data", "http://feed.example/")


def owner_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the owner settings table from ``data_dir``."""
    return read_owner_settings(spark, get_table_path(data_dir, "owner_settings"))


def restore_download_folders(
    archive: Archive, index_dir: str | None = None
) -> DeliveryFolders:
    """Restore the two folders of gzip files that ``archive`` was unpacked from.

    If ``index_dir`` is given, also rebuild the planning index by replaying the earlier runs.
    """
    download_dir = scratch_path(archive.spark, "downloads")
    restored = restore_folders(archive, download_dir)
    if index_dir:
        index = PlanningIndex(archive.spark, index_dir)
        for run_at in EARLIER_INDEX_RUNS:
            index.update(
                restored.where(col("landed_at") < timestamp_ntz_literal(run_at))
            )
    return DeliveryFolders.under(download_dir)
