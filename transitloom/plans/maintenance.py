"""Jobs that refresh or prune a stored timetable without a full import."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from transitloom.operators.archive.records import (
    get_planning_file_groups,
    read_valid_records,
)
from transitloom.operators.archive.selection import get_latest_file_per_group
from transitloom.operators.archive.snapshot import newest_rows, read_groups
from transitloom.operators.common.keys import union_by_name
from transitloom.operators.timetable import upkeep
from transitloom.schema import (
    GROUP_KEY,
    PASSTIME,
    SERVICE_GROUP,
    TIMING_POINT,
    USER_STOP,
    VALIDITY,
    Table,
)
from transitloom.sources.archive import PLANNING, Archive
from transitloom.sources.incremental import KeyedTable
from transitloom.sources.scratch import materialize
from transitloom.sources.storage import join_path
from transitloom.sources.timetable import STOP_ACCESSIBILITY_COLUMN, Timetable


def open_passtime_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a passtime table that replaces whole groups and tracks each group's ``source_file``."""
    return KeyedTable(
        spark, path, PASSTIME.ddl, GROUP_KEY, f"{SERVICE_GROUP.ddl}, source_file string"
    )


def open_timing_point_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a timing point table that is refreshed with row-level upserts."""
    key_schema = "dataownercode string, timingpointcode string"
    return KeyedTable(spark, path, TIMING_POINT.ddl, TIMING_POINT.key, key_schema)


def merge_passtimes(archive: Archive, target: KeyedTable) -> DataFrame:
    """Replace each group found in ``archive`` with its latest version, regardless of its dates.

    Groups already at that version are neither read nor written. Returns the inserted, updated,
    deleted and unchanged row counts for each stored or delivered group.
    """
    source_files = materialize(
        get_latest_file_per_group(get_planning_file_groups(archive))
    )
    pending_groups = materialize(
        source_files.join(target.stamps(), source_files.columns, "anti")
    )
    previous_passtimes = target.read()
    target.replace(pending_groups, read_groups(archive, pending_groups))
    return upkeep.group_changes(previous_passtimes, target.read(), source_files)


def upsert_latest_timing_points(archive: Archive, target: KeyedTable) -> DataFrame:
    """Upsert the latest delivered version of each timing point into ``target``.

    Returns the resulting table, with each row's ``source_file`` and ``action``.
    """
    updates = newest_rows(
        read_valid_records(archive.in_folder(PLANNING), TIMING_POINT), TIMING_POINT
    )
    merged = materialize(upkeep.upsert_rows(target.read(), updates, TIMING_POINT))
    target.upsert(
        merged.where(col("action") != upkeep.UNCHANGED).select(TIMING_POINT.columns)
    )
    return merged


def refresh_timetable(
    archive: Archive, snapshot: Timetable, live_dir: str
) -> DataFrame:
    """Incrementally update the passtimes and timing points in ``live_dir`` between imports.

    The first run seeds both tables from ``snapshot``. Returns the ``merge_passtimes`` report.
    """
    live_tables = _open_live_tables(archive.spark, live_dir)
    for table, target in live_tables.items():
        target.seed(snapshot[table])
    upsert_latest_timing_points(archive, live_tables[TIMING_POINT])
    return merge_passtimes(archive, live_tables[PASSTIME])


def load_live_timetable(
    spark: SparkSession, snapshot: Timetable, live_dir: str
) -> Timetable:
    """Return the snapshot overlaid with any live tables that ``refresh_timetable`` has written.

    Timing point accessibility comes from the snapshot, because deliveries do not include it.
    """
    targets = _open_live_tables(spark, live_dir).items()
    live_tables = {table: target.read() for table, target in targets if target.exists()}
    if (
        TIMING_POINT in live_tables
        and STOP_ACCESSIBILITY_COLUMN in snapshot[TIMING_POINT].columns
    ):
        accessibility = snapshot[TIMING_POINT].select(
            *TIMING_POINT.key, STOP_ACCESSIBILITY_COLUMN
        )
        live_tables[TIMING_POINT] = live_tables[TIMING_POINT].join(
            accessibility, TIMING_POINT.key, "left"
        )
    return snapshot.replacing(live_tables)


def prune_stops(timetable: Timetable, target_dir: str) -> DataFrame:
    """Write the user stops and timing points in use, and return a ``kept`` flag per input row."""
    tables = (USER_STOP, TIMING_POINT)
    pruned = upkeep.without_unused_stops(timetable).write(target_dir, tables)
    return union_by_name(
        timetable[table]
        .join(
            pruned[table].select(*table.key, lit(True).alias("kept")), table.key, "left"
        )
        .select(lit(table.name), *table.key, col("kept").isNotNull())
        .toDF("table_name", "dataownercode", "code", "kept")
        for table in tables
    )


def expire_service(timetable: Timetable, today: date, target_dir: str) -> DataFrame:
    """Write the unexpired dates and calls, and return kept and deleted row counts per group."""
    tables = {"dates": VALIDITY, "calls": PASSTIME}
    pruned = upkeep.without_past_service(timetable, today).write(
        target_dir, [*tables.values()]
    )
    labelled_rows = union_by_name(
        version[table].select(
            *GROUP_KEY, lit(label).alias("subject"), lit(is_kept).alias("kept")
        )
        for label, table in tables.items()
        for version, is_kept in ((timetable, False), (pruned, True))
    )
    count_columns = []
    for label in tables:
        count_before = count_if((col("subject") == label) & ~col("kept"))
        count_after = count_if((col("subject") == label) & col("kept"))
        count_columns += [
            count_after.alias(f"{label}_kept"),
            (count_before - count_after).alias(f"{label}_deleted"),
        ]
    return labelled_rows.groupBy(GROUP_KEY).agg(*count_columns)


def _open_live_tables(spark: SparkSession, live_dir: str) -> dict[Table, KeyedTable]:
    return {
        PASSTIME: open_passtime_table(spark, join_path(live_dir, PASSTIME.name)),
        TIMING_POINT: open_timing_point_table(
            spark, join_path(live_dir, TIMING_POINT.name)
        ),
    }
