"""Streaming jobs that keep timetable tables up to date.

Each job owns its ``target_dir``. Batches are idempotent: a replayed batch either overwrites its
own partition or contains no files newer than the stored versions. A job can therefore be stopped
and restarted at any point.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from transitloom.operators.archive import records
from transitloom.operators.archive.headers import (
    get_calendar_headers,
    current_calendars,
)
from transitloom.operators.archive.selection import (
    filter_calendar_files,
    get_latest_file_per_group,
)
from transitloom.operators.archive.snapshot import read_groups
from transitloom.plans.indexes import PlanningIndex
from transitloom.plans.maintenance import open_passtime_table
from transitloom.schema import GROUP_KEY, TABLES, VALIDITY, Table
from transitloom.session import run_concurrently
from transitloom.sources.archive import FolderArchive
from transitloom.sources.incremental import BatchTable, KeyedTable
from transitloom.sources.scratch import materialize
from transitloom.sources.storage import join_path
from transitloom.streaming.deliveries import DeliveryStream

_FILE_SCHEMA = "folder string, file_name string"


def index_planning(stream: DeliveryStream, index_dir: str) -> StreamingQuery:
    """Add each batch of planning files to the ``PlanningIndex`` used by imports."""
    index = PlanningIndex(stream.spark, index_dir)
    return stream.for_each_batch(lambda archive, _: index.update(archive), index_dir)


def get_current_dates_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the table of operating dates per subscription, versioned by source calendar."""
    row_schema = f"subscription string, {VALIDITY.ddl}, file_name string"
    stamp_schema = "subscription string, file_name string, created string"
    return KeyedTable(spark, target_dir, row_schema, ["subscription"], stamp_schema)


def follow_calendars(
    stream: DeliveryStream, target_dir: str, as_of: datetime
) -> StreamingQuery:
    """Replace a subscription's dates when a newer calendar arrives that is fresh at ``as_of``."""
    table = get_current_dates_table(stream.spark, target_dir)

    def upsert_calendars(archive: FolderArchive, _: int) -> None:
        stored = table.stamps()
        candidates = get_calendar_headers(archive).select(stored.columns).union(stored)
        updates = materialize(
            current_calendars(candidates, as_of).join(stored, stored.columns, "anti")
        )
        dates = (
            records.read_valid_records(
                filter_calendar_files(archive, updates), VALIDITY
            )
            .join(updates, "file_name")
            .select("subscription", *VALIDITY.columns, "file_name")
        )
        table.replace(updates, dates.distinct())

    return stream.for_each_batch(upsert_calendars, target_dir)


def follow_planning(stream: DeliveryStream, target_dir: str) -> StreamingQuery:
    """Replace a group's passtimes when it arrives in a file whose name sorts later."""
    table = open_passtime_table(stream.spark, target_dir)

    def upsert_groups(archive: FolderArchive, _: int) -> None:
        stored = table.stamps().withColumnRenamed("source_file", "held_file")
        updates = materialize(
            get_latest_file_per_group(records.get_planning_file_groups(archive))
            .join(stored, GROUP_KEY, "left")
            .where(col("held_file").isNull() | (col("source_file") > col("held_file")))
            .drop("held_file")
        )
        table.replace(updates, read_groups(archive, updates))

    return stream.for_each_batch(upsert_groups, target_dir)


def read_current_passtimes(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the table maintained by ``follow_planning``, with the ``source_file`` of each row."""
    table = open_passtime_table(spark, target_dir)
    return table.read().join(table.stamps(), GROUP_KEY, "left")


def get_history_table(spark: SparkSession, target_dir: str, table: Table) -> BatchTable:
    """Return the history of all valid records ingested for ``table``, with source file and line."""
    schema = f"{_FILE_SCHEMA}, line_no bigint, {table.ddl}"
    return BatchTable(spark, join_path(target_dir, table.name), schema)


def get_quarantine_table(spark: SparkSession, target_dir: str) -> BatchTable:
    """Return the table of all invalid records ingested, with their rejection reasons."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in records.QUARANTINE_COLUMNS.items()
    )
    return BatchTable(spark, join_path(target_dir, "quarantine"), schema)


def get_load_report_table(spark: SparkSession, target_dir: str) -> BatchTable:
    """Return the table of loaded and quarantined record counts per ingested file and table."""
    schema = f"{_FILE_SCHEMA}, table_name string, loaded_rows bigint, quarantined_rows bigint"
    return BatchTable(spark, join_path(target_dir, "load_report"), schema)


def ingest(stream: DeliveryStream, target_dir: str) -> StreamingQuery:
    """Append each record to its history table or to the quarantine table, exactly once."""
    spark = stream.spark

    def append_records(archive: FolderArchive, batch_no: int) -> None:
        staged = records.stage_records(archive)
        outputs = [
            (
                get_quarantine_table(spark, target_dir),
                records.get_invalid_records(staged),
            )
        ]
        for table in TABLES:
            df = records.to_typed_table(staged, table).drop("delivery_id")
            outputs.append((get_history_table(spark, target_dir, table), df))
        run_concurrently(
            spark, [partial(target.write, df, batch_no) for target, df in outputs]
        )
        get_load_report_table(spark, target_dir).write(
            _build_load_report(staged), batch_no
        )

    return stream.for_each_batch(append_records, target_dir)


def _build_load_report(staged: DataFrame) -> DataFrame:
    return (
        staged.fillna("", "table_name")
        .groupBy("folder", "file_name", "table_name")
        .agg(
            count_if(records.is_valid_record()).alias("loaded_rows"),
            count_if(~records.is_valid_record()).alias("quarantined_rows"),
        )
    )
