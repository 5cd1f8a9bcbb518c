"""Streaming jobs that monitor delivery volume, freshness and latency.

Files can arrive weeks late and must still be counted, so no job sets a watermark. State remains
small without one: a few rows per day, per subscription or per service group.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    least,
    session_window,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from transitloom.functions.clock import DAY, parse_local_timestamp, seconds_between
from transitloom.operators.archive.headers import (
    MAX_CALENDAR_AGE_DAYS,
    get_calendar_headers,
    parse_delivery_headers,
)
from transitloom.operators.archive.records import (
    get_planning_file_groups,
    read_valid_records,
)
from transitloom.operators.archive.selection import filter_calendar_files
from transitloom.schema import GROUP_KEY, SERVICE_GROUP, VALIDITY
from transitloom.sources.archive import CALENDAR, PLANNING, FolderArchive
from transitloom.sources.incremental import KeyedTable
from transitloom.sources.scratch import materialize
from transitloom.streaming.deliveries import DeliveryStream

_WINDOWS_SCHEMA = (
    "folder string, window_start timestamp_ntz, files bigint, line_count bigint, "
    "late_files bigint, max_delay_seconds bigint"
)
_PERIODS_SCHEMA = "subscription string, fresh_from timestamp_ntz, fresh_until timestamp_ntz, calendars bigint"
_WAITS_SCHEMA = (
    f"{SERVICE_GROUP.ddl}, needed_at timestamp_ntz, supplied_at timestamp_ntz"
)


def watch_volume(
    stream: DeliveryStream,
    target_dir: str,
    window: str = "6 hours",
    late_after: int = DAY,
) -> StreamingQuery:
    """Aggregate file counts, line counts and delays per folder and creation-time window."""
    delay = seconds_between(col("created_at"), col("landed_at"))
    metrics = (
        _with_creation_time(
            parse_delivery_headers(stream.as_archive().with_line_counts())
        )
        .groupBy("folder", F.window("created_at", window))
        .agg(
            count("*").alias("files"),
            F.sum("line_count").alias("line_count"),
            count_if(delay > late_after).alias("late_files"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    table = _get_windows_table(stream.spark, target_dir)
    return stream.start(
        metrics,
        lambda batch_df, _: table.upsert(materialize(batch_df)),
        target_dir,
        "update",
    )


def read_delivery_windows(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the latest metrics written by ``watch_volume``."""
    return _get_windows_table(spark, target_dir).read()


def watch_freshness(stream: DeliveryStream, target_dir: str) -> StreamingQuery:
    """Track calendar freshness periods per subscription. A late calendar may merge two periods."""
    periods = (
        _with_creation_time(get_calendar_headers(stream.as_archive()))
        .groupBy(
            "subscription",
            session_window("created_at", f"{24 * MAX_CALENDAR_AGE_DAYS} hours"),
        )
        .agg(count("*").alias("calendars"))
        .select(
            "subscription",
            col("session_window.start").alias("fresh_from"),
            col("session_window.end").alias("fresh_until"),
            "calendars",
        )
    )
    table = _get_periods_table(stream.spark, target_dir)

    def upsert_changed_periods(batch_df: DataFrame, _: int) -> None:
        current = materialize(batch_df)
        changed_keys = materialize(
            current.subtract(table.read()).select("subscription").distinct()
        )
        table.replace(changed_keys, current.join(changed_keys, "subscription", "semi"))

    # Session windows do not support update mode, so the sink detects which subscriptions changed.
    return stream.start(periods, upsert_changed_periods, target_dir, "complete")


def read_calendar_gaps(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the periods written by ``watch_freshness``, each with the gap until the next one."""
    window_spec = Window.partitionBy("subscription").orderBy("fresh_from")
    gap_seconds = seconds_between(
        col("fresh_until"), lead("fresh_from").over(window_spec)
    )
    periods = _get_periods_table(spark, target_dir).read()
    return periods.withColumn("silence_seconds", gap_seconds)


def watch_planning_waits(stream: DeliveryStream, target_dir: str) -> StreamingQuery:
    """Record when each service group first arrived in a calendar file and in a planning file."""
    table = _get_waits_table(stream.spark, target_dir)

    def min_landed_at(folder: str) -> Column:
        return F.min(when(col("folder") == folder, col("landed_at")))

    def upsert_first_arrivals(archive: FolderArchive, _: int) -> None:
        dates = read_valid_records(
            filter_calendar_files(archive, get_calendar_headers(archive)), VALIDITY
        )
        key_columns = [*GROUP_KEY, "delivery_id"]
        first_arrivals = (
            dates.select(key_columns)
            .distinct()
            .union(get_planning_file_groups(archive).select(key_columns))
            .join(archive.files, "delivery_id")
            .groupBy(GROUP_KEY)
            .agg(
                min_landed_at(CALENDAR).alias("dated"),
                min_landed_at(PLANNING).alias("held"),
            )
            .join(table.read(), GROUP_KEY, "left")
            .select(
                *GROUP_KEY,
                least("dated", "needed_at").alias("needed_at"),
                least("held", "supplied_at").alias("supplied_at"),
            )
        )
        table.upsert(materialize(first_arrivals))

    return stream.for_each_batch(upsert_first_arrivals, target_dir)


def read_planning_waits(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return the planning status (ready, late or missing) and wait time of each required group."""
    needed_at = col("needed_at")
    supplied_at = col("supplied_at")
    is_ready = supplied_at <= needed_at
    status = when(is_ready, "ready").when(~is_ready, "late").otherwise("missing")
    wait_seconds = when(is_ready, 0).otherwise(seconds_between(needed_at, supplied_at))
    groups = _get_waits_table(spark, target_dir).read().where(needed_at.isNotNull())
    return groups.withColumns({"status": status, "wait_seconds": wait_seconds})


def _get_windows_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    key_schema = "folder string, window_start timestamp_ntz"
    return KeyedTable(
        spark, target_dir, _WINDOWS_SCHEMA, ["folder", "window_start"], key_schema
    )


def _get_periods_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, target_dir, _PERIODS_SCHEMA, ["subscription"], "subscription string"
    )


def _get_waits_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    return KeyedTable(spark, target_dir, _WAITS_SCHEMA, GROUP_KEY, SERVICE_GROUP.ddl)


def _with_creation_time(headers: DataFrame) -> DataFrame:
    created_at = parse_local_timestamp(col("created"))
    return headers.withColumn("created_at", created_at).dropna(subset="created_at")
