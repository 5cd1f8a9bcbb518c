"""Tests for streaming job output with out-of-order files and a replayed micro-batch."""

import os
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.rows import collect_sorted_rows
from tests.support.small_archive import (
    AS_OF,
    make_calendar_file,
    make_passtime_record,
    write_deliveries,
    planning,
)
from transitloom.schema import PASSTIME
from transitloom.streaming import monitors, tables
from transitloom.streaming.deliveries import DeliveryStream, FolderWatcher

EARLY_FILES = {
    "calendar/c1.gz": make_calendar_file("2024-01-24T06:00:00", "GVB|10|2024-02-01"),
    "calendar/c3.gz": make_calendar_file("2024-01-30T06:00:00", "GVB|20|2024-02-03"),
    "calendar/t1.gz": make_calendar_file(
        "2024-01-28T05:00:00", "GVB|30|2024-02-01", subscription="town"
    ),
    "planning/p2.gz": planning(
        make_passtime_record(10, 2), make_passtime_record(40, 2)
    ),
}
# The journey number in p3 is deliberately malformed.
LATE_FILES = {
    "calendar/c2.gz": make_calendar_file("2024-01-27T06:00:00", "GVB|10|2024-02-02"),
    "calendar/c4.gz": make_calendar_file("2024-01-30T06:00:00", "GVB|20|2024-02-04"),
    "calendar/t2.gz": make_calendar_file("2024-01-31T05:00:01", subscription="town"),
    "planning/p1.gz": planning(
        make_passtime_record(10, 1), make_passtime_record(20, 1)
    ),
    "planning/p3.gz": planning(make_passtime_record(40, "three")),
}


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a job runner for both file batches that crashes and restarts after writing the second."""
    target_dir = f"{tmp_path}/target"
    original_start = DeliveryStream.start

    def write_and_stream_files(files, arrival_time):
        calendar_dir, planning_dir = write_deliveries(tmp_path, files)
        for name in files:
            os.utime(tmp_path / name, (arrival_time, arrival_time))
        return FolderWatcher(
            spark, f"{tmp_path}/log", [calendar_dir], [planning_dir]
        ).stream()

    def start_with_failing_sink(stream, df, sink, *options):
        def write_and_crash(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError

        return original_start(stream, df, write_and_crash, *options)

    def run_job(job, delay_seconds=90):
        job(
            write_and_stream_files(EARLY_FILES, 1_710_000_000), target_dir
        ).awaitTermination()
        stream = write_and_stream_files(LATE_FILES, 1_710_000_000 + delay_seconds)
        with monkeypatch.context() as patch:
            patch.setattr(DeliveryStream, "start", start_with_failing_sink)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(stream, target_dir).awaitTermination()
        job(stream, target_dir).awaitTermination()
        return target_dir

    return run_job


def test_only_newer_calendar_replaces_dates_even_when_empty(spark, run_with_a_crash):
    target_dir = run_with_a_crash(partial(tables.follow_calendars, as_of=AS_OF))
    dates_df = tables.get_current_dates_table(spark, target_dir).read()
    assert collect_sorted_rows(dates_df) == [
        ("city", "GVB", "20", date(2024, 2, 3), "c3.gz")
    ]


def test_groups_keep_latest_version_even_when_empty(spark, run_with_a_crash):
    passtimes_df = tables.read_current_passtimes(
        spark, run_with_a_crash(tables.follow_planning)
    )
    assert collect_sorted_rows(
        passtimes_df, "localservicelevelcode", "journeynumber", "source_file"
    ) == [
        ("10", 2, "p2.gz"),
        ("20", 1, "p1.gz"),
    ]


def test_ingest_writes_each_record_exactly_once(spark, run_with_a_crash):
    target_dir = run_with_a_crash(tables.ingest)
    history_df = tables.get_history_table(spark, target_dir, PASSTIME).read()
    quarantine_df = tables.get_quarantine_table(spark, target_dir).read()
    report_df = tables.get_load_report_table(spark, target_dir).read()
    assert collect_sorted_rows(history_df, "journeynumber", "line_no") == [
        (1, 4),
        (1, 5),
        (2, 4),
        (2, 5),
    ]
    assert collect_sorted_rows(quarantine_df, "file_name", "line_text") == [
        ("p3.gz", make_passtime_record(40, "three"))
    ]
    assert collect_sorted_rows(
        report_df.selectExpr("sum(loaded_rows)", "sum(quarantined_rows)")
    ) == [(27, 1)]


def test_planning_waits_report_status_and_duration(spark, run_with_a_crash):
    waits_df = monitors.read_planning_waits(
        spark, run_with_a_crash(monitors.watch_planning_waits)
    )
    assert collect_sorted_rows(
        waits_df, "localservicelevelcode", "status", "wait_seconds"
    ) == [
        ("10", "ready", 0),
        ("20", "late", 90),
        ("30", "missing", None),
    ]


def test_late_files_are_counted_once_in_event_time_window(spark, run_with_a_crash):
    windows_df = monitors.read_delivery_windows(
        spark, run_with_a_crash(monitors.watch_volume)
    )
    assert collect_sorted_rows(
        windows_df.where("files > 1"), "folder", "window_start", "files", "line_count"
    ) == [
        ("calendar", datetime(2024, 1, 30, 6), 2, 18),
        ("planning", datetime(2024, 1, 30, 0), 3, 14),
    ]


def test_late_calendar_merges_freshness_periods_at_72_hour_boundary(
    spark, run_with_a_crash
):
    periods_df = monitors.read_calendar_gaps(
        spark, run_with_a_crash(monitors.watch_freshness)
    )
    assert collect_sorted_rows(periods_df) == [
        ("city", datetime(2024, 1, 24, 6), datetime(2024, 2, 2, 6), 4, None),
        ("town", datetime(2024, 1, 28, 5), datetime(2024, 1, 31, 5), 1, 1),
        (
            "town",
            datetime(2024, 1, 31, 5, 0, 1),
            datetime(2024, 2, 3, 5, 0, 1),
            1,
            None,
        ),
    ]


def test_volume_monitor_writes_only_changed_windows(spark, run_with_a_crash):
    second_batch_df = spark.read.parquet(
        f"{run_with_a_crash(monitors.watch_volume)}/rows/batch_no=2"
    )
    days = [
        start.day for (start,) in collect_sorted_rows(second_batch_df, "window_start")
    ]
    assert days == [27, 30, 30, 31]
