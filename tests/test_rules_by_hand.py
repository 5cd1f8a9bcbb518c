"""Tie-breaking and boundary tests for the analyses, with manually calculated expected rows."""

import os
from datetime import date, datetime
from zoneinfo import ZoneInfo

from tests.support.rows import collect_sorted_rows
from tests.support.small_archive import (
    make_calendar_file,
    make_passtime_record,
    write_deliveries,
    make_header,
    planning,
    section,
)
from tests.support.small_timetable import make_journey, create_small_timetable
from transitloom.operators.archive import history
from transitloom.operators.archive.headers import get_calendar_headers
from transitloom.operators.archive.records import (
    get_planning_file_groups,
    read_valid_records,
)
from transitloom.operators.gtfs import compaction
from transitloom.operators.service import operator_service, stop_service
from transitloom.operators.service.coverage import compute_grid_coverage
from transitloom.plans.history import rebuild_past_days
from transitloom.queries.defaults import SERVICE_DAY
from transitloom.schema import LINE, PASSTIME, VALIDITY
from transitloom.sources.archive import FolderArchive

DAY = 86_400


def march_dates(*days):
    """Return the given days as dates in March 2024. March 4 is a Monday."""
    return [date(2024, 3, day) for day in days]


def make_two_stop_journey(number, start, seconds=60, **kwargs):
    return make_journey(number, ("a", start), ("b", start + seconds), **kwargs)


def create_archive(spark, root, files):
    calendar_dir, planning_dir = write_deliveries(root, files)
    return FolderArchive.scan(spark, [calendar_dir], [planning_dir])


def test_shared_calendars_require_identical_dates(spark):
    dates = {
        "9": march_dates(4, 5),
        "10": march_dates(5, 4, 4),
        "2": march_dates(4),
        "3": march_dates(4, 5, 6),
    }
    assert collect_sorted_rows(
        compaction.find_shared_calendars(create_small_timetable(spark, [], dates))
    ) == [
        ("x|10", "x|10", 2, 2),
        ("x|2", "x|2", 1, 1),
        ("x|3", "x|3", 1, 3),
        ("x|9", "x|10", 2, 2),
    ]


def test_weekly_calendar_requires_strict_majority_per_weekday(spark):
    # The service runs on two of three Mondays, one of two Tuesdays, and both Wednesdays.
    timetable = create_small_timetable(spark, [], {"g": march_dates(4, 18, 5, 6, 13)})
    assert collect_sorted_rows(compaction.build_weekly_calendar(timetable)) == [
        ("x|g", "1010000", "20240304", "20240318", ["20240305"], ["20240311"])
    ]


def test_frequencies_require_two_equal_headways_and_may_share_endpoints(spark):
    start_times = [0, 600, 1200, 1500, 1800, 2100, 5000, 5000, 5000]
    journeys = [
        make_two_stop_journey(number, start) for number, start in enumerate(start_times)
    ]
    journeys += [
        make_two_stop_journey(20, 2400, seconds=61),
        make_two_stop_journey(21, 2400, relief=1),
    ]
    assert collect_sorted_rows(
        compaction.build_frequencies(create_small_timetable(spark, journeys))
    ) == [
        ("x|1|g|0|0", 0, 1200, 600, 3),
        ("x|1|g|2|0", 1200, 2100, 300, 4),
    ]


def test_next_departures_include_start_time_and_previous_service_day(spark):
    journeys = [
        make_two_stop_journey(1, 599),
        make_two_stop_journey(3, 600),
        make_two_stop_journey(2, DAY + 600),
    ]
    timetable = create_small_timetable(spark, journeys, {"g": march_dates(26, 27, 27)})
    departures_df = stop_service.get_next_departures(
        timetable, datetime(2024, 3, 27, 0, 10)
    )
    assert collect_sorted_rows(
        departures_df, "stop_id", "board_rank", "departs_at", "trip_id", "operationdate"
    ) == [
        ("a", 1, datetime(2024, 3, 27, 0, 10), "x|1|g|2|0", date(2024, 3, 26)),
        ("a", 2, datetime(2024, 3, 27, 0, 10), "x|1|g|3|0", date(2024, 3, 27)),
        ("a", 3, datetime(2024, 3, 28, 0, 10), "x|1|g|2|0", date(2024, 3, 27)),
    ]


def test_peak_hour_window_is_end_exclusive(spark):
    journeys = [
        make_two_stop_journey(1, 100),
        make_two_stop_journey(1, 100, relief=1),
        make_two_stop_journey(2, 3700),
        make_two_stop_journey(3, DAY + 5),
    ]
    journeys.append(make_two_stop_journey(4, 3699, line="2", level="extra"))
    timetable = create_small_timetable(
        spark, journeys, {"g": march_dates(4, 5, 5), "extra": march_dates(5)}
    )
    assert collect_sorted_rows(
        stop_service.summarize_daily_stop_service(timetable)
    ) == [
        ("a", date(2024, 3, 4), 4, 1, 100, DAY + 5, 2),
        ("a", date(2024, 3, 5), 5, 2, 100, DAY + 5, 3),
    ]


def test_back_to_back_journeys_do_not_overlap_and_overnight_journeys_carry_over(spark):
    journeys = [
        make_two_stop_journey(1, 100, 100),
        make_two_stop_journey(2, 200, 100),
        make_two_stop_journey(3, 150, 0),
    ]
    journeys += [make_two_stop_journey(4, DAY - 10, 20)]
    timetable = create_small_timetable(spark, journeys, {"g": march_dates(4, 4)})
    assert collect_sorted_rows(operator_service.compute_fleet_peaks(timetable)) == [
        ("x", date(2024, 3, 4), 1, datetime(2024, 3, 4, 0, 1, 40)),
        ("x", date(2024, 3, 5), 1, datetime(2024, 3, 5)),
    ]
    assert operator_service.expand_journeys_by_date(timetable).count() == len(journeys)


def test_grid_cell_counts_distinct_journeys_within_400_metres_inclusive(spark):
    journeys = [
        make_journey(1, ("a", 0), ("b", 3600), ("c", 3700)),
        make_two_stop_journey(2, DAY, line="2"),
    ]
    positions = {"a": (50, 50), "b": (150, 50), "c": (9000, 50)}
    coverage_df = compute_grid_coverage(
        create_small_timetable(spark, journeys, positions=positions), SERVICE_DAY
    )
    assert collect_sorted_rows(
        coverage_df.where("cell_y = 0 AND (cell_x <= -400 OR cell_x >= 400)")
    ) == [
        (-400, 0, 1, 2, 2, 1, 400.0),
        (400, 0, 2, 2, 2, 2, 300.0),
        (500, 0, 1, 1, 1, 1, 400.0),
    ]


def test_line_history_versions_every_change_including_reverts(spark, tmp_path):
    names_by_file = {
        "1": ["Ring", "ignored"],
        "2": ["Ring"],
        "3": [],
        "4": ["ring"],
        "5": ["Ring"],
    }
    names_by_file |= {"6": [""], "7": ["\\0"]}
    files = {
        f"planning/{file}.gz": [
            make_header("planning"),
            *section(LINE, *(f"A|1|1|{name}||BUS" for name in line_names)),
        ]
        for file, line_names in names_by_file.items()
    }
    versions_df = history.build_line_history(
        read_valid_records(create_archive(spark, tmp_path, files), LINE)
    )
    assert collect_sorted_rows(
        versions_df, "version_no", "linename", "from_file", "to_file", "files"
    ) == [
        (1, "Ring", "1.gz", "4.gz", 2),
        (2, "ring", "4.gz", "5.gz", 1),
        (3, "Ring", "5.gz", "6.gz", 1),
        (4, None, "6.gz", None, 2),
    ]


def test_journey_diff_reports_first_matching_change_type(spark, tmp_path):
    def delay_one_minute(record):
        return record.replace("06:00:00", "06:01:00")

    new_records = [
        make_passtime_record(10, 1).replace("06:00:00", "6:00:00").replace("D1", "D2"),
        delay_one_minute(make_passtime_record(10, 2)),
        delay_one_minute(make_passtime_record(10, 3)).replace("u1", "u2"),
        make_passtime_record(10, 5),
        delay_one_minute(make_passtime_record(10, 1)),
    ]
    files = {
        "planning/a.gz": planning(
            *(make_passtime_record(10, number) for number in (1, 2, 3, 4))
        ),
        "planning/b.gz": planning(*new_records),
    }
    archive = create_archive(spark, tmp_path, files)
    changes_df = history.diff_journey_versions(
        read_valid_records(archive, PASSTIME), get_planning_file_groups(archive)
    )
    assert collect_sorted_rows(changes_df, "trip_id", "change_type", "start_shift") == [
        ("GVB|50|10|2|0", "retimed", 60),
        ("GVB|50|10|3|0", "rerouted", 60),
        ("GVB|50|10|4|0", "removed", None),
        ("GVB|50|10|5|0", "added", None),
    ]


def test_calendar_diff_compares_only_overlapping_date_range(spark, tmp_path):
    def make_march_calendar(created_at, *days):
        return make_calendar_file(
            created_at, *(f"GVB|10|{day}" for day in march_dates(*days))
        )

    files = {
        "calendar/z.gz": make_march_calendar("2024-03-01", 4, 6, 7),
        "calendar/a.gz": make_march_calendar("2024-03-02", 5, 6, 8),
        "calendar/b.gz": make_march_calendar("2024-03-02"),
        "calendar/c.gz": make_march_calendar("2024-03-03", 5, 7),
    }
    archive = create_archive(spark, tmp_path, files)
    changes_df = history.diff_calendar_dates(
        read_valid_records(archive, VALIDITY), get_calendar_headers(archive)
    )
    assert collect_sorted_rows(
        changes_df, "old_file", "new_file", "operationdate", "change_type"
    ) == [
        ("z.gz", "a.gz", date(2024, 3, 5), "added"),
        ("z.gz", "a.gz", date(2024, 3, 7), "cancelled"),
    ]


def test_rebuild_uses_only_files_received_before_each_day_starts(spark, tmp_path):
    validity_records = (f"GVB|10|{day}" for day in march_dates(4, 5, 6, 7, 8))
    deliveries = {
        "calendar/c.gz": (
            "2024-03-04T12:00",
            make_calendar_file("2024-03-04T00:00:00", *validity_records),
        ),
        "planning/b.gz": (
            "2024-03-01T00:00",
            planning(make_passtime_record(10, 1), make_passtime_record(10, 1)),
        ),
        "planning/c.gz": ("2024-03-06T00:00", planning(make_passtime_record(10, 2))),
        "planning/a.gz": ("2024-03-06T12:00", planning(make_passtime_record(10, 3))),
    }
    input_dirs = write_deliveries(
        tmp_path, {name: lines for name, (_, lines) in deliveries.items()}
    )
    session_tz = ZoneInfo(spark.conf.get("spark.sql.session.timeZone"))
    for name, (arrival_time, _) in deliveries.items():
        mtime = (
            datetime.fromisoformat(arrival_time).replace(tzinfo=session_tz).timestamp()
        )
        os.utime(tmp_path / name, (mtime, mtime))
    rebuilt_df = rebuild_past_days(
        spark, *input_dirs, *march_dates(4, 8), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(
        rebuilt_df, "operationdate", "trip_id", "source_file", "calls", "start_seconds"
    ) == [
        (date(2024, 3, 5), "GVB|50|10|1|0", "b.gz", 1, 21_600),
        (date(2024, 3, 6), "GVB|50|10|1|0", "b.gz", 1, 21_600),
        (date(2024, 3, 7), "GVB|50|10|2|0", "c.gz", 1, 21_600),
    ]
