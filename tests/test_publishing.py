"""End-to-end CLI tests on the small archive, covering feed contents and aborted runs."""

from pathlib import Path
from string import Template

import pyarrow.parquet as pq
import pytest

from tests.support.data_sets import sample_folder
from tests.support.rows import collect_sorted_rows
from tests.support.small_archive import (
    AS_OF,
    FILES,
    make_passtime_record,
    write_deliveries,
    planning,
)
from transitloom.cli import main
from transitloom.plans.releases import ReleaseLog

PUBLISHER_ARGS = [
    "--publisher-name=City",
    "--publisher-url=http://city.example/",
    "--feed-version=v1",
]
AS_OF_ARG = f"--as-of={AS_OF.isoformat()}"
EXPECTED_FEED = {
    "agency.txt": [
        "agency_id,agency_name,agency_url,agency_timezone,agency_lang",
        "GVB,City Transit,http://www.gvb.nl,Europe/Amsterdam,nl",
    ],
    "feed_info.txt": [
        "feed_publisher_name,feed_publisher_url,feed_lang,feed_start_date,feed_end_date,"
        "feed_version",
        "City,http://city.example/,nl,20240201,20240204,v1",
    ],
    "calendar_dates.txt": [
        "service_id,date,exception_type",
        "GVB|10,20240201,1",
        "GVB|20,20240203,1",
        "GVB|30,20240204,1",
    ],
    "routes.txt": [
        "route_id,agency_id,route_short_name,route_long_name,route_type",
        "GVB|50,GVB,50,Ring,1",
        'GVB|7,GVB,7,"",0',
    ],
    "stops.txt": [
        "stop_id,stop_name,stop_lon,stop_lat,location_type,parent_station,wheelchair_boarding,"
        "platform_code",
        "sa_ctr,Centre,4.88943,52.370731,1,,,",
        "001,Café,4.88797,52.369826,0,sa_ctr,0,A",
        "003,North,6.55496,53.218925,0,,0,",
    ],
    "trips.txt": [
        "route_id,service_id,trip_id,trip_headsign,direction_id,wheelchair_accessible,"
        "trip_bikes_allowed",
        "GVB|50,GVB|10,GVB|50|10|1|0,North,0,1,2",
        'GVB|7,GVB|20,GVB|7|20|2|0,"Depot, gate 2",1,0,',
    ],
    "stop_times.txt": [
        "trip_id,arrival_time,departure_time,stop_id,stop_sequence,stop_headsign,timepoint,"
        "pickup_type,drop_off_type",
        "GVB|50|10|1|0,23:50:00,23:50:00,001,1,,1,0,0",
        'GVB|50|10|1|0,24:10:00,24:10:00,003,3,"Depot, gate 2",1,0,0',
        "GVB|7|20|2|0,08:00:00,08:00:00,003,1,,1,2,2",
        "GVB|7|20|2|0,08:30:00,08:31:00,001,2,,0,2,2",
    ],
}


def read_feed_lines(feed_dir: Path) -> dict[str, list[str]]:
    """Return each file's lines, sorting the rows except in stops.txt, whose order is defined."""
    lines_by_file = {}
    for file in feed_dir.iterdir():
        header, *rows = file.read_text(encoding="utf-8").splitlines()
        lines_by_file[file.name] = [
            header,
            *(rows if file.name == "stops.txt" else sorted(rows)),
        ]
    return lines_by_file


@pytest.mark.usefixtures("spark")
def test_publish_writes_expected_feed(tmp_path):
    output_args = [
        f"{tmp_path}/work",
        f"{tmp_path}/feed",
        f"--single-files={tmp_path}/plain",
    ]
    main(
        [
            "publish",
            *write_deliveries(tmp_path, FILES),
            *output_args,
            AS_OF_ARG,
            *PUBLISHER_ARGS,
        ]
    )
    assert read_feed_lines(tmp_path / "plain") == EXPECTED_FEED


@pytest.mark.usefixtures("spark")
def test_skip_infopoints_changes_only_parent_station_position(tmp_path):
    snapshot_dir = f"{tmp_path}/snapshot"
    single_files_dir = tmp_path / "plain"
    main(
        [
            "import",
            *write_deliveries(tmp_path, FILES),
            snapshot_dir,
            AS_OF_ARG,
            "--skip-infopoints",
        ]
    )
    main(
        [
            "export",
            snapshot_dir,
            f"{tmp_path}/feed",
            f"--single-files={single_files_dir}",
            *PUBLISHER_ARGS,
        ]
    )
    header, _, *stops = EXPECTED_FEED["stops.txt"]
    expected_stops = [header, "sa_ctr,Centre,4.88797,52.369826,1,,,", *stops]
    assert read_feed_lines(single_files_dir) == EXPECTED_FEED | {
        "stops.txt": expected_stops
    }


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("command", "result"),
    [
        (f"retention $calendar $planning $out {AS_OF_ARG}", "retention_plan.parquet"),
        (
            f"retention $calendar $planning $out --index-dir=$out {AS_OF_ARG}",
            "planning_index",
        ),
        (f"index-calendars $calendar $out {AS_OF_ARG}", "calendar_index.parquet"),
        ("index-planning $planning $out", "planning_index"),
        ("watch volume $calendar $planning $out", "rows/batch_no=1"),
        ("query gtfs_routes $sample --target-dir=$out", "gtfs_routes.parquet"),
    ],
)
def test_subcommand_writes_output(tmp_path, command, result):
    paths = {name: tmp_path / name for name in ("calendar", "planning", "out")}
    paths["sample"] = sample_folder("sf0.001")
    write_deliveries(tmp_path, FILES)
    main([Template(arg).substitute(paths) for arg in command.split()])
    assert pq.read_table(paths["out"] / result).num_rows > 0


def test_publish_preserves_previous_feed_on_stale_calendars_or_swapped_dirs(
    spark, tmp_path
):
    def publish(*args):
        main(
            [
                "publish",
                *args[:2],
                f"{tmp_path}/work",
                str(feed_dir),
                *args[2:],
                *PUBLISHER_ARGS,
            ]
        )

    def read_feed_bytes():
        return {file: file.read_bytes() for file in feed_dir.rglob("*.csv")}

    input_dirs = write_deliveries(tmp_path, FILES)
    feed_dir = tmp_path / "feed"
    publish(*input_dirs, AS_OF_ARG)
    previous_feed = read_feed_bytes()
    with pytest.raises(SystemExit, match="no calendar is fresh"):
        publish(*input_dirs, "--as-of=2024-06-01")
    with pytest.raises(SystemExit, match="swapped folders"):
        publish(*reversed(input_dirs), AS_OF_ARG)
    assert read_feed_bytes() == previous_feed

    publish(*input_dirs, "--as-of=2024-06-01", "--allow-empty")
    assert collect_sorted_rows(
        ReleaseLog(spark, f"{tmp_path}/work").entries().drop("refusal")
    ) == [
        (1, "published", 1, 0, 1, 1, 2, 4),
        (2, "refused", 0, 0, 0, 0, 2, 4),
        (3, "refused", 0, 3, 0, 0, 2, 4),
        (4, "published", 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.usefixtures("spark")
def test_import_logs_missing_groups_and_subscription_completeness(tmp_path, caplog):
    main(
        [
            "import",
            *write_deliveries(tmp_path, FILES),
            f"{tmp_path}/snapshot",
            AS_OF_ARG,
        ]
    )
    assert {"Missing groups: GVB|30", "Incomplete subscriptions: city"} <= set(
        caplog.messages
    )
    input_dirs = write_deliveries(
        tmp_path, {"planning/p4.gz": planning(make_passtime_record(30, 5))}
    )
    main(["import", *input_dirs, f"{tmp_path}/snapshot", AS_OF_ARG])
    assert "All subscriptions are complete" in caplog.messages
