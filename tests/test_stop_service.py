"""Tests that the parallelism of the daily stop service summary scales with timetable size."""

from datetime import timedelta

from tests.support.rows import collect_sorted_rows
from tests.support.small_timetable import make_journey, create_small_timetable
from transitloom.operators.service import stop_service
from transitloom.queries.defaults import SERVICE_DAY


def test_large_group_departures_are_partitioned_by_stop(spark, monkeypatch, capsys):
    monkeypatch.setattr(stop_service, "DATED_ROWS_PER_TASK", 1)
    journey_count = spark.sparkContext.defaultParallelism
    next_day = SERVICE_DAY + timedelta(days=1)
    journeys = [
        make_journey(number, ("a", number), ("b", 9000))
        for number in range(journey_count)
    ]
    journeys.append(make_journey(0, ("a", 3600), ("b", 9000), line="2", level="h"))
    timetable = create_small_timetable(
        spark, journeys, {"g": [SERVICE_DAY, next_day], "h": [next_day]}
    )
    service_df = stop_service.summarize_daily_stop_service(timetable)
    assert collect_sorted_rows(service_df) == [
        ("a", SERVICE_DAY, journey_count, 1, 0, journey_count - 1, journey_count),
        ("a", next_day, journey_count + 1, 2, 0, 3600, journey_count),
    ]

    service_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [
        node for node in plan_nodes if ") Exchange\n" in node and " dep#" in node
    ]
    assert shuffles
    for shuffle in shuffles:
        partitioning = shuffle.partition("hashpartitioning")[2]
        assert "stop_id" in partitioning
        assert f", {2 * journey_count + 1})" in partitioning
