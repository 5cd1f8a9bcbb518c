"""Tests for time and position imputation on journeys with synthetic data errors."""

import math

from tests.support.rows import collect_sorted_rows
from tests.support.small_timetable import make_journey, create_small_timetable
from transitloom.operators.quality.repairs import impute_positions, impute_times


def test_extrapolates_times_from_typical_run_time_with_distance_fallback(spark):
    journeys = [
        *(
            make_journey(run_time, ("a", 0), ("b", run_time), ("c", run_time + 60))
            for run_time in (90, 100, 900)
        ),
        make_journey(3, ("a", None), ("b", 5000), ("c", None), ("d", None)),
        make_journey(4, ("a", 1000), ("b", None), ("d", 1400)),
        make_journey(5, ("a", None), ("b", 30)),
        make_journey(6, ("a", None)),
    ]
    positions = {"a": (1000, 1), "b": (1600, 1), "c": (2600, 1), "d": (3400, 1)}
    imputed_df = impute_times(
        create_small_timetable(spark, journeys, positions=positions)
    )
    assert collect_sorted_rows(
        imputed_df, "trip_id", "userstopcode", "arr", "method"
    ) == [
        ("x|1|g|3|0", "a", 4900, "extrapolated"),
        ("x|1|g|3|0", "c", 5060, "extrapolated"),
        ("x|1|g|3|0", "d", 5160, "extrapolated"),
        ("x|1|g|4|0", "b", 1100, "interpolated"),
        ("x|1|g|5|0", "a", 0, "extrapolated"),
        ("x|1|g|6|0", "a", None, "unknown"),
    ]


def test_corrects_misplaced_stops_before_imputing_neighbours(spark):
    stop_sequences = [
        "turned_end a b gap turned c d",
        "a b turned_too sound_end",
        "c d far gap_too gap_again",
        "a between e f",
        "lost",
    ]
    positions = {
        "turned_end": (400_000, 99_000),
        "a": (100_000, 400_000),
        "b": (101_000, 400_000),
        "turned": (400_000, 103_000),
        "c": (104_000, 400_000),
        "d": (105_000, 400_000),
        "turned_too": (401_000, 101_000),
        "sound_end": (101_000, 402_000),
        "far": (250_000, 550_000),
        "e": (200_000, 400_000),
        "f": (201_000, 400_000),
    }
    journeys = [
        make_journey(n, *((stop, 0) for stop in sequence.split()))
        for n, sequence in enumerate(stop_sequences)
    ]
    imputed_df = impute_positions(
        create_small_timetable(spark, journeys, positions=positions)
    )
    assert collect_sorted_rows(
        imputed_df, "stop_id", "fault", "proposed_x", "proposed_y"
    ) == [
        ("between", "unlocated", 100_000, 400_000),
        ("far", "remote", 105_000, 400_000),
        ("gap", "unlocated", 102_000, 400_000),
        ("gap_again", "unlocated", 105_000, 400_000),
        ("gap_too", "unlocated", 105_000, 400_000),
        ("lost", "unlocated", None, None),
        ("turned", "swapped", 103_000, 400_000),
        ("turned_end", "swapped", 99_000, 400_000),
        ("turned_too", "swapped", 101_000, 401_000),
    ]
