"""Tests for approximation error bounds and model accuracy on held-out data."""

import math
from collections import defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support.rows import collect_sorted_rows, create_timetable
from transitloom.operators.models import run_time, transport_type
from transitloom.schema import LINE, PASSTIME, TIMING_POINT, USER_STOP

ALL_TRANSPORT_TYPES = ("BUS", "TRAM", "METRO", "TRAIN", "BOAT")
HELD_OUT_ROUTE_FILTER = "right(lineplanningnumber, 1) IN ('2', '7')"
VALID_HOPS_SQL = "FROM hops WHERE metres IS NOT NULL AND run_time >= 0"
ESTIMATE_QUERIES = [
    "approx_daily_coverage",
    "approx_run_time_quantiles",
    "run_time_model",
    "transport_type_model",
    "wheelchair_access_model",
    "stop_profile_clusters",
]


def create_tram_and_train_timetable(spark, held_out_delay=0):
    """Create a timetable of slow trams and fast trains, with one single-hop journey per line."""
    rows_by_table = defaultdict(list)
    for line_number in range(60):
        is_train = line_number % 2
        line = {"lineplanningnumber": str(line_number)}
        metres = (4000 if is_train else 300) + 5 * line_number
        seconds = metres // (25 if is_train else 4) + held_out_delay * (
            line_number % 5 == 2
        )
        rows_by_table[LINE].append(
            line | {"transporttype": "TRAIN" if is_train else "TRAM"}
        )
        for stop_order in (0, 1):
            stop = dict.fromkeys(
                ["userstopcode", "timingpointcode"], f"{line_number}-{stop_order}"
            )
            time = str(timedelta(hours=8, seconds=stop_order * seconds))
            times = dict.fromkeys(["targetarrivaltime", "targetdeparturetime"], time)
            position = {"locationx_ew": 1 + stop_order * metres, "locationy_ns": 1}
            rows_by_table[TIMING_POINT].append(stop | position)
            rows_by_table[USER_STOP].append(stop)
            rows_by_table[PASSTIME].append(
                line | stop | times | {"userstopordernumber": stop_order}
            )
    return create_timetable(spark, rows_by_table)


def test_predicts_held_out_run_times_without_label_leakage(spark):
    on_time, delayed = (
        collect_sorted_rows(
            run_time.predict_held_out(
                create_tram_and_train_timetable(spark, delay),
                expr(HELD_OUT_ROUTE_FILTER),
            )
        )
        for delay in (0, 600)
    )
    assert len(on_time) == 12
    assert [row[3] for row in on_time] == pytest.approx(
        [row[2] for row in on_time], rel=0.03
    )
    assert [row[3] for row in delayed] == pytest.approx([row[3] for row in on_time])


def test_classifies_trams_and_trains(spark):
    rows = collect_sorted_rows(
        transport_type.predict_unknown(
            create_tram_and_train_timetable(spark), expr(HELD_OUT_ROUTE_FILTER)
        )
    )
    assert {row[1:] for row in rows} == {("TRAM", "TRAM"), ("TRAIN", "TRAIN")}
