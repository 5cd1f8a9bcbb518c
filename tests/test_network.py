"""Tests that network algorithms match brute-force reference implementations."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, count_distinct

from tests.support import brute_force
from tests.support.rows import assert_same_rows, collect_sorted_rows, create_timetable
from tests.support.small_timetable import make_journey, create_small_timetable
from transitloom.operators.common.graphs import (
    compute_chain_positions,
    connected_components,
)
from transitloom.operators.common.page_rank import page_rank
from transitloom.operators.network import similarity
from transitloom.operators.network.proximity import (
    propose_stations,
    find_walking_transfers,
)
from transitloom.schema import TIMING_POINT

DAY_RIDES_SQL = (
    "SELECT DISTINCT from_place, to_place, dep, arr "
    "FROM all_rides JOIN service_day USING (service_id)"
)


def create_timetable_with_points(spark, positions):
    points = [
        {"timingpointcode": str(i), "locationx_ew": x, "locationy_ns": y}
        for i, (x, y) in enumerate(positions)
    ]
    return create_timetable(spark, {TIMING_POINT: points})


def test_each_long_chain_is_one_connected_component(spark):
    nodes = spark.range(300).toDF("node")
    edges = nodes.selectExpr("node AS a", "node + 3 AS b").where("b < 300")
    components = connected_components(nodes, edges)
    component_stats = components.groupBy("leader").agg(
        count("*"), count_distinct(col("node") % 3)
    )
    assert [row[1:] for row in collect_sorted_rows(component_stats)] == [(100, 1)] * 3


def test_computes_head_and_depth_for_long_chain(spark):
    edges = spark.range(70).selectExpr("id AS node", "nullif(id - 1, -1) AS previous")
    positions = collect_sorted_rows(
        compute_chain_positions(edges), "node", "head", "depth"
    )
    assert positions == [(node, 0, node) for node in range(70)]


def test_page_rank_on_directed_cycle_with_salted_hub_and_dangling_node(spark):
    edges = [(node, (node + 1) % 30, 1) for node in range(30)]
    edges += [(30, node, node + 1) for node in range(9)] + [(5, 31, 1)]
    nodes = spark.range(33).toDF("node")
    scores = page_rank(
        nodes, spark.createDataFrame(edges, ["a", "b", "weight"]), links_per_lane=2
    )
    assert_same_rows(
        collect_sorted_rows(scores),
        brute_force.page_rank(list(range(33)), edges),
        rel=1e-7,
    )


def test_walking_transfers_include_all_pairs_in_tiled_cell(spark):
    dense_points = [(1000 + i % 30, 1000 + i // 30) for i in range(600)]
    assert (
        find_walking_transfers(
            create_timetable_with_points(spark, dense_points)
        ).count()
        == 600 * 599
    )


def test_dense_stations_merge_only_if_closest_points_are_within_radius(spark):
    def make_grid(min_x, min_y):
        return [(min_x + x, min_y + y) for x in range(30) for y in range(30)]

    within_radius = make_grid(1029 + 36, 1029 + 48)
    outside_radius = make_grid(1000, 1000 - 29 - 61)
    stations = propose_stations(
        create_timetable_with_points(
            spark, make_grid(1000, 1000) + within_radius + outside_radius
        )
    )
    assert collect_sorted_rows(stations.select("members").distinct()) == [
        (900,),
        (1800,),
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3)])
def test_overlapping_routes_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 3)
    rng = random.Random(1)
    routes = {
        f"{n:02}": set(rng.sample("abcdefghij", rng.randint(1, 7))) for n in range(70)
    }
    journeys = [
        make_journey(1, *((stop, 0) for stop in stops), line=line)
        for line, stops in routes.items()
    ]
    expected = [
        (
            f"x|{a}",
            f"x|{b}",
            len(stops_a & stops_b),
            len(stops_a & stops_b) / len(stops_a | stops_b),
        )
        for (a, stops_a), (b, stops_b) in combinations(routes.items(), 2)
        if Fraction(len(stops_a & stops_b), len(stops_a | stops_b)) >= threshold
    ]
    actual = similarity.find_overlapping_routes(
        create_small_timetable(spark, journeys), threshold
    )
    assert_same_rows(collect_sorted_rows(actual), expected)
