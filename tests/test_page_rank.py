"""Tests that a PageRank iteration minimizes shuffled data."""

import re

from tests.support.rows import assert_same_rows, create_df, collect_sorted_rows
from transitloom.operators.common import page_rank


def test_iteration_shuffles_scores_once_using_integer_node_ids(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_power_step = page_rank._power_step
    states = []

    def power_step_spy(*args):
        states.append(original_power_step(*args))
        return states[-1]

    monkeypatch.setattr(page_rank, "_power_step", power_step_spy)
    nodes = create_df(session, [("a",), ("b",)], "node string")
    edges = create_df(session, [("a", "b", 1)], "a string, b string, weight bigint")
    scores = collect_sorted_rows(page_rank.page_rank(nodes, edges))
    assert_same_rows(scores, [("a", 1 / 2.85), ("b", 1.85 / 2.85)])

    states[1].explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffles
    assert not [columns for columns in shuffles if "x1#" in columns]
    assert dict(states[1].dtypes)["node"] == "bigint"
