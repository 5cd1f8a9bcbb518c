"""Weighted PageRank using power iteration, with one join and one partial aggregation per step.

After each pass of several steps, reduced rank extrapolation combines the iterates to cancel the
slowest-decaying error terms, which saves over half of the steps. Only one row of inner products
is collected to the driver per pass.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.sources.scratch import materialize

_STEPS_PER_PASS = 12
_LAST_ITERATE_COLUMN = f"x{_STEPS_PER_PASS}"


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_lane: int = 100_000,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from ``(a, b, weight)`` edges with positive weights.

    Dangling nodes distribute their score uniformly. This only scales the solution, so the final
    normalization accounts for it. Iteration stops when no score's relative change in a step exceeds
    ``tolerance``. High-degree nodes are salted into buckets of about ``links_per_lane`` edges.

    Every step shuffles the edges, so nodes are encoded as numeric IDs during iteration.
    """
    named_transitions = materialize(
        _build_transitions(nodes, edges, damping, links_per_lane)
    )
    node_names = named_transitions.select(
        explode(array("node", "target")).alias("name")
    ).distinct()
    node_ids = materialize(
        node_names.withColumn("number", monotonically_increasing_id())
    )
    transitions = materialize(
        _remap_column(
            _remap_column(named_transitions, "node", node_ids), "target", node_ids
        )
    )
    scores = _run_power_iteration(transitions, damping, tolerance)
    return _remap_column(scores, "node", node_ids.select("number", "name"))


def _remap_column(df: DataFrame, column: str, pairs: DataFrame) -> DataFrame:
    """Replace the values of ``column`` using the ``(old, new)`` lookup table ``pairs``."""
    joined = df.join(pairs.toDF(column, "partner"), column)
    return joined.withColumn(column, col("partner")).select(df.columns)


def _run_power_iteration(
    transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until the ``score`` of each ``node`` converges."""
    is_salted = not transitions.where(col("lane") > 0).isEmpty()
    state = transitions.where("stays").select("node", "lanes", lit(1.0).alias("x0"))
    use_extrapolation = True
    previous_change = math.inf
    while True:
        for step in range(_STEPS_PER_PASS):
            state = _power_step(state, transitions, step, damping, is_salted)
        state = materialize(state)
        stats = _compute_convergence_stats(state)
        if (stats.worst or 0) <= tolerance:
            return state.select(
                "node", (col(_LAST_ITERATE_COLUMN) / lit(stats.total)).alias("score")
            )

        # Plain iteration is guaranteed to converge at the damping rate; fall back if it is faster.
        use_extrapolation &= stats.change <= previous_change * damping**_STEPS_PER_PASS
        previous_change = stats.change
        estimate = (
            _extrapolate_scores(stats.products)
            if use_extrapolation
            else col(_LAST_ITERATE_COLUMN)
        )
        state = state.select(
            "node", "lanes", greatest(estimate, lit(1 - damping)).alias("x0")
        )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, links_per_lane: int
) -> DataFrame:
    """Compute the damped transition probability from each ``node`` to each ``target``.

    Each node also gets a zero-weight self-loop, flagged ``stays``, which carries its previous
    iterates through a step without a second join.
    """
    edges = edges.withColumnsRenamed({"a": "node", "b": "target"})
    outgoing_totals = with_partitioning_barrier(
        edges.groupBy("node").agg(
            F.sum("weight").alias("total"),
            ceil(count("*") / links_per_lane).alias("lanes"),
        )
    )
    edge_transitions = edges.join(outgoing_totals, "node").select(
        "node",
        pmod(xxhash64("target"), "lanes").alias("lane"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
        lit(False).alias("stays"),
    )
    self_loops = nodes.join(outgoing_totals, "node", "left").select(
        "node",
        lit(0).alias("lane"),
        col("node").alias("target"),
        lit(0.0).alias("share"),
        lit(True).alias("stays"),
        coalesce("lanes", lit(1)).alias("lanes"),
    )
    return edge_transitions.unionByName(self_loops, allowMissingColumns=True)


def _power_step(
    state: DataFrame, transitions: DataFrame, step: int, damping: float, is_salted: bool
) -> DataFrame:
    """Add the iterate ``x<step + 1>`` to a state that has ``x0`` to ``x<step>``.

    Without salting, the join reuses the state's partitioning from the previous step.
    """
    state_columns = ["lanes", *(f"x{i}" for i in range(step + 1))]
    passthrough_aggs = [
        expr(f"max(if(stays, {name}, NULL)) AS {name}") for name in state_columns
    ]
    incoming_score = expr(f"sum(share * x{step})")
    return (
        state.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        .join(transitions.drop("lanes"), ["node", "lane"] if is_salted else ["node"])
        .groupBy(col("target").alias("node"))
        .agg(*passthrough_aggs, (1 - damping + incoming_score).alias(f"x{step + 1}"))
    )


def _compute_convergence_stats(state: DataFrame) -> Row:
    """Compute the magnitude of the last delta and the inner products of all deltas in the pass."""
    deltas = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_PASS)]
    inner_products = (
        f"sum({u} * {v} / {_LAST_ITERATE_COLUMN})"
        for u, v in combinations_with_replacement(deltas, 2)
    )
    return state.selectExpr(
        f"sum({_LAST_ITERATE_COLUMN}) AS total",
        f"sum(abs({deltas[-1]})) AS change",
        f"max(abs({deltas[-1]}) / {_LAST_ITERATE_COLUMN}) AS worst",
        f"array({', '.join(inner_products)}) AS products",
    ).first()


def _extrapolate_scores(inner_products: list[float]) -> Column:
    """Average the iterates using the weights that minimize the norm of their combined deltas."""
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram[np.triu_indices(_STEPS_PER_PASS)] = inner_products
    gram += np.triu(gram, 1).T
    ridge = 1e-14 * np.trace(gram) * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(gram + ridge, np.ones(_STEPS_PER_PASS))
    weights /= weights.sum()
    return sum(
        col(f"x{step}") * float(weight) for step, weight in enumerate(weights, start=1)
    )
