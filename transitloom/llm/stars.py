"""Partition-local graph contraction, so that connected components needs fewer iterations."""

import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from transitloom.operators.common.graphs import merge_rank
from transitloom.sources.scratch import materialize

EDGE_BATCH_SIZE = 200_000


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``(a, b)`` between binary node ids as stars, preserving connected components.

    Union-find runs on each batch of ``EDGE_BATCH_SIZE`` edges. The roots are the nodes that
    ``connected_components`` merges into first, so each star collapses in a single iteration.
    """
    distinct_edges = materialize(edges.distinct())
    num_partitions = max(1, math.ceil(distinct_edges.count() / EDGE_BATCH_SIZE))
    ranked = distinct_edges.select(merge_rank("a"), "a", merge_rank("b"), "b")
    return ranked.coalesce(num_partitions).mapInArrow(
        _contract_edge_batches, "a binary, b binary"
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for edge_batch in batched(rows, EDGE_BATCH_SIZE):
        parents: dict[tuple, tuple] = {}
        for row in edge_batch:
            lower, higher = sorted(
                (_find_root(parents, row[:2]), _find_root(parents, row[2:]))
            )
            parents[higher] = lower
        roots = [_find_root(parents, ranked_node)[1] for ranked_node in parents]
        yield pa.record_batch({"a": roots, "b": [node for _, node in parents]})


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parents[parent]
    return node
