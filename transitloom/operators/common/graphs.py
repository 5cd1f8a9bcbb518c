"""Graph algorithms built from joins and aggregations, with a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.sources.scratch import iterate_until_converged, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``leader``, the representative of its connected component.

    ``edges`` has the columns ``a`` and ``b``. In each iteration, every node follows the pointer to
    its minimum-hash neighbour twice and merges into the node it reaches. The graph contracts by a
    constant factor even if it is one long chain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020), and no task holds the full adjacency list of a high-degree node.
    """
    merge_maps = []
    while not (edges := materialize(_deduplicate_edges(edges))).isEmpty():
        min_neighbours = _find_min_neighbours(edges, seed=len(merge_maps))
        merge_maps.append(
            materialize(
                _relabel_merged_nodes(
                    min_neighbours, "leader", with_partitioning_barrier(min_neighbours)
                )
            )
        )
        edges = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "a", merge_maps[-1]), "b", merge_maps[-1]
        )

    # Compose the mappings starting from the last (smallest) one to minimize join sizes.
    while len(merge_maps) > 1:
        last_map = merge_maps.pop()
        merge_maps[-1] = _relabel_merged_nodes(merge_maps[-1], "leader", last_map)
    singletons = nodes.withColumn("leader", col("node"))
    return materialize(
        _relabel_merged_nodes(singletons, "leader", merge_maps[0])
        if merge_maps
        else singletons
    )


def merge_rank(node_column: str, iteration: int = 0) -> Column:
    """Return the hash that ``connected_components`` uses to order nodes in the given iteration."""
    return xxhash64(lit(iteration), node_column)


def compute_chain_positions(edges: DataFrame) -> DataFrame:
    """Compute each node's ``head`` and ``depth`` in chains of ``(node, previous)`` rows.

    Uses pointer jumping, which doubles the distance covered in each iteration. Other columns are
    preserved.
    """
    has_predecessor = col("previous").isNotNull()
    initial_state = edges.withColumns(
        {
            "head": coalesce("previous", "node"),
            "depth": has_predecessor.cast("int"),
            "open": has_predecessor,
        }
    )

    def jump_pointers(state: DataFrame) -> DataFrame:
        ancestor = col("far")
        ancestors = state.select(col("node").alias("head"), struct("*").alias("far"))
        updates = {
            "head": ancestor["head"],
            "depth": col("depth") + ancestor["depth"],
            "open": ancestor["open"],
        }
        return state.join(ancestors, "head").withColumns(updates).drop("far")

    return iterate_until_converged(
        initial_state.drop("previous"), jump_pointers, col("open")
    ).drop("open")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a_is_lower = merge_rank("a", seed) < merge_rank("b", seed)
    min_endpoint = when(a_is_lower, col("a")).otherwise(col("b"))
    return (
        edges.select(
            min_endpoint.alias("lower"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(min_by("lower", merge_rank("lower", seed)).alias("leader"))
    )


def _relabel_merged_nodes(
    df: DataFrame, column: str, merge_map: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader in ``merge_map``, if it has one."""
    lookup = merge_map.select(
        col("node").alias(column), col("leader").alias("_moved_to")
    )
    relabelled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_moved_to", column)
    )
    return relabelled.select(df.columns)
