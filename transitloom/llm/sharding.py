"""Shard documents by vector bin packing, balancing bytes, tokens and rows at the same time.

Groups are assigned largest first, each to the shard whose residual capacity has the highest dot
product with the group's load (Panigrahy et al., "Heuristics for vector bin packing", 2011). The
heuristic is sequential, so it runs in two stages. Heavy groups, of which only a few hundred fit per
shard, are packed in a single task. The rest are hash-partitioned into lanes of a fixed target size,
and each lane fills its own share of the remaining capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from transitloom.llm.columns import digest, text_or_empty, word_count
from transitloom.llm.documents import DOCUMENT_KEY, Annotated, select_with_document_key
from transitloom.sources.scratch import materialize, materialize_job

ROW_OVERHEAD_BYTES = 16

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
_HEAVY_GROUPS_PER_SHARD = 256
_LANE_GROUPS_PER_SHARD = 128
_FINISHING_GROUPS_PER_SHARD = 3
_SLOT_BLOCKS = 4096


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus a fixed row overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def pack_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the contiguous zero-based position in that shard.

    Rows with the same ``group`` (the text by default) go to the same shard, unless the group
    exceeds a shard's byte capacity, in which case its documents are assigned individually. Bytes
    take priority when the three loads cannot all be balanced. ``tokens`` defaults to the word
    count. Slot order is pseudorandom and independent of the input partitioning.

    A null text or group is treated as empty, and null tokens as 0. Duplicate rows and rows without
    an id each get a slot. A text larger than a shard is not split. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    group = coalesce((col("text") if group is None else group).cast("string"), lit(""))
    tokens = word_count(text_or_empty()) if tokens is None else coalesce(tokens, lit(0))
    doc_sizes = select_with_document_key(
        docs,
        digest(group).alias("group"),
        stored_size().alias("bytes"),
        tokens.alias("tokens"),
    )

    def compute_assignments() -> DataFrame:
        by_document = doc_sizes.withColumn("rows", lit(1)).groupBy(DOCUMENT_KEY)
        loads = materialize(
            by_document.agg(F.min("group").alias("group"), *_load_aggregations())
        )
        capacity = np.array(
            [max(total or 0, 1) for total in loads.agg(*_load_aggregations()).first()]
        )
        capacity = capacity / num_shards
        loads = _split_oversized_groups(loads, capacity[0])
        groups = materialize(loads.groupBy("group").agg(*_load_aggregations()))
        assigned = loads.join(
            _assign_groups_to_shards(groups, num_shards, capacity), "group"
        )
        return _assign_slots(
            materialize(assigned.select(*DOCUMENT_KEY, "rows", "shard"))
        )

    assignments = Annotated.by_table(
        docs, materialize_job(docs.sparkSession, compute_assignments)
    )
    return assignments.with_columns(
        "shard", slot=assignments["slot"] + assignments.copy_number
    )


def write_shards(packed: DataFrame, path: str) -> None:
    """Write the result of ``pack_shards`` as Parquet, partitioned by shard and sorted by slot."""
    packed.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def choose_shards(
    loads: np.ndarray, residual_capacity: np.ndarray, tail_size: int = 0
) -> np.ndarray:
    """Return the shard index for each row of ``loads``, given each shard's residual capacity.

    Both arrays are normalized to a shard's capacity, with bytes in the first column. Loads are
    assigned in descending order of their largest dimension, except that the last ``tail_size`` are
    ordered by bytes. Only shards with enough byte capacity are candidates; if there are none, the
    shard that overflows least is chosen.
    """
    order = np.argsort(-loads.max(axis=1), kind="stable")
    tail = order[max(len(order) - tail_size, 0) :]
    tail[:] = tail[np.argsort(-loads[tail, 0], kind="stable")]
    residual_capacity = residual_capacity.copy()
    shard_ids = np.empty(len(loads), np.int32)
    for index in order:
        load = loads[index]
        fits = residual_capacity[:, 0] >= load[0]
        scores = (
            np.where(fits, residual_capacity @ load, -np.inf)
            if fits.any()
            else residual_capacity[:, 0]
        )
        shard_ids[index] = scores.argmax()
        residual_capacity[shard_ids[index]] -= load
    return shard_ids


def _load_aggregations() -> list[Column]:
    return [F.sum(column).alias(column) for column in _LOAD_COLUMNS]


def _split_oversized_groups(loads: DataFrame, shard_bytes: float) -> DataFrame:
    """Split groups larger than a shard by document. There are fewer such groups than shards."""
    sizes = loads.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    oversized = [
        row["group"] for row in sizes.where(col("bytes") > shard_bytes).collect()
    ]
    per_document_key = concat(
        col("group"), concat_ws(":", *DOCUMENT_KEY).cast("binary")
    )
    group = when(col("group").isin(oversized), per_document_key).otherwise(col("group"))
    return loads.withColumn("group", group)


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, capacity: np.ndarray
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    normalized_loads = {
        column: col(column) / size
        for column, size in zip(_LOAD_COLUMNS, capacity, strict=True)
    }
    groups = groups.withColumns(normalized_loads)
    is_heavy = greatest(*_LOAD_COLUMNS) * _HEAVY_GROUPS_PER_SHARD > 1
    heavy = groups.where(is_heavy)
    light = groups.where(~is_heavy)

    residual_capacity = np.ones((num_shards, len(_LOAD_COLUMNS)))
    heavy = materialize(_pack_lanes(heavy, 1, residual_capacity, fill=False))
    for shard, *used_capacity in (
        heavy.groupBy("shard").agg(*_load_aggregations()).collect()
    ):
        residual_capacity[shard] -= used_capacity

    # Round so that floating-point summation order does not affect the result.
    residual_capacity = np.maximum(residual_capacity.round(9), 1e-9)
    num_lanes = max(1, math.ceil(light.count() / (num_shards * _LANE_GROUPS_PER_SHARD)))
    assigned = heavy.unionByName(
        _pack_lanes(light, num_lanes, residual_capacity, fill=True)
    )
    return assigned.select("group", "shard")


def _pack_lanes(
    groups: DataFrame, num_lanes: int, residual_capacity: np.ndarray, fill: bool
) -> DataFrame:
    """Pack each lane in one task. With ``fill``, scale its capacity to match its total load.

    Otherwise finish by balancing bytes, since a small corpus has no later lanes to do so.
    """
    tail_size = 0 if fill else _FINISHING_GROUPS_PER_SHARD * len(residual_capacity)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        loads = np.column_stack([lane[column].to_numpy() for column in _LOAD_COLUMNS])
        lane_capacity = (
            residual_capacity * loads.sum(axis=0) / residual_capacity.sum(axis=0)
            if fill
            else residual_capacity
        )
        # Break ties differently in each lane so that imbalances do not accumulate in one shard.
        order = np.random.default_rng(lane["lane"][0].as_py()).permutation(
            len(residual_capacity)
        )
        shard_ids = order[choose_shards(loads, lane_capacity[order], tail_size)]
        return lane.append_column("shard", pa.array(shard_ids, pa.int32()))

    bucketed = groups.withColumn("lane", pmod(xxhash64("group"), lit(num_lanes)))
    return bucketed.groupBy("lane").applyInArrow(
        pack_lane, f"{bucketed.schema.toDDL()}, shard int"
    )


def _assign_slots(assigned: DataFrame) -> DataFrame:
    """Return each document's first ``slot``, numbering by block to avoid sorting a whole shard."""

    def row_offset(partition_cols: list[str], order_cols: list[str]) -> Column:
        return F.sum("rows").over(
            Window.partitionBy(partition_cols).orderBy(order_cols)
        ) - col("rows")

    block_key = ["shard", "block"]
    bucketed = assigned.withColumn(
        "block", pmod(xxhash64(*DOCUMENT_KEY), lit(_SLOT_BLOCKS))
    )
    sizes = bucketed.groupBy(block_key).agg(F.sum("rows").alias("rows"))
    offsets = sizes.select(*block_key, row_offset(["shard"], ["block"]).alias("start"))
    numbered = bucketed.withColumn("slot", row_offset(block_key, DOCUMENT_KEY)).join(
        offsets, block_key
    )
    return numbered.select(
        *DOCUMENT_KEY, "shard", (col("start") + col("slot")).alias("slot")
    )
