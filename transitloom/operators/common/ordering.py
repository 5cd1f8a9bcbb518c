"""Skew-tolerant window functions that avoid sorting all rows of a key in one task.

The caller supplies a ``block`` expression that is non-decreasing in the sort order and splits a
large key into many small window partitions. Only one or two rows per block are then shuffled to
the task that handles the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Number the rows of each key from 1, sorted by ``block`` and then by ``order_by``.

    Each block is sorted independently and offset by the row count of the preceding blocks. The key
    and block must be non-null, and ``df`` is read twice.
    """
    block_key = [*key, "_block"]
    with_blocks = df.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy(block_key)
        .agg(count("*").alias("_size"))
        .select(
            *block_key,
            coalesce(F.sum("_size").over(preceding_window), lit(0)).alias("_offset")
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(block_key).orderBy(*order_by)
    )
    return (
        with_blocks.withColumn(output_column, block_row_number)
        .join(offsets.hint("merge"), block_key)
        .select(*df.columns, (col("_offset") + col(output_column)).alias(output_column))
    )


def with_adjacent_rows(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    *columns: str
) -> DataFrame:
    """Add ``before`` and ``after`` structs with ``columns`` of the previous and next row per key.

    Lag and lead are computed within each block first, then across the boundary rows of all blocks.
    """
    value = struct(*columns)
    previous_row = col("before")
    next_row = col("after")
    block_window = Window.partitionBy(*key, block).orderBy(*order_by)
    block_if_interior = when(previous_row.isNotNull() & next_row.isNotNull(), block)
    boundary_window = Window.partitionBy(*key, block_if_interior).orderBy(*order_by)
    within_block_columns = {
        "before": lag(value).over(block_window),
        "after": lead(value).over(block_window),
    }
    cross_block_columns = {
        "before": coalesce(previous_row, lag(value).over(boundary_window)),
        "after": coalesce(next_row, lead(value).over(boundary_window)),
    }
    return df.withColumns(within_block_columns).withColumns(cross_block_columns)
