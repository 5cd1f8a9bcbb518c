"""DataFrame unions and skew-tolerant top-N selection per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so each input partition shuffles at most ``n``
    rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, key, order_by, 1, "_rank").drop("_rank")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
