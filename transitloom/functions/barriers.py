"""Optimizer barriers that prevent plan rewrites where they would hurt performance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, spark_partition_id


def with_inlining_barrier(expr: Column) -> Column:
    """Prevent ``expr`` from being inlined into downstream filters.

    Catalyst inlines an expression into every predicate that references its column, which repeats
    expensive parsing many times per row. It does not push filters into a generator.
    """
    return explode(array(expr))


def with_partitioning_barrier(df: DataFrame) -> DataFrame:
    """Hide any partitioning on the first column from the planner, leaving the rows unchanged.

    Spark reuses the output partitioning of an aggregate or join where it can, which leaves a hot
    key in a single task: adaptive query execution only splits a skewed join that has its own
    shuffle on both inputs and after it. Hiding the partitioning forces those shuffles and adds no
    cost to a broadcast join.
    """
    key_col = df.columns[0]
    return df.withColumn(key_col, with_inlining_barrier(col(key_col)))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block pushdown of downstream filters and semi joins, leaving the rows unchanged.

    A shuffle exchange is only reused if its consumers have identical plans up to it. Catalyst
    pushes nothing past a nondeterministic predicate, even one that is always true.
    """
    return df.where(spark_partition_id() >= 0)
