"""Spark session configuration and helpers for partitioning, join hints and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

RECOMMENDED_SETTINGS = {
    # One file, service group or hub can hold a large share of all rows, so split skewed join
    # partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs build many similar plans, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 400_000

_MAX_CONCURRENT_JOBS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("transitloom").config(map=spark_conf).getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes tasks by input bytes, so it would assign a short list of
    large files to a single task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition about ``row_count`` rows by ``key`` to limit per-task sorting and aggregation.

    AQE coalesces shuffle partitions but never adds any, so their size would otherwise grow with
    the input. Each key value must have only a small number of rows.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min_partitions, math.ceil(row_count / ROWS_PER_TASK)), key
    )


def hint_lookup_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the smaller side of a join to avoid sorting the larger side.

    The hint would prevent a broadcast join, so it is only added above the broadcast threshold.
    """
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df if estimated_bytes <= broadcast_threshold else df.hint("shuffle_hash")


def parallelize_items(
    spark: SparkSession, columns: Sequence[str], items: Sequence[Sequence[str]]
) -> DataFrame:
    """Create a DataFrame from a few work items, such as folders, with one row per partition."""
    row = lit([list(item) for item in items])[col("id").cast("int")]
    select_exprs = (row[index].alias(name) for index, name in enumerate(columns))
    return spark.range(len(items), numPartitions=len(items)).select(*select_exprs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Returns results in input order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
