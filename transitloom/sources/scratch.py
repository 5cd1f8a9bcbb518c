"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics. All tables are stored in one directory that this module creates
for the running application, and nothing outside that directory is ever deleted.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from transitloom.sources.storage import join_path, locate

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) exits."""
    parent_dir = _scope.get() or _get_application_dir(spark)
    return join_path(parent_dir, f"{prefix}-{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_path(spark, scope_dir)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once."""
    return _write_and_reload(
        rows, scratch_path(rows.sparkSession, "table"), *partition_by
    )


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result and delete its intermediate tables.

    Every step is materialized, so its shuffle files are cleaned up as soon as it completes
    instead of accumulating until the next garbage collection.
    """
    return materialize_jobs(spark, [job])


def materialize_jobs(
    spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Like ``materialize_job``, but append the results of one or more jobs to a single table.

    Jobs run sequentially, and each job's intermediate tables are deleted before the next starts.
    """
    path = scratch_path(spark, "outcome")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        for job in jobs:
            with scratch_scope(spark):
                result = job()
                result.write.parquet(path, mode="append")
        return result.sparkSession.read.schema(result.schema).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def iterate_until_converged(
    initial_state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    not_converged: Column,
) -> DataFrame:
    """Apply ``step`` until no row matches ``not_converged``. Only the latest state stays on disk."""
    spark = initial_state.sparkSession
    path = scratch_path(spark, "state")
    state = _write_and_reload(initial_state, path)
    while not state.where(not_converged).isEmpty():
        previous_path = path
        path = scratch_path(spark, "state")
        state = _write_and_reload(step(state), path)
        _delete_scratch_path(spark, previous_path)
    return state


def _write_and_reload(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # In local mode, all tasks run in one process and share Spark's spill directory.
    spill_dirs = spark.conf.get("spark.local.dir", None)
    spill_dirs = spill_dirs or spark._jvm.System.getProperty("java.io.tmpdir")
    return spill_dirs.split(",")[0]


def _get_application_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = join_path(_get_scratch_root(spark), f"transitloom-{uuid4().hex}")
        filesystem, hadoop_path = locate(spark, app_dir)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]


def _delete_scratch_path(spark: SparkSession, managed_path: str) -> None:
    filesystem, hadoop_path = locate(spark, managed_path)
    filesystem.delete(hadoop_path, True)
