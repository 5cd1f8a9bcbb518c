"""Tests for incremental tables, their maintenance jobs, and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.support.rows import collect_sorted_rows, create_table_df, create_timetable
from tests.support.small_archive import FILES, write_deliveries
from transitloom.plans import maintenance
from transitloom.schema import PASSTIME, TIMING_POINT
from transitloom.sources.archive import FolderArchive
from transitloom.sources.incremental import BatchTable, KeyedTable
from transitloom.sources.scratch import (
    iterate_until_converged,
    materialize,
    scratch_path,
    scratch_scope,
)


@pytest.fixture
def planning_archive(spark, tmp_path):
    return FolderArchive.scan(
        spark, planning_dirs=[write_deliveries(tmp_path, FILES).planning_dir]
    )


def test_batch_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1), 1)
    table.write(spark.range(1), 1)
    table.stage(spark.range(5), 2)
    assert collect_sorted_rows(table.read()) == [(0, 1)]
    with pytest.raises(ValueError, match="lacks the batches before number 3"):
        table.write(spark.range(1), 3)


def test_keyed_table_replaces_all_rows_per_key_across_full_rewrites(spark, tmp_path):
    row_schema = "k string, v int"
    stamp_schema = "k string, step int"
    table = KeyedTable(
        spark, str(tmp_path), row_schema, ["k"], stamp_schema, rewrite_every=3
    )
    changes = [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"b": [], "c": [5]},
        {"c": [6]},
        {"b": [7, 7]},
    ]
    expected_rows, expected_stamps = {}, {}
    for step, change in enumerate(changes):
        table.replace(
            spark.createDataFrame([(key, step) for key in change], stamp_schema),
            spark.createDataFrame(
                [(key, v) for key in change for v in change[key]], row_schema
            ),
        )
        expected_rows, expected_stamps = (
            expected_rows | change,
            expected_stamps | dict.fromkeys(change, step),
        )
        assert collect_sorted_rows(table.read()) == sorted(
            (key, v) for key in expected_rows for v in expected_rows[key]
        )
        assert dict(collect_sorted_rows(table.stamps())) == expected_stamps


def test_merge_passtimes_is_atomic_and_idempotent(
    spark, tmp_path, planning_archive, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    def read_journey_keys():
        return sorted(
            set(
                collect_sorted_rows(
                    target.read(), "localservicelevelcode", "journeynumber"
                )
            )
        )

    seed_rows = [
        {"dataownercode": "GVB", "localservicelevelcode": level}
        for level in ("10", "40")
    ]
    target = maintenance.open_passtime_table(spark, f"{tmp_path}/table")
    target.seed(create_table_df(spark, PASSTIME, seed_rows))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "finish", fail_commit)
        maintenance.merge_passtimes(planning_archive, target)
    assert read_journey_keys() == [("10", 0), ("40", 0)]

    for expected_changes in (6, 0):
        report_df = maintenance.merge_passtimes(planning_archive, target)
        assert collect_sorted_rows(
            report_df.selectExpr("sum(inserted + updated + deleted)")
        ) == [(expected_changes,)]
        assert read_journey_keys() == [("10", 1), ("20", 2), ("40", 0)]


def test_timing_point_upsert_is_persisted_and_idempotent(
    spark, tmp_path, planning_archive
):
    seed_rows = [
        {"dataownercode": "ALGEMEEN", "timingpointcode": code}
        for code in ("001", "009")
    ]
    target = maintenance.open_timing_point_table(spark, f"{tmp_path}/table")
    target.seed(create_table_df(spark, TIMING_POINT, seed_rows))
    for expected_actions in (
        ["updated", "inserted", "inserted", "unchanged"],
        ["unchanged"] * 4,
    ):
        result_df = maintenance.upsert_latest_timing_points(planning_archive, target)
        assert [
            action for *_, action in collect_sorted_rows(result_df)
        ] == expected_actions
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(
            result_df, *TIMING_POINT.columns
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scope_dir = Path(scratch_path(spark, "probe")).parent
        assert scope_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        converged_df = iterate_until_converged(
            outer_df, lambda df: df.selectExpr("id + 1 AS id"), col("id") < 3
        )
        assert collect_sorted_rows(converged_df) == [(3,), (4,), (5,)]
        assert len(list(scope_dir.iterdir())) == 1
    assert not scope_dir.exists()
    assert outer_df.count() == 3


def test_timetable_write_rejects_overwriting_source(spark, tmp_path):
    timetable = create_timetable(spark, {PASSTIME: [{}]}).write(str(tmp_path))
    with pytest.raises(ValueError, match="would destroy the tables being read"):
        maintenance.expire_service(timetable, date(2024, 4, 1), f"file://{tmp_path}/")
    assert timetable[PASSTIME].count() == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
