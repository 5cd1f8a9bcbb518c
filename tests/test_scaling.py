"""Tests for query plan properties that matter at scale, with automatic broadcast joins disabled."""

import gzip
import re
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from tests.support.rows import collect_sorted_rows
from tests.support.small_archive import make_passtime_record, write_deliveries, planning
from transitloom.functions.wire import BLOCK_LINES
from transitloom.operators.archive import resends
from transitloom.operators.archive.records import (
    validate_records,
    get_planning_file_groups,
    read_valid_records,
)
from transitloom.operators.common.keys import first_per_key
from transitloom.operators.common.ordering import number_rows, with_adjacent_rows
from transitloom.operators.network import similarity
from transitloom.operators.timetable.journeys import with_date_count
from transitloom.schema import GROUP_KEY, LINE, VALIDITY
from transitloom.sources.archive import FolderArchive, TableArchive
from transitloom.sources.restore import restore_folders
from transitloom.sources.timetable import Timetable

LINES = 50 * BLOCK_LINES


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast off and low AQE thresholds to simulate large inputs."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def one_huge_file(cluster):
    files_df = cluster.range(1).selectExpr(
        "id AS delivery_id", "'planning' AS folder", "'national.gz' AS file_name"
    )
    lines_df = cluster.range(LINES, numPartitions=4).selectExpr(
        f"id DIV {LINES} AS delivery_id",
        "id AS line_no",
        r"CASE id WHEN 0 THEN '\\TLOCALSERVICEGROUP' "
        r"WHEN 1 THEN '\\Ldataownercode|localservicelevelcode' ELSE 'A|' || id END AS line_text",
    )
    return TableArchive(files_df, lines_df)


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(df, capsys):
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


def test_folder_indexing_does_not_shuffle_raw_text(cluster, tmp_path, capsys):
    passtime_records = [
        make_passtime_record(number % 3, number) for number in range(90_000)
    ]
    planning_dir = write_deliveries(
        tmp_path, {"planning/big.gz": planning(*passtime_records)}
    ).planning_dir
    file_groups_df = get_planning_file_groups(
        FolderArchive.scan(cluster, planning_dirs=[planning_dir])
    )
    shuffles = shuffled_columns(file_groups_df, capsys)
    assert shuffles
    assert not [
        columns for columns in shuffles if re.search("line_text|lines|fields", columns)
    ]
    assert collect_sorted_rows(file_groups_df, "passtime_records") == [(30_000,)] * 3


def test_numbers_lines_only_for_resend_candidates(cluster, monkeypatch):
    original_numbered_bodies = resends._numbered_bodies
    numbered_ids = []

    def spy_numbered_bodies(archive):
        numbered_ids.extend(
            collect_sorted_rows(original_numbered_bodies(archive), "delivery_id")
        )
        return original_numbered_bodies(archive)

    monkeypatch.setattr(resends, "_numbered_bodies", spy_numbered_bodies)
    ids_df = cluster.range(6).toDF("delivery_id")
    files_df = ids_df.selectExpr(
        "*", "'planning' AS folder", "delivery_id || '.gz' AS file_name"
    )
    lines_df = ids_df.selectExpr(
        "*", "1L AS line_no", "string(delivery_id % 5) AS line_text"
    )
    assert collect_sorted_rows(
        resends.find_resent_files(TableArchive(files_df, lines_df)), "file_name"
    ) == [("5.gz",)]
    assert numbered_ids == [(0,), (5,)]


@pytest.mark.parametrize("routes", [1000, 4000])
def test_prefix_join_prunes_routes_sharing_only_two_hubs(cluster, routes):
    sets_df = cluster.range(routes).selectExpr(
        "id AS set_id", "array(string(id), 'a', 'b') AS places"
    )
    assert similarity.join_on_prefixes(sets_df, Fraction(3, 5)).count() == routes


def test_prefix_join_spreads_hot_key_across_partitions(cluster, monkeypatch):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 10)
    sets_df = cluster.range(600).selectExpr(
        "id AS set_id", "array('hub', string(id)) AS places"
    )
    pairs_df = similarity.join_on_prefixes(sets_df, Fraction(3, 5))
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            pairs_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 600**2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_large_file_is_validated_across_partitions(one_huge_file):
    valid_df = validate_records(one_huge_file).dropna(subset="sound_table")
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            valid_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == LINES - 2
    assert max(partition_sizes) < LINES / 3


def test_large_file_is_fully_restored_and_decompressed_once(one_huge_file, tmp_path):
    restored_archive = restore_folders(one_huge_file, str(tmp_path))
    text = gzip.decompress(
        (tmp_path / "planning" / "national.gz").read_bytes()
    ).decode()
    assert text.splitlines()[2:] == [f"A|{number}" for number in range(2, LINES)]
    plan = final_plan(validate_records(restored_archive).groupBy("sound_table").count())
    assert plan.count("MapInArrow") == 1


def test_hot_service_group_triggers_skew_join(cluster):
    skewed_key = expr("string(if(id % 3 > 0, 0, id % 500))")
    skewed_df = cluster.range(60_000, numPartitions=8).withColumns(
        dict.fromkeys(GROUP_KEY, skewed_key)
    )
    dates_df = skewed_df.where("id < 1500").withColumn(
        "operationdate", expr("date_from_unix_date(id)")
    )
    weighted_df = with_date_count(skewed_df, Timetable.of({VALIDITY: dates_df}))
    assert "SortMergeJoin(skew=true)" in final_plan(
        weighted_df.selectExpr("sum(id * dates)")
    )


def test_blockwise_windows_match_standard_windows(cluster):
    df = cluster.range(200).selectExpr("id * id % 1009 AS id", "id % 3 AS key")
    block = floor(col("id") / 40)
    window = Window.partitionBy("key").orderBy("id")
    numbered_df = number_rows(df, ["key"], block, ["id"], "number")
    actual_df = with_adjacent_rows(numbered_df, ["key"], block, ["id"], "id")
    window_functions = (row_number(), lag("id"), lead("id"))
    expected_df = df.select(
        "id", *(function.over(window) for function in window_functions)
    )
    assert collect_sorted_rows(
        actual_df, "id", "number", "before.id", "after.id"
    ) == collect_sorted_rows(expected_df)


def test_first_per_key_applies_partial_limit_before_shuffle(cluster):
    df = cluster.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS key")
    assert "row_number(), 1, Partial" in final_plan(first_per_key(df, ["key"], "id"))
