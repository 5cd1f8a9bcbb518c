"""Tests that service groups in a table-backed archive are counted map-side."""

import re

from tests.support.rows import collect_sorted_rows
from transitloom.functions.wire import BLOCK_LINES
from transitloom.operators.archive.records import get_planning_file_groups
from transitloom.sources.archive import TableArchive


def test_indexing_table_archive_does_not_shuffle_raw_records(spark, capsys):
    files = spark.range(1).selectExpr(
        "id AS delivery_id", "'planning' AS folder", "'national.gz' AS file_name"
    )
    num_lines = 3 * BLOCK_LINES + 2
    lines = spark.range(num_lines, numPartitions=5).selectExpr(
        f"id DIV {num_lines} AS delivery_id",
        "id AS line_no",
        r"CASE id WHEN 0 THEN '\\TLOCALSERVICEGROUPPASSTIME' "
        r"WHEN 1 THEN '\\Llocalservicelevelcode|dataownercode' "
        "ELSE id % 3 || '|A' END AS line_text",
    )
    file_groups = get_planning_file_groups(TableArchive(files, lines))
    file_groups.explain("formatted")
    shuffles = re.findall(r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffles
    assert not [columns for columns in shuffles if "line_text" in columns]
    assert collect_sorted_rows(file_groups) == [
        ("A", level, 0, "national.gz", BLOCK_LINES) for level in "012"
    ]
