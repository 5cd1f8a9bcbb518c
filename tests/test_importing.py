"""Tests for retention, indexing and import of the small archive, including persisted output."""

import pytest

from tests.support.rows import collect_sorted_rows
from tests.support.small_archive import make_calendar_file, planning
from transitloom.operators.archive.selection import select_files
from transitloom.schema import GROUP_KEY, PASSTIME, TABLES

RETAINED_FILES = ["calendar/c2.gz", "planning/p2.gz", "planning/p3.gz"]


@pytest.mark.parametrize(
    ("late_file_holds", "sources"),
    [(["10", "20"], ["p1", "p1"]), (["10"], ["p2", "p2"]), ([], ["p3", "p2"])],
)
def test_late_file_takes_precedence_unless_file_with_greater_name_is_selected(
    spark, late_file_holds, sources
):
    entries = [("GVB", "10", "p2", 1), ("GVB", "20", "p2", 1), ("GVB", "10", "p3", 1)]
    entries += [("GVB", level, "p1", 2) for level in late_file_holds]
    index = spark.createDataFrame(entries, [*GROUP_KEY, "file_name", "run_no"])
    selected_files = collect_sorted_rows(
        select_files(index, index), "localservicelevelcode", "source_file"
    )
    assert selected_files == list(zip(["10", "20"], sources, strict=True))
