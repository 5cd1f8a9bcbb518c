"""Tests for listing, reading and restoring gzip delivery files."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_if, lit

from tests.support.rows import collect_sorted_rows
from tests.support.small_archive import write_deliveries, make_header
from transitloom.operators.archive.records import (
    validate_records,
    explode_violations,
    get_invalid_records,
)
from transitloom.operators.archive.resends import find_resent_files
from transitloom.sources.archive import (
    FILES_SCHEMA,
    LINES_SCHEMA,
    FolderArchive,
    TableArchive,
)
from transitloom.sources.restore import restore_folders


def scan(spark, folder):
    return FolderArchive.scan(spark, planning_dirs=[str(folder)])


def create_single_file_archive(spark, file_name, lines):
    return TableArchive(
        spark.createDataFrame(
            [(1, "planning", file_name, datetime(2024, 1, 1))], FILES_SCHEMA
        ),
        spark.createDataFrame(
            [(1, 3 * n, line) for n, line in enumerate(lines)], LINES_SCHEMA
        ),
    )


def test_lists_only_top_level_gzip_files(spark, tmp_path):
    (tmp_path / "old.gz").mkdir()
    for name in ["zero bytes.gz", "_a:1[%].gz", "index.html", "old.gz/inner.gz"]:
        (tmp_path / name).touch()
    archive = scan(spark, tmp_path)
    assert collect_sorted_rows(archive.files, "file_name") == [
        ("_a:1[%].gz",),
        ("zero bytes.gz",),
    ]
    assert archive.lines().isEmpty()


def test_handles_crlf_lf_and_missing_trailing_newline(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(' "é"\r\n\r\nb\rc\n\nlast'.encode()))
    lines = collect_sorted_rows(scan(spark, tmp_path).lines(), "line_no", "line_text")
    assert lines == [(1, ' "é"'), (2, ""), (3, "b\rc"), (4, ""), (5, "last")]


def test_preserves_line_numbers_across_chunks(spark, tmp_path):
    write_deliveries(
        tmp_path, {"planning/big.gz": [f"{number:098}" for number in range(1, 100_001)]}
    )
    lines = scan(spark, tmp_path / "planning").lines()
    line_no_matches = col("line_no") == col("line_text").cast("bigint")
    assert collect_sorted_rows(lines.select(count("*"), count_if(line_no_matches))) == [
        (100_000, 100_000)
    ]


def test_truncated_gzip_error_includes_file_name(spark, tmp_path):
    (tmp_path / "half.gz").write_bytes(gzip.compress(b"line\r\n" * 1000)[:-12])
    with pytest.raises(PySparkException, match=r"half\.gz is not a complete gzip file"):
        scan(spark, tmp_path).lines().count()


def test_rejects_non_utf8_record(spark, tmp_path):
    # A synthetic record, deliberately written in the wrong encoding.
    text = (
        "\\TSTOPAREA\n\\Ldataownercode|stopareacode|stopareaname\nA|1|Café\nA|2|Bar\n"
    )
    (tmp_path / "a.gz").write_bytes(gzip.compress(text.encode("latin-1")))
    violations = explode_violations(
        get_invalid_records(validate_records(scan(spark, tmp_path)))
    )
    assert collect_sorted_rows(violations, "line_no", "rule") == [(3, "bad_encoding")]


def test_restores_multi_block_file_as_valid_gzip(spark, tmp_path):
    lines = ["", *map(str, range(5000)), ""]
    restore_folders(create_single_file_archive(spark, "a.gz", lines), str(tmp_path))
    [restored] = (tmp_path / "planning").iterdir()
    assert gzip.decompress(restored.read_bytes()).decode() == "\r\n".join([*lines, ""])


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="cannot contain a slash"):
        restore_folders(
            create_single_file_archive(spark, "../a.gz", ["x"]), str(tmp_path)
        )


def test_resend_detection_is_exact_despite_hash_collisions(spark, tmp_path):
    bodies = {"a": "xy", "b": "yx", "c": "xy", "d": "yx", "e": "zz"}
    files = {
        f"planning/{name}.gz": [make_header("planning", name), *bodies[name]]
        for name in bodies
    }
    archive = scan(spark, write_deliveries(tmp_path, files).planning_dir)
    resent_files = find_resent_files(archive, line_hash=lambda *_: lit(0))
    assert collect_sorted_rows(resent_files, "file_name", "original_file") == [
        ("c.gz", "a.gz"),
        ("d.gz", "b.gz"),
    ]
