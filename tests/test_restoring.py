"""Tests that restoring deliveries to gzip files uses bounded memory for any partition size."""

import gzip
from hashlib import sha256

from transitloom.sources import file_tasks
from transitloom.sources.archive import TableArchive
from transitloom.sources.restore import restore_folders


def test_python_workers_receive_text_and_gzip_members_in_small_batches(
    spark, tmp_path, monkeypatch
):
    def with_batch_size_limit(task):
        def check_batch_size(batch):
            if batch.nbytes > 64_000:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            return batch

        return lambda batches: task(map(check_batch_size, batches))

    for name in ("compress_text", "write_members"):
        monkeypatch.setattr(
            file_tasks, name, with_batch_size_limit(getattr(file_tasks, name))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    files_df = session.range(3).selectExpr(
        "id AS delivery_id", "'planning' AS folder", "id || '.gz' AS file_name"
    )
    lines_df = session.range(10_000).selectExpr(
        "id % 2 AS delivery_id",
        "id AS line_no",
        "'🚏' || sha2(string(id), 256) AS line_text",
    )
    restore_folders(TableArchive(files_df, lines_df), str(tmp_path))

    lines = [
        f"🚏{sha256(str(line_no).encode()).hexdigest()}\r\n"
        for line_no in range(10_000)
    ]
    for delivery_id, expected in enumerate([lines[::2], lines[1::2], []]):
        decompressed = gzip.decompress(
            (tmp_path / "planning" / f"{delivery_id}.gz").read_bytes()
        )
        assert decompressed.decode().splitlines(keepends=True) == expected
