"""Streaming sources for deliveries.

The stream contains one row per landed file. Each micro-batch reads only those files with the
batch operators, so a file is always processed in full, regardless of arrival order or batching.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from transitloom.sources.archive import TYPE_PREFIX, Archive, FolderArchive
from transitloom.sources.restore import write_files
from transitloom.sources.scratch import materialize, scratch_scope
from transitloom.sources.storage import join_path, make_dirs

logger = logging.getLogger(__name__)

LANDING_SCHEMA = "folder string, file_name string, path string, landed_at timestamp_ntz"

_LOG_SCHEMA = f"{LANDING_SCHEMA}, fault string"

# By default Spark ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class DeliveryStream:
    """A stream of incoming deliveries and the trigger used to process them.

    Attributes:
        files: a streaming DataFrame with ``LANDING_SCHEMA``.
        interval: the trigger interval, such as ``"1 minute"``. If unset, a job processes all
            available files and then stops.
    """

    files: DataFrame
    interval: str | None = None
    type_prefix: str = TYPE_PREFIX

    @classmethod
    def from_landing_log(
        cls, spark: SparkSession, log_dir: str, files_per_batch: int = 1
    ) -> Self:
        """Stream from a Parquet log in which a downloader records the files it has fetched."""
        return cls(
            _create_stream_reader(spark, LANDING_SCHEMA, files_per_batch).parquet(
                log_dir
            )
        )

    @classmethod
    def replay(cls, archive: Archive, root: str, num_batches: int) -> Self:
        """Restore an archive under ``root`` and replay it as a stream to backfill new tables."""
        files_dir = join_path(root, "files")
        log_dir = join_path(root, "landing_log")
        restored = write_files(
            archive, files_dir, format_string("%d.gz", "delivery_id")
        )
        log_entries = restored.files.drop("delivery_id")
        log_entries.repartitionByRange(num_batches, "landed_at", "path").write.parquet(
            log_dir
        )
        return cls(
            cls.from_landing_log(archive.spark, log_dir).files,
            None,
            archive.type_prefix,
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the stream belongs to."""
        return self.files.sparkSession

    def as_archive(self) -> FolderArchive:
        """Wrap the stream in an archive, for streaming reads of headers and line counts."""
        return FolderArchive(self.files, type_prefix=self.type_prefix)

    def for_each_batch(
        self, handler: Callable[[FolderArchive, int], None], target_dir: str
    ) -> StreamingQuery:
        """Call ``handler`` with each batch and its 1-based number. A restart may replay a batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(FolderArchive.of_listing(batch_df, self.type_prefix), batch_id + 1)

        return self.start(self.files, process_batch, target_dir)

    def start(
        self,
        df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        target_dir: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query, storing its checkpoint with its output so the two stay in sync."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                sink(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(run_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", join_path(target_dir, "_checkpoint"))
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class FolderWatcher:
    """Turns download directories into a stream by recording new files in the log at ``log_dir``.

    Directories are listed the same way as in batch jobs. Spark's built-in file source would skip
    names starting with ``_`` or ``.``, and would retry a truncated file indefinitely.
    """

    spark: SparkSession
    log_dir: str
    calendar_dirs: Sequence[str] = ()
    planning_dirs: Sequence[str] = ()
    files_per_batch: int = 10_000

    def look(self) -> None:
        """Scan for new files and append them to the log, where a running stream picks them up.

        Corrupt or truncated gzip files are quarantined, and retried once they have been replaced.
        """
        log, error = self._log(), col("fault")
        with scratch_scope(self.spark):
            listing = FolderArchive.scan(
                self.spark, self.calendar_dirs, self.planning_dirs
            ).files
            pending = listing.join(log.where(error.isNull()), "path", "anti")
            unvalidated = FolderArchive(
                pending.join(log, ["path", "landed_at"], "anti")
            )
            new_entries = materialize(
                unvalidated.with_faults().files.select(log.columns)
            )
            num_files, num_corrupt = new_entries.select(
                count("*"), count(error)
            ).first()
            if num_corrupt:
                logger.warning(
                    "Quarantined %d damaged files in %s", num_corrupt, self.log_dir
                )
            if num_batches := math.ceil(num_files / self.files_per_batch):
                partitioned = new_entries.repartitionByRange(
                    num_batches, "landed_at", "path"
                )
                partitioned.write.parquet(self.log_dir, mode="append")

    def stream(
        self, interval: str | None = None, type_prefix: str = TYPE_PREFIX
    ) -> DeliveryStream:
        """Scan once and return a stream of all valid files, including those from later scans."""
        self.look()
        entries = _create_stream_reader(self.spark, _LOG_SCHEMA, 1).parquet(
            self.log_dir
        )
        return DeliveryStream(
            entries.where("fault IS NULL").drop("fault"), interval, type_prefix
        )

    def quarantined(self) -> DataFrame:
        """Return the files that have never been readable, with the ``fault`` of each attempt."""
        log = self._log()
        return log.join(log.where("fault IS NULL").select("path"), "path", "anti")

    def _log(self) -> DataFrame:
        make_dirs(self.spark, self.log_dir)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_dir)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
