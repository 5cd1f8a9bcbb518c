"""Readers for raw delivery archives, stored as folders of gzip files or as two tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    timestamp_micros,
    when,
)
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from transitloom.functions import wire
from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.session import parallelize_items, get_parallelism
from transitloom.sources import file_tasks, storage
from transitloom.sources.scratch import materialize

CALENDAR = "calendar"
PLANNING = "planning"
TYPE_PREFIX = "timetable_"

FILES_SCHEMA = (
    "delivery_id bigint, folder string, file_name string, landed_at timestamp_ntz"
)
LINES_SCHEMA = "delivery_id bigint, line_no bigint, line_text string"


@dataclass(frozen=True)
class Archive(ABC):
    """A set of deliveries. Filter it before reading so that only matching deliveries are read.

    Attributes:
        files: one row per delivery, with at least the columns of ``FILES_SCHEMA``.
        type_prefix: the prefix before ``calendar`` or ``planning`` in a header's type.
    """

    files: DataFrame
    type_prefix: str = field(default=TYPE_PREFIX, kw_only=True)

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return the lines of all files as ``LINES_SCHEMA`` rows. Line numbers may have gaps."""

    @abstractmethod
    def header_lines(self) -> DataFrame:
        """Return ``files`` with ``header_line``: the first line if it is a header, else null."""

    @property
    def spark(self) -> SparkSession:
        """The archive's Spark session."""
        return self.files.sparkSession

    def where(self, condition: Column) -> Self:
        """Filter to deliveries whose ``files`` row satisfies ``condition``."""
        return replace(self, files=self.files.where(condition))

    def in_folder(self, folder: str) -> Self:
        """Filter to deliveries in the given download folder (calendar or planning)."""
        return self.where(col("folder") == folder)

    def only(self, keys_df: DataFrame) -> Self:
        """Keep deliveries that match ``keys_df``, using a semi join on all of its columns."""
        return replace(
            self, files=materialize(self.files.join(keys_df, keys_df.columns, "semi"))
        )

    def without(self, keys_df: DataFrame) -> Self:
        """Exclude deliveries that match ``keys_df``, using an anti join on all of its columns."""
        return replace(
            self, files=materialize(self.files.join(keys_df, keys_df.columns, "anti"))
        )


@dataclass(frozen=True)
class TableArchive(Archive):
    """An archive of decompressed deliveries, backed by a files table and a lines table."""

    all_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read ``deliveries.parquet`` and ``delivery_lines.parquet`` from ``data_dir``."""
        files_path = storage.join_path(data_dir, "deliveries.parquet")
        lines_path = storage.join_path(data_dir, "delivery_lines.parquet")
        return cls(
            spark.read.schema(FILES_SCHEMA).parquet(files_path),
            spark.read.schema(LINES_SCHEMA).parquet(lines_path),
        )

    def lines(self) -> DataFrame:
        return with_partitioning_barrier(
            self.all_lines.join(self.files, "delivery_id", "semi")
        )

    def header_lines(self) -> DataFrame:
        first_line_df = self.all_lines.groupBy("delivery_id").agg(
            F.min("line_no").alias("line_no")
        )
        headers_df = (
            self.all_lines.where(wire.is_header(col("line_text")))
            .join(first_line_df, ["delivery_id", "line_no"], "semi")
            .select("delivery_id", col("line_text").alias("header_line"))
        )
        return self.files.join(headers_df, "delivery_id", "left")


@dataclass(frozen=True)
class FolderArchive(Archive):
    """An archive of gzip files. ``files`` has an extra ``path`` column and may be streaming."""

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        calendar_dirs: Sequence[str] = (),
        planning_dirs: Sequence[str] = (),
        type_prefix: str = TYPE_PREFIX,
    ) -> Self:
        """Build an archive from the ``.gz`` files currently in the folders, without recursing."""
        folders = {
            (folder, storage.qualify_path(spark, path))
            for folder, paths in ((CALENDAR, calendar_dirs), (PLANNING, planning_dirs))
            for path in paths
        }
        listing_df = (
            parallelize_items(spark, ["folder", "path"], sorted(folders))
            .mapInArrow(file_tasks.list_files, file_tasks.LISTING_SCHEMA)
            .withColumn(
                "landed_at", timestamp_micros("modified_micros").cast("timestamp_ntz")
            )
            .drop("modified_micros")
        )
        return cls.of_listing(listing_df, type_prefix)

    @classmethod
    def of_listing(cls, listing_df: DataFrame, type_prefix: str = TYPE_PREFIX) -> Self:
        """Assign ids to ``(folder, file_name, path, landed_at)`` rows and materialize them."""
        files_df = listing_df.withColumn("delivery_id", monotonically_increasing_id())
        return cls(materialize(files_df), type_prefix=type_prefix)

    def lines(self) -> DataFrame:
        return self.lines_with("delivery_id")

    def lines_with(self, *file_columns: str) -> DataFrame:
        """Read all lines, numbered consecutively from 1, with the given text or id file columns.

        Prefer this to joining lines with ``files``. The optimizer estimates the size of the lines
        from the much smaller file listing, and may try to broadcast them.
        """
        line_fields = [
            StructField("line_no", LongType()),
            StructField("line_bytes", BinaryType()),
        ]
        schema = StructType([*self.files.select(*file_columns).schema, *line_fields])
        return (
            self._spread_files()
            .select(*file_columns, "path")
            .mapInArrow(file_tasks.read_lines, schema)
            .select(
                *file_columns,
                "line_no",
                col("line_bytes").cast("string").alias("line_text"),
            )
        )

    def spans_with(self, *file_columns: str) -> DataFrame:
        """Read all lines into ``lines`` arrays that share a section line and latest marker.

        No shuffle is needed because the task that decompresses a file reads it sequentially. See
        ``file_tasks.read_spans`` for the output columns.
        """
        reader = partial(
            file_tasks.read_spans,
            section_mark=wire.SECTION_MARKER,
            label_mark=wire.LABEL_MARKER,
            max_lines=wire.BLOCK_LINES,
        )
        schema = f"{self.files.select(*file_columns).schema.toDDL()}, {file_tasks.SPAN_SCHEMA}"
        spans_df = (
            self._spread_files()
            .select(*file_columns, "path")
            .mapInArrow(reader, schema)
        )
        marker_columns = ("section_line", "latest_marker")
        return spans_df.withColumns(
            {name: col(name).cast("string") for name in marker_columns}
        )

    def header_lines(self) -> DataFrame:
        files_df = self._measure(
            file_tasks.add_first_line, StructField("first_line", BinaryType())
        )
        first_line = col("first_line").cast("string")
        header_line = when(wire.is_header(first_line), first_line)
        return files_df.withColumn("header_line", header_line).drop("first_line")

    def with_line_counts(self) -> Self:
        """Return a copy with a ``line_count`` column in ``files``."""
        files_df = self._measure(
            file_tasks.add_line_count, StructField("line_count", LongType())
        )
        return replace(self, files=files_df)

    def with_faults(self) -> Self:
        """Return a copy with a ``fault`` column in ``files``, set for corrupt or truncated gzip."""
        files_df = self._measure(
            file_tasks.add_fault, StructField("fault", StringType())
        )
        return replace(self, files=files_df)

    def _measure(self, map_fn: Callable, new_field: StructField) -> DataFrame:
        return self._spread_files().mapInArrow(
            map_fn, StructType([*self.files.schema, new_field])
        )

    def _spread_files(self) -> DataFrame:
        return self.files.repartition(get_parallelism(self.spark), "path")
