"""Restore an archive to gzip files for export or reprocessing."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    length,
    lit,
    raise_error,
    sequence,
    substring,
    transform,
    when,
)

from transitloom.functions import wire
from transitloom.session import get_parallelism
from transitloom.sources import file_tasks, storage
from transitloom.sources.archive import CALENDAR, PLANNING, Archive, FolderArchive

_CHUNK_BYTES = 1024


class DeliveryFolders(NamedTuple):
    """The download directories for calendar and planning files."""

    calendar_dir: str
    planning_dir: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the default calendar and planning directories under ``root``."""
        return cls(storage.join_path(root, CALENDAR), storage.join_path(root, PLANNING))


def restore_folders(archive: Archive, root: str) -> FolderArchive:
    """Restore the calendar and planning deliveries to ``root/folder/file_name``."""
    for folder in DeliveryFolders.under(root):
        storage.make_dirs(archive.spark, folder)
    name = col("file_name")
    error_message = concat(lit("A file name cannot contain a slash: "), name)
    validated_name = when(name.contains("/"), raise_error(error_message)).otherwise(
        name
    )
    filtered_archive = archive.where(col("folder").isin(CALENDAR, PLANNING))
    return write_files(filtered_archive, root, concat_ws("/", "folder", validated_name))


def write_files(archive: Archive, root: str, relative_path: Column) -> FolderArchive:
    """Write each delivery as a gzip file with CRLF line endings, and return the written files.

    A gzip file can have multiple members, so the blocks of a large delivery are sorted and
    compressed in parallel. Only the compressed bytes are shuffled to the task that writes the file.
    """
    spark = archive.spark
    storage.make_dirs(spark, root)
    path = concat_ws("/", lit(storage.qualify_path(spark, root)), relative_path)
    files = archive.files.withColumn("path", path)

    members = (
        archive.lines()
        .withColumn("block", wire.line_block_id(col("line_no")))
        .repartition("delivery_id", "block")
        .sortWithinPartitions("delivery_id", "line_no", "line_text")
        .select("delivery_id", "block", col("line_text").cast("binary").alias("line"))
        .mapInArrow(file_tasks.compress_text, file_tasks.MEMBER_SCHEMA)
    )
    (
        files.select("delivery_id", "path")
        .join(members.hint("merge"), "delivery_id", "left")
        .repartition(get_parallelism(spark), "path")
        .sortWithinPartitions("path", "block")
        .select("path", "member")
        .transform(_split_binary_column, "member")
        .mapInArrow(file_tasks.write_members, "path string")
        .write.save(format="noop", mode="append")
    )
    return FolderArchive(files, type_prefix=archive.type_prefix)


def _split_binary_column(rows: DataFrame, name: str) -> DataFrame:
    """Explode the binary column ``name`` into ordered chunks in ``piece``, preserving nulls.

    Spark sends Python thousands of rows per batch, so rows must be small to limit worker memory.
    """

    def split_into_chunks(value: Column) -> Column:
        starts = sequence(lit(1), length(value), lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(value, start, _CHUNK_BYTES))

    # Binding the value as a lambda argument copies it once per row instead of once per chunk.
    chunks = flatten(transform(array(name), split_into_chunks))
    return rows.withColumn("piece", explode_outer(chunks)).drop(name)
