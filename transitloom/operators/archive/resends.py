"""Detect deliveries that duplicate an earlier file under a new name and header."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from transitloom.functions import wire
from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.operators.common.keys import first_per_key
from transitloom.operators.common.ordering import number_rows
from transitloom.sources.archive import Archive
from transitloom.sources.scratch import iterate_until_converged, materialize

HashFunction = Callable[..., Column]

_FINGERPRINT_KEY = ["folder", "body_lines", "fingerprint"]


def find_resent_files(
    archive: Archive, line_hash: HashFunction = xxhash64
) -> DataFrame:
    """Find files whose body duplicates that of a file in the same folder whose name sorts earlier.

    Fingerprints are sums of line hashes, so no file has to be collected into one task. They only
    identify candidate originals; each match is verified line by line before it is reported.
    """
    candidates = archive.only(_find_duplicate_candidates(archive, line_hash))
    bodies = materialize(_numbered_bodies(candidates))
    fingerprints = bodies.groupBy("delivery_id").agg(
        count("*").alias("body_lines"),
        _sum_hashes(line_hash("position", "line_text")).alias("fingerprint"),
    )
    unmatched = candidates.files.join(fingerprints, "delivery_id").select(
        "delivery_id",
        "file_name",
        *_FINGERPRINT_KEY,
        lit(None).cast("string").alias("original_file")
    )
    matched = iterate_until_converged(
        unmatched,
        lambda files: _match_with_oldest(files, bodies),
        col("original_file").isNull(),
    )
    return matched.where(col("file_name") != col("original_file")).select(
        "folder", "file_name", "original_file", "body_lines"
    )


def _sum_hashes(hashes: Column) -> Column:
    return F.sum(hashes.cast("decimal(28,0)"))


def _find_duplicate_candidates(archive: Archive, line_hash: HashFunction) -> DataFrame:
    """Prefilter files by a fingerprint that needs no sort and ignores all possible header lines."""
    text = col("line_text")
    fingerprint = _sum_hashes(when(wire.is_header(text), 0).otherwise(line_hash(text)))
    per_file = (
        archive.lines().groupBy("delivery_id").agg(fingerprint.alias("fingerprint"))
    )
    files = materialize(archive.files.join(per_file, "delivery_id"))
    duplicate_fingerprints = (
        files.groupBy("folder", "fingerprint").count().where(col("count") > 1)
    )
    return files.join(
        with_partitioning_barrier(duplicate_fingerprints),
        ["folder", "fingerprint"],
        "semi",
    ).select("delivery_id")


def _numbered_bodies(archive: Archive) -> DataFrame:
    lines = archive.lines()
    first_header = F.min(when(wire.is_header(col("line_text")), col("line_no")))
    headers = (
        lines.groupBy("delivery_id")
        .agg(F.min("line_no").alias("line_no"), first_header.alias("first_header"))
        .where(col("line_no") == col("first_header"))
    )
    body = lines.join(headers, ["delivery_id", "line_no"], "anti")
    block = wire.line_block_id(col("line_no"))
    numbered = number_rows(body, ["delivery_id"], block, ["line_no"], "position")
    return numbered.select("delivery_id", "position", "line_text")


def _match_with_oldest(files: DataFrame, bodies: DataFrame) -> DataFrame:
    """Compare each unmatched file with its oldest candidate. Hash collisions remain unmatched."""
    unmatched = files.where(col("original_file").isNull())
    oldest = first_per_key(unmatched, _FINGERPRINT_KEY, "file_name").select(
        *_FINGERPRINT_KEY,
        col("delivery_id").alias("oldest_id"),
        col("file_name").alias("oldest")
    )
    confirmed = (
        bodies.join(
            unmatched.join(with_partitioning_barrier(oldest), _FINGERPRINT_KEY),
            "delivery_id",
        )
        .join(
            bodies.withColumnRenamed("delivery_id", "oldest_id"),
            ["oldest_id", "position", "line_text"],
            "semi",
        )
        .groupBy("delivery_id", "body_lines", "oldest")
        .count()
        .where(col("count") == col("body_lines"))
        .select("delivery_id", "oldest")
    )
    return (
        files.join(confirmed, "delivery_id", "left")
        .withColumn("original_file", coalesce("original_file", "oldest"))
        .drop("oldest")
    )
