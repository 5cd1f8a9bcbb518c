"""Data quality reports on deliveries: file sizes, schema drift and duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count_distinct,
    count_if,
    lit,
    lower,
    sort_array,
    when,
)

from transitloom.functions import wire
from transitloom.functions.ids import composite_id
from transitloom.operators.archive.headers import parse_delivery_headers
from transitloom.operators.archive.records import (
    expected_labels,
    stage_records,
    to_typed_table,
)
from transitloom.operators.archive.sections import read_label_lines
from transitloom.operators.common.keys import union_by_name
from transitloom.schema import TABLES
from transitloom.sources.archive import Archive


def build_delivery_catalogue(archive: Archive) -> DataFrame:
    """List every delivery with its header fields, its size and the first check it fails, if any."""
    text = col("line_text")
    counts = {
        "line_count": F.count("*"),
        "section_count": count_if(wire.is_section_start(text)),
        "record_count": count_if(wire.is_record(text)),
    }
    sizes = (
        archive.lines()
        .groupBy("delivery_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    status = (
        when(col("line_count") == 0, "empty")
        .when(col("delivery_type").isNull(), "no_header")
        .when(col("wrong_type"), "wrong_type")
        .when(col("created").isNull(), "short_header")
        .otherwise("ok")
    )
    return (
        parse_delivery_headers(archive)
        .join(sizes, "delivery_id", "left")
        .fillna(0, list(counts))
        .withColumn("status", status)
        .select(
            "delivery_id", "folder", "file_name", *wire.HEADER_FIELDS, *counts, "status"
        )
    )


def detect_schema_drift(archive: Archive) -> DataFrame:
    """Report the column layouts observed for each table and how they differ from the schema."""
    labels = wire.split_fields(col("layout"))
    expected = col("expected")
    return (
        read_label_lines(archive)
        .groupBy("table_name", lower("label_text").alias("layout"))
        .agg(
            F.count("*").alias("label_lines"),
            count_distinct("delivery_id").alias("files"),
        )
        .withColumn("expected", expected_labels())
        .where(expected.isNotNull())
        .withColumns(
            {
                "missing_columns": sort_array(array_except(expected, labels)),
                "unknown_labels": sort_array(array_except(labels, expected)),
                # array_intersect preserves the order of its first argument.
                "reordered": array_intersect(labels, expected)
                != array_intersect(expected, labels),
            }
        )
        .drop("expected")
    )


def find_duplicate_keys(archive: Archive) -> DataFrame:
    """Find duplicate keys within each file. More than one variant indicates conflicting values."""
    records = stage_records(archive, TABLES)
    keyed_records = union_by_name(
        to_typed_table(records, table).select(
            "delivery_id",
            "line_no",
            lit(table.section).alias("table_name"),
            composite_id(*table.key).alias("row_key"),
            (composite_id(*table.attributes) if table.attributes else lit("")).alias(
                "variant"
            ),
        )
        for table in TABLES
    )
    key_columns = ["delivery_id", "table_name", "row_key"]
    return (
        keyed_records.groupBy(key_columns)
        .agg(
            F.count("*").alias("copies"),
            count_distinct("variant").alias("variants"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(col("copies") > 1)
    )
