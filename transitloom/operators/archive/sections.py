"""Resolve the table and column labels that apply to each line of a delivery.

A record belongs to the nearest preceding section and label lines. Gzip files are read sequentially,
so both are attached at read time. For a table of lines, sorting whole files to find them would put
a national delivery into one task, so files are partitioned into blocks instead. Marker lines split
each block into spans. Only the spans at block boundaries are sorted per file, to forward-fill the
current section, and all spans are then joined back to their blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    last,
    lead,
    least,
    lit,
    posexplode,
    substring_index,
    transform,
    when,
)

from transitloom.functions import wire
from transitloom.operators.archive.headers import parse_delivery_headers
from transitloom.sources.archive import Archive, FolderArchive
from transitloom.sources.scratch import materialize

FILE_COLUMNS = ["delivery_id", "folder", "file_name"]


def read_records_with_metadata(
    archive: Archive,
    transform_spans: Callable[[DataFrame], DataFrame],
    line_filter: Column | None = None,
    spread: bool = True,
) -> DataFrame:
    """Read records as ``line_no`` and ``line_text``, with ``FILE_COLUMNS`` and their span's columns.

    Args:
        transform_spans: Filters spans by ``table_name`` and ``label_text`` and adds columns derived
            from them. Evaluated once per span instead of once per record.
        line_filter: A predicate on ``line_text``, applied before the shuffle for a table of lines.
        spread: Whether to repartition the records, which pays off if expensive per-record work
            follows. Otherwise they stay in their input partition, unless they come from a table
            with too many spans to broadcast.
    """
    text = col("line_text")
    line_filter = lit(True) if line_filter is None else line_filter
    if not isinstance(archive, FolderArchive):
        lines = archive.lines().where(line_filter | _is_marker(text))
        blocks = partition_into_blocks(lines) if spread else _with_blocks(lines)
        spans = transform_spans(build_spans(blocks)).join(
            archive.files.select(FILE_COLUMNS), "delivery_id"
        )
        # Materialized spans have size statistics, which let Spark choose a broadcast join.
        return (
            get_records_in_spans(blocks, spans)
            if spread
            else _join_spans(blocks, materialize(spans))
        )

    return explode_span_records(
        read_file_spans(archive, transform_spans, spread)
    ).where(line_filter)


def read_file_spans(
    archive: FolderArchive,
    transform_spans: Callable[[DataFrame], DataFrame],
    spread: bool = True,
) -> DataFrame:
    """Read gzip file spans with their ``lines``. See ``read_records_with_metadata`` for arguments."""
    spans = transform_spans(
        archive.spans_with(*FILE_COLUMNS).withColumns(_table_and_labels())
    )
    if spread:
        spans = spans.repartition("delivery_id", wire.line_block_id(col("first_line")))
    return spans


def explode_span_records(spans: DataFrame) -> DataFrame:
    """Explode each span's ``lines``, number them from ``first_line`` and keep only the records."""
    line_columns = {
        "line_no": col("first_line") + col("pos"),
        "line_text": col("col").cast("string"),
    }
    return (
        spans.select("*", posexplode("lines"))
        .withColumns(line_columns)
        .where(wire.is_record(col("line_text")))
        .drop("first_line", "section_line", "latest_marker", "lines", "pos", "col")
    )


def partition_into_blocks(lines: DataFrame) -> DataFrame:
    """Assign a ``block`` to each record and marker line, and repartition by delivery and block."""
    return _with_blocks(lines).repartition("delivery_id", "block")


def build_spans(blocks: DataFrame) -> DataFrame:
    """Build spans of consecutive records in a block that share ``table_name`` and ``label_text``.

    A span covers ``first_line`` to ``last_line``. It starts after a ``marker`` line or, if
    ``marker`` is null, at the start of its block.
    """
    text, marker = col("line_text"), col("marker")
    block_start = col("block") * wire.BLOCK_LINES
    span_starts = blocks.select(
        "delivery_id",
        "block",
        when(_is_marker(text), col("line_no"))
        .otherwise(block_start)
        .alias("starts_at"),
        when(_is_marker(text), text).alias("marker"),
    ).distinct()

    return _forward_fill_markers(span_starts).select(
        "delivery_id",
        "block",
        "marker",
        (col("starts_at") + marker.isNotNull().cast("int")).alias("first_line"),
        least(col("next_start") - 1, block_start + (wire.BLOCK_LINES - 1)).alias(
            "last_line"
        ),
        *(value.alias(name) for name, value in _table_and_labels().items()),
    )


def get_records_in_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the records within ``spans``, each with the columns of its span.

    A shuffle hash join avoids sorting the lines, and is safe as a block has few spans and lines.
    """
    return _join_spans(blocks, spans.hint("shuffle_hash"))


def read_label_lines(archive: Archive) -> DataFrame:
    """Read every label line as ``(delivery_id, table_name, label_text)``."""
    markers = partition_into_blocks(archive.lines().where(_is_marker(col("line_text"))))
    label_spans = build_spans(markers).where(wire.is_label_line(col("marker")))
    return label_spans.select("delivery_id", "table_name", "label_text")


def read_section_records(archive: Archive) -> DataFrame:
    """Read every record, unvalidated, with its subscription, table, labels and decoded fields."""
    blocks = partition_into_blocks(archive.lines())
    subscriptions = parse_delivery_headers(archive).select(
        "delivery_id", "subscription"
    )
    enriched_spans = (
        build_spans(blocks)
        .join(subscriptions, "delivery_id")
        .withColumn("labels", wire.split_fields(col("label_text")))
    )
    fields = transform(wire.parse_record_fields(col("line_text")), wire.empty_as_null)
    return get_records_in_spans(blocks, enriched_spans).select(
        "delivery_id",
        "line_no",
        "subscription",
        "table_name",
        "labels",
        fields.alias("fields"),
    )


def _with_blocks(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    # Add the null filters that joins would infer, so all consumers can reuse the same shuffle.
    has_keys = col("delivery_id").isNotNull() & col("line_no").isNotNull()
    return lines.withColumn("block", wire.line_block_id(col("line_no"))).where(
        has_keys & col("block").isNotNull() & (wire.is_record(text) | _is_marker(text))
    )


def _join_spans(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    return (
        blocks.join(spans, ["delivery_id", "block"])
        .where(col("line_no").between(col("first_line"), col("last_line")))
        .drop("block", "marker", "first_line", "last_line")
    )


def _table_and_labels() -> dict[str, Column]:
    latest_marker = col("latest_marker")
    return {
        "table_name": substring_index(wire.strip_marker(col("section_line")), "|", 1),
        "label_text": when(
            wire.is_label_line(latest_marker), wire.strip_marker(latest_marker)
        ),
    }


def _forward_fill_markers(span_starts: DataFrame) -> DataFrame:
    """Add ``section_line`` and ``latest_marker``, forward-filled in line order."""
    marker = col("marker")

    def build_window(partition_key: Column) -> WindowSpec:
        return Window.partitionBy("delivery_id", partition_key).orderBy(
            "starts_at", marker
        )

    def forward_fill(partition_key: Column) -> dict[str, Column]:
        names = ("section_line", "latest_marker")
        return {
            name: last(name, ignorenulls=True).over(build_window(partition_key))
            for name in names
        }

    block = col("block")
    next_start = lead("starts_at").over(build_window(block))
    is_boundary = col("section_line").isNull() | col("next_start").isNull()
    marker_columns = {
        "section_line": when(wire.is_section_start(marker), marker),
        "latest_marker": marker,
    }
    return (
        span_starts.withColumns(marker_columns)
        .withColumns({"next_start": next_start, **forward_fill(block)})
        .withColumns(forward_fill(when(~is_boundary, block)))
    )


def _is_marker(line: Column) -> Column:
    return wire.is_section_start(line) | wire.is_label_line(line)
