r"""Column expressions for parsing the delivery text format.

A delivery contains several tables as pipe-delimited lines without quoting::

    \Gtimetable_calendar|...|city|||UTF-8|0.1|2024-03-24T03:00:00+01:00|    header
    \TLOCALSERVICEGROUP|...                                                 section start
    \LDataOwnerCode|LocalServiceLevelCode                                   column labels
    ZELM|1001                                                               data record
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    replace,
    shiftright,
    split,
    substr,
    translate,
    when,
)

# Format markers and the zero-based positions of the header fields in use.
HEADER_MARKER = "\\G"
SECTION_MARKER = "\\T"
LABEL_MARKER = "\\L"
NULL_MARKER = "\\0"
HEADER_FIELDS = {"delivery_type": 0, "subscription": 2, "created": 7}

_BLOCK_BITS = 12
BLOCK_LINES = 1 << _BLOCK_BITS


def line_block_id(line_no: Column) -> Column:
    """Return a line's block ID. Blocks are the unit of work because file size is unbounded."""
    return shiftright(line_no, _BLOCK_BITS)


def is_header(line: Column) -> Column:
    """Check for the header marker, which only denotes a header at the top of a file."""
    return line.startswith(HEADER_MARKER)


def is_section_start(line: Column) -> Column:
    """Check whether the line starts a new table section."""
    return line.startswith(SECTION_MARKER)


def is_label_line(line: Column) -> Column:
    """Check whether the line lists the column names for the records that follow."""
    return line.startswith(LABEL_MARKER)


def is_record(line: Column) -> Column:
    """Check whether the line is a data record: non-empty, with no leading backslash."""
    return (line != "") & ~line.startswith("\\")


def strip_marker(line: Column) -> Column:
    """Strip the leading marker from a header, section or label line."""
    return substr(line, lit(len(HEADER_MARKER) + 1))


def split_fields(text: Column, limit: Column | int = -1) -> Column:
    """Split ``text`` on pipes, keeping empty fields. Field ``limit`` holds the remainder."""
    return split(text, r"\|", limit)


def parse_column_names(label_text: Column) -> Column:
    """Parse the column names from a label line, lowercasing ASCII letters."""
    return split_fields(translate(label_text, ascii_uppercase, ascii_lowercase))


def remove_null_markers(line: Column) -> Column:
    """Remove all null markers from a record, including those in the middle of a field."""
    return replace(line, lit(NULL_MARKER), lit(""))


def parse_record_fields(line: Column, limit: Column | int = -1) -> Column:
    """Split a record into fields. An empty field represents null."""
    return split_fields(remove_null_markers(line), limit)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def parse_header_fields(header_line: Column) -> dict[str, Column]:
    """Extract the raw type, subscription and creation time; missing fields are null."""
    fields = split_fields(strip_marker(header_line))
    return {name: get(fields, position) for name, position in HEADER_FIELDS.items()}
