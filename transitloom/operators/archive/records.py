"""Map record fields to columns by label, validate them and cast them to their schema types.

Labels are parsed once per span of records. Each record is then normalized to its table's column
order, which most already follow. This removes layout differences between senders, so one pass
validates all ten tables, and building a typed table only requires splitting and casting.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    is_valid_utf8,
    lit,
    map_from_entries,
    octet_length,
    regexp_like,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from transitloom.functions import values, wire
from transitloom.functions.barriers import with_inlining_barrier
from transitloom.operators.archive import runs, sections
from transitloom.schema import GROUP_KEY, PASSTIME, TABLES, FieldType, Table
from transitloom.sources.archive import PLANNING, Archive, FolderArchive
from transitloom.sources.scratch import materialize

LINEAGE_COLUMNS = [*sections.FILE_COLUMNS, "line_no"]
WHOLE_RECORD = "*"
QUARANTINE_COLUMNS = {
    "folder": "string",
    "file_name": "string",
    "line_no": "bigint",
    "table_name": "string",
    "violations": "map<string,string>",
    "line_text": "string",
}


def validate_records(
    archive: Archive, tables: Sequence[Table] | None = None
) -> DataFrame:
    """Validate the records of ``tables``, or by default of all tables, including unknown ones.

    Every row has the ``LINEAGE_COLUMNS``, ``table_name`` and its fields in ``row_text``. Valid
    records repeat the table name in ``sound_table``. Invalid records keep their ``line_text``
    instead, and have a ``shape_fault`` if the error is structural.
    """
    return _apply_validation(
        _read_records_with_layout(archive, tables), tables or TABLES
    )


def stage_records(archive: Archive, tables: Sequence[Table] | None = None) -> DataFrame:
    """Stage ``validate_records`` output in a scratch table so each table can be read separately."""
    return materialize(validate_records(archive, tables), "sound_table")


def stage_records_and_runs(
    archive: Archive, tables: Sequence[Table] | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``stage_records``, but stage plain passtimes from gzip files separately, as runs."""
    if not isinstance(archive, FolderArchive) or PASSTIME not in (tables or TABLES):
        return stage_records(archive, tables), None
    spans = sections.read_file_spans(archive, partial(_filter_by_tables, tables=tables))
    passtime_runs, remaining_spans = runs.stored_runs(spans)
    validated = _apply_validation(
        sections.explode_span_records(_with_layout(remaining_spans)), tables or TABLES
    )
    return materialize(validated, "sound_table"), passtime_runs


def is_valid_record() -> Column:
    """Check whether a record passed all validation rules."""
    return col("sound_table").isNotNull()


def to_typed_table(records: DataFrame, table: Table) -> DataFrame:
    """Return a table's valid records as ``LINEAGE_COLUMNS`` followed by its typed columns."""
    cast_exprs = (
        f"{values.typed_value_sql(field, f'get(fields, {position})')} AS {field.name}"
        for position, field in enumerate(table.fields)
    )
    return (
        records.where(col("sound_table") == table.section)
        .withColumn("fields", with_inlining_barrier(wire.split_fields(col("row_text"))))
        .selectExpr(*LINEAGE_COLUMNS, *cast_exprs)
    )


def read_valid_records(archive: Archive, table: Table) -> DataFrame:
    """Read a single table from ``archive``, skipping invalid records.

    A line with too few or too many fields for the table is invalid regardless of its labels, so it
    is filtered out during the scan.
    """
    text = col("line_text")
    field_count = octet_length(text) - octet_length(replace(text, lit("|"))) + 1
    required_count = sum(not field.optional for field in table.fields)
    has_valid_field_count = field_count.between(required_count, len(table.fields))
    return to_typed_table(
        _apply_validation(
            _read_records_with_layout(archive, [table], has_valid_field_count), [table]
        ),
        table,
    )


def get_invalid_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return quarantine rows: each raw rejected line with a map from column to violated rule."""
    rejected = records.where(~is_valid_record()).withColumn("violations", _violations())
    return rejected.select(*extra_columns, *QUARANTINE_COLUMNS)


def explode_violations(quarantine: DataFrame) -> DataFrame:
    """Return one row per rejected record and failing column; ``*`` marks a structural error."""
    violation = explode("violations").alias("column_name", "rule")
    return quarantine.select("*", violation).drop("violations")


def get_planning_file_groups(archive: Archive) -> DataFrame:
    """Return the service groups in each planning file, with their ``passtime_records`` count.

    Invalid records are included, because a corrupt delivery still supersedes a group's earlier ones.
    """
    positions = {
        name: f"get(positions, {PASSTIME.columns.index(name)})" for name in GROUP_KEY
    }
    fields_needed = f"greatest({', '.join(positions.values())}) + 1"
    fields = wire.parse_record_fields(
        expr(f"substring_index(line_text, '|', {fields_needed})")
    )
    group_columns = {
        name: expr(f"nullif(get(fields, {position}), '')")
        for name, position in positions.items()
    }
    return (
        _read_records_with_layout(archive.in_folder(PLANNING), [PASSTIME], spread=False)
        .withColumn("fields", with_inlining_barrier(fields))
        .withColumns(group_columns)
        .dropna(subset=GROUP_KEY)
        .groupBy(*GROUP_KEY, "delivery_id", "file_name")
        .agg(count("*").alias("passtime_records"))
    )


def expected_labels() -> Column:
    """Return the ordered column names for ``table_name``, or null if the table is unknown."""
    return _case_by_table({table: f"array{tuple(table.columns)}" for table in TABLES})


def _case_by_table(sql_by_table: dict[Table, str]) -> Column:
    branches = " ".join(
        f"WHEN '{table.section}' THEN {result}"
        for table, result in sql_by_table.items()
    )
    return expr(f"CASE table_name {branches} END")


def _apply_validation(records: DataFrame, known_tables: Sequence[Table]) -> DataFrame:
    pattern_checks = {
        table: f"row_text RLIKE r'{values.row_pattern(table)}'"
        for table in known_tables
    }
    passes_checks = coalesce(
        _case_by_table(pattern_checks), lit(False)
    ) & is_valid_utf8("line_text")
    is_valid = col("sound")
    return (
        _reorder_fields(records)
        .withColumn("sound", with_inlining_barrier(passes_checks))
        .select(
            *LINEAGE_COLUMNS,
            "table_name",
            "row_text",
            when(is_valid, col("table_name")).alias("sound_table"),
            when(~is_valid, _structural_error()).alias("shape_fault"),
            when(~is_valid, col("line_text")).alias("line_text"),
        )
    )


def _read_records_with_layout(
    archive: Archive,
    tables: Sequence[Table] | None,
    line_filter: Column | None = None,
    spread: bool = True,
) -> DataFrame:
    """Read records with layout metadata derived from their labels, such as field ``positions``."""

    def transform_spans(spans: DataFrame) -> DataFrame:
        return _with_layout(_filter_by_tables(spans, tables))

    return sections.read_records_with_metadata(
        archive, transform_spans, line_filter, spread
    )


def _filter_by_tables(spans: DataFrame, tables: Sequence[Table] | None) -> DataFrame:
    if not tables:
        return spans
    return spans.where(col("table_name").isin([table.section for table in tables]))


def _with_layout(spans: DataFrame) -> DataFrame:
    labels = col("labels")
    expected = col("expected")
    known_and_distinct = size(array_intersect(labels, expected)) == size(labels)
    layout_columns = {
        "layout_fault": when(expected.isNull(), "unknown_table").when(
            labels.isNull() | ~known_and_distinct, "bad_labels"
        ),
        "in_order": labels == expected,
        "label_count": size(labels),
        "positions": transform(
            expected, lambda column: array_position(labels, column).cast("int") - 1
        ),
    }
    label_columns = {
        "labels": wire.parse_column_names(col("label_text")),
        "expected": expected_labels(),
    }
    return spans.withColumns(label_columns).withColumns(layout_columns)


def _reorder_fields(records: DataFrame) -> DataFrame:
    """Add ``row_text``: the fields in schema order, or null if they cannot be reordered."""
    line = col("line_text")
    in_order = col("in_order")
    field_exprs = (
        f"if({index} < size(positions), coalesce(get(fields, positions[{index}]), ''), NULL)"
        for index in range(max(len(table.fields) for table in TABLES))
    )
    reordered = expr(f"concat_ws('|', {', '.join(field_exprs)})")
    matches_layout = col("layout_fault").isNull() & (
        size("fields") == col("label_count")
    )
    row_text = when(in_order, wire.remove_null_markers(line)).when(
        matches_layout, reordered
    )
    parsed = records.withColumn(
        "fields", with_inlining_barrier(when(~in_order, wire.parse_record_fields(line)))
    )
    return parsed.withColumn("row_text", with_inlining_barrier(row_text))


def _structural_error() -> Column:
    field_count = size(wire.split_fields(col("line_text")))
    return coalesce(
        "layout_fault",
        when(field_count != col("label_count"), "field_count"),
        when(~is_valid_utf8("line_text"), "bad_encoding"),
    )


def _violations() -> Column:
    """Map each failing column to its violated rule. A structural error suppresses value errors."""

    def validate_field(text: Column, check: Column) -> Column:
        rule = when(text == "", "null_required").otherwise(check["rule"])
        return when(~regexp_like(text, check["pattern"]), struct(check["column"], rule))

    checks = _case_by_table({table: _build_checks_sql(table) for table in TABLES})
    check_results = zip_with(wire.split_fields(col("row_text")), checks, validate_field)
    value_errors = map_from_entries(array_compact(check_results))
    structural_errors = create_map(lit(WHOLE_RECORD), "shape_fault")
    return when(col("shape_fault").isNull(), value_errors).otherwise(structural_errors)


def _build_checks_sql(table: Table) -> str:
    checks = (
        f"named_struct('column', '{field.name}', 'pattern', r'{values.value_pattern(field)}', "
        f"'rule', '{'too_long' if field.kind is FieldType.TEXT else 'bad_value'}')"
        for field in table.fields
    )
    return f"array({', '.join(checks)})"
