"""Validation and parsing of typed values in a delivery.

Each column's type and size limit is expressed as a regular expression. These are concatenated to
validate a whole record in one match, so only invalid records are checked column by column.
"""

from transitloom.schema import Field, FieldType, Table

# Accepted boolean literals (case-insensitive).
TRUE_PATTERN = "1|t|true|y|yes|on"
FALSE_PATTERN = "0|f|false|n|no|off"

_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_ANY_YEAR = "(?!0000)[0-9]{4}"

# The (year, month, day) patterns that form valid calendar dates.
_VALID_DATE_PATTERNS = (
    (_ANY_YEAR, "(?:0[1-9]|1[0-2])", "(?:0[1-9]|1[0-9]|2[0-8])"),
    (_ANY_YEAR, "(?:0[13-9]|1[0-2])", "(?:29|30)"),
    (_ANY_YEAR, "(?:0[13578]|1[02])", "31"),
    (_LEAP_YEAR, "02", "29"),
)


def value_pattern(field: Field) -> str:
    """Build an anchored regex for valid values of ``field``. An empty string represents null."""
    return rf"\A{_build_field_pattern(field)}\z"


def row_pattern(table: Table) -> str:
    """Build an anchored regex for valid rows of ``table``, with columns in schema order."""
    return (
        r"\A"
        + r"\|".join(_build_field_pattern(field) for field in table.fields)
        + r"\z"
    )


def ascii_value_pattern(field: Field) -> str:
    """Build an unanchored, Arrow-compatible regex for valid printable ASCII values of ``field``.

    Arrow does not support the lookahead used in the date pattern, so date fields never match.
    """
    return (
        r"[^\s\S]"
        if field.kind is FieldType.DATE
        else _build_field_pattern(field, "[ -{}~]")
    )


def typed_value_sql(field: Field, expr: str) -> str:
    """Build SQL that casts the validated string expression ``expr`` to the field's type."""
    match field.kind:
        case FieldType.TEXT:
            return f"nullif({expr}, '')" if field.optional else expr
        case FieldType.INTEGER:
            return f"try_cast({expr} AS {field.spark_type})"
        case FieldType.BOOLEAN:
            return f"(nullif({expr}, '') RLIKE '^(?i:{TRUE_PATTERN})$')"
        case FieldType.DATE:
            month = f"substr(replace({expr}, '-', ''), 5, 2)"
            return f"try_cast(concat_ws('-', left({expr}, 4), {month}, right({expr}, 2)) AS date)"


def _build_field_pattern(field: Field, char_class: str = "[^|]") -> str:
    match field.kind:
        case FieldType.TEXT:
            pattern = f"{char_class}{{1,{field.size}}}"
        case FieldType.INTEGER if field.size:
            pattern = f"-?0*[0-9]{{1,{field.size}}}"
        case FieldType.INTEGER:
            pattern = f"0*(?:{_integer_range_pattern(2**31 - 1)})|-0*(?:{_integer_range_pattern(2**31)})"
        case FieldType.BOOLEAN:
            pattern = f"(?i:{TRUE_PATTERN}|{FALSE_PATTERN})"
        case FieldType.DATE:
            pattern = "|".join(
                sep.join(parts) for sep in ("-", "") for parts in _VALID_DATE_PATTERNS
            )
    return f"(?:{pattern})?" if field.optional else f"(?:{pattern})"


def _integer_range_pattern(limit: int) -> str:
    """Build a regex for 0 to ``limit``: fewer digits, a lower first differing digit, or equal."""
    digits = str(limit)
    below_limit_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([f"[0-9]{{1,{len(digits) - 1}}}", *below_limit_patterns, digits])
