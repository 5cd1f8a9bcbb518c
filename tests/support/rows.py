"""Helpers for order-independent row comparison and for building small test DataFrames."""

from collections.abc import Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transitloom.schema import TABLES, FieldType, Table
from transitloom.sources.timetable import Timetable

_DEFAULT_VALUES = {FieldType.TEXT: "x", FieldType.INTEGER: 0, FieldType.BOOLEAN: True}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], rel: float = 1e-10
) -> None:
    """Assert that the rows match in any order, comparing floats with relative tolerance ``rel``."""
    approx_expected = [
        tuple(
            pytest.approx(value, rel=rel) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
    assert sorted(actual, key=_sort_key) == approx_expected


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow, which avoids running Python tasks in every job that reads it."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from partial rows, filling missing required columns with defaults."""
    defaults = {
        field.name: _DEFAULT_VALUES.get(field.kind)
        for field in table.fields
        if not field.optional
    }
    complete_rows = [
        tuple((defaults | row).get(name) for name in table.columns) for row in rows
    ]
    return create_df(spark, complete_rows, table.ddl)


def create_timetable(
    spark: SparkSession, rows_by_table: dict[Table, list[dict]]
) -> Timetable:
    """Create a timetable from partial rows, leaving omitted tables empty."""
    return Timetable.of(
        {
            table: create_table_df(spark, table, rows_by_table.get(table, []))
            for table in TABLES
        }
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
        if not isinstance(value, float)
    ]
