"""Timetable storage: a directory containing one Parquet table per schema table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from transitloom.schema import TABLES, TIMING_POINT, Table
from transitloom.session import run_concurrently
from transitloom.sources.storage import join_path, qualify_path

# Deliveries have no stop accessibility data, but a publisher may add it to the timing points.
STOP_ACCESSIBILITY_COLUMN = "wheelchairaccessible"


def get_table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def save_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write ``rows`` as table ``name``, overwriting any existing table, and read it back."""
    path = get_table_path(folder, name)
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


@dataclass(frozen=True)
class Timetable:
    """The lazily loaded tables of one timetable, accessed as in ``timetable[PASSTIME]``."""

    open_table: Callable[[Table], DataFrame]
    source_dir: str | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the timetable in ``folder``. Tables that are never accessed need not exist."""

        @cache
        def open_table(table: Table) -> DataFrame:
            path = get_table_path(folder, table.name)
            schema = table.ddl
            if (
                table is TIMING_POINT
                and STOP_ACCESSIBILITY_COLUMN in spark.read.parquet(path).columns
            ):
                schema = f"{schema}, {STOP_ACCESSIBILITY_COLUMN} string"
            return spark.read.schema(schema).parquet(path)

        return cls(open_table, folder)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Self:
        """Create a timetable from the given DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, table: Table) -> DataFrame:
        return self.open_table(table)

    def replacing(self, tables: Mapping[Table, DataFrame]) -> Self:
        """Return a copy of this timetable with the given tables replaced."""

        def open_table(table: Table) -> DataFrame:
            return tables[table] if table in tables else self[table]

        return replace(self, open_table=open_table)

    def write(self, folder: str, tables: Sequence[Table] = TABLES) -> Self:
        """Write ``tables``, including empty ones, to ``folder`` and return the stored timetable."""
        spark = self[tables[0]].sparkSession
        if self.source_dir and qualify_path(spark, self.source_dir) == qualify_path(
            spark, folder
        ):
            raise ValueError(
                f"Writing to {folder} would destroy the tables being read from it."
            )
        writes = [
            partial(save_table, self._stored(table), folder, table.name)
            for table in tables
        ]
        run_concurrently(spark, writes)
        return self.read(spark, folder)

    def _stored(self, table: Table) -> DataFrame:
        rows = self[table]
        if table is TIMING_POINT and STOP_ACCESSIBILITY_COLUMN in rows.columns:
            return rows.select(*table.columns, STOP_ACCESSIBILITY_COLUMN)
        return rows.select(table.columns)
