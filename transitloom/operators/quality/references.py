"""Referential integrity checks, run after loading because the load enforces no foreign keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from transitloom.operators.common.keys import union_by_name
from transitloom.schema import (
    DATAOWNER,
    DESTINATION,
    DESTINATION_VIA,
    LINE,
    PASSTIME,
    STOP_AREA,
    TIMING_POINT,
    USER_STOP,
    VALIDITY,
    Table,
)
from transitloom.sources.timetable import Timetable


class ForeignKey(NamedTuple):
    """A foreign key from ``source`` to the ``target`` column named by ``code``.

    Attributes:
        written_as: SQL expression for the source key values. Defaults to the ``code`` column.
        owner: The source column that holds the data owner of the target row.
        any_owner: Whether to match target rows regardless of data owner.
    """

    source: Table
    target: Table
    code: str
    written_as: str | None = None
    owner: str = "dataownercode"
    any_owner: bool = False


FOREIGN_KEYS = (
    ForeignKey(PASSTIME, LINE, "lineplanningnumber"),
    ForeignKey(PASSTIME, DESTINATION, "destinationcode"),
    ForeignKey(PASSTIME, USER_STOP, "userstopcode"),
    ForeignKey(PASSTIME, VALIDITY, "localservicelevelcode"),
    ForeignKey(VALIDITY, PASSTIME, "localservicelevelcode"),
    ForeignKey(
        DESTINATION_VIA,
        DESTINATION,
        "destinationcode",
        "explode(array_distinct(array(destinationcodep, destinationcodec)))",
    ),
    ForeignKey(
        USER_STOP, TIMING_POINT, "timingpointcode", owner="timingpointdataownercode"
    ),
    ForeignKey(LINE, DATAOWNER, "dataownercode"),
    ForeignKey(
        TIMING_POINT,
        STOP_AREA,
        "stopareacode",
        "nullif(stopareacode, '')",
        any_owner=True,
    ),
)


def find_orphans(timetable: Timetable) -> DataFrame:
    """Count the orphaned ``source_rows`` for each foreign key and missing key value."""
    return union_by_name(_find_orphans_for_key(timetable, fk) for fk in FOREIGN_KEYS)


def _find_orphans_for_key(timetable: Timetable, fk: ForeignKey) -> DataFrame:
    source_keys = (
        timetable[fk.source]
        .selectExpr(
            f"{fk.owner} AS dataownercode", f"{fk.written_as or fk.code} AS code"
        )
        .dropna(subset="code")
        .groupBy("dataownercode", "code")
        .agg(count("*").alias("source_rows"))
    )
    target_keys = timetable[fk.target].select(
        "dataownercode", col(fk.code).alias("code")
    )
    join_keys = ["code"] if fk.any_owner else ["dataownercode", "code"]
    return source_keys.join(
        target_keys.select(join_keys).distinct(), join_keys, "anti"
    ).select(
        lit(fk.source.name).alias("source_table"),
        lit(fk.target.name).alias("target_table"),
        "dataownercode",
        "code",
        "source_rows",
    )
