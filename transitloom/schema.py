"""Schemas of the ten timetable tables: columns, types, size limits and primary keys.

Decoding, validation and storage are all generated from these definitions, so a new column only
needs to be declared here.
"""

from dataclasses import dataclass
from enum import Enum

GROUP_KEY = ["dataownercode", "localservicelevelcode"]
ROUTE_KEY = ["dataownercode", "lineplanningnumber"]
JOURNEY_KEY = [*GROUP_KEY, "lineplanningnumber", "journeynumber", "fortifyordernumber"]
PATTERN_KEY = [*GROUP_KEY, "lineplanningnumber", "journeypatterncode"]
CALL_ORDER = ["userstopordernumber", "userstopcode"]


class FieldType(Enum):
    """A column's logical data type. The enum value is its default Spark type."""

    TEXT = "string"
    INTEGER = "int"
    BOOLEAN = "boolean"
    DATE = "date"


@dataclass(frozen=True)
class Field:
    """A column definition. ``size`` is the maximum length in code points or integer digits."""

    name: str
    kind: FieldType
    size: int | None = None
    key: bool = False
    optional: bool = False

    @property
    def spark_type(self) -> str:
        """The Spark type used for storage. Integer key columns are stored as ``bigint``."""
        return (
            "bigint" if self.kind is FieldType.INTEGER and self.key else self.kind.value
        )


@dataclass(frozen=True)
class Table:
    """A table definition, identified by ``name`` in storage and by ``section`` in deliveries."""

    name: str
    section: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        """The primary key column names."""
        return [field.name for field in self.fields if field.key]

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [field.name for field in self.fields if not field.key]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)


_OWNER_FIELD = Field("dataownercode", FieldType.TEXT, 10, key=True)
_SERVICE_LEVEL_FIELD = Field("localservicelevelcode", FieldType.TEXT, 10, key=True)

DATAOWNER = Table(
    "dataowner",
    "DATAOWNER",
    (
        _OWNER_FIELD,
        Field("dataownertype", FieldType.TEXT, 10),
        Field("dataownername", FieldType.TEXT, 30),
        Field("dataownercompanynumber", FieldType.INTEGER, 3, optional=True),
    ),
)

LINE = Table(
    "transit_line",
    "LINE",
    (
        _OWNER_FIELD,
        Field("lineplanningnumber", FieldType.TEXT, 10, key=True),
        Field("linepublicnumber", FieldType.TEXT, 4),
        Field("linename", FieldType.TEXT, 50, optional=True),
        Field("linevetagnumber", FieldType.INTEGER, 3, optional=True),
        Field("transporttype", FieldType.TEXT, 5),
    ),
)

DESTINATION = Table(
    "destination",
    "DESTINATION",
    (
        _OWNER_FIELD,
        Field("destinationcode", FieldType.TEXT, 10, key=True),
        Field("destinationname50", FieldType.TEXT, 50),
        Field("destinationname30", FieldType.TEXT, 30, optional=True),
        Field("destinationname24", FieldType.TEXT, 24, optional=True),
        Field("destinationname19", FieldType.TEXT, 19, optional=True),
        Field("destinationname16", FieldType.TEXT, 16),
        Field("destinationdetail24", FieldType.TEXT, 24, optional=True),
        Field("destinationdetail19", FieldType.TEXT, 19, optional=True),
        Field("destinationdetail16", FieldType.TEXT, 16, optional=True),
        Field("destinationdisplay16", FieldType.TEXT, 16, optional=True),
    ),
)

DESTINATION_VIA = Table(
    "destinationvia",
    "DESTINATIONVIA",
    (
        _OWNER_FIELD,
        Field("destinationcodep", FieldType.TEXT, 10, key=True),
        Field("destinationcodec", FieldType.TEXT, 10, key=True),
        Field("destinationviaordernr", FieldType.INTEGER),
    ),
)

TIMING_POINT = Table(
    "timingpoint",
    "TIMINGPOINT",
    (
        _OWNER_FIELD,
        Field("timingpointcode", FieldType.TEXT, 10, key=True),
        Field("timingpointname", FieldType.TEXT, 50),
        Field("timingpointtown", FieldType.TEXT, 50),
        Field("locationx_ew", FieldType.INTEGER, optional=True),
        Field("locationy_ns", FieldType.INTEGER, optional=True),
        Field("locationz", FieldType.INTEGER, optional=True),
        Field("stopareacode", FieldType.TEXT, 10, optional=True),
    ),
)

USER_STOP = Table(
    "usertimingpoint",
    "USERTIMINGPOINT",
    (
        _OWNER_FIELD,
        Field("userstopcode", FieldType.TEXT, 10, key=True),
        Field("timingpointdataownercode", FieldType.TEXT, 10),
        Field("timingpointcode", FieldType.TEXT, 10),
        Field("getin", FieldType.BOOLEAN),
        Field("getout", FieldType.BOOLEAN),
    ),
)

STOP_AREA = Table(
    "stoparea",
    "STOPAREA",
    (
        _OWNER_FIELD,
        Field("stopareacode", FieldType.TEXT, 10, key=True),
        Field("stopareaname", FieldType.TEXT, 50),
    ),
)

PASSTIME = Table(
    "passtime",
    "LOCALSERVICEGROUPPASSTIME",
    (
        _OWNER_FIELD,
        _SERVICE_LEVEL_FIELD,
        Field("lineplanningnumber", FieldType.TEXT, 10, key=True),
        Field("journeynumber", FieldType.INTEGER, 6, key=True),
        Field("fortifyordernumber", FieldType.INTEGER, 2, key=True),
        Field("userstopcode", FieldType.TEXT, 10, key=True),
        Field("journeypatterncode", FieldType.TEXT, 10),
        Field("userstopordernumber", FieldType.INTEGER, 3, key=True),
        Field("linedirection", FieldType.INTEGER, 1),
        Field("destinationcode", FieldType.TEXT, 10),
        Field("targetarrivaltime", FieldType.TEXT, 8),
        Field("targetdeparturetime", FieldType.TEXT, 8),
        Field("sidecode", FieldType.TEXT, 10, optional=True),
        Field("wheelchairaccessible", FieldType.TEXT, 13),
        Field("journeystoptype", FieldType.TEXT, 12),
        Field("istimingstop", FieldType.BOOLEAN),
        Field("productformulatype", FieldType.TEXT, 10, optional=True),
    ),
)

SERVICE_GROUP = Table(
    "service_group", "LOCALSERVICEGROUP", (_OWNER_FIELD, _SERVICE_LEVEL_FIELD)
)

VALIDITY = Table(
    "group_validity",
    "LOCALSERVICEGROUPVALIDITY",
    (
        _OWNER_FIELD,
        _SERVICE_LEVEL_FIELD,
        Field("operationdate", FieldType.DATE, key=True),
    ),
)

DIMENSIONS = (
    DATAOWNER,
    LINE,
    DESTINATION,
    DESTINATION_VIA,
    TIMING_POINT,
    USER_STOP,
    STOP_AREA,
    SERVICE_GROUP,
)
TABLES = (*DIMENSIONS, PASSTIME, VALIDITY)
