"""A handwritten archive for a small fictional city, with helpers for building variants.

``c2`` is the current calendar and has validity dates for service groups 10, 20 and 30. ``p1`` and
``p2`` both contain groups 10 and 20, ``p3`` has a newer version of group 10, and group 30 has no
planning data.
"""

import gzip
from datetime import datetime
from pathlib import Path

from transitloom import schema
from transitloom.schema import Table
from transitloom.sources.restore import DeliveryFolders

AS_OF = datetime(2024, 1, 31)


def make_header(
    kind: str, created_at: str = "2024-01-30T03:00:00", subscription: str = "city"
) -> str:
    """Build the header line of a calendar or planning file."""
    return f"\\Gtimetable_{kind}|x|{subscription}|||UTF-8|0.1|{created_at}|"


def section(table: Table, *records: str) -> list[str]:
    """Build a section with labels in the table's column order."""
    return [f"\\T{table.section}|x", "\\L" + "|".join(table.columns), *records]


def make_calendar_file(
    created_at: str, *validity_records: str, subscription: str = "city"
) -> list[str]:
    """Build a calendar file with the three service groups and the given validity records."""
    return [
        make_header("calendar", created_at, subscription),
        *section(schema.SERVICE_GROUP, "GVB|10", "GVB|20", "GVB|30"),
        *section(schema.VALIDITY, *validity_records),
    ]


def planning(*passtimes: str) -> list[str]:
    """Build a planning file containing only passtime records."""
    return [make_header("planning"), *section(schema.PASSTIME, *passtimes)]


def make_passtime_record(
    level: int, journey_number: int | str, stop_type: str = "FIRST"
) -> str:
    """Build a passtime record, varying only the service group, journey number and stop type."""
    return f"GVB|{level}|50|{journey_number}|0|u1|R1|1|1|D1|06:00:00|06:00:00|A|UNKNOWN|{stop_type}|1|"


DATES = [
    "GVB|10|2024-02-01",
    "GVB|10|20240201",
    "GVB|20|2024-02-03",
    "GVB|30|2024-02-04",
]
FULL_PLANNING = [
    make_header("planning"),
    *section(schema.DATAOWNER, "GVB|PUCO|City Transit|1", "ALGEMEEN|ALG|Shared|\\0"),
    *section(schema.LINE, "GVB|50|50|Old name|\\0|METRO", "GVB|7|7|\\0|\\0|TRAM"),
    "\\TDESTINATION|x",
    "\\LDataOwnerCode|DestinationCode|DestinationName50|DestinationName16",
    "GVB|D1|North|North",
    "GVB|D2|Depot, gate 2|Depot",
    *section(schema.STOP_AREA, "ALGEMEEN|ctr|Centre"),
    *section(
        schema.TIMING_POINT,
        "ALGEMEEN|001|Café|Town|121000|487000|\\0|ctr",
        "ALGEMEEN|002|Bridge|Town|121200|487200|\\0|ctr",
        "ALGEMEEN|003|North|Town|233000|582000|\\0|\\0",
    ),
    *section(
        schema.USER_STOP,
        "GVB|u1|ALGEMEEN|001|1|1",
        "GVB|u2|ALGEMEEN|002|0|0",
        "GVB|u3|ALGEMEEN|003|0|1",
    ),
    *section(
        schema.PASSTIME,
        make_passtime_record(10, 99),
        "GVB|20|7|2|0|u3|R2|1|2|D2|08:00:00|08:00:00|Left|UNKNOWN|FIRST|1|35",
        "GVB|20|7|2|0|u1|R2|2|2|D2|08:30:00|08:31:00|A|UNKNOWN|LAST|0|35",
    ),
]
FILES = {
    "calendar/c1.gz": make_calendar_file(
        "2024-01-29T03:00:00+01:00", *DATES, "GVB|10|2024-01-31"
    ),
    "calendar/c2.gz": make_calendar_file("2024-01-30T03:00:00+01:00", *DATES),
    "planning/p1.gz": FULL_PLANNING,
    "planning/p2.gz": FULL_PLANNING,
    "planning/p3.gz": [
        *planning(
            "GVB|10|50|001|0|u1|R1|1|1|D1|23:50:00|23:50:00|A|ACCESSIBLE|FIRST|1|\\0",
            "GVB|10|50|001|0|u2|R1|2|1|D1|23:55:00|23:55:00|-|ACCESSIBLE|INFOPOINT|0|\\0",
            "GVB|10|50|001|0|u3|R1|3|1|D2|24:10:00|00:00:00|-|ACCESSIBLE|LAST|1|\\0",
        ),
        *section(schema.LINE, "GVB|50|50|Ring|\\0|METRO"),
    ],
}


def write_deliveries(root: Path, files: dict[str, list[str]]) -> DeliveryFolders:
    """Write gzip delivery files to the calendar and planning folders under ``root``."""
    folders = DeliveryFolders.under(str(root))
    for folder in folders:
        Path(folder).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (root / name).write_bytes(
            gzip.compress("".join(f"{line}\r\n" for line in lines).encode())
        )
    return folders
