"""Generator for a small random dataset covering a wide range of edge cases.

All data is synthetic, including the deliberately corrupted records. Codes and times are drawn
from small pools so that ties, duplicates, cycles and missing references are common.
"""

from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from transitloom import schema
from transitloom.schema import FieldType, Table

OWNERS = ["A", "AB", "b"]
LEVELS = ["1", "01", "10", "2"]
LINES = ["1", "2", "07", "x"]
DESTINATIONS = ["D1", "D2", "D3", "D4", "d1"]
POINTS = ["", *(f"{number:02}" for number in range(24))]
USER_STOPS = [f"u{number}" for number in range(22)]
DAYS = [date(2024, 3, 14) + timedelta(days) for days in range(21)]
FIRST_DEPARTURE_SECONDS = [28800, 28800, 28920, 29100, 85800, 172500]
NAMES = [
    "Markt",
    " markt ",
    "Café",
    "Café",
    'De "Brug"',
    "Oost, West",
    "a\\b\\",
    '\\"',
    "🚏",
    "～",
    "#1",
    "NULL",
    "",
]
INVALID_TIMES = ["7.45", " 9:05:00", "12:61:00", "08:15", "", "０8:00:00"]
CREATION_TIMES = [
    "2024-03-07T02:30:00",
    "2024-03-10T02:30:00+01:00",
    "2024-03-13T02:30:01Z",
    "2024-03-21T23:59:59",
    "2024-03-22T00:00:00",
    "2024-03-23T06:00:00.250+01:00",
    "2024-03-23T06:00:00.250+01:00",
    "2024-03-31T02:30:00",
    "2024-02-30T01:00:00",
    "2024-03-20T24:00:00",
    "03/14/2024 02:10",
    "",
]
BAD_VALUES = {
    FieldType.TEXT: ["", "\\0", "x" * 51, "🚏" * 11, "a\\0b", "\\\\00"],
    FieldType.INTEGER: [
        "+1",
        " 1",
        "1.0",
        "-",
        "１",
        "1000",
        "2147483648",
        "-2147483648",
        "-0",
        "",
    ],
    FieldType.BOOLEAN: ["2", " 1", "ja", ""],
    FieldType.DATE: [
        "2024-02-30",
        "2024-0326",
        "2024-3-26",
        "20230229",
        "2024-03-26 ",
        "",
    ],
}

Rows = list[tuple]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate rows for an archive, a stored timetable and owner settings, keyed by table name."""
    rng = Random(seed)
    timetable = _generate_timetable(rng)
    deliveries, lines = _generate_archive(rng, timetable)
    settings = [
        ("A", "http://a.example/", ["1", "1", "none"]),
        ("AB", None, ["07"]),
        ("ALGEMEEN", "http://shared.example/", None),
        ("gone", "", []),
    ]
    tables = {table.name: rows for table, rows in timetable.items()}
    tables |= {
        "deliveries": deliveries,
        "delivery_lines": lines,
        "owner_settings": settings,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_timetable(rng: Random) -> dict[Table, Rows]:
    tables = (
        _generate_reference_tables(rng)
        | _generate_stop_tables(rng)
        | _generate_service_tables(rng)
    )
    for table, rows in _generate_peripheral_lines(rng).items():
        tables[table] += rows
    tables[schema.VALIDITY] += tables[schema.VALIDITY][::15]
    return tables


def _sample_key_combinations(rng: Random, *pools: list) -> Rows:
    return [key for key in product(*pools) if rng.random() < 0.88]


def _generate_reference_tables(rng: Random) -> dict[Table, Rows]:
    choice = rng.choice
    return {
        schema.DATAOWNER: [
            (code, "T", choice(NAMES), None) for code in ("A", "AB", "ALGEMEEN")
        ],
        schema.LINE: [
            (
                *key,
                "1",
                choice([None, "1", *NAMES]),
                7,
                choice(["BUS", "BUS", "TRAM", "TRAIN", "bus"]),
            )
            for key in _sample_key_combinations(rng, OWNERS, LINES)
        ],
        schema.DESTINATION: [
            (*key, choice(NAMES), None, None, None, "short", None, None, None, None)
            for key in _sample_key_combinations(rng, OWNERS, DESTINATIONS)
        ],
        schema.DESTINATION_VIA: [
            (*key, choice([1, 1, 2, -3]))
            for key in _sample_key_combinations(
                rng, OWNERS, DESTINATIONS[1:], DESTINATIONS[:3]
            )
        ],
    }


def _generate_stop_tables(rng: Random) -> dict[Table, Rows]:
    choice = rng.choice
    areas = ["n", "s", "e", "w"]

    def random_coordinate(base: int) -> int | None:
        coordinate = base + choice(
            [0, 0, 36, 48, 60, 61, 121, 150, 200, 250, 251, 9000, 30000]
        )
        return choice([coordinate] * 12 + [None, 0, -5])

    return {
        schema.TIMING_POINT: [
            (
                *key,
                choice(NAMES),
                choice(NAMES),
                *(random_coordinate(155000), random_coordinate(463000))[
                    :: choice([1] * 9 + [-1])
                ],
                choice([None, 3]),
                choice([None] * 8 + ["", *areas]),
            )
            for key in _sample_key_combinations(rng, ["ALGEMEEN"], POINTS)
            + _sample_key_combinations(rng, ["A"], POINTS[:8])
        ],
        schema.USER_STOP: [
            (
                *key,
                choice(["ALGEMEEN"] * 5 + ["A"]),
                choice(POINTS),
                True,
                choice([True, False]),
            )
            for key in _sample_key_combinations(rng, OWNERS, USER_STOPS)
        ],
        schema.STOP_AREA: [
            (*key, choice(NAMES[:2]))
            for key in _sample_key_combinations(rng, ["ALGEMEEN", "A"], areas[1:])
        ],
    }


def _generate_service_tables(rng: Random) -> dict[Table, Rows]:
    choice = rng.choice
    groups = list(product(OWNERS, LEVELS))

    def random_path() -> list[str]:
        nearby_stops = USER_STOPS[choice([0, 0, 6, 12]) :][:10]
        return choice(
            [nearby_stops[:4], rng.choices(nearby_stops, k=choice([1, 2, 4, 6]))]
        )

    return {
        schema.SERVICE_GROUP: groups,
        schema.VALIDITY: [
            (*group, day)
            for group in [*groups[1:], ("A", "unused")]
            for day in rng.sample(DAYS, choice([1, 4, 16, 19, 21]))
        ],
        schema.PASSTIME: [
            call
            for group in groups
            for line in rng.sample(LINES, 2)
            for call in _generate_calls(
                rng, (*group, line), random_path(), choice(FIRST_DEPARTURE_SECONDS)
            )
        ],
    }


def _generate_peripheral_lines(rng: Random) -> dict[Table, Rows]:
    """Generate an eight-line chain from one stop and a disconnected set of overlapping lines."""
    branch_stops = [POINTS[5], *(f"far{number}" for number in range(16))]
    disconnected_stops = [f"isle{number}" for number in range(6)]
    paths = [branch_stops[offset : offset + 3] for offset in range(0, 16, 2)]
    paths += [
        disconnected_stops[:3],
        disconnected_stops[:3],
        disconnected_stops[:4],
        disconnected_stops[:5],
        disconnected_stops[2:],
    ]
    return {
        schema.USER_STOP: [
            ("C", stop, "ALGEMEEN", stop, True, True)
            for stop in branch_stops + disconnected_stops
        ],
        schema.VALIDITY: [("C", "1", day) for day in DAYS],
        schema.PASSTIME: [
            call
            for line, path in enumerate(paths)
            for call in _generate_calls(
                rng, ("C", "1", str(line)), path, 29160 + 360 * line
            )
        ],
    }


def _generate_calls(
    rng: Random, line_key: tuple, path: list[str], first_departure: int
) -> Rows:
    """Generate calls for fixed-headway journeys in both directions of a path, with random errors."""
    choice = rng.choice

    def maybe_anomaly(anomalies: list, default: object) -> object:
        return choice(anomalies) if rng.random() < 0.04 else default

    def format_time(seconds: int) -> str:
        hours = choice([f"{seconds // 3600}", f"{seconds // 3600:02}"])
        return maybe_anomaly(
            INVALID_TIMES, f"{hours}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        )

    headway, calls = choice([120, 300, 900]), {}
    for journey_number in range(1, choice([3, 8, 12])):
        start = first_departure + headway * maybe_anomaly(
            [journey_number - 2, 0], journey_number - 1
        )
        direction = maybe_anomaly([0], 1 + journey_number // 4 % 2)
        stop_order = 0
        stops = path[::-1] if direction == 2 else path
        journey_key = (*line_key, journey_number, maybe_anomaly([1], 0))
        accessibility = choice(
            ["ACCESSIBLE", "ACCESSIBLE", "NOTACCESSIBLE", "UNKNOWN", "accessible"]
        )
        for position, stop in enumerate(stops):
            stop_order += maybe_anomaly([0, 5], 1)
            arrival = start + 120 * position + maybe_anomaly([-300, -120, 60], 0)
            stop_type = {0: "FIRST", len(stops) - 1: "LAST"}.get(
                position, "INTERMEDIATE"
            )
            departure = format_time(arrival + maybe_anomaly([30, -30], 0))
            calls[(*journey_key, stop, stop_order)] = (
                *journey_key,
                stop,
                maybe_anomaly(["p9"], f"p{direction}"),
                stop_order,
                direction,
                maybe_anomaly(DESTINATIONS, DESTINATIONS[direction]),
                format_time(arrival),
                choice([departure, "00:00:00"]) if stop_type == "LAST" else departure,
                choice([None, "-", "Left", "left", "A", "B", ""]),
                accessibility,
                maybe_anomaly(
                    ["INFOPOINT"],
                    maybe_anomaly(
                        ["FIRST", "LAST", "INFOPOINT", "infopoint"], stop_type
                    ),
                ),
                choice([True, False]),
                choice([None, "1", "2", "35", "36", "02"]),
            )
    return list(calls.values())


def _generate_archive(rng: Random, timetable: dict[Table, Rows]) -> tuple[Rows, Rows]:
    choice = rng.choice
    orphan_lines = ["\\Gtimetable_calendar", "\\TLINE", "\\Llabel", "record"]
    deliveries = []
    lines = [(-1, *line) for line in enumerate(orphan_lines)]
    bodies: dict[str, list[list[str]]] = {"calendar": [[]], "planning": [[]]}
    for delivery_id, (file_index, folder) in enumerate(product(range(24), bodies)):
        suffix = choice(["", "", " a%20b", "#[é]*", "A=1"])
        file_name = (
            f"2024-03-0{file_index % 3 + 1}-030000_{file_index * 7 % 24:02}{suffix}.gz"
        )
        landed_at = datetime(
            2024, 3, choice([4, 10, 14, 22, 23, 24]), choice([0, 2]), choice([0, 30])
        )
        deliveries.append(
            (
                delivery_id,
                folder,
                file_name,
                landed_at + choice([0, 0.5]) * timedelta(0, 1),
            )
        )

        body = _generate_file_body(rng, folder, timetable)
        if rng.random() < 0.25:
            body = choice(bodies[folder])[:: choice([1, 1, -1])]
        bodies[folder].append(body)
        kind = choice([folder] * 12 + ["calendar", "planning", ""])
        header = (
            f"\\Gtimetable_{kind}|x|{choice(['city', 'City', 'city ', ''])}|||UTF-8|0.1"
        )
        header_lines = choice(
            [[f"{header}|{choice(CREATION_TIMES)}|"]] * 14
            + [[header], [], ["", header]]
        )
        line_no = choice([1, 1, 4090, -3])
        for text in header_lines + body if file_index else []:
            lines.append((delivery_id, line_no, text))
            line_no += choice([1] * 20 + [2, 4096 - line_no % 4096, 10**12])
    return deliveries, lines


def _generate_file_body(
    rng: Random, folder: str, timetable: dict[Table, Rows]
) -> list[str]:
    pool = [*timetable[schema.SERVICE_GROUP], ("A", "unused")]
    groups = rng.sample(pool, 6) if folder == "calendar" else rng.sample(pool[:-2], 2)
    tables = (
        [schema.SERVICE_GROUP, schema.VALIDITY]
        if folder == "calendar"
        else schema.TABLES
    )
    body = rng.choice([[]] * 5 + [["before any section"], ["\\La|b", "1|2"]])
    for table in [*tables, rng.choice(tables)]:
        rows = timetable[table]
        if "localservicelevelcode" in table.columns:
            rows = [row for row in rows if row[:2] in groups]
        sample_fraction = rng.choice([0, 0.3, 0.97, 1, 1])
        rows = [row for row in rows if rng.random() < sample_fraction]
        body = body + _generate_section(
            rng, table, rows + rng.sample(rows, len(rows) // 12)
        )
    return body


def _generate_section(rng: Random, table: Table, rows: Rows) -> list[str]:
    choice = rng.choice
    fields = list(table.fields)
    fields = choice(
        [fields] * 14
        + [rng.sample(fields, len(fields))] * 4
        + [[field for field in fields if not field.optional]] * 3
        + [fields[1:], [*fields, fields[0]]]
    )
    labels = "\\L" + "|".join(
        choice([str.lower, str.upper])(field.name) for field in fields
    )
    section_name = choice([table.section] * 30 + [table.section.lower(), "NOTICE", ""])
    lines = [
        choice([f"\\T{section_name}|x", f"\\T{section_name}"]),
        choice([labels] * 30 + ["", f"{labels}|Ü"]),
    ]
    for row in rows:
        values = dict(zip(table.fields, row, strict=True))
        raw_values = [
            _serialize_value(rng, field.kind, values[field]) for field in fields
        ]
        if rng.random() < 0.04:
            position = rng.randrange(len(fields))
            raw_values[position] = choice(BAD_VALUES[fields[position].kind])
        lines.append(
            "|".join(
                choice(
                    [raw_values] * 80
                    + [raw_values[:1], raw_values[:-1], [*raw_values, ""]]
                )
            )
        )
        lines += choice(
            [[]] * 80 + [[""], ["\\Ca comment"], [labels], ["\\Gnot a header"]]
        )
    return lines


def _serialize_value(rng: Random, field_type: FieldType, value: object) -> str:
    if value is None:
        return rng.choice(["", "\\0"])
    if field_type is FieldType.BOOLEAN:
        return rng.choice(
            ["1", "t", "Yes", "ON"] if value else ["0", "False", "n", "off"]
        )
    if field_type is FieldType.INTEGER:
        return rng.choice([f"{value}", f"{value:012}"])
    if field_type is FieldType.DATE:
        return rng.choice([f"{value:%Y-%m-%d}", f"{value:%Y%m%d}"])
    return str(value)
