"""A small synthetic snapshot deliberately full of malformed values, duplicates and hot keys.

Low-cardinality airports, aircraft and flight numbers produce key collisions, dense connections and
long chains. The dates cluster around daylight saving time transitions.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from skyledger.schemas import DELAY_CAUSE_COLUMNS, FLIGHT_HEADERS
from tests.builders import (
    AIRPORT_HEADERS,
    LOADED_AT,
    make_ledger_entry,
    make_csv_lines,
    flight,
    make_flight_csv_lines,
    make_flight_record,
    write_snapshot,
)

TIMEZONES = [
    ("HUB", "America/New_York"),
    ("AAA", "America/Chicago"),
    ("AAA", "America/Denver"),
    ("BBB", "Pacific/Guam"),
    ("BBB", "Pacific/Guam"),
    ("CCC", "Pacific/Pago_Pago"),
    ("DDD", "Mars/Olympus"),
    ("EEE", "N/A"),
    ("FFF", "America/St_Johns"),
    ("FFF", " UTC"),
    ("NA", "Europe/Berlin"),
    ('a,"b"', "two\nlines"),
    ("", ""),
    (None, None),
]
AIRPORTS = [
    ("HUB", "XA", 40, -74),
    ("AAA", "XA", 41, 179.9),
    ("AAA", None, None, 5),
    ("BBB", "NA", 13, 144),
    ("CCC", "XC", 95, 0),
    ("DDD", "XA", 41, -179.9),
    ("FFF", "XF", 40, -74),
    ("NA", "NA", -89.9, 3),
    (None, "XA", 39, -74),
    (None, None, None, None),
]
AIRPORT_CODES = ["HUB"] * 8 + [
    "AAA",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "NA",
    "hub",
    "",
    None,
]
DAYS = [
    date(2023, 11, 4),
    date(2023, 11, 5),
    date(2024, 2, 29),
    *(date(2024, 3, d) for d in (9, 10, 11)),
]
EDGE_CASE_TIMES = [
    "2400",
    "130",
    "0130",
    "0230",
    "5",
    "",
    "12345",
    "1275",
    "2401",
    "9:30",
    "٠٩٣٠",
    None,
]
DELAYS = [0, 0, 0, 5, 29.99, 30, 45, 61, 150, 200, 1500, -3, -40, 0.01, None]


def _generate_flights(rng: random.Random) -> list[dict]:
    def generate_time() -> str | None:
        valid_time = f"{rng.randrange(24):02}{rng.randrange(0, 60, 10):02}"
        return rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.2 else valid_time

    flights = []
    for raw_id in rng.sample(range(1, 2_000_000), 2500):
        day = rng.choice(DAYS)
        load_lag = timedelta(
            days=rng.choice([731] * 8 + [700, 740, 800]),
            minutes=rng.choice([0, 2, 1438]),
        )
        loaded_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + load_lag
        row = flight(
            flight_dt=day if rng.random() < 0.99 else None,
            carrier_code=rng.choice(["C1"] * 6 + ["C2", "C2", "c1", None]),
            tail_num=rng.choice(
                ["N1"] * 4 + ["N2", "N3", f"N{rng.randrange(50)}", "", None]
            ),
            carrier_flight_number=rng.choice([*map(str, range(60)), "01", None, None]),
            origin_code=rng.choice(AIRPORT_CODES),
            dest_code=rng.choice(AIRPORT_CODES),
            distance=rng.choice([499.99, 500, 1499.99, 1500, 9000, -1, None]),
            scheduled_dep_tm=generate_time(),
            actual_dep_tm=generate_time(),
            scheduled_arr_tm=generate_time(),
            dep_delay_min=rng.choice(DELAYS),
            arr_delay_min=rng.choice(DELAYS),
            taxi_out_min=rng.choice([10, 20, 30.5, 0, 3000, None]),
            cancelled=rng.choice([False] * 8 + [True, True, None]),
            cancellation_code=rng.choice(["A", "a ", None, None]),
            **{
                cause: rng.choice([None, None, 0, 7, 7, 12.5, -1])
                for cause in DELAY_CAUSE_COLUMNS.values()
            },
        )
        if flights and rng.random() < 0.25:
            row = rng.choice([flights[0], rng.choice(flights)]) | {
                "tail_num": row["tail_num"]
            }
        path = rng.choice(
            [f"flights/{loaded_at.date()}/{name}.csv.gz" for name in "aab"] + ["x.csv"]
        )
        flights.append(
            row | {"flight_raw_id": raw_id, "loaded_at": loaded_at, "source_file": path}
        )
    return flights


def _generate_ledger_rows(rng: random.Random, flights: list[dict]) -> list[dict]:
    rows = [
        make_ledger_entry(1, "flights/2026-04-01/b.csv.gz"),
        make_ledger_entry(2, "flights/2026-04-02/a.csv.gz", "error"),
    ]
    for entry_id in range(3, 150):
        sample = rng.choice(flights)
        staged_count = sum(
            row["source_file"] == sample["source_file"] for row in flights
        )
        rows.append(
            make_ledger_entry(
                entry_id,
                rng.choice([sample["source_file"]] * 9 + [None]),
                rng.choice(["success", "success", "error", "error", "Success"]),
                flow_name=rng.choice(["stg_flights_raw", "other"]),
                rows_loaded=rng.choice([staged_count] * 4 + [1]),
                error_message=rng.choice([None] * 4 + ["", "timed out"]),
                loaded_at=sample["loaded_at"]
                + timedelta(seconds=rng.choice([-1, 0, 200, 300, 301])),
            )
        )
    return rows


def _build_flight_files() -> dict[str, list[str]]:
    def make_valid_records(day: int, count: int, **fields) -> list[dict]:
        numbers = (
            {"flight_number_reporting_airline": f"{count}{n}"} for n in range(count)
        )
        return [
            make_flight_record(flightdate=f"2024-4-{day}", **number, **fields)
            for number in numbers
        ]

    reordered_header = [
        "Remarks",
        *(f" {name.upper()} " for name in reversed(FLIGHT_HEADERS)),
    ]
    header, line = make_flight_csv_lines(make_flight_record())
    return {
        "flights/2026-04-01/a.csv.gz": [
            "\ufeff" + header,
            "",
            *make_flight_csv_lines(*make_valid_records(1, 7))[1:],
            "",
        ],
        "flights/2026-04-01/b.csv.gz": make_csv_lines(
            reordered_header, make_valid_records(1, 2, remarks='a,"b"\n\nc\\')
        ),
        "flights/2026-04-02/a.csv.gz": make_flight_csv_lines(
            *make_valid_records(3, 3, cancelled="1.00", distance=" 1e2 ")
        ),
        "flights/2026-04-02/_late/.b [1]%20+é.csv.gz": make_flight_csv_lines(
            *make_valid_records(3, 1, distance="1.005")
        ),
        "flights/2026-04-03/a {x}*.csv.gz": make_flight_csv_lines(
            *make_valid_records(5, 2, tail_number='N"1', taxiin=".5")
        ),
        "flights/2026-04-03/b.csv.gz": [header, line, line + ","],
        "flights/2026-04-03/c.csv.gz": make_flight_csv_lines(
            make_flight_record(flightdate="2026-04-03")
        ),
        "flights/2026-04-04/a.csv.gz": [header, "2024-04-07,C1,N1,5", *[line] * 2],
        "flights/2026-04-05/a.csv.gz": make_flight_csv_lines(
            make_flight_record(flightdate="2024-02-30", distance="1d")
        ),
        "flights/2026-04-05/b.csv.gz": make_flight_csv_lines(
            make_flight_record(distance="1e10"), make_flight_record(cancelled="true")
        ),
        "flights/2026-04-05/c.csv.gz": [header],
        "flights/2026-04-05/d.csv.gz": [""],
        "flights/2026-04-05/e.csv.gz": ["Origin,origin ,,x", "AAA,BBB"],
        "flights/2026-04-05/f.csv.gz": [header, " "],
        "flights/2026-04-06/notes.txt": ["no flight file"],
        "flights/2026-04-31/a.csv.gz": [header, line],
        "flights/2026-4-7/a.csv.gz": [header, line],
    }


def _build_airport_file() -> list[str]:
    records = [
        {
            "id": "4",
            "iata_code": "BBB",
            "name": ' The "Old", Field\nEast ',
            "continent": "NA",
        },
        {
            "id": " +20 ",
            "iata_code": "AAA",
            "latitude_deg": "1.000000005",
            "elevation_ft": "-007",
        },
        {
            "id": "1",
            "iata_code": "HUB",
            "iso_country": "XA",
            "name": "Field 1",
            "type": "type 1",
        },
        {"id": "21", "iata_code": " ", "longitude_deg": "-1.5e2", "timezone": "UTC"},
        {"id": "20", "name": "back\\slash"},
        {"name": "no id"},
    ]
    lines = make_csv_lines(["timezone", *reversed(AIRPORT_HEADERS)], records)
    return ["\ufeff" + lines[0], *lines[1:], "", "UTC,short", lines[-1] + ",surplus"]


def _number_lines(lines: list[str], **extra_columns) -> list[dict]:
    return [
        {"line_no": i * 3000, "line_text": text, **extra_columns}
        for i, text in enumerate(lines, -1)
    ]


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    landing_lines = [
        line
        for path, lines in _build_flight_files().items()
        for line in _number_lines(lines, source_file=path)
    ]
    rng.shuffle(landing_lines)
    airports = [
        {
            "airport_dk": key * 2,
            "airport_id": key if key < 8 else rng.choice([1, None]),
            "airport_type": f"type {key % 3}",
            "airport_name": f"Field {key}",
            "municipality": None if key < 3 else f"Town {key}",
            "iata_code": code,
            "iso_country": country,
            "latitude_deg": latitude and Decimal(str(latitude)),
            "longitude_deg": longitude and Decimal(str(longitude)),
            "loaded_at": LOADED_AT,
        }
        for key, (code, country, latitude, longitude) in enumerate(AIRPORTS, 1)
    ]
    return write_snapshot(
        folder,
        flights_raw=flights,
        airports=airports,
        etl_load_log=_generate_ledger_rows(rng, flights),
        timezone_rows=[
            {"iata_code": code, "timezone": zone} for code, zone in TIMEZONES
        ],
        landing_lines=landing_lines,
        airport_lines=_number_lines(_build_airport_file()),
    )
