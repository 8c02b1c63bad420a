"""Builders for test rows and files. All flights, airports and carriers are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.operators.frames import create_local_df, parse_schema
from skyledger.sources.landing import LandingZone

LOADED_AT = datetime(2026, 1, 5, 6, tzinfo=UTC)
AIRPORT_HEADERS = tuple(field.header for field in schemas.AIRPORT_FIELDS)

_SNAPSHOT_TABLES = {
    "flights_raw": schemas.STAGED_FLIGHTS_SCHEMA,
    "airports": schemas.AIRPORTS_SCHEMA,
    "etl_load_log": schemas.LEDGER_SCHEMA,
    "timezone_rows": schemas.ZONES_SCHEMA,
    "landing_lines": schemas.DELIVERED_LINES_SCHEMA,
    "airport_lines": schemas.FILE_LINES_SCHEMA,
}


def flight(**overrides) -> dict:
    """Build a staged, on-time flight from AAA to BBB, with optional column overrides."""
    row = {
        "flight_dt": date(2024, 3, 1),
        "carrier_code": "C1",
        "tail_num": "N1",
        "carrier_flight_number": "1",
        "origin_code": "AAA",
        "dest_code": "BBB",
        "distance": 300,
        "scheduled_dep_tm": "0900",
        "scheduled_arr_tm": "1000",
        "dep_delay_min": 0,
        "arr_delay_min": 0,
        "cancelled": False,
        "loaded_at": LOADED_AT,
        "source_file": "flights/2026-01-05/a.csv.gz",
    } | overrides
    for column in schemas.AMOUNT_COLUMNS:
        if row.get(column) is not None:
            row[column] = Decimal(str(row[column]))
    return row


def make_ledger_entry(
    id: int, source_file: str | None, status: str = "success", **overrides
) -> dict:
    """Build a ledger row for the flight ingestion flow."""
    return {
        "id": id,
        "flow_name": "stg_flights_raw",
        "source_file": source_file,
        "rows_loaded": 1,
        "status": status,
        "loaded_at": LOADED_AT,
        "updated_at": LOADED_AT,
    } | overrides


def make_staged_flights_df(spark: SparkSession, flights: Iterable[dict]) -> DataFrame:
    """Build a staged flights DataFrame, defaulting missing IDs to the row's position."""
    rows = ({"flight_raw_id": raw_id} | row for raw_id, row in enumerate(flights, 1))
    return create_local_df(spark, rows, schemas.STAGED_FLIGHTS_SCHEMA)


def make_airports_df(spark: SparkSession, *codes: str | None) -> DataFrame:
    rows = ({"airport_dk": key, "iata_code": code} for key, code in enumerate(codes, 1))
    return create_local_df(spark, rows, schemas.AIRPORTS_SCHEMA)


def make_timezones_df(spark: SparkSession, **zones: str) -> DataFrame:
    rows = ({"iata_code": code, "timezone": zone} for code, zone in zones.items())
    return create_local_df(spark, rows, schemas.ZONES_SCHEMA)


def write_snapshot(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a Parquet snapshot. Omitted tables are written with no rows."""
    for name, schema in _SNAPSHOT_TABLES.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(parse_schema(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def csv_line(fields: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_lines(header: Sequence[str], records: Iterable[Mapping]) -> list[str]:
    """Build CSV lines with the header as given, looking up fields by trimmed, lowercase name."""
    names = [name.strip().lower() for name in header]
    return [csv_line(header), *(csv_line(map(record.get, names)) for record in records)]


def make_flight_record(**fields) -> dict:
    """Build a valid flight CSV record, with optional field overrides."""
    return {
        "flightdate": "2024-03-01",
        "reporting_airline": "C1",
        "flight_number_reporting_airline": "1",
        "origin": "AAA",
        "dest": "BBB",
        "distance": "300",
        "crsdeptime": "0900",
        "depdelayminutes": "0",
        "cancelled": "0",
    } | fields


def make_flight_csv_lines(*records: Mapping) -> list[str]:
    return make_csv_lines(schemas.FLIGHT_HEADERS, records)


class LandingZoneWriter:
    """Writes test files to a local landing zone."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        root.mkdir()
        self.root = root
        self.landing = LandingZone(spark, str(root))

    def send(self, path: str, lines: Iterable[str], line_end: str = "\n") -> str:
        content = "".join(line + line_end for line in lines).encode()
        target = self.root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(gzip.compress(content) if path.endswith(".gz") else content)
        return str(target)

    def flights(self, name: str, *records: Mapping) -> None:
        self.send(f"flights/{name}.csv.gz", make_flight_csv_lines(*records))

    def airports(self, *codes: str | None) -> str:
        records = (
            {"id": row_id, "iata_code": code} for row_id, code in enumerate(codes, 1)
        )
        return self.send("airports.csv", make_csv_lines(AIRPORT_HEADERS, records))

    def zones(self, **zones: str) -> str:
        return self.send("zones.csv", ["code,zone", *map(csv_line, zones.items())])
