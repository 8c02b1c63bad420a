"""Schemas for the source files and the core warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

AMOUNT_TYPE = "decimal(12,2)"
COORDINATE_TYPE = "decimal(12,8)"


class Field(NamedTuple):
    """Mapping from a source file header to its staging column name and type."""

    header: str
    column: str
    type: str


def _to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.column} {field.type}" for field in fields)


# The required fields of a flight file, in their standard order.
FLIGHT_FIELDS = (
    Field("flightdate", "flight_dt", "date"),
    Field("reporting_airline", "carrier_code", "string"),
    Field("tail_number", "tail_num", "string"),
    Field("flight_number_reporting_airline", "carrier_flight_number", "string"),
    Field("origin", "origin_code", "string"),
    Field("dest", "dest_code", "string"),
    Field("distance", "distance", AMOUNT_TYPE),
    Field("crsdeptime", "scheduled_dep_tm", "string"),
    Field("deptime", "actual_dep_tm", "string"),
    Field("depdelayminutes", "dep_delay_min", AMOUNT_TYPE),
    Field("crsarrtime", "scheduled_arr_tm", "string"),
    Field("arrtime", "actual_arr_tm", "string"),
    Field("arrdelayminutes", "arr_delay_min", AMOUNT_TYPE),
    Field("taxiout", "taxi_out_min", AMOUNT_TYPE),
    Field("wheelsoff", "wheels_off_tm", "string"),
    Field("wheelson", "wheels_on_tm", "string"),
    Field("taxiin", "taxi_in_min", AMOUNT_TYPE),
    Field("carrierdelay", "carrier_delay_min", AMOUNT_TYPE),
    Field("weatherdelay", "weather_delay_min", AMOUNT_TYPE),
    Field("nasdelay", "nas_delay_min", AMOUNT_TYPE),
    Field("securitydelay", "security_delay_min", AMOUNT_TYPE),
    Field("lateaircraftdelay", "late_aircraft_min", AMOUNT_TYPE),
    Field("cancelled", "cancelled", "boolean"),
    Field("cancellationcode", "cancellation_code", "string"),
)

# The required fields of the airport directory file, in their standard order.
AIRPORT_FIELDS = (
    Field("id", "airport_id", "bigint"),
    Field("ident", "ident", "string"),
    Field("type", "airport_type", "string"),
    Field("name", "airport_name", "string"),
    Field("latitude_deg", "latitude_deg", COORDINATE_TYPE),
    Field("longitude_deg", "longitude_deg", COORDINATE_TYPE),
    Field("elevation_ft", "elevation_ft", "int"),
    Field("continent", "continent", "string"),
    Field("iso_country", "iso_country", "string"),
    Field("iso_region", "iso_region", "string"),
    Field("municipality", "municipality", "string"),
    Field("scheduled_service", "scheduled_service", "string"),
    Field("icao_code", "icao_code", "string"),
    Field("iata_code", "iata_code", "string"),
    Field("gps_code", "gps_code", "string"),
    Field("local_code", "local_code", "string"),
    Field("home_link", "home_link", "string"),
    Field("wikipedia_link", "wikipedia_link", "string"),
    Field("keywords", "keywords", "string"),
)

FLIGHT_HEADERS = tuple(field.header for field in FLIGHT_FIELDS)
FLIGHT_COLUMNS = tuple(field.column for field in FLIGHT_FIELDS)
AMOUNT_COLUMNS = tuple(
    field.column for field in FLIGHT_FIELDS if field.type == AMOUNT_TYPE
)
CLOCK_COLUMNS = tuple(column for column in FLIGHT_COLUMNS if column.endswith("_tm"))

# Maps each delay cause to its delay-minutes column, in order of precedence.
DELAY_CAUSE_COLUMNS = {
    "CARRIER": "carrier_delay_min",
    "WEATHER": "weather_delay_min",
    "NAS": "nas_delay_min",
    "SECURITY": "security_delay_min",
    "LATE_AIRCRAFT": "late_aircraft_min",
}

# Staged rows that share this key are versions of the same flight.
FLIGHT_NATURAL_KEY = (
    "flight_dt",
    "carrier_code",
    "carrier_flight_number",
    "origin_code",
)

STAGED_FLIGHTS_SCHEMA = (
    f"flight_raw_id bigint, flight_year int, flight_month int, {_to_ddl(FLIGHT_FIELDS)}, "
    "loaded_at timestamp, source_file string"
)
AIRPORTS_SCHEMA = f"airport_dk bigint, {_to_ddl(AIRPORT_FIELDS)}, timezone string, loaded_at timestamp"
ZONES_SCHEMA = "iata_code string, timezone string"
LEDGER_SCHEMA = (
    "id bigint, flow_name string, source_file string, flight_dt date, rows_loaded bigint, "
    "status string, error_message string, loaded_at timestamp, updated_at timestamp"
)
FILE_LINES_SCHEMA = "line_no bigint, line_text string"
DELIVERED_LINES_SCHEMA = f"source_file string, {FILE_LINES_SCHEMA}"

_FACT_COMMON_DDL = (
    "carrier_code string, carrier_flight_number string, origin_airport_dk bigint, "
    f"dest_airport_dk bigint, tail_num string, distance {AMOUNT_TYPE}, origin_country string, "
    "dest_country string, flight_type string"
)
PERFORMED_FACT_SCHEMA = (
    f"flight_dttm_local timestamp, {_FACT_COMMON_DDL}, dep_delay_min {AMOUNT_TYPE}, "
    "delay_reasons_code string, origin_airport_type string, "
    + ", ".join(f"{column} {AMOUNT_TYPE}" for column in DELAY_CAUSE_COLUMNS.values())
)
CANCELLED_FACT_SCHEMA = (
    f"sched_dttm_local timestamp, {_FACT_COMMON_DDL}, cancelled boolean, "
    "cancellation_code string, origin_airport_type string"
)

_MART_COMMON_DDL = (
    "flight_date date, flight_hour int, flight_day_of_week int, carrier_code string, "
    "origin_airport_dk bigint, origin_airport_type string"
)
DELAY_MART_SCHEMA = (
    f"{_MART_COMMON_DDL}, flight_range string, total_flights bigint, total_delayed_flights bigint, "
    f"avg_delay_mins {AMOUNT_TYPE}, delayed_pct {AMOUNT_TYPE}, "
    + ", ".join(
        f"avg_{column} {AMOUNT_TYPE}" for column in DELAY_CAUSE_COLUMNS.values()
    )
)
CANCELLATION_MART_SCHEMA = (
    f"{_MART_COMMON_DDL}, cancellation_code string, total_cancelled_flights bigint"
)
