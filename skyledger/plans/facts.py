"""The two fact tables of the detail layer. Both exclude flights with a null ``cancelled`` flag.

Each is built from three lookup joins and a projection, without shuffling the flights. The
``*_dttm_local`` columns are absolute timestamps, converted from the origin's local time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions import labels
from skyledger.plans.airports import with_airports
from skyledger.plans.timelines import DEPARTURE, with_scheduled_departure
from skyledger.plans.zones import with_listed_origin_zones
from skyledger.schemas import DELAY_CAUSE_COLUMNS

PERFORMED_KEY = ("carrier_flight_number", "flight_dttm_local", "origin_airport_dk")
CANCELLED_KEY = ("carrier_flight_number", "sched_dttm_local", "origin_airport_dk")

_COMMON_COLUMNS = (
    "carrier_code",
    "carrier_flight_number",
    "origin_airport_dk",
    "dest_airport_dk",
    "tail_num",
    "distance",
    "origin_country",
    "dest_country",
    f"{labels.flight_type('origin_country', 'dest_country')} AS flight_type",
)


class FactInputs(NamedTuple):
    """Staged flights and the two lookup tables needed to build the fact tables."""

    flights: DataFrame
    airports: DataFrame
    zones: DataFrame

    def where(self, condition: str) -> FactInputs:
        """Return a copy with ``flights`` filtered by ``condition``."""
        return self._replace(flights=self.flights.where(condition))


def _with_local_time_and_airports(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> DataFrame:
    departures_df = with_scheduled_departure(with_listed_origin_zones(flights, zones))
    return with_airports(
        departures_df,
        airports,
        airport_dk="airport_dk",
        country="iso_country",
        airport_type="airport_type",
    )


def performed_fact(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build the performed flights fact table, with delay-adjusted departures and delay reasons."""
    return _with_local_time_and_airports(
        flights.where("NOT cancelled"), airports, zones
    ).selectExpr(
        f"{DEPARTURE} AS flight_dttm_local",
        *_COMMON_COLUMNS,
        "dep_delay_min",
        f"{labels.delay_reason()} AS delay_reasons_code",
        "origin_airport_type",
        *DELAY_CAUSE_COLUMNS.values(),
        "flight_raw_id",
    )


def cancelled_fact(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build the cancelled flights fact table, with scheduled departure times."""
    return _with_local_time_and_airports(
        flights.where("cancelled"), airports, zones
    ).selectExpr(
        "scheduled_departure AS sched_dttm_local",
        *_COMMON_COLUMNS,
        "cancelled",
        "cancellation_code",
        "origin_airport_type",
        "flight_raw_id",
    )
