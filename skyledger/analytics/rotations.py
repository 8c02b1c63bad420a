"""Aircraft turnarounds and delay propagation, based on each flight's current report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.clocks import SECONDS_PER_HOUR, minutes_between, time_bucket
from skyledger.operators.ordered import collapse_runs_in_slices, with_previous
from skyledger.plans.timelines import with_departures, with_departures_and_arrivals
from skyledger.plans.versions import current_reports

_LEG_COLUMNS = ("dest_code", "scheduled_dep_tm", "dep_delay_min", "arr_delay_min")


def _get_performed_legs(flights: DataFrame, *extra_columns: str) -> DataFrame:
    current_flights = current_reports(
        flights, "tail_num", "cancelled", *_LEG_COLUMNS, *extra_columns
    )
    return current_flights.where("NOT cancelled AND tail_num IS NOT NULL")


def _with_previous_leg(legs: DataFrame, lag_columns: Sequence[str]) -> DataFrame:
    return with_previous(
        legs,
        keys=["tail_num"],
        order=["scheduled_departure", "flight_raw_id"],
        slice_by=time_bucket("scheduled_departure", SECONDS_PER_HOUR),
        carry=["flight_raw_id", "dest_code", *lag_columns],
    )


def compute_turnarounds(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute scheduled and actual ground time between legs, and whether their airports match."""
    legs = with_departures_and_arrivals(
        _get_performed_legs(flights, "scheduled_arr_tm"), zones
    )
    timed_legs = legs.where("scheduled_arrival IS NOT NULL")
    scheduled_ground_minutes = minutes_between(
        "previous.scheduled_arrival", "scheduled_departure"
    )
    return (
        _with_previous_leg(timed_legs, ["scheduled_arrival", "arrival"])
        .where("previous IS NOT NULL")
        .selectExpr(
            "flight_raw_id",
            "previous.flight_raw_id AS previous_raw_id",
            "tail_num",
            "origin_code",
            f"{scheduled_ground_minutes} AS scheduled_ground_min",
            f"{minutes_between('previous.arrival', 'departure')} AS ground_min",
            "coalesce(previous.dest_code = origin_code, false) AS connected",
        )
    )


def find_delay_propagation_chains(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Find each chain of consecutive late-aircraft delays and the late arrival that started it."""
    legs = with_departures(_get_performed_legs(flights, "late_aircraft_min"), zones)
    timed_legs = legs.where("scheduled_departure IS NOT NULL")
    has_propagated_delay = "late_aircraft_min > 0 AND previous.arr_delay_min > 0 AND previous.dest_code = origin_code"
    propagated_delays = (
        _with_previous_leg(timed_legs, ["origin_code", "arr_delay_min"])
        .where(has_propagated_delay)
        .selectExpr(
            "tail_num",
            "struct(scheduled_departure, flight_raw_id, previous AS root) AS head",
            "struct(scheduled_departure, flight_raw_id) AS tip",
            "1L AS knock_on_flights",
            "late_aircraft_min AS minutes",
        )
    )
    chains = collapse_runs_in_slices(
        propagated_delays,
        keys=["tail_num"],
        order=["tip"],
        slice_by=time_bucket("tip.scheduled_departure", SECONDS_PER_HOUR),
        continues="head.root.flight_raw_id = lag(tip.flight_raw_id) {window}",
        folds={
            "head": "min(head)",
            "tip": "max(tip)",
            "knock_on_flights": "sum(knock_on_flights)",
            "minutes": "sum(minutes)",
        },
    )
    return chains.selectExpr(
        "head.root.flight_raw_id AS root_raw_id",
        "tail_num",
        "head.root.origin_code AS root_origin_code",
        "head.root.arr_delay_min AS root_arr_delay_min",
        "knock_on_flights",
        "cast(minutes AS decimal(22,2)) AS knock_on_minutes",
        "tip.flight_raw_id AS last_raw_id",
    )
