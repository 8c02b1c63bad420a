"""Convert a flight's local times to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clocks import (
    MINUTES_PER_DAY,
    SECONDS_PER_DAY,
    clock_minutes,
    add_minutes,
    wall_time,
)
from skyledger.functions.expressions import prevent_inlining
from skyledger.plans.zones import with_deduplicated_zones

# Records have no arrival date, so it is inferred within this range of days from the departure date.
FIRST_ARRIVAL_DAY, LAST_ARRIVAL_DAY = -1, 2

# Columns needed to derive a flight's timestamps, in addition to its date and origin.
TIMING_COLUMNS = (
    "dest_code",
    "scheduled_dep_tm",
    "scheduled_arr_tm",
    "dep_delay_min",
    "arr_delay_min",
)
DEPARTURE = add_minutes("scheduled_departure", "coalesce(dep_delay_min, 0)")
ARRIVAL = add_minutes("scheduled_arrival", "coalesce(arr_delay_min, 0)")


def _add_seconds(timestamp_expr: str, seconds: int | str) -> str:
    return f"timestamp_micros(unix_micros({timestamp_expr}) + {seconds} * 1000000L)"


def with_utc_timestamp(
    df: DataFrame, output_column: str, local_time_expr: str, role: str
) -> DataFrame:
    """Add the UTC timestamp for a local time at the origin or destination.

    An ambiguous time (DST overlap) resolves to the later occurrence, whereas Spark picks the
    earlier one. Near a transition, the next day's offset is therefore tried first and kept if it
    round-trips to the same local time. A nonexistent time (DST gap) uses the pre-transition offset.
    """
    zone_column = f"{role}_zone"
    offset_column = f"{role}_offset"
    next_day_expr = (
        f"to_utc_timestamp({_add_seconds('_wall', SECONDS_PER_DAY)}, {zone_column})"
    )
    later_utc_expr = f"if({offset_column} IS NULL, {_add_seconds(next_day_expr, -SECONDS_PER_DAY)}, NULL)"
    return df.selectExpr(
        "*", f"{local_time_expr} AS _wall", f"{later_utc_expr} AS _later"
    ).selectExpr(
        "* EXCEPT (_wall, _later)",
        f"CASE WHEN {offset_column} IS NOT NULL THEN {_add_seconds('_wall', f'-{offset_column}')} "
        f"WHEN from_utc_timestamp(_later, {zone_column}) = _wall THEN _later "
        f"ELSE to_utc_timestamp(_wall, {zone_column}) END AS {output_column}",
    )


def with_scheduled_departure(
    flights: DataFrame, output_column: str = "scheduled_departure"
) -> DataFrame:
    """Add the scheduled departure in UTC, or null if the date, time or ``origin_zone`` is null."""
    local_time_expr = wall_time("flight_dt", clock_minutes("scheduled_dep_tm"))
    return with_utc_timestamp(flights, output_column, local_time_expr, "origin")


def _with_departures(flights_with_zones: DataFrame) -> DataFrame:
    return (
        with_scheduled_departure(flights_with_zones, "_departure")
        .selectExpr(
            *flights_with_zones.columns,
            f"{prevent_inlining('_departure')} AS scheduled_departure",
        )
        .selectExpr("*", f"{DEPARTURE} AS departure")
    )


def _with_arrivals(departures_df: DataFrame) -> DataFrame:
    """Add arrival timestamps, using the first allowed date that puts arrival after departure.

    Only two dates need checking: the last one on which the arrival time is not after the departure
    in destination local time (a DST transition may still make it later), and the following day.
    """
    local_departure_seconds = (
        "coalesce(unix_seconds(scheduled_departure) + dest_offset, "
        "unix_seconds(from_utc_timestamp(scheduled_departure, dest_zone)))"
    )
    same_day_arrival_seconds = f"unix_seconds({wall_time('flight_dt', '_clock')})"
    day_offset_expr = f"floor(({local_departure_seconds} - {same_day_arrival_seconds}) / {SECONDS_PER_DAY})"
    df = departures_df.selectExpr(
        "*",
        f"{clock_minutes('scheduled_arr_tm')} AS _clock",
        f"least(greatest({day_offset_expr}, {FIRST_ARRIVAL_DAY}), {LAST_ARRIVAL_DAY - 1}) AS _day",
    )
    for candidate_column, days in (("_first", "_day"), ("_second", "(_day + 1)")):
        local_time_expr = wall_time("flight_dt", f"{days} * {MINUTES_PER_DAY} + _clock")
        df = with_utc_timestamp(df, candidate_column, local_time_expr, "dest")
    arrival_expr = (
        "CASE WHEN _first > scheduled_departure THEN _first "
        "WHEN _second > scheduled_departure THEN _second END"
    )
    return df.selectExpr(
        *departures_df.columns, f"{prevent_inlining(arrival_expr)} AS scheduled_arrival"
    ).selectExpr("*", f"{ARRIVAL} AS arrival")


def with_departures(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``scheduled_departure`` and delay-adjusted ``departure``, using one zone per origin."""
    return _with_departures(with_deduplicated_zones(flights, zones, "origin"))


def with_departures_and_arrivals(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Like ``with_departures``, plus ``scheduled_arrival`` and delay-adjusted ``arrival``."""
    return _with_arrivals(
        _with_departures(with_deduplicated_zones(flights, zones, "origin", "dest"))
    )


def build_gate_to_gate_timeline(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each performed flight's timestamps, from gate departure to gate arrival."""
    block_seconds = (
        "unix_seconds(scheduled_arrival) - unix_seconds(scheduled_departure)"
    )
    return with_departures_and_arrivals(
        flights.where("NOT cancelled"), zones
    ).selectExpr(
        "flight_raw_id",
        "scheduled_departure",
        "departure",
        f"{add_minutes('departure', 'taxi_out_min')} AS wheels_off",
        f"{add_minutes('arrival', '-taxi_in_min')} AS wheels_on",
        "arrival",
        "scheduled_arrival",
        f"int(({block_seconds}) div 60) AS scheduled_block_min",
    )
