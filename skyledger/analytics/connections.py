"""Count scheduled and missed connections without materializing flight pairs.

At a hub, the number of inbound/outbound pairs grows quadratically with traffic. Flights are
therefore converted to events ordered by scheduled minute, and pairs counted with running totals.

A return to the origin airport is not a connection. To exclude these, each event is emitted twice:
once for the overall count, and once for the count per ``far_end`` airport, which is subtracted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from skyledger.functions.clocks import MINUTES_PER_DAY, time_bucket
from skyledger.functions.expressions import named_columns
from skyledger.operators.ordered import over
from skyledger.operators.sizing import estimate_size_bytes, get_shuffle_partitions
from skyledger.plans.timelines import TIMING_COLUMNS, with_departures_and_arrivals
from skyledger.plans.versions import current_reports

MIN_CONNECTION_MINUTES = 30
MAX_CONNECTION_MINUTES = 180
_CONNECTION_WINDOW_MINUTES = MAX_CONNECTION_MINUTES - MIN_CONNECTION_MINUTES

_SCHEDULE_KEYS = ("airport_code", "carrier_code", "arrival_day")
_ROUTE_KEYS = (*_SCHEDULE_KEYS, "far_end")
# Sizes, in minutes, of the aligned blocks used to decompose a time range.
_BLOCK_SIZES = (1, 4, 16, 64)
_RANGE_FRAME_PREFIX = "RANGE BETWEEN UNBOUNDED PRECEDING AND"

# During window evaluation, events take about 200 times the stored size of their source flights.
_STORED_BYTES_PER_TASK = 2 * 1024**2
# Cap the task count, because Spark returns a huge estimate for tables of unknown size.
_MAX_TASKS_PER_PARTITION = 100


def _estimate_task_count(flights: DataFrame) -> int:
    """Estimate the task count from input size, as AQE sees only the events' small shuffle size."""
    shuffle_partitions = get_shuffle_partitions(flights.sparkSession)
    tasks_by_size = estimate_size_bytes(flights) // _STORED_BYTES_PER_TASK
    return min(
        max(shuffle_partitions, tasks_by_size),
        shuffle_partitions * _MAX_TASKS_PER_PARTITION,
    )


def _aggregate_flight_events(flights: DataFrame, num_partitions: int) -> DataFrame:
    """Count ``flights`` by route keys, direction, ``minute`` and ``actual``.

    For outbound flights, ``minute`` and ``actual`` are the scheduled and actual departure. For
    inbound flights, they are the earliest departure passengers could catch after the scheduled and
    actual arrival. ``actual`` is null for cancelled flights. Each window partition covers one
    arrival date, and an outbound flight is replicated to every arrival date it can serve.

    A single shuffle by carrier, airport and day, before events are duplicated for ``far_end``,
    serves this aggregation and all downstream windows.
    """
    transfer_minutes = MIN_CONNECTION_MINUTES
    inbound_sql = (
        f"true, dest_code, origin_code, {time_bucket('scheduled_arrival', 60)} + {transfer_minutes}, "
        f"unix_micros(arrival) + {transfer_minutes * 60 * 10**6}L"
    )
    outbound_sql = (
        f"false, origin_code, dest_code, {time_bucket('scheduled_departure', 60)}, "
        "unix_micros(departure)"
    )
    last_day = f"floor((minute - {transfer_minutes}) / {MINUTES_PER_DAY})"
    first_day = f"floor((minute - {transfer_minutes} - if(is_inbound, 0, {_CONNECTION_WINDOW_MINUTES})) / {MINUTES_PER_DAY})"
    return (
        flights.selectExpr(
            "carrier_code",
            "cancelled",
            f"stack(2, {inbound_sql}, {outbound_sql}) AS (is_inbound, airport_code, other, minute, flown)",
        )
        .selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS arrival_day")
        .selectExpr(
            "* EXCEPT (cancelled, flown)", "if(cancelled, NULL, flown) AS actual"
        )
        .repartition(num_partitions, *_SCHEDULE_KEYS)
        .selectExpr("*", "explode(array(NULL, other)) AS far_end")
        .groupBy(*_ROUTE_KEYS, "is_inbound", "minute", "actual")
        .agg(*named_columns(flights="count(*)"))
    )


def _with_candidate_connections(events: DataFrame) -> DataFrame:
    """Add outbound flight counts for each event's connection window, and an ``at_risk`` flag.

    An event is at risk only if its actual time is out of order with a later-scheduled outbound or
    earlier-scheduled inbound flight. Most skip the more expensive ``_with_departed_counts`` count.
    """

    def outbound_count_sql(condition: str) -> str:
        total = f"sum(if(NOT is_inbound AND {condition}, flights, 0))"
        up_to_end = over(
            _ROUTE_KEYS,
            ["minute"],
            f"{_RANGE_FRAME_PREFIX} {_CONNECTION_WINDOW_MINUTES} FOLLOWING",
        )
        before_start = over(
            _ROUTE_KEYS, ["minute"], f"{_RANGE_FRAME_PREFIX} 1 PRECEDING"
        )
        return f"{total} {up_to_end} - coalesce({total} {before_start}, 0)"

    latest_ready_time = (
        f"max(if(is_inbound, actual, NULL)) {over(_ROUTE_KEYS, ['minute'])}"
    )
    earliest_departure = (
        f"min(if(is_inbound, NULL, actual)) {over(_ROUTE_KEYS, ['minute DESC'])}"
    )
    return events.selectExpr(
        "*",
        f"{outbound_count_sql('true')} AS offered",
        f"{outbound_count_sql('actual IS NOT NULL')} AS operated",
        f"if(is_inbound, actual > {earliest_departure}, actual < {latest_ready_time}) AS at_risk",
    )


def _block_id(start: int, size: int) -> int:
    return start * len(_BLOCK_SIZES) + _BLOCK_SIZES.index(size)


def _blocks_containing(minute: int) -> Iterator[int]:
    """Yield the id of the block containing ``minute`` for each block size."""
    return (_block_id(minute - minute % size, size) for size in _BLOCK_SIZES)


def _blocks_covering_window(minute: int) -> Iterator[int]:
    """Yield the ids of the fewest blocks exactly covering the connection window from ``minute``."""
    end = minute + _CONNECTION_WINDOW_MINUTES + 1
    while minute < end:
        size = max(
            size for size in _BLOCK_SIZES if minute % size == 0 and minute + size <= end
        )
        yield _block_id(minute, size)
        minute += size


def _block_ids_sql(get_block_ids: Callable[[int], Iterator[int]]) -> str:
    """Build a SQL lookup of block ids by ``minute``; the pattern's period is the largest block size."""
    period = _BLOCK_SIZES[-1]
    lookup_table = ", ".join(
        f"array({', '.join(map(str, get_block_ids(minute)))})"
        for minute in range(period)
    )
    offset = f"floor(minute / {period}) * {_block_id(period, 1)}"
    return f"transform(array({lookup_table})[int(pmod(minute, {period}))], id -> id + {offset})"


def _with_departed_counts(candidates: DataFrame) -> DataFrame:
    """Add per-block counts of outbound flights in the connection window that already ``departed``.

    This is a 2D range count: blocks handle scheduled time, and a running total handles actual time.
    Every inbound event retains at least one row, with ``piece`` 0.
    """
    event_block_ids = f"if(is_inbound, {_block_ids_sql(_blocks_covering_window)}, {_block_ids_sql(_blocks_containing)})"
    block_ids = f"if(at_risk, {event_block_ids}, array(NULL))"
    preceding_window = over(
        [*_ROUTE_KEYS, "block"], ["actual"], f"{_RANGE_FRAME_PREFIX} 1 PRECEDING"
    )
    return (
        candidates.where("is_inbound OR at_risk")
        .selectExpr("*", f"posexplode({block_ids}) AS (piece, block)")
        .selectExpr(
            "*",
            f"coalesce(sum(if(is_inbound, 0, flights)) {preceding_window}, 0) AS departed",
        )
    )


def count_missed_connections(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Count same-carrier connections, and those missed by cause, per airport and arrival date."""
    current_flights = current_reports(flights, *TIMING_COLUMNS, "cancelled").dropna(
        subset=["cancelled", "carrier_code", "origin_code", "dest_code"]
    )
    timed_flights = with_departures_and_arrivals(current_flights, zones).where(
        "scheduled_arrival IS NOT NULL"
    )
    inbound_events = _with_departed_counts(
        _with_candidate_connections(
            _aggregate_flight_events(timed_flights, _estimate_task_count(flights))
        )
    ).where("is_inbound")
    weight = "if(far_end IS NULL, flights, -flights)"
    cancelled_count = "if(actual IS NULL, offered, offered - operated)"
    return (
        inbound_events.selectExpr(
            "*", "date_from_unix_date(int(arrival_day)) AS arrival_date"
        )
        .groupBy("airport_code", "carrier_code", "arrival_date")
        .agg(
            *named_columns(
                connections=f"sum(if(piece = 0, {weight} * offered, 0))",
                lost_to_cancellation=f"sum(if(piece = 0, {weight} * {cancelled_count}, 0))",
                lost_to_delay=f"sum({weight} * departed)",
            )
        )
        .where("connections > 0")
    )
