"""Sessionize each aircraft's departures into duty periods, with ``REST_MINUTES`` as the gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clocks import add_minutes, time_bucket, utc_date
from skyledger.functions.expressions import is_one_of, named_columns
from skyledger.functions.labels import IS_DELAYED
from skyledger.operators.frames import collect_distinct_values, union_by_name
from skyledger.operators.ordered import collapse_runs
from skyledger.operators.scratch import ScratchSpace
from skyledger.plans.timelines import with_departures
from skyledger.streaming.sinks import for_each_batch, is_batch_committed
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import DatedTable, TableSpec

REST_MINUTES = 6 * 60

DUTY_PERIODS = TableSpec(
    "dds",
    "aircraft_duty_periods",
    "tail_num string, first_departure timestamp, last_departure timestamp, flights bigint, "
    "miles decimal(22,2), delayed_flights bigint",
    dated_by=utc_date("last_departure"),
)


def _build_partial_sessions(departures: DataFrame) -> DataFrame:
    """Aggregate departures by aircraft and gap-sized bucket, which cannot span two sessions."""
    bucket = time_bucket("departure", REST_MINUTES * 60)
    return departures.groupBy("tail_num", *named_columns(slot=bucket)).agg(
        *named_columns(
            first_departure="min(departure)",
            last_departure="max(departure)",
            flights="count(*)",
            miles="sum(distance)",
            delayed_flights=f"count_if({IS_DELAYED})",
        )
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    session_expiry = add_minutes("max(last_departure) {earlier}", str(REST_MINUTES))
    return collapse_runs(
        sessions,
        keys=["tail_num"],
        order=["first_departure"],
        continues=f"first_departure <= {session_expiry}",
        folds={
            "first_departure": "min(first_departure)",
            "last_departure": "max(last_departure)",
            "flights": "sum(flights)",
            "miles": "cast(sum(miles) AS decimal(22,2))",
            "delayed_flights": "sum(delayed_flights)",
            "has_changed": "count(slot) > 0",
            "first_period": "min(period)",
            "last_period": "max(period)",
        },
    )


def _upsert_duty_periods(
    table: DatedTable, departures: DataFrame, batch_id: int, scratch: ScratchSpace
) -> None:
    """Merge departures into stored sessions within the gap and rewrite the affected partitions."""
    lower_bound_date = utc_date(add_minutes("min(first_departure)", str(-REST_MINUTES)))
    upper_bound_micros = (
        f"unix_micros({add_minutes('max(last_departure)', str(REST_MINUTES))})"
    )
    partial_sessions, bounds = scratch.store_measuring(
        _build_partial_sessions(departures),
        earliest=table.period(lower_bound_date),
        latest=upper_bound_micros,
    )
    if (earliest := bounds["earliest"]) is None:
        return
    in_range = f"first_departure <= timestamp_micros({bounds['latest']})"
    stored_sessions = table.read(
        period for period in table.periods() if period >= earliest
    ).where(in_range)
    candidates = union_by_name([stored_sessions, partial_sessions]).selectExpr(
        "*", f"{table.period()} AS period"
    )
    # Materialize instead of caching: refreshing a table invalidates the caches derived from it.
    merged_sessions = scratch.store(_merge_sessions(candidates))
    days_expr = "explode(sequence(first_period, last_period)) AS day"
    periods = collect_distinct_values(
        merged_sessions.where("has_changed").selectExpr(days_expr), table.period("day")
    )
    out_of_range_sessions = table.read(periods).where(f"NOT {in_range}")
    sessions_to_rewrite = merged_sessions.where(is_one_of(table.period(), periods))
    table.rewrite(
        union_by_name([out_of_range_sessions, sessions_to_rewrite]),
        periods,
        progress=batch_id,
    )


def maintain_duty_periods(
    warehouse: Warehouse, zones: DataFrame, flights: DataFrame
) -> DataStreamWriter:
    """Upsert duty periods from each micro-batch. A late-arriving departure can merge two of them.

    Only the partitions spanned by a new or updated duty period are rewritten.
    """
    table = warehouse.table(DUTY_PERIODS)
    departures = (
        with_departures(flights.where("NOT cancelled AND tail_num IS NOT NULL"), zones)
        .where("scheduled_departure IS NOT NULL")
        .select("tail_num", "departure", "distance", "dep_delay_min")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            with ScratchSpace(warehouse.spark, "duties") as scratch:
                _upsert_duty_periods(table, batch_df, batch_id, scratch)

    return for_each_batch(warehouse, DUTY_PERIODS.name, departures, write_batch)
