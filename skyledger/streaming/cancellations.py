"""Streaming jobs that track cancellations in staged flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clocks import SECONDS_PER_HOUR, time_bucket, utc_date
from skyledger.functions.expressions import named_columns
from skyledger.plans.timelines import with_departures
from skyledger.plans.versions import NULL_KEY_REPORT_ID
from skyledger.schemas import FLIGHT_NATURAL_KEY
from skyledger.streaming.sinks import (
    merge_batch_totals,
    refresh_with_lookahead,
    for_each_batch,
    aggregate_batch,
)
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import TableSpec

BURST_HOURS = 3

_NATURAL_KEY_DDL = "flight_dt date, carrier_code string, carrier_flight_number string, origin_code string"

LATEST_REPORTS = TableSpec(
    "dds",
    "latest_reports",
    f"{_NATURAL_KEY_DDL}, lone_report_id bigint, reports bigint, latest struct<flight_raw_id: bigint, "
    "dest_code: string, cancellation_code: string, cancelled: boolean>",
    dated_by="flight_dt",
)
STANDING_CANCELLATIONS = TableSpec(
    "dds",
    "standing_cancellations",
    f"flight_raw_id bigint, {_NATURAL_KEY_DDL}, dest_code string, cancellation_code string, "
    "reports bigint",
    dated_by="flight_dt",
)
HOURLY_CANCELLATIONS = TableSpec(
    "dds",
    "hourly_cancellations",
    "origin_code string, hour_no bigint, flights bigint, cancelled_flights bigint",
    dated_by="date_from_unix_date(int(floor(hour_no / 24)))",
)
CANCELLATION_PERIODS = TableSpec(
    "dm",
    "cancellation_periods",
    "origin_code string, period_start timestamp, period_end timestamp, flights bigint, "
    "cancelled_flights bigint, alert boolean",
    dated_by=utc_date("period_start"),
)


def maintain_standing_cancellations(
    warehouse: Warehouse, flights: DataFrame
) -> DataStreamWriter:
    """Maintain the table of flights whose latest report, by ``flight_raw_id``, is a cancellation.

    Reports can arrive out of order, so the latest one is stored for every flight, cancelled or not.
    Affected partitions are recomputed from that state, which covers inserts, updates and deletes.
    """
    latest_reports = warehouse.table(LATEST_REPORTS)
    cancellations = warehouse.table(STANDING_CANCELLATIONS)
    aggregates = {"reports": "sum(reports)", "latest": "max(latest)"}
    reports = flights.selectExpr(
        *FLIGHT_NATURAL_KEY,
        f"{NULL_KEY_REPORT_ID} AS lone_report_id",
        "1L AS reports",
        "struct(flight_raw_id, dest_code, cancellation_code, cancelled) AS latest",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = aggregate_batch(
            batch_df, [*FLIGHT_NATURAL_KEY, "lone_report_id"], aggregates
        )
        periods = merge_batch_totals(latest_reports, totals, batch_id, aggregates)
        cancelled = latest_reports.read(periods).where("latest.cancelled")
        cancellations.rewrite(
            cancelled.select(*FLIGHT_NATURAL_KEY, "reports", "latest.*"), periods
        )

    return for_each_batch(warehouse, STANDING_CANCELLATIONS.name, reports, write_batch)


def _aggregate_cancellation_periods(hourly_counts: DataFrame) -> DataFrame:
    window_starts = f"explode(sequence(hour_no - {BURST_HOURS - 1}, hour_no))"
    return (
        hourly_counts.selectExpr("*", f"{window_starts} AS first_hour")
        .groupBy("origin_code", "first_hour")
        .agg(
            *named_columns(
                flights="sum(flights)", cancelled_flights="sum(cancelled_flights)"
            )
        )
        .where("cancelled_flights > 0")
        .selectExpr(
            "origin_code",
            f"timestamp_seconds(first_hour * {SECONDS_PER_HOUR}) AS period_start",
            f"timestamp_seconds((first_hour + {BURST_HOURS}) * {SECONDS_PER_HOUR}) AS period_end",
            "flights",
            "cancelled_flights",
            "cancelled_flights >= 3 AND cancelled_flights * 5 >= flights AS alert",
        )
    )


def watch_cancellation_bursts(
    warehouse: Warehouse, zones: DataFrame, flights: DataFrame
) -> DataStreamWriter:
    """Count flights per origin in three-hour windows that slide by one hour.

    Only windows with a cancellation are stored. ``alert`` is set when there are at least three
    cancellations and they make up at least 20% of flights. Hourly counts are persisted in a
    date-partitioned table, so the stream is stateless and accepts arbitrarily late data.
    """
    hourly_table = warehouse.table(HOURLY_CANCELLATIONS)
    window_table = warehouse.table(CANCELLATION_PERIODS)
    aggregates = {
        "flights": "sum(flights)",
        "cancelled_flights": "sum(cancelled_flights)",
    }
    hour_bucket = time_bucket("scheduled_departure", SECONDS_PER_HOUR)
    departures = (
        with_departures(flights.dropna(subset=["cancelled", "origin_code"]), zones)
        .where("scheduled_departure IS NOT NULL")
        .selectExpr("origin_code", f"{hour_bucket} AS hour_no", "cancelled")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy("origin_code", "hour_no").agg(
            *named_columns(flights="count(*)", cancelled_flights="count_if(cancelled)")
        )
        refresh_with_lookahead(
            window_table,
            hourly_table,
            merge_batch_totals(hourly_table, totals, batch_id, aggregates),
            _aggregate_cancellation_periods,
        )

    return for_each_batch(warehouse, CANCELLATION_PERIODS.name, departures, write_batch)
