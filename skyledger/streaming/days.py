"""Count flights per day and carrier, closing each day once the allowed lateness has passed."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger import schemas
from skyledger.functions.clocks import utc_date
from skyledger.functions.expressions import named_columns
from skyledger.operators.frames import cached, create_local_df, union_by_name
from skyledger.operators.lookups import join_lookup
from skyledger.streaming.sinks import merge_batch_totals, for_each_batch
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import TableSpec

ALLOWED_LATENESS_DAYS = 3

DAY_COUNTS = TableSpec(
    "dm",
    "flight_day_counts",
    "flight_dt date, carrier_code string, flights bigint, cancelled_flights bigint, "
    "late_rows bigint, first_load_date date",
    dated_by="flight_dt",
)
LATE_FLIGHTS = TableSpec(
    "stg",
    "flights_late",
    f"{schemas.STAGED_FLIGHTS_SCHEMA}, batch_id bigint",
    partition_by=("batch_id",),
)
_IS_LATE = f"flight_dt < horizon - {ALLOWED_LATENESS_DAYS}"
_MERGE_AGGREGATES = {
    "flights": "sum(flights)",
    "cancelled_flights": "sum(cancelled_flights)",
    "late_rows": "sum(late_rows)",
    "first_load_date": "min(first_load_date)",
}


def _compute_watermarks(batch_counts: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Return each load date's watermark: the latest flight date loaded on any earlier date.

    Spark's watermark advances per micro-batch. This one advances per load date, so whether a row
    is late does not depend on batch boundaries or retries.
    """
    combined = union_by_name(
        [
            batch_counts,
            stored_counts.selectExpr("flight_dt", "first_load_date AS load_date"),
        ]
    )
    load_dates = sorted(
        combined.groupBy("load_date")
        .agg(*named_columns(newest="max(flight_dt)"))
        .collect()
    )
    running_max = itertools.accumulate((row.newest for row in load_dates), max)
    watermarks = (
        {"load_date": next_row.load_date, "horizon": watermark}
        for next_row, watermark in zip(load_dates[1:], running_max)
    )
    return create_local_df(
        batch_counts.sparkSession, watermarks, "load_date date, horizon date"
    )


def _aggregate_daily_counts(
    batch_counts: DataFrame, watermarks: DataFrame
) -> DataFrame:
    return (
        join_lookup(batch_counts, watermarks, "load_date")
        .groupBy("flight_dt", "carrier_code")
        .agg(
            *named_columns(
                flights=f"sum(if({_IS_LATE}, 0, arrived))",
                cancelled_flights=f"sum(if({_IS_LATE}, 0, called_off))",
                late_rows=f"sum(if({_IS_LATE}, arrived, 0))",
                first_load_date="min(load_date)",
            )
        )
    )


def count_flight_days(warehouse: Warehouse, flights: DataFrame) -> DataStreamWriter:
    """Count flights in a stream ordered by ``loaded_at``, routing late rows to ``LATE_FLIGHTS``."""
    counts_table = warehouse.table(DAY_COUNTS)
    late_table = warehouse.table(LATE_FLIGHTS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupBy("load_date", "flight_dt", "carrier_code").agg(
            *named_columns(arrived="count(*)", called_off="count_if(cancelled)")
        )
        with cached(batch_counts):
            watermarks = _compute_watermarks(batch_counts, counts_table.read())
            late_flights = join_lookup(batch_df, watermarks, "load_date").where(
                _IS_LATE
            )
            late_table.overwrite_partition(late_flights, batch_id)
            merge_batch_totals(
                counts_table,
                _aggregate_daily_counts(batch_counts, watermarks),
                batch_id,
                _MERGE_AGGREGATES,
            )

    flights_with_load_date = flights.where("flight_dt IS NOT NULL").selectExpr(
        "*", f"{utc_date('loaded_at')} AS load_date"
    )
    return for_each_batch(
        warehouse, DAY_COUNTS.name, flights_with_load_date, write_batch
    )


def read_daily_flight_counts(warehouse: Warehouse) -> DataFrame:
    """Read the daily counts, flagging days past the allowed lateness as ``closed``."""
    counts = warehouse.read(DAY_COUNTS)
    return counts.withColumn(
        "newest", counts.selectExpr("max(flight_dt)").scalar()
    ).selectExpr(
        "* EXCEPT (first_load_date, newest)",
        f"flight_dt < newest - {ALLOWED_LATENESS_DAYS} AS closed",
    )
