"""Incrementally update the delay mart from a stream of staged flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger import schemas
from skyledger.plans.facts import performed_fact
from skyledger.plans.marts import (
    DELAY_INPUTS,
    DELAY_MEASURES,
    DELAY_TOTALS,
    delay_totals,
)
from skyledger.streaming.sinks import merge_batch_totals, for_each_batch
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import TableSpec

# Store exact sums and counts alongside the rounded averages to allow incremental updates.
RUNNING_TOTALS = tuple(
    total for total in DELAY_TOTALS if not total.startswith("total_")
)

LIVE_DELAYS = TableSpec(
    "dm",
    "flight_delays_live",
    ", ".join(
        [schemas.DELAY_MART_SCHEMA, *(f"{total} bigint" for total in RUNNING_TOTALS)]
    ),
    dated_by="flight_date",
)


def maintain_delay_mart(
    warehouse: Warehouse, airports: DataFrame, zones: DataFrame, flights: DataFrame
) -> DataStreamWriter:
    """Merge each micro-batch into the mart's aggregates, rewriting only the affected partitions."""
    table = warehouse.table(LIVE_DELAYS)
    aggregates = {total: f"sum({total})" for total in DELAY_TOTALS}
    performed_flights = performed_fact(flights, airports, zones).selectExpr(
        *DELAY_INPUTS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table, delay_totals(batch_df), batch_id, aggregates, derived=DELAY_MEASURES
        )

    return for_each_batch(warehouse, LIVE_DELAYS.name, performed_flights, write_batch)
