"""Detect loads that the ledger did not confirm within the grace period.

Either stream can be arbitrarily far ahead of the other, so both are merged into one table of event
totals keyed by file and timestamp. Each batch recomputes the confirmation status of nearby loads
from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clocks import time_bucket, utc_date
from skyledger.functions.expressions import first_match, named_columns
from skyledger.operators.frames import union_by_name
from skyledger.operators.ordered import over
from skyledger.streaming.sinks import (
    merge_batch_totals,
    refresh_with_lookahead,
    for_each_batch,
)
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.ledger import filter_successful_loads
from skyledger.warehouse.tables import TableSpec

GRACE_MINUTES = 5

LOAD_EVENT_TOTALS = TableSpec(
    "meta",
    "load_moments",
    "source_file string, loaded_at timestamp, staged_rows bigint, successes bigint, "
    "first_success struct<id: bigint, rows_loaded: bigint>",
    dated_by=utc_date("loaded_at"),
)
LOAD_CONFIRMATIONS = TableSpec(
    "meta",
    "load_verdicts",
    "source_file string, loaded_at timestamp, staged_rows bigint, confirmations bigint, "
    "ledger_id bigint, rows_loaded bigint, verdict string",
    dated_by=utc_date("loaded_at"),
)
_COUNT_AGGREGATES = {
    "staged_rows": "coalesce(sum(staged_rows), 0)",
    "successes": "coalesce(sum(successes), 0)",
}
_MERGE_AGGREGATES = {**_COUNT_AGGREGATES, "first_success": "min(first_success)"}


def assess_loads(event_totals: DataFrame) -> DataFrame:
    """Reconcile each load with its file's success entries within the grace period.

    Time buckets are one grace period long, so a load's grace period spans the rest of its own
    bucket and the start of the next. Each part is a running total, which avoids a range join.
    """
    grace_seconds = GRACE_MINUTES * 60
    bucket = time_bucket("loaded_at", grace_seconds)
    offset = f"pmod(unix_micros(loaded_at), {grace_seconds * 10**6})"
    stack_rows = (
        # Own bucket, descending: the running total covers successes at or after the load.
        f"'rest', {bucket}, -{offset}, staged_rows, successes, first_success",
        # Next bucket, ascending: it covers successes up to the end of the grace period.
        f"'start', {bucket}, {offset}, 0L, successes, first_success",
        f"'start', {bucket} + 1, {offset}, staged_rows, 0L, NULL",
    )
    running_window = over(["source_file", "part", "slot"], ["offset"])
    status_expr = first_match(
        {
            "unconfirmed": "confirmations = 0",
            "many_successes": "confirmations > 1",
            "count_mismatch": "first.rows_loaded <> staged_rows",
        },
        otherwise="'confirmed'",
    )
    return (
        event_totals.selectExpr(
            "source_file",
            "loaded_at",
            f"stack(3, {', '.join(stack_rows)}) AS (part, slot, offset, staged_rows, n, first)",
        )
        .selectExpr(
            "source_file",
            "loaded_at",
            "staged_rows",
            f"sum(n) {running_window} AS n",
            f"min(first) {running_window} AS first",
        )
        .where("staged_rows > 0")
        .groupBy("source_file", "loaded_at", "staged_rows")
        .agg(*named_columns(confirmations="sum(n)", first="min(first)"))
        .selectExpr(
            "* EXCEPT (first)",
            "first.id AS ledger_id",
            "first.rows_loaded",
            f"{status_expr} AS verdict",
        )
    )


def confirm_loads(
    warehouse: Warehouse, flights: DataFrame, ledger: DataFrame
) -> DataStreamWriter:
    """Maintain each load's confirmation status from the staged flight and ledger streams."""
    totals_table = warehouse.table(LOAD_EVENT_TOTALS)
    confirmations_table = warehouse.table(LOAD_CONFIRMATIONS)
    event_keys = ["source_file", "loaded_at"]
    events = union_by_name(
        [
            flights.selectExpr(*event_keys, "1L AS staged_rows"),
            filter_successful_loads(ledger).selectExpr(
                *event_keys,
                "1L AS successes",
                "struct(id, rows_loaded) AS first_success",
            ),
        ]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # min() on a struct requires a sort, so pre-aggregate the counts, which need no sort.
        counts = batch_df.groupBy(*event_keys, "first_success").agg(
            *named_columns(**_COUNT_AGGREGATES)
        )
        totals = counts.groupBy(*event_keys).agg(*named_columns(**_MERGE_AGGREGATES))
        changed_periods = merge_batch_totals(
            totals_table, totals, batch_id, _MERGE_AGGREGATES
        )
        # A success just after a partition boundary can confirm a load in the previous partition.
        refresh_with_lookahead(
            confirmations_table, totals_table, changed_periods, assess_loads
        )

    return for_each_batch(warehouse, LOAD_CONFIRMATIONS.name, events, write_batch)
