"""The load ledger: one row per file load attempt, shared by several flows.

A flight load is committed by writing its ``success`` rows, which carry its ``load_no``. Staged rows
with a higher load number are uncommitted. The only other ledger rows with a load number are those
that a rollback has marked as errors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.expressions import literal, named_columns
from skyledger.operators.scratch import materialize
from skyledger.warehouse import layout
from skyledger.warehouse.layout import Warehouse

FLIGHT_FLOW = "stg_flights_raw"
MAX_MESSAGE_LENGTH = 1000
_NULL_LOAD_COLUMNS = ("bigint(NULL) AS load_no", "bigint(NULL) AS last_raw_id")


class LedgerPosition(NamedTuple):
    """High-water marks for the ledger and one of its flows."""

    last_id: int
    last_load_no: int | None
    last_raw_id: int | None


def attempts(ledger: DataFrame, flow: str = FLIGHT_FLOW) -> DataFrame:
    """Return the ledger entries for one flow."""
    return ledger.where(f"flow_name = {literal(flow)}")


def filter_successful_loads(ledger: DataFrame, flow: str = FLIGHT_FLOW) -> DataFrame:
    """Return the entries that record a successful file load for one flow."""
    return attempts(ledger, flow).where(
        "status = 'success' AND source_file IS NOT NULL"
    )


def get_latest_successful_loads(
    ledger: DataFrame, flow: str = FLIGHT_FLOW
) -> DataFrame:
    """Return the latest success entry per file, with the file's success count as ``success_rows``."""
    latest_entry = "max(struct(loaded_at, id AS ledger_id, rows_loaded, error_message))"
    return (
        filter_successful_loads(ledger, flow)
        .groupBy("source_file")
        .agg(*named_columns(success_rows="count(*)", newest=latest_entry))
        .selectExpr(
            "source_file",
            "success_rows",
            "newest.*",
            "newest.error_message IS NOT NULL AS has_message",
        )
    )


def read_entries(warehouse: Warehouse) -> DataFrame:
    """Read the ledger, refreshing it first to pick up entries written by other applications."""
    table = warehouse.table(layout.LEDGER)
    table.refresh()
    return table.read()


def position(warehouse: Warehouse, flow: str = FLIGHT_FLOW) -> LedgerPosition:
    """Return the highest ledger id and the flow's last committed load number and row id."""
    flow_filter = f"FILTER (WHERE flow_name = {literal(flow)})"
    high_water_marks = warehouse.read(layout.LEDGER).selectExpr(
        "coalesce(max(id), 0)",
        f"max(load_no) {flow_filter}",
        f"max(last_raw_id) {flow_filter}",
    )
    return LedgerPosition(*high_water_marks.collect()[0])


def import_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Import an existing ledger as is, including any invalid entries."""
    warehouse.table(layout.LEDGER).append(entries.selectExpr("*", *_NULL_LOAD_COLUMNS))


def with_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``conflicts_with``: the id of the success entry that a row duplicates by flow and file.

    An existing success takes precedence, then the lowest incoming id. Only success entries with a
    source file can conflict.
    """
    is_successful_load = (
        "coalesce(status = 'success', false) AND source_file IS NOT NULL"
    )
    join_key = "struct(flow_name, source_file) AS claim"
    incoming_successes = incoming.where(is_successful_load).selectExpr("*", join_key)
    canonical_entries = (
        existing.where(is_successful_load)
        .selectExpr("flow_name", "source_file", "id AS stored_id")
        .unionByName(
            incoming_successes.select("flow_name", "source_file", "id"),
            allowMissingColumns=True,
        )
        .groupBy("flow_name", "source_file")
        .agg(
            *named_columns(
                owner_id="coalesce(min(stored_id), min(id))",
                is_stored="count(stored_id) > 0",
            )
        )
        .selectExpr(join_key, "owner_id", "is_stored")
    )
    checked_entries = incoming_successes.join(canonical_entries, "claim").selectExpr(
        *incoming.columns,
        "if(is_stored OR owner_id <> id, owner_id, NULL) AS conflicts_with",
    )
    return checked_entries.unionByName(
        incoming.where(f"NOT ({is_successful_load})"), allowMissingColumns=True
    )


def append_unique(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Append load attempts, rejecting duplicate successes for the same flow and file.

    Returns the incoming rows with ``accepted`` and ``conflicts_with`` columns.
    """
    table = warehouse.table(layout.LEDGER)
    checked_entries = materialize(
        with_conflicts(incoming, table.read()), "ledger_batch"
    )
    table.append(
        checked_entries.where("conflicts_with IS NULL").selectExpr(
            "*", *_NULL_LOAD_COLUMNS
        )
    )
    return checked_entries.selectExpr(
        *incoming.columns, "conflicts_with IS NULL AS accepted", "conflicts_with"
    )
