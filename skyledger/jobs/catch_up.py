"""Incrementally update facts and marts by load number instead of by date, so no rows are missed.

Unlike the high-water-mark strategy, this processes every staging load not yet applied to a fact
table, regardless of flight date. The upsert key includes the carrier, so carriers that share a
flight number don't overwrite each other, and a key containing a null never matches. A corrected
delay still changes the timestamp and therefore produces a new key.

Row ids increase monotonically across loads, so a retry after a crash identifies the fact rows
written by the first attempt by their ids and replaces them.
"""

from __future__ import annotations

from skyledger.functions.expressions import literal
from skyledger.jobs import marts
from skyledger.operators.frames import create_local_df
from skyledger.plans.facts import FactInputs
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse


def _apply_new_loads(warehouse: Warehouse, mart: marts.Mart, load_no: int) -> int:
    """Apply pending loads through ``load_no`` to one fact table and its mart.

    Progress is written to the ledger last, under a separate flow.
    """
    fact = mart.fact
    flow = f"{fact.spec.layer}_{fact.spec.name}"
    last_id, last_applied_load_no, _ = ledger.position(warehouse, flow)
    if last_applied_load_no == load_no:
        return 0
    flights = staged.read_flights_through_load(warehouse, load_no)
    if last_applied_load_no is not None:
        flights = flights.where(f"load_no > {last_applied_load_no}")
    lookups = warehouse.read(layout.AIRPORTS), warehouse.read(layout.TIMEZONES)
    table = warehouse.table(fact.spec)
    batch_df = fact.rows(FactInputs(flights, *lookups))
    row_count, min_raw_id = batch_df.selectExpr(
        "count(*)", "min(flight_raw_id)"
    ).first()
    replace_condition = f"flight_raw_id >= {literal(min_raw_id)}"
    affected_periods = table.upsert(
        batch_df, (*fact.key, "carrier_code"), superseded=replace_condition
    )
    if last_applied_load_no is None:
        marts.rebuild_mart(warehouse, mart, table.read())
    else:
        marts.refresh_periods(warehouse, mart, affected_periods)

    logged_at = layout.now()
    ledger_entry = {
        "id": last_id + 1,
        "flow_name": flow,
        "rows_loaded": row_count,
        "status": "success",
        "loaded_at": logged_at,
        "updated_at": logged_at,
        "load_no": load_no,
    }
    progress_df = create_local_df(warehouse.spark, [ledger_entry], layout.LEDGER.schema)
    warehouse.table(layout.LEDGER).append(progress_df)
    return row_count


def catch_up(warehouse: Warehouse) -> dict[str, int]:
    """Upsert new staging loads into both fact tables and refresh the affected mart periods.

    Uses the stored airports and time zones. Returns the number of rows processed per fact table.
    """
    load_no = staged.last_load_no(warehouse)
    row_counts = {
        mart.fact.spec.name: _apply_new_loads(warehouse, mart, load_no)
        for mart in marts.MARTS
    }
    marts.publish(warehouse)
    return row_counts
