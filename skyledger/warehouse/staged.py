"""Read-committed access to staged flights.

Each load writes its own ``load_no`` partition, one above the last committed, and then its ledger
entries. Only the latest partition can therefore be uncommitted: readers prune it without a join,
and the next load reuses its number and overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.sources.landing import DEFAULT_PREFIX, folder_date_expr
from skyledger.warehouse import layout, ledger
from skyledger.warehouse.layout import Warehouse

IMPORTED_LOAD_NO = 0


def read_flights_through_load(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Read the staged flights from all loads up to and including ``load_no``."""
    return warehouse.read(layout.STAGED_FLIGHTS).where(f"load_no <= {load_no}")


def last_load_no(warehouse: Warehouse) -> int:
    """Return the latest committed load number."""
    return ledger.position(warehouse).last_load_no or IMPORTED_LOAD_NO


def read_committed_flights(warehouse: Warehouse) -> DataFrame:
    """Read the staged flights from all loads committed so far."""
    return read_flights_through_load(warehouse, last_load_no(warehouse))


def import_flights(
    warehouse: Warehouse, flights: DataFrame, prefix: str = DEFAULT_PREFIX
) -> None:
    """Import existing staged rows before the first load. They are visible without ledger entries."""
    staged_df = flights.selectExpr(
        "*",
        "bigint(NULL) AS record_no",
        f"{folder_date_expr('source_file', prefix)} AS folder_date",
    )
    # Each write task sorts its rows by folder. Rebalance to bound task size for any input layout.
    rebalanced_df = staged_df.hint("rebalance", "folder_date")
    warehouse.table(layout.STAGED_FLIGHTS).overwrite_partition(
        rebalanced_df, IMPORTED_LOAD_NO
    )


def get_max_imported_id(warehouse: Warehouse) -> int:
    """Return the highest imported row id, the first load's offset. Later loads use the ledger."""
    imported_flights = read_flights_through_load(warehouse, IMPORTED_LOAD_NO)
    return imported_flights.selectExpr("greatest(max(flight_raw_id), 0)").collect()[0][
        0
    ]
