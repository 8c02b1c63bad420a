"""Roll back files that fail reconciliation between staging and the ledger so they can be reloaded.

Layers are rolled back starting downstream: marts, facts, ledger, staging. A file keeps failing
reconciliation until the last step completes, so an interrupted rollback can be finished by
rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.audits.loads import reconcile
from skyledger.functions.expressions import literal
from skyledger.jobs import marts
from skyledger.operators.frames import collect_distinct_values
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import ScratchSpace
from skyledger.session import run_concurrently
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import TableSpec

# Staging is overwritten in place, so affected partitions are backed up here during the rollback.
PARTITION_BACKUP = TableSpec(
    "stg",
    "flights_in_rollback",
    f"{layout.STAGED_FLIGHTS.schema}, is_withdrawn boolean",
)
_PARTITION_KEY = f"struct({', '.join(layout.STAGED_FLIGHTS.partition_by)})"


def _delete_from_fact(
    warehouse: Warehouse, mart: marts.Mart, flight_ids: DataFrame
) -> None:
    table = warehouse.table(mart.fact.spec)
    to_delete_df = join_large_lookup(
        table.read(), flight_ids, "flight_raw_id", "left_semi"
    )
    periods = collect_distinct_values(to_delete_df, table.period())
    remaining_df = join_large_lookup(
        table.read(periods), flight_ids, "flight_raw_id", "left_anti"
    )
    marts.correct_periods(warehouse, mart, remaining_df, periods)


def _revoke_successful_loads(warehouse: Warehouse, files: DataFrame) -> None:
    """Mark the files' successful ledger entries as errors.

    Entries keep their load number and last row ID so that neither is reused.
    """
    table = warehouse.table(layout.LEDGER)
    entries_to_revoke = files.selectExpr(
        "*", f"{literal(ledger.FLIGHT_FLOW)} AS flow_name", "'success' AS status"
    )
    updates = {
        "status": "'error'",
        "rows_loaded": "0",
        "error_message": "'rolled_back: ' || verdict",
        "updated_at": literal(layout.now()),
    }
    table.replace(
        join_large_lookup(
            table.read(), entries_to_revoke, ["source_file", "flow_name", "status"]
        ).selectExpr(
            f"* EXCEPT ({', '.join(updates)})",
            *(
                f"nvl2(verdict, {value}, {name}) AS {name}"
                for name, value in updates.items()
            ),
        )
    )


def _back_up_partitions(
    warehouse: Warehouse, files: DataFrame, to_delete_df: DataFrame
) -> None:
    affected_df = warehouse.table(layout.STAGED_FLIGHTS).read(
        collect_distinct_values(to_delete_df, _PARTITION_KEY)
    )
    flagged_df = join_large_lookup(affected_df, files, "source_file")
    warehouse.table(PARTITION_BACKUP).replace(
        flagged_df.selectExpr("*", "verdict IS NOT NULL AS is_withdrawn")
    )


def _restore_partitions(warehouse: Warehouse) -> None:
    """Restore any backed-up partitions without their rolled-back rows, then clear the backup."""
    backup_table = warehouse.table(PARTITION_BACKUP)
    backup_df = backup_table.read()
    if partitions := collect_distinct_values(backup_df, _PARTITION_KEY):
        warehouse.table(layout.STAGED_FLIGHTS).rewrite(
            backup_df.where("NOT is_withdrawn"), partitions
        )
        backup_table.replace(backup_df.limit(0))


def roll_back(warehouse: Warehouse) -> int:
    """Roll back every file that fails ``reconcile`` and return the number of files.

    Deletes each file's staged rows and the fact rows derived from them, corrects the marts, and
    marks the file's successful ledger entries as errors. Fact rows that the file had overwritten
    are not restored until the next full refresh.
    """
    _restore_partitions(warehouse)
    flights = staged.read_committed_flights(warehouse)
    mismatches = reconcile(flights, ledger.read_entries(warehouse)).where(
        "verdict <> 'ok'"
    )
    with ScratchSpace(warehouse.spark, "rollback") as scratch:
        files, file_count = scratch.store_counting(
            mismatches.select("source_file", "verdict")
        )
        if not file_count:
            return 0
        to_delete_df = scratch.store(
            join_large_lookup(flights, files, "source_file", "left_semi").select(
                "flight_raw_id", *layout.STAGED_FLIGHTS.partition_by
            )
        )
        flight_ids = to_delete_df.select("flight_raw_id")
        marts.create_tables(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda mart: _delete_from_fact(warehouse, mart, flight_ids),
            marts.MARTS,
        )
        _revoke_successful_loads(warehouse, files)
        _back_up_partitions(warehouse, files, to_delete_df)
    _restore_partitions(warehouse)
    return file_count
