"""Load history reports from the ledger, and reconciliation of the ledger with staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import first_match, named_columns
from skyledger.operators.lookups import join_large_lookup
from skyledger.staging.gate import LEDGER_FAILURE_CONDITIONS
from skyledger.warehouse.ledger import (
    FLIGHT_FLOW,
    attempts,
    get_latest_successful_loads,
)


def summarize_attempts_by_status(
    ledger: DataFrame, flow: str = FLIGHT_FLOW
) -> DataFrame:
    """Return a flow's attempt count, logged row count and flight date range per status."""
    return (
        attempts(ledger, flow)
        .groupBy("status")
        .agg(
            *named_columns(
                log_rows_cnt="count(*)",
                rows_loaded_sum="sum(rows_loaded)",
                min_flight_dt="min(flight_dt)",
                max_flight_dt="max(flight_dt)",
            )
        )
    )


def find_duplicate_loads(ledger: DataFrame, flow: str = FLIGHT_FLOW) -> DataFrame:
    """Find paths with more than one successful load in a flow. Null paths form one group."""
    return (
        attempts(ledger, flow)
        .where("status = 'success'")
        .groupBy("flow_name", "source_file")
        .agg(*named_columns(success_rows_cnt="count(*)"))
        .where("success_rows_cnt > 1")
    )


def reconcile(
    flights: DataFrame, ledger: DataFrame, flow: str = FLIGHT_FLOW
) -> DataFrame:
    """Reconcile each file that is staged or logged as loaded with its latest successful load."""
    verdict = first_match(
        {"ledger_only": "staged_rows IS NULL", **LEDGER_FAILURE_CONDITIONS},
        otherwise="'ok'",
    )
    return (
        flights.groupBy("source_file")
        .agg(*named_columns(staged_rows="count(*)"))
        .join(get_latest_successful_loads(ledger, flow), "source_file", "full")
        .selectExpr(
            "source_file",
            "coalesce(staged_rows, 0) AS staged_rows",
            "coalesce(success_rows, 0) AS success_rows",
            "ledger_id",
            "rows_loaded",
            f"{verdict} AS verdict",
        )
    )


def summarize_retries(ledger: DataFrame) -> DataFrame:
    """Return the error count and recovery state of each file with a failed load, in any flow."""
    file_key = ["flow_name", "source_file"]
    history = ledger.where("source_file IS NOT NULL").selectExpr(
        *file_key, "status", "error_message", "struct(loaded_at, id) AS moment"
    )
    recoveries = (
        history.groupBy(*file_key)
        .agg(
            *named_columns(
                first_success="min(if(status = 'success', moment, NULL))",
                has_failed="any(status = 'error')",
            )
        )
        .where("has_failed AND first_success IS NOT NULL")
    )
    load_state = first_match(
        {
            "unresolved": "succeeded_at IS NULL",
            "failed_after_success": "errors_before_success < errors",
        },
        otherwise="'recovered'",
    )
    return (
        join_large_lookup(history.where("status = 'error'"), recoveries, file_key)
        .groupBy(*file_key)
        .agg(
            *named_columns(
                errors="count(*)",
                errors_before_success="count_if(first_success IS NULL OR moment < first_success)",
                first_error_at="min(moment.loaded_at)",
                succeeded_at="min(first_success.loaded_at)",
                last_error_message="max_by(error_message, moment)",
            )
        )
        .selectExpr("*", f"{load_state} AS load_state")
    )
