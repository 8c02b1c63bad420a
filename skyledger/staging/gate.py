"""Data quality checks that a folder's staged rows must pass before fact tables are built."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row

from skyledger.errors import StagingValidationFailed
from skyledger.functions.expressions import (
    first_match,
    is_one_of,
    literal,
    named_columns,
)
from skyledger.operators.frames import union_by_name
from skyledger.operators.lookups import join_lookup
from skyledger.sources.landing import (
    DEFAULT_PREFIX,
    folder_date_expr,
    leading_part,
    parse_folder_date,
)
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Reconciliation failures between the ledger and a staged file, in order of precedence.
LEDGER_FAILURE_CONDITIONS = {
    "no_success": "coalesce(success_rows, 0) = 0",
    "many_successes": "success_rows > 1",
    "count_mismatch": "rows_loaded <> staged_rows",
    "error_message": "has_message",
}
_DIRECTORY_FAILURE_CONDITIONS = {
    "no_airports": "count(*) = 0",
    "no_iata_codes": "count(iata_code) = 0",
}
_ROW_FAILURE_CONDITIONS = {
    "no_rows": "staged_rows = 0",
    "null_flight_dt": "null_dates > 0",
}


def _aggregate_gate_metrics(
    flights_df: DataFrame, ledger_df: DataFrame, prefix: str
) -> DataFrame:
    """Aggregate staging and ledger metrics for each file, origin and destination in a folder.

    All three groupings are computed in a single scan and shuffle.
    """
    unpivot_expr = (
        "stack(3, 'file', source_file, 'origin', origin_code, 'dest', dest_code)"
    )
    staged_df = flights_df.selectExpr(
        "folder_date",
        f"{unpivot_expr} AS (kind, subject)",
        "flight_dt",
        "true AS is_staged",
    )
    attempts_df = ledger.attempts(ledger_df).selectExpr(
        f"{folder_date_expr('source_file', prefix)} AS folder_date",
        "'file' AS kind",
        "source_file AS subject",
        "if(status = 'success', rows_loaded, NULL) AS claimed",
        "status = 'success' AND error_message IS NOT NULL AS has_message",
    )
    return (
        union_by_name([staged_df, attempts_df])
        .groupBy("folder_date", "kind", "subject")
        .agg(
            *named_columns(
                staged_rows="count(is_staged)",
                null_dates="count(is_staged) - count(flight_dt)",
                min_flight_dt="min(flight_dt)",
                max_flight_dt="max(flight_dt)",
                success_rows="count(claimed)",
                rows_loaded="max(claimed)",
                has_message="any(has_message)",
            )
        )
    )


def build_gate_report(
    flights_df: DataFrame,
    airports_df: DataFrame,
    ledger_df: DataFrame,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Return a ``verdict`` and supporting metrics for each folder in staging or the ledger.

    The verdict is ``passed`` or the first failing check, in this order: airports are staged and
    have codes, the folder has rows, no flight date is null, and every file reconciles with the
    ledger. Unknown airport codes are counted but do not fail the gate.
    """
    if "folder_date" not in flights_df.columns:
        flights_df = flights_df.selectExpr(
            "*", f"{folder_date_expr('source_file', prefix)} AS folder_date"
        )
    airport_codes_df = airports_df.selectExpr(
        "explode(array('origin', 'dest')) AS kind", "iata_code AS subject"
    )
    metrics_df = join_lookup(
        _aggregate_gate_metrics(flights_df, ledger_df, prefix),
        airport_codes_df,
        ["kind", "subject"],
        "left_anti",
    )
    folder_aggs = {
        "files": "count_if(is_file)",
        "staged_rows": "sum(if(is_file, staged_rows, 0))",
        "null_dates": "sum(if(is_file, null_dates, 0))",
        "min_flight_dt": "min(min_flight_dt)",
        "max_flight_dt": "max(max_flight_dt)",
        "missing_origins": "count_if(kind = 'origin' AND subject IS NOT NULL)",
        "missing_dests": "count_if(kind = 'dest' AND subject IS NOT NULL)",
    }
    first_failed_file_expr = (
        "min(if(is_file AND fault IS NOT NULL, struct(subject, fault), NULL))"
    )
    folder_error_expr = (
        f"coalesce(directory_fault, {first_match(_ROW_FAILURE_CONDITIONS)})"
    )
    return (
        metrics_df.selectExpr(
            "*",
            "kind = 'file' AND staged_rows > 0 AS is_file",
            f"{first_match(LEDGER_FAILURE_CONDITIONS)} AS fault",
        )
        .groupBy("folder_date")
        .agg(
            *named_columns(
                **folder_aggs,
                faulty=first_failed_file_expr,
                is_folder="count(folder_date) > 0",
            )
        )
        .where("is_folder")
        .withColumn(
            "directory_fault",
            airports_df.selectExpr(first_match(_DIRECTORY_FAILURE_CONDITIONS)).scalar(),
        )
        .selectExpr(
            "folder_date",
            *folder_aggs,
            f"coalesce({folder_error_expr}, faulty.fault, 'passed') AS verdict",
            f"if({folder_error_expr} IS NULL, faulty.subject, NULL) AS failed_file",
        )
    )


def filter_by_folder_dates(
    flights_df: DataFrame, days: Sequence[date], prefix: str
) -> DataFrame:
    """Filter staged rows to the given date folders under ``prefix``, pruning other partitions."""
    prefix_filter = f"startswith(source_file, {literal(leading_part(prefix))} || folder_date || '/')"
    return flights_df.where(f"{is_one_of('folder_date', days)} AND {prefix_filter}")


def require_gate_passed(gate_result: Row) -> None:
    """Raise ``StagingValidationFailed`` if the gate failed; otherwise warn of unknown airport codes."""
    if gate_result.verdict != "passed":
        failed_source = gate_result.failed_file or gate_result.folder_date
        raise StagingValidationFailed(
            f"{failed_source}: {gate_result.verdict}", gate_result
        )
    if gate_result.missing_origins or gate_result.missing_dests:
        log.warning(
            "folder %s uses %d origins and %d destinations that the directory lacks",
            gate_result.folder_date,
            gate_result.missing_origins,
            gate_result.missing_dests,
        )


def check_folder(
    warehouse: Warehouse, folder_date: date | str, prefix: str = DEFAULT_PREFIX
) -> Row:
    """Validate one staged folder and return its report row, or raise ``StagingValidationFailed``."""
    day = parse_folder_date(folder_date)
    folder_filter = (
        f"startswith(source_file, {literal(f'{leading_part(prefix)}{day}/')})"
    )
    report = build_gate_report(
        filter_by_folder_dates(staged.read_committed_flights(warehouse), [day], prefix),
        warehouse.read(layout.AIRPORTS),
        warehouse.read(layout.LEDGER).where(folder_filter),
        prefix,
    ).collect()
    if not report:
        raise StagingValidationFailed(f"{day}: no_rows")
    require_gate_passed(report[0])
    return report[0]
