"""Inspect delivered flight files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import (
    any_of,
    join_distinct_sorted,
    literal,
    named_columns,
)
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_HEADERS, Field
from skyledger.sources.landing import FlightFiles, LandingZone, csv_fields_expr
from skyledger.staging import validation
from skyledger.warehouse import layout, ledger
from skyledger.warehouse.layout import Warehouse

PREVIEW_FIELDS = (
    "flightdate",
    "reporting_airline",
    "origin",
    "dest",
    "depdelayminutes",
    "arrdelayminutes",
)


def get_pending_files(files: FlightFiles, ledger_df: DataFrame) -> DataFrame:
    """Return files with no successful load, and their failure history, without opening them."""
    history_df = (
        files.near(ledger.attempts(ledger_df))
        .groupBy("source_file")
        .agg(
            *named_columns(
                is_loaded="any(status = 'success')",
                errors="count_if(status = 'error')",
                last_failed_at="max(if(status = 'error', loaded_at, NULL))",
            )
        )
    )
    return (
        files.rows.join(history_df, "source_file", "left")
        .where("is_loaded IS NOT TRUE")
        .selectExpr(
            "source_file",
            "folder_date",
            "row_number() OVER (PARTITION BY folder_date ORDER BY source_file) AS load_order",
            "coalesce(errors, 0) AS failed_attempts",
            "last_failed_at",
        )
    )


def audit_headers(landing: LandingZone, files: FlightFiles) -> DataFrame:
    """Check each file's header for missing, extra, duplicate and out-of-order columns."""
    required_headers = (
        f"array({', '.join(literal(header) for header in FLIGHT_HEADERS)})"
    )
    normalize_expr = r"lower(regexp_replace(name, r'(?U)\A\s+|\s+\z', ''))"
    headers_df = (
        landing.read_lines(files, records=0)
        .where("record_no = 0")
        .selectExpr(
            "source_file",
            f"transform({csv_fields_expr('line')}, name -> {normalize_expr}) AS names",
        )
    )
    duplicates_expr = (
        "filter(names, (name, index) -> array_position(names, name) <= index)"
    )
    return (
        files.rows.join(headers_df, "source_file", "left")
        .selectExpr("source_file", "coalesce(names, array()) AS names")
        .selectExpr(
            "source_file",
            "size(names) AS header_columns",
            f"{join_distinct_sorted(f'array_except({required_headers}, names)')} AS missing_columns",
            f"{join_distinct_sorted(f'array_except(names, {required_headers})')} AS extra_columns",
            f"{join_distinct_sorted(duplicates_expr)} AS repeated_columns",
            f"names = {required_headers} AS standard_order",
        )
    )


def date_drift(landing: LandingZone, files: FlightFiles) -> DataFrame:
    """Return raw dates from each file's first records, flagging drift if none is the folder date."""
    sample_df = (
        landing.read(files, validation.SAMPLE_RECORDS)
        .where("record_no > 0")
        .selectExpr("source_file", "folder_date", "raw_flightdate AS sample_date")
    )
    return (
        sample_df.unionByName(files.rows, allowMissingColumns=True)
        .groupBy("source_file", "folder_date")
        .agg(
            *named_columns(
                sample_dates=join_distinct_sorted("collect_set(sample_date)"),
                drifts=validation.SAMPLE_HAS_DATE_DRIFT,
            )
        )
    )


def preview(
    landing: LandingZone, files: FlightFiles, records: int = validation.SAMPLE_RECORDS
) -> DataFrame:
    """Return the raw ``PREVIEW_FIELDS`` of each file's first records, with its total record count."""
    select_list = ", ".join(f"raw_{header} AS {header}" for header in PREVIEW_FIELDS)
    preview_expr = (
        f"if(record_no BETWEEN 1 AND {records}, struct(record_no, {select_list}), NULL)"
    )
    return (
        landing.read(files)
        .groupBy("source_file")
        .agg(
            *named_columns(
                records="max(record_no)", shown=f"collect_list({preview_expr})"
            )
        )
        .selectExpr("source_file", "records", "inline(shown)")
        .selectExpr(
            "source_file", "int(record_no) AS record_no", "records", *PREVIEW_FIELDS
        )
    )


def samples(landing: LandingZone, files: FlightFiles) -> DataFrame:
    """Return each file's header (record 0) and first records, with raw ``line`` and typed values."""
    records_df = landing.read(files, validation.SAMPLE_RECORDS).where("damage IS NULL")
    typed_df = validation.with_typed_fields(records_df)
    value_exprs = (
        f"if(record_no > 0, {column}, NULL) AS {column}" for column in FLIGHT_COLUMNS
    )
    return typed_df.selectExpr("source_file", "record_no", "line", *value_exprs)


def _error_struct(error_code: str, column_name: str, raw_value: str) -> str:
    return f"struct({column_name} AS column_name, '{error_code}' AS fault, {raw_value} AS raw_value)"


def _error_struct_if_malformed(field: Field) -> str:
    error_expr = _error_struct(
        validation.get_error_code(field), literal(field.header), f"raw_{field.header}"
    )
    return f"if({validation.is_malformed(field)}, {error_expr}, NULL)"


def bad_records(landing: LandingZone, files: FlightFiles) -> DataFrame:
    """Return one row per malformed record, with its raw ``line`` and its errors in ``findings``.

    Files missing required columns are skipped, since the provider has to fix the header.
    Records with extra fields are not validated field by field, as their values may have shifted.
    """
    is_malformed = any_of(map(validation.is_malformed, validation.VALIDATED_FIELDS))
    field_errors = ", ".join(
        map(_error_struct_if_malformed, validation.VALIDATED_FIELDS)
    )
    extra_fields_error = _error_struct("extra_fields", "string(NULL)", "string(NULL)")
    # Valid records are dropped by exploding null. A filter would parse every field a second time.
    errors_expr = (
        f"CASE WHEN has_extra_fields THEN array(array({extra_fields_error})) "
        f"WHEN {is_malformed} THEN array(array_compact(array({field_errors}))) END"
    )
    records_df = landing.read(files).where("record_no > 0 AND missing_columns IS NULL")
    return validation.with_typed_fields(records_df).selectExpr(
        "source_file", "record_no", "line", f"explode({errors_expr}) AS findings"
    )


def quarantine_records(
    warehouse: Warehouse, landing: LandingZone, files: FlightFiles
) -> DataFrame:
    """Overwrite the quarantine table with the files' bad records and return one row per error."""
    table = warehouse.table(layout.REJECTED_RECORDS)
    table.replace(layout.with_processed_timestamp(bad_records(landing, files)))
    return table.read().selectExpr("source_file", "record_no", "inline(findings)")
