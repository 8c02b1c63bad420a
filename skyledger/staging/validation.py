"""Cast flight records to their staging types and run file-level validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions import cleaning
from skyledger.functions.expressions import (
    any_of,
    first_match,
    named_columns,
    disable_whole_stage_codegen,
)
from skyledger.operators.frames import union_by_name
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS, Field
from skyledger.sources.landing import FlightFiles

# Number of leading records sampled per file for previews and the date drift warning.
SAMPLE_RECORDS = 5
SAMPLE_DATE_EXPR = f"if(record_no BETWEEN 1 AND {SAMPLE_RECORDS}, raw_flightdate, NULL)"
SAMPLE_HAS_DATE_DRIFT = "coalesce(every(sample_date <> string(folder_date)), false)"

VALIDATED_FIELDS = tuple(field for field in FLIGHT_FIELDS if field.type != "string")

# Error code -> (failure condition, message for the data provider), in order of precedence.
_VALIDATION_RULES = {
    "bad_gzip": ("damage = 'bad_gzip'", "'the file could not be unpacked'"),
    "bad_encoding": ("damage = 'bad_encoding'", "'the text is not UTF-8'"),
    "extra_fields": (
        "overlong IS NOT NULL",
        "'record ' || overlong || ' has more fields than the header'",
    ),
    "missing_columns": (
        "records IS NULL OR lacking IS NOT NULL",
        "coalesce('the header lacks ' || lacking, 'the file has no header')",
    ),
    "bad_date": (
        "undated IS NOT NULL",
        "'record ' || undated || ' has no valid flightdate'",
    ),
    "bad_number": (
        "malformed IS NOT NULL",
        "'record ' || malformed || ' has a malformed number'",
    ),
    "no_records": ("records = 0", "'the file has only a header'"),
}


def get_error_code(field: Field) -> str:
    """Return the error code for a malformed value in this field."""
    return "bad_date" if field.type == "date" else "bad_number"


def is_malformed(field: Field) -> str:
    """Return a SQL predicate that detects a malformed value in ``with_typed_fields`` output.

    The date is required; numeric fields are nullable.
    """
    if field.type == "date":
        return f"{field.column} IS NULL"
    return f"(raw_{field.header} IS NOT NULL AND {field.column} IS NULL)"


def _value(field: Field) -> str:
    raw_column = f"raw_{field.header}"
    return (
        cleaning.typed(raw_column, field.type)
        if field in VALIDATED_FIELDS
        else raw_column
    )


def with_typed_fields(records: DataFrame) -> DataFrame:
    """Add the typed staging columns alongside their ``raw_`` source columns."""
    passthrough_columns = (
        disable_whole_stage_codegen(name) if name == "record_no" else name
        for name in records.columns
    )
    return records.selectExpr(
        *passthrough_columns,
        *(f"{_value(field)} AS {field.column}" for field in FLIGHT_FIELDS),
    )


def to_typed_records(records: DataFrame) -> DataFrame:
    """Return the typed staging columns and validation metadata, dropping the raw text."""
    numeric_fields = (
        field for field in VALIDATED_FIELDS if get_error_code(field) == "bad_number"
    )
    return with_typed_fields(records).selectExpr(
        "source_file",
        "folder_date",
        "record_no",
        *FLIGHT_COLUMNS,
        "damage",
        "missing_columns",
        "has_extra_fields",
        f"{any_of(is_malformed(field) for field in numeric_fields)} AS has_bad_number",
        f"{SAMPLE_DATE_EXPR} AS sample_date",
    )


def validate_files(files: FlightFiles, typed_df: DataFrame) -> DataFrame:
    """Return one validation result per file, aggregating ``to_typed_records`` output in one pass.

    Each result has the ``records`` count, the ``sample_dates`` and a date drift flag. Valid files
    also have their first record's ``flight_dt``; invalid files have a ``fault`` and a ``message``.
    """

    def first_record_no_expr(condition: str) -> str:
        return f"min(if(record_no > 0 AND {condition}, record_no, NULL))"

    # Group by the string columns first so the per-record aggregates are fixed-width, avoiding a sort.
    file_keys = ["source_file", "folder_date"]
    partial_agg_df = typed_df.groupBy(
        *file_keys, "damage", "missing_columns", "sample_date"
    ).agg(
        *named_columns(
            records="max(record_no)",
            overlong=first_record_no_expr("has_extra_fields"),
            undated=first_record_no_expr("flight_dt IS NULL"),
            malformed=first_record_no_expr("has_bad_number"),
            first_date="min(if(record_no = 1, flight_dt, NULL))",
        )
    )
    min_aggs = {
        name: f"min({name})"
        for name in ("overlong", "undated", "malformed", "first_date")
    }
    error_code_expr = first_match(
        {code: condition for code, (condition, _) in _VALIDATION_RULES.items()}
    )
    message_cases = " ".join(
        f"WHEN '{code}' THEN {message}"
        for code, (_, message) in _VALIDATION_RULES.items()
    )
    return (
        union_by_name([partial_agg_df, files.rows.select(*file_keys)])
        .groupBy(*file_keys)
        .agg(
            *named_columns(
                **min_aggs,
                records="max(records)",
                damage="min(damage)",
                lacking="min(missing_columns)",
                sample_dates="sort_array(collect_set(sample_date))",
                drifts=SAMPLE_HAS_DATE_DRIFT,
            )
        )
        .selectExpr("*", f"{error_code_expr} AS fault")
        .selectExpr(
            *file_keys,
            "coalesce(records, 0) AS records",
            "fault",
            f"fault || ': ' || CASE fault {message_cases} END AS message",
            "if(fault IS NULL, first_date, NULL) AS flight_dt",
            "sample_dates",
            "drifts",
        )
    )
