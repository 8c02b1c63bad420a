"""Detect changes in redelivered files, which loads silently skip because they match on path only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.operators.frames import union_by_name
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import materialize
from skyledger.schemas import FLIGHT_COLUMNS
from skyledger.sources.landing import FlightFiles, LandingZone
from skyledger.staging.validation import to_typed_records, validate_files
from skyledger.warehouse import ledger


def compare_with_staging(
    landing: LandingZone,
    files: FlightFiles,
    flights_df: DataFrame,
    ledger_df: DataFrame,
) -> DataFrame:
    """Compare the current contents of each file logged as loaded with its staged rows.

    Typed rows are compared as multisets, so order and formatting are ignored but duplicates count.
    A file that now fails validation reports its ``fault`` and contributes no rows to the comparison.
    """
    successful_loads_df = files.near(ledger.filter_successful_loads(ledger_df))
    loaded_files = FlightFiles.of(
        files.rows.join(successful_loads_df, "source_file", "left_semi")
    )
    typed_df = materialize(to_typed_records(landing.read(loaded_files)), "redelivered")
    validation_df = materialize(
        validate_files(loaded_files, typed_df).select("source_file", "fault"),
        "redelivered",
    )
    valid_files_df = validation_df.where("fault IS NULL")
    delivered_df = join_large_lookup(
        typed_df.where("record_no > 0"), valid_files_df, "source_file", "left_semi"
    )
    staged_df = join_large_lookup(
        loaded_files.near(flights_df), validation_df, "source_file", "left_semi"
    )
    diff_df = (
        union_by_name([delivered_df, staged_df])
        .groupBy("source_file", *FLIGHT_COLUMNS)
        .agg(
            *named_columns(
                in_file="count(record_no)", in_staging="count(flight_raw_id)"
            )
        )
        .groupBy("source_file")
        .agg(
            *named_columns(
                staged_rows="sum(in_staging)",
                only_in_file="sum(greatest(in_file - in_staging, 0))",
                only_in_staging="sum(greatest(in_staging - in_file, 0))",
            )
        )
    )
    return (
        validation_df.join(diff_df, "source_file", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "fault IS NOT NULL OR only_in_file + only_in_staging > 0 AS has_changed",
        )
    )
