"""Volume, coverage and consistency audits of staged flights."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clocks import (
    MINUTES_PER_DAY,
    clock_minutes,
    utc_date,
    utc_month,
)
from skyledger.functions.expressions import all_matches, any_of, named_columns
from skyledger.operators.frames import union_by_name
from skyledger.schemas import (
    AMOUNT_COLUMNS,
    DELAY_CAUSE_COLUMNS,
    CLOCK_COLUMNS,
    FLIGHT_COLUMNS,
)

_DEPARTURE_DISCREPANCY = f"{clock_minutes('scheduled_dep_tm')} + dep_delay_min - {clock_minutes('actual_dep_tm')}"
_TOTAL_CAUSE_MINUTES = " + ".join(
    f"coalesce({column}, 0)" for column in DELAY_CAUSE_COLUMNS.values()
)

# Maps each rule name to its violation predicate. A null result is not a violation.
CONSISTENCY_RULES = {
    "bad_clock": any_of(
        f"({column} IS NOT NULL AND {clock_minutes(column)} IS NULL)"
        for column in CLOCK_COLUMNS
    ),
    "negative_amount": f"least({', '.join(AMOUNT_COLUMNS)}) < 0",
    "delay_mismatch": f"dep_delay_min > 0 AND pmod({_DEPARTURE_DISCREPANCY}, {MINUTES_PER_DAY}) <> 0",
    "cause_mismatch": (
        f"coalesce({', '.join(DELAY_CAUSE_COLUMNS.values())}) IS NOT NULL AND {_TOTAL_CAUSE_MINUTES} <> arr_delay_min"
    ),
    "code_mismatch": "cancelled = (cancellation_code IS NULL)",
    "same_airport": "origin_code = dest_code",
    "no_flag": "cancelled IS NULL",
}


def summarize_volume(flights: DataFrame) -> DataFrame:
    """Return one row with file and row counts, the date range, and null date and file counts."""
    return flights.selectExpr(
        "count(DISTINCT source_file) AS source_files_cnt",
        "count(*) AS rows_cnt",
        "min(flight_dt) AS min_flight_dt",
        "max(flight_dt) AS max_flight_dt",
        "count_if(flight_dt IS NULL) AS rows_without_flight_dt",
        "count_if(source_file IS NULL) AS rows_without_source_file",
    )


def profile_columns(flights: DataFrame) -> DataFrame:
    """Compute null count, distinct count and top value frequency per load month and source column.

    All columns are profiled in one scan and one shuffle of their value frequencies.
    """
    stack_args = ", ".join(f"'{column}', string({column})" for column in FLIGHT_COLUMNS)
    return (
        flights.selectExpr(f"{utc_month('loaded_at')} AS load_month", *FLIGHT_COLUMNS)
        .selectExpr(
            "load_month",
            f"stack({len(FLIGHT_COLUMNS)}, {stack_args}) AS (column_name, value)",
        )
        .groupBy("load_month", "column_name", "value")
        .agg(*named_columns(frequency="count(*)"))
        .groupBy("load_month", "column_name")
        .agg(
            *named_columns(
                rows_cnt="sum(frequency)",
                null_cnt="sum(if(value IS NULL, frequency, 0))",
                distinct_cnt="count(value)",
                top_value_cnt="max(if(value IS NULL, 0, frequency))",
            )
        )
    )


def compute_date_coverage(flights: DataFrame) -> DataFrame:
    """Count rows for every date in the staged range, and those loaded after its first load date."""
    first_load = "min(first_loaded_at) OVER (PARTITION BY flight_dt)"
    load_stats = (
        flights.where("flight_dt IS NOT NULL")
        .groupBy(
            "flight_dt", "source_file", *named_columns(load_date=utc_date("loaded_at"))
        )
        .agg(
            *named_columns(
                rows_cnt="count(*)",
                first_loaded_at="min(loaded_at)",
                last_loaded_at="max(loaded_at)",
            )
        )
        .selectExpr("*", f"load_date > {utc_date(first_load)} AS is_late")
    )
    date_range = flights.selectExpr("sequence(min(flight_dt), max(flight_dt)) AS days")
    return (
        union_by_name([load_stats, date_range.selectExpr("explode(days) AS flight_dt")])
        .groupBy("flight_dt")
        .agg(
            *named_columns(
                rows_cnt="coalesce(sum(rows_cnt), 0)",
                files="count(DISTINCT source_file)",
                is_gap="count(rows_cnt) = 0",
                first_loaded_at="min(first_loaded_at)",
                last_loaded_at="max(last_loaded_at)",
                late_rows="sum(if(is_late, rows_cnt, 0))",
            )
        )
    )


def find_rule_violations(flights: DataFrame) -> DataFrame:
    """Return one row per flight and violated rule in ``CONSISTENCY_RULES``."""
    return flights.selectExpr(
        "flight_raw_id",
        f"explode({all_matches(CONSISTENCY_RULES)}) AS rule_name",
        "source_file",
    ).where("rule_name IS NOT NULL")
