"""Fact table audits: row counts, key violations, and rows missed by incremental runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clocks import utc_date
from skyledger.functions.expressions import named_columns
from skyledger.jobs.detail import FACTS
from skyledger.jobs.marts import MARTS, summarize
from skyledger.operators.frames import row_counts, union_by_name
from skyledger.operators.keys import violated_keys
from skyledger.operators.lookups import join_lookup
from skyledger.operators.ordered import PRECEDING_ROWS_FRAME, over
from skyledger.plans.airports import with_airports
from skyledger.plans.facts import FactInputs
from skyledger.plans.timelines import DEPARTURE, with_scheduled_departure
from skyledger.plans.zones import with_listed_origin_zones
from skyledger.warehouse import layout

# Folds the sorted ``runs`` array, each with its ``dates``, into the high-water mark before and
# after each run.
_HIGH_WATER_MARKS_SQL = """
    aggregate(
        runs,
        cast(array() AS array<
            struct<run_date: date, is_first: boolean, mark_before: date, mark_after: date>
        >),
        (marks, run) -> array_prepend(marks, struct(
            run.run_date AS run_date,
            size(marks) = 0 AS is_first,
            get(marks, 0).mark_after AS mark_before,
            greatest(get(marks, 0).mark_after, array_max(filter(
                run.dates, day -> size(marks) = 0 OR day.flight_dt > get(marks, 0).mark_after
            ).reach)) AS mark_after
        ))
    )
"""


def count_table_rows(inputs: FactInputs) -> DataFrame:
    """Count the rows of all seven tables after a full build.

    Each mart and its fact table are counted in a single pass.
    """
    input_specs = (layout.STAGED_FLIGHTS, layout.AIRPORTS, layout.TIMEZONES)
    derived_counts = (
        summarize(mart, mart.model(mart.fact.model(*inputs))).selectExpr(
            f"stack(2, '{mart.fact.spec.title}', flights, '{mart.spec.title}', mart_rows) "
            "AS (table_name, rows_cnt)"
        )
        for mart in MARTS
    )
    return union_by_name(
        [
            row_counts({spec.title: df for spec, df in zip(input_specs, inputs)}),
            *derived_counts,
        ]
    )


def find_key_violations(inputs: FactInputs) -> DataFrame:
    """Find null or duplicate keys in both fact tables. Multiple carriers indicate a collision."""
    return union_by_name(
        violated_keys(
            fact.model(*inputs), fact.key, carriers="count(DISTINCT carrier_code)"
        )
        .withColumnsRenamed({fact.key[1]: "key_dttm", "copies": "fact_rows"})
        .selectExpr(f"'{fact.spec.name}' AS fact", "*")
        for fact in FACTS
    )


def reconcile_staging_counts(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Reconcile staging and fact row counts per flight date.

    Fact rows equal staged rows, minus those with a null ``cancelled`` flag, plus those added by
    lookup join fan-out.
    """
    match_count = named_columns(matches="count(*)")
    joined_df = with_airports(
        flights, airports.groupBy("iata_code").agg(*match_count), matches="matches"
    )
    zone_matches = zones.groupBy(*named_columns(origin_code="iata_code")).agg(
        *match_count
    )
    fan_out = (
        "coalesce(origin_matches, 1) * coalesce(dest_matches, 1) * coalesce(matches, 1)"
    )
    return (
        join_lookup(joined_df, zone_matches, "origin_code")
        .groupBy("flight_dt")
        .agg(
            *named_columns(
                staged_rows="count(*)",
                unflagged_rows="count_if(cancelled IS NULL)",
                performed_rows=f"sum(if(NOT cancelled, {fan_out}, 0))",
                cancelled_rows=f"sum(if(cancelled, {fan_out}, 0))",
                multiplied_rows=f"sum(if(cancelled IS NULL, 0, {fan_out} - 1))",
            )
        )
    )


def _replay_high_water_marks(loaded_flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the high-water mark before and after each run. It depends on all earlier runs.

    A flight date can only advance the mark if its latest departure (``reach``) is after that of
    all later flight dates in the run. Pruning the rest leaves a short list per day to fold in order.
    """
    departures = with_scheduled_departure(
        with_listed_origin_zones(loaded_flights, zones)
    )
    later_dates_window = over(["run_date"], ["flight_dt DESC"], PRECEDING_ROWS_FRAME)
    runs = (
        departures.groupBy("run_date", "flight_dt")
        .agg(*named_columns(reach=f"max({utc_date(DEPARTURE)})"))
        .selectExpr("*", f"reach <= max(reach) {later_dates_window} AS is_outreached")
        .where("is_outreached IS NOT TRUE")
        .groupBy("run_date")
        .agg(*named_columns(dates="collect_list(struct(flight_dt, reach))"))
    )
    sorted_runs = runs.selectExpr(
        "sort_array(collect_list(struct(run_date, dates))) AS runs"
    )
    return sorted_runs.selectExpr(f"inline({_HIGH_WATER_MARKS_SQL})")


def simulate_incremental_runs(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the performed flights that daily high-water-mark runs load and miss, per load date."""
    loaded_flights = flights.where("NOT cancelled").selectExpr(
        "*", f"{utc_date('loaded_at')} AS run_date"
    )
    is_included = "is_first OR flight_dt > mark_before"
    return (
        loaded_flights.groupBy("run_date", "flight_dt")
        .agg(*named_columns(flights="count(*)"))
        .join(_replay_high_water_marks(loaded_flights, zones), "run_date")
        .groupBy("run_date", "mark_before")
        .agg(
            *named_columns(
                arrived_rows="sum(flights)",
                taken_rows=f"sum(if({is_included}, flights, 0))",
                lost_rows=f"sum(if({is_included}, 0, flights))",
                mark_after="max(mark_after)",
            )
        )
    )
