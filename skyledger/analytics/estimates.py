"""Approximate aggregates using mergeable sketches whose size is independent of the flight count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.labels import IS_DELAYED
from skyledger.warehouse.tables import TableSpec

AIRCRAFT_SKETCHES = TableSpec(
    "dm",
    "daily_aircraft_sketches",
    "origin_code string, flight_dt date, flights bigint, aircraft_sketch binary",
    dated_by="flight_dt",
)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# 2**12 registers give a standard error of 1.6% in at most 4 kB.
_SKETCH_PRECISION = 12
# The route count error is at most 3.5 / 16384, or 0.02%, of all delayed flights.
_MAX_TRACKED_ROUTES = 10_000
_NUM_ROUTE_SKETCHES = 64


def estimate_monthly_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive departure delays per origin and month."""
    percentiles_sql = f"percentile_approx(dep_delay_min, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    return (
        flights.where(f"NOT cancelled AND {IS_DELAYED}")
        .dropna(subset=["origin_code", "flight_dt"])
        .groupBy("origin_code", *named_columns(month_start="trunc(flight_dt, 'month')"))
        .agg(*named_columns(delayed_flights="count(*)", p=percentiles_sql))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_min", "p[1] AS p90_min", "p[2] AS p99_min"
        )
    )


def build_daily_aircraft_sketches(flights: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of departing aircraft per origin and day."""
    # Hash the tail number first, because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(xxhash64(tail_num), {_SKETCH_PRECISION})"
    return (
        flights.where("NOT cancelled")
        .dropna(subset=["origin_code", "flight_dt", "tail_num"])
        .groupBy("origin_code", "flight_dt")
        .agg(*named_columns(flights="count(*)", aircraft_sketch=sketch_sql))
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per origin and month; a null month marks the all-month total."""
    monthly_keys = ["origin_code", "month_start"]
    distinct_count_sql = "hll_sketch_estimate(hll_union_agg(aircraft_sketch))"
    return (
        sketches.selectExpr("*", "trunc(flight_dt, 'month') AS month_start")
        .groupingSets([monthly_keys, ["origin_code"]], *monthly_keys)
        .agg(*named_columns(flights="sum(flights)", aircraft=distinct_count_sql))
    )


def find_frequent_delayed_routes(
    flights: DataFrame, min_share: float = 0.00175
) -> DataFrame:
    """Find routes whose estimated share of all delayed flights is at least ``min_share``.

    The default includes every route with a true share of at least 0.2% and none below 0.15%.
    Per-task frequent-items sketches are merged in two stages, so no single task merges them all.
    """
    route_key = "to_json(array(origin_code, dest_code))"
    accumulate_sql = f"approx_top_k_accumulate({route_key}, {_MAX_TRACKED_ROUTES})"
    combine_sql = f"approx_top_k_combine(summary, {_MAX_TRACKED_ROUTES})"
    max_routes = int(1 / min_share) + 1
    return (
        flights.where(f"NOT cancelled AND {IS_DELAYED}")
        .dropna(subset=["origin_code", "dest_code"])
        .groupBy(
            *named_columns(summary_no=f"spark_partition_id() % {_NUM_ROUTE_SKETCHES}")
        )
        .agg(*named_columns(total="count(*)", summary=accumulate_sql))
        # Group by a constant key: a global aggregate fails when there are no sketches to combine.
        .groupBy(*named_columns(has_flights="total > 0"))
        .agg(*named_columns(total="sum(total)", summary=combine_sql))
        .selectExpr("total", f"inline(approx_top_k_estimate(summary, {max_routes}))")
        .where(f"count >= total * {min_share}")
        .selectExpr("*", "from_json(item, 'array<string>') AS route")
        .selectExpr(
            "route[0] AS origin_code",
            "route[1] AS dest_code",
            "count AS delayed_flights",
            "total AS all_delayed_flights",
        )
    )
