"""Route network graph analyses. Flights are aggregated into edges in one pass before iterating."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.analytics.connections import MIN_CONNECTION_MINUTES
from skyledger.functions.clocks import MINUTES_PER_DAY, add_minutes, utc_date, wall_time
from skyledger.functions.expressions import literal, named_columns
from skyledger.operators import graphs
from skyledger.operators.frames import union_by_name
from skyledger.operators.lookups import join_lookup
from skyledger.operators.scratch import materialize, materialize_with_metrics
from skyledger.plans.timelines import TIMING_COLUMNS, with_departures_and_arrivals
from skyledger.plans.versions import current_reports

MAX_JOURNEY_DAYS = 2


def _build_route_edges(flights: DataFrame, *group_keys: str) -> DataFrame:
    routes = (
        flights.where("NOT cancelled")
        .selectExpr(*group_keys, "origin_code AS src", "dest_code AS dst")
        .dropna()
        .groupBy(*group_keys, "src", "dst")
        .agg(*named_columns(weight="count(*)"))
    )
    return materialize(routes, "routes")


def compute_pagerank(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank ``score``, weighting routes by performed flight count."""
    routes = _build_route_edges(flights).where("src <> dst")
    return (
        routes.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(*named_columns(departures="sum(leaving)", arrivals="sum(arriving)"))
        .join(graphs.page_rank(routes), "node")
        .withColumnRenamed("node", "airport_code")
    )


def find_carrier_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    components = graphs.connected_components(
        _build_route_edges(flights, "carrier_code"), ["carrier_code"]
    )
    return components.selectExpr(
        "carrier_code", "node AS airport_code", "component", "component_size"
    )


def find_shortest_paths(flights: DataFrame) -> DataFrame:
    """Find the minimum number of legs and the first stop for every reachable airport pair."""
    return graphs.shortest_hops(_build_route_edges(flights)).selectExpr(
        "src AS origin_code",
        "dst AS dest_code",
        "hops AS legs",
        "first_hop AS first_stop",
    )


def _build_temporal_edges(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the earliest arrival and the flight count per route and departure timestamp."""
    current_flights = current_reports(flights, *TIMING_COLUMNS, "cancelled").where(
        "NOT cancelled AND origin_code IS NOT NULL AND dest_code IS NOT NULL"
    )
    return (
        with_departures_and_arrivals(current_flights, zones)
        .where("arrival > departure")
        .groupBy("origin_code", "dest_code", "departure")
        .agg(*named_columns(arrival="min(arrival)", flights="count(*)"))
    )


def find_earliest_arrivals(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest origin, per start date.

    All dates are searched together. Each iteration extends paths by one leg from the airports whose
    arrival time just improved, until convergence.
    """
    legs = materialize(_build_temporal_edges(flights, zones), "legs")
    origin_counts = legs.groupBy("origin_code").agg(
        *named_columns(flights="sum(flights)")
    )
    hub = literal(
        origin_counts.selectExpr(
            "min(struct(-flights, origin_code)).origin_code"
        ).first()[0]
    )

    start_dates = ", ".join(
        f"{utc_date('departure')} - {days}" for days in range(MAX_JOURNEY_DAYS)
    )
    candidate_legs = legs.selectExpr(
        "*", f"explode(array({start_dates})) AS start_date"
    ).where(
        f"arrival <= {wall_time('start_date', str(MAX_JOURNEY_DAYS * MINUTES_PER_DAY))}"
    )
    reachable_legs = candidate_legs.where(
        f"origin_code = {hub} AND start_date = {utc_date('departure')}"
    )
    earliest_arrivals = reachable_legs.limit(0).selectExpr(
        "start_date", "dest_code", "arrival AS earliest"
    )
    while True:
        earliest_arrivals, metrics = materialize_with_metrics(
            union_by_name([earliest_arrivals, reachable_legs])
            .groupBy("start_date", "dest_code")
            .agg(
                *named_columns(
                    before="min(earliest)", earliest="min(least(earliest, arrival))"
                )
            )
            .selectExpr(
                "* EXCEPT (before)", "NOT (earliest <=> before) AS has_improved"
            ),
            "arrivals",
            improved="count_if(has_improved)",
        )
        if not metrics["improved"]:
            break
        frontier = earliest_arrivals.where("has_improved").selectExpr(
            "start_date",
            "dest_code AS origin_code",
            f"{add_minutes('earliest', str(MIN_CONNECTION_MINUTES))} AS ready_at",
        )
        reachable_legs = join_lookup(
            candidate_legs, frontier, ["start_date", "origin_code"], "inner"
        ).where("departure >= ready_at")
    return earliest_arrivals.where(f"dest_code <> {hub}").selectExpr(
        "start_date",
        "dest_code AS airport_code",
        f"string({hub}) AS hub_code",
        "earliest AS earliest_arrival",
    )
