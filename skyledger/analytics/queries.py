"""Entry points that run the analytics queries against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    congestion,
    connections,
    estimates,
    network,
    punctuality,
    rotations,
    traffic,
)
from skyledger.plans import timelines
from skyledger.plans.facts import cancelled_fact, performed_fact
from skyledger.snapshot import open_snapshot
from skyledger.warehouse.layout import Warehouse


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes with their airport names."""
    snapshot = open_snapshot(spark, data_dir)
    return traffic.rank_busiest_routes(snapshot.flights, snapshot.airports)


def country_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate domestic and international traffic and cancellations by country pair."""
    inputs = open_snapshot(spark, data_dir).fact_inputs
    return traffic.aggregate_traffic_by_country_pair(
        performed_fact(*inputs), cancelled_fact(*inputs)
    )


def flights_with_cities_and_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the city names and the delay and distance buckets missing from the source files."""
    snapshot = open_snapshot(spark, data_dir)
    return traffic.enrich_with_cities_and_groups(snapshot.flights, snapshot.airports)


def flight_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gate-to-gate timestamps for each performed flight."""
    snapshot = open_snapshot(spark, data_dir)
    return timelines.build_gate_to_gate_timeline(snapshot.flights, snapshot.zones)


def flight_delays_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by the origin's local date and hour, which the UTC delay mart lacks."""
    snapshot = open_snapshot(spark, data_dir)
    return punctuality.aggregate_delays_by_local_hour(snapshot.flights, snapshot.zones)


def delay_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by carrier, airport type, distance band and weekday, with all subtotals."""
    return punctuality.build_delay_cube(
        performed_fact(*open_snapshot(spark, data_dir).fact_inputs)
    )


def carrier_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by delay rate for each month."""
    return punctuality.build_carrier_scorecard(open_snapshot(spark, data_dir).flights)


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delay minutes by cause for each carrier and origin."""
    return punctuality.aggregate_delays_by_cause(open_snapshot(spark, data_dir).flights)


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles per route and carrier."""
    return punctuality.compute_exact_route_percentiles(
        open_snapshot(spark, data_dir).flights
    )


def rolling_origin_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 28-day delay rates per origin."""
    return punctuality.compute_rolling_delay_rates(
        open_snapshot(spark, data_dir).flights
    )


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which an airport's departures were heavily disrupted."""
    return punctuality.find_disruption_streaks(open_snapshot(spark, data_dir).flights)


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ten scheduled services with the highest departure delay rate."""
    return punctuality.rank_most_delayed_services(
        open_snapshot(spark, data_dir).flights
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground time between an aircraft's consecutive flights and flag rotation breaks."""
    snapshot = open_snapshot(spark, data_dir)
    return rotations.compute_turnarounds(snapshot.flights, snapshot.zones)


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back to the flight that started them."""
    snapshot = open_snapshot(spark, data_dir)
    return rotations.find_delay_propagation_chains(snapshot.flights, snapshot.zones)


def taxi_queue_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily peak number of aircraft taxiing out concurrently."""
    snapshot = open_snapshot(spark, data_dir)
    return congestion.compute_daily_taxi_queues(snapshot.flights, snapshot.zones)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's scheduled connections and those lost to delays or cancellations."""
    snapshot = open_snapshot(spark, data_dir)
    return connections.count_missed_connections(snapshot.flights, snapshot.zones)


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.compute_pagerank(open_snapshot(spark, data_dir).flights)


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network."""
    return network.find_carrier_components(open_snapshot(spark, data_dir).flights)


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs for every reachable airport pair."""
    return network.find_shortest_paths(open_snapshot(spark, data_dir).flights)


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest origin, per start date."""
    snapshot = open_snapshot(spark, data_dir)
    return network.find_earliest_arrivals(snapshot.flights, snapshot.zones)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate departure delay percentiles per origin and month."""
    return estimates.estimate_monthly_delay_percentiles(
        open_snapshot(spark, data_dir).flights
    )


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per origin and month from stored daily sketches."""
    flights = open_snapshot(spark, data_dir).flights
    table = Warehouse.scratch(spark).table(estimates.AIRCRAFT_SKETCHES)
    table.replace(estimates.build_daily_aircraft_sketches(flights))
    return estimates.estimate_distinct_aircraft(table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes (heavy hitters) among delayed flights."""
    return estimates.find_frequent_delayed_routes(
        open_snapshot(spark, data_dir).flights
    )
