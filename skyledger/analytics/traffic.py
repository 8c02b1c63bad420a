"""Traffic volumes by route and country, and flight enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.functions.labels import bucket_index
from skyledger.operators.frames import union_by_name
from skyledger.plans.airports import deduplicate_by_iata_code, with_airports


def rank_busiest_routes(
    flights: DataFrame, airports: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` routes by staged row count, counting a row once per airport match.

    Flights are aggregated before the airport name join; duplicate lookup rows multiply the counts.
    """
    route_counts = flights.groupBy("origin_code", "dest_code").agg(
        *named_columns(flights="count(*)")
    )
    airport_names = airports.groupBy("iata_code", "airport_name").agg(
        *named_columns(matches="count(*)")
    )
    tie_breakers = (
        "origin_code",
        "dest_code",
        "origin_airport_name",
        "dest_airport_name",
    )
    return (
        with_airports(
            route_counts, airport_names, airport_name="airport_name", matches="matches"
        )
        .selectExpr(
            "origin_code",
            "origin_airport_name",
            "dest_code",
            "dest_airport_name",
            "flights * coalesce(origin_matches, 1) * coalesce(dest_matches, 1) AS flights_cnt",
        )
        .orderBy(
            F.desc("flights_cnt"),
            *(F.asc_nulls_last(column) for column in tie_breakers),
        )
        .limit(top_n)
    )


def aggregate_traffic_by_country_pair(
    performed_flights: DataFrame, cancelled_flights: DataFrame
) -> DataFrame:
    """Aggregate flights, cancellations, carriers and miles by origin and destination country."""
    return (
        union_by_name([performed_flights, cancelled_flights])
        .groupBy("origin_country", "dest_country", "flight_type")
        .agg(
            *named_columns(
                performed_flights="count_if(cancelled IS NULL)",
                cancelled_flights="count_if(cancelled)",
                carriers="count(DISTINCT carrier_code)",
                miles_flown="sum(if(cancelled, NULL, distance))",
            )
        )
    )


def enrich_with_cities_and_groups(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return city names, 15-minute delay buckets and a 250-mile distance bucket per staged row."""
    cities = deduplicate_by_iata_code(airports, "municipality")
    return with_airports(flights, cities, city_name="municipality").selectExpr(
        "flight_raw_id",
        "origin_city_name",
        "dest_city_name",
        f"{bucket_index('dep_delay_min', 15, -2, 12)} AS dep_delay_group_num",
        f"{bucket_index('arr_delay_min', 15, -2, 12)} AS arr_delay_group_num",
        f"{bucket_index('distance', 250, 0, 10)} + 1 AS distance_group_num",
        "1 AS flights_cnt",
    )
