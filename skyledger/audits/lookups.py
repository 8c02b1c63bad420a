"""Audits for missing and inconsistent data in the airport directory and time zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.functions.geo import great_circle_miles, has_valid_coordinates
from skyledger.operators.lookups import join_lookup
from skyledger.operators.nearest import find_nearest_sites
from skyledger.operators.scratch import materialize
from skyledger.plans.airports import (
    deduplicate_by_iata_code,
    count_flights_by_airport_code,
    with_airports,
)
from skyledger.plans.zones import is_known_zone, deduplicate_zones

_HAS_VALID_COORDINATES = has_valid_coordinates("latitude_deg", "longitude_deg")


def find_lookup_issues(
    flights: DataFrame, airports: DataFrame, zones: DataFrame
) -> DataFrame:
    """Find codes in use that don't have exactly one airport, one zone row and one known zone."""
    code_usage = (
        count_flights_by_airport_code(flights)
        .groupBy(*named_columns(iata_code="airport_code"))
        .agg(
            *named_columns(
                departures="sum(if(role = 'origin', flights, 0))",
                arrivals="sum(if(role = 'dest', flights, 0))",
            )
        )
    )
    airport_counts = airports.groupBy("iata_code").agg(
        *named_columns(airport_rows="count(*)")
    )
    known_zone = f"if({is_known_zone(zones.sparkSession)}, timezone, NULL)"
    zone_counts = zones.groupBy("iata_code").agg(
        *named_columns(
            zone_rows="count(*)", known_zones=f"count(DISTINCT {known_zone})"
        )
    )
    return (
        join_lookup(
            join_lookup(code_usage, airport_counts, "iata_code"),
            zone_counts,
            "iata_code",
        )
        .fillna(0)
        .where("airport_rows <> 1 OR zone_rows <> 1 OR known_zones <> 1")
        .withColumnRenamed("iata_code", "airport_code")
    )


def check_distances(
    flights: DataFrame, airports: DataFrame, tolerance_miles: int = 10
) -> DataFrame:
    """Compare each reported route distance with the great-circle distance between its airports."""
    routes = (
        flights.groupBy("origin_code", "dest_code", "distance")
        .agg(*named_columns(flights="count(*)"))
        .dropna()
    )
    coordinates = deduplicate_by_iata_code(
        airports, "latitude_deg", "longitude_deg"
    ).where(_HAS_VALID_COORDINATES)
    miles = great_circle_miles("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    return with_airports(
        routes, coordinates, lat="latitude_deg", lon="longitude_deg"
    ).selectExpr(
        *routes.columns,
        f"{miles} AS great_circle_miles",
        f"abs(distance - great_circle_miles) > {tolerance_miles} AS suspect",
    )


def infer_missing_timezones(airports: DataFrame, zones: DataFrame) -> DataFrame:
    """Impute missing or unknown time zones from the nearest airport with a known zone."""
    airport_zones = join_lookup(
        airports.drop("timezone"), deduplicate_zones(zones), "iata_code"
    ).selectExpr(
        "airport_dk AS point_id",
        "iata_code",
        "timezone",
        "latitude_deg AS latitude",
        "longitude_deg AS longitude",
        f"{_HAS_VALID_COORDINATES} AS is_located",
    )
    airport_zones = materialize(airport_zones, "zoned_airports")
    missing_zone_df = airport_zones.where("timezone IS NULL")
    candidates = airport_zones.where("is_located AND timezone IS NOT NULL").selectExpr(
        "latitude", "longitude", "struct(point_id AS airport_dk, timezone) AS site"
    )
    nearest_airports = find_nearest_sites(
        missing_zone_df.where("is_located"), candidates
    )
    return missing_zone_df.join(nearest_airports, "point_id", "left").selectExpr(
        "point_id AS airport_dk",
        "iata_code",
        "site.timezone",
        "site.airport_dk AS donor_airport_dk",
        "miles AS donor_miles",
    )
