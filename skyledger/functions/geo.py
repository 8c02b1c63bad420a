"""Distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

EARTH_RADIUS_MILES = 3958.8


def has_valid_coordinates(latitude: str, longitude: str) -> str:
    """Check whether both coordinates are non-null and in range."""
    return f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)"


def great_circle_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance in miles; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return (
        f"(2 * {EARTH_RADIUS_MILES}D * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"
    )


def unit_vector(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to a Cartesian unit vector, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": f"cos(radians({latitude})) * cos(radians({longitude}))",
        "y": f"cos(radians({latitude})) * sin(radians({longitude}))",
        "z": f"sin(radians({latitude}))",
    }
