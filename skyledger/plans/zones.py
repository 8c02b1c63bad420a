"""Resolve airport time zones and UTC offsets."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clocks import SECONDS_PER_DAY
from skyledger.functions.expressions import named_columns
from skyledger.operators.lookups import join_lookup

# IANA names that Java does not list but Spark can still resolve.
_FIXED_OFFSET_ZONES = frozenset({"EST", "HST", "MST", "GMT+0", "GMT-0"})

# Offsets are sampled every six days from 2000 to 2040. No offset transition in that range is
# reversed within six days, so equal samples imply a constant offset. Dates outside the range fall
# back to the slower per-row time zone conversion.
_FIRST_SAMPLED_DAY = 10_957
_DAYS_PER_SAMPLE = 6
_SAMPLES = 2435


@cache
def known_zone_names(spark: SparkSession) -> frozenset[str]:
    """Return the IANA zone names that Spark can resolve. Spark raises on unknown names."""
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return _FIXED_OFFSET_ZONES | available_timezones().intersection(java_zone_ids)


def is_known_zone(spark: SparkSession, column: str = "timezone") -> str:
    """Build a SQL predicate that checks whether ``column`` exactly matches a known IANA zone."""
    return f"array_contains(split('{' '.join(sorted(known_zone_names(spark)))}', ' '), {column})"


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Return the alphabetically first valid ``timezone`` for each ``iata_code`` that has one."""
    return (
        zones.where(f"iata_code IS NOT NULL AND {is_known_zone(zones.sparkSession)}")
        .groupBy("iata_code")
        .agg(*named_columns(timezone="min(timezone)"))
    )


def _sample_utc_offsets(zones: DataFrame) -> DataFrame:
    """Return sampled UTC ``offsets`` for each valid zone: at most about 600 rows of 10 kB each."""
    epoch_seconds = (
        f"({_FIRST_SAMPLED_DAY} + sample * {_DAYS_PER_SAMPLE}) * {SECONDS_PER_DAY}L"
    )
    offset_expr = f"unix_seconds(from_utc_timestamp(timestamp_seconds({epoch_seconds}), timezone)) - {epoch_seconds}"
    return (
        zones.where(is_known_zone(zones.sparkSession))
        .selectExpr("timezone")
        .distinct()
        .selectExpr(
            "*",
            f"transform(sequence(0, {_SAMPLES}), sample -> int({offset_expr})) AS offsets",
        )
    )


def _with_zone(
    df: DataFrame, offsets_df: DataFrame, role: str, zone_expr: str
) -> DataFrame:
    """Replace the joined ``timezone`` column with ``<role>_zone`` and add ``<role>_offset``.

    The offset is the zone's UTC offset in seconds if it is constant from two days before the flight
    date to four days after, and null otherwise. Spark parses the zone name on every conversion,
    which would dominate the per-row cost; a constant offset only needs a subtraction.
    """
    start_index = f"int(floor((unix_date(flight_dt) - 2 - {_FIRST_SAMPLED_DAY}) / {_DAYS_PER_SAMPLE}))"
    before, during, after = (
        f"get(offsets, {start_index} + {step})" for step in range(3)
    )
    # Spark's size estimate ignores array length, so compute an upper bound explicitly.
    max_bytes = len(known_zone_names(offsets_df.sparkSession)) * (_SAMPLES + 1) * 4
    return join_lookup(df, offsets_df, "timezone", known_bytes=max_bytes).selectExpr(
        "* EXCEPT (timezone, offsets)",
        f"{zone_expr} AS {role}_zone",
        f"if({before} = {during} AND {during} = {after}, {before}, NULL) AS {role}_offset",
    )


def with_deduplicated_zones(
    flights: DataFrame, zones: DataFrame, *roles: str
) -> DataFrame:
    """Add the zone and offset for each role (``origin`` or ``dest``). The zone defaults to UTC.

    Zones are deduplicated first, so the join never duplicates a flight.
    """
    lookup_df = deduplicate_zones(zones)
    offsets_df = _sample_utc_offsets(zones)
    for role in roles:
        join_key = f"{role}_code"
        joined_df = join_lookup(
            flights, lookup_df.withColumnRenamed("iata_code", join_key), join_key
        )
        flights = _with_zone(joined_df, offsets_df, role, "coalesce(timezone, 'UTC')")
    return flights


def with_listed_origin_zones(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the origin's zone and offset, repeating each flight once per matching ``zones`` row.

    The zone is UTC if the origin is unmatched or its zone name is null, and null if the name is
    not a known zone.
    """
    lookup_df = zones.where("iata_code IS NOT NULL").selectExpr(
        "iata_code AS origin_code",
        "timezone",
        f"{is_known_zone(zones.sparkSession)} AS is_known",
    )
    zone_expr = "CASE WHEN timezone IS NULL THEN 'UTC' WHEN is_known THEN timezone END"
    joined_df = join_lookup(flights, lookup_df, "origin_code")
    return _with_zone(joined_df, _sample_utc_offsets(zones), "origin", zone_expr).drop(
        "is_known"
    )
