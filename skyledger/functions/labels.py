"""Business classifications of a flight."""

from __future__ import annotations

from skyledger.functions.expressions import first_match
from skyledger.schemas import DELAY_CAUSE_COLUMNS

# Any positive departure delay counts; there is no 15-minute grace period.
IS_DELAYED = "dep_delay_min > 0"
IS_VERY_LATE = "dep_delay_min >= 60"
IS_DISRUPTED = f"(cancelled OR {IS_VERY_LATE})"

SHORT_RANGE_MILES = 500
MEDIUM_RANGE_MILES = 1500


def flight_type(origin_country: str, dest_country: str) -> str:
    """Classify as ``Domestic`` or ``International``, or ``Unknown`` if either country is null."""
    cases = {
        "Domestic": f"{origin_country} = {dest_country}",
        "International": f"{origin_country} <> {dest_country}",
    }
    return first_match(cases, otherwise="'Unknown'")


def flight_range(distance: str) -> str:
    """Classify a distance as ``short``, ``medium`` or ``long``. A null distance is ``long``."""
    cases = {
        "short": f"{distance} < {SHORT_RANGE_MILES}",
        "medium": f"{distance} < {MEDIUM_RANGE_MILES}",
    }
    return first_match(cases, otherwise="'long'")


def first_cause() -> str:
    """Return the highest-precedence delay cause with positive minutes; null if there is none."""
    return first_match(
        {cause: f"{column} > 0" for cause, column in DELAY_CAUSE_COLUMNS.items()}
    )


def largest_cause() -> str:
    """Return the delay cause with the most positive minutes, breaking ties by precedence."""
    max_minutes = f"greatest({', '.join(DELAY_CAUSE_COLUMNS.values())})"
    return first_match(
        {
            cause: f"{column} > 0 AND {column} = {max_minutes}"
            for cause, column in DELAY_CAUSE_COLUMNS.items()
        }
    )


def delay_reason() -> str:
    """Return the first positive cause, or ``UNKNOWN`` for a delay with all causes 0 or null."""
    has_no_cause = " AND ".join(
        f"coalesce({column}, 0) = 0" for column in DELAY_CAUSE_COLUMNS.values()
    )
    return f"coalesce({first_cause()}, if({IS_DELAYED} AND {has_no_cause}, 'UNKNOWN', NULL))"


def bucket_index(value: str, width: int, min_index: int, max_index: int) -> str:
    """Return ``floor(value / width)`` clamped to the index range; null if the value is null."""
    bucket = f"least(greatest(floor({value} / {width}), {min_index}), {max_index})"
    return f"if({value} IS NULL, NULL, int({bucket}))"
