"""Date, time and timestamp expressions.

A *wall time* is a local time stored in a timestamp as if it were UTC. Date and time parts are
computed from the Unix epoch, so they don't depend on the session time zone.
"""

from __future__ import annotations

MINUTES_PER_DAY = 1440
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
_MICROS_PER_CENTIMINUTE = 600_000


def clock_minutes(time_str: str) -> str:
    """Convert an HHMM string to minutes after midnight; null if invalid.

    The input is left-padded or truncated to four characters. ``2400`` is the next midnight.
    """
    hhmm = f"lpad({time_str}, 4, '0')"
    is_valid = f"{hhmm} RLIKE '^(?:(?:[01][0-9]|2[0-3])[0-5][0-9]|2400)'"
    hhmm_int = f"int(if({is_valid}, {hhmm}, NULL))"
    return f"({hhmm_int} div 100 * 60 + {hhmm_int} % 100)"


def wall_time(date: str, minutes: str) -> str:
    """Build a wall time from a date and a whole number of minutes after midnight."""
    return (
        f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L + ({minutes}) * 60L)"
    )


def add_minutes(timestamp: str, minutes: str) -> str:
    """Add elapsed minutes, exact to two decimal places, to a timestamp."""
    micros = f"bigint(({minutes}) * 100) * {_MICROS_PER_CENTIMINUTE}"
    return f"timestamp_micros(unix_micros({timestamp}) + {micros})"


def minutes_between(start: str, end: str) -> str:
    """Return elapsed minutes to two decimal places; negative if ``end`` is before ``start``."""
    centiminutes = (
        f"(unix_micros({end}) - unix_micros({start})) div {_MICROS_PER_CENTIMINUTE}"
    )
    return f"try_cast(({centiminutes}) * 0.01 AS decimal(12,2))"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({time_bucket(timestamp, SECONDS_PER_DAY)}))"


def clamp_date(date: str) -> str:
    """Clamp a date to a range Python can handle. An invalid delay can push it out of range."""
    min_date = "DATE '1600-01-01'"
    max_date = "DATE '9998-12-31'"
    return f"CASE WHEN {date} < {min_date} THEN {min_date} WHEN {date} > {max_date} THEN {max_date} ELSE {date} END"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def utc_hour(timestamp: str) -> str:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"


def day_of_week(date: str) -> str:
    """Return the day of the week, with Sunday as 0."""
    return f"(dayofweek({date}) - 1)"
