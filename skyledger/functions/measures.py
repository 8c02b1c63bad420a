"""Exact means and percentages, rounded once to two decimal places, half away from zero.

Spark's decimal ``avg`` first reduces to six places, which can cause double-rounding errors. Using
integer hundredths avoids that, and keeps aggregation buffers and shuffled rows as plain longs.
"""

from __future__ import annotations


def to_hundredths(value: str) -> str:
    """Convert a decimal with scale 2 to an integer number of hundredths."""
    return f"bigint(({value}) * 100)"


def divide_hundredths(total_hundredths: str, count: str) -> str:
    """Divide a number of hundredths by a count; null if the count is 0."""
    total = f"({total_hundredths})"
    count = f"({count})"
    rounded = f"(2 * {total} + if({total} < 0, -{count}, {count})) div (2 * {count})"
    return f"if({count} > 0, cast(({rounded}) * 0.01 AS decimal(12,2)), NULL)"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio of two counts as a percentage; null if the denominator is 0."""
    return divide_hundredths(f"({numerator}) * 10000L", denominator)


def mean(value: str) -> str:
    """Build an aggregate for the mean of the non-null values; null if there are none."""
    return divide_hundredths(f"sum({to_hundredths(value)})", f"count({value})")


def positive_or_null(value: str) -> str:
    """Return the value if it is positive, otherwise null."""
    return f"if({value} > 0, {value}, NULL)"
