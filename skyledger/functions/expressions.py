"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape the dollar sign to prevent Spark's ``${name}`` variable substitution.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def literal(value: str | int | float | date | datetime | None) -> str:
    """Format a Python value as an SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.astimezone(UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_one_of(expression: str, values: Iterable[str | int | date | None]) -> str:
    """Build an ``IN`` predicate. A ``None`` in ``values`` matches null."""
    values = set(values)
    in_list = ", ".join(literal(value) for value in sorted(values - {None}))
    condition = f"{expression} IN ({in_list})" if in_list else "false"
    return (
        f"({condition} OR {expression} IS NULL)" if None in values else f"({condition})"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``."""
    return "(" + " OR ".join(conditions) + ")"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any of the columns is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def first_match(cases: dict[str, str], otherwise: str = "NULL") -> str:
    """Return the first matching label in ``{label: condition}``, or the ``otherwise`` expression."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for label, condition in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def all_matches(cases: dict[str, str]) -> str:
    """Build an array of the matching labels in ``{label: condition}``, with null for the others."""
    labels = ", ".join(
        f"if({condition}, {literal(label)}, NULL)" for label, condition in cases.items()
    )
    return f"array({labels})"


def join_distinct_sorted(array: str) -> str:
    """Join the sorted, distinct values of a string array with commas; null if it is empty."""
    return f"if(size({array}) > 0, array_join(sort_array(array_distinct({array})), ','), NULL)"


def prevent_inlining(expression: str) -> str:
    """Prevent predicate pushdown from duplicating an expensive expression in downstream filters.

    Spark pushes a filter through a projection by inlining its aliases, but not through a
    generator.
    """
    return f"explode(array({expression}))"


def disable_whole_stage_codegen(column: str) -> str:
    """Wrap a column in a no-op that excludes its projection from whole-stage codegen.

    Whole-stage codegen compiles a stage into one method, which a wide projection makes too large
    for the JVM to JIT-compile. A projection with a lambda is compiled into short methods instead.
    """
    return f"transform(array({column}), same -> same)[0] AS {column}"
