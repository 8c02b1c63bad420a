"""Strict parsing of raw strings into typed values.

Parsers return null for invalid input, so a non-empty string that parses to null indicates a
malformed field. Regexes guard the casts because Spark's casts are lenient: they accept ``1d`` as a
number and ``2024-03`` as a date.
"""

from __future__ import annotations

from skyledger.functions.expressions import is_one_of

# Placeholders that spreadsheets and data tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"[eE][+-]?[0-9]+"


def _matches(raw: str, pattern: str) -> str:
    return rf"{raw} RLIKE r'\A{pattern}\z'"


def text(raw: str) -> str:
    """Convert empty strings to null. Other values, including spaces and ``NA``, are unchanged."""
    return f"if({raw} = '', NULL, {raw})"


def null_if_missing(raw: str) -> str:
    """Convert strings that exactly match one of the ``NULL_MARKERS`` to null."""
    return f"if({is_one_of(raw, NULL_MARKERS)}, NULL, {raw})"


def parse_integer(raw: str, sql_type: str = "bigint") -> str:
    """Parse ASCII digits with an optional sign and surrounding spaces; null on overflow."""
    return (
        f"if({_matches(raw, ' *[+-]?[0-9]+ *')}, try_cast({raw} AS {sql_type}), NULL)"
    )


def parse_decimal(raw: str, sql_type: str) -> str:
    """Parse an ASCII decimal with an optional exponent; null if it overflows after rounding.

    Scientific notation that evaluates to zero (``0e99``, ``1e-999999``) is detected with a cast to
    double, because the decimal cast rejects some such values and takes minutes on others.
    """
    cast_expr = f"try_cast({raw} AS {sql_type})"
    return (
        f"CASE WHEN {_matches(raw, f' *{_MANTISSA} *')} THEN {cast_expr} "
        f"WHEN {_matches(raw, f' *{_MANTISSA}{_EXPONENT} *')} "
        f"THEN if(try_cast({raw} AS double) = 0, cast(0 AS {sql_type}), {cast_expr}) END"
    )


def flag(raw: str) -> str:
    """Parse a numeric flag as a boolean: true for 1, false for any other number."""
    is_number = _matches(raw, f" *{_MANTISSA}(?:{_EXPONENT})? *")
    return f"if({is_number}, try_cast({raw} AS double) = 1, NULL)"


def calendar_date(raw: str) -> str:
    """Parse a valid yyyy-m-d date with no leading or trailing characters."""
    is_date = _matches(raw, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
    return f"if({is_date}, try_cast({raw} AS date), NULL)"


def typed(raw: str, sql_type: str) -> str:
    """Convert a string using the parser for ``sql_type``."""
    if sql_type.startswith("decimal"):
        return parse_decimal(raw, sql_type)
    if sql_type in ("int", "bigint"):
        return parse_integer(raw, sql_type)
    return {"string": text, "boolean": flag, "date": calendar_date}[sql_type](raw)
