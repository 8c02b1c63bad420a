"""Validate and enforce key constraints on any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import any_null, literal, named_columns


def _with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A struct join key is null-safe. It also forces a separate shuffle on each side of the join,
    # which adaptive query execution needs in order to split a skewed key.
    return df.selectExpr("*", f"struct({', '.join(keys)}) AS _key")


def key_tests(df: DataFrame, not_null_tests: Mapping[str, str]) -> DataFrame:
    """Run a not-null test per key column, given as ``{test: column}``, and a ``unique_key`` test.

    Returns ``test``, ``tested_rows``, ``failures`` and ``passed``. Not-null tests count failing
    rows; the uniqueness test counts duplicate keys, treating nulls as equal.
    """
    failure_exprs = {
        test: f"coalesce(sum(copies) FILTER (WHERE {column} IS NULL), 0)"
        for test, column in not_null_tests.items()
    } | {"unique_key": "count_if(copies > 1)"}
    stack_args = ", ".join(f"{literal(test)}, {test}" for test in failure_exprs)
    return (
        df.groupBy(*not_null_tests.values())
        .agg(*named_columns(copies="count(*)"))
        .agg(*named_columns(tested_rows="coalesce(sum(copies), 0)", **failure_exprs))
        .selectExpr(
            f"stack({len(failure_exprs)}, {stack_args}) AS (test, failures)",
            "tested_rows",
        )
        .selectExpr("test", "tested_rows", "failures", "failures = 0 AS passed")
    )


def violated_keys(
    df: DataFrame, keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``copies`` and any extra aggregates."""
    return (
        df.groupBy(*keys)
        .agg(*named_columns(copies="count(*)", **extra_aggregates))
        .selectExpr("*", f"{any_null(keys)} AS has_null", "copies > 1 AS repeated")
        .where("has_null OR repeated")
    )


def with_key_validity(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_is_sound``, which is false for rows whose key contains a null or is duplicated."""
    invalid_keys_df = _with_key(violated_keys(df, keys), keys).selectExpr(
        "_key", "true AS _violated"
    )
    return (
        _with_key(df, keys)
        .join(invalid_keys_df, "_key", "left")
        .selectExpr(*df.columns, "_violated IS NULL AS key_is_sound")
    )


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``. Keys that contain a null never match."""
    existing_keys_df = _with_key(
        other_df.where(f"NOT {any_null(keys)}").selectExpr(*keys).distinct(), keys
    )
    return _with_key(df, keys).join(existing_keys_df, "_key", "left_anti").drop("_key")
