"""Helpers to run SQL against a snapshot in DuckDB and compare results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a small DataFrame into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def _to_tuples(table: pa.Table, columns: list[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match: floats within 1e-9, all others exactly."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = Counter(_to_tuples(actual, exact_cols))
    expected_rows = Counter(_to_tuples(expected, exact_cols))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (unexpected or missing), (
        f"{len(unexpected)} surplus, such as {unexpected[:2]}; "
        f"{len(missing)} missing, such as {missing[:2]}"
    )
    sort_keys = [(name, "ascending") for name in exact_cols]
    for name in float_cols:
        values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for left, right in zip(*values):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            ), name
