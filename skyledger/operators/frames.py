"""Helpers for creating, combining and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.expressions import literal


@cache
def parse_schema(schema: str) -> StructType:
    """Parse a DDL schema string into a ``StructType``."""
    return StructType.fromDDL(schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as listings or run summaries.

    Keys outside the schema are ignored. Using Arrow produces a relation of known size that can be
    read without a Python worker.
    """
    spark_schema = parse_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, returning ``table_name`` and ``rows_cnt``."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS rows_cnt")
        for name, df in tables.items()
    )


def collect_distinct_values(df: DataFrame, expression: str) -> set[Any]:
    """Collect the distinct values of a low-cardinality expression, such as a date."""
    return {value for (value,) in df.selectExpr(expression).distinct().collect()}


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across jobs. Partitions lost with an executor are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()
