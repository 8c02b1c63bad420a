"""Detail layer jobs: load the time zone lookup, build both fact tables, and test their keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from skyledger.errors import KeyTestsFailed
from skyledger.operators.frames import union_by_name
from skyledger.operators.keys import key_tests
from skyledger.plans import facts, versions
from skyledger.plans.facts import FactInputs
from skyledger.session import run_concurrently
from skyledger.sources.lookup_files import read_zone_file
from skyledger.warehouse import layout
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import DatedTable, TableSpec

KEY_TEST_SCHEMA = (
    "fact string, test string, fact_rows bigint, failures bigint, passed boolean"
)
_NOT_NULL_TESTS = ("number_not_null", "instant_not_null", "origin_not_null")


@dataclass(frozen=True)
class FactSpec:
    """A fact table's spec, transformation and key (flight number, timestamp, origin)."""

    spec: TableSpec
    model: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    key: tuple[str, str, str]

    def rows(self, inputs: FactInputs, as_of: datetime | None = None) -> DataFrame:
        """Transform staged flights into fact rows with a processing timestamp."""
        return layout.with_processed_timestamp(self.model(*inputs), as_of)


PERFORMED = FactSpec(layout.PERFORMED, facts.performed_fact, facts.PERFORMED_KEY)
CANCELLED = FactSpec(layout.CANCELLED, facts.cancelled_fact, facts.CANCELLED_KEY)
FACTS = (PERFORMED, CANCELLED)


def reload_zones(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the time zone lookup table from the given file and return it."""
    table = warehouse.table(layout.TIMEZONES)
    table.replace(read_zone_file(warehouse.spark, path))
    return table.read()


def store_current_flights(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Overwrite the current flights table with each flight's current version and return it."""
    table = warehouse.table(layout.CURRENT_FLIGHTS)
    table.replace(versions.get_current_versions(flights))
    return table.read()


def build_fact(
    warehouse: Warehouse,
    fact: FactSpec,
    inputs: FactInputs,
    as_of: datetime | None = None,
) -> None:
    """Run a full refresh of a fact table."""
    warehouse.table(fact.spec).replace(fact.rows(inputs, as_of))


def get_high_water_mark(table: DatedTable) -> int | None:
    """Return the table's maximum date, scanning only the latest partition.

    The result is in days since the Unix epoch, because an invalid delay can push a date outside
    Python's supported range.
    """
    latest_partition = table.read(sorted(table.periods() - {None})[-1:])
    return latest_partition.selectExpr(
        f"max(unix_date({table.spec.dated_by}))"
    ).collect()[0][0]


def update_fact(
    warehouse: Warehouse,
    fact: FactSpec,
    inputs: FactInputs,
    as_of: datetime | None = None,
) -> None:
    """Upsert flights dated strictly after the high-water mark, or load all on the first run.

    The high-water mark is a UTC date while ``flight_dt`` is local, so this filter misses
    late-arriving rows and often a whole day. An existing table with no non-null timestamp receives
    no rows. Use ``jobs.catch_up`` to load incrementally without missing rows.
    """
    table = warehouse.table(fact.spec)
    if not table.is_built:
        build_fact(warehouse, fact, inputs, as_of)
    elif (high_water_mark := get_high_water_mark(table)) is not None:
        new_inputs = inputs.where(f"flight_dt > date_from_unix_date({high_water_mark})")
        table.upsert(fact.rows(new_inputs, as_of), fact.key)


def run_key_tests(warehouse: Warehouse) -> DataFrame:
    """Run three not-null tests and a uniqueness test on each fact table's key."""
    return union_by_name(
        key_tests(
            warehouse.read(fact.spec), dict(zip(_NOT_NULL_TESTS, fact.key))
        ).selectExpr(
            f"'{fact.spec.name}' AS fact",
            "test",
            "tested_rows AS fact_rows",
            "failures",
            "passed",
        )
        for fact in FACTS
    )


def run_detail_layer(
    warehouse: Warehouse,
    flights: DataFrame,
    airports: DataFrame,
    zone_file: str,
    full_refresh: bool = False,
) -> list[Row]:
    """Reload the time zone lookup, refresh both fact tables and test their keys.

    Returns the test results, or raises ``KeyTestsFailed`` with them attached. Rows that fail a test
    remain in the tables.
    """
    warehouse.create(layout.TIMEZONES, layout.PERFORMED, layout.CANCELLED)
    inputs = FactInputs(flights, airports, reload_zones(warehouse, zone_file))
    write_fact = build_fact if full_refresh else update_fact
    run_concurrently(
        warehouse.spark, lambda fact: write_fact(warehouse, fact, inputs), FACTS
    )
    results = run_key_tests(warehouse).collect()
    failed_tests = [
        f"{result.fact}.{result.test}" for result in results if not result.passed
    ]
    if failed_tests:
        raise KeyTestsFailed(f"key tests failed: {', '.join(failed_tests)}", results)
    return results
