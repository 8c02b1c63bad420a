"""Run the fact and mart jobs against a snapshot in a scratch warehouse."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import AirportFileRejected, KeyTestsFailed
from skyledger.functions.clocks import utc_month
from skyledger.functions.expressions import literal, named_columns
from skyledger.jobs import detail, refresh, restatement
from skyledger.jobs.catch_up import catch_up
from skyledger.jobs.detail import CANCELLED, FACTS, PERFORMED, FactSpec
from skyledger.jobs.rollback import roll_back
from skyledger.jobs.serving import JdbcDatabase
from skyledger.operators.frames import create_local_df, union_by_name
from skyledger.operators.scratch import materialize
from skyledger.plans.facts import FactInputs
from skyledger.session import run_concurrently
from skyledger.snapshot import open_snapshot
from skyledger.staging.flights import load_files
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

# Default cutoff between the initial load and the incremental update.
FIRST_BUILD_CUTOFF = datetime(2026, 2, 1, tzinfo=UTC)

_FLIGHT_COLUMNS = (
    "carrier_code",
    "carrier_flight_number",
    "origin_airport_dk",
    "dest_airport_dk",
    "tail_num",
)


def _open(spark: SparkSession, data_dir: str) -> tuple[Warehouse, FactInputs]:
    return Warehouse.scratch(spark), open_snapshot(spark, data_dir).fact_inputs


def _prepare_warehouse_and_sources(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, refresh.SourcePaths]:
    snapshot = open_snapshot(spark, data_dir)
    sources = refresh.SourcePaths(
        snapshot.land_flight_files(),
        snapshot.land_airport_file(),
        snapshot.land_zone_file(),
    )
    return Warehouse.scratch(spark), sources


def _get_load_month_ranges(flights: DataFrame) -> list[tuple[datetime, datetime]]:
    """Return the inclusive start and end timestamps of each UTC month in which rows were loaded."""
    months = flights.selectExpr(f"{utc_month('loaded_at')} AS first_day").distinct()
    return [
        (
            datetime.combine(first_day, time.min, UTC),
            datetime.combine(last_day, time.max, UTC),
        )
        for first_day, last_day in sorted(
            months.selectExpr("*", "last_day(first_day)").collect()
        )
    ]


def _build_fact(spark: SparkSession, data_dir: str, fact: FactSpec) -> DataFrame:
    warehouse, inputs = _open(spark, data_dir)
    detail.build_fact(warehouse, fact, inputs)
    return warehouse.read(fact.spec).drop("flight_raw_id", "processed_dttm")


def reload_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time zone file twice and return the resulting lookup table."""
    path = open_snapshot(spark, data_dir).land_zone_file()
    warehouse = Warehouse.scratch(spark)
    detail.reload_zones(warehouse, path)
    return detail.reload_zones(warehouse, path)


def current_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the current version of each flight, with its report count."""
    warehouse, inputs = _open(spark, data_dir)
    return detail.store_current_flights(warehouse, inputs.flights).selectExpr(
        "flight_raw_id",
        "flight_dt",
        "carrier_code",
        "carrier_flight_number",
        "origin_code",
        "dest_code",
        "tail_num",
        "dep_delay_min",
        "cancelled",
        "source_file",
        "reports",
        "first_loaded_at",
    )


def flights_performed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the performed flights fact table after a full refresh."""
    return _build_fact(spark, data_dir, PERFORMED)


def flights_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancelled flights fact table after a full refresh."""
    return _build_fact(spark, data_dir, CANCELLED)


def flights_performed_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_BUILD_CUTOFF
) -> DataFrame:
    """Build the performed fact table as of ``cutoff``, then run one high-water mark update."""
    warehouse, inputs = _open(spark, data_dir)
    detail.update_fact(
        warehouse, PERFORMED, inputs.where(f"loaded_at < {literal(cutoff)}"), cutoff
    )
    detail.update_fact(warehouse, PERFORMED, inputs)
    return warehouse.read(layout.PERFORMED).selectExpr(
        "flight_dttm_local",
        *_FLIGHT_COLUMNS,
        "flight_type",
        "dep_delay_min",
        "delay_reasons_code",
        f"if(processed_dttm = {literal(cutoff)}, 1, 2) AS run_no",
    )


def flights_cancelled_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cancelled fact table with a high-water mark update after each load month."""
    warehouse, inputs = _open(spark, data_dir)
    for _, end in _get_load_month_ranges(inputs.flights):
        detail.update_fact(
            warehouse, CANCELLED, inputs.where(f"loaded_at <= {literal(end)}"), end
        )
    return warehouse.read(layout.CANCELLED).selectExpr(
        "sched_dttm_local",
        *_FLIGHT_COLUMNS,
        "flight_type",
        "cancellation_code",
        f"{utc_month('processed_dttm')} AS run_month",
    )


def upsert_performed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the performed fact table by upserting each load month, including late-arriving rows."""
    warehouse, inputs = _open(spark, data_dir)
    table = warehouse.table(layout.PERFORMED)
    for start, end in _get_load_month_ranges(inputs.flights):
        batch = inputs.where(f"loaded_at BETWEEN {literal(start)} AND {literal(end)}")
        table.upsert(PERFORMED.rows(batch, end), PERFORMED.key)
    return table.read().selectExpr(
        "flight_dttm_local",
        *_FLIGHT_COLUMNS,
        "dep_delay_min",
        f"{utc_month('processed_dttm')} AS batch_month",
    )


def detail_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail layer and return the results of its eight key tests."""
    warehouse, inputs = _open(spark, data_dir)
    zone_file = open_snapshot(spark, data_dir).land_zone_file()
    try:
        results = detail.run_detail_layer(
            warehouse, inputs.flights, inputs.airports, zone_file
        )
    except KeyTestsFailed as exc:
        log.error("%s", exc)
        results = exc.report
    return create_local_df(
        spark, (result.asDict() for result in results), detail.KEY_TEST_SCHEMA
    )


def rebuild_delay_mart_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the delay mart from landing files; it is empty if the airport file is rejected."""
    warehouse, sources = _prepare_warehouse_and_sources(spark, data_dir)
    try:
        refresh.rebuild_delay_mart(warehouse, sources)
    except AirportFileRejected as exc:
        log.error("%s", exc)
    return warehouse.read(layout.DELAYS).drop("processed_dttm")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all folders and return each run's status and row counts."""
    warehouse, sources = _prepare_warehouse_and_sources(spark, data_dir)
    runs = refresh.refresh(warehouse, sources, *sources.landing.folder_dates())
    return create_local_df(
        spark,
        map(vars, runs),
        "folder_date date, status string, staged_rows bigint, performed_rows bigint, "
        "cancelled_rows bigint, delay_mart_rows bigint, cancellation_mart_rows bigint",
    )
