"""Staging jobs that process a snapshot's pending files in a scratch warehouse."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import AirportFileRejected, FlightFileRejected
from skyledger.functions.expressions import named_columns
from skyledger.operators.frames import create_local_df, union_by_name
from skyledger.operators.ordered import with_running_total
from skyledger.operators.scratch import materialize
from skyledger.plans.airports import TRACKED_COLUMNS
from skyledger.schemas import FLIGHT_COLUMNS
from skyledger.snapshot import open_snapshot
from skyledger.sources.landing import FlightFiles, LandingZone
from skyledger.staging import airports, flights, gate, inspection, runs
from skyledger.staging.redelivery import compare_with_staging
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


def _load_and_report_files(
    landing: LandingZone,
    *columns: str,
    into: Warehouse | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Load or validate all folders, reporting failed files instead of raising."""
    try:
        report = flights.load_flights(
            landing, *landing.folder_dates(), into=into, dry_run=dry_run
        )
    except FlightFileRejected as exc:
        log.error("%s", exc)
        report = exc.report
    return report.results.select("source_file", "folder_date", *columns)


def _count_rows_per_folder(warehouse: Warehouse) -> dict[date, int]:
    return dict(
        staged.read_committed_flights(warehouse)
        .groupBy("folder_date")
        .count()
        .collect()
    )


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport file twice and return the staged airports (empty if the file is rejected)."""
    path = open_snapshot(spark, data_dir).land_airport_file()
    warehouse = Warehouse.scratch(spark)
    try:
        airports.load_airports(spark, path, into=warehouse)
        airports.load_airports(spark, path, into=warehouse)
    except AirportFileRejected as exc:
        log.error("%s", exc)
    return warehouse.read(layout.AIRPORTS).drop("loaded_at")


def dry_run_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the airport file, including whether it would load."""
    path = open_snapshot(spark, data_dir).land_airport_file()
    result = airports.load_airports(spark, path, dry_run=True)
    return create_local_df(spark, [asdict(result.profile)], airports.PROFILE_SCHEMA)


def airport_directory_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged airports merged with the new airport file (empty if it is rejected)."""
    snapshot = open_snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layout.AIRPORTS).replace(snapshot.airports)
    try:
        merged_df = airports.merge_airports(warehouse, snapshot.land_airport_file())
    except AirportFileRejected as exc:
        log.error("%s", exc)
        merged_df = snapshot.airports.where("false").selectExpr(
            "*", "string(NULL) AS change_kind"
        )
    return merged_df.select("airport_dk", "airport_id", *TRACKED_COLUMNS, "change_kind")


def load_flight_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all folders against the snapshot's ledger and return each flight file's outcome."""
    snapshot = open_snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ledger.import_entries(warehouse, snapshot.ledger)
    landing = snapshot.land_flight_files()
    return _load_and_report_files(
        landing, "outcome", "fault", "rows_loaded", "flight_dt", into=warehouse
    )


def dry_run_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which flight files would fail and why, and which a real load would not reach."""
    landing = open_snapshot(spark, data_dir).land_flight_files()
    return _load_and_report_files(
        landing, "records", "outcome", "fault", "reached", dry_run=True
    )


def stage_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid flight file and return the typed rows from staging."""
    landing = open_snapshot(spark, data_dir).land_flight_files()
    warehouse = Warehouse.scratch(spark)
    flights.load_files(
        warehouse, landing, landing.all_files(), stop_folder_on_failure=False
    )
    return staged.read_committed_flights(warehouse).selectExpr(
        "source_file",
        "record_no",
        "flight_raw_id",
        "flight_year",
        "flight_month",
        *FLIGHT_COLUMNS,
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash halfway through, between a file's write and its ledger commit, then resume.

    Return one row per valid pending file, with its row counts visible at the crash and after recovery.
    """
    snapshot = open_snapshot(spark, data_dir)
    landing = snapshot.land_flight_files()
    pending_df = flights.exclude_logged_files(
        landing.all_files(), ledger.filter_successful_loads(snapshot.ledger)
    )
    report = flights.check_files(landing, FlightFiles.of(pending_df))
    valid_files_df = report.results.where("outcome = 'checked'")
    numbered_files_df = with_running_total(
        valid_files_df, ["outcome"], ["source_file"], "folder_date", "1", "file_no"
    )
    midpoint = report.files["checked"] // 2

    warehouse = Warehouse.scratch(spark)
    ledger.import_entries(warehouse, snapshot.ledger)
    flights.load_files(
        warehouse,
        landing,
        FlightFiles.of(numbered_files_df.where(f"file_no <= {midpoint}")),
    )
    next_file = FlightFiles.of(numbered_files_df.where(f"file_no = {midpoint + 1}"))
    with flights.prepare_load(warehouse, landing, next_file) as interrupted_load:
        interrupted_load.write_rows()

    warehouse = warehouse.reopened()
    visible_counts_df = (
        staged.read_committed_flights(warehouse).groupBy("source_file").count()
    )
    visible_counts_df = materialize(visible_counts_df, "visible_at_stop")
    flights.load_files(warehouse, landing, FlightFiles.of(valid_files_df))

    staged_totals_df = (
        staged.read_committed_flights(warehouse)
        .groupBy("source_file")
        .agg(
            *named_columns(
                load_no="max(load_no)",
                staged_rows="count(*)",
                total_distance="sum(distance)",
            )
        )
    )
    return (
        staged_totals_df.join(
            ledger.get_latest_successful_loads(warehouse.read(layout.LEDGER)),
            "source_file",
            "left",
        )
        .join(visible_counts_df, "source_file", "left")
        .selectExpr(
            "source_file",
            f"if(load_no < {interrupted_load.load_no}, 1, 2) AS attempt",
            "coalesce(count, 0) AS visible_rows_at_stop",
            "staged_rows",
            "rows_loaded",
            "success_rows",
            "total_distance",
        )
    )


def staging_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging quality gate result for every loaded folder."""
    snapshot = open_snapshot(spark, data_dir)
    return gate.build_gate_report(snapshot.flights, snapshot.airports, snapshot.ledger)


def staging_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily staging for every folder, starting from an empty warehouse; return a row per run."""
    snapshot = open_snapshot(spark, data_dir)
    landing = snapshot.land_flight_files()
    airport_file = snapshot.land_airport_file()
    warehouse = Warehouse.scratch(spark)
    days = landing.folder_dates()
    daily_runs = [
        runs.run_staging(warehouse, landing, airport_file, day) for day in days
    ]
    row_counts = _count_rows_per_folder(warehouse)
    rows = (
        asdict(run)
        | {
            "staged_rows": sum(
                n for day, n in row_counts.items() if day <= run.folder_date
            )
        }
        for run in daily_runs
    )
    return create_local_df(
        spark,
        rows,
        "folder_date date, airports_outcome string, files_loaded bigint, rows_loaded bigint, "
        "staged_rows bigint, status string, missing_origins bigint, missing_dests bigint",
    )


def backfill_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the snapshot's warehouse and return one row per folder.

    The backfill runs twice to exercise idempotency; ``staged_rows`` is counted after the second run.
    """
    snapshot = open_snapshot(spark, data_dir)
    landing = snapshot.land_flight_files()
    warehouse = Warehouse.scratch(spark)
    warehouse.table(layout.AIRPORTS).replace(snapshot.airports)
    staged.import_flights(warehouse, snapshot.flights)
    ledger.import_entries(warehouse, snapshot.ledger)
    days = landing.folder_dates()
    steps = runs.backfill(warehouse, landing, days)
    runs.backfill(warehouse, landing, days)
    row_counts = _count_rows_per_folder(warehouse)
    return create_local_df(
        spark,
        (
            asdict(step) | {"staged_rows": row_counts.get(step.folder_date, 0)}
            for step in steps
        ),
        "folder_date date, status string, files_loaded bigint, files_skipped bigint, "
        "rows_loaded bigint, staged_rows bigint, failed_file string",
    )


def append_ledger_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append attempts in two batches and report which are accepted (one success per flow and file)."""
    attempts_df = open_snapshot(spark, data_dir).ledger
    warehouse = Warehouse.scratch(spark)
    ((split_id,),) = attempts_df.selectExpr(
        "coalesce(min(id) div 2 + max(id) div 2, 0)"
    ).collect()
    batches = (
        attempts_df.where(f"id <= {split_id}"),
        attempts_df.where(f"id > {split_id}"),
    )
    return union_by_name(
        ledger.append_unique(warehouse, batch_df) for batch_df in batches
    ).select("id", "flow_name", "source_file", "status", "accepted", "conflicts_with")


def pending_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered flight files that are not yet loaded, with their failed attempts."""
    snapshot = open_snapshot(spark, data_dir)
    return inspection.get_pending_files(
        snapshot.land_flight_files().all_files(), snapshot.ledger
    )


def flight_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate header columns for every delivered flight file."""
    landing = open_snapshot(spark, data_dir).land_flight_files()
    return inspection.audit_headers(landing, landing.all_files())


def folder_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flight files in which none of the first records matches the folder date."""
    landing = open_snapshot(spark, data_dir).land_flight_files()
    return inspection.date_drift(landing, landing.all_files())


def preview_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records and the record count of every delivered flight file."""
    landing = open_snapshot(spark, data_dir).land_flight_files()
    return inspection.preview(landing, landing.all_files())


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed flight records and return their errors from the quarantine table."""
    landing = open_snapshot(spark, data_dir).land_flight_files()
    return inspection.quarantine_records(
        Warehouse.scratch(spark), landing, landing.all_files()
    )


def redelivered_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether delivered files logged as loaded still match their staged rows."""
    snapshot = open_snapshot(spark, data_dir)
    landing = snapshot.land_flight_files()
    return compare_with_staging(
        landing, landing.all_files(), snapshot.flights, snapshot.ledger
    )
