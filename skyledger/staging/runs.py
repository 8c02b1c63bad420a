"""Orchestrate the staging layer for daily runs and backfills."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Row

from skyledger.errors import (
    AirportFileRejected,
    FlightFileRejected,
    StagingValidationFailed,
)
from skyledger.operators.frames import union_by_name
from skyledger.sources.landing import LandingZone, parse_folder_date
from skyledger.staging import gate
from skyledger.staging.airports import load_airports
from skyledger.staging.flights import (
    FolderReport,
    PendingLoad,
    load_flights,
    prepare_load,
)
from skyledger.warehouse import layout, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingRun:
    """The result of a daily staging run.

    ``status`` is ``passed``, ``airports_failed``, ``load_failed`` or ``gate_failed``.
    """

    folder_date: date
    airports_outcome: str
    status: str = "passed"
    files_loaded: int = 0
    rows_loaded: int = 0
    missing_origins: int | None = None
    missing_dests: int | None = None


@dataclass(frozen=True)
class BackfillStep:
    """The result of backfilling one folder.

    ``status`` is ``done``, ``load_failed``, ``gate_failed`` or ``not_run``.
    """

    folder_date: date
    status: str
    files_loaded: int = 0
    files_skipped: int = 0
    rows_loaded: int = 0
    failed_file: str | None = None


def run_staging(
    warehouse: Warehouse,
    landing: LandingZone,
    airport_file: str,
    folder_date: date | str,
) -> StagingRun:
    """Create the tables, stage the airports once, then load and validate one folder.

    A failed step ends the run without rolling back committed data.
    """
    day = parse_folder_date(folder_date)
    warehouse.create(layout.LEDGER, layout.AIRPORTS, layout.STAGED_FLIGHTS)
    try:
        run = StagingRun(
            day, load_airports(warehouse.spark, airport_file, into=warehouse).outcome
        )
    except AirportFileRejected as exc:
        log.error("%s", exc)
        return StagingRun(day, "failed", "airports_failed")

    try:
        report = load_flights(landing, day, into=warehouse)
    except FlightFileRejected as exc:
        log.error("%s", exc)
        report = exc.report
    run = replace(
        run, files_loaded=report.files["loaded"], rows_loaded=report.rows_loaded
    )
    if report.first_failure:
        return replace(run, status="load_failed")

    try:
        gate_result = gate.check_folder(warehouse, day, landing.prefix)
    except StagingValidationFailed as exc:
        log.error("%s", exc)
        return replace(run, status="gate_failed")
    return replace(
        run,
        missing_origins=gate_result.missing_origins,
        missing_dests=gate_result.missing_dests,
    )


def _dry_run_gate(
    load: PendingLoad, days: Sequence[date], prefix: str
) -> dict[date, Row]:
    """Run the quality gate on each folder's existing and pending rows, as if the load had committed."""
    warehouse = load.warehouse
    existing_df = gate.filter_by_folder_dates(
        staged.read_flights_through_load(warehouse, load.load_no - 1), days, prefix
    )
    report_df = gate.build_gate_report(
        union_by_name([existing_df, load.staged_rows()]),
        warehouse.read(layout.AIRPORTS),
        union_by_name([warehouse.read(layout.LEDGER), load.ledger_rows()]),
        prefix,
    )
    return {folder.folder_date: folder for folder in report_df.collect()}


def _build_backfill_step(folder: FolderReport, gate_result: Row) -> BackfillStep:
    file_counts = folder.files
    step = BackfillStep(
        folder.folder_date,
        "done",
        file_counts["loaded"],
        file_counts["skipped"],
        folder.rows_loaded,
    )
    if failure := folder.first_failure:
        log.error("%s", failure)
        return replace(step, status="load_failed", failed_file=failure.source_file)
    try:
        gate.require_gate_passed(gate_result)
    except StagingValidationFailed as exc:
        log.error("%s", exc)
        return replace(step, status="gate_failed")
    return step


def backfill(
    warehouse: Warehouse, landing: LandingZone, folder_dates: Sequence[date | str]
) -> list[BackfillStep]:
    """Load and validate folders in date order, stopping at the first failure. Safe to rerun.

    The result matches a day-by-day run, but all folders are read and validated in one pass, so a
    large backfill uses the whole cluster. Folders after the first failure are not written.
    """
    days = sorted({parse_folder_date(value) for value in folder_dates})
    if not days:
        return []
    steps = []
    with prepare_load(warehouse, landing, landing.files(*days)) as load:
        gate_results = _dry_run_gate(load, days, landing.prefix)
        for folder in load.report.folders:
            steps.append(_build_backfill_step(folder, gate_results[folder.folder_date]))
            if steps[-1].status != "done":
                break
        load_to_commit = load.through(steps[-1].folder_date)
        load_to_commit.write_rows()
        load_to_commit.commit()
    return steps + [BackfillStep(day, "not_run") for day in days[len(steps) :]]
