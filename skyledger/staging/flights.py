"""Load flight files into staging with exactly-once semantics.

Regardless of file count, a load consists of one scan that writes typed records to shared scratch
storage, one write of the valid files' rows, and one ledger append that commits them. File listings,
validation results, row ids and ledger entries stay in DataFrames; the driver collects only one
summary per date folder.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from skyledger.errors import FlightFileRejected
from skyledger.functions.expressions import (
    join_distinct_sorted,
    first_match,
    literal,
    named_columns,
)
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.ordered import PRECEDING_ROWS_FRAME, over
from skyledger.operators.scratch import ScratchSpace, materialize_with_metrics
from skyledger.sources.landing import FlightFiles, LandingZone
from skyledger.staging.validation import to_typed_records, validate_files
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

OUTCOMES = ("loaded", "checked", "skipped", "failed", "not_reached")

_VALIDATION_COLUMNS = (
    "records",
    "fault",
    "message",
    "flight_dt",
    "sample_dates",
    "drifts",
)
_IS_LOGGED = "outcome IN ('loaded', 'failed')"


class FileFailure(NamedTuple):
    """A file that failed validation, with an error message for its provider."""

    source_file: str
    message: str

    def __str__(self) -> str:
        return f"{self.source_file}: {self.message}"


@dataclass(frozen=True)
class FolderReport:
    """Load summary for a folder, with file counts by outcome and any mismatched flight dates."""

    folder_date: date
    files: Counter[str]
    rows_loaded: int
    first_failure: FileFailure | None
    drifting_dates: str | None


@dataclass(frozen=True)
class LoadReport:
    """The per-file ``results`` of a load, with a summary for each of its ``folders``.

    A file's ``outcome`` is one of ``OUTCOMES``, and ``reached`` is false if an earlier file in its
    folder failed. Validation columns are null for ``skipped`` and ``not_reached`` files.
    """

    results: DataFrame
    folders: Sequence[FolderReport]

    @property
    def files(self) -> Counter[str]:
        """The number of files per outcome."""
        return sum((folder.files for folder in self.folders), Counter())

    @property
    def rows_loaded(self) -> int:
        """The total number of rows loaded into staging."""
        return sum(folder.rows_loaded for folder in self.folders)

    @property
    def first_failure(self) -> FileFailure | None:
        """The first file failure, or ``None`` if no file failed."""
        return next(
            (folder.first_failure for folder in self.folders if folder.first_failure),
            None,
        )


def exclude_logged_files(files: FlightFiles, ledger_df: DataFrame) -> DataFrame:
    """Return the files with no entry in ``ledger_df``, matching on path rather than content."""
    return files.rows.join(files.near(ledger_df), "source_file", "left_anti")


def _compute_file_outcomes(
    files: FlightFiles, validation_df: DataFrame, if_sound: str, stop_folder: bool
) -> DataFrame:
    """Assign outcomes in path order per folder. Files with no validation result are already loaded."""
    prior_error_count = (
        f"count(fault) {over(['folder_date'], ['source_file'], PRECEDING_ROWS_FRAME)}"
    )
    outcome_expr = first_match(
        {
            "not_reached": f"{stop_folder} AND NOT reached",
            "skipped": "records IS NULL",
            "failed": "fault IS NOT NULL",
        },
        otherwise=literal(if_sound),
    )
    return (
        files.rows.join(validation_df, ["source_file", "folder_date"], "left")
        .selectExpr("*", f"{prior_error_count} = 0 AS reached")
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            f"* EXCEPT ({', '.join(_VALIDATION_COLUMNS)})",
            *(
                f"if(outcome = 'not_reached', NULL, {name}) AS {name}"
                for name in _VALIDATION_COLUMNS
            ),
            "if(outcome = 'loaded', records, 0) AS rows_loaded",
        )
    )


def _build_folder_report(folder: Row) -> FolderReport:
    return FolderReport(
        folder.folder_date,
        Counter({outcome: folder[outcome] for outcome in OUTCOMES if folder[outcome]}),
        folder.rows_loaded,
        folder.first_failure and FileFailure(*folder.first_failure),
        folder.drifting_dates,
    )


def _build_load_report(outcomes_df: DataFrame) -> LoadReport:
    """Materialize outcomes with per-folder running totals. Each folder's first row holds its summary."""
    running_window = over(["folder_date"], ["source_file"])
    folder_window = "OVER (PARTITION BY folder_date)"
    failure_expr = "if(outcome = 'failed', struct(source_file, message), NULL)"
    folder_totals = {
        **{
            outcome: f"count_if(outcome = '{outcome}') {folder_window}"
            for outcome in OUTCOMES
        },
        "folder_rows": f"sum(rows_loaded) {folder_window}",
        "first_failure": f"min({failure_expr}) {folder_window}",
        "drifting": f"collect_set(if(drifts, sample_dates, NULL)) {folder_window}",
        "file_no": f"row_number() {running_window}",
    }
    running_totals = {
        "entries_so_far": f"count_if({_IS_LOGGED}) {running_window}",
        "rows_so_far": f"sum(rows_loaded) {running_window}",
    }
    summary_expr = (
        f"struct(folder_date, {', '.join(OUTCOMES)}, folder_rows AS rows_loaded, first_failure,"
        f" left({join_distinct_sorted('flatten(drifting)')}, {ledger.MAX_MESSAGE_LENGTH}) AS drifting_dates)"
    )
    results_df, metrics = materialize_with_metrics(
        outcomes_df.select(
            "*", *named_columns(**folder_totals, **running_totals)
        ).selectExpr(
            f"* EXCEPT ({', '.join(folder_totals)})",
            f"if(file_no = 1, {summary_expr}, NULL) AS folder",
        ),
        "load_results",
        folders="collect_list(folder)",
    )
    folders = [_build_folder_report(folder) for folder in sorted(metrics["folders"])]
    for folder in folders:
        if folder.drifting_dates:
            log.warning(
                "files of %s start with dates other than their folder's: %s",
                folder.folder_date,
                folder.drifting_dates,
            )
    return LoadReport(results_df.drop("folder"), folders)


def check_files(landing: LandingZone, files: FlightFiles) -> LoadReport:
    """Validate every file, including those a load would not reach, without staging any rows."""
    validation_df = validate_files(files, to_typed_records(landing.read(files)))
    return _build_load_report(
        _compute_file_outcomes(
            files, validation_df, if_sound="checked", stop_folder=False
        )
    )


@dataclass(frozen=True)
class PendingLoad:
    """A load whose files have been validated but not yet written to staging."""

    warehouse: Warehouse
    report: LoadReport
    typed: DataFrame
    after: ledger.LedgerPosition
    loaded_at: datetime

    @property
    def load_no(self) -> int:
        """The sequence number used to write and commit this load."""
        return (self.after.last_load_no or staged.IMPORTED_LOAD_NO) + 1

    def through(self, folder_date: date) -> PendingLoad:
        """Return a copy of this load limited to folders on or before ``folder_date``."""
        results_df = self.report.results.where(f"folder_date <= {literal(folder_date)}")
        folders = [
            folder
            for folder in self.report.folders
            if folder.folder_date <= folder_date
        ]
        return replace(self, report=LoadReport(results_df, folders))

    def _before_folder(self, start: int, counts: Sequence[int]) -> str:
        """Return SQL for a row's folder offset: ``start`` plus the counts of all earlier folders."""
        folder_offsets = zip(self.report.folders, accumulate(counts, initial=start))
        map_entries = [
            f"{literal(folder.folder_date)}, {offset}L"
            for folder, offset in folder_offsets
        ]
        return (
            f"map({', '.join(map_entries)})[folder_date]"
            if map_entries
            else f"{start}L"
        )

    def ledger_rows(self) -> DataFrame:
        """Build a success entry (with last row id) per loaded file and an error entry per failed file."""
        folders = self.report.folders
        entry_counts = [
            folder.files["loaded"] + folder.files["failed"] for folder in folders
        ]
        entry_id_offset = self._before_folder(self.after.last_id, entry_counts)
        row_id_offset = self._before_folder(
            self.after.last_raw_id, [f.rows_loaded for f in folders]
        )
        return self.report.results.where(_IS_LOGGED).selectExpr(
            f"{entry_id_offset} + entries_so_far AS id",
            f"{literal(ledger.FLIGHT_FLOW)} AS flow_name",
            "source_file",
            "flight_dt",
            "rows_loaded",
            "if(fault IS NULL, 'success', 'error') AS status",
            f"left(message, {ledger.MAX_MESSAGE_LENGTH}) AS error_message",
            f"{literal(self.loaded_at)} AS loaded_at",
            f"{literal(self.loaded_at)} AS updated_at",
            f"if(fault IS NULL, {self.load_no}L, NULL) AS load_no",
            f"if(fault IS NULL, {row_id_offset} + rows_so_far, NULL) AS last_raw_id",
        )

    def staged_rows(self) -> DataFrame:
        """Return the loaded files' records, with sequential ids ordered by path and record number."""
        loaded_files_df = ledger.filter_successful_loads(self.ledger_rows()).selectExpr(
            "source_file",
            "last_raw_id - rows_loaded AS id_before",
            "loaded_at",
            "rows_loaded AS uses",
        )
        records_df = self.typed.where("record_no > 0")
        return join_large_lookup(
            records_df, loaded_files_df, "source_file", "inner", uses=loaded_files_df
        ).selectExpr(
            "*",
            "id_before + record_no AS flight_raw_id",
            "year(flight_dt) AS flight_year",
            "month(flight_dt) AS flight_month",
        )

    def write_rows(self) -> None:
        """Write the rows to staging. They are not visible to readers until ``commit``."""
        if self.report.files["loaded"]:
            table = self.warehouse.table(layout.STAGED_FLIGHTS)
            table.overwrite_partition(self.staged_rows(), self.load_no)

    def commit(self) -> None:
        """Atomically append one ledger entry per loaded or failed file."""
        if self.report.files["loaded"] or self.report.files["failed"]:
            self.warehouse.table(layout.LEDGER).append(self.ledger_rows())


@contextmanager
def prepare_load(
    warehouse: Warehouse,
    landing: LandingZone,
    files: FlightFiles,
    stop_folder_on_failure: bool = True,
) -> Iterator[PendingLoad]:
    """Yield a pending load with each file's outcome. Files logged as loaded are not read."""
    unloaded_df = exclude_logged_files(
        files, ledger.filter_successful_loads(ledger.read_entries(warehouse))
    )
    position = ledger.position(warehouse)
    if position.last_raw_id is None:
        position = position._replace(last_raw_id=staged.get_max_imported_id(warehouse))
    with ScratchSpace(warehouse.spark, "typed_records") as scratch:
        pending_files = FlightFiles.of(unloaded_df, scratch)
        typed_df = scratch.store(to_typed_records(landing.read(pending_files)))
        outcomes_df = _compute_file_outcomes(
            files,
            validate_files(pending_files, typed_df),
            "loaded",
            stop_folder_on_failure,
        )
        yield PendingLoad(
            warehouse, _build_load_report(outcomes_df), typed_df, position, layout.now()
        )


def load_files(
    warehouse: Warehouse,
    landing: LandingZone,
    files: FlightFiles,
    stop_folder_on_failure: bool = True,
) -> LoadReport:
    """Stage valid files that are not yet loaded, and record invalid files as ledger errors."""
    with prepare_load(warehouse, landing, files, stop_folder_on_failure) as load:
        load.write_rows()
        load.commit()
    return load.report


def load_flights(
    landing: LandingZone,
    *folder_dates: date | str,
    into: Warehouse | None = None,
    dry_run: bool = False,
) -> LoadReport:
    """Load date folders ``into`` a warehouse, or only validate them if ``dry_run`` is set.

    Each folder is loaded independently, in path order, stopping at its first invalid file.
    If any file fails, ``FlightFileRejected`` is raised after the loaded files are committed.
    Storage errors are not attributed to a file: they propagate unchanged, with no ledger entry.
    """
    if dry_run == (into is not None):
        raise ValueError(
            "choose exactly one mode: a warehouse to load into, or a dry run"
        )
    files = landing.files(*folder_dates)
    report = (
        check_files(landing, files) if dry_run else load_files(into, landing, files)
    )
    log.info("flight files by outcome: %s", dict(report.files))
    if failure := report.first_failure:
        raise FlightFileRejected(str(failure), report)
    return report
