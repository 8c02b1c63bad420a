"""End-to-end pipeline runs, from source files to marts."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from skyledger.errors import KeyTestsFailed
from skyledger.jobs import detail, marts
from skyledger.operators.frames import cached, row_counts
from skyledger.operators.keys import with_key_validity
from skyledger.plans.facts import FactInputs
from skyledger.sources.landing import LandingZone
from skyledger.staging.airports import load_airports
from skyledger.staging.flights import load_files
from skyledger.staging.runs import StagingRun, run_staging
from skyledger.warehouse import layout, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourcePaths:
    """Locations of the flight, airport and time zone source files."""

    landing: LandingZone
    airport_file: str
    zone_file: str


@dataclass(frozen=True)
class DailyRunResult:
    """A run's ``status`` (``success``, ``staging_failed`` or ``detail_failed``) and row counts."""

    folder_date: date
    status: str
    staged_rows: int
    performed_rows: int
    cancelled_rows: int
    delay_mart_rows: int
    cancellation_mart_rows: int


def _build_downstream_layers(
    warehouse: Warehouse, flights: DataFrame, zone_file: str
) -> str:
    try:
        detail.run_detail_layer(
            warehouse, flights, warehouse.read(layout.AIRPORTS), zone_file
        )
    except KeyTestsFailed as exc:
        log.error("%s", exc)
        return "detail_failed"
    marts.run_mart_layer(warehouse)
    return "success"


def _finish_run(
    warehouse: Warehouse, zone_file: str, staging_run: StagingRun, load_no: int
) -> DailyRunResult:
    flights = staged.read_flights_through_load(warehouse, load_no)
    status = "staging_failed"
    if staging_run.status == "passed":
        status = _build_downstream_layers(warehouse, flights, zone_file)
    counts = row_counts(
        {
            "staged_rows": flights,
            "performed_rows": warehouse.read(layout.PERFORMED),
            "cancelled_rows": warehouse.read(layout.CANCELLED),
            "delay_mart_rows": warehouse.read(layout.DELAYS),
            "cancellation_mart_rows": warehouse.read(layout.CANCELLATIONS),
        }
    )
    return DailyRunResult(staging_run.folder_date, status, **dict(counts.collect()))


def refresh(
    warehouse: Warehouse, sources: SourcePaths, *folder_dates: date | str
) -> list[DailyRunResult]:
    """Stage and validate each folder, update and test the fact tables, and publish the marts.

    A failed layer ends that run without rolling back its writes, and readers still see the last
    successfully published marts. Dates are processed in the given order. Downstream layers read
    staging only up to their own load number, so the next folder is staged concurrently.
    """
    inherit_session = inheritable_thread_target(warehouse.spark)
    finish_run = partial(inherit_session(_finish_run), warehouse, sources.zone_file)
    runs, pending_run = [], None
    with ThreadPoolExecutor(max_workers=1) as downstream_pool:
        for folder_date in folder_dates:
            staging_run = run_staging(
                warehouse, sources.landing, sources.airport_file, folder_date
            )
            load_no = staged.last_load_no(warehouse)
            if pending_run:
                runs.append(pending_run.result())
            pending_run = downstream_pool.submit(finish_run, staging_run, load_no)
    return [*runs, pending_run.result()] if pending_run else []


def rebuild_delay_mart(warehouse: Warehouse, sources: SourcePaths) -> DataFrame:
    """Stage all source files and rebuild the delay mart, quarantining invalid input.

    Invalid flight files are recorded as errors in the ledger. Fact rows with a null or duplicate
    key, including every copy of a duplicate, are written to a reject table. Only a rejected airport
    file aborts the run.
    """
    load_airports(warehouse.spark, sources.airport_file, into=warehouse)
    files = sources.landing.all_files()
    load_files(warehouse, sources.landing, files, stop_folder_on_failure=False)
    inputs = FactInputs(
        staged.read_committed_flights(warehouse),
        warehouse.read(layout.AIRPORTS),
        detail.reload_zones(warehouse, sources.zone_file),
    )
    with cached(
        with_key_validity(detail.PERFORMED.rows(inputs), detail.PERFORMED.key)
    ) as flagged_df:
        warehouse.table(layout.REJECTED_PERFORMED).replace(
            flagged_df.where("NOT key_is_sound")
        )
        warehouse.table(layout.PERFORMED).replace(flagged_df.where("key_is_sound"))
    return marts.rebuild_mart(warehouse, marts.DELAYS, warehouse.read(layout.PERFORMED))
