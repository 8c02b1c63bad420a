"""Ingest flight files into staging as they arrive."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.expressions import named_columns
from skyledger.operators.scratch import ScratchSpace
from skyledger.sources.landing import FlightFiles, LandingZone, leading_part
from skyledger.sources.landing_stream import LandingZoneSource
from skyledger.staging.flights import load_files
from skyledger.streaming.sinks import for_each_batch
from skyledger.warehouse import ledger, staged
from skyledger.warehouse.layout import Warehouse

POLL_INTERVAL = "1 minute"

# Spark allows re-registering a data source, but registration is not thread-safe.
_REGISTRATION_LOCK = Lock()


def read_file_listing_stream(landing: LandingZone) -> DataFrame:
    """Return a stream in which each batch lists the flight files currently in the landing zone."""
    with _REGISTRATION_LOCK:
        landing.spark.dataSource.register(LandingZoneSource)
    reader = landing.spark.readStream.format(LandingZoneSource.name())
    return reader.load(
        root=landing.root.location, leading_part=leading_part(landing.prefix)
    )


def stage_incoming_files(
    warehouse: Warehouse, landing: LandingZone
) -> DataStreamWriter:
    """Load or reject each incoming flight file once. An invalid file does not block the others.

    Listing and loading work as in the daily job, so the two can alternate on the same ledger.
    Files with any ledger entry are skipped, which makes batch retries idempotent. The landing
    zone is polled every ``POLL_INTERVAL``, unless the caller sets another trigger.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        attempts = ledger.attempts(ledger.read_entries(warehouse))
        unprocessed_files = batch_df.join(attempts, "source_file", "left_anti")
        with ScratchSpace(warehouse.spark, "arrivals") as scratch:
            if (new_files := FlightFiles.of(unprocessed_files, scratch)).count:
                load_files(warehouse, landing, new_files, stop_folder_on_failure=False)

    writer = for_each_batch(
        warehouse, "flight_files", read_file_listing_stream(landing), write_batch
    )
    return writer.trigger(processingTime=POLL_INTERVAL)


def summarize_staged_files(warehouse: Warehouse) -> DataFrame:
    """Return each flight file load attempt with statistics on that file's staged rows."""
    file_stats = (
        staged.read_committed_flights(warehouse)
        .groupBy("source_file")
        .agg(
            *named_columns(
                staged_rows="count(*)",
                cancelled_rows="count_if(cancelled)",
                min_flight_dt="min(flight_dt)",
                max_flight_dt="max(flight_dt)",
                total_dep_delay_min="sum(dep_delay_min)",
            )
        )
    )
    return (
        ledger.attempts(ledger.read_entries(warehouse))
        .selectExpr(
            "source_file", "status", "substring_index(error_message, ':', 1) AS fault"
        )
        .join(file_stats, "source_file", "left")
        .fillna(0, ["staged_rows", "cancelled_rows"])
    )
