"""Queries that replay a snapshot through a streaming job in waves, restarting it after each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.scratch import create_scratch_folder
from skyledger.snapshot import Snapshot, open_snapshot
from skyledger.sources.archive import restore_flight_files
from skyledger.sources.landing import LandingZone
from skyledger.streaming import (
    cancellations,
    confirmations,
    days,
    delays,
    duties,
    files,
)
from skyledger.streaming.replay import WAVES, drain, replay
from skyledger.warehouse.layout import Warehouse


def _open(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Snapshot]:
    return Warehouse.scratch(spark), open_snapshot(spark, data_dir)


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all flight files in waves and return their load status and staging statistics."""
    lines = open_snapshot(spark, data_dir).delivered_lines
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, create_scratch_folder(spark, "landing").location)
    wave_expr = f"crc32(binary(source_file)) * {WAVES} div {2**32}"
    for wave in range(WAVES):
        restore_flight_files(lines.where(f"{wave_expr} = {wave}"), landing)
        drain(files.stage_incoming_files(warehouse, landing))
    return files.summarize_staged_files(warehouse)


def stream_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay mart built by replaying the staged flights."""
    warehouse, snapshot = _open(spark, data_dir)
    job = partial(
        delays.maintain_delay_mart, warehouse, snapshot.airports, snapshot.zones
    )
    replay(job, snapshot.flights)
    return warehouse.read(delays.LIVE_DELAYS).drop(*delays.RUNNING_TOTALS)


def stream_current_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights still cancelled after all resent, corrected and retracted reports."""
    warehouse, snapshot = _open(spark, data_dir)
    replay(
        partial(cancellations.maintain_standing_cancellations, warehouse),
        snapshot.flights,
    )
    return warehouse.read(cancellations.STANDING_CANCELLATIONS)


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's three-hour windows with cancellations, flagging bursts."""
    warehouse, snapshot = _open(spark, data_dir)
    job = partial(cancellations.watch_cancellation_bursts, warehouse, snapshot.zones)
    replay(job, snapshot.flights)
    return warehouse.read(cancellations.CANCELLATION_PERIODS)


def stream_close_flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of flights and late-arriving rows per day and carrier."""
    warehouse, snapshot = _open(spark, data_dir)
    replay(partial(days.count_flight_days, warehouse), snapshot.flights)
    return days.read_daily_flight_counts(warehouse)


def stream_aircraft_duty_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's duty periods, split at departure gaps of more than six hours."""
    warehouse, snapshot = _open(spark, data_dir)
    replay(
        partial(duties.maintain_duty_periods, warehouse, snapshot.zones),
        snapshot.flights,
    )
    return warehouse.read(duties.DUTY_PERIODS)


def stream_load_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the ledger confirmed each load and its row count within five minutes."""
    warehouse, snapshot = _open(spark, data_dir)
    replay(
        partial(confirmations.confirm_loads, warehouse),
        snapshot.flights,
        snapshot.ledger,
    )
    return warehouse.read(confirmations.LOAD_CONFIRMATIONS)
