"""Audit queries that run on a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import flights, layers, loads, lookups
from skyledger.plans import versions
from skyledger.plans.airports import find_orphan_codes
from skyledger.snapshot import open_snapshot


def ledger_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flight load attempts by status."""
    return loads.summarize_attempts_by_status(open_snapshot(spark, data_dir).ledger)


def duplicate_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight files with more than one successful load in the ledger."""
    return loads.find_duplicate_loads(open_snapshot(spark, data_dir).ledger)


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's staged row count with the ledger."""
    snapshot = open_snapshot(spark, data_dir)
    return loads.reconcile(snapshot.flights, snapshot.ledger)


def load_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files with at least one failed load, and their recovery state."""
    return loads.summarize_retries(open_snapshot(spark, data_dir).ledger)


def staging_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume and date range of the staged flights."""
    return flights.summarize_volume(open_snapshot(spark, data_dir).flights)


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column per load month to detect data drift."""
    return flights.profile_columns(open_snapshot(spark, data_dir).flights)


def flight_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and late-arriving data per calendar day."""
    return flights.compute_date_coverage(open_snapshot(spark, data_dir).flights)


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged flights with invalid or inconsistent values."""
    return flights.find_rule_violations(open_snapshot(spark, data_dir).flights)


def flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes between consecutive versions of the same flight."""
    return versions.get_corrections(open_snapshot(spark, data_dir).flights)


def orphan_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin and destination codes that are missing from the airport directory."""
    snapshot = open_snapshot(spark, data_dir)
    return find_orphan_codes(snapshot.flights, snapshot.airports)


def lookup_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in use whose airport or time zone entries are missing, duplicated or invalid."""
    snapshot = open_snapshot(spark, data_dir)
    return lookups.find_lookup_issues(
        snapshot.flights, snapshot.airports, snapshot.zones
    )


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported route distances with great-circle distances."""
    snapshot = open_snapshot(spark, data_dir)
    return lookups.check_distances(snapshot.flights, snapshot.airports)


def fill_missing_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a time zone for every airport that lacks one."""
    snapshot = open_snapshot(spark, data_dir)
    return lookups.infer_missing_timezones(snapshot.airports, snapshot.zones)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every warehouse table after a full build from staging."""
    return layers.count_table_rows(open_snapshot(spark, data_dir).fact_inputs)


def fact_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null or duplicate keys that fail the fact tables' key tests."""
    return layers.find_key_violations(open_snapshot(spark, data_dir).fact_inputs)


def staging_to_fact_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging and fact row counts per flight date."""
    snapshot = open_snapshot(spark, data_dir)
    return layers.reconcile_staging_counts(
        snapshot.flights, snapshot.airports, snapshot.zones
    )


def high_water_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the performed flights missed by daily high-water-mark runs."""
    snapshot = open_snapshot(spark, data_dir)
    return layers.simulate_incremental_runs(snapshot.flights, snapshot.zones)
