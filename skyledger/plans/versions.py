"""Deduplicate and compare staged flight reports, since sources resend and correct flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clocks import utc_date
from skyledger.functions.expressions import all_matches, any_null, named_columns
from skyledger.operators.ordered import over, with_previous
from skyledger.operators.scratch import materialize
from skyledger.operators.sizing import fits_broadcast
from skyledger.schemas import FLIGHT_COLUMNS, FLIGHT_NATURAL_KEY

# A report with a null in its natural key is treated as a distinct flight.
NULL_KEY_REPORT_ID = f"if({any_null(FLIGHT_NATURAL_KEY)}, flight_raw_id, NULL)"
_FLIGHT_HASH = (
    f"xxhash64({', '.join(FLIGHT_NATURAL_KEY)}, {NULL_KEY_REPORT_ID}) AS flight_hash"
)

# Row ids are unique, so this caps how many reports of one flight a task has to sort.
_IDS_PER_SLICE = 100_000
_ID_SLICE = f"flight_raw_id div {_IDS_PER_SLICE}"


def current_reports(
    flights: DataFrame, *columns: str, **history_aggs: str
) -> DataFrame:
    """Return each flight's natural key, with the id and ``columns`` of its highest-id report.

    ``history_aggs`` adds aggregates over all of the flight's reports. This uses an aggregation
    instead of a ranking window, so duplicates are reduced to one row per task before the shuffle.
    """
    value_columns = [
        name for name in columns if name not in (*FLIGHT_NATURAL_KEY, "flight_raw_id")
    ]
    latest_report_expr = (
        f"max_by(struct({', '.join(['flight_raw_id', *value_columns])}), flight_raw_id)"
    )
    return (
        flights.groupBy(
            *FLIGHT_NATURAL_KEY, *named_columns(lone_report_id=NULL_KEY_REPORT_ID)
        )
        .agg(*named_columns(current=latest_report_expr, **history_aggs))
        .selectExpr(*FLIGHT_NATURAL_KEY, "current.*", *history_aggs)
    )


def get_current_versions(flights: DataFrame) -> DataFrame:
    """Return all columns of each flight's latest report, plus ``reports`` and ``first_loaded_at``.

    A report with a unique key hash has no duplicates. If the duplicate hashes can be broadcast,
    only their reports are sorted and deduplicated, using the natural key itself.
    """
    history_aggs = {"reports": "count(*)", "first_loaded_at": "min(loaded_at)"}
    hashed_df = flights.selectExpr("*", _FLIGHT_HASH)
    hash_counts_df = hashed_df.groupBy("flight_hash").count()
    duplicate_hashes_df = materialize(
        hash_counts_df.where("count > 1").drop("count"), "repeated_flights"
    )
    if not fits_broadcast(duplicate_hashes_df):
        return current_reports(flights, *flights.columns, **history_aggs)
    unique_df, duplicates_df = (
        hashed_df.join(F.broadcast(duplicate_hashes_df), "flight_hash", how).drop(
            "flight_hash"
        )
        for how in ("left_anti", "left_semi")
    )
    return current_reports(duplicates_df, *flights.columns, **history_aggs).unionByName(
        unique_df.selectExpr("*", "1L AS reports", "loaded_at AS first_loaded_at")
    )


def _number_report_versions(flights: DataFrame) -> DataFrame:
    """Return the reports of the few flights with multiple versions, numbered by ``report_no``."""
    slice_keys = [*FLIGHT_NATURAL_KEY, "id_slice"]
    reports_df = flights.dropna(subset=FLIGHT_NATURAL_KEY).selectExpr(
        "*", f"{_ID_SLICE} AS id_slice"
    )
    flight_window = over(FLIGHT_NATURAL_KEY, ["id_slice"])
    slice_counts_df = (
        reports_df.groupBy(*slice_keys)
        .agg(*named_columns(reports="count(*)"))
        .selectExpr(
            "*",
            f"sum(reports) {flight_window} - reports AS earlier",
            f"lead(reports, 1, 0) {flight_window} AS later",
        )
        .where("earlier + reports + later > 1")
    )
    return reports_df.join(slice_counts_df, slice_keys).selectExpr(
        *flights.columns,
        f"int(earlier + row_number() {over(slice_keys, ['flight_raw_id'])}) AS report_no",
    )


def get_corrections(flights: DataFrame) -> DataFrame:
    """Return one row per report after a flight's first, listing the columns that changed."""
    report_pairs_df = with_previous(
        _number_report_versions(flights),
        keys=FLIGHT_NATURAL_KEY,
        order=["flight_raw_id"],
        slice_by=_ID_SLICE,
        carry=["flight_raw_id", *FLIGHT_COLUMNS, "loaded_at", "source_file"],
    ).where("previous IS NOT NULL")
    changed_columns_expr = all_matches(
        {
            column: f"NOT ({column} <=> previous.{column})"
            for column in sorted(FLIGHT_COLUMNS)
        }
    )
    return report_pairs_df.selectExpr(
        "*", f"array_join({changed_columns_expr}, ',') AS changes"
    ).selectExpr(
        "flight_raw_id",
        "previous.flight_raw_id AS previous_raw_id",
        "report_no",
        "if(changes = '', 'repeat', 'correction') AS kind",
        "nullif(changes, '') AS changed_columns",
        f"datediff({utc_date('loaded_at')}, {utc_date('previous.loaded_at')}) AS days_later",
        "source_file = previous.source_file AS same_file",
    )
