"""Look up airports by code and merge new snapshots of the airport directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import first_match, named_columns
from skyledger.operators.lookups import join_lookup
from skyledger.operators.ordered import with_running_total
from skyledger.schemas import AIRPORT_FIELDS

ROLES = ("origin", "dest")

# Columns that a new snapshot updates for airports that are already staged.
TRACKED_COLUMNS = (
    "airport_type",
    "airport_name",
    "iso_country",
    "municipality",
    "iata_code",
)


def with_airports(
    rows: DataFrame, airports: DataFrame, *extra_join_keys: str, **columns: str
) -> DataFrame:
    """Add ``origin_<name>`` and ``dest_<name>`` for each ``name="airport column"``.

    Airports are left joined on ``iata_code`` and any ``extra_join_keys``. Unmatched rows get nulls,
    and multiple matches produce one row each.
    """
    iata_airports_df = airports.where("iata_code IS NOT NULL")
    for role in ROLES:
        aliased_columns = (
            f"{column} AS {role}_{name}" for name, column in columns.items()
        )
        lookup_df = iata_airports_df.selectExpr(
            f"iata_code AS {role}_code", *extra_join_keys, *aliased_columns
        )
        rows = join_lookup(rows, lookup_df, [f"{role}_code", *extra_join_keys])
    return rows


def deduplicate_by_iata_code(airports: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``iata_code``, with ``columns`` from the lowest ``airport_dk``."""
    return (
        airports.groupBy("iata_code")
        .agg(*named_columns(first=f"min_by(struct({', '.join(columns)}), airport_dk)"))
        .select("iata_code", "first.*")
    )


def count_flights_by_airport_code(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per ``role`` and non-null ``airport_code`` in a single scan."""
    stack_args = ", ".join(f"'{role}', {role}_code" for role in ROLES)
    return (
        flights.selectExpr(f"stack({len(ROLES)}, {stack_args}) AS (role, airport_code)")
        .where("airport_code IS NOT NULL")
        .groupBy("role", "airport_code")
        .agg(*named_columns(flights="count(*)"))
    )


def find_orphan_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the ``count_flights_by_airport_code`` rows whose code matches no airport."""
    known_codes_df = airports.where("iata_code IS NOT NULL").selectExpr(
        "iata_code AS airport_code"
    )
    orphans_df = join_lookup(
        count_flights_by_airport_code(flights),
        known_codes_df,
        "airport_code",
        "left_anti",
    )
    return orphans_df.select("role", "airport_code", "flights")


def merge_directory(staged_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Upsert a typed directory snapshot into the staged airports and add ``change_kind``.

    Facts reference ``airport_dk``, so rows are never deleted and surrogate keys never change.
    Airports missing from the snapshot are marked ``retired``. In ``snapshot_df``, ``airport_dk`` is
    the record's position. The last record per id is kept, and new airports are assigned the next
    surrogate keys in the order of those records.
    """
    attribute_columns = [
        field.column for field in AIRPORT_FIELDS if field.column != "airport_id"
    ]
    record_expr = f"struct(airport_dk AS position, {', '.join(attribute_columns)}, timezone, loaded_at)"
    latest_df = (
        snapshot_df.where("airport_id IS NOT NULL")
        .groupBy("airport_id")
        .agg(*named_columns(record=f"max_by({record_expr}, airport_dk)"))
    )

    is_unchanged = " AND ".join(
        f"{column} <=> record.{column}" for column in TRACKED_COLUMNS
    )
    change_kind_expr = first_match(
        {"retired": "record IS NULL", "unchanged": is_unchanged}, otherwise="'changed'"
    )
    existing_df = staged_df.join(latest_df, "airport_id", "left").selectExpr(
        *(column for column in staged_df.columns if column not in TRACKED_COLUMNS),
        *(
            f"if(record IS NULL, {name}, record.{name}) AS {name}"
            for name in TRACKED_COLUMNS
        ),
        f"{change_kind_expr} AS change_kind",
    )

    new_df = latest_df.join(staged_df, "airport_id", "left_anti").selectExpr(
        "airport_id", "record.*", "'added' AS change_kind"
    )
    numbered_df = with_running_total(
        new_df,
        ["change_kind"],
        ["position"],
        "position div 100000",
        amount="1",
        name="new_no",
    )
    max_surrogate_key = staged_df.selectExpr("coalesce(max(airport_dk), 0)").scalar()
    inserts_df = numbered_df.withColumn(
        "airport_dk", max_surrogate_key + F.col("new_no")
    )

    output_columns = [*staged_df.columns, "change_kind"]
    return existing_df.selectExpr(*output_columns).union(
        inserts_df.selectExpr(*output_columns)
    )
