"""Restate the fact tables and marts after an update to the airport directory.

Only flights that reference a changed IATA code are recomputed, and only partitions with changed
fact rows are rewritten. The directory is written last, so retrying an interrupted run detects the
same changed codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.expressions import first_match, named_columns
from skyledger.jobs import marts
from skyledger.operators.frames import union_by_name
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import (
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)
from skyledger.plans.airports import with_airports
from skyledger.plans.facts import FactInputs
from skyledger.session import run_concurrently
from skyledger.staging.airports import build_merged_directory
from skyledger.warehouse import layout
from skyledger.warehouse.layout import Warehouse

CHANGE_SCHEMA = (
    "fact string, flight_raw_id bigint, origin_airport_dk bigint, dest_airport_dk bigint, "
    "change_kind string, origin_country string, dest_country string, origin_airport_type string, "
    "flight_type string, fact_rows bigint"
)

# A struct makes the join key null-safe, since unknown airports have null keys.
_MATCH_KEY = "struct(flight_raw_id, origin_airport_dk, dest_airport_dk) AS match"
_AIRPORT_ATTRIBUTES = (
    "struct(origin_country, dest_country, origin_airport_type, flight_type)"
)


def _find_changed_codes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each ``iata_code`` with an airport added, removed or changed in a column facts use."""
    tracked_columns = ["iata_code", "airport_dk", "iso_country", "airport_type"]
    return (
        union_by_name([old_df.select(tracked_columns), new_df.select(tracked_columns)])
        .groupBy(tracked_columns)
        .agg(*named_columns(editions="count(*)"))
        .where("editions = 1")
        .select("iata_code")
        .distinct()
    )


def _diff_fact_rows(
    old_df: DataFrame, new_df: DataFrame, period_expr: str
) -> DataFrame:
    """Return one row per flight and airport key pair whose old and new fact rows differ."""
    sides = (
        df.selectExpr(
            _MATCH_KEY,
            f"{_AIRPORT_ATTRIBUTES} AS {side}",
            f"{period_expr} AS {side}_period",
        )
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_kind = first_match(
        {"added": "old IS NULL", "removed": "new IS NULL"}, otherwise="'changed'"
    )
    agg_exprs = {
        name: f"max({name})" for name in ("old", "new", "old_period", "new_period")
    }
    return (
        union_by_name(sides)
        .groupBy("match")
        .agg(*named_columns(**agg_exprs, old_rows="count(old)", new_rows="count(new)"))
        .where("NOT old <=> new")
        .selectExpr("*", f"{change_kind} AS change_kind")
    )


def _restate_fact(
    warehouse: Warehouse, mart: marts.Mart, affected_inputs: FactInputs
) -> DataFrame:
    table = warehouse.table(mart.fact.spec)
    with ScratchSpace(warehouse.spark, "restatement") as scratch:
        recomputed_df = scratch.store(mart.fact.rows(affected_inputs))
        flight_ids = recomputed_df.select("flight_raw_id")
        old_df = scratch.store(
            join_large_lookup(table.read(), flight_ids, "flight_raw_id", "left_semi")
        )
        new_df = recomputed_df.join(old_df, "flight_raw_id", "left_semi")
        changes, metrics = materialize_with_metrics(
            _diff_fact_rows(old_df, new_df, table.period()),
            "fact_changes",
            old="collect_set(if(old_rows > 0, struct(old_period), NULL))",
            new="collect_set(if(new_rows > 0, struct(new_period), NULL))",
        )
        periods = {period for (period,) in metrics["old"] + metrics["new"]}
        existing_df = table.read(periods).selectExpr("*", _MATCH_KEY)
        changed_keys = changes.select("match")
        unchanged_df = join_large_lookup(
            existing_df, changed_keys, "match", "left_anti"
        )
        restated_df = new_df.selectExpr("*", _MATCH_KEY).join(
            changed_keys, "match", "left_semi"
        )
        marts.correct_periods(
            warehouse, mart, union_by_name([unchanged_df, restated_df]), periods
        )
    return changes.selectExpr("*", "coalesce(new, old) AS latest").selectExpr(
        f"'{mart.fact.spec.name}' AS fact",
        "match.*",
        "change_kind",
        "latest.*",
        "if(new_rows > 0, new_rows, old_rows) AS fact_rows",
    )


def restate_for_airports(
    warehouse: Warehouse, flights: DataFrame, airport_file: str
) -> DataFrame:
    """Merge an airport file into the directory, restate facts and marts, and return the changes.

    ``flights`` holds the staged rows the facts were built from. Fact rows for the same flight and
    airport key pair are ``removed``, ``added`` or ``changed`` as a group; all other rows are
    unchanged. Flights not already in a fact table are not inserted.
    """
    merged_airports = build_merged_directory(warehouse, airport_file)
    changed_codes = materialize(
        _find_changed_codes(warehouse.read(layout.AIRPORTS), merged_airports),
        "changed_codes",
    )
    flagged_df = with_airports(flights, changed_codes, has_changed="true")
    affected_inputs = FactInputs(
        flagged_df.where("origin_has_changed OR dest_has_changed"),
        merged_airports,
        warehouse.read(layout.TIMEZONES),
    )
    marts.create_tables(warehouse)
    changes = run_concurrently(
        warehouse.spark,
        lambda mart: _restate_fact(warehouse, mart, affected_inputs),
        marts.MARTS,
    )
    warehouse.table(layout.AIRPORTS).replace(merged_airports)
    return union_by_name(changes)
