"""Validate and stage the airport directory file."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import AirportFileRejected
from skyledger.functions import cleaning
from skyledger.functions.expressions import any_of, literal
from skyledger.operators.scratch import materialize
from skyledger.plans.airports import merge_directory
from skyledger.schemas import AIRPORT_FIELDS
from skyledger.sources.lookup_files import AirportFile, read_airport_file
from skyledger.warehouse import layout
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

PROFILE_SCHEMA = (
    "header_columns int, missing_columns string, has_timezone boolean, records bigint, "
    "records_with_iata bigint, bad_records bigint, loadable boolean"
)


@dataclass(frozen=True)
class AirportProfile:
    """Data quality profile of the airport file."""

    header_columns: int
    missing_columns: str | None
    has_timezone: bool
    records: int
    records_with_iata: int
    bad_records: int
    loadable: bool

    def require_loadable(self) -> None:
        """Raise ``AirportFileRejected`` if the file has missing columns or malformed records."""
        if self.missing_columns:
            raise AirportFileRejected(
                f"the airport file lacks {self.missing_columns}", self
            )
        if self.bad_records:
            raise AirportFileRejected(
                f"{self.bad_records} airport records are malformed", self
            )


@dataclass(frozen=True)
class AirportLoadResult:
    """``outcome`` is ``checked``, ``loaded`` or ``skipped``. Skipped files are not read."""

    outcome: str
    profile: AirportProfile | None = None


def _cast_airport_fields(file: AirportFile) -> DataFrame:
    casts = (
        f"{cleaning.typed(f'raw_{f.header}', f.type)} AS {f.column}"
        for f in AIRPORT_FIELDS
    )
    return file.records.selectExpr("*", *casts)


def build_airport_rows(file: AirportFile) -> DataFrame:
    """Convert the file's records to staging rows, using record position as the surrogate key."""
    return _cast_airport_fields(file).selectExpr(
        "record_no AS airport_dk",
        *(field.column for field in AIRPORT_FIELDS),
        "string(NULL) AS timezone",
        f"{literal(layout.now())} AS loaded_at",
    )


def profile_airports(file: AirportFile) -> AirportProfile:
    """Count total records, records with an IATA code, and records with malformed numbers."""
    is_malformed = any_of(
        f"(raw_{field.header} IS NOT NULL AND {field.column} IS NULL)"
        for field in AIRPORT_FIELDS
        if field.type != "string"
    )
    counts_df = _cast_airport_fields(file).selectExpr(
        "count(*)", "count(iata_code)", f"count_if({is_malformed})"
    )
    ((records, records_with_iata, bad_records),) = counts_df.collect()
    if not file.has_timezone:
        log.warning(
            "the airport file has no timezone column; zones come from the zone file"
        )
    return AirportProfile(
        header_columns=len(file.header),
        missing_columns=",".join(file.missing_columns) or None,
        has_timezone=file.has_timezone,
        records=records,
        records_with_iata=records_with_iata,
        bad_records=bad_records,
        loadable=not file.missing_columns and not bad_records,
    )


def load_airports(
    spark: SparkSession,
    path: str,
    *,
    into: Warehouse | None = None,
    dry_run: bool = False,
) -> AirportLoadResult:
    """Stage the airport file in the ``into`` warehouse, or only profile it if ``dry_run`` is set.

    Facts reference the staged keys, so the load is skipped if the table already has rows; use
    ``merge_airports`` for a new version of the file. The load is atomic.
    """
    if dry_run == (into is not None):
        raise ValueError(
            "choose exactly one mode: a warehouse to load into, or a dry run"
        )
    if dry_run:
        return AirportLoadResult(
            "checked", profile_airports(read_airport_file(spark, path))
        )
    table = into.table(layout.AIRPORTS)
    if not table.read().isEmpty():
        log.info("airports are staged already; skipped %s", path)
        return AirportLoadResult("skipped")
    file = read_airport_file(spark, path)
    profile = profile_airports(file)
    profile.require_loadable()
    table.replace(build_airport_rows(file))
    log.info("loaded %d airports from %s", profile.records, path)
    return AirportLoadResult("loaded", profile)


def build_merged_directory(warehouse: Warehouse, path: str) -> DataFrame:
    """Return the staged directory merged with a new file, including each row's ``change_kind``."""
    file = read_airport_file(warehouse.spark, path)
    profile_airports(file).require_loadable()
    source_df = materialize(build_airport_rows(file), "airport_edition")
    return materialize(
        merge_directory(warehouse.read(layout.AIRPORTS), source_df), "airport_merge"
    )


def merge_airports(warehouse: Warehouse, path: str) -> DataFrame:
    """Write and return the result of ``build_merged_directory``. Existing facts are unchanged."""
    merged_df = build_merged_directory(warehouse, path)
    warehouse.table(layout.AIRPORTS).replace(merged_df)
    return merged_df
