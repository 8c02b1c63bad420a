"""Warehouse layers and table definitions.

``stg`` holds source data as typed rows, ``meta`` the ledger, ``dds`` the fact tables, ``dm`` the
data marts, and ``bi`` the consumer-facing views.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.clocks import utc_date
from skyledger.functions.expressions import literal
from skyledger.operators.scratch import create_scratch_folder
from skyledger.sources.filesystem import Folder
from skyledger.warehouse.tables import (
    DatedTable,
    Grain,
    PartitionedTable,
    Table,
    TableSpec,
)

PROCESSED_COLUMN_DDL = "processed_dttm timestamp"
# Links each fact row to the staged row it was derived from.
LINEAGE_COLUMN_DDL = "flight_raw_id bigint"

AIRPORTS = TableSpec("stg", "airports", schemas.AIRPORTS_SCHEMA)
STAGED_FLIGHTS = TableSpec(
    "stg",
    "flights_raw",
    f"{schemas.STAGED_FLIGHTS_SCHEMA}, record_no bigint, load_no bigint, folder_date date",
    partition_by=("load_no", "folder_date"),
)
REJECTED_RECORDS = TableSpec(
    "stg",
    "rejected_records",
    "source_file string, record_no bigint, line string, "
    "findings array<struct<column_name: string, fault: string, raw_value: string>>, "
    f"{PROCESSED_COLUMN_DDL}",
)
LEDGER = TableSpec(
    "meta",
    "etl_load_log",
    f"{schemas.LEDGER_SCHEMA}, load_no bigint, last_raw_id bigint",
)
TIMEZONES = TableSpec("dds", "airports_timezones", schemas.ZONES_SCHEMA)
CURRENT_FLIGHTS = TableSpec(
    "dds",
    "flights_current",
    f"{schemas.STAGED_FLIGHTS_SCHEMA}, reports bigint, first_loaded_at timestamp",
    dated_by="flight_dt",
)
PERFORMED = TableSpec(
    "dds",
    "flights_performed",
    f"{schemas.PERFORMED_FACT_SCHEMA}, {LINEAGE_COLUMN_DDL}, {PROCESSED_COLUMN_DDL}",
    dated_by=utc_date("flight_dttm_local"),
)
REJECTED_PERFORMED = TableSpec("dds", "flights_performed_rejected", PERFORMED.schema)
CANCELLED = TableSpec(
    "dds",
    "flights_cancelled",
    f"{schemas.CANCELLED_FACT_SCHEMA}, {LINEAGE_COLUMN_DDL}, {PROCESSED_COLUMN_DDL}",
    dated_by=utc_date("sched_dttm_local"),
)
DELAYS = TableSpec(
    "dm",
    "flight_delays",
    f"{schemas.DELAY_MART_SCHEMA}, {PROCESSED_COLUMN_DDL}",
    dated_by="flight_date",
)
CANCELLATIONS = TableSpec(
    "dm",
    "flight_cancellations",
    f"{schemas.CANCELLATION_MART_SCHEMA}, {PROCESSED_COLUMN_DDL}",
    dated_by="flight_date",
)

_GRAIN_MARKER = "_partitioned_by_"


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def with_processed_timestamp(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``processed_dttm``, set to ``as_of`` for replayed runs and the current time otherwise."""
    return df.selectExpr("*", f"{literal(as_of or now())} AS processed_dttm")


def _read_stored_grain(root: Folder) -> Grain | None:
    return next(
        (grain for grain in get_args(Grain) if root.has(f"{_GRAIN_MARKER}{grain}")),
        None,
    )


class Warehouse:
    """A collection of tables under one root folder. Only one job may write at a time.

    ``name`` prefixes the catalog schemas, so that several warehouses can share a metastore.
    ``grain`` sets the partition granularity of a new warehouse; an existing one keeps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "flights",
        grain: Grain = "day",
    ) -> None:
        if not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a warehouse name is a lower-case identifier, not {name!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.name = name
        self.grain = _read_stored_grain(self.root) or grain
        self.root.touch(f"{_GRAIN_MARKER}{self.grain}")
        self._tables: dict[TableSpec, Table | PartitionedTable | DatedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, grain: Grain = "day") -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        root = create_scratch_folder(spark, "warehouse")
        return cls(spark, root.location, root.name, grain)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a warehouse exists at ``root``."""
        return _read_stored_grain(Folder(spark, root)) is not None

    def reopened(self) -> Warehouse:
        """Reopen this warehouse from storage as a new instance with no in-memory state."""
        return Warehouse(self.spark, self.root.location, self.name)

    def schema(self, layer: str) -> str:
        """Return the catalog name of a layer's schema, creating the schema if needed."""
        schema = f"{self.name}_{layer}"
        location = literal(self.root / layer)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
        return schema

    def table(self, spec: TableSpec) -> Table | PartitionedTable | DatedTable:
        """Return the table for ``spec``, creating it if needed."""
        if spec not in self._tables:
            schema_and_path = (
                self.schema(spec.layer),
                self.root / f"{spec.layer}/{spec.name}",
            )
            if spec.dated_by:
                self._tables[spec] = DatedTable(
                    self.spark, spec, *schema_and_path, self.grain
                )
            else:
                table_cls = PartitionedTable if spec.partition_by else Table
                self._tables[spec] = table_cls(self.spark, spec, *schema_and_path)
        return self._tables[spec]

    def create(self, *specs: TableSpec) -> None:
        """Create the given tables and their schemas if they do not exist."""
        for spec in specs:
            self.table(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self.table(spec).read()
