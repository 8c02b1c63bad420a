"""Query inputs: a warehouse snapshot between loads, read from exported or live tables."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.frames import parse_schema
from skyledger.operators.scratch import create_scratch_folder
from skyledger.plans.facts import FactInputs
from skyledger.sources import archive
from skyledger.sources.landing import LandingZone
from skyledger.sources.lookup_files import clean_zone_rows
from skyledger.warehouse import layout, staged
from skyledger.warehouse.layout import Warehouse


@dataclass(frozen=True)
class Snapshot:
    """A folder of Parquet tables holding previously loaded data and the lines of pending files."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    @property
    def flights(self) -> DataFrame:
        """Staged flights, one row per delivered record."""
        return self._read("flights_raw", schemas.STAGED_FLIGHTS_SCHEMA)

    @property
    def airports(self) -> DataFrame:
        """The staged airport directory."""
        return self._read("airports", schemas.AIRPORTS_SCHEMA)

    @property
    def ledger(self) -> DataFrame:
        """The log of load attempts across all flows."""
        return self._read("etl_load_log", schemas.LEDGER_SCHEMA)

    @property
    def zone_rows(self) -> DataFrame:
        """Raw records from the time zone file."""
        return self._read("timezone_rows", schemas.ZONES_SCHEMA)

    @property
    def zones(self) -> DataFrame:
        """The time zone lookup: ``zone_rows`` with missing values converted to null."""
        return clean_zone_rows(self.zone_rows)

    @property
    def fact_inputs(self) -> FactInputs:
        """The staged flights with the airport and time zone lookups."""
        return FactInputs(self.flights, self.airports, self.zones)

    @property
    def delivered_lines(self) -> DataFrame:
        """The lines of every file delivered to the landing zone."""
        return self._read("landing_lines", schemas.DELIVERED_LINES_SCHEMA)

    @property
    def airport_lines(self) -> DataFrame:
        """The lines of the latest version of the airport directory file."""
        return self._read("airport_lines", schemas.FILE_LINES_SCHEMA)

    def land_flight_files(self) -> LandingZone:
        """Restore the delivered files into a new landing zone in shared scratch storage."""
        landing = LandingZone(
            self.spark, create_scratch_folder(self.spark, "landing").location
        )
        archive.restore_flight_files(self.delivered_lines, landing)
        return landing

    def land_airport_file(self) -> str:
        """Restore the airport directory file to shared scratch storage and return its path."""
        root = create_scratch_folder(self.spark, "landing")
        return archive.restore_file(self.airport_lines, root, "airports.csv")

    def land_zone_file(self) -> str:
        """Restore the time zone file to shared scratch storage and return its path."""
        root = create_scratch_folder(self.spark, "landing")
        return archive.restore_csv(self.zone_rows, root, "timezones.csv")


@dataclass(frozen=True)
class LiveSnapshot(Snapshot):
    """The committed tables of a live warehouse. Lines of pending files are not available."""

    warehouse: Warehouse

    def _read(self, table: str, schema: str) -> DataFrame:
        warehouse_tables = {
            "airports": layout.AIRPORTS,
            "etl_load_log": layout.LEDGER,
            "timezone_rows": layout.TIMEZONES,
        }
        if table == "flights_raw":
            df = staged.read_committed_flights(self.warehouse)
        elif table in warehouse_tables:
            df = self.warehouse.read(warehouse_tables[table])
        else:
            raise ValueError(
                f"a warehouse has no {table}; run the job on its landing zone instead"
            )
        return df.selectExpr(*parse_schema(schema).names)


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open a folder of exported tables, or the root folder of a warehouse."""
    if not Warehouse.exists(spark, folder):
        return Snapshot(spark, folder)
    name = f"reader_{zlib.crc32(folder.encode()):08x}"
    return LiveSnapshot(spark, folder, Warehouse(spark, folder, name))
