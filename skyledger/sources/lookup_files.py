"""Readers for the two lookup files: the airport directory and the airports' time zones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions import cleaning

# Quoted fields may contain line breaks and doubled quotes; backslash is not an escape character.
CSV_DIALECT = {"escape": '"', "multiLine": "true"}


@dataclass(frozen=True)
class AirportFile:
    """The raw contents of the airport directory file.

    ``records`` has a 1-based ``record_no`` and one ``raw_<header>`` string column per required
    field, which is null if the field is empty or missing from the file.
    """

    header: list[str]
    records: DataFrame

    @property
    def missing_columns(self) -> list[str]:
        """The required columns missing from the header, in schema order."""
        return [
            field.header
            for field in schemas.AIRPORT_FIELDS
            if field.header not in self.header
        ]

    @property
    def has_timezone(self) -> bool:
        """Whether the file has a time zone column. Its values are never used."""
        return "timezone" in self.header


def read_airport_file(spark: SparkSession, path: str) -> AirportFile:
    """Read one airport CSV file, resolving columns by their exact header names.

    The header is read as data, because Spark would match names case-insensitively and rename
    duplicates. A multiline CSV file is never split, so row IDs match record positions.
    """
    raw_df = spark.read.options(**CSV_DIALECT).csv(path)
    if len(raw_df.inputFiles()) > 1:
        raise ValueError(f"the airport directory must be a single file: {path}")
    header = [name or "" for name in raw_df.head() or ()]
    if header:
        header[0] = header[0].removeprefix("\N{BYTE ORDER MARK}")
    column_by_header = dict(zip(header, raw_df.columns))
    field_exprs = (
        f"{cleaning.text(column_by_header.get(field.header, 'string(NULL)'))} AS raw_{field.header}"
        for field in schemas.AIRPORT_FIELDS
    )
    records_df = raw_df.selectExpr(
        "monotonically_increasing_id() AS record_no", *field_exprs
    )
    return AirportFile(header, records_df.where("record_no > 0"))


def clean_zone_rows(df: DataFrame) -> DataFrame:
    """Convert the time zone file's missing-value markers to null without dropping any rows."""
    return df.selectExpr(
        *(
            f"{cleaning.null_if_missing(column)} AS {column}"
            for column in ("iata_code", "timezone")
        )
    )


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the time zone CSV file, resolving its two columns by position instead of by name."""
    reader = spark.read.schema(schemas.ZONES_SCHEMA).options(
        header="true", **CSV_DIALECT
    )
    return clean_zone_rows(reader.csv(path))
