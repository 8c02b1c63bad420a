"""The landing zone, where upstream sources deliver gzipped CSV flight files to date folders."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.errors import NoFlightFilesFound
from skyledger.functions.expressions import literal
from skyledger.operators.frames import create_local_df
from skyledger.operators.scratch import ScratchSpace
from skyledger.operators.sizing import is_lopsided_scan
from skyledger.schemas import FLIGHT_HEADERS
from skyledger.sources import file_tasks
from skyledger.sources.file_tasks import FLIGHT_FILE_SUFFIX, FOLDER_NAME
from skyledger.sources.filesystem import Folder

DEFAULT_PREFIX = "flights"

_COMPRESSED_BYTES_PER_TASK = 32 * 1024**2
_RECORDS_PER_BLOCK = 2000

_BatchStep = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class FlightFiles:
    """A materialized file listing and its statistics, keyed by the relative path ``source_file``.

    ``rows`` also has each file's ``folder_date`` and ``size``.
    """

    rows: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int
    first_path: str | None
    last_path: str | None
    folder_dates: list[date]

    @classmethod
    def of(
        cls, listing_df: DataFrame, scratch: ScratchSpace | None = None
    ) -> FlightFiles:
        """Materialize a listing so that all downstream steps see the same files."""
        scratch = scratch or ScratchSpace(listing_df.sparkSession, "flight_files")
        rows, stats = scratch.store_measuring(
            listing_df.select("source_file", "folder_date", "size"),
            count="count(*)",
            total_bytes="coalesce(sum(size), 0)",
            largest_bytes="coalesce(max(size), 0)",
            first_path="min(source_file)",
            last_path="max(source_file)",
            folder_dates="sort_array(collect_set(folder_date))",
        )
        return cls(rows, **stats)

    def near(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows to this listing's ``source_file`` range, allowing predicate pushdown."""
        min_path = literal(self.first_path)
        max_path = literal(self.last_path)
        return rows.where(f"source_file BETWEEN {min_path} AND {max_path}")


def parse_folder_date(value: date | str) -> date:
    """Accept a date or a valid yyyy-mm-dd string; raise ``ValueError`` otherwise."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(FOLDER_NAME, value):
        raise ValueError(f"a folder date is written yyyy-mm-dd, not {value!r}")
    return date.fromisoformat(value)


def leading_part(prefix: str) -> str:
    """Return the path prefix before the date folder, normalizing leading and trailing slashes."""
    return f"{prefix.strip('/')}/".lstrip("/")


def folder_date_expr(path: str, prefix: str = DEFAULT_PREFIX) -> str:
    """Build SQL that extracts the folder date from a flight file path; null for other paths."""
    start = leading_part(prefix)
    folder = f"substr({path}, {len(start) + 1}, {len('yyyy-mm-dd')})"
    folder_and_slash = f"substr({path}, {len(start) + 1}, {len('yyyy-mm-dd/')})"
    is_flight_file = (
        f"startswith({path}, {literal(start)}) AND endswith({path}, {literal(FLIGHT_FILE_SUFFIX)}) "
        f"AND {folder_and_slash} RLIKE '^(?!0000){FOLDER_NAME}/'"
    )
    return f"try_cast(if({is_flight_file}, {folder}, NULL) AS date)"


def csv_fields_expr(line: str) -> str:
    """Build SQL that splits a CSV row into a variable-length array of unquoted fields."""
    raw_fields = (
        f"regexp_extract_all(',' || {line}, {literal(file_tasks.FIELD_PATTERN)})"
    )
    is_quoted = """startswith(f, '"') AND endswith(f, '"') AND f <> '"'"""
    unquoted = """replace(substr(f, 2, length(f) - 2), '""', '"')"""
    return (
        f"""if(contains({line}, '"'), """
        f"transform({raw_fields}, f -> if({is_quoted}, {unquoted}, f)), split({line}, ','))"
    )


class LandingZone:
    """Lists and reads the flight files ``<root>/<prefix>/<yyyy-mm-dd>/**.csv.gz``."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.prefix = prefix.strip("/")

    def _list(self, folder_dates: Sequence[date]) -> FlightFiles:
        folders = ({"folder_date": folder_date} for folder_date in folder_dates)
        list_files = partial(
            file_tasks.list_folders,
            root=self.root.location,
            leading_part=leading_part(self.prefix),
        )
        folders_df = create_local_df(self.spark, folders, "folder_date date")
        return FlightFiles.of(
            folders_df.mapInArrow(list_files, file_tasks.LISTING_SCHEMA)
        )

    def files(self, *folder_dates: date | str) -> FlightFiles:
        """List the flight files for these dates on the executors. Raise if a folder has none."""
        requested_dates = {parse_folder_date(value) for value in folder_dates}
        files = self._list(sorted(requested_dates))
        if missing := requested_dates.difference(files.folder_dates):
            raise NoFlightFilesFound(
                f"no flight files for {min(missing)} in {self.root.location}"
            )
        return files

    def all_files(self) -> FlightFiles:
        """List the flight files in all date folders."""
        return self._list(
            file_tasks.list_folder_dates(self.root.location, leading_part(self.prefix))
        )

    def folder_dates(self) -> list[date]:
        """Return the dates of folders that contain flight files, in ascending order."""
        return self.all_files().folder_dates

    def _scan(
        self,
        files: FlightFiles,
        records: int | None,
        transform: _BatchStep,
        schema: pa.Schema,
    ) -> DataFrame:
        """Decompress files into numbered rows, then map them to ``schema`` with ``transform``."""
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            files.count,
            max(cores, ceil(files.total_bytes / _COMPRESSED_BYTES_PER_TASK)),
        )
        reader = partial(
            file_tasks.read_files,
            root=self.root.location,
            required=FLIGHT_HEADERS,
            records=records,
        )
        listing_df = files.rows.repartition(num_tasks) if num_tasks > 1 else files.rows
        output_schema = from_arrow_schema(schema)
        is_skewed = is_lopsided_scan(cores, files.total_bytes, files.largest_bytes)
        if records is not None or not is_skewed:
            return listing_df.mapInArrow(
                lambda batches: transform(reader(batches)), output_schema
            )
        # Gzip is not splittable, but the much more expensive parsing can be spread across tasks.
        lines_df = listing_df.mapInArrow(
            reader, from_arrow_schema(file_tasks.RECORD_SCHEMA)
        )
        blocks_df = lines_df.selectExpr(
            "*", f"record_no div {_RECORDS_PER_BLOCK} AS block"
        )
        return (
            blocks_df.repartition("source_file", "block")
            .drop("block")
            .mapInArrow(transform, output_schema)
        )

    def read_lines(self, files: FlightFiles, records: int | None = None) -> DataFrame:
        """Read the files' CSV rows in one scan, numbered by ``record_no`` (0 for the header).

        ``records`` limits the number of records read per file. The output for a corrupt file ends
        with a row that has ``damage`` set and a null ``record_no``.

        Spark's CSV source maps all files to one header by position, cannot distinguish records with
        too few or too many fields, and does not expose record positions. The listing is therefore
        distributed across tasks, which decompress their files and attach this metadata to each row.
        """
        return self._scan(files, records, lambda rows: rows, file_tasks.RECORD_SCHEMA)

    def read(self, files: FlightFiles, records: int | None = None) -> DataFrame:
        """Like ``read_lines``, but add ``has_extra_fields`` and ``raw_<header>`` string columns.

        Columns are resolved using each file's own header. Empty and missing fields are null.
        """
        bind = partial(file_tasks.bind_fields, required=FLIGHT_HEADERS)
        return self._scan(files, records, bind, file_tasks.bound_schema(FLIGHT_HEADERS))
