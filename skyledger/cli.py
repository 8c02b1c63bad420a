"""Command-line interface for scheduled jobs. A job that fails on its data exits with status 1."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import QUERIES
from skyledger.errors import FlightFileRejected, JobFailed
from skyledger.jobs import catch_up, detail, refresh, restatement, rollback
from skyledger.jobs.serving import JdbcDatabase
from skyledger.session import build_session
from skyledger.sources.landing import (
    DEFAULT_PREFIX,
    FlightFiles,
    LandingZone,
    parse_folder_date,
)
from skyledger.sources.lookup_files import read_airport_file
from skyledger.staging import airports, flights, gate, inspection, runs
from skyledger.staging.validation import SAMPLE_RECORDS
from skyledger.warehouse import layout, staged
from skyledger.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

_FILE_REPORTS = {
    "headers": inspection.audit_headers,
    "drift": inspection.date_drift,
    "preview": inspection.preview,
    "samples": inspection.samples,
    "bad-records": inspection.bad_records,
    "verdicts": lambda landing, files: flights.check_files(landing, files).results,
}
_ARGUMENTS = {
    "date": {"type": parse_folder_date, "help": "folder date, yyyy-mm-dd"},
    "dates": {
        "type": parse_folder_date,
        "nargs": "+",
        "help": "folder dates, yyyy-mm-dd",
    },
    "any_dates": {
        "type": parse_folder_date,
        "nargs": "*",
        "metavar": "date",
        "help": "folder dates, yyyy-mm-dd; without any, all folders",
    },
    "report": {"choices": sorted(_FILE_REPORTS), "help": "what to report on each file"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--landing": {"required": True, "help": "root folder of the landing zone"},
    "--prefix": {
        "default": DEFAULT_PREFIX,
        "help": "path of the dated folders within it",
    },
    "--airports": {"required": True, "help": "the airport directory CSV file"},
    "--zones": {"required": True, "help": "the time zone CSV file"},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild the facts from all staged rows",
    },
    "--snapshot": {
        "required": True,
        "help": "folder with the snapshot's Parquet tables",
    },
    "--show": {"type": int, "default": 100, "help": "how many files or rows to print"},
    "--output": {
        "help": "new folder for the whole result; without it, the first rows are shown"
    },
}
# Placeholder for the mutually exclusive --warehouse and --dry-run options.
_MODE = "mode"
_COMMANDS = {
    "load_airports": (_MODE, "--airports"),
    "merge_airports": ("--warehouse", "--airports"),
    "load_flights": ("dates", _MODE, "--landing", "--prefix", "--show"),
    "check_files": ("any_dates", "--landing", "--prefix", "--show"),
    "inspect": ("report", "any_dates", "--landing", "--prefix", "--show", "--output"),
    "pending": ("any_dates", "--warehouse", "--landing", "--prefix", "--show"),
    "quarantine": ("any_dates", "--warehouse", "--landing", "--prefix", "--show"),
    "check": ("date", "--warehouse", "--prefix"),
    "stage": ("date", "--warehouse", "--landing", "--prefix", "--airports"),
    "backfill": ("dates", "--warehouse", "--landing", "--prefix"),
    "detail": ("--warehouse", "--zones", "--full-refresh"),
    "marts": ("--warehouse",),
    "catch_up": ("--warehouse", "--zones"),
    "restate": ("--warehouse", "--airports"),
    "roll_back": ("--warehouse",),
    "refresh": (
        "dates",
        "--warehouse",
        "--landing",
        "--prefix",
        "--airports",
        "--zones",
    ),
    "serve": ("--warehouse",),
    "query": ("query", "--snapshot", "--show", "--output"),
}


def _require_status(expected_status: str, reports: Sequence) -> None:
    for report in reports:
        print(report)
    if any(report.status != expected_status for report in reports):
        raise JobFailed(f"not every folder ended as {expected_status}")


class Commands:
    """Subcommand handlers. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark, self.args = spark, args

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        args = self.args
        return args.warehouse and Warehouse(
            self.spark, args.warehouse, args.name, args.grain
        )

    @property
    def _landing(self) -> LandingZone:
        return LandingZone(self.spark, self.args.landing, self.args.prefix)

    @cached_property
    def _files(self) -> FlightFiles:
        dates = getattr(self.args, "dates", None) or self.args.any_dates
        return self._landing.files(*dates) if dates else self._landing.all_files()

    def _hand_over(self, df: DataFrame) -> None:
        if getattr(self.args, "output", None):
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.show, truncate=False)

    def load_airports(self) -> None:
        """Stage the airport directory, unless the table is already populated."""
        load_options = {"into": self._warehouse, "dry_run": self.args.dry_run}
        result = airports.load_airports(self.spark, self.args.airports, **load_options)
        print(result)
        if self.args.dry_run:
            airports.build_airport_rows(
                read_airport_file(self.spark, self.args.airports)
            ).show(5)
            result.profile.require_loadable()

    def merge_airports(self) -> None:
        """Merge a new version of the airport directory, preserving all keys."""
        merged_df = airports.merge_airports(self._warehouse, self.args.airports)
        merged_df.groupBy("change_kind").count().show()

    def load_flights(self) -> None:
        """Load each flight file in the given date folders exactly once."""
        if self.args.dry_run:
            self.check_files()
        else:
            report = flights.load_flights(
                self._landing, *self.args.dates, into=self._warehouse
            )
            print(dict(report.files))

    def check_files(self) -> None:
        """Show each source file's validation result, header and first records, raw and typed."""
        report = flights.check_files(self._landing, self._files)
        columns = ("outcome", "records", "reached", "sample_dates", "drifts", "message")
        self._hand_over(
            report.results.select("source_file", *columns).orderBy("source_file")
        )
        samples = inspection.samples(self._landing, self._files).orderBy(
            "source_file", "record_no"
        )
        samples.show(self.args.show * (SAMPLE_RECORDS + 1), truncate=False)
        print(dict(report.files))
        if failure := report.first_failure:
            raise FlightFileRejected(str(failure), report)

    def inspect(self) -> None:
        """Report on source files without loading them."""
        self._hand_over(_FILE_REPORTS[self.args.report](self._landing, self._files))

    def pending(self) -> None:
        """List the source files that have not been loaded yet."""
        pending_files = inspection.get_pending_files(
            self._files, self._warehouse.read(layout.LEDGER)
        )
        self._hand_over(pending_files.orderBy("source_file"))

    def quarantine(self) -> None:
        """Quarantine malformed records from source files and list their errors."""
        self._hand_over(
            inspection.quarantine_records(self._warehouse, self._landing, self._files)
        )

    def check(self) -> None:
        """Run the staging checks for a folder."""
        print(gate.check_folder(self._warehouse, self.args.date, self.args.prefix))

    def stage(self) -> None:
        """Run the staging layer for a folder: airports, flights and checks."""
        run = runs.run_staging(
            self._warehouse, self._landing, self.args.airports, self.args.date
        )
        _require_status("passed", [run])

    def backfill(self) -> None:
        """Load and validate a backlog of folders, stopping at the first failure."""
        _require_status(
            "done", runs.backfill(self._warehouse, self._landing, self.args.dates)
        )

    def detail(self) -> None:
        """Reload the time zones, update both facts by high-water mark, and test their keys."""
        warehouse = self._warehouse
        inputs = staged.read_committed_flights(warehouse), warehouse.read(
            layout.AIRPORTS
        )
        detail.run_detail_layer(
            warehouse, *inputs, self.args.zones, self.args.full_refresh
        )

    def marts(self) -> None:
        """Rebuild and publish both marts."""
        marts.run_mart_layer(self._warehouse)
        marts.published_summary(self._warehouse).show()

    def catch_up(self) -> None:
        """Apply all new loads to the facts and marts, including late-arriving rows."""
        detail.reload_zones(self._warehouse, self.args.zones)
        print(catch_up.catch_up(self._warehouse))

    def restate(self) -> None:
        """Merge a new version of the airport directory and restate the facts and marts."""
        flights_df = staged.read_committed_flights(self._warehouse)
        changes = restatement.restate_for_airports(
            self._warehouse, flights_df, self.args.airports
        )
        changes.groupBy("fact", "change_kind").count().show()

    def roll_back(self) -> None:
        """Roll back, in all layers, the files whose staged rows don't reconcile with the ledger."""
        print(f"{rollback.roll_back(self._warehouse)} files withdrawn")

    def refresh(self) -> None:
        """Run all layers, from source files to published marts."""
        source_paths = refresh.SourcePaths(
            self._landing, self.args.airports, self.args.zones
        )
        _require_status(
            "success", refresh.refresh(self._warehouse, source_paths, *self.args.dates)
        )

    def serve(self) -> None:
        """Copy both marts to the database named in spark.skyledger.serving.url."""
        marts.serve(self._warehouse, JdbcDatabase.of_session(self.spark))

    def query(self) -> None:
        """Run a query on a snapshot."""
        self._hand_over(QUERIES[self.args.query](self.spark, self.args.snapshot))


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--name", default="flights", help="prefix of the warehouse's schemas"
    )
    parser.add_argument(
        "--grain",
        choices=("day", "month"),
        default="day",
        help="partitions of a new warehouse",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, arguments in _COMMANDS.items():
        method = getattr(Commands, name)
        subparser = subparsers.add_parser(name.replace("_", "-"), help=method.__doc__)
        subparser.set_defaults(run=method)
        for argument in arguments:
            if argument == _MODE:
                mode_group = subparser.add_mutually_exclusive_group(required=True)
                mode_group.add_argument(
                    "--warehouse", help="load into the warehouse in this folder"
                )
                mode_group.add_argument(
                    "--dry-run", action="store_true", help="check, but store nothing"
                )
            else:
                subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        args.run(Commands(build_session(), args))
    except JobFailed as exc:
        log.error("%s", exc)
        return 1
    return 0
