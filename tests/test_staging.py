"""Tests for loading and validating landing files. All malformed test data is synthetic."""

from __future__ import annotations

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.errors import (
    AirportFileRejected,
    FlightFileRejected,
    StagingValidationFailed,
)
from skyledger.operators.frames import create_local_df
from skyledger.sources.landing import FlightFiles
from skyledger.staging import queries
from skyledger.staging.airports import load_airports, merge_airports
from skyledger.staging.flights import (
    check_files,
    load_files,
    load_flights,
    prepare_load,
)
from skyledger.staging.gate import check_folder, build_gate_report
from skyledger.staging.runs import backfill, run_staging
from skyledger.warehouse import layout, ledger, staged
from skyledger.warehouse.layout import Warehouse
from tests.builders import (
    AIRPORT_HEADERS,
    make_airports_df,
    make_ledger_entry,
    make_csv_lines,
    flight,
    make_flight_csv_lines,
    make_flight_record,
    make_staged_flights_df,
    write_snapshot,
)
from tests.comparison import collect_row_counts

DAY, NEXT_DAY = "2026-03-01", "2026-03-02"
STAGED_FILE = flight()["source_file"]


def visible(warehouse, *columns):
    committed_df = staged.read_committed_flights(warehouse).orderBy("flight_raw_id")
    return [tuple(row) for row in committed_df.select(*columns).collect()]


def collect_ledger_rows(warehouse, *columns):
    return [
        tuple(row)
        for row in warehouse.read(layout.LEDGER)
        .orderBy("id")
        .select(*columns)
        .collect()
    ]


def collect_results_by_path(report, *columns):
    return [
        tuple(row)
        for row in report.results.orderBy("source_file").select(*columns).collect()
    ]


def test_folder_load_stops_at_first_invalid_file_and_resumes_after_fix(
    warehouse, sender
):
    sender.flights(
        f"{DAY}/a",
        make_flight_record(flightdate="2024-03-02", dest="a1"),
        make_flight_record(dest="a2"),
    )
    sender.flights(f"{DAY}/b", make_flight_record(), make_flight_record(distance="far"))
    sender.flights(f"{DAY}/c", make_flight_record(dest="c1"))
    with pytest.raises(
        FlightFileRejected, match="b.csv.gz: bad_number: record 2"
    ) as exc_info:
        load_flights(sender.landing, DAY, into=warehouse)
    assert exc_info.value.report.files == {"loaded": 1, "failed": 1, "not_reached": 1}
    assert collect_ledger_rows(warehouse, "status", "rows_loaded", "flight_dt") == [
        ("success", 2, date(2024, 3, 2)),
        ("error", 0, None),
    ]

    sender.flights(f"{DAY}/a", make_flight_record(dest="resent"))
    sender.flights(f"{DAY}/b", make_flight_record(dest="b1"))
    assert load_flights(sender.landing, DAY, into=warehouse).files == {
        "skipped": 1,
        "loaded": 2,
    }
    assert load_flights(sender.landing, DAY, into=warehouse).files == {"skipped": 3}
    assert visible(warehouse, "flight_raw_id", "dest_code") == [
        (1, "a1"),
        (2, "a2"),
        (3, "b1"),
        (4, "c1"),
    ]
    assert collect_ledger_rows(warehouse, "id") == [(1,), (2,), (3,), (4,)]


def test_rows_without_ledger_entry_are_never_visible(warehouse, sender):
    sender.flights(f"{DAY}/a", make_flight_record(dest="orphan"))
    sender.flights(f"{NEXT_DAY}/a")
    with prepare_load(warehouse, sender.landing, sender.landing.files(DAY)) as load:
        load.write_rows()
    assert warehouse.read(layout.STAGED_FLIGHTS).count() == 1

    with pytest.raises(FlightFileRejected, match="no_records"):
        load_flights(sender.landing, NEXT_DAY, into=warehouse)
    assert visible(warehouse, "dest_code") == []

    sender.flights(f"{NEXT_DAY}/a", make_flight_record(dest="other"))
    load_flights(sender.landing, NEXT_DAY, into=warehouse.reopened())
    assert collect_row_counts(
        warehouse.read(layout.STAGED_FLIGHTS).select("dest_code")
    ) == {("other",): 1}


def test_dry_run_validates_every_file_and_warns_on_date_drift(sender, caplog):
    sender.flights(f"{DAY}/b", make_flight_record())
    (sender.root / f"flights/{DAY}/a.csv.gz").touch()
    with pytest.raises(FlightFileRejected) as exc_info:
        load_flights(sender.landing, DAY, dry_run=True)
    results = collect_results_by_path(
        exc_info.value.report, "outcome", "fault", "reached"
    )
    assert results == [("failed", "missing_columns", True), ("checked", None, False)]
    assert (
        f"{DAY} start with dates other than their folder's: 2024-03-01" in caplog.text
    )


def test_corrupt_gzip_does_not_fail_other_files(warehouse, sender):
    for name in ("a", "cut off", "d"):
        sender.flights(
            f"{DAY}/{name}",
            *(make_flight_record(dest=f"{name}{n}") for n in range(500)),
        )
    folder = sender.root / "flights" / DAY
    (folder / "cut off.csv.gz").write_bytes(
        (folder / "cut off.csv.gz").read_bytes()[:-100]
    )
    (folder / "_plain.csv.gz").write_text("not gzip at all")
    files = sender.landing.files(DAY)
    report = load_files(warehouse, sender.landing, files, stop_folder_on_failure=False)
    assert collect_results_by_path(report, "fault") == [("bad_gzip",), (None,)] * 2
    assert collect_ledger_rows(warehouse, "rows_loaded") == [(0,), (500,)] * 2
    assert staged.read_committed_flights(warehouse).count() == 1000


def test_files_are_validated_by_content_not_name(warehouse, sender):
    sender.flights(f"{DAY}/export 06:00", make_flight_record(dest="é"))
    text = "\n".join(
        make_flight_csv_lines(
            *[make_flight_record()] * 5000, make_flight_record(dest="é")
        )
    )
    (sender.root / f"flights/{DAY}/latin.csv.gz").write_bytes(
        gzip.compress(text.encode("latin-1"))
    )
    report = load_files(warehouse, sender.landing, sender.landing.files(DAY))
    assert collect_results_by_path(report, "outcome", "fault") == [
        ("loaded", None),
        ("failed", "bad_encoding"),
    ]
    assert visible(warehouse, "dest_code") == [("é",)]


def test_storage_error_is_raised_and_not_recorded_as_file_failure(warehouse, sender):
    sender.flights(f"{DAY}/a", make_flight_record())
    listing_df = sender.landing.files(DAY).rows
    files = FlightFiles.of(
        listing_df.union(listing_df.withColumn("source_file", F.lit("gone")))
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        load_files(warehouse, sender.landing, files)
    assert collect_ledger_rows(warehouse, "id") == []


def test_spark_job_count_is_independent_of_corrupt_file_count(spark, sender):
    def count_jobs(num_corrupt):
        for i in range(num_corrupt):
            (sender.root / f"flights/{DAY}/{i}.csv.gz").write_text("not gzip at all")
        files = sender.landing.files(DAY)
        job_group = f"with {num_corrupt} damaged files"
        spark.sparkContext.setJobGroup(job_group, job_group)
        assert check_files(sender.landing, files).files == {
            "checked": 1,
            "failed": num_corrupt,
        }
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    sender.flights(f"{DAY}/a", make_flight_record())
    assert count_jobs(1) == count_jobs(30)


def test_ids_are_contiguous_across_folders_despite_failures(warehouse, sender):
    sender.flights(f"{DAY}/a", make_flight_record(), make_flight_record())
    sender.flights(f"{DAY}/b")
    sender.flights(f"{DAY}/c", make_flight_record())
    sender.flights(
        f"{NEXT_DAY}/a",
        make_flight_record(),
        make_flight_record(),
        make_flight_record(),
    )
    load_files(warehouse, sender.landing, sender.landing.all_files())
    assert collect_ledger_rows(warehouse, "id", "status", "last_raw_id") == [
        (1, "success", 2),
        (2, "error", None),
        (3, "success", 5),
    ]
    assert visible(warehouse, "flight_raw_id", "record_no") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_applications_with_separate_catalogs_can_alternate_loads(
    spark, warehouse, sender
):
    other = Warehouse(spark, warehouse.root.location, f"{warehouse.name}_other")
    for name, target in zip("abc", (warehouse, other, warehouse)):
        sender.flights(f"{DAY}/{name}", make_flight_record(dest=name))
        assert load_flights(sender.landing, DAY, into=target).files["loaded"] == 1
    assert visible(other.reopened(), "flight_raw_id", "dest_code") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_load_requires_exactly_one_mode(spark, warehouse, sender):
    for mode_kwargs in ({}, {"into": warehouse, "dry_run": True}):
        with pytest.raises(ValueError, match="exactly one mode"):
            load_flights(sender.landing, DAY, **mode_kwargs)
        with pytest.raises(ValueError, match="exactly one mode"):
            load_airports(spark, "airports.csv", **mode_kwargs)


def test_airports_load_once_and_updates_are_merged(spark, warehouse, sender, caplog):
    assert (
        load_airports(spark, sender.airports("AAA", "BBB"), into=warehouse).outcome
        == "loaded"
    )
    assert "no timezone column" in caplog.text
    updated_path = sender.airports("AAA", "XXX", "CCC")
    assert load_airports(spark, updated_path, into=warehouse).outcome == "skipped"
    for expected_kinds in (["unchanged", "changed", "added"], ["unchanged"] * 3):
        merged_rows = (
            merge_airports(warehouse, updated_path).orderBy("airport_dk").collect()
        )
        assert [row.change_kind for row in merged_rows] == expected_kinds
    airports_df = warehouse.read(layout.AIRPORTS).select("airport_dk", "iata_code")
    assert sorted(airports_df.collect()) == [(1, "AAA"), (2, "XXX"), (3, "CCC")]


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (
            make_csv_lines(["ID", *AIRPORT_HEADERS[1:-1]], [{"id": 1}]),
            "lacks id,keywords",
        ),
        (
            make_csv_lines(AIRPORT_HEADERS, [{"id": 1}, {"latitude_deg": "1e4"}]),
            "1 airport records",
        ),
    ],
)
def test_invalid_airport_file_loads_no_rows_and_aborts_run(
    spark, warehouse, sender, tmp_path, lines, message
):
    path = sender.send("airports.csv", lines)
    with pytest.raises(AirportFileRejected, match=message):
        load_airports(spark, path, into=warehouse)
    assert run_staging(warehouse, sender.landing, path, DAY).status == "airports_failed"
    assert warehouse.read(layout.AIRPORTS).isEmpty()

    airport_lines = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines)
    ]
    snapshot = write_snapshot(
        tmp_path, airport_lines=airport_lines, airports=[{"airport_dk": 1}]
    )
    assert queries.airport_directory_merge(spark, snapshot).isEmpty()


@pytest.mark.parametrize(
    ("codes", "flights", "attempts", "verdict"),
    [
        ([], [flight()], [{}], "no_airports"),
        ([None], [flight()], [{}], "no_iata_codes"),
        (["AAA"], [], [{}], "no_rows"),
        (["AAA"], [flight(flight_dt=None)], [], "null_flight_dt"),
        (
            ["AAA"],
            [flight()],
            [{"status": "error"}, {"flow_name": "other"}],
            "no_success",
        ),
        (["AAA"], [flight()], [{}, {}], "many_successes"),
        (["AAA"], [flight()], [{"rows_loaded": 2}], "count_mismatch"),
        (["AAA"], [flight()], [{"error_message": ""}], "error_message"),
        (
            ["AAA"],
            [flight()],
            [{"status": "error", "error_message": "x"}, {}],
            "passed",
        ),
    ],
)
def test_quality_gate_reports_expected_verdict_for_each_check(
    spark, codes, flights, attempts, verdict
):
    ledger_entries = [
        make_ledger_entry(n, STAGED_FILE, **overrides)
        for n, overrides in enumerate(attempts)
    ]
    (folder_result,) = build_gate_report(
        make_staged_flights_df(spark, flights),
        make_airports_df(spark, *codes),
        create_local_df(spark, ledger_entries, schemas.LEDGER_SCHEMA),
    ).collect()
    assert folder_result.verdict == verdict


def test_quality_gate_raises_on_failed_checks_but_only_warns_on_unknown_codes(
    warehouse, sender, caplog
):
    sender.flights(
        f"{DAY}/a",
        make_flight_record(),
        make_flight_record(dest="CCC"),
        make_flight_record(dest=""),
    )
    run = run_staging(warehouse, sender.landing, sender.airports("AAA"), DAY)
    assert (run.status, run.missing_origins, run.missing_dests) == ("passed", 0, 2)
    assert "2 destinations that the directory lacks" in caplog.text
    for day, prefix in ((NEXT_DAY, "flights"), (DAY, "elsewhere")):
        with pytest.raises(StagingValidationFailed, match="no_rows"):
            check_folder(warehouse, day, prefix)


def test_backfill_continues_id_sequence_and_stops_on_quality_gate_failure(
    spark, warehouse, sender
):
    flight_without_ledger_entry = flight(
        flight_raw_id=70, source_file=f"flights/{NEXT_DAY}/old.csv.gz", dest_code="old"
    )
    staged.import_flights(
        warehouse, make_staged_flights_df(spark, [flight_without_ledger_entry])
    )
    warehouse.table(layout.AIRPORTS).replace(make_airports_df(spark, "AAA"))
    days = [DAY, NEXT_DAY, "2026-03-03"]
    for day in days:
        sender.flights(f"{day}/a", make_flight_record(dest=day))
    for expected_files_loaded in ([1, 1, 0], [0, 0, 0]):
        steps = backfill(warehouse, sender.landing, days[::-1])
        assert [step.status for step in steps] == ["done", "gate_failed", "not_run"]
        assert [step.files_loaded for step in steps] == expected_files_loaded
        assert visible(warehouse, "flight_raw_id", "dest_code") == [
            (70, "old"),
            (71, DAY),
            (72, NEXT_DAY),
        ]


def test_ledger_rejects_duplicate_success_even_with_lower_id(spark, warehouse):
    def append_and_get_conflicts(*entries):
        result_df = ledger.append_unique(
            warehouse, create_local_df(spark, entries, schemas.LEDGER_SCHEMA)
        )
        return dict(result_df.select("id", "conflicts_with").collect())

    assert append_and_get_conflicts(
        make_ledger_entry(5, "a"), make_ledger_entry(6, "a"), make_ledger_entry(7, None)
    ) == {5: None, 6: 5, 7: None}
    assert append_and_get_conflicts(
        make_ledger_entry(1, "a"),
        make_ledger_entry(2, "a", "error"),
        make_ledger_entry(3, None),
    ) == {1: 5, 2: None, 3: None}
    assert collect_ledger_rows(warehouse, "id") == [(2,), (3,), (5,), (7,)]
