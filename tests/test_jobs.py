"""Tests for the layers downstream of staging, run through their entry points and the CLI."""

from __future__ import annotations
from datetime import date

import pytest

from skyledger import cli
from skyledger.catalog import QUERIES
from skyledger.errors import JobFailed
from skyledger.jobs import detail
from skyledger.jobs.catch_up import catch_up
from skyledger.jobs.refresh import SourcePaths, refresh
from skyledger.jobs.restatement import restate_for_airports
from skyledger.jobs.rollback import roll_back
from skyledger.jobs.serving import JdbcDatabase
from skyledger.plans.facts import FactInputs
from skyledger.staging.airports import load_airports
from skyledger.staging.flights import load_flights, prepare_load
from skyledger.warehouse import layout, ledger, staged
from tests.builders import (
    make_airports_df,
    flight,
    make_flight_record,
    make_staged_flights_df,
    make_timezones_df,
)
from tests.comparison import collect_row_counts
from tests.executions import executed_plans, find_operator_details


def test_fact_with_only_null_timestamps_accepts_no_new_flights(spark, warehouse):
    for flights in (
        [flight(scheduled_dep_tm=None)],
        [flight(flight_dt=date(2030, 1, 1))],
    ):
        inputs = FactInputs(
            make_staged_flights_df(spark, flights),
            make_airports_df(spark),
            make_timezones_df(spark),
        )
        detail.update_fact(warehouse, detail.PERFORMED, inputs)
    assert collect_row_counts(
        warehouse.read(layout.PERFORMED).select("flight_dttm_local")
    ) == {(None,): 1}


def test_extreme_delay_does_not_break_later_runs(spark, warehouse):
    flights_df = make_staged_flights_df(
        spark, [flight(dep_delay_min=delay) for delay in (9e9, -9e9, 0)]
    )
    inputs = FactInputs(
        flights_df, make_airports_df(spark, "AAA"), make_timezones_df(spark)
    )
    detail.update_fact(warehouse, detail.PERFORMED, inputs)
    detail.update_fact(warehouse, detail.PERFORMED, inputs)
    table = warehouse.table(layout.PERFORMED)
    table.upsert(detail.PERFORMED.rows(inputs), detail.PERFORMED.key)
    assert table.read().count() == 3


def test_fact_update_is_idempotent_with_far_future_sentinel_date(spark, warehouse):
    flights_df = make_staged_flights_df(
        spark, [flight(), flight(flight_dt=date(9999, 12, 31))]
    )
    inputs = FactInputs(flights_df, make_airports_df(spark), make_timezones_df(spark))
    for _ in range(2):
        detail.update_fact(warehouse, detail.PERFORMED, inputs)
    assert warehouse.read(layout.PERFORMED).count() == 2


def test_restatement_updates_only_flights_of_changed_airports(spark, warehouse, sender):
    load_airports(spark, sender.airports("AAA", "BBB"), into=warehouse)
    sender.flights(
        "2026-03-01/a",
        make_flight_record(),
        make_flight_record(origin="CCC"),
        make_flight_record(flightdate="2024-03-02"),
    )
    load_flights(sender.landing, "2026-03-01", into=warehouse)
    catch_up(warehouse)
    unaffected = collect_row_counts(
        warehouse.read(layout.PERFORMED).where("flight_raw_id <> 2")
    )

    def restate():
        airports_path = sender.airports("AAA", "BBB", "CCC")
        changes_df = restate_for_airports(
            warehouse, staged.read_committed_flights(warehouse), airports_path
        )
        return set(
            collect_row_counts(
                changes_df.select("flight_raw_id", "origin_airport_dk", "change_kind")
            )
        )

    assert restate() == {(2, None, "removed"), (2, 3, "added")}
    assert restate() == set()
    assert (
        collect_row_counts(warehouse.read(layout.PERFORMED).where("flight_raw_id <> 2"))
        == unaffected
    )
    assert collect_row_counts(
        warehouse.read(layout.DELAYS).select("origin_airport_dk")
    ) == {(1,): 2, (3,): 1}


def test_release_replaces_serving_table_atomically(spark, monkeypatch):
    with pytest.raises(ValueError, match="spark.skyledger.serving.url"):
        JdbcDatabase.of_session(spark)
    database = JdbcDatabase.of_session(spark, allow_embedded=True)
    for row_count in (3, 1, 2):
        database.release("numbers", spark.range(row_count))
        assert database.read("numbers", "id", range(8)).count() == row_count

    miscounted_df = spark.range(5)
    monkeypatch.setattr(miscounted_df, "count", lambda: 4)
    with pytest.raises(JobFailed, match="exactly 4 rows"):
        database.release("numbers", miscounted_df)
    assert database.read("numbers", "id", range(8)).count() == 2


def test_cli_file_commands_report_source_files_and_records(warehouse, sender, capsys):
    sender.flights("2026-03-01/a", make_flight_record(distance="1e2"))
    sender.flights("2026-03-02/b", make_flight_record(distance="far"))
    landing_args = ("--landing", str(sender.root))

    def run_cli(expected_exit_code, *arguments):
        assert (
            cli.main(["--name", warehouse.name, *arguments, *landing_args])
            == expected_exit_code
        )
        return capsys.readouterr().out

    check_output = run_cli(1, "check-files")
    for expected_text in (
        "bad_number: record 1",
        "flightdate,reporting_airline",
        ",1e2,",
        "100.00",
    ):
        assert expected_text in check_output
    assert "2024-03-01" in run_cli(0, "inspect", "drift", "2026-03-01")
    warehouse_args = ("--warehouse", warehouse.root.location)
    assert "a.csv.gz" in run_cli(0, "pending", *warehouse_args)
    assert "far" in run_cli(0, "quarantine", *warehouse_args)


@pytest.mark.parametrize(
    "arguments",
    [
        "load-flights 2026-03-01 --landing in --dry-run --warehouse w",
        "check 2026-3-1 --warehouse w",
    ],
)
def test_cli_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_queries_read_only_committed_rows_from_live_warehouse(spark, warehouse, sender):
    sender.flights("2026-03-01/a", make_flight_record(), make_flight_record())
    sender.flights("2026-03-02/a", make_flight_record())
    load_flights(sender.landing, "2026-03-01", into=warehouse)
    with prepare_load(
        warehouse, sender.landing, sender.landing.files("2026-03-02")
    ) as uncommitted_load:
        uncommitted_load.write_rows()
    (file_row,) = QUERIES["reconcile_ledger"](spark, warehouse.root.location).collect()
    assert (file_row.staged_rows, file_row.verdict) == (2, "ok")
    with pytest.raises(ValueError, match="landing zone"):
        QUERIES["preview_flight_files"](spark, warehouse.root.location)


def test_cli_writes_query_result_to_parquet(spark, data_root, tmp_path):
    snapshot_path = str(data_root / "sf0.001")
    output_path = str(tmp_path / "routes")
    assert (
        cli.main(
            [
                "query",
                "top_routes",
                "--snapshot",
                snapshot_path,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10


def test_import_flights_rebalances_by_folder_date_before_writing(spark, warehouse):
    flights_df = make_staged_flights_df(
        spark, [flight(), flight(), flight(source_file="by hand")]
    )
    with executed_plans(spark) as plans:
        staged.import_flights(warehouse, flights_df)
    assert any(
        "folder_date" in exchange and "REBALANCE" in exchange
        for exchange in find_operator_details(plans, "Exchange")
    )
    imported_df = staged.read_committed_flights(warehouse)
    assert collect_row_counts(imported_df.select("folder_date")) == {
        (date(2026, 1, 5),): 2,
        (None,): 1,
    }
