"""Tests that streaming jobs are idempotent on batch retry and handle out-of-order data."""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from skyledger import schemas
from skyledger.errors import JobFailed
from skyledger.operators import sizing
from skyledger.operators.frames import create_local_df
from skyledger.snapshot import open_snapshot
from skyledger.specifications import get_query_sql
from skyledger.streaming import (
    cancellations,
    confirmations,
    days,
    duties,
    files,
    queries,
    replay,
)
from skyledger.streaming.sinks import is_batch_committed, aggregate_batch
from skyledger.warehouse import staged
from skyledger.warehouse.tables import TableSpec
from tests.awkward import write_edge_case_snapshot
from tests.builders import (
    LOADED_AT,
    make_ledger_entry,
    flight,
    make_flight_record,
    make_staged_flights_df,
    make_timezones_df,
)
from tests.comparison import assert_same_rows, collect_row_counts, run_sql
from tests.executions import executed_plans, find_operator_details


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("streamed"), seed=2)


@pytest.fixture
def crashes(monkeypatch):
    """Fail each micro-batch once, after its writes but before Spark commits it to the checkpoint."""
    failed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_drain = replay.drain

    def crashing_foreach_batch(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("power cut")

        return original_foreach_batch(writer, write_and_crash)

    def drain_and_restart(writer):
        with pytest.raises(StreamingQueryException, match="power cut"):
            original_drain(writer)
        original_drain(writer)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
    monkeypatch.setattr(replay, "drain", drain_and_restart)
    monkeypatch.setattr(queries, "drain", drain_and_restart)
    return failed_batch_ids


def test_late_rows_are_routed_exactly_once_regardless_of_batch_boundaries(
    spark, snapshot, warehouse, crashes
):
    flights_df = open_snapshot(spark, snapshot).flights
    replay.replay(
        lambda stream_df: days.count_flight_days(warehouse, stream_df),
        flights_df,
        waves=4,
    )
    expected = run_sql(get_query_sql(queries.stream_close_flight_days), snapshot)
    assert_same_rows(days.read_daily_flight_counts(warehouse).toArrow(), expected)
    late_ids = [
        row.flight_raw_id for row in warehouse.read(days.LATE_FLIGHTS).collect()
    ]
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(expected["late_rows"].to_pylist())
        > 0
    )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(spark, warehouse):
    table = warehouse.table(TableSpec("dds", "days", "day date", dated_by="day"))
    table.rewrite(spark.sql("SELECT DATE '2024-03-01' AS day"), [], progress=5)
    assert (is_batch_committed(table, 5), is_batch_committed(table, 6)) == (True, False)
    with pytest.raises(JobFailed, match="ahead of its stream"):
        is_batch_committed(table, 0)


def test_hidden_and_empty_files_are_discovered_when_alone_in_folder(warehouse, sender):
    replay.drain(files.stage_incoming_files(warehouse, sender.landing))
    for day, name in enumerate(["_b", ".d", "_late/c"], 1):
        sender.flights(f"2026-03-0{day}/{name}", make_flight_record(dest=name))
    (sender.root / "flights/2026-03-04").mkdir()
    (sender.root / "flights/2026-03-04/empty.csv.gz").touch()
    replay.drain(files.stage_incoming_files(warehouse, sender.landing))
    assert set(
        collect_row_counts(staged.read_committed_flights(warehouse).select("dest_code"))
    ) == {("_b",), (".d",), ("_late/c",)}
    assert collect_row_counts(
        files.summarize_staged_files(warehouse).select("fault")
    ) == {(None,): 3, ("missing_columns",): 1}


def late(**overrides):
    return flight(loaded_at=LOADED_AT + timedelta(days=30), **overrides)


def test_late_arriving_flight_merges_duty_periods_without_rewriting_other_days(
    spark, warehouse
):
    rows = [
        flight(flight_dt=date(2024, 3, 1), scheduled_dep_tm="1700"),
        flight(flight_dt=date(2024, 3, 2), scheduled_dep_tm="0500"),
        flight(flight_dt=date(2024, 3, 2), scheduled_dep_tm="2300", tail_num="N2"),
        flight(flight_dt=date(2024, 3, 9)),
        late(flight_dt=date(2024, 3, 1), scheduled_dep_tm="2300"),
    ]
    job = partial(duties.maintain_duty_periods, warehouse, make_timezones_df(spark))
    replay.replay(job, make_staged_flights_df(spark, rows), waves=2)
    is_rewritten = "contains(input_file_name(), 'slot=1')"
    duty_periods_df = warehouse.read(duties.DUTY_PERIODS).selectExpr(
        "tail_num", f"day({duties.DUTY_PERIODS.dated_by})", "flights", is_rewritten
    )
    assert set(collect_row_counts(duty_periods_df)) == {
        ("N1", 2, 3, True),
        ("N2", 2, 1, True),
        ("N1", 9, 1, False),
    }


def test_late_cancellations_trigger_alert_across_midnight_without_state_store(
    spark, warehouse
):
    after_midnight = {
        "flight_dt": date(2024, 3, 2),
        "scheduled_dep_tm": "0030",
        "cancelled": True,
    }
    rows = [
        flight(scheduled_dep_tm="2230", cancelled=True),
        *[late(**after_midnight)] * 2,
    ]
    job = partial(
        cancellations.watch_cancellation_bursts, warehouse, make_timezones_df(spark)
    )
    replay.replay(job, make_staged_flights_df(spark, rows), waves=2)
    periods = (
        warehouse.read(cancellations.CANCELLATION_PERIODS)
        .orderBy("period_start")
        .collect()
    )
    assert [(row.cancelled_flights, row.alert) for row in periods] == [
        (1, False),
        (1, False),
        (3, True),
        (2, False),
        (2, False),
    ]
    assert "state" not in warehouse.root.names("streams/cancellation_periods")


def test_duty_sessionization_runs_once_per_batch(spark, warehouse):
    job = partial(duties.maintain_duty_periods, warehouse, make_timezones_df(spark))
    with executed_plans(spark) as plans:
        replay.replay(
            job,
            make_staged_flights_df(spark, [flight(), late(scheduled_dep_tm="1100")]),
            waves=2,
        )
    assert sum(bool(find_operator_details([plan], "Window")) for plan in plans) == 2
    assert collect_row_counts(
        warehouse.read(duties.DUTY_PERIODS).select("flights")
    ) == {(2,): 1}


def replay_and_assert_narrow_sorts(spark, job, *input_dfs):
    with executed_plans(spark) as plans:
        replay.replay(job, *input_dfs)
    sorts = find_operator_details(plans, "Sort")
    assert sorts and not [
        sort for sort in sorts if "wheels_on_tm" in sort or "updated_at" in sort
    ]


def test_daily_counts_do_not_sort_full_input_rows(spark, warehouse):
    job = partial(days.count_flight_days, warehouse)
    replay_and_assert_narrow_sorts(
        spark, job, make_staged_flights_df(spark, [flight(), late()])
    )
    assert collect_row_counts(
        days.read_daily_flight_counts(warehouse).select("flights")
    ) == {(2,): 1}
    assert (
        warehouse.table(days.DAY_COUNTS).progress == 1
    ), "an empty wave makes no batch"


def test_standing_cancellations_do_not_sort_full_input_rows(spark, warehouse):
    job = partial(cancellations.maintain_standing_cancellations, warehouse)
    replay_and_assert_narrow_sorts(
        spark, job, make_staged_flights_df(spark, [flight(cancelled=True)] * 2)
    )
    cancellations_df = warehouse.read(cancellations.STANDING_CANCELLATIONS)
    assert collect_row_counts(cancellations_df.select("flight_raw_id", "reports")) == {
        (2, 2): 1
    }


def test_burst_detection_does_not_sort_full_input_rows(spark, warehouse):
    job = partial(
        cancellations.watch_cancellation_bursts, warehouse, make_timezones_df(spark)
    )
    replay_and_assert_narrow_sorts(
        spark, job, make_staged_flights_df(spark, [flight(cancelled=True)] * 3)
    )
    assert collect_row_counts(
        warehouse.read(cancellations.CANCELLATION_PERIODS).select("alert")
    ) == {(True,): 3}


def test_load_confirmation_does_not_sort_full_flight_or_ledger_rows(spark, warehouse):
    job = partial(confirmations.confirm_loads, warehouse)
    ledger_entries = [
        make_ledger_entry(1, flight()["source_file"], rows_loaded=2),
        make_ledger_entry(2, "other", "error"),
    ]
    input_dfs = make_staged_flights_df(spark, [flight()] * 2), create_local_df(
        spark, ledger_entries, schemas.LEDGER_SCHEMA
    )
    replay_and_assert_narrow_sorts(spark, job, *input_dfs)
    assert collect_row_counts(
        warehouse.read(confirmations.LOAD_CONFIRMATIONS).select("verdict")
    ) == {("confirmed",): 1}


def get_shuffle_partition_counts(plans, key):
    """Return the partition counts of the shuffles that hash-partition on the given key."""
    pattern = rf"hashpartitioning\(.*\b{key}#.*, (\d+)\)"
    return {
        int(count)
        for exchange in find_operator_details(plans, "Exchange")
        for count in re.findall(pattern, exchange)
    }


def test_merge_shuffle_partitions_scale_with_stored_counts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    origins = [
        {"origin_code": f"A{n}", "cancelled": True} for n in range(2 * num_partitions)
    ]
    rows = [
        make_flight(**origin) for make_flight in (flight, late) for origin in origins
    ]
    job = partial(
        cancellations.watch_cancellation_bursts, warehouse, make_timezones_df(spark)
    )
    with executed_plans(spark) as plans:
        replay.replay(job, make_staged_flights_df(spark, rows), waves=2)
    assert {num_partitions, 2 * num_partitions} <= get_shuffle_partition_counts(
        plans, "hour_no"
    )
    periods_df = warehouse.read(cancellations.CANCELLATION_PERIODS)
    assert collect_row_counts(periods_df.select("cancelled_flights")) == {
        (2,): 3 * len(origins)
    }


def find_first_materializing_operators(plans):
    """Return the first sort, shuffle or aggregate operator after each micro-batch scan.

    Plans with a global aggregate are skipped, since a plain count neither buffers nor
    shuffles the input rows.
    """
    pattern = r"\) Scan ExistingRDD.*?\n\(\d+\) (Sort|Exchange|\w+Aggregate)\b"
    keyed_plans = (plan for plan in plans if "Keys: []" not in plan)
    return {
        operator
        for plan in keyed_plans
        for operator in re.findall(pattern, plan, re.DOTALL)
    }


def test_reports_are_shuffled_into_partitions_sized_by_row_count_before_sorting(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    rows = [
        flight(carrier_flight_number=str(flight_number), cancelled=cancelled)
        for cancelled in (True, False, True)
        for flight_number in range(num_partitions)
    ]
    job = partial(cancellations.maintain_standing_cancellations, warehouse)
    with executed_plans(spark) as plans:
        replay.replay(job, make_staged_flights_df(spark, rows))
    assert find_first_materializing_operators(plans) == {"Exchange"}
    assert num_partitions in get_shuffle_partition_counts(
        plans, "carrier_flight_number"
    )
    cancellations_df = warehouse.read(cancellations.STANDING_CANCELLATIONS)
    assert collect_row_counts(cancellations_df.select("reports")) == {
        (3,): num_partitions
    }


def test_hot_key_partial_aggregates_are_balanced_and_sum_to_total(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    skewed_df = spark.range(10_000, numPartitions=1).selectExpr("'hot' AS key", "id")
    partial_counts = [
        row.size
        for row in aggregate_batch(skewed_df, ["key"], {"size": "count(*)"}).collect()
    ]
    assert sum(partial_counts) == 10_000 and max(partial_counts) < 600


def test_staged_rows_are_aggregated_per_load_before_sorting(spark, warehouse):
    job = partial(confirmations.confirm_loads, warehouse)
    ledger_entries = [
        make_ledger_entry(n, flight()["source_file"], rows_loaded=n) for n in (7, 3)
    ]
    input_dfs = make_staged_flights_df(spark, [flight()] * 3), create_local_df(
        spark, ledger_entries, schemas.LEDGER_SCHEMA
    )
    with executed_plans(spark) as plans:
        replay.replay(job, *input_dfs)
    assert find_first_materializing_operators(plans) == {"HashAggregate"}
    confirmations_df = warehouse.read(confirmations.LOAD_CONFIRMATIONS).drop(
        "source_file", "loaded_at"
    )
    assert collect_row_counts(confirmations_df) == {(3, 2, 3, 3, "many_successes"): 1}
