"""Tests for the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest

from skyledger.catalog import QUERIES
from skyledger.operators import keys
from skyledger.plans.facts import performed_fact
from skyledger.snapshot import open_snapshot
from skyledger.staging import gate
from skyledger.staging.inspection import bad_records
from skyledger.staging.validation import to_typed_records
from skyledger.warehouse import ledger, staged
from tests.builders import make_flight_record


@pytest.fixture
def snapshot(spark, data_root):
    return open_snapshot(spark, str(data_root / "sf0.01"))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def extract_shuffle_keys(plan: str) -> list[str]:
    """Return the first key of each shuffle. A ``timezone`` shuffle only lists the lookup's time zones."""
    return re.findall(r"(?<!Broadcast)Exchange \w+\(?(\w*)", plan)


def test_flight_files_are_read_in_one_scan_without_a_shuffle(sender):
    sender.flights("2026-03-01/a", make_flight_record())
    sender.send("flights/2026-03-02/a.csv.gz", ["another,header"])
    plan = get_physical_plan(sender.landing.read(sender.landing.all_files()))
    records_plan, _, listing_plan = plan.partition("MapInArrow")
    assert (extract_shuffle_keys(records_plan), listing_plan.count("MapInArrow")) == (
        [],
        0,
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, sender):
    sender.flights("2026-03-01/a", make_flight_record())
    files = sender.landing.all_files()
    for df in (
        to_typed_records(sender.landing.read(files)),
        bad_records(sender.landing, files),
    ):
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "codegen"
        )
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000
        )


def test_field_mapping_and_casting_avoid_interpreted_transform(sender):
    sender.flights("2026-03-01/a", make_flight_record())
    typed_df = to_typed_records(sender.landing.read(sender.landing.all_files()))
    assert re.findall(r"transform\((?:array\()?(\w+)", get_physical_plan(typed_df)) == [
        "record_no"
    ]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: keys.anti_join_on_keys(df, df.where("id > 50000"), ["source_file"]),
        lambda df: keys.with_key_validity(df, ["source_file"]),
        lambda df: ledger.with_conflicts(df, df.where("id < 10")),
    ],
    ids=["upsert", "key_verdict", "ledger_conflicts"],
)
def test_large_table_joins_use_aqe_skew_handling(spark, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "50")
    skewed_df = session.range(60_000, numPartitions=4).selectExpr(
        "id",
        "'flow' AS flow_name",
        "if(id % 3 = 0, 'hot', string(id)) AS source_file",
        "'success' AS status",
    )
    joined_df = join(skewed_df)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_committed_rows_filtered_by_folder_date_use_partition_pruning(warehouse):
    filtered_df = gate.filter_by_folder_dates(
        staged.read_committed_flights(warehouse), [date(2026, 3, 1)], "flights"
    )
    partition_filters = re.search(
        r"PartitionFilters: \[(.*?)\]", get_physical_plan(filtered_df)
    )[1]
    assert "load_no" in partition_filters and "folder_date" in partition_filters


@pytest.mark.parametrize(
    "name",
    [
        "aircraft_turnarounds",
        "delay_propagation_chains",
        "fill_missing_timezones",
        "flight_corrections",
        "missed_connections",
        "staging_gate",
        "taxi_queue_congestion",
    ],
)
def test_plan_has_no_cartesian_nested_loop_or_python_operators(spark, snapshot, name):
    plan = get_physical_plan(QUERIES[name](spark, snapshot.folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan
    )


def test_missed_connections_shuffles_stops_once_before_duplicating_them(
    spark, snapshot
):
    plan = get_physical_plan(QUERIES["missed_connections"](spark, snapshot.folder))
    (shuffle,) = (
        line for line in plan.splitlines() if re.search("Exchange.*arrival_day", line)
    )
    assert "far_end" not in shuffle
    assert (
        "REPARTITION_BY_NUM" in shuffle
    ), "merged partitions would outgrow a task's memory"
