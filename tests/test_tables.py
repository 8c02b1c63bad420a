from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from skyledger.operators.frames import create_local_df
from skyledger.operators.sizing import BROADCAST_LIMIT_SETTING
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import DatedTable, TableSpec
from tests.comparison import collect_row_counts
from tests.executions import executed_plans, find_operator_details

SPEC = TableSpec("dds", "things", "day date, key string, version int", dated_by="day")
KEY = ["day", "key"]
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
INITIAL_ROWS = [(MONDAY, "a", 1), (TUESDAY, "a", 1), (TUESDAY, "b", 1), (None, "c", 1)]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def make_table_df(spark, *rows):
    return create_local_df(
        spark, [dict(zip(("day", "key", "version"), row)) for row in rows], SPEC.schema
    )


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.replace(make_table_df(spark, *INITIAL_ROWS))
    return table


def test_new_table_has_schema_and_empty_replace_marks_it_built(spark, warehouse):
    table = warehouse.table(SPEC)
    assert table.read().dtypes == [
        ("day", "date"),
        ("key", "string"),
        ("version", "int"),
    ]
    assert not table.is_built
    table.replace(make_table_df(spark))
    assert table.is_built


def test_replace_overwrites_all_existing_rows(spark, table):
    for version in (2, 3):
        table.replace(make_table_df(spark, (MONDAY, "z", version)))
        assert collect_row_counts(table.read()) == {(MONDAY, "z", version): 1}


def test_upsert_replaces_by_key_without_rewriting_other_partitions(spark, table):
    monday_files = collect_row_counts(
        table.read([MONDAY]).selectExpr("input_file_name()")
    )
    table.upsert(
        make_table_df(spark, (TUESDAY, "a", 2), (TUESDAY, "a", 2), (None, "c", 2)), KEY
    )
    assert collect_row_counts(table.read()) == {
        (MONDAY, "a", 1): 1,
        (TUESDAY, "a", 2): 2,
        (TUESDAY, "b", 1): 1,
        (None, "c", 1): 1,
        (None, "c", 2): 1,
    }
    assert (
        collect_row_counts(table.read([MONDAY]).selectExpr("input_file_name()"))
        == monday_files
    )


def test_rewrite_can_clear_partitions(table):
    periods = [MONDAY, TUESDAY, None]
    table.rewrite(table.read(periods).where("key = 'b'"), periods)
    assert collect_row_counts(table.read()) == {(TUESDAY, "b", 1): 1}


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = spark.range(2).selectExpr(
        "DATE '2024-03-05' AS day",
        "if(id = 1, raise_error('disk full'), 'a') AS key",
        "2 AS version",
    )
    with pytest.raises(Exception, match="disk full"):
        (
            table.replace(failing_df)
            if write == "replace"
            else table.upsert(failing_df, KEY)
        )
    assert set(collect_row_counts(table.read())) == set(INITIAL_ROWS)


@pytest.mark.parametrize(("fatal_step", "version"), [("_commit", 1), ("_show", 2)])
def test_upsert_is_atomic_on_crash(
    spark, warehouse, table, monkeypatch, fatal_step, version
):
    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, fatal_step, simulate_crash)
        table.upsert(make_table_df(spark, (MONDAY, "a", 2), (TUESDAY, "a", 2)), KEY)

    table = warehouse.reopened().table(SPEC)
    expected = dict.fromkeys(
        [(MONDAY, "a", version), (TUESDAY, "a", version), *INITIAL_ROWS[2:]], 1
    )
    assert (
        collect_row_counts(table.read())
        == collect_row_counts(spark.table(table.name))
        == expected
    )
    table.upsert(make_table_df(spark, (TUESDAY, "a", 3)), KEY)
    assert collect_row_counts(table.read([TUESDAY])) == {
        (TUESDAY, "a", 3): 1,
        (TUESDAY, "b", 1): 1,
    }


def test_truncated_state_file_is_ignored(spark, warehouse, table):
    table.upsert(make_table_df(spark, (TUESDAY, "a", 2)), KEY)
    table.folder.write_text("_state_0", table.folder.read_text("_state_0")[:-5])
    assert set(collect_row_counts(warehouse.reopened().read(SPEC))) == set(INITIAL_ROWS)


def test_upsert_writes_each_row_of_affected_partitions_once(spark, table):
    table.upsert(make_table_df(spark, (TUESDAY, "a", 2)), KEY)
    all_versions_df = spark.read.parquet(
        table.folder.location, recursiveFileLookup=True
    )
    assert collect_row_counts(all_versions_df) == Counter(
        [*INITIAL_ROWS, (TUESDAY, "a", 2), (TUESDAY, "b", 1)]
    )


def test_multi_task_append_is_atomic(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Warehouse.scratch(session).table(TableSpec("meta", "numbers", "id bigint"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.folder, "rename", lambda *_: 1 / 0)
        table.append(session.range(100))
    table.refresh()
    assert table.read().isEmpty()
    table.append(session.range(100))
    assert table.read().count() == 100 and len(table.read().inputFiles()) > 1


def test_skewed_date_partition_is_written_by_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    table = Warehouse.scratch(session).table(SPEC)
    skewed_df = session.range(40_000, numPartitions=4).selectExpr(
        "DATE '2024-03-04' + int(id % 1000 = 0) AS day",
        "string(id) AS key",
        "1 AS version",
    )
    table.replace(skewed_df)
    file_dates_df = (
        table.read().selectExpr("day", "input_file_name()").distinct().select("day")
    )
    assert collect_row_counts(file_dates_df) == {(MONDAY,): 4, (TUESDAY,): 1}


def test_warehouse_is_restored_from_files_alone(spark, warehouse, table):
    restored = Warehouse(
        spark, warehouse.root.location, f"{warehouse.name}_copy", grain="month"
    )
    assert restored.grain == "day"
    assert set(collect_row_counts(restored.read(SPEC))) == set(INITIAL_ROWS)


def test_rejects_table_already_registered_at_another_location(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="already exists elsewhere"):
        Warehouse(spark, str(tmp_path), warehouse.name).table(SPEC)
    assert table.read().count() == len(INITIAL_ROWS)


def test_monthly_partitions_with_special_characters_in_path(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path / "it's a house"), "odd_name", grain="month"
    ).table(SPEC)
    table.replace(make_table_df(spark, *INITIAL_ROWS))
    table.upsert(make_table_df(spark, (MONDAY, "a", 2)), KEY)
    assert set(collect_row_counts(table.read())) == {
        (MONDAY, "a", 2),
        *INITIAL_ROWS[1:],
    }
    march = date(2024, 3, 1)
    assert table.periods() == {march, None}
    assert [table.neighbour(march, offset) for offset in (-1, 1)] == [
        date(2024, 2, 1),
        date(2024, 4, 1),
    ]


def test_upsert_broadcasts_small_late_key_set_regardless_of_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    table = Warehouse.scratch(session).table(SPEC)
    table.replace(make_table_df(session, *INITIAL_ROWS))
    batch = [
        (MONDAY, "a", 2),
        *((date(2024, 3, 6), str(key), 2) for key in range(2000)),
    ]
    with executed_plans(session) as plans:
        table.upsert(make_table_df(session, *batch), KEY)
    assert find_operator_details(
        plans, "BroadcastHashJoin"
    ) and not find_operator_details(plans, "SortMergeJoin")
    assert collect_row_counts(table.read()) == Counter([*INITIAL_ROWS[1:], *batch])
