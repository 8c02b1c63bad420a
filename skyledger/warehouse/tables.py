"""External Parquet tables in the Spark catalog, with crash-safe writes.

Plain Parquet has no transactions, and ``INSERT OVERWRITE`` deletes before it writes. Rewrites are
therefore double-buffered across two *slots*: new rows are written to the inactive slot, a small
state file records which slots are active, and a single catalog statement publishes them to readers.
This requires a single writer per table and at most twice the table's storage.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from operator import attrgetter
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clocks import clamp_date
from skyledger.functions.expressions import any_of, is_one_of, literal, named_columns
from skyledger.operators.frames import cached, collect_distinct_values, parse_schema
from skyledger.operators.keys import anti_join_on_keys
from skyledger.operators.scratch import ScratchSpace
from skyledger.operators.sizing import fits_broadcast
from skyledger.sources.filesystem import Folder, WorkFolder

Grain = Literal["day", "month"]
Period = date | None

PERIOD = "period"
# Minimum in-memory size of one field in a row, regardless of Parquet compression.
_FIELD_BYTES = 8


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning.

    ``dated_by`` is a SQL date expression; the table is partitioned by its day or month.
    ``partition_by`` names trailing columns to partition by instead.
    """

    layer: str
    name: str
    schema: str
    dated_by: str | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def title(self) -> str:
        """The layer-qualified table name, such as ``stg.airports``."""
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class _TableState:
    """The number of committed rewrites, each period's active slot, and the writer's checkpoint."""

    version: int = 0
    slots: dict[str, int] = field(default_factory=dict)
    progress: int | None = None


class _BaseTable:
    """A table in ``database``, stored under ``location`` and created if it does not exist."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, location: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self.columns = parse_schema(spec.schema).names
        self.folder = Folder(spark, location)

    def _state(self) -> _TableState:
        """Load the newer of the two state files, ignoring any truncated by a crash."""
        states = [_TableState()]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                states.append(
                    _TableState(**json.loads(self.folder.read_text(f"_state_{slot}")))
                )
        return max(states, key=attrgetter("version"))

    def _commit(self, state: _TableState) -> None:
        self.folder.write_text(f"_state_{state.version % 2}", json.dumps(asdict(state)))

    def _register(
        self,
        name: str,
        data_folder: str,
        schema: str,
        partition_by: Sequence[str],
        options: str,
    ) -> None:
        """Sync the catalog with the data files, as its entry may be missing or stale."""
        location = self.folder / data_folder
        if self.spark.catalog.tableExists(name):
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
            raw_location = {row.col_name: row.data_type for row in details}.get(
                "Location", "/"
            )
            catalog_location = Folder(self.spark, raw_location).location
            if not catalog_location.startswith(self.folder / ""):
                raise ValueError(f"{name} already exists elsewhere: {catalog_location}")
            if catalog_location != location:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(location)}")
            self.spark.catalog.refreshTable(name)
        else:
            self.folder.make(data_folder)
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS ({options}) "
                f"LOCATION {literal(location)} "
                + (
                    f"PARTITIONED BY ({', '.join(partition_by)})"
                    if partition_by
                    else ""
                )
            )
        if partition_by and self.folder.names(data_folder):
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")

    def _overwrite(self, name: str, df: DataFrame, partition_clause: str = "") -> None:
        # Streaming micro-batches run in a separate session with its own table cache.
        session = df.sparkSession
        session.catalog.refreshTable(name)
        session.sql(
            f"INSERT OVERWRITE {name} {partition_clause} SELECT * FROM {{rows}}",
            rows=df,
        )
        self.spark.catalog.refreshTable(name)


class Table(_BaseTable):
    """An unpartitioned table that supports full overwrites and appends."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, location: str
    ) -> None:
        super().__init__(spark, spec, database, location)
        self._show(self._state())

    @staticmethod
    def _slot(state: _TableState) -> str:
        return f"slot_{state.version % 2}"

    def _show(self, state: _TableState) -> None:
        options = "recursiveFileLookup 'true'"
        self._register(self.name, self._slot(state), self.spec.schema, (), options)

    def refresh(self) -> None:
        """Refresh the catalog entry to pick up writes from other applications."""
        self._show(self._state())

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace all rows with ``df``, which may be derived from this table."""
        state = _TableState(self._state().version + 1)
        df.selectExpr(*self.columns).write.parquet(
            self.folder / self._slot(state), "overwrite"
        )
        self._commit(state)
        self._show(state)

    def append(self, df: DataFrame) -> None:
        """Append rows by writing them to a staging directory and renaming it into place."""
        staging = WorkFolder(self.spark, self.folder.location, "added")
        try:
            df.selectExpr(*self.columns).hint("rebalance").write.parquet(
                staging.location, "append"
            )
            self.folder.rename(
                staging.name, f"{self._slot(self._state())}/{staging.name}"
            )
        finally:
            staging.discard()
        self.spark.catalog.refreshTable(self.name)


class PartitionedTable(_BaseTable):
    """A table whose partitions are overwritten in place; a ledger tracks which are complete."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, location: str
    ) -> None:
        super().__init__(spark, spec, database, location)
        options = "partitionOverwriteMode 'static'"
        self._register(self.name, "partitions", spec.schema, spec.partition_by, options)

    def read(self, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        exprs = ", ".join(
            f"coalesce(string({name}), 'None')" for name in self.spec.partition_by
        )
        partition_keys = ("/".join(map(str, values)) for values in partitions)
        return df.where(is_one_of(f"concat_ws('/', {exprs})", partition_keys))

    def overwrite_partition(self, df: DataFrame, *values: int | Period) -> None:
        """Overwrite the partitions whose leading partition columns equal ``values`` with ``df``."""
        static_values = dict(zip(self.spec.partition_by, values))
        partition_spec = (
            (
                f"{name} = {literal(static_values[name])}"
                if name in static_values
                else name
            )
            for name in self.spec.partition_by
        )
        insert_df = df.selectExpr(
            *(name for name in self.columns if name not in static_values)
        )
        self._overwrite(
            self.name, insert_df, f"PARTITION ({', '.join(partition_spec)})"
        )

    def rewrite(self, df: DataFrame, partitions: Collection[tuple]) -> None:
        """Overwrite the given partitions with ``df``, which must not read from this table."""
        cols = self.spec.partition_by
        writer = df.selectExpr(*self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder / "partitions", "overwrite", partitionBy=cols)
        self.spark.catalog.recoverPartitions(self.name)
        for stale_partition in set(partitions) - collect_distinct_values(
            df, f"struct({', '.join(cols)})"
        ):
            self.overwrite_partition(df.limit(0), *stale_partition)


class DatedTable(_BaseTable):
    """A table partitioned by day or month, so that updates rewrite only the affected periods.

    Each period has its own two slots, and the table is exposed as a view over the active ones.
    Updates are therefore atomic for readers, and each changed row is written only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        database: str,
        location: str,
        grain: Grain,
    ) -> None:
        super().__init__(spark, spec, database, location)
        self.grain = grain
        self._all_slots = f"{self.name}_slots"
        self._shown: _TableState | None = None
        self._synchronized_state()

    def _synchronized_state(self) -> _TableState:
        """Return the committed state, first syncing the catalog with it if needed."""
        state = self._state()
        if state != self._shown:
            schema = f"{self.spec.schema}, slot int, {PERIOD} date"
            options = "partitionOverwriteMode 'dynamic'"
            self._register(self._all_slots, "slots", schema, ("slot", PERIOD), options)
            self._show(state)
        return state

    def _show(self, state: _TableState) -> None:
        exists = self._shown is not None or self.spark.catalog.tableExists(self.name)
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {self.name} AS "
            f"SELECT {', '.join(self.columns)} "
            f"FROM {self._all_slots} WHERE {_build_slot_predicate(_get_active_slots(state))}"
        )
        self._shown = state

    @property
    def is_built(self) -> bool:
        """Whether the initial load has completed, even if it wrote no rows."""
        return self._synchronized_state().version > 0

    @property
    def progress(self) -> int | None:
        """The latest checkpoint value that ``rewrite`` committed with its rows, if any."""
        return self._synchronized_state().progress

    def period(self, date_expr: str | None = None) -> str:
        """Return SQL for the period of a date (default: ``dated_by``). Null is a valid period."""
        date_expr = clamp_date(date_expr or self.spec.dated_by)
        return date_expr if self.grain == "day" else f"trunc({date_expr}, 'month')"

    def neighbour(self, period: date, step: Literal[-1, 1]) -> date:
        """Return the previous (``step=-1``) or next (``step=1``) period."""
        if self.grain == "day":
            return period + timedelta(step)
        return (period + timedelta(31 if step > 0 else -1)).replace(day=1)

    def periods(self) -> set[Period]:
        """Return the non-empty periods without scanning any data."""
        return set(_get_active_slots(self._synchronized_state()))

    def read(self, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the currently committed rows, optionally filtered to the given periods."""
        slots = _get_active_slots(self._synchronized_state())
        if periods is not None:
            slots = {period: slots[period] for period in periods if period in slots}
        return (
            self.spark.table(self._all_slots)
            .where(_build_slot_predicate(slots))
            .drop("slot", PERIOD)
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically replace all rows with ``df``."""
        self.rewrite(df, self.periods())

    def rewrite(
        self, df: DataFrame, periods: Collection[Period], progress: int | None = None
    ) -> None:
        """Overwrite the given periods with ``df``, which may be derived from this table."""
        state = self._synchronized_state()
        active_slots = _get_active_slots(state)
        slot_0_periods = {period for period, slot in active_slots.items() if slot == 0}
        # Rebalancing keeps the file count per day low and splits large days across tasks.
        metrics = Observation()
        output_df = (
            df.selectExpr(*self.columns, f"{self.spec.dated_by} AS _day")
            .hint("rebalance", "_day")
            .selectExpr(*self.columns, f"{self.period('_day')} AS {PERIOD}")
            .selectExpr(
                *self.columns, f"if({is_one_of(PERIOD, slot_0_periods)}, 1, 0)", PERIOD
            )
            .observe(metrics, *named_columns(periods=f"collect_set(struct({PERIOD}))"))
        )
        self._overwrite(self._all_slots, output_df)
        slots = {
            period: slot
            for period, slot in active_slots.items()
            if period not in periods
        }
        slots |= {
            period: int(period in slot_0_periods)
            for (period,) in metrics.get["periods"]
        }
        state = _TableState(
            state.version + 1,
            {str(period or ""): slot for period, slot in slots.items()},
            state.progress if progress is None else progress,
        )
        self._commit(state)
        self._show(state)

    def _rival_keys(
        self, batch: DataFrame, keys: Sequence[str], scratch: ScratchSpace
    ) -> DataFrame:
        """Return the batch keys in non-empty periods; only these can match existing rows.

        They are usually small enough to broadcast, which avoids shuffling and sorting stored rows.
        """
        late_keys_df = batch.where(is_one_of(self.period(), self.periods())).selectExpr(
            *keys
        )
        keys_df, row_count = scratch.store_counting(late_keys_df)
        is_small = fits_broadcast(keys_df, row_count * len(keys) * _FIELD_BYTES)
        return F.broadcast(keys_df) if is_small and fits_broadcast(keys_df) else keys_df

    def upsert(
        self, batch: DataFrame, keys: Sequence[str], superseded: str = "false"
    ) -> set[Period]:
        """Delete existing rows whose key is in the batch, then insert the entire batch.

        Keys containing a null never match, and with no keys the batch is appended. Existing rows
        matching the ``superseded`` predicate are also deleted. The key must determine a row's date,
        because only the periods present in the batch are scanned. Return those periods.
        """
        if not self.is_built:
            self.replace(batch)
            return self.periods()
        with cached(batch.selectExpr(*self.columns)) as new_df, ScratchSpace(
            self.spark, "keys"
        ) as scratch:
            if periods := collect_distinct_values(new_df, self.period()):
                retained_df = self.read(periods).where(f"({superseded}) IS NOT TRUE")
                if keys and periods & self.periods():
                    retained_df = anti_join_on_keys(
                        retained_df, self._rival_keys(new_df, keys, scratch), keys
                    )
                self.rewrite(retained_df.unionByName(new_df), periods)
        return periods


def _get_active_slots(state: _TableState) -> dict[Period, int]:
    return {
        date.fromisoformat(name) if name else None: slot
        for name, slot in state.slots.items()
    }


def _build_slot_predicate(slots: dict[Period, int]) -> str:
    """Build a SQL predicate that selects each period's slot using only partition columns."""
    return any_of(
        f"slot = {slot} AND {is_one_of(PERIOD, (p for p, active in slots.items() if active == slot))}"
        for slot in (0, 1)
    )
