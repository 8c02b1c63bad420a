"""Helpers for idempotent micro-batch writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.errors import JobFailed
from skyledger.functions.expressions import is_one_of, named_columns
from skyledger.operators.frames import cached
from skyledger.operators.sizing import estimate_task_count
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import DatedTable, Period


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints in the warehouse under the stream's name.

    Spark does not push filters or projections from ``write_batch`` down to the source, so apply
    them to ``stream`` first.
    """
    return (
        stream.writeStream.queryName(f"{warehouse.name}_{name}")
        .option("checkpointLocation", warehouse.root / f"streams/{name}")
        .foreachBatch(write_batch)
    )


def is_batch_committed(table: DatedTable, batch_id: int) -> bool:
    """Return whether the table already has this batch. A batch id is committed with its rows."""
    last_batch_id = table.progress
    if last_batch_id is not None and last_batch_id > batch_id:
        raise JobFailed(
            "the table is ahead of its stream, whose saved progress has been lost"
        )
    return last_batch_id == batch_id


def aggregate_batch(
    batch_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate a batch for ``merge_batch_totals`` in bounded memory at any key cardinality.

    With a plain ``groupBy``, each scan task holds every key it reads. Instead, rows are first
    repartitioned, with a partition count that scales with the row count. Keys are salted with a
    row hash to spread skewed keys, so a key may have several partial aggregates.
    """
    num_partitions = estimate_task_count(batch_df.sparkSession, batch_df.count())
    return (
        batch_df.selectExpr("*", f"pmod(xxhash64(*), {num_partitions}) AS _lane")
        .repartition(num_partitions, *keys, "_lane")
        .groupBy(*keys, "_lane")
        .agg(*named_columns(**aggregates))
        .drop("_lane")
    )


def merge_batch_totals(
    table: DatedTable,
    totals: DataFrame,
    batch_id: int,
    aggregates: Mapping[str, str],
    derived: Sequence[str] = (),
) -> set[Period]:
    """Merge a batch's totals into the table exactly once and return the partitions they fall in.

    ``aggregates`` maps each total to the expression that merges it. The other columns of ``totals``
    form the grouping key. ``derived`` expressions recompute any remaining columns from the result.
    """
    keys = [column for column in totals.columns if column not in aggregates]
    with cached(totals):
        counts_by_period = dict(
            totals.groupBy(*named_columns(period=table.period())).count().collect()
        )
        periods = set(counts_by_period)
        if periods and not is_batch_committed(table, batch_id):
            stored_totals = table.read(periods).selectExpr(*totals.columns)
            # Both sides are already aggregated, so map-side aggregation would only cost memory.
            num_partitions = estimate_task_count(
                table.spark, stored_totals.count() + sum(counts_by_period.values())
            )
            combined = stored_totals.union(totals).repartition(num_partitions, *keys)
            merged_totals = combined.groupBy(*keys).agg(*named_columns(**aggregates))
            table.rewrite(
                merged_totals.selectExpr("*", *derived), periods, progress=batch_id
            )
    return periods


def refresh_with_lookahead(
    target: DatedTable,
    source: DatedTable,
    changed_periods: set[Period],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh a target whose partitions each depend on the same and the next source partition."""
    if changed_periods:
        affected_periods = changed_periods | {
            source.neighbour(period, -1) for period in changed_periods
        }
        source_df = source.read(
            affected_periods
            | {source.neighbour(period, 1) for period in changed_periods}
        )
        target.rewrite(
            transform(source_df).where(is_one_of(target.period(), affected_periods)),
            affected_periods,
        )
