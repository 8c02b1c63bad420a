"""Order-dependent window calculations that tolerate skewed keys.

A window partitioned by the key alone sorts all of that key's rows in one task. These operators
split each key's rows into ordered ranges (*slices*), process the slices in parallel, and combine
the results using one or two rows per slice. ``slice_by`` is a non-null SQL expression that is
non-decreasing in the sort order, such as the ordering timestamp truncated to the hour.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(partition_by: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order)} {frame})"


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    carry: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the ``carry`` columns of the preceding row for the same key.

    ``previous`` is null for a key's first row. ``order`` must be unique within each key.
    """
    lag_struct = f"struct({', '.join(carry)})"
    slice_window = over([*keys, "_slice"], order)
    # The first and last rows of every slice get a null _lane, so they share a window partition
    # in which each slice's first row directly follows the previous slice's last row.
    boundary_window = over([*keys, "_lane"], order)
    return (
        df.selectExpr("*", f"{slice_by} AS _slice")
        .selectExpr(
            "*",
            f"lag({lag_struct}) {slice_window} AS _before",
            f"lead(true) {slice_window} AS _has_next",
        )
        .selectExpr("*", "if(_before IS NOT NULL AND _has_next, _slice, NULL) AS _lane")
        .selectExpr(
            *df.columns,
            f"coalesce(_before, lag({lag_struct}) {boundary_window}) AS previous",
        )
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    amount: str,
    name: str,
) -> DataFrame:
    """Add the running total of ``amount`` per key, including rows tied with the current row.

    Keys and amounts must not be null.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = df.selectExpr("*", f"{slice_by} AS _slice")
    slice_offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*named_columns(_total=f"sum({amount})"))
        .selectExpr(
            *slice_keys, f"sum(_total) {over(keys, ['_slice'])} - _total AS _opening"
        )
    )
    return sliced_df.join(
        slice_offsets_df.hint("shuffle_hash"), slice_keys, "left"
    ).selectExpr(
        *df.columns, f"_opening + sum({amount}) {over(slice_keys, order)} AS {name}"
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    continues: str,
    folds: Mapping[str, str],
) -> DataFrame:
    """Aggregate each run of consecutive rows per key into one row (gaps and islands).

    ``folds`` maps output columns to aggregate expressions. ``continues`` is a SQL predicate that is
    true when a row extends the preceding run. Follow its window functions with ``{window}``, or
    with ``{earlier}`` for preceding rows only: ``day = lag(day) {window} + 1``.
    Each key is a single window partition, so it must have few rows, such as one per calendar day.
    """
    window = over(keys, order)
    continues_expr = continues.format(
        window=window, earlier=over(keys, order, PRECEDING_ROWS_FRAME)
    )
    return (
        df.selectExpr("*", f"if({continues_expr}, 0, 1) AS _starts")
        .selectExpr("*", f"sum(_starts) {window} AS _run")
        .groupBy(*keys, "_run")
        .agg(*named_columns(**folds))
        .drop("_run")
    )


def collapse_runs_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: str,
    continues: str,
    folds: Mapping[str, str],
) -> DataFrame:
    """Apply ``collapse_runs`` in two phases to support keys with any number of rows.

    Runs are aggregated within each slice and then merged across slice boundaries. ``folds`` must
    therefore output the same columns it reads, and ``continues`` may only be true for rows that
    are adjacent in the key's full sequence.
    """
    slice_keys = [*keys, "_slice"]
    sliced_df = df.selectExpr("*", f"{slice_by} AS _slice")
    slice_window = over(slice_keys, order)
    partial_runs_df = collapse_runs(
        sliced_df, slice_keys, order, continues, folds
    ).selectExpr(
        "*",
        f"if(lag(true) {slice_window} AND lead(true) {slice_window}, _slice, NULL) AS _lane",
    )
    return collapse_runs(
        partial_runs_df, [*keys, "_lane"], order, continues, folds
    ).drop("_lane")
