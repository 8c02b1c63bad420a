"""Skew-aware joins between a large table and a lookup table.

Join keys must have the same names on both sides, and ``how`` is ``left``, ``inner``, ``left_semi``
or ``left_anti``. Salts are derived from a hash of the row's content, so partitioning stays
deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import named_columns
from skyledger.operators.frames import create_local_df
from skyledger.operators.sizing import fits_broadcast, get_shuffle_partitions

NUM_SALTS = 32
# Keys with at most this many rows are never worth splitting.
_MIN_ROWS_PER_SPLIT = 32


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    known_bytes: int | None = None,
) -> DataFrame:
    """Join a batch or streaming ``df`` to a much smaller lookup table without triggering a job.

    If the lookup fits the broadcast limit, it is broadcast and ``df`` is not shuffled. Otherwise
    the join is salted: the lookup is replicated ``NUM_SALTS`` times and each key's rows are
    distributed across the salts.
    """
    join_keys = _normalize_join_keys(on)
    if fits_broadcast(lookup_df, known_bytes):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    salted_df = df.selectExpr("*", f"int(pmod(xxhash64(*), {NUM_SALTS})) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _compute_hot_key_splits(
    uses: DataFrame, key_hash_expr: str
) -> list[dict[str, int]]:
    """Return the hash and number of splits of each hot key.

    A hot key has more than half the rows of an average shuffle partition, so there are fewer than
    two hot keys per partition.
    """
    max_keys = 2 * get_shuffle_partitions(uses.sparkSession)
    top_key_counts = dict(
        uses.selectExpr(f"{key_hash_expr} AS _key", "uses")
        .rollup("_key")
        .agg(*named_columns(uses="sum(uses)"))
        .orderBy(F.desc("uses"), "_key")
        .limit(max_keys)
        .collect()
    )
    split_size = max(top_key_counts.pop(None, 0) / max_keys, _MIN_ROWS_PER_SPLIT)
    return [
        {"_key": key, "_pieces": ceil(n / split_size)}
        for key, n in top_key_counts.items()
        if n > split_size
    ]


def join_splitting_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    uses: DataFrame | None = None,
    spread_by: str = "*",
) -> DataFrame:
    """Detect hot keys, then shuffle join with salting and lookup replication for those keys only.

    Key frequencies are counted from ``df`` unless ``uses`` provides a cheaper source: the join keys
    with their row counts in a ``uses`` column. ``spread_by`` lists the columns hashed into the
    salt, which should distinguish rows that share a key.
    """
    join_keys = _normalize_join_keys(on)
    dtypes = dict(df.dtypes)
    key_hash_expr = (
        "xxhash64("
        + ", ".join(f"CAST({key} AS {dtypes[key]})" for key in join_keys)
        + ")"
    )
    key_counts_df = df.selectExpr(*join_keys, "1 AS uses") if uses is None else uses
    hot_key_splits = _compute_hot_key_splits(key_counts_df, key_hash_expr)
    if not hot_key_splits:
        return df.join(lookup_df, join_keys, how)
    splits_df = F.broadcast(
        create_local_df(df.sparkSession, hot_key_splits, "_key bigint, _pieces bigint")
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.selectExpr("*", f"{key_hash_expr} AS _key").join(
            splits_df, "_key", "left"
        )
        return joined_df.selectExpr("* EXCEPT (_key, _pieces)", f"{salt_expr} AS _salt")

    salted_df = with_salt(df, f"nvl2(_pieces, pmod(xxhash64({spread_by}), _pieces), 0)")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def join_large_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    uses: DataFrame | None = None,
    spread_by: str = "*",
) -> DataFrame:
    """Join to a lookup that grows with ``df``: broadcast it if it fits, otherwise salt hot keys."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), _normalize_join_keys(on), how)
    return join_splitting_hot_keys(
        df, lookup_df, on, how, uses=uses, spread_by=spread_by
    )
