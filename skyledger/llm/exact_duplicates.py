"""Exact deduplication by most-significant-digit radix partitioning of the text bytes.

All documents start in one branch. Each level splits every branch by the next chunk of bytes (the
radix *digit*) until the branch has one member or its texts are exhausted. Members of an exhausted
branch are byte-for-byte equal, so hash collisions cannot cause false matches. The chunk size grows
at each level, so a text of n bytes takes about log n shuffles. Most documents have a unique first
chunk, so only that chunk is ever aggregated for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.llm.columns import column, pack_columns, text_or_empty, unpack_columns
from skyledger.operators.frames import union_by_name
from skyledger.operators.lookups import join_large_lookup, join_splitting_hot_keys
from skyledger.operators.scratch import ScratchSpace, materialize

INITIAL_CHUNK_BYTES = 64
CHUNK_GROWTH_FACTOR = 8

_SPLIT_KEYS = ["branch", "digit"]


def _with_next_chunk(df: DataFrame, chunk_bytes: int) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (rest)",
        f"substring(rest, 1, {chunk_bytes}) AS digit",
        f"substring(rest, {chunk_bytes + 1}) AS rest",
    )


def _find_shared_branches(df: DataFrame, **aggregates: str) -> DataFrame:
    """Return the (branch, digit) groups with multiple rows, each with a new ``child`` branch ID."""
    return (
        df.groupBy(*_SPLIT_KEYS)
        .agg(*named_columns(uses="count(*)", **aggregates))
        .where("uses > 1")
        .selectExpr("*", "monotonically_increasing_id() AS child")
    )


def _refine_prefix_groups(candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split groups that share a first chunk until each row is unique or fully compared."""
    resolved_dfs = []
    chunk_bytes = INITIAL_CHUNK_BYTES
    while True:
        chunk_bytes *= CHUNK_GROWTH_FACTOR
        chunks = _with_next_chunk(candidates, chunk_bytes)
        branches = scratch.store(_find_shared_branches(chunks, keeper="max(standing)"))
        joined = join_splitting_hot_keys(
            chunks, branches, _SPLIT_KEYS, uses=branches, spread_by="standing"
        )
        level_df, metrics = scratch.store_measuring(
            joined.selectExpr(
                "given",
                "standing",
                "coalesce(keeper, standing) AS keeper",
                "coalesce(uses, 1) AS group_size",
                "child AS branch",
                f"if(uses > 1 AND length(digit) = {chunk_bytes}, rest, NULL) AS rest",
            ),
            undecided="count(rest)",
        )
        resolved_dfs.append(level_df.where("rest IS NULL"))
        if not metrics["undecided"]:
            return union_by_name(resolved_dfs).selectExpr(
                "given",
                "keeper.id AS keep_id",
                "group_size",
                "keeper = standing AS kept",
            )
        candidates = level_df.where("rest IS NOT NULL").drop("keeper", "group_size")


def _group_duplicates(
    documents: DataFrame, id_column: str, text_column: str, keep: Sequence[str] | None
) -> DataFrame:
    packed = pack_columns(
        documents,
        keep,
        id=column(id_column),
        rest=text_or_empty(text_column).cast("binary"),
    )
    prefixes = _with_next_chunk(
        packed.selectExpr("*", "0L AS branch"), INITIAL_CHUNK_BYTES
    )
    branches = materialize(_find_shared_branches(prefixes), "first_digits")
    joined = join_large_lookup(
        prefixes, branches, _SPLIT_KEYS, uses=branches, spread_by="id"
    )
    singletons = joined.where("child IS NULL").selectExpr(
        "given", "id AS keep_id", "1L AS group_size", "true AS kept"
    )
    candidates = joined.where("child IS NOT NULL").selectExpr(
        "given",
        "struct(id, xxhash64(string(given)) AS lot, monotonically_increasing_id() AS row_no)"
        " AS standing",
        "child AS branch",
        "rest",
    )
    with ScratchSpace(documents.sparkSession, "radix_levels") as scratch:
        resolved = materialize(
            _refine_prefix_groups(scratch.store(candidates), scratch),
            "exact_duplicates",
        )
    return singletons.unionByName(resolved)


def mark_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row with the ``keep`` columns plus ``keep_id``, ``group_size`` and ``kept``.

    Among identical texts, the row with the largest ID is kept. Null text is treated as empty, and
    null IDs sort lowest. Repeated rows are counted individually, and exactly one row per group is
    kept even if several share the largest ID; ties are broken deterministically. Texts are
    compared in full regardless of length. Empty input produces empty output.
    """
    grouped = _group_duplicates(documents, id_column, text_column, keep)
    return unpack_columns(grouped, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their columns unchanged."""
    return unpack_columns(
        _group_duplicates(documents, id_column, text_column, None).where("kept")
    )
