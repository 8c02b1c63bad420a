"""Graph algorithms on a table of edges ``(src, dst)``.

Each pass runs a few joins and materializes the result to shared storage. This truncates lineage,
tolerates executor loss, and gives the next pass size statistics for its inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.operators.frames import union_by_name
from skyledger.operators.lookups import join_large_lookup, join_lookup
from skyledger.operators.scratch import (
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)

_STEPS_PER_PASS = 12
# Extrapolation may not converge. After these passes, fall back to power iteration, which does.
_EXTRAPOLATED_PASSES = 10


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Compute each edge's ``share`` of its source's weight; add a null-share self-loop per node."""
    out_weights = edges.groupBy("src").agg(*named_columns(total="sum(weight)"))
    transitions = join_lookup(edges, out_weights, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    return union_by_name([transitions, nodes.selectExpr("src", "src AS dst")])


def _iterate_ranks(
    ranks: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Iterate from ``rank_0``, adding one rank column per step. Self-loops retain earlier ranks."""
    for step in range(_STEPS_PER_PASS):
        previous_ranks = {
            f"rank_{k}": f"max(if(share IS NULL, rank_{k}, NULL))"
            for k in range(step + 1)
        }
        next_rank = {
            f"rank_{step + 1}": f"1 + {damping}D * coalesce(sum(share * rank_{step}), 0)"
        }
        ranks = (
            ranks.join(transitions, "src")
            .groupBy(*named_columns(src="dst"))
            .agg(*named_columns(**previous_ranks, **next_rank))
        )
    return ranks


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the iterate weights that minimize the residual (reduced rank extrapolation)."""
    size = len(gram_matrix)
    regularized = gram_matrix / (np.trace(gram_matrix) or 1) + 1e-14 * np.eye(size)
    weights = np.linalg.solve(regularized, np.ones(size))
    return weights / weights.sum()


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    transitions = scratch.store(_build_transitions(edges))
    ranks = transitions.where("share IS NULL").selectExpr("src", "1D AS rank_0")
    deltas = [f"(rank_{step + 1} - rank_{step})" for step in range(_STEPS_PER_PASS)]
    index_pairs = list(combinations_with_replacement(range(_STEPS_PER_PASS), 2))
    dot_products = ", ".join(
        f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in index_pairs
    )
    for pass_index in count():
        iterates, metrics = scratch.store_measuring(
            _iterate_ranks(ranks, transitions, damping),
            products=f"array({dot_products})",
            squares=f"coalesce(sum(pow(rank_{_STEPS_PER_PASS}, 2)), 0)",
        )
        gram_matrix = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
        for (i, j), product in zip(index_pairs, metrics["products"]):
            gram_matrix[i, j] = gram_matrix[j, i] = product
        if pass_index < _EXTRAPOLATED_PASSES:
            weights = _extrapolation_weights(gram_matrix)
        else:
            weights = np.eye(_STEPS_PER_PASS)[-1]
        weighted_sum = " + ".join(
            f"{w!r}D * rank_{step}" for step, w in enumerate(weights.tolist(), 1)
        )
        ranks = iterates.selectExpr("src", f"{weighted_sum} AS rank_0")
        if weights @ gram_matrix @ weights <= tolerance**2 * metrics["squares"]:
            return ranks


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` and its converged PageRank ``score``. Edges need a positive ``weight``.

    Dangling nodes distribute their score uniformly. This only rescales the solution, so their
    contribution is dropped and the ranks are normalized at the end. Extrapolating from each pass's
    iterates takes about a quarter of the shuffles of plain power iteration.
    """
    with ScratchSpace(edges.sparkSession, "page_rank_passes") as scratch:
        ranks = _iterate_until_converged(edges, damping, tolerance, scratch)
        ranks_with_total = ranks.withColumn(
            "total", ranks.selectExpr("sum(rank_0)").scalar()
        )
        return materialize(
            ranks_with_total.selectExpr("src AS node", "rank_0 / total AS score"),
            "page_rank",
        )


def _to_undirected(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    both_directions = "stack(2, src, dst, dst, src) AS (src, dst)"
    return edges.where("src <> dst").selectExpr(*graph_keys, both_directions).distinct()


def _select_leaders(
    edges: DataFrame, graph_keys: Sequence[str], pass_index: int
) -> DataFrame:
    """Pick the highest-degree node among each node and its neighbours, breaking ties by hash."""
    priorities = edges.groupBy(*graph_keys, "src").agg(
        *named_columns(
            standing=f"struct(count(*), xxhash64(src, {pass_index}), src AS node)"
        )
    )
    return (
        join_large_lookup(edges, priorities, [*graph_keys, "src"])
        .selectExpr(*graph_keys, "explode(array(src, dst)) AS node", "standing")
        .groupBy(*graph_keys, "node")
        .agg(*named_columns(leader="max(standing).node"))
    )


def _replace_with_leaders(
    df: DataFrame, leaders: DataFrame, graph_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` of a materialized table with their leaders, if any."""
    relabeled_df = df
    for column in columns:
        join_keys = [*graph_keys, column]
        lookup_df = leaders.selectExpr(
            *graph_keys, f"node AS {column}", "leader AS _leader"
        )
        relabeled_df = join_large_lookup(
            relabeled_df,
            lookup_df,
            join_keys,
            uses=df.selectExpr(*join_keys, "1 AS uses"),
        ).selectExpr(
            f"* EXCEPT ({column}, _leader)", f"coalesce(_leader, {column}) AS {column}"
        )
    return relabeled_df


def _find_component_roots(
    edges: DataFrame, graph_keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Map each non-isolated ``node`` to the ``leader`` that its component contracts into."""
    contractions = []
    remaining_edges, edge_count = scratch.store_counting(
        _to_undirected(edges, graph_keys)
    )
    while edge_count or not contractions:
        leaders = scratch.store(
            _select_leaders(remaining_edges, graph_keys, len(contractions))
        )
        contractions.append(leaders)
        contracted_edges = _replace_with_leaders(
            remaining_edges, leaders, graph_keys, "src", "dst"
        )
        remaining_edges, edge_count = scratch.store_counting(
            _to_undirected(contracted_edges, graph_keys)
        )
    roots = contractions.pop()
    for leaders in reversed(contractions):
        roots = scratch.store(
            _replace_with_leaders(leaders, roots, graph_keys, "leader")
        )
    return roots


def component_labels(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-isolated ``node`` to a ``label``: an arbitrary representative of its component."""
    return _find_component_roots(edges, (), scratch).selectExpr(
        "node", "leader AS label"
    )


def connected_components(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node) and ``component_size``, ignoring direction.

    The ``graph_keys`` columns identify independent graphs. Every pass contracts each node into a
    leader, so a star collapses in one pass and a path of any length shrinks by a constant factor.
    """
    with ScratchSpace(edges.sparkSession, "component_passes") as scratch:
        nodes = edges.selectExpr(
            *graph_keys, "explode(array(src, dst)) AS node"
        ).distinct()
        singletons = scratch.store(nodes.selectExpr("*", "node AS root"))
        node_roots = _replace_with_leaders(
            singletons,
            _find_component_roots(edges, graph_keys, scratch),
            graph_keys,
            "root",
        )
        members = materialize(node_roots, "components")
    components = members.groupBy(*graph_keys, "root").agg(
        *named_columns(component="min(node)", component_size="count(*)")
    )
    return join_large_lookup(members, components, [*graph_keys, "root"]).drop("root")


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and ``first_hop`` from each ``src`` to each other reachable ``dst``.

    Ties between shortest paths are broken by the smallest first hop. A breadth-first search runs
    from all sources at once, and each pass expands only the frontier from the previous pass.
    """
    new_paths = (
        edges.where("src <> dst")
        .selectExpr("src", "dst", "dst AS first_hop")
        .distinct()
    )
    levels: list[DataFrame] = []
    for hops in count(1):
        frontier, metrics = materialize_with_metrics(
            new_paths, "shortest_hops", pairs="count(*)"
        )
        levels.append(frontier.selectExpr("*", f"{hops} AS hops"))
        if not metrics["pairs"]:
            return union_by_name(levels)
        outgoing_edges = levels[0].selectExpr("src AS via", "dst")
        new_paths = (
            join_lookup(
                frontier.withColumnRenamed("dst", "via"), outgoing_edges, "via", "inner"
            )
            .where("src <> dst")
            .groupBy("src", "dst")
            .agg(*named_columns(first_hop="min(first_hop)"))
            .join(union_by_name(levels), ["src", "dst"], "left_anti")
        )
