from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from skyledger.analytics.queries import airport_importance
from skyledger.operators import graphs
from skyledger.operators.frames import create_local_df
from tests.comparison import collect_row_counts, run_sql


def make_edges_df(spark, edges):
    rows = [dict(zip(("src", "dst", "weight"), edge)) for edge in edges]
    return create_local_df(spark, rows, "src int, dst int, weight bigint")


def reference_page_rank(edges):
    """Compute the PageRank fixed point by solving the linear system directly."""
    node_index = {
        node: n
        for n, node in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    size = len(node_index)
    transitions = np.zeros((size, size))
    for src, dst, weight in edges:
        transitions[node_index[dst], node_index[src]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(size) - 0.85 * transitions, np.full(size, 0.15 / size)
            ),
        )
    )


def test_page_rank_with_dangling_nodes_cycles_and_long_chain(spark):
    chain = [(n, n + 1, 1) for n in range(20)]
    edges = chain + [
        (5, 30, 1000),
        (30, 31, 1),
        (31, 30, 1),
        (40, 41, 2),
        (41, 42, 1),
        (42, 40, 7),
    ]
    scores = dict(graphs.page_rank(make_edges_df(spark, edges)).collect())
    assert scores == pytest.approx(reference_page_rank(edges), rel=1e-7)


@pytest.mark.parametrize("snapshot", ["realistic", "awkward"])
def test_airport_importance_matches_page_rank_of_performed_routes(
    spark, snapshots, snapshot
):
    data_dir = snapshots[snapshot]
    routes = run_sql(
        "SELECT origin_code, dest_code, count(*) FROM flights_raw "
        "WHERE NOT cancelled AND origin_code <> dest_code GROUP BY ALL",
        data_dir,
    )
    edges = [tuple(route.values()) for route in routes.to_pylist()]
    rows = airport_importance(spark, data_dir).collect()
    scores = {row.airport_code: row.score for row in rows}
    assert scores == pytest.approx(reference_page_rank(edges), rel=1e-7)
    for row in rows:
        assert row.departures == sum(
            n for src, _, n in edges if src == row.airport_code
        )
        assert row.arrivals == sum(n for _, dst, n in edges if dst == row.airport_code)


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    edges = (
        [(n + 1, n) for n in range(199)]
        + [(500, n) for n in range(300, 400)]
        + [(900, 900)]
    )
    expected = {(n, 0, 200) for n in range(200)} | {
        (n, 300, 101) for n in (*range(300, 400), 500)
    }
    components_df = graphs.connected_components(make_edges_df(spark, edges))
    assert collect_row_counts(components_df) == dict.fromkeys(
        expected | {(900, 900, 1)}, 1
    )


def test_shortest_hops_match_bfs_from_every_node(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(70)]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    expected = {}
    for start in range(25):
        queue = [(first_hop, 1, first_hop) for first_hop in sorted(adjacency[start])]
        seen = {start}
        for node, hops, first_hop in queue:
            if node not in seen:
                seen.add(node)
                expected[start, node, first_hop, hops] = 1
                queue += [
                    (neighbor, hops + 1, first_hop) for neighbor in adjacency[node]
                ]
    assert (
        collect_row_counts(graphs.shortest_hops(make_edges_df(spark, edges)))
        == expected
    )
