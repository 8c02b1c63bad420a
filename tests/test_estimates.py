"""Check that approximate aggregations stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from skyledger.analytics import estimates, queries
from tests.comparison import run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, snapshots):
    return snapshots[request.param]


def query_exact_values(sql, data_dir):
    """Run a SQL query and return its third column as a dict keyed by the first two."""
    rows = (tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    return {(key1, key2): value for key1, key2, value in rows}


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays_by_group = query_exact_values(
        """SELECT origin_code, date_trunc('month', flight_dt)::DATE, list_sort(list(dep_delay_min))
        FROM flights_raw
        WHERE NOT cancelled AND dep_delay_min > 0 AND origin_code || flight_dt IS NOT NULL
        GROUP BY ALL""",
        data_dir,
    )
    rows = queries.approx_delay_percentiles(spark, data_dir).collect()
    assert len(rows) == len(delays_by_group)
    for origin, month, count, *percentiles in rows:
        delays = delays_by_group[origin, month]
        assert count == len(delays) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(delays, estimate) >= (quantile - 0.005) * count - 1


def test_distinct_aircraft_counts_are_within_five_percent(spark, data_dir):
    counts_by_group = query_exact_values(
        """SELECT origin_code, date_trunc('month', flight_dt)::DATE AS month,
            [count(*), count(DISTINCT tail_num)]
        FROM flights_raw
        WHERE NOT cancelled AND origin_code || flight_dt || tail_num IS NOT NULL
        GROUP BY origin_code, ROLLUP (month)""",
        data_dir,
    )
    rows = queries.approx_distinct_aircraft(spark, data_dir).collect()
    assert len(rows) == len(counts_by_group)
    for origin, month, flights, aircraft in rows:
        exact_flights, exact_aircraft = counts_by_group[origin, month]
        assert flights == exact_flights
        assert aircraft == pytest.approx(exact_aircraft, rel=0.05, abs=2)


def test_finds_all_frequent_routes_and_excludes_rare_routes(spark, data_dir):
    route_counts = query_exact_values(
        """SELECT origin_code, dest_code, count(*) FROM flights_raw
        WHERE NOT cancelled AND dep_delay_min > 0 AND origin_code || dest_code IS NOT NULL
        GROUP BY ALL""",
        data_dir,
    )
    total = sum(route_counts.values())
    rows = queries.approx_frequent_routes(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        route for route, n in route_counts.items() if n >= 0.002 * total
    }
    for origin, dest, estimate, total_delayed in rows:
        assert total_delayed == total and route_counts[origin, dest] >= 0.0015 * total
        assert abs(estimate - route_counts[origin, dest]) <= 0.0005 * total


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    dest_expr = "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 700 = 1 THEN 'seldom' ELSE string(id) END"
    flights_df = spark.range(700_000, numPartitions=3).selectExpr(
        "'AAA' AS origin_code",
        f"{dest_expr} AS dest_code",
        "false AS cancelled",
        "5 AS dep_delay_min",
    )
    (route,) = estimates.find_frequent_delayed_routes(flights_df).collect()
    assert route.dest_code == "often"
    assert route.delayed_flights == pytest.approx(1400, abs=0.0005 * 700_000)
