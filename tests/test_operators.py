from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from skyledger.operators import keys, ordered, scratch, sizing
from skyledger.operators.frames import create_local_df
from skyledger.operators.lookups import join_large_lookup, join_lookup
from skyledger.operators.nearest import find_nearest_sites
from tests.comparison import collect_row_counts


@pytest.fixture(scope="module")
def events(spark):
    """Return a skewed DataFrame of numbered rows, about half of which share one key."""
    rng = random.Random(3)
    rows = [
        {
            "key": rng.choice(["hot"] * 4 + ["a", "b", "", f"lone{n}"]),
            "n": n,
            "x": rng.randint(-5, 9),
        }
        for n in rng.sample(range(-300, 400), 600)
    ]
    return create_local_df(spark, rows, "key string, n bigint, x bigint")


@pytest.fixture(params=[1, 7, 10_000])
def slice_by(request):
    return f"floor(n / {request.param})"


def test_with_previous_matches_lag_across_slices(events, slice_by):
    actual_df = ordered.with_previous(
        events, ["key"], ["n"], slice_by, carry=["n", "x"]
    )
    expected_df = events.selectExpr(
        "*", "lag(struct(n, x)) OVER (PARTITION BY key ORDER BY n)"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_running_total_matches_window_sum_across_slices(events, slice_by):
    actual_df = ordered.with_running_total(
        events, ["key"], ["n"], slice_by, amount="x", name="total"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(
        events.selectExpr("*", "sum(x) OVER (PARTITION BY key ORDER BY n)")
    )


def test_consecutive_runs_are_merged_across_slices(events, slice_by):
    runs_df = ordered.collapse_runs_in_slices(
        events.selectExpr("key", "n AS low", "n AS high"),
        keys=["key"],
        order=["low"],
        slice_by=slice_by.replace("n /", "low /"),
        continues="low = lag(high) {window} + 1",
        folds={"low": "min(low)", "high": "max(high)"},
    )
    indexed_rows = enumerate(sorted(events.collect()))
    expected = Counter()
    for (key, _), run in groupby(
        indexed_rows, lambda pair: (pair[1].key, pair[1].n - pair[0])
    ):
        numbers = [row.n for _, row in run]
        expected[key, numbers[0], numbers[-1]] += 1
    assert collect_row_counts(runs_df) == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(
    spark, events, without_broadcasts, how
):
    labels = [
        {"key": key, "label": n}
        for n, key in enumerate(["hot", "hot", "a", None, "unused"])
    ]
    lookup_df = create_local_df(spark, labels, "key string, label int")
    joined_df = join_lookup(events, lookup_df, "key", how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        events.join(lookup_df, "key", how)
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_row_counts(
        join_large_lookup(events, lookup_df, "key", how)
    ) == collect_row_counts(joined_df)


def test_large_lookup_join_salts_only_hot_key(spark):
    session = spark.newSession()
    session.conf.set(sizing.BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    skewed_df = session.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 10) AS key"
    )
    lookup_df = session.range(900).selectExpr("int(id) AS key")
    joined_df = join_large_lookup(skewed_df, lookup_df, "key", "inner")
    partitions_per_key = Counter(
        key
        for key, _ in collect_row_counts(
            joined_df.selectExpr("key", "spark_partition_id()")
        )
    )
    assert partitions_per_key.pop(0) > 10
    assert partitions_per_key == dict.fromkeys(range(1, 900), 1)


@pytest.fixture
def keyed(spark):
    pairs = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "b"),
        (None, "b"),
        (3, None),
    ]
    return create_local_df(
        spark, [{"n": n, "s": s} for n, s in pairs], "n int, s string"
    )


def test_key_checks_count_nulls_per_row_and_duplicates_per_key(keyed):
    report_df = keys.key_tests(keyed, {"has_n": "n", "has_s": "s"})
    assert set(collect_row_counts(report_df)) == {
        ("has_n", 7, 2, False),
        ("has_s", 7, 1, False),
        ("unique_key", 7, 2, False),
    }
    assert collect_row_counts(
        keys.with_key_validity(keyed, ["n", "s"]).where("key_is_sound")
    ) == {(2, "a", True): 1}


def test_anti_join_keeps_rows_with_null_keys(keyed):
    assert collect_row_counts(keys.anti_join_on_keys(keyed, keyed, ["n", "s"])) == {
        (None, "b"): 2,
        (3, None): 1,
    }


def test_nearest_sites_match_brute_force_search(spark):
    rng = random.Random(5)

    def generate_coords(count, latitude, longitude, spread):
        return [
            (
                max(-90, min(90, latitude + rng.uniform(-spread, spread))),
                (longitude + rng.uniform(-2 * spread, 2 * spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    def to_unit_vector(coord):
        latitude, longitude = map(math.radians, coord)
        cos_lat = math.cos(latitude)
        return (
            cos_lat * math.cos(longitude),
            cos_lat * math.sin(longitude),
            math.sin(latitude),
        )

    def make_coords_df(coords, id_column):
        rows = [
            {id_column: n, "latitude": lat, "longitude": lon}
            for n, (lat, lon) in enumerate(coords)
        ]
        return create_local_df(
            spark, rows, f"{id_column} int, latitude double, longitude double"
        )

    sites = (
        generate_coords(300, 40, 180, 0.05)
        + generate_coords(100, 85, 0, 4)
        + generate_coords(100, 30, 150, 30)
    )
    sites += sites[:50]
    points = (
        generate_coords(200, 0, 0, 90)
        + generate_coords(100, 40, 180, 0.2)
        + sites[:20]
        + [(-40, 0), (-90, 0)]
    )
    matches = find_nearest_sites(
        make_coords_df(points, "point_id"), make_coords_df(sites, "site")
    ).collect()
    assert len(matches) == len(points)
    for point_id, site, miles in matches:
        point_vector = to_unit_vector(points[point_id])
        chord, nearest_site = min(
            (math.dist(point_vector, to_unit_vector(candidate)), n)
            for n, candidate in enumerate(sites)
        )
        assert (site, miles) == (
            nearest_site,
            pytest.approx(2 * 3958.8 * math.asin(chord / 2)),
        )


@pytest.mark.parametrize(
    ("megabytes", "is_lopsided"),
    [
        ([100] * 64, False),
        ([100] * 64 + [3200], True),
        ([2] + [0.01] * 56, True),
        ([1] * 8 + [0.01] * 56, False),
        ([0.5, 0.001], False),
    ],
)
def test_only_skewed_scans_need_repartitioning(megabytes, is_lopsided):
    file_sizes = [int(size * 1024**2) for size in megabytes]
    assert sizing.is_lopsided_scan(8, sum(file_sizes), max(file_sizes)) == is_lopsided


def test_intermediate_results_are_materialized_in_shared_folder(spark, events):
    materialized_df, metrics = scratch.materialize_with_metrics(
        events, "events", rows="count(*)"
    )
    assert metrics == {"rows": 600}
    assert all(
        scratch.get_shared_folder(spark) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark, events):
    with scratch.ScratchSpace(spark, "events") as scratch_space:
        stored_df, row_count = scratch_space.store_counting(events)
        files = [Path(urlsplit(uri).path) for uri in stored_df.inputFiles()]
        assert row_count == 600 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
