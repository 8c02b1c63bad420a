from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import near_duplicates, queries
from skyledger.llm.alignment import banded_edit_distance
from skyledger.llm.near_duplicates import classify_near_duplicates, drop_near_duplicates
from skyledger.llm.order_minhash import SimilarityConfig, hash_word_sequences
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def edit_distance(a: list, b: list) -> int:
    offsets = row = np.arange(len(b) + 1)
    b_tokens = np.array(b, dtype=object)
    for i, token in enumerate(a, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b_tokens != token)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def brute_force_clusters(rows: list[tuple]) -> Counter:
    words = [split_words((text or "").lower()) for _, text in rows]
    shingles = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in words
    ]
    shingle_sets = list(map(set, shingles))
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if clusters[a] is clusters[b] or shingle_sets[a].isdisjoint(shingle_sets[b]):
            continue
        if (
            5 * (shingles[a] & shingles[b]).total()
            < 4 * (shingles[a] | shingles[b]).total()
        ):
            continue
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b])):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    cluster_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(zip((doc_id for doc_id, _ in rows), cluster_ids, map(len, clusters)))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{rng.random()}"], ["the", words[pos]]]
        )
    return " ".join(words)


def compute_sketch(text: str, config: SimilarityConfig) -> np.ndarray:
    (word_hashes,) = hash_word_sequences(pa.array([text]))
    return config.sketch(config.shingles(word_hashes))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    variants = [
        apply_random_edits(generate_prose(1, 200), rng.randrange(9), rng)
        for _ in range(120)
    ]
    edit_chain = [generate_prose(2, 150)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    boilerplate = [
        f"{generate_prose(3, 80)} {generate_prose(100 + n, rng.randrange(5, 40))}"
        for n in range(60)
    ]
    swapped = [
        f"{generate_prose(4, 100)} {generate_prose(5, 100)}",
        f"{generate_prose(5, 100)} {generate_prose(4, 100)}",
    ]
    reformatted = [
        generate_prose(6, 30),
        generate_prose(6, 30).upper().replace(" ", " \n"),
        "One",
        "one two",
    ]
    texts = (
        variants
        + edit_chain
        + boilerplate
        + swapped
        + reformatted
        + EDGE_CASE_TEXTS
        + [generate_prose(7, 20)] * 90
    )
    id_edge_cases = [
        (None, generate_prose(8, 60)),
        (1000, generate_prose(8, 60)),
        (1000, generate_prose(8, 60)),
        (None, "unnamed"),
    ]
    return [*zip(rng.sample(range(-99, 999), len(texts)), texts), *id_edge_cases]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(0, 12))
def test_banded_edit_distance_is_exact_within_limit(a, b, limit):
    distance = edit_distance(a, b)
    actual = banded_edit_distance(np.array(a), np.array(b), limit)
    assert actual == (distance if distance <= limit else None)


def test_sketch_collision_rate_reflects_shingle_overlap_and_order():
    config = SimilarityConfig(tables=4000)
    words = generate_prose(1, 504).split()
    keys = compute_sketch(" ".join(words), config)
    truncated_keys = compute_sketch(" ".join(words[:404]), config)
    swapped_keys = compute_sketch(" ".join(words[252:] + words[:252]), config)
    assert np.mean(keys == truncated_keys) == pytest.approx(0.8**6, abs=0.03)
    assert np.mean(keys == swapped_keys) < 0.05


def test_clusters_match_brute_force(shuffling_spark, rows, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    clusters_df = classify_near_duplicates(
        make_documents_df(shuffling_spark, rows), keep=["doc_id"]
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(rows)
    assert pair_counts[1] > 0 and sum(pair_counts) < 10 * len(rows)


def test_separates_similar_clusters_without_cross_cluster_pairs(spark, monkeypatch):
    """Three clusters share 85% of their words: enough to share LSH buckets, but not to merge."""
    originals = [
        f"{generate_prose(1, 170)} {generate_prose(10 + cluster, 30)}"
        for cluster in range(3)
    ]
    rows = [(n, f"{originals[n % 3]} copy{n}") for n in range(4500)]
    keys = [set(compute_sketch(text, SimilarityConfig())) for text in originals]
    assert set.intersection(*keys)

    monkeypatch.delattr(near_duplicates, "_pairs_across_classes")
    clusters_df = classify_near_duplicates(
        make_documents_df(spark, rows), keep=["doc_id"]
    )
    assert collect_row_counts(clusters_df) == {(n, n % 3, 1500): 1 for n, _ in rows}


def test_reselecting_pivots_does_not_change_clusters(spark, rows, monkeypatch):
    original_select_pivots = near_duplicates._around_pivots
    calls = []

    def select_pivots_spy(members, *args, **kwargs):
        calls.append(members)
        return original_select_pivots(members, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_around_pivots", select_pivots_spy)
    monkeypatch.setattr(near_duplicates, "_MEETINGS_PER_COMPARISON", 2)
    clusters_df = classify_near_duplicates(
        make_documents_df(spark, rows), keep=["doc_id"]
    )
    assert collect_row_counts(clusters_df) == brute_force_clusters(rows)
    assert len(calls) > 1


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    long_text = generate_prose(1, 200_000)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (9, long_text[:600_000]),
        (7, None),
        (7, ""),
        (7, ""),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (None, "a"), (None, "a"), (None, "b")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduped_df.select("doc_id")) == {
        (2,): 1,
        (9,): 1,
        (7,): 1,
        (None,): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    rows = (
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    clusters_df = queries.near_duplicate_classes(spark, corpus_dir)
    assert collect_row_counts(clusters_df.drop("kept")) == brute_force_clusters(rows)
