from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from skyledger.llm import queries
from skyledger.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from skyledger.specifications import get_query_sql
from tests.comparison import assert_same_rows, collect_row_counts, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts that end or diverge around each chunk boundary, with a hot key in a third of rows."""
    lengths = [
        boundary + offset for boundary in (64, 576, 4672) for offset in (-1, 0, 1)
    ]
    texts = EDGE_CASE_TEXTS + [
        "x" * length + suffix for length in lengths for suffix in ("", "é", "è", "\0")
    ]
    texts += ["y" * 300_000 + suffix for suffix in "ab"]
    rng = random.Random(1)
    corpus = [text for text in texts for _ in range(rng.randint(1, 3))] + ["hot"] * 60
    tied_rows = [
        (None, "tied"),
        (5, "tied"),
        (5, "tied"),
        (None, "unnamed"),
        (None, "unnamed"),
    ]
    return [
        *zip(rng.sample(range(-99, 999), len(corpus)), corpus),
        *tied_rows,
        (5, "same id"),
    ]


def reference_exact_duplicates(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append((doc_id, text))
    marked = Counter()
    for members in groups.values():
        members.sort(
            key=lambda member: (member[0] is not None, member[0] or 0), reverse=True
        )
        marked.update(
            (*row, members[0][0], len(members), n == 0) for n, row in enumerate(members)
        )
    return marked


def test_groups_rows_by_identical_text(shuffling_spark, rows):
    marked_df = mark_exact_duplicates(
        with_clashing_columns(make_documents_df(shuffling_spark, rows))
    )
    assert collect_row_counts(
        marked_df.select("doc_id", "text", "keep_id", "group_size", "kept")
    ) == reference_exact_duplicates(rows)


def test_deduplication_keeps_one_unchanged_row_per_text(spark, rows):
    input_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert collect_row_counts(deduplicated_df.select("doc_id", "text", "kept")) == {
        (*row[:2], "extra"): 1 for row in reference_exact_duplicates(rows) if row[-1]
    }


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    query = queries.exact_duplicate_groups
    assert_same_rows(
        query(spark, corpus_dir).toArrow(), run_sql(get_query_sql(query), corpus_dir)
    )
