from __future__ import annotations

import random
from collections import Counter

import pytest

from skyledger.llm import queries
from skyledger.llm.mixing import (
    MixConfig,
    allocate_copies,
    assign_cyclic_weights,
    mix_sources,
)
from skyledger.operators.frames import create_local_df
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_clashing_columns,
    split_words,
)


def make_weights_df(spark, weights: dict):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return create_local_df(spark, rows, "source string, weight int")


def reference_mixture_targets(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    targets, remaining = {}, set(sizes)
    while remaining:
        per_weight = (total - sum(targets.values())) / sum(map(weights.get, remaining))
        capped = {
            name
            for name in remaining
            if per_weight * weights[name] > max_copies * sizes[name]
        }
        if not capped:
            return targets | {name: per_weight * weights[name] for name in remaining}
        targets |= {name: max_copies * sizes[name] for name in capped}
        remaining -= capped
    return targets


def test_weights_cycle_over_sources_in_code_point_order_nulls_last(spark):
    sources = ["", "Z", *(f"s{n:03}" for n in range(200)), "\uffff", "😀", None]
    docs_df = make_documents_df(
        spark, [(0, "", None, source) for source in sources[::-1] * 2]
    )
    assert dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1] * 99)
    )


def test_query_meets_redistributed_targets_and_is_deterministic(spark, corpus_dir):
    docs = queries.read_table(spark, corpus_dir, "documents").collect()
    source_by_id = {row.doc_id: row.source for row in docs}
    sizes = Counter()
    for row in docs:
        sizes[row.source] += len(split_words(row.text))
    targets = reference_mixture_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * 9)), 1.5 * sizes.total(), 2
    )

    mixed_df = queries.source_mix(spark, corpus_dir)
    sampled_sizes = Counter()
    assert not uses_python_udf(mixed_df)
    for row in mixed_df.collect():
        source = source_by_id.pop(row.doc_id)
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.copies <= 2 and 0 <= row.copies - row.target // row.source_size <= 1
        sampled_sizes[source] += row.taken
    assert not source_by_id
    assert sampled_sizes == pytest.approx(targets, rel=0.03)
    assert collect_row_counts(
        queries.source_mix(spark, corpus_dir)
    ) == collect_row_counts(mixed_df)


def test_sample_has_fixed_size_and_is_weighted_by_document_length(shuffling_spark):
    sizes = [1] * 3000 + [3] * 3000 + [100] * 10
    rows = [(n, "w " * size, None, "hot") for n, size in enumerate(sizes)]
    docs_df = make_documents_df(shuffling_spark, rows)
    # Inclusion probabilities of 0.1, 0.3 and 1 (shortest to longest) give 4,000 of 13,000 words.
    config = MixConfig(total_share=4 / 13)
    allocated_df = allocate_copies(
        docs_df, make_weights_df(shuffling_spark, {"hot": 1}), config
    )
    copies_by_size = dict(allocated_df.groupBy("size").sum("copies").collect())
    assert sum(copies_by_size.values()) == 300 + 900 + 10
    assert copies_by_size == {
        1: pytest.approx(300, abs=15),
        3: pytest.approx(900, abs=15),
        100: 10,
    }


def test_edge_case_rows_are_upsampled_unchanged_to_max_copies(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    rows = [
        (rng.choice([1, None]), text, None, source)
        for text in texts
        for source in ("a", None)
    ]
    excluded_rows = [(5, "no weight", None, "unlisted"), (6, "", None, "wordless")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows + rows + excluded_rows)
    )
    weights_df = make_weights_df(spark, {"a": 1, None: 9, "wordless": 1})
    mixed_df = mix_sources(docs_df, weights_df, MixConfig(total_share=10, max_copies=3))
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_row_counts(
        mixed_df.select("doc_id", "text", "lang", "source")
    ) == dict.fromkeys(rows, 6)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert allocate_copies(empty_df, assign_cyclic_weights(empty_df, [1])).isEmpty()
