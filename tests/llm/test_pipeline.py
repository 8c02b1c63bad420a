from __future__ import annotations

from collections import Counter

import corpus_pipeline
from skyledger.operators.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (n, generate_prose(n, 200), "en", "small" if n < 10 else None)
        for n in range(30)
    ]
    duplicates = [(100, *clean[0][1:]), (None, *clean[0][1:]), clean[1]]
    near_duplicate = (101, f"{clean[2][1]} more", "en", "small")
    low_quality = [
        (200, text, "en", "small")
        for text in [*EDGE_CASE_TEXTS, generate_prose(99, 200).upper()]
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*clean, *duplicates, near_duplicate, *low_quality])
    )

    input_dtypes, id_counts = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        id_counts[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    assert id_counts["quality_rules"] == Counter([*range(30), 100, None, 1, 101])
    assert id_counts["exact_dedup"] == Counter([*range(1, 30), 100, 101])
    assert id_counts["near_dedup"] == Counter([*range(1, 30), 100])
    # The small source is capped at 20 documents, so the other is allocated the remaining 25.
    assert all(id_counts["source_mix"][doc_id] == 2 for doc_id in [*range(1, 10), 100])
    assert (
        id_counts["source_mix"].total() == 45
        and id_counts["source_mix"].keys() == id_counts["near_dedup"].keys()
    )
    assert id_counts["bpe"] == id_counts["source_mix"]


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    make_documents_df(spark, [(1, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
