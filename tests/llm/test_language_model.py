from __future__ import annotations

import random
from collections import Counter
from math import log10

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import batches, language_model, queries
from skyledger.llm.backoff_automaton import Smoothing
from skyledger.llm.language_model import SCORE_COLUMNS, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
    split_words,
)

# These sentinel tokens contain spaces, so they cannot collide with a real word.
START, END = "the start", "the end"


class ReferenceModel:
    """Reference n-gram model computed directly from its definition, without the automaton."""

    def __init__(self, texts: list[str | None], smoothing: Smoothing) -> None:
        self.smoothing = smoothing
        self.counts, self.followers = Counter(), Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(len(ngram)))
            self.followers.update(ngram[start:-1] for start in range(len(ngram)))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (
            START,
            *(word.encode().lower().decode() for word in split_words(text)),
            END,
        )
        order = self.smoothing.order
        return [
            tokens[max(stop - order, 0) : stop] for stop in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        context_count = self.followers[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (context_count + len(self.vocabulary) + 1)
        prior = self.smoothing.strength * max(context_count, 1) ** self.smoothing.growth
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.followers[()],
            sum(log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(log10(self.chance(ngram)) for ngram in ngrams),
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("aaaAbbcdÉé", k=rng.randrange(300))) for _ in range(40)
    ]
    texts += (
        [generate_prose(n % 7, 40) for n in range(30)]
        + EDGE_CASE_TEXTS * 2
        + [generate_prose(9, 20_000)]
    )
    return [(rng.choice([1, 1, 2, None]), text) for text in texts]


@pytest.mark.parametrize(
    "context", [(START,), (START, "a"), ("a", "b"), ("x", "a"), ("a", "x")]
)
def test_smoothed_probabilities_sum_to_one(rows, context):
    model = ReferenceModel([text for _, text in rows], Smoothing())
    probabilities = (
        model.chance((*context, word)) for word in [*model.vocabulary, "x"]
    )
    assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 300), (5, 10**6)])
def test_automaton_scores_match_reference_model(spark, rows, order, block_bytes):
    smoothing = Smoothing(order, strength=2)
    model = ReferenceModel([text for doc_id, text in rows if doc_id == 1], smoothing)
    scored = score_texts(
        with_clashing_columns(make_documents_df(spark, rows)),
        smoothing,
        learn_from=F.col("doc_id") == 1,
        block_bytes=block_bytes,
    ).collect()
    assert Counter(row[:2] for row in scored) == Counter(rows)
    for row in scored:
        assert [row[name] for name in SCORE_COLUMNS] == pytest.approx(
            model.scores(row.text)
        )


def test_words_with_colliding_hashes_are_scored_as_same_token(monkeypatch):
    monkeypatch.setattr(batches, "xxh3_64_intdigest", len)
    block = language_model._TextBlock.of_texts(pa.array(["a b cc a"]), pa.array([True]))
    blocks = pa.table(block.as_row() | {"block": [0], "given": [[1]]})
    requests = pa.Table.from_batches(
        language_model._build_ngram_requests(blocks.to_batches(), 1, shards=1)
    )
    counts = language_model._lookup_ngram_counts(requests).append_column(
        "length", [[1]]
    )
    denominator = counts["total"][0].as_py() + counts["kinds"][0].as_py() + 1
    (row,) = language_model._score_block(
        blocks, counts, denominator, Smoothing(1)
    ).to_pylist()
    merged = "a a cc a"
    assert row["score"] == pytest.approx(
        ReferenceModel([merged], Smoothing(1)).scores(merged)[-1]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(
        make_documents_df(spark, [(1, "a b")]), learn_from=F.lit(False)
    ).collect()
    assert [row[name] for name in SCORE_COLUMNS] == [3, 0, 0, 0, 0]
    assert score_texts(make_documents_df(spark, [])).isEmpty()


def test_query_beats_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    scored = queries.language_model_scores(spark, corpus_dir).collect()
    held_out = [row for row in scored if row.held_out]
    assert 0.1 < len(held_out) / len(scored) < 0.2
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
