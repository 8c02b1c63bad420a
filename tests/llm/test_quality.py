from __future__ import annotations

import re
from collections import Counter
from math import log2, sqrt

import pytest
import regex

from skyledger.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    uses_python_udf,
    with_clashing_columns,
    split_words,
)

GERMAN_STOPWORDS = "der die und in den von"
# Synthetic low-quality texts, each long and varied enough to pass the base rules.
LOW_QUALITY_TEXTS = {
    "shouting": generate_prose(50, 200).upper(),
    "symbols": generate_prose(51, 200).replace(" ", "*** "),
    "table": generate_prose(52, 200).replace(" ", " | "),
    "numbers": " ".join(map(str, range(1000, 1200))),
    "mislabelled": generate_prose(53, 200, GERMAN_STOPWORDS),
}


def reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def jensen_shannon_distance(counts: list[int], expected: list[float]) -> float:
    pairs = [
        (count / sum(counts), prob)
        for count, prob in zip(counts, expected, strict=True)
    ]
    return sqrt(
        sum(p * log2(2 * p / sum(pair)) for pair in pairs for p in pair if p) / 2
    )


@pytest.fixture(scope="module")
def corpus(shuffling_spark):
    rows = [(n, generate_prose(n, 50 + 5 * n), "en", "clean") for n in range(40)]
    rows += [
        (None, generate_prose(n, 50 + 5 * n, GERMAN_STOPWORDS), None, "clean")
        for n in range(20)
    ]
    rows += [
        (1, generate_prose(1, 100_000), "en", "clean"),
        (2, generate_prose(2, 60).upper(), "rare", "clean"),
    ] * 2
    rows += [(3, text, "en", name) for name, text in LOW_QUALITY_TEXTS.items()]
    rows += [
        (4, text, "en", "short")
        for text in [*EDGE_CASE_TEXTS, generate_prose(3, 49), "a a a", "a a a a"]
    ]
    rows += [(5, f"{generate_prose(4, 30)}\r\n" * 3, "en", "repetitive")]
    return with_clashing_columns(make_documents_df(shuffling_spark, rows))


@pytest.fixture(scope="module")
def profiles(corpus):
    return quality.fit_language_profiles(corpus)


@pytest.fixture(scope="module")
def judged(corpus, profiles):
    return quality.evaluate_quality(corpus, profiles=profiles).collect()


def test_base_metrics_match_reference(judged):
    for row in judged:
        metrics = tuple(
            row[name] for name in (*quality.BASE_METRIC_COLUMNS, "base_failed")
        )
        assert metrics == reference_base_metrics(row.text)


def test_computes_jensen_shannon_distances_to_language_profile(judged, profiles):
    profile_by_lang = {profile.language.code: profile for profile in profiles.collect()}
    assert set(profile_by_lang) == {"en", None}
    assert set(profile_by_lang[None].common_words[:6]) == set(GERMAN_STOPWORDS.split())
    for row in judged:
        expected = (None, None)
        if (profile := profile_by_lang.get(row.lang)) and not row.base_failed:
            class_pattern = "|".join(
                f"({char_class})" for char_class in quality.CHARACTER_CLASSES
            )
            class_counts = [
                sum(map(bool, matches))
                for matches in zip(*regex.findall(class_pattern, row.text))
            ]
            word_counts = [
                split_words(row.text).count(word) for word in profile.common_words
            ]
            expected = (
                jensen_shannon_distance(
                    [*class_counts, len(row.text) - sum(class_counts)],
                    profile.class_shares,
                ),
                jensen_shannon_distance(
                    [*word_counts, row.n_words - sum(word_counts)], profile.word_shares
                ),
            )
        assert (row.character_distance, row.word_distance) == pytest.approx(expected)


def test_drops_low_quality_text_and_keeps_clean_text_of_varying_length(
    corpus, profiles, judged
):
    assert [row.source for row in judged if row.kept != (row.source == "clean")] == []
    filtered_df = quality.drop_low_quality(corpus, profiles=profiles)
    assert filtered_df.dtypes == corpus.dtypes
    assert filtered_df.count() == sum(row.kept for row in judged)


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_query_matches_labels_without_python_udf_or_shuffle(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert not uses_python_udf(result_df)
    assert (
        "Exchange hash" not in result_df._jdf.queryExecution().executedPlan().toString()
    )
    labelled_df = result_df.join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    eval_df = labelled_df.where("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(eval_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
