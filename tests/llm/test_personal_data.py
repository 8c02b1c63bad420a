"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from skyledger.llm import queries
from skyledger.llm.personal_data import find_personal_data, mask_personal_data
from skyledger.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def by_form(row) -> list[tuple]:
    return [span[:3] for span in row.spans if span.evidence is None]


def test_rule_based_spans_match_reference_patterns(spark):
    fragments = [
        *"a_.@-+ ()\n😀é07",
        "b@c.de",
        "1.2.3.4",
        "256",
        "0000000000001",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "😀 a@b.example " * 30_000]
    docs_df = make_documents_df(
        spark, [(rng.choice([1, None]), text) for text in texts + texts[:9]]
    )
    results = (
        find_personal_data(with_clashing_columns(docs_df))
        .select("text", "spans")
        .collect()
    )
    assert len(results) == len(texts) + 9
    for row in results:
        assert by_form(row) == reference_pii_spans(row.text), row.text


def test_long_inputs_avoid_stack_overflow_and_quadratic_runtime(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 250_000,
    ]
    spans_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), keep=["doc_id"]
    )
    assert list(map(by_form, sorted(spans_df.collect()))) == [
        [],
        [],
        [],
        [("email", 0, 500_003)],
    ]


@pytest.fixture(scope="module")
def bootstrapped(shuffling_spark):
    phones = [f"+1 555 010 01{n:02}" for n in range(50)]
    local_numbers = [f"555-02{n:02}" for n in range(6)]
    texts = [f"Call: {number}" for number in phones + local_numbers]
    # The "fax" pattern matches no seeds, only values discovered through the "call" pattern.
    texts += [f"fax {number}" for number in [*local_numbers, "555-0300"]]
    # The "the" pattern has low precision: it matches many seeds, but mostly ordinary words.
    texts += [f"the {number}" for number in [*phones, "555-0400"]] + ["the cat " * 500]
    # A single distinct seed is insufficient support, regardless of how often it occurs.
    texts += [f"order {phones[0]}"] * 50 + ["order 555-0500"]
    texts += [f"badge EMP-{n}00" for n in range(1, 6)] + [
        "call me",
        "+4111111111111111@a.example",
    ]
    badges = [{"value": f"EMP-{n}00", "kind": "staff"} for n in range(1, 5)]
    seeds_df = create_local_df(shuffling_spark, badges, "value string, kind string")
    return find_personal_data(
        make_documents_df(shuffling_spark, enumerate([*texts, None])), seeds=seeds_df
    )


def test_bootstrapping_expands_seeds_without_semantic_drift(bootstrapped):
    evidence_by_value = {
        row.text[span.start : span.end]: span.evidence
        for row in bootstrapped.collect()
        for span in row.spans
        if span.kind == "identifier" and not row.text.startswith("fax 555-02")
    }
    assert {
        value: evidence.resembles for value, evidence in evidence_by_value.items()
    } == {
        **{f"555-02{n:02}": "phone" for n in range(6)},
        "555-0300": "phone",
        **{f"EMP-{n}00": "staff" for n in range(1, 6)},
    }
    assert evidence_by_value["555-0200"][:2] == (pytest.approx(50 / 57), "call _")
    assert evidence_by_value["555-0300"][:2] == (
        pytest.approx(50 / 57 * 6 / 8),
        "fax _",
    )


def test_masking_replaces_spans_and_merges_overlaps(bootstrapped):
    masked = dict(mask_personal_data(bootstrapped).select("text", "masked").collect())
    assert masked["Call: +1 555 010 0100"] == "Call: <phone>"
    assert masked["fax 555-0300"] == "fax <identifier>"
    assert masked["+4111111111111111@a.example"] == "<email>"
    assert (masked["call me"], masked[None]) == ("call me", "")


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_query_hashes_rule_based_spans_and_detects_secrets(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    text_by_id = dict(docs_df.select("doc_id", "text").collect())
    spans_df, prefixes = queries.personal_data_spans(spark, corpus_dir), []
    assert not uses_python_udf(spans_df)
    for row in spans_df.collect():
        text = text_by_id.pop(row.doc_id)
        spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in spans) for kind in REFERENCE_PII_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        prefixes += [
            text[: int(start)] for start in re.findall(r"identifier:(\d+)", row.spans)
        ]
    assert not text_by_id
    assert prefixes and all(
        prefix.endswith(("password=", 'token = "')) for prefix in prefixes
    )
