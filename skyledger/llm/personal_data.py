"""Detect personal data (PII) by format, and then by bootstrapping context patterns.

Every candidate identifier is linked to the lexical patterns whose slot it fills, such as
``phone _``, ``me at _`` and ``at _ today``. Candidates with a known format are the seeds. A pattern
whose distinct instances are mostly of one known kind becomes trusted; its other instances are
labelled with lower confidence, and may in turn make more patterns trusted. This repeats until no
pattern is added, and candidates in trusted slots are then reported (Agichtein and Gravano, 2000).

Two safeguards limit semantic drift. Confidence decays with each step from the seeds, and patterns
must be selective: ``of the _`` may precede only card numbers among candidates, but it precedes
ordinary words far more often.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import literal, named_columns
from skyledger.llm import identifiers
from skyledger.llm.columns import (
    column,
    let,
    pack_columns,
    text_or_empty,
    unpack_columns,
    with_columns_evaluated_once,
)
from skyledger.llm.spans import mask_spans, find_match_spans
from skyledger.operators.frames import create_local_df, union_by_name
from skyledger.operators.lookups import join_large_lookup
from skyledger.operators.scratch import ScratchSpace, materialize
from skyledger.operators.sizing import fits_broadcast

DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern needs ``min_support`` distinct known instances of one kind, a mean confidence of
    ``min_confidence`` over all its distinct instances, and a candidate in at least
    ``min_slot_share`` of its occurrences.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_slot_share: float = 0.2


def _with_passages(rows: DataFrame) -> DataFrame:
    """Add ``passages``: the lowercased words before, between and after a text's candidates."""
    flagged = with_columns_evaluated_once(
        rows, has_digits="text RLIKE '[0-9]'"
    ).selectExpr("*", "has_digits OR contains(text, '@') AS may_have_candidates")
    gaps_expr = f"if(may_have_candidates, split(text, {literal(identifiers.CANDIDATE_PATTERN)}), array(text))"
    words_expr = r"regexp_extract_all(lower(gap), r'\p{L}+', 0)"
    return flagged.selectExpr(
        "*", f"transform({gaps_expr}, gap -> {words_expr}) AS passages"
    )


def _context_patterns_expr(
    second_prev_word: str, prev_word: str, next_word: str
) -> str:
    """Build a SQL array of a slot's context patterns; a pattern is null if a word is missing."""
    return (
        f"array(concat({prev_word}, ' _'), concat({second_prev_word}, ' ', {prev_word}, ' _'),"
        f" concat({prev_word}, ' _ ', {next_word}))"
    )


def _with_spans_and_mentions(rows: DataFrame) -> DataFrame:
    """Return each row with a row id, its format-based spans and its candidate ``mentions``."""
    patterns_expr = _context_patterns_expr(
        "try_element_at(around[n], -2)",
        "try_element_at(around[n], -1)",
        "get(around[n + 1], 0)",
    )
    mention_struct = (
        "struct(m.start AS start, m.end AS end, m.value AS value,"
        f" {identifiers.detect_pii_type('m.value')} AS form, array_compact({patterns_expr}) AS patterns)"
    )
    mentions_expr = f"transform({find_match_spans(identifiers.CANDIDATE_PATTERN)}, (m, n) -> {mention_struct})"
    return (
        _with_passages(rows)
        .selectExpr(
            "given",
            f"{identifiers.find_pii_spans()} AS by_form",
            f"if(may_have_candidates, {let('around', 'passages', mentions_expr)}, array()) AS mentions",
        )
        .selectExpr("*", "monotonically_increasing_id() AS row_no")
    )


def _count_ordinary_word_matches(
    rows: DataFrame, pattern_hashes: DataFrame
) -> DataFrame:
    """Count how often an ordinary word fills each pattern's slot, grouped by ``pattern_hash``."""
    patterns_expr = _context_patterns_expr(
        "get(words, n - 1)", "word", "get(words, n + 2)"
    )
    slots = (
        _with_passages(rows)
        .selectExpr("explode_outer(passages) AS words")
        .selectExpr("words", "posexplode(words) AS (n, word)")
        .where("n + 1 < size(words)")
        .selectExpr(f"explode({patterns_expr}) AS pattern")
        .selectExpr("xxhash64(pattern) AS pattern_hash")
    )
    if fits_broadcast(pattern_hashes):
        slots = slots.join(F.broadcast(pattern_hashes), "pattern_hash", "left_semi")
    return slots.groupBy("pattern_hash").agg(*named_columns(ordinary="count(*)"))


def _build_pattern_graph(
    rows: DataFrame, slots: DataFrame, config: BootstrapConfig, scratch: ScratchSpace
) -> DataFrame:
    """Build ``(pattern, value)`` edges for selective patterns, with their ``instances`` counts."""
    edges = scratch.store(
        slots.groupBy("pattern", "value").agg(*named_columns(mentions="count(*)"))
    )
    frequent_patterns = scratch.store(
        edges.groupBy("pattern")
        .agg(*named_columns(instances="count(*)", filled="sum(mentions)"))
        .where(f"instances >= {config.min_support}")
        .selectExpr("*", "xxhash64(pattern) AS pattern_hash")
    )
    ordinary_counts = _count_ordinary_word_matches(
        rows, frequent_patterns.select("pattern_hash")
    )
    selective_patterns = scratch.store(
        frequent_patterns.join(ordinary_counts, "pattern_hash", "left")
        .where(
            f"filled >= {literal(config.min_slot_share)} * (filled + coalesce(ordinary, 0))"
        )
        .select("pattern", "instances")
    )
    return scratch.store(
        join_large_lookup(
            edges.drop("mentions"), selective_patterns, "pattern", "inner"
        )
    )


def _select_best_kind(scores: DataFrame, key: str) -> DataFrame:
    """Select the highest-confidence kind per key, rounding so summation order has no effect."""
    best_expr = "max(struct(round(confidence, 9) AS confidence, kind))"
    return (
        scores.groupBy(key)
        .agg(*named_columns(best=best_expr))
        .select(key, "best.kind", "best.confidence")
    )


def _score_patterns(
    graph: DataFrame, known_instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score and filter patterns by mean instance confidence, smoothed with one unknown instance."""
    scores = (
        join_large_lookup(graph, known_instances, "value", "inner")
        .groupBy("pattern", "kind")
        .agg(
            *named_columns(
                support="count(*)", confidence="sum(confidence) / (max(instances) + 1)"
            )
        )
        .where(f"support >= {config.min_support}")
    )
    return _select_best_kind(scores, "pattern").where(
        f"confidence >= {literal(config.min_confidence)}"
    )


def _score_instances(graph: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Propagate each trusted pattern's kind and confidence to its instances.

    Only an instance's best score should count, as a slot's patterns are not independent evidence.
    """
    extracted = join_large_lookup(graph, trusted_patterns, "pattern", "inner")
    return extracted.select("value", "kind", "confidence")


def _bootstrap_trusted_patterns(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig, scratch: ScratchSpace
) -> DataFrame:
    """Expand the set of trusted patterns from the seeds until it converges.

    A pattern's confidence is fixed when it is first trusted, so its own matches cannot inflate it.
    """
    known_instances = seeds = scratch.store(
        _select_best_kind(seeds.selectExpr("*", "1D AS confidence"), "value")
    )
    trusted_patterns = create_local_df(
        graph.sparkSession, [], "pattern string, kind string, confidence double"
    )
    prev_trusted_count = 0
    while True:
        new_patterns = _score_patterns(graph, known_instances, config).join(
            trusted_patterns, "pattern", "left_anti"
        )
        trusted_patterns, trusted_count = scratch.store_counting(
            union_by_name([trusted_patterns, new_patterns])
        )
        if trusted_count == prev_trusted_count:
            return trusted_patterns
        prev_trusted_count = trusted_count
        known_instances = scratch.store(
            _select_best_kind(
                union_by_name([seeds, _score_instances(graph, trusted_patterns)]),
                "value",
            )
        )


def _build_seeds(mentions: DataFrame, extra_seeds: DataFrame | None) -> DataFrame:
    kind_expr = (
        f"coalesce(form, if({identifiers.looks_random('value')}, 'secret', NULL))"
    )
    seeds = [mentions.selectExpr("value", f"{kind_expr} AS kind")]
    if extra_seeds is not None:
        seeds.append(extra_seeds.select("value", "kind"))
    return union_by_name(seeds).where("value IS NOT NULL AND kind IS NOT NULL")


def _discover_identifiers(slots: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Collect spans of unknown-format candidates in trusted slots, for each row that has any."""
    span_struct = (
        f"struct(start, {len(identifiers.PII_RULES)} AS form_no, end, '{DISCOVERED_KIND}' AS kind,"
        " evidence)"
    )
    return (
        join_large_lookup(
            slots.where("form IS NULL"), trusted_patterns, "pattern", "inner"
        )
        .repartition("row_no")
        .groupBy("row_no", "start", "end")
        .agg(
            *named_columns(
                evidence="max(struct(confidence, pattern, kind AS resembles))"
            )
        )
        .groupBy("row_no")
        .agg(*named_columns(by_context=f"collect_list({span_struct})"))
    )


def find_personal_data(
    documents: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
    *,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row with the ``keep`` columns and its PII ``spans``, sorted by start then kind.

    A span has a ``kind``, a ``start`` and an ``end``. The kinds ``email``, ``ip``, ``card`` and
    ``phone`` are detected by format and may overlap. The kind ``identifier`` is detected by context,
    and its ``evidence`` holds the ``pattern``, its ``confidence`` and the kind it ``resembles``.

    Tokens that look like random keys, and the ``value`` and ``kind`` pairs in ``seeds``, also act
    as seeds, but are reported only in a trusted slot. A null or empty text has no spans. Texts are
    never truncated. Duplicate rows get the same spans and do not increase pattern support. Empty
    input returns an empty DataFrame.
    """
    rows = pack_columns(documents, keep, text=text_or_empty(text_column))
    scanned = materialize(_with_spans_and_mentions(rows), "personal_data")
    mentions = scanned.selectExpr("row_no", "inline(mentions)")
    slots = mentions.selectExpr("* EXCEPT (patterns)", "explode(patterns) AS pattern")
    with ScratchSpace(documents.sparkSession, "bootstrap") as scratch:
        graph = _build_pattern_graph(rows, slots, config, scratch)
        trusted_patterns = _bootstrap_trusted_patterns(
            graph, _build_seeds(mentions, seeds), config, scratch
        )
        context_spans = materialize(
            _discover_identifiers(slots, trusted_patterns), "personal_data"
        )
    format_spans_expr = (
        "transform(by_form, s -> struct(s.start AS start, s.form_no AS form_no, s.end AS end,"
        " s.kind AS kind, NULL AS evidence))"
    )
    span_struct = (
        "struct(s.kind AS kind, s.start AS start, s.end AS end, s.evidence AS evidence)"
    )
    return unpack_columns(
        scanned.join(context_spans, "row_no", "left"),
        spans=f"transform(sort_array({format_spans_expr} || coalesce(by_context, array())), s -> {span_struct})",
    )


def mask_personal_data(
    documents: DataFrame, *, text_column: str = "text", spans_column: str = "spans"
) -> DataFrame:
    """Add ``masked``: the text with spans replaced by labels like ``<email>``; empty if null."""
    rows = pack_columns(
        documents, text=text_or_empty(text_column), spans=column(spans_column)
    )
    return unpack_columns(rows, masked=mask_spans("text", "spans"))
