"""Row-level SQL expressions that find and replace text spans.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

from skyledger.functions.expressions import literal
from skyledger.llm.columns import let


def _prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty integer array.

    The scan takes log n passes, doubling the stride each time. ``combine_template`` combines the
    current element ``own`` with ``{earlier}``, and must be associative.
    """
    combine_expr = combine_template.format(earlier="folded[i - shiftleft(1, sweep)]")
    pass_expr = f"transform(folded, (own, i) -> if(i < shiftleft(1, sweep), own, {combine_expr}))"
    pass_indexes = "sequence(0, int(log2(size(numbers))))"
    return let(
        "numbers",
        values,
        f"aggregate({pass_indexes}, numbers, (folded, sweep) -> {pass_expr})",
    )


def find_match_spans(pattern: str, text: str = "text") -> str:
    """Build SQL for the leftmost non-overlapping matches, with ``start``, ``end`` and ``value``."""
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(hits))"
    segment_lengths = f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    end_offsets = _prefix_scan(segment_lengths, "own + {earlier}")
    span = "struct(stop - length(hit) AS start, stop AS end, hit AS value)"
    return let(
        "hits",
        f"regexp_extract_all({text}, {literal(pattern)}, 0)",
        f"if(size(hits) > 0, zip_with(hits, {end_offsets}, (hit, stop) -> {span}), array())",
    )


def mask_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``<kind>``. Spans must be sorted by start offset.

    Overlapping spans are merged and masked with the kind of the first.
    """
    prev_end = "coalesce(get(reach, i - 1), 0)"
    gap = f"array_join(slice(letters, {prev_end} + 1, span.start - {prev_end}), '')"
    segment = f"if(span.start < {prev_end}, '', concat({gap}, '<', span.kind, '>'))"
    segments = f"array_join(transform({spans}, (span, i) -> {segment}), '')"
    masked_text = f"{segments} || substring({text}, element_at(reach, -1) + 1)"
    chars = f"regexp_extract_all({text}, '(?s).', 0)"
    running_max_end = _prefix_scan(f"{spans}.end", "greatest(own, {earlier})")
    return f"if(size({spans}) > 0, {let('letters', chars, let('reach', running_max_end, masked_text))}, {text})"
