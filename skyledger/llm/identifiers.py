"""Pattern-based detection of PII and of a broader class of candidate identifiers.

The patterns run in linear time without growing the stack: possessive quantifiers prevent
backtracking, and a lookbehind stops a failed match from being retried in the same character run.
"""

from __future__ import annotations

from typing import NamedTuple

from skyledger.functions.expressions import first_match, literal
from skyledger.llm.columns import let
from skyledger.llm.spans import find_match_spans


class PiiRule(NamedTuple):
    """A rule for one PII type: a regex ``pattern`` and a SQL ``check`` of the matched ``{value}``.

    ``sign`` is a cheap prefilter: only texts that satisfy it can contain a match.
    """

    kind: str
    pattern: str
    check: str
    sign: str


_DIGITS = "regexp_replace({value}, '[^0-9]+', '')"
_LUHN_SUM = (
    "aggregate(transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),"
    " 0, (total, n) -> total + if(n > 9, n - 9, n))"
)

PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "contains(text, '@')",
    ),
    PiiRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split({value}, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
        "has_digits",
    ),
    PiiRule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            "digits",
            _DIGITS,
            f"length(digits) BETWEEN 14 AND 19 AND {_LUHN_SUM} % 10 = 0",
        ),
        "has_digits",
    ),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        let("digits", _DIGITS, "length(digits) BETWEEN 10 AND 15"),
        "contains(text, '+')",
    ),
)

# Candidate identifiers: grouped digits, or a token of six or more characters with a digit or an @.
_TOKEN_CHAR = r"[\p{L}\p{N}._%+@/-]"
_GROUPED_DIGITS = r"\+?\(?[0-9][0-9 ().-]{5,}[0-9](?![._%+@/-]?[\p{L}\p{N}])"
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?:{_GROUPED_DIGITS}|(?={_TOKEN_CHAR}*[0-9@]){_TOKEN_CHAR}{{5,}}[\p{{L}}\p{{N}}])"


def find_pii_spans() -> str:
    """Build SQL for all validated ``PII_RULES`` matches in ``text``, as structs sortable by start."""
    rule_exprs = []
    for rule_index, rule in enumerate(PII_RULES):
        valid_matches = f"filter({find_match_spans(rule.pattern)}, m -> {rule.check.format(value='m.value')})"
        span = f"struct(m.start AS start, {rule_index} AS form_no, m.end AS end, '{rule.kind}' AS kind)"
        rule_exprs.append(
            f"if({rule.sign}, transform({valid_matches}, m -> {span}), array())"
        )
    return f"concat({', '.join(rule_exprs)})"


def detect_pii_type(value: str) -> str:
    """Build SQL for the first PII type with a validated match in ``value``, or null if none."""
    return first_match(
        {
            rule.kind: f"exists(regexp_extract_all({value}, {literal(rule.pattern)}, 0),"
            f" found -> {rule.check.format(value='found')})"
            for rule in PII_RULES
        }
    )


def looks_random(value: str) -> str:
    """Build a SQL predicate for long tokens with repeated letter-digit transitions, like API keys."""
    return f"({value} RLIKE '^[A-Za-z0-9]{{16,}}$' AND regexp_count({value}, '[A-Za-z][0-9]') >= 3)"
