"""A chat template with a deterministic parser and round-trip validation of rendered output.

    conversation := turn*
    turn         := "<<SYS>>\\n" field "\\n<</SYS>>"                  a system turn
                  | "<s>[INST] " field " [/INST]"                    a user turn
                  | " " field " </s>"                                an assistant turn
                  | "[ROLE] " field " [/ROLE]" field " [/TURN]"      any other role, and its text

A field must not contain a control string. Escaping inserts a backslash after the first character
of each control string, including those that already look escaped; unescaping removes one. This
keeps the tokenizer from matching control strings in message text. Other backslashes are unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Opening and closing delimiters for the built-in roles.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("<s>[INST] ", " [/INST]"),
    "assistant": (" ", " </s>"),
}
ROLE_OPENING = "[ROLE] "
ROLE_CLOSING = " [/ROLE]"
TURN_CLOSING = " [/TURN]"
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<<SYS>>",
    "<</SYS>>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
)

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPABLE, _ESCAPED = (
    re.compile(
        "|".join(
            rf"{re.escape(control[0])}{escape_pattern}(?=\\*+{re.escape(control[1:])})"
            for control in CONTROL_STRINGS
        )
    )
    for escape_pattern in ("", r"\\")
)


class TemplateError(ValueError):
    """Raised when text does not match the template grammar."""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the ``[start, end)`` code point span of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


def escape(text: str) -> str:
    """Reversibly escape every control string in ``text``."""
    return _ESCAPABLE.sub(lambda match: match[0] + "\\", text)


def unescape(field: str) -> str:
    """Return the original text of an escaped field."""
    return _ESCAPED.sub(lambda match: match[0][0], field) if "\\" in field else field


def _find_field_end(rendered: str, start: int, closing: str) -> int:
    """Return the field's end offset. The next control string must be the one in ``closing``."""
    match = _CONTROL_PATTERN.search(rendered, start)
    if not match or not rendered.endswith(closing, start, match.end()):
        raise TemplateError(f"the field at {start} does not end with {closing!r}")
    return match.end() - len(closing)


def _parse_turn_header(rendered: str, position: int) -> tuple[str, int, str]:
    """Return the role, text start offset and closing delimiter of the turn at ``position``."""
    for role, (opening, closing) in ROLE_DELIMITERS.items():
        if rendered.startswith(opening, position):
            return role, position + len(opening), closing
    if not rendered.startswith(ROLE_OPENING, position):
        raise TemplateError(f"no turn starts at {position}")
    start = position + len(ROLE_OPENING)
    end = _find_field_end(rendered, start, ROLE_CLOSING)
    return unescape(rendered[start:end]), end + len(ROLE_CLOSING), TURN_CLOSING


def parse(rendered: str) -> Iterator[ParsedTurn]:
    """Parse turns from left to right without backtracking."""
    position = 0
    while position < len(rendered):
        role, start, closing = _parse_turn_header(rendered, position)
        end = _find_field_end(rendered, start, closing)
        yield ParsedTurn(Turn(role, unescape(rendered[start:end])), start, end)
        position = end + len(closing)


def _render_turn(role: str, text: str) -> str:
    opening, closing = ROLE_DELIMITERS.get(role) or (
        ROLE_OPENING + role + ROLE_CLOSING,
        TURN_CLOSING,
    )
    return opening + text + closing


def _count_round_trip_turns(rendered: str, turns: Sequence[Turn]) -> int:
    """Count the leading turns that round-trip through the parser unchanged."""
    n_matched = 0
    try:
        for parsed, turn in zip(parse(rendered), turns):
            if parsed.turn != turn:
                break
            n_matched += 1
    except TemplateError:
        return n_matched
    return n_matched


def render(turns: Sequence[Turn]) -> str:
    """Render turns, escaping only those that fail round-trip validation."""
    segments = [_render_turn(*turn) for turn in turns]
    n_valid = 0
    while (
        n_valid := n_valid
        + _count_round_trip_turns("".join(segments[n_valid:]), turns[n_valid:])
    ) < len(turns):
        escaped = _render_turn(*map(escape, turns[n_valid]))
        if escaped == segments[n_valid]:
            raise TemplateError(f"turn {n_valid} does not parse back even when escaped")
        segments[n_valid] = escaped
    return "".join(segments)
