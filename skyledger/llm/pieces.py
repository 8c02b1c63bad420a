"""Text normalization and pre-tokenization for byte-pair encoding (BPE).

The steps come from a ``tokenizer.json`` file. Its token ids are defined by the ``tokenizers``
library, which uses different Unicode versions than Python. All versions agree on the characters in
Unicode 3.2, so texts with newer characters fall back to that library, which is slower.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property, partial
from typing import Any

import regex
from tokenizers import Tokenizer

TokenizerStep = dict[str, Any]

# Split pattern of the ByteLevel pre-tokenizer: contractions, letters, digits, symbols, whitespace.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile("[^\0-ǿ]")


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 is unchanged, the rest start at U+0100."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 256)
    }


CHAR_TO_BYTE = _build_byte_alphabet()


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to raw bytes."""
    return bytes(CHAR_TO_BYTE[char] for char in token)


def _flatten_steps(step: TokenizerStep | None, key: str) -> list[TokenizerStep]:
    if step is None:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [leaf for child in step[key] for leaf in _flatten_steps(child, key)]


def _compile_step_pattern(step: TokenizerStep) -> regex.Pattern:
    return regex.compile(
        step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    )


def _lowercase_per_char(text: str) -> str:
    """Lowercase text without Python's special handling of word-final sigma."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: TokenizerStep) -> Callable[[str], str]:
    match step["type"]:
        case "NFC" | "NFD" | "NFKC" | "NFKD":
            return partial(unicodedata.normalize, step["type"])
        case "Lowercase":
            return _lowercase_per_char
        case "Replace":
            return partial(
                _compile_step_pattern(step).sub, step["content"].replace("\\", r"\\")
            )
    raise ValueError(f"the normalizer {step['type']} is not supported")


def _get_pre_tokenizer_pattern(steps: list[TokenizerStep]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN)
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split_step,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return _compile_step_pattern(split_step)
    raise ValueError(
        "only byte-level pre-tokenizers that keep one pattern's matches are supported"
    )


class PreTokenizer:
    """Splits texts into pre-tokens according to a ``tokenizer.json`` definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._normalizers = list(
            map(_build_normalizer, _flatten_steps(config["normalizer"], "normalizers"))
        )
        self._pattern = _get_pre_tokenizer_pattern(
            _flatten_steps(config["pre_tokenizer"], "pretokenizers")
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _cut_by_library(self, text: str) -> list[str]:
        normalized = (
            self._library.normalizer.normalize_str(text) if self._normalizers else text
        )
        pieces = self._library.pre_tokenizer.pre_tokenize_str(normalized)
        return [spelled_bytes(piece).decode() for piece, _ in pieces]

    def cut(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text, which must not contain added tokens."""
        non_latin_chars = set(_NON_LATIN_PATTERN.findall(text))
        if self._pattern.groups or "Cn" in map(
            unicodedata.ucd_3_2_0.category, non_latin_chars
        ):
            return self._cut_by_library(text)
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)
