"""Order MinHash sketches (Marçais et al., 2019) and exact pairwise text comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.alignment import banded_edit_distance
from skyledger.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    mix64,
    split_words,
    rolling_hashes,
)

_SLICE_BYTES = 4 * 1024**2
_MATRIX_CELLS = 1024**2
# Keeps a ratio that equals the threshold from falling below it due to floating-point error.
FLOAT_TOLERANCE = 1e-9


def hash_word_sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's lowercased words."""
    for row_slice in bounded_slices(pc.binary_length(texts), _SLICE_BYTES):
        words = split_words(pc.utf8_lower(texts[row_slice]))
        yield from np.split(
            words.hashes[words.codes], lengths_to_offsets(words.per_text)[1:-1]
        )


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of the value at each position."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    counts = np.empty(len(values), np.uint64)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return counts


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap with a power-of-two number of 64-bit words, toggling one bit per shingle.

    Shared shingles cancel under XOR, so the Hamming distance between two bitmaps folded to the same
    length is a lower bound on the number of shingles in which the texts differ.
    """
    num_bits = max(64, 1 << (4 * len(shingles) - 1).bit_length())
    toggle_counts = np.bincount(
        (shingles % num_bits).astype(np.int64), minlength=num_bits
    )
    return np.packbits(toggle_counts % 2).view(np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing settings for near-duplicate detection.

    Two texts are near duplicates if both the multiset Jaccard index of their shingles (each
    ``shingle_words`` long) and their word-level edit similarity (one minus the edit distance over
    the longer length) reach ``threshold``. A sketch has ``tables`` keys, each built from
    ``shingles_per_key`` shingles. With the defaults, a pair at the threshold with no reordering
    shares no key with probability (1 - 0.8^6)^32, or 6e-5.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    shingles_per_key: int = 6
    tables: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0.5 < self.threshold <= 1:
            raise ValueError("threshold must be above 0.5 and at most 1")
        if min(self.shingle_words, self.shingles_per_key, self.tables) < 1:
            raise ValueError(
                "shingle_words, shingles_per_key and tables must be positive"
            )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order, with repeats made distinct by occurrence number.

        A text shorter than ``shingle_words`` produces a single shingle.
        """
        if not len(words):
            return np.ones(1, np.uint64)
        window_hashes = rolling_hashes(words, min(self.shingle_words, len(words)))
        return mix64(mix64(window_hashes) + _count_prior_occurrences(window_hashes))

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per table by hashing its permutation's first shingles in text order."""
        salts = mix64(
            np.arange(1, self.tables + 1, dtype=np.uint64) + self.seed * self.tables
        )
        num_selected = min(self.shingles_per_key, len(shingles))
        batch_size = max(1, _MATRIX_CELLS // len(shingles))
        positions = np.empty((self.tables, num_selected), np.int64)
        for start in range(0, self.tables, batch_size):
            permuted = np.multiply.outer(
                salts[start : start + batch_size] | 1, shingles
            )
            positions[start : start + batch_size] = np.argpartition(
                permuted, num_selected - 1
            )[:, :num_selected]
        selected = shingles[np.sort(positions)] + np.arange(
            num_selected, dtype=np.uint64
        )
        return (mix64(selected).sum(axis=1) + salts).view(np.int64)

    def compare(self, words: np.ndarray, other_words: np.ndarray) -> tuple[int, bool]:
        """Return two word sequences' shared shingle count and whether they are near duplicates."""
        shingles = self.shingles(words)
        other_shingles = self.shingles(other_words)
        overlap = len(np.intersect1d(shingles, other_shingles, assume_unique=True))
        if overlap + FLOAT_TOLERANCE < self.threshold * (
            len(shingles) + len(other_shingles) - overlap
        ):
            return overlap, False
        max_distance = int(
            (1 - self.threshold) * max(len(words), len(other_words)) + FLOAT_TOLERANCE
        )
        return (
            overlap,
            banded_edit_distance(words, other_words, max_distance) is not None,
        )
