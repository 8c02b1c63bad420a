"""Banded sequence alignment using the diagonal transition algorithm (Ukkonen, 1985)."""

from __future__ import annotations

import numpy as np

_COMPARISON_BATCH_SIZE = 1024**2


def _extend_diagonals(
    a: np.ndarray, b: np.ndarray, diagonals: np.ndarray, frontier: np.ndarray
) -> None:
    """Advance ``frontier`` in place along each diagonal while the sequences match."""
    ends = np.minimum(len(a), len(b) - diagonals)
    np.minimum(frontier, ends, out=frontier)
    active = np.flatnonzero(frontier < ends)
    stride = 1
    while len(active):
        rows = frontier[active, None] + np.arange(stride)
        matches = a.take(rows, mode="clip") == b.take(
            rows + diagonals[active, None], mode="clip"
        )
        matches &= rows < ends[active, None]
        frontier[active] += np.logical_and.accumulate(matches, axis=1).sum(axis=1)
        active = active[matches.all(axis=1)]
        stride = min(stride * 32, max(1, _COMPARISON_BATCH_SIZE // max(len(active), 1)))


def banded_edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int | None:
    """Return the Levenshtein distance between two arrays, or None if it exceeds ``limit``.

    Diagonal d pairs ``a[i]`` with ``b[i + d]``. For each edit count, only the furthest row on each
    diagonal is stored, and only for the band of diagonals that can still reach the final cell
    within the limit. Run time therefore scales with the edit count, and memory with the band width.
    """
    target = len(b) - len(a)
    if abs(target) > limit:
        return None
    diagonals = np.zeros(1, np.int64)
    frontier = np.zeros(1, np.int64)
    padding = np.full(2, -2)
    for edits in range(limit + 1):
        _extend_diagonals(a, b, diagonals, frontier)
        if diagonals[0] <= target <= diagonals[-1] and frontier[
            target - diagonals[0]
        ] == len(a):
            return edits
        previous = np.concatenate([padding, frontier, padding])
        frontier = np.maximum(
            previous[:-2], np.maximum(previous[1:-1], previous[2:]) + 1
        )
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
        in_band = np.abs(diagonals - target) < limit - edits
        in_band &= (-len(a) <= diagonals) & (diagonals <= len(b))
        diagonals = diagonals[in_band]
        frontier = frontier[in_band]
    return None
