"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Each context seen in training is a state, and each n-gram is an arc from its context, labeled with
its last word. If a state has no arc for the next word, traversal follows its failure arc to the
next shorter context and applies the backoff weight (Allauzen, Mohri and Roark, 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# Reserved token ids for the start and end of each text. Word ids begin at FIRST_WORD.
START, END, FIRST_WORD = range(3)

_ROOT = 0
_LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The distinct n-grams of a single order in a token stream.

    ``ending_at`` holds the index of the n-gram ending at each position, and ``position`` holds the
    end position of one occurrence of each n-gram. ``counts`` cover the whole training corpus.
    """

    ending_at: np.ndarray
    position: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing that uses the lower-order distribution as a prior.

    For a context seen c times, the prior has a pseudocount of ``strength * c ** growth``. It grows
    with c because frequent contexts are followed by more distinct words. Unigrams use add-one
    smoothing, with one extra count shared by all out-of-vocabulary words.
    """

    order: int = 3
    strength: float = 16.0
    growth: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or self.strength <= 0:
            raise ValueError("order and strength must be positive")

    def prior(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the prior weight for each context count."""
        return self.strength * np.maximum(context_counts, 1) ** self.growth


class BackoffAutomaton:
    """The subset of the model's automaton that is reachable from one token stream.

    ``shares`` is the add-one smoothing denominator: the number of training tokens plus the
    vocabulary size plus one. Weights are base 10 logarithms.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        ngrams: Sequence[NGrams],
        shares: int,
        smoothing: Smoothing,
    ) -> None:
        self._memory = len(ngrams) - 1
        self._alphabet = int(tokens.max()) + 1
        arcs = []
        failure_arcs = [(np.array([_ROOT]), np.zeros(1))]
        lower_order = None
        lower_states = None
        lower_probs = None
        n_states = 1
        for current in ngrams:
            words = tokens[current.position]
            if lower_order is None:
                sources = suffixes = np.full(len(words), _ROOT)
                probs = np.where(words == START, 1, (current.counts + 1) / shares)
                has_arc = np.full(len(words), True)
            else:
                context = lower_order.ending_at[current.position - 1]
                suffix = lower_order.ending_at[current.position]
                sources = lower_states[context]
                suffixes = lower_states[suffix]
                context_counts = lower_order.counts[context]
                prior = smoothing.prior(context_counts)
                probs = (current.counts + prior * lower_probs[suffix]) / (
                    context_counts + prior
                )
                has_arc = current.counts > 0

            is_state = (
                (current.counts > 0) & (words != END) & (current is not ngrams[-1])
            )
            targets = np.where(is_state, n_states + np.cumsum(is_state) - 1, suffixes)
            labels = sources * self._alphabet + words
            arcs.append((labels[has_arc], targets[has_arc], np.log10(probs[has_arc])))
            prior = smoothing.prior(current.counts[is_state])
            failure_arcs.append(
                (
                    suffixes[is_state],
                    np.log10(prior / (current.counts[is_state] + prior)),
                )
            )
            n_states += int(is_state.sum())
            lower_order = current
            lower_states = targets
            lower_probs = probs

        labels, self._arc_target, self._arc_weight = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(labels)
        self._failure_target, self._failure_weight = map(
            np.concatenate, zip(*failure_arcs)
        )

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place, backing off as needed, and return the log probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + words[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            log_probs[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Read the stream from left to right and return the log probability of each token.

        The stream is split into lanes for vectorized processing. A state depends only on the last
        ``order - 1`` tokens, so priming each lane with that many preceding tokens puts it in
        exactly the state where the previous lane ends.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        padded = np.pad(tokens, (self._memory, _LANE_TOKENS), constant_values=END)
        states = np.full(len(starts), _ROOT)
        steps = range(self._memory + _LANE_TOKENS)
        log_probs = [self._advance(states, padded[starts + step]) for step in steps]
        return np.column_stack(log_probs[self._memory :]).ravel()[: len(tokens)]
