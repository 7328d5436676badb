"""Forward-backward algorithm for hidden Markov models, vectorized over a batch of sequences.

Each time step is normalized to prevent underflow on long texts, and the log scaling factors sum to
the exact log-likelihood. See Rabiner, "A Tutorial on Hidden Markov Models" (1989).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from loadquay.llm.batches import sizes_to_offsets, sum_segments

_INITIAL_SELF_TRANSITION_PROB = 0.9
# Pseudocounts per symbol for smoothing emissions towards the corpus unigram distribution.
_PRIOR_PER_SYMBOL = 0.5


class PackedSequences:
    """Non-empty sequences in time-major order, longest first, so each time step is one slice."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths))
        batch_sizes = np.bincount(lengths)[::-1].cumsum()[::-1][1:]
        step_offsets = sizes_to_offsets(batch_sizes)
        time_steps = np.arange(len(symbols)) - np.repeat(offsets[:-1], lengths)
        self.offsets = offsets
        self.places = step_offsets[time_steps] + np.repeat(ranks, lengths)
        self.steps = [slice(*span) for span in pairwise(step_offsets.tolist())]
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols


@dataclass(frozen=True)
class ExpectedCounts:
    """Expected start, transition and emission counts, which can be summed across partitions."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_vector(cls, vector: np.ndarray, states: int) -> ExpectedCounts:
        """Rebuild the counts from the output of :meth:`to_vector`."""
        rows = vector.reshape(-1, states)
        return cls(rows[0], rows[1 : states + 1], rows[states + 1 :])

    def to_vector(self) -> np.ndarray:
        """Return all counts as one flat array."""
        return np.vstack([self.start, self.transition, self.emission]).ravel()


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, unigram: np.ndarray, states: int, seed: int) -> HiddenMarkovModel:
        """Initialize a model with sticky transitions and random emissions to break symmetry."""
        noise = np.random.default_rng(seed).gamma(2.0, size=(len(unigram), states))
        emission = unigram[:, None] * noise
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls(
            np.full(states, 1 / states), transition, emission / emission.sum(axis=0)
        )

    @classmethod
    def estimate(cls, counts: ExpectedCounts, unigram: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from the counts (M-step), with smoothing to avoid zero probabilities."""
        start = counts.start + 1
        transition = counts.transition + 1
        emission = counts.emission + _PRIOR_PER_SYMBOL * len(unigram) * unigram[:, None]
        return cls(
            start / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        scales = np.concatenate([scale for _, scale in self._forward(sequences)])
        return sum_segments(np.log10(scales)[sequences.places], sequences.offsets)

    def expected_counts(self, sequences: PackedSequences) -> ExpectedCounts:
        """Compute expected counts with the forward-backward algorithm (E-step)."""
        symbols = sequences.symbols
        steps = sequences.steps
        num_states = len(self.start)
        # Holds the forward probabilities until the backward pass converts them to posteriors.
        posteriors = np.empty((len(symbols), num_states), np.float32)
        scales = np.empty((len(symbols), 1))
        for step, (forward, scale) in zip(steps, self._forward(sequences)):
            posteriors[step], scales[step, 0] = forward, scale

        backward = np.ones((steps[0].stop, num_states))
        transition_weights = np.zeros((num_states, num_states))
        for step, prev_step in pairwise(reversed(steps)):
            active_backward = backward[: step.stop - step.start]
            posteriors[step] *= active_backward
            weighted_backward = self.emission.take(symbols[step], axis=0)
            weighted_backward *= active_backward
            weighted_backward /= scales[step]
            transition_weights += (
                posteriors[prev_step][: len(active_backward)].T @ weighted_backward
            )
            np.matmul(weighted_backward, self.transition.T, out=active_backward)
        posteriors[steps[0]] *= backward

        emission_counts = [
            np.bincount(symbols, posterior, len(self.emission))
            for posterior in posteriors.T
        ]
        return ExpectedCounts(
            posteriors[steps[0]].sum(axis=0),
            transition_weights * self.transition,
            np.stack(emission_counts, 1),
        )

    def _forward(
        self, sequences: PackedSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the normalized forward probabilities and scaling factors for each time step."""
        predicted = self.start[None, :]
        ones = np.ones(len(self.start))
        for step in sequences.steps:
            forward = self.emission.take(sequences.symbols[step], axis=0)
            forward *= predicted[: len(forward)]
            scale = forward @ ones
            forward /= scale[:, None]
            yield forward, scale
            predicted = forward @ self.transition
