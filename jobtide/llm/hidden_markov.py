"""The forward-backward algorithm for hidden Markov models, vectorized across sequences (Rabiner, 1989)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from jobtide.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# A high initial self-transition probability makes states specialize in co-occurring words from the first iteration.
INITIAL_PERSISTENCE = 0.998
TRANSITION_SMOOTHING = 0.1
EMISSION_SMOOTHING = 0.5


class PackedSequences:
    """Non-empty sequences packed in time-major order: all first symbols, then all second symbols, and so on.

    Sequences are sorted by descending length, so each recursion step is one matrix product over contiguous rows.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.count = len(lengths)
        self.steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
        self.owners = np.argsort(-lengths, kind="stable")[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        self.symbols = symbols[
            lengths_to_offsets(lengths)[self.owners]
            + lengths_to_segment_ids(batch_sizes)
        ].astype(np.intp)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities `start[state]`, `transitions[state, next state]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model whose emissions are random perturbations of the overall symbol frequencies."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_counts), num_states)
        )
        emissions = (
            (symbol_counts[:, None] + 1) * noise / noise.sum(axis=1, keepdims=True)
        )
        transitions = (
            INITIAL_PERSISTENCE * np.eye(num_states)
            + (1 - INITIAL_PERSISTENCE) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a model from summed `expected_counts`, with smoothing to avoid zero probabilities."""
        transitions, emissions = np.split(counts, [1 + counts.shape[1]])
        transitions = transitions + TRANSITION_SMOOTHING
        transitions /= transitions.sum(axis=1, keepdims=True)
        state_counts = emissions.sum(axis=0) + 1
        emissions = emissions + EMISSION_SMOOTHING * state_counts / state_counts.sum()
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        _, scales = self._forward(sequences)
        return np.bincount(sequences.owners, np.log10(scales[:, 0]), sequences.count)

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Return expected counts, a column per state: a start row, transition rows, then an emission row per symbol."""
        state_probs, scales = self._forward(sequences)
        transition_sums = np.zeros_like(self.transitions)
        transitions_t = np.ascontiguousarray(self.transitions.T)
        next_message = np.empty((0, len(self.start)))
        for start, stop in reversed(sequences.steps):
            message = self.emissions.take(sequences.symbols[start:stop], axis=0)
            message /= scales[start:stop]
            active_probs = state_probs[start : start + len(next_message)]
            beta = next_message.dot(transitions_t)
            transition_sums += active_probs.T.dot(next_message)
            active_probs *= beta
            message[: len(next_message)] *= beta
            next_message = message
        emission_counts = [
            np.bincount(sequences.symbols, column, len(self.emissions))
            for column in state_probs.T
        ]
        return np.vstack(
            [
                state_probs[: sequences.count].sum(axis=0),
                transition_sums * self.transitions,
                np.transpose(emission_counts),
            ]
        )

    def _forward(self, sequences: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass, returning P(state | symbols so far) and P(symbol | previous symbols)."""
        alpha = self.emissions.take(sequences.symbols, axis=0)
        scales = np.empty((len(alpha), 1))
        ones = np.ones((len(self.start), 1))
        predicted = np.tile(self.start, (sequences.count, 1))
        for start, stop in sequences.steps:
            step_alpha = alpha[start:stop]
            step_alpha *= predicted[: stop - start]
            step_alpha /= step_alpha.dot(ones, out=scales[start:stop])
            predicted = step_alpha.dot(self.transitions)
        return alpha, scales
