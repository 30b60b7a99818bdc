"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

The recursions are vectorised across sequences, one symbol per step. To bound the number of steps,
long sequences are split into segments of at most `LANE_LENGTH` symbols that are processed as a
batch. The result is still exact: each segment is first reduced to a transfer matrix from its first
state to its last, and chaining these gives the state distributions at every segment boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vigilake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

LANE_LENGTH = 1024


class Hmm(NamedTuple):
    """Initial, transition and emission probabilities or expected counts, with one row per state."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def log_likelihoods(hmm: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each non-empty sequence, summed over all state paths."""
    batch = _SegmentBatch(hmm, symbols, offsets)
    log_probs = np.zeros(len(batch.sequence))
    for _, scale in batch.forward():
        log_probs[: len(scale)] += np.log10(scale)
    return np.bincount(batch.sequence, log_probs)


def expected_counts(
    hmm: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[Hmm, float]:
    """Return the Baum-Welch counts of non-empty sequences, and their joint log10 probability."""
    batch = _SegmentBatch(hmm, symbols, offsets)
    alphas, scales = zip(*batch.forward())
    beta = batch.beta_after
    transitions = np.zeros_like(hmm.transition)
    for step in reversed(range(len(alphas))):
        obs, num_active = batch.steps[step], len(scales[step])
        # Overwrite this step's forward probabilities with its state posteriors in place.
        gamma = np.multiply(alphas[step], beta[:, :num_active], out=alphas[step])
        total = gamma.sum(axis=0)
        gamma /= total
        weighted_beta = (
            hmm.emission.take(obs, axis=1)
            * beta[:, :num_active]
            / (total * scales[step])
        )
        transitions += (
            alphas[step - 1][:, :num_active] if step else batch.alpha_before
        ) @ weighted_beta.T
        beta[:, :num_active] = hmm.transition @ weighted_beta

    num_states, num_symbols = hmm.emission.shape
    obs = np.concatenate(batch.steps)
    emissions = [
        np.bincount(
            obs, np.concatenate([gamma[state] for gamma in alphas]), num_symbols
        )
        for state in range(num_states)
    ]
    counts = Hmm(
        alphas[0][:, batch.opens].sum(axis=1),
        transitions * hmm.transition,
        np.array(emissions),
    )
    return counts, float(np.log10(np.concatenate(scales)).sum())


class _SegmentBatch:
    """Sequence segments, longest first, with forward and backward boundary probabilities."""

    def __init__(self, hmm: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> None:
        segment_counts = -(-np.diff(offsets) // LANE_LENGTH)
        seq_ids = offsets_to_row_indices(lengths_to_offsets(segment_counts))
        positions = concat_ranges(0, segment_counts)
        starts = offsets[seq_ids] + positions * LANE_LENGTH
        lengths = np.minimum(LANE_LENGTH, offsets[seq_ids + 1] - starts)
        order = np.argsort(-lengths, kind="stable")
        symbols = symbols.astype(np.intp)

        split_idx = order[segment_counts[seq_ids[order]] > 1]
        transfer = dict(
            zip(
                split_idx,
                _transfer_matrices(
                    hmm,
                    _symbols_by_step(symbols, starts[split_idx], lengths[split_idx]),
                ),
            )
        )
        prior = np.repeat(hmm.initial[:, None], len(starts), axis=1)
        alpha_before = np.zeros_like(prior)
        beta_after = np.ones_like(prior)
        for segment in np.flatnonzero(positions):
            alpha = transfer[segment - 1] @ prior[:, segment - 1]
            alpha_before[:, segment] = alpha / alpha.sum()
            prior[:, segment] = alpha_before[:, segment] @ hmm.transition
        for segment in np.flatnonzero(positions)[::-1]:
            beta = hmm.transition @ (beta_after[:, segment] @ transfer[segment])
            beta_after[:, segment - 1] = beta / beta.sum()

        self.hmm = hmm
        self.steps = _symbols_by_step(symbols, starts[order], lengths[order])
        self.sequence = seq_ids[order]
        self.opens = positions[order] == 0
        self.prior = prior.take(order, axis=1)
        self.alpha_before = alpha_before.take(order, axis=1)
        self.beta_after = beta_after.take(order, axis=1)

    def forward(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's forward probabilities, normalised per segment, and scaling factors."""
        prior = self.prior
        for obs in self.steps:
            alpha = self.hmm.emission.take(obs, axis=1)
            alpha *= prior[:, : len(obs)]
            scale = alpha.sum(axis=0)
            alpha /= scale
            prior = self.hmm.transition.T @ alpha
            yield alpha, scale


def _symbols_by_step(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the symbols of the active segments at each step. `lengths` must be non-increasing."""
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=1)))
    return [
        symbols.take(starts[:count] + step) for step, count in enumerate(active_counts)
    ]


def _transfer_matrices(hmm: Hmm, steps: list[np.ndarray]) -> np.ndarray:
    """Return P(symbols, last state | first state) for each segment, up to a scaling factor."""
    num_states = len(hmm.initial)
    prior = np.repeat(np.eye(num_states)[:, :, None], len(steps[0]), axis=2)
    transfer = np.empty_like(prior)
    for obs in steps:
        prior = prior[:, :, : len(obs)]
        scaled_emission = hmm.emission.take(obs, axis=1) / prior.sum(axis=(0, 1))
        alpha = transfer[:, :, : len(obs)] = prior * scaled_emission[:, None]
        prior = (hmm.transition.T @ alpha.reshape(num_states, -1)).reshape(alpha.shape)
    return transfer.transpose(2, 0, 1)
