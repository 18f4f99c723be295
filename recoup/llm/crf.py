"""A linear-chain conditional random field (CRF) for batched sequence tagging.

Each token has one of a few *token types*, and uses the features of its own and neighbouring types.
Tokens are packed in time-major order, longest sequence first, so that each step of a recurrence
is a single vectorised operation over all sequences still active at that step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from recoup.llm.optimize import minimize

# Context window: the relative positions that contribute features to a token.
OFFSETS = (-2, -1, 0, 1, 2)


class PackedSequences(NamedTuple):
    """Sequences packed in time-major order.

    ``tokens`` holds each column's input index, and ``kinds`` the token type at each context offset,
    or -1 outside the sequence. Time step t spans the columns from ``steps[t]`` to ``steps[t + 1]``.
    """

    tokens: np.ndarray
    kinds: np.ndarray
    steps: list[int]

    def links(self) -> list[tuple[slice, slice]]:
        """Return the (predecessor, current) column slices for each time step after the first."""
        steps = self.steps
        return [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(steps, steps[1:], steps[2:])
        ]


class Weights(NamedTuple):
    """Emission weights [offset, label, feature] and transition weights [previous label, label]."""

    emission: np.ndarray
    transition: np.ndarray


def pack_sequences(token_types: np.ndarray, is_start: np.ndarray) -> PackedSequences:
    """Pack a non-empty token array, where ``is_start`` flags the first token of each sequence."""
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(token_types))
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = np.append(0, np.cumsum(batch_sizes))
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        np.arange(len(token_types)) - step_offsets[time_steps]
    ]
    token_indices = starts[sequence_ids] + time_steps

    pad_width = max(OFFSETS)
    padded_indices = np.arange(len(token_types)) + pad_width * np.cumsum(is_start)
    padded = np.full(padded_indices[-1] + pad_width + 1, -1, np.int32)
    padded[padded_indices] = token_types
    padded_indices = padded_indices[token_indices]
    return PackedSequences(
        token_indices,
        np.stack([padded[padded_indices + offset] for offset in OFFSETS]),
        step_offsets.tolist(),
    )


def viterbi(
    sequences: PackedSequences, features: np.ndarray, weights: Weights
) -> np.ndarray:
    """Decode the most likely label sequences and return the labels in input order.

    ``features`` has one row of feature ids per token type, plus a final row for padding.
    """
    transition = weights.transition.astype(np.float32)
    scores = _compute_emissions(
        sequences, features, weights.emission.astype(np.float32)
    )
    step_pairs = sequences.links()
    for prev, curr in step_pairs:
        scores[:, curr] += (scores[:, None, prev] + transition[:, :, None]).max(axis=0)
    labels = np.zeros(len(sequences.tokens), np.intp)
    last_step = slice(sequences.steps[-2], None)
    labels[last_step] = scores[:, last_step].argmax(axis=0)
    for prev, curr in reversed(step_pairs):
        scores[:, prev] += transition[:, labels[curr]]
        full_prev_step = slice(prev.start, curr.start)
        labels[full_prev_step] = scores[:, full_prev_step].argmax(axis=0)
    unpacked_labels = np.empty_like(labels)
    unpacked_labels[sequences.tokens] = labels
    return unpacked_labels


def fit(
    sequences: PackedSequences,
    features: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    ridge: float = 0.1,
) -> Weights:
    """Fit weights by L2-regularised maximum likelihood. ``labels`` must be in input order."""
    emission_shape = (len(OFFSETS), n_labels, features.max() + 1)

    def unflatten(params: np.ndarray) -> Weights:
        transition, emission = np.split(params, [n_labels**2])
        return Weights(
            emission.reshape(emission_shape), transition.reshape(n_labels, n_labels)
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = negative_log_likelihood(
            sequences, features, labels, unflatten(params)
        )
        return value, np.append(gradient.transition, gradient.emission)

    return unflatten(
        minimize(loss, n_labels**2 + np.prod(emission_shape), ridge, max_steps=50)
    )


def negative_log_likelihood(
    sequences: PackedSequences,
    features: np.ndarray,
    labels: np.ndarray,
    weights: Weights,
) -> tuple[float, Weights]:
    """Compute the loss and its gradient with the scaled forward-backward algorithm."""
    true_labels = labels[sequences.tokens]
    columns = np.arange(len(labels))
    step_pairs = sequences.links()
    scores = _compute_emissions(sequences, features, weights.emission)
    scores -= scores.max(axis=0)
    exp_emission = np.exp(scores)
    exp_transition = np.exp(weights.transition)

    scale = exp_emission.sum(axis=0)
    forward = exp_emission / scale
    for prev, curr in step_pairs:
        unscaled = exp_emission[:, curr] * (exp_transition.T @ forward[:, prev])
        scale[curr] = unscaled.sum(axis=0)
        forward[:, curr] = unscaled / scale[curr]

    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_transition)
    observed = np.zeros_like(exp_transition)
    for prev, curr in reversed(step_pairs):
        message = exp_emission[:, curr] * backward[:, curr] / scale[curr]
        backward[:, prev] = exp_transition @ message
        expected += forward[:, prev] @ message.T
        np.add.at(observed, (true_labels[prev], true_labels[curr]), 1)

    residuals = forward * backward
    residuals[true_labels, columns] -= 1
    residuals_by_type = [
        [
            np.bincount(token_types, label_residuals, len(features))
            for label_residuals in residuals
        ]
        for token_types in sequences.kinds % len(features)
    ]
    true_score = (
        scores[true_labels, columns].sum() + (observed * weights.transition).sum()
    )
    gradient = Weights(
        np.zeros_like(weights.emission), expected * exp_transition - observed
    )
    np.add.at(gradient.emission.T, features, np.array(residuals_by_type).T[:, None])
    return np.log(scale).sum() - true_score, gradient


def _compute_emissions(
    sequences: PackedSequences, features: np.ndarray, emission: np.ndarray
) -> np.ndarray:
    """Compute emission scores [label, column], summing features once per type, not per token."""
    scores = np.zeros((emission.shape[1], len(sequences.tokens)), emission.dtype)
    for offset_weights, token_types in zip(emission, sequences.kinds):
        scores += sum(
            offset_weights[:, feature_ids] for feature_ids in features.T
        ).take(token_types, axis=1)
    return scores
