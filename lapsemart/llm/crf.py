"""A linear-chain conditional random field (CRF) over token shapes, with one sequence per line.

Computation is vectorized across all lines in a batch. Tokens are packed in time-major order,
longest line first, so each Viterbi or forward-backward step takes only a few NumPy operations.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from lapsemart.llm.batches import lengths_to_offsets, concat_ranges
from lapsemart.llm.word_shapes import FEATURE_MASKS, Tokens

# A token's label depends on the features of this many neighbours on either side.
_CONTEXT_RADIUS = 3
_OFFSETS = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)


class _PackedSequences:
    """Tokens in time-major order. ``steps[t]`` is the row slice for token ``t`` of every line."""

    def __init__(self, tokens: Tokens) -> None:
        lengths = tokens.line_lengths
        longest_first = np.argsort(-lengths, kind="stable")
        widths = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        lines = longest_first[concat_ranges(np.zeros_like(widths), widths)]
        self.steps = [
            slice(*bounds) for bounds in pairwise(lengths_to_offsets(widths).tolist())
        ]
        self.tokens = lengths_to_offsets(lengths)[lines] + np.repeat(
            np.arange(len(widths)), widths
        )

        # Pad both ends of each line with shape 0, which no real token uses.
        codes, shapes = pd.factorize(np.append(0, tokens.shapes))
        positions = self.tokens + _CONTEXT_RADIUS * (lines + 1)
        padded = np.zeros(
            len(codes) + _CONTEXT_RADIUS * (len(lengths) + 1), dtype=np.int32
        )
        padded[positions] = codes[self.tokens + 1]
        self.neighbours = [padded[positions + offset] for offset in _OFFSETS]
        masks = np.array(FEATURE_MASKS)
        self.features = (shapes[:, None] & masks) * len(masks) + np.arange(len(masks))

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) row slices for each time step after the first."""
        pairs = pairwise(self.steps)
        return [(slice(a.start, a.start + b.stop - b.start), b) for a, b in pairs]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: sorted ``features``, ``weights`` by offset and label, and ``transitions``."""

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, tokens: Tokens) -> np.ndarray:
        """Return each token's label in the most likely label sequence for its line (Viterbi)."""
        packed = _PackedSequences(tokens)
        scores = self._emissions(packed).T
        links = packed.links()
        for prev, curr in links:
            incoming = (
                np.ascontiguousarray(scores[:, prev])[:, None]
                + self.transitions[:, :, None]
            )
            scores[:, curr] += incoming.max(axis=0)
        labels = scores.argmax(axis=0)
        for prev, curr in reversed(links):
            labels[prev] = (scores[:, prev] + self.transitions[:, labels[curr]]).argmax(
                axis=0
            )
        unpacked_labels = np.empty_like(labels)
        unpacked_labels[packed.tokens] = labels
        return unpacked_labels

    def label_scores(self, tokens: Tokens) -> np.ndarray:
        """Return emission scores for each token and label, excluding transition scores."""
        packed = _PackedSequences(tokens)
        return self._emissions(packed)[np.argsort(packed.tokens)]

    def _emissions(self, packed: _PackedSequences) -> np.ndarray:
        rows = np.searchsorted(self.features[:-1], packed.features)
        is_known = self.features[rows] == packed.features
        shape_weights = (self.weights[rows] * is_known[..., None, None]).sum(axis=1)
        scores = np.zeros(
            (len(packed.tokens), len(self.transitions)), dtype=self.weights.dtype
        )
        for weights, shapes in zip(shape_weights.swapaxes(0, 1), packed.neighbours):
            scores += weights.take(shapes, axis=0)
        return scores


def fit(
    tokens: Tokens,
    labels: np.ndarray,
    num_labels: int,
    max_iter: int = 80,
    l2_penalty: float = 0.1,
) -> ChainModel:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    packed = _PackedSequences(tokens)
    features = np.unique(packed.features)
    y_true = np.eye(num_labels)[labels[packed.tokens]]

    def build_model(params: np.ndarray) -> ChainModel:
        rows = params.reshape(-1, num_labels)
        weights = rows[num_labels:].reshape(len(features), len(_OFFSETS), num_labels)
        return ChainModel(features, weights, rows[:num_labels])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_lik, *grads = _log_likelihood_and_gradients(
            build_model(params), packed, y_true
        )
        grad = np.concatenate(grads, axis=None)
        return l2_penalty * params @ params / 2 - log_lik, l2_penalty * params - grad

    initial_params = np.zeros((num_labels + len(features) * len(_OFFSETS)) * num_labels)
    return build_model(
        _minimize(compute_loss_and_grad, initial_params, max_iter).astype(np.float32)
    )


def _minimize(loss_fn: Callable, params: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search.

    ``loss_fn`` must return the loss and its gradient.
    """
    loss, grad = loss_fn(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        if np.linalg.norm(grad) < 1e-4:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad / np.linalg.norm(grad), grad)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (
            not (trial := loss_fn(params + direction))[0]
            <= loss + 1e-4 * grad @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params


def _log_likelihood_and_gradients(
    model: ChainModel, packed: _PackedSequences, y_true: np.ndarray
) -> tuple:
    """Compute log-likelihood and transition and weight gradients using scaled forward-backward."""
    scores = model._emissions(packed)
    scores -= scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(scores)
    exp_transitions = np.exp(model.transitions)
    scale = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scale
    backward = np.ones_like(exp_emissions)
    for prev, curr in packed.links():
        incoming = forward[prev] @ exp_transitions * exp_emissions[curr]
        scale[curr] = incoming.sum(axis=1, keepdims=True)
        forward[curr] = incoming / scale[curr]

    observed, expected = np.zeros((2, *exp_transitions.shape))
    for prev, curr in reversed(packed.links()):
        backward_message = exp_emissions[curr] * backward[curr] / scale[curr]
        backward[prev] = backward_message @ exp_transitions.T
        observed += y_true[prev].T @ y_true[curr]
        expected += forward[prev].T @ backward_message * exp_transitions
    log_lik = (
        np.vdot(scores, y_true)
        + np.vdot(observed, model.transitions)
        - np.log(scale).sum()
    )

    shape_grads = np.zeros((len(packed.features), *model.weights.shape[1:]))
    for label, errors in enumerate(
        np.ascontiguousarray((y_true - forward * backward).T)
    ):
        for offset, shapes in enumerate(packed.neighbours):
            shape_grads[:, offset, label] = np.bincount(
                shapes, errors, len(shape_grads)
            )
    weight_grads = np.zeros_like(model.weights)
    np.add.at(
        weight_grads,
        np.searchsorted(model.features, packed.features),
        shape_grads[:, None],
    )
    return log_lik, observed - expected, weight_grads
