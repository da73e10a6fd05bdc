"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one hidden layer. The output is a class-factored softmax (Goodman,
"Classes for Fast Maximum Entropy Training", 2001): it predicts a class, then a member of that
class, so it is exactly normalised at the cost of two small softmaxes.
"""

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from postlens.llm.batches import counts_to_bounds, run_bounds

CONTEXT_RADIUS = 2
CLASSES = MEMBERS = 52
VOCAB_SIZE = CLASSES * MEMBERS

# Pads context windows that extend past either end of a text.
PAD_TOKEN = 0

_EMBEDDING_DIM = 8
# The last hidden unit is fixed at 1 and acts as the bias input of the output layers.
_HIDDEN_DIM = 24
_LAYER_SHAPES = (
    (VOCAB_SIZE, _EMBEDDING_DIM),
    (_HIDDEN_DIM, 2 * CONTEXT_RADIUS * _EMBEDDING_DIM),
    (CLASSES, _HIDDEN_DIM),
    (CLASSES, MEMBERS, _HIDDEN_DIM),
)
_LAYER_BOUNDS = counts_to_bounds([math.prod(shape) for shape in _LAYER_SHAPES])

# Adam's moment decay rates (beta1, beta2) and epsilon, which damps updates from small gradients.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_DAMPING = 0.1


class _Layers(NamedTuple):
    """Per-layer views into a flat weight or gradient vector."""

    embedding: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray


def _layers(weights: np.ndarray) -> _Layers:
    return _Layers(
        *map(np.reshape, np.split(weights, _LAYER_BOUNDS[1:-1]), _LAYER_SHAPES)
    )


def init_weights(token_counts: np.ndarray, seed: int) -> np.ndarray:
    """Initialise the weights so the network starts as the unigram model of `token_counts`."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(_LAYER_BOUNDS[-1], np.float32)
    layers = _layers(weights)
    layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
    layers.hidden[:] = rng.normal(
        0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
    )
    smoothed_counts = token_counts.reshape(CLASSES, MEMBERS) + 0.1
    layers.classes[:, -1] = np.log(smoothed_counts.sum(axis=1))
    layers.members[:, :, -1] = np.log(smoothed_counts)
    return weights


def context_windows(
    tokens: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the tokens on both sides of each position, padded at the text boundaries `bounds`."""
    shift = CONTEXT_RADIUS * np.repeat(np.arange(1, len(bounds)), np.diff(bounds))
    padded = np.full(
        len(tokens) + CONTEXT_RADIUS * len(bounds), PAD_TOKEN, tokens.dtype
    )
    padded[np.arange(len(tokens)) + shift] = tokens
    return padded[
        (positions + shift[positions])[:, None]
        + np.r_[-CONTEXT_RADIUS:0, 1 : CONTEXT_RADIUS + 1]
    ]


class ForwardPass:
    """A forward pass over one batch, with one column per example. Input must be sorted by target."""

    def __init__(self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray):
        self._layers = _layers(weights)
        self._contexts = contexts
        self._inputs = self._layers.embedding.take(contexts, axis=0).reshape(
            len(targets), -1
        )
        self._hidden = np.tanh(self._layers.hidden @ self._inputs.T)
        self._hidden[-1] = 1

        classes, members = np.divmod(targets, MEMBERS)
        spans = pairwise(run_bounds(classes).tolist())
        self._spans = [(classes[start], slice(start, end)) for start, end in spans]
        self._chosen = (
            [[0], [1]],
            np.array([classes, members]),
            np.arange(len(targets)),
        )

        logits = np.empty((2, CLASSES, len(targets)), np.float32)
        np.matmul(self._layers.classes, self._hidden, out=logits[0])
        for class_id, span in self._spans:
            np.matmul(
                self._layers.members[class_id],
                self._hidden[:, span],
                out=logits[1, :, span],
            )
        logits -= logits.max(axis=1, keepdims=True)
        target_logits = logits[self._chosen]
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=1)
        self.log_probabilities = (target_logits - np.log(self._totals)).sum(axis=0)

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood.

        Call this only once per pass: it overwrites the cached softmax values in place.
        """
        gradient = np.zeros(_LAYER_BOUNDS[-1], np.float32)
        grads = _layers(gradient)
        layers = self._layers
        hidden = self._hidden
        grad_logits = np.multiply(self._odds, 1 / self._totals[:, None], out=self._odds)
        grad_logits[self._chosen] -= 1

        grads.classes[:] = grad_logits[0] @ hidden.T
        grad_hidden = np.empty_like(hidden)
        for class_id, span in self._spans:
            np.matmul(
                grad_logits[1, :, span], hidden[:, span].T, out=grads.members[class_id]
            )
            np.matmul(
                layers.members[class_id].T,
                grad_logits[1, :, span],
                out=grad_hidden[:, span],
            )
        grad_hidden += layers.classes.T @ grad_logits[0]
        grad_hidden *= 1 - hidden * hidden
        grads.hidden[:] = grad_hidden @ self._inputs

        grad_inputs = (layers.hidden.T @ grad_hidden).reshape(
            2 * CONTEXT_RADIUS, _EMBEDDING_DIM, -1
        )
        tokens = self._contexts.T.astype(np.intp).ravel()
        for dimension in range(_EMBEDDING_DIM):
            grad_tokens = grad_inputs[:, dimension].ravel()
            grads.embedding[:, dimension] = np.bincount(tokens, grad_tokens, VOCAB_SIZE)
        return gradient


def log_probabilities(
    weights: np.ndarray,
    contexts: np.ndarray,
    targets: np.ndarray,
    batch_size: int = 2_000,
) -> np.ndarray:
    """Return the natural log of each target's probability given its context."""
    result = np.empty(len(targets))
    order = np.argsort(targets, kind="stable")
    for start in range(0, len(order), batch_size):
        batch = order[start : start + batch_size]
        result[batch] = ForwardPass(
            weights, contexts[batch], targets[batch]
        ).log_probabilities
    return result


def train(
    weights: np.ndarray,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Run one Adam step per (contexts, targets) batch; return the new weights and example count."""
    weights, num_examples = weights.copy(), 0
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step, (contexts, targets) in enumerate(batches, 1):
        order = np.argsort(targets, kind="stable")
        gradient = ForwardPass(weights, contexts[order], targets[order]).gradient()
        # Keep the moments of unused weights from decaying into subnormal floats, which are slow.
        gradient += 1e-12
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        step_size = (
            learning_rate * math.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        )
        weights -= step_size * first_moment / (np.sqrt(second_moment) + _DAMPING)
        num_examples += len(targets)
    return weights, num_examples
