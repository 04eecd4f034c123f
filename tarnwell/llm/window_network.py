"""A small feed-forward network that predicts a token's class from its left and right context.

Context embeddings are concatenated and passed through one hidden layer to a softmax. The target
token is masked by excluding it from the input. All weights are views into one flat vector, so a
model can be averaged and stored as a single array.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Adam's moment decay rates (Kingma and Ba, 2015), and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


@dataclass(frozen=True)
class NetworkShape:
    inputs: int
    classes: int
    reach: int = 2
    embedding: int = 8
    hidden: int = 32

    @property
    def layers(self) -> list[tuple[int, ...]]:
        n_features = 2 * self.reach * self.embedding
        return [
            (self.inputs, self.embedding),
            (self.hidden, n_features),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]


class WindowNetwork:
    """A context-window token classifier.

    Activations have one column per example, so the softmax is vectorised over long rows.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None):
        sizes = [math.prod(layer_shape) for layer_shape in shape.layers]
        self.shape = shape
        self.weights = (
            np.zeros(sum(sizes), np.float32) if weights is None else np.array(weights)
        )
        views = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.embeddings, self.inner, self.inner_bias, self.outer, self.outer_bias = (
            view.reshape(layer_shape) for view, layer_shape in zip(views, shape.layers)
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the smoothed class priors for any context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.inner[:] = rng.normal(
            0, math.sqrt(2 / network.inner.shape[1]), network.inner.shape
        )
        network.outer_bias[:, 0] = np.log((class_counts + 1) / (class_counts + 1).sum())
        return network

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each label given its row of context tokens."""
        *_, logits = self._forward(contexts)
        return logits[labels, np.arange(len(labels))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over a batch."""
        features, hidden, logits = self._forward(contexts)
        logit_grad = np.exp(logits, out=logits)
        logit_grad *= 1 / logit_grad.sum(axis=0)
        logit_grad[labels, np.arange(len(labels))] -= 1
        hidden_grad = self.outer.T @ logit_grad
        hidden_grad *= hidden > 0

        grads = WindowNetwork(self.shape, np.zeros_like(self.weights))
        grads.outer[:], grads.outer_bias[:, 0] = logit_grad @ hidden.T, logit_grad.sum(
            axis=1
        )
        grads.inner[:], grads.inner_bias[:, 0] = (
            hidden_grad @ features,
            hidden_grad.sum(axis=1),
        )
        feature_grad = (self.inner.T @ hidden_grad).reshape(
            -1, self.shape.embedding, len(labels)
        )
        input_ids = contexts.T.ravel()
        for dim in range(self.shape.embedding):
            grads.embeddings[:, dim] = np.bincount(
                input_ids, feature_grad[:, dim].ravel(), self.shape.inputs
            )
        return grads.weights / len(labels)

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features = self.embeddings.take(contexts, axis=0).reshape(
            len(contexts), self.inner.shape[1]
        )
        hidden = self.inner @ features.T
        hidden += self.inner_bias
        np.maximum(hidden, 0, out=hidden)
        logits = self.outer @ hidden
        logits += self.outer_bias
        logits -= logits.max(axis=0)
        return features, hidden, logits


class Adam:
    """An Adam optimiser that updates a network in place, one mini-batch at a time."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self._network = network
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)

    def step(self, contexts: np.ndarray, labels: np.ndarray) -> None:
        gradient = self._network.gradient(contexts, labels)
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - _SQUARE_DECAY**self._steps)
            / (1 - _MEAN_DECAY**self._steps)
        )
        self._network.weights -= (
            step_size * self._mean / (np.sqrt(self._square) + _EPSILON)
        )
