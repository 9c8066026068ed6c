"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed into one hidden layer. A two-level hierarchical softmax predicts the
class, then the token within that class. This is exact and costs only twice the square root of the vocabulary size.
"""

import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from lateline.llm.arrays import offsets_to_row_indices

# Pads a context window that extends past either end of its text.
BOUNDARY_TOKEN = 0

_SCORING_BATCH_SIZE = 512
_LOGIT_LIMIT = 40


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture for ``classes`` squared tokens. Weights are passed to the methods as one flat vector."""

    classes: int = 96
    reach: int = 2
    embedding: int = 16
    hidden: int = 32

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict the unigram distribution of ``token_counts``, regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.mixing[:] = rng.normal(
            0, len(layers.mixing) ** -0.5, layers.mixing.shape
        )
        smoothed_counts = (
            np.pad(token_counts, (0, self.classes**2 - len(token_counts))).reshape(
                self.classes, -1
            )
            + 1e-6
        )
        layers.class_bias[:] = np.log(
            smoothed_counts.sum(axis=1) / smoothed_counts.sum()
        )
        layers.token_bias[:] = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        return weights

    def lay_out(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with boundary tokens and return the combined sequence and each token's position in it."""
        positions = np.arange(len(tokens)) + self.reach * (
            offsets_to_row_indices(offsets) + 1
        )
        sequence = np.full(
            len(tokens) + self.reach * len(offsets), BOUNDARY_TOKEN, np.int32
        )
        sequence[positions] = tokens
        return sequence, positions

    def log_probabilities(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of the token at each position, given its context."""
        layers = self._layers(weights)
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            forward = self._forward(layers, sequence, positions[batch])
            log_probs[batch] = _target_log_probs(
                forward.class_odds, forward.classes
            ) + _target_log_probs(forward.token_odds, forward.members)
        return log_probs

    def trained(
        self,
        weights: np.ndarray,
        sequence: np.ndarray,
        positions: np.ndarray,
        batch_size: int = 512,
        learning_rate: float = 0.1,
    ) -> np.ndarray:
        """Return new weights after one AdaGrad pass of masked-token prediction over ``positions``, in order."""
        weights, squared_grad_sum = weights.copy(), np.ones_like(weights)
        for start in range(0, len(positions), batch_size):
            grad = self.gradient(
                weights, sequence, positions[start : start + batch_size]
            )
            squared_grad_sum += grad * grad
            weights -= learning_rate * grad / np.sqrt(squared_grad_sum)
        return weights

    def gradient(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood summed over ``positions``."""
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        grads = self._layers(gradient)
        forward = self._forward(layers, sequence, positions)
        class_error = _logit_gradients(forward.class_odds, forward.classes)
        token_error = _logit_gradients(forward.token_odds, forward.members)
        class_one_hot = np.eye(self.classes, dtype=weights.dtype)[forward.classes].T

        grads.class_output[:], grads.class_bias[:] = (
            forward.class_state.T @ class_error,
            class_error.sum(axis=0),
        )
        grads.token_output[:], grads.token_bias[:] = (
            forward.token_state.T @ token_error,
            class_one_hot @ token_error,
        )
        token_hidden_grad = (token_error @ layers.token_output.T) * (
            1 - forward.token_state**2
        )
        hidden_grad = (class_error @ layers.class_output.T) * (
            1 - forward.class_state**2
        ) + token_hidden_grad
        grads.class_hints[:], grads.mixing[:] = (
            class_one_hot @ token_hidden_grad,
            forward.inputs.T @ hidden_grad,
        )
        embedding_indices = forward.neighbours[..., None] * self.embedding + np.arange(
            self.embedding
        )
        np.add.at(
            grads.embeddings.ravel(),
            embedding_indices.ravel(),
            (hidden_grad @ layers.mixing.T).ravel(),
        )
        return gradient

    def _forward(
        self, layers: SimpleNamespace, sequence: np.ndarray, positions: np.ndarray
    ) -> SimpleNamespace:
        forward = SimpleNamespace(
            neighbours=sequence[
                positions[:, None] + np.r_[-self.reach : 0, 1 : self.reach + 1]
            ]
        )
        forward.classes, forward.members = np.divmod(sequence[positions], self.classes)
        forward.inputs = layers.embeddings.take(forward.neighbours, axis=0).reshape(
            len(positions), -1
        )
        pre_activation = forward.inputs @ layers.mixing
        forward.class_state = np.tanh(pre_activation)
        forward.token_state = np.tanh(
            pre_activation + layers.class_hints.take(forward.classes, axis=0)
        )
        forward.class_odds = _exp_logits(
            forward.class_state @ layers.class_output, layers.class_bias
        )
        forward.token_odds = _exp_logits(
            forward.token_state @ layers.token_output,
            layers.token_bias.take(forward.classes, axis=0),
        )
        return forward

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embeddings": (self.classes**2, self.embedding),
            "mixing": (2 * self.reach * self.embedding, self.hidden),
            "class_output": (self.hidden, self.classes),
            "class_bias": (self.classes,),
            "class_hints": (self.classes, self.hidden),
            "token_output": (self.hidden, self.classes),
            "token_bias": (self.classes, self.classes),
        }

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        """Return per-layer views into the flat weight vector."""
        layers, start = {}, 0
        for name, shape in self._shapes().items():
            layers[name] = weights[start : start + math.prod(shape)].reshape(shape)
            start += layers[name].size
        return SimpleNamespace(**layers)


def _exp_logits(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits += bias
    return np.exp(np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _target_log_probs(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.log(
        exp_logits[np.arange(len(exp_logits)), targets] / _row_sums(exp_logits)
    )


def _logit_gradients(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    grads = exp_logits / _row_sums(exp_logits)[:, None]
    grads[np.arange(len(exp_logits)), targets] -= 1
    return grads
