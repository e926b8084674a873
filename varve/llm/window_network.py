"""A small neural network that predicts a symbol from its surrounding context window.

The context embeddings are concatenated and passed through one softsign layer. The output is a
hierarchical softmax, first over symbol groups and then within the group (Goodman, "Classes for Fast
Maximum Entropy Training", 2001). It is exactly normalised and much cheaper than a flat softmax.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

from varve.llm.words import lengths_to_offsets

MAX_LOGIT = 30


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context window spans ``reach`` symbols on each side."""

    reach: int = 2
    embedding: int = 12
    hidden: int = 32
    groups: int = 32
    group_size: int = 48

    @property
    def symbols(self) -> int:
        """The vocabulary size, which is also the id of the padding symbol at text boundaries."""
        return self.groups * self.group_size

    def layers(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (self.hidden, self.groups),
            (self.groups, self.hidden, self.group_size),
        ]


class WindowNetwork:
    """A network whose layers are views into one flat ``weights`` vector.

    Hidden unit 0 is fixed at 1, so its outgoing weights act as biases. Symbol ``s`` is member
    ``s // groups`` of group ``s % groups``.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        offsets = lengths_to_offsets([prod(layer) for layer in shape.layers()])
        self.shape = shape
        self.weights = np.zeros(offsets[-1], np.float32)
        if weights is not None:
            self.weights[:] = weights
        self.embeddings, self.to_hidden, self.to_group, self.to_member = (
            self.weights[start:end].reshape(layer)
            for (start, end), layer in zip(pairwise(offsets), shape.layers())
        )

    def __reduce__(self) -> tuple:
        return WindowNetwork, (self.shape, self.weights)

    @classmethod
    def unigram(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Create a network that predicts add-one smoothed unigram probabilities in any context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        fan_in = len(network.to_hidden)
        network.to_hidden[:] = rng.normal(0, fan_in**-0.5, network.to_hidden.shape)
        smoothed = (counts + 1.0).reshape(shape.group_size, shape.groups).T
        network.to_group[0] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.to_member[:, 0] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each symbol, given its row of ``contexts``.

        This method and ``gradient`` are fastest when the symbols are in ``by_group`` order.
        """
        fwd = _ForwardPass(self, contexts, symbols)
        group_probs = fwd.group_odds.take(fwd.group_at) / fwd.group_total
        return np.log(group_probs) + np.log(
            fwd.member_odds.take(fwd.member_at) / fwd.member_total
        )

    def gradient(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, laid out like ``weights``."""
        fwd = _ForwardPass(self, contexts, symbols)
        grads = WindowNetwork(self.shape)
        group_grad = _cross_entropy_gradient(
            fwd.group_odds, fwd.group_total, fwd.group_at
        )
        member_grad = _cross_entropy_gradient(
            fwd.member_odds, fwd.member_total, fwd.member_at
        )

        np.dot(fwd.hidden.T, group_grad, out=grads.to_group)
        hidden_grad = np.empty_like(fwd.hidden)
        for group, rows in fwd.group_rows:
            logit_grad = member_grad[rows]
            grads.to_member[group] += np.dot(fwd.hidden[rows].T, logit_grad)
            np.dot(logit_grad, self.to_member[group].T, out=hidden_grad[rows])
        hidden_grad += group_grad @ self.to_group.T
        hidden_grad /= np.square(fwd.divisors, out=fwd.divisors)
        np.dot(fwd.inputs.T, hidden_grad, out=grads.to_hidden)

        input_grad = np.dot(hidden_grad, self.to_hidden.T, out=fwd.inputs)
        # View float32 pairs as complex64 so the scatter-add handles two elements at a time.
        sums = grads.embeddings.view(
            np.float32 if self.shape.embedding % 2 else np.complex64
        )
        indices = (
            np.arange(sums.size).reshape(sums.shape).take(contexts.ravel(), axis=0)
        )
        np.add.at(sums.ravel(), indices.ravel(), input_grad.view(sums.dtype).ravel())
        return grads.weights / len(symbols)

    def by_group(self, symbols: np.ndarray) -> np.ndarray:
        """Return the indices that stably sort ``symbols`` by group."""
        return np.argsort(
            (symbols % self.shape.groups).astype(np.uint16), kind="stable"
        )


class _ForwardPass:
    """Activations for one batch. ``group_at`` and ``member_at`` index the flattened ``*_odds``."""

    def __init__(
        self, network: WindowNetwork, contexts: np.ndarray, symbols: np.ndarray
    ) -> None:
        shape = network.shape
        rows = np.arange(len(symbols))
        members, groups = np.divmod(symbols, shape.groups)
        self.group_at = rows * shape.groups + groups
        self.member_at = rows * shape.group_size + members
        bounds = [
            0,
            *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(),
            len(rows),
        ]
        self.group_rows = [
            (groups[start], slice(start, end)) for start, end in pairwise(bounds)
        ]

        self.inputs = network.embeddings.take(contexts, axis=0).reshape(len(rows), -1)
        self.hidden = self.inputs @ network.to_hidden
        self.divisors = 1 + np.abs(self.hidden)
        self.hidden /= self.divisors
        self.hidden[:, 0], self.divisors[:, 0] = 1, np.inf
        self.group_odds, self.group_total = _exponentiate_logits(
            self.hidden @ network.to_group
        )
        logits = np.empty((len(rows), shape.group_size), np.float32)
        for group, span in self.group_rows:
            np.dot(self.hidden[span], network.to_member[group], out=logits[span])
        self.member_odds, self.member_total = _exponentiate_logits(logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon keeps the moments of unused weights from decaying into slow denormal floats.
        gradient = gradient + np.float32(1e-15)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def _exponentiate_logits(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clip and exponentiate ``logits`` in place, and return them with their row sums."""
    np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
    return logits, logits @ np.ones(logits.shape[1], np.float32)


def _cross_entropy_gradient(
    exp_logits: np.ndarray, row_sums: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Overwrite ``exp_logits`` with softmax probabilities, minus 1 at flat indices ``targets``."""
    exp_logits *= (1 / row_sums)[:, None]
    exp_logits.ravel()[targets] -= 1
    return exp_logits
