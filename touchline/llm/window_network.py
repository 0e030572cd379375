"""A small NumPy network that predicts a masked token from its left and right context."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import prod
from typing import NamedTuple

import numpy as np

_BRANCH_BITS = 4
BRANCHES = 1 << _BRANCH_BITS

# Logits are clipped to this magnitude, so softmax cannot overflow and needs no max subtraction.
_LOGIT_LIMIT = 30

# BLAS multiplies matrices with this few rows directly, but repacks taller ones first.
_TILE_ROWS = 128


class TreePaths(NamedTuple):
    """Branch priors (`shares`) and the target branch's flat index (`taken`), per example and level."""

    shares: np.ndarray
    taken: np.ndarray


class TokenTree:
    """A 16-ary hierarchical softmax tree built from leaf `counts`.

    A token's probability is the product of one softmax per level (Morin and Bengio, 2005). Each
    softmax is weighted by the node's branch priors, so an empty branch has zero probability.
    """

    def __init__(self, counts: np.ndarray):
        self.levels = (len(counts) - 1).bit_length() // _BRANCH_BITS
        level_counts = (
            counts.reshape(BRANCHES**n, BRANCHES, -1).sum(2) for n in range(self.levels)
        )
        branch_counts = np.vstack(list(level_counts))
        self._shares = (
            branch_counts / np.maximum(branch_counts.sum(1, keepdims=True), 1)
        ).astype(np.float32)
        depths = np.arange(self.levels)[:, None]
        self._shifts = _BRANCH_BITS * depths[::-1]
        self._first_nodes = (BRANCHES**depths - 1) // (BRANCHES - 1)

    def paths(self, leaves: np.ndarray) -> TreePaths:
        path_prefixes = leaves >> self._shifts
        nodes = (path_prefixes >> _BRANCH_BITS) + self._first_nodes
        priors = self._shares.take(nodes.T, axis=0).reshape(len(leaves), -1)
        branches = path_prefixes.T.ravel() & BRANCHES - 1
        return TreePaths(priors, np.arange(0, priors.size, BRANCHES) + branches)


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: the embeddings of `2 * reach` context tokens, from a vocabulary of size
    `symbols`, are concatenated and passed through one ReLU hidden layer, which feeds a softmax at
    each of the `levels` of a `TokenTree`. Parameters form one flat vector, embeddings first.
    """

    symbols: int
    levels: int
    reach: int
    embedding: int
    hidden: int

    def initial(self, seed: int) -> np.ndarray:
        """Initialize parameters so that predictions approximate the token priors in any context."""
        parameters = np.zeros(sum(map(prod, self._shapes())), np.float32)
        embeddings, w_hidden, b_hidden, w_output = self._layers(parameters)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        w_hidden[:] = rng.normal(0, w_hidden.shape[1] ** -0.5, w_hidden.shape)
        w_output[:] = rng.normal(0, 0.05, w_output.shape)
        b_hidden[:] = 0.2
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, context_ids: np.ndarray, paths: TreePaths
    ) -> np.ndarray:
        """Return the log-probability of the target path for each row of `context_ids`."""
        _, _, scores, normalizers = self._forward(
            self._layers(parameters), context_ids, paths
        )
        level_log_probs = np.log(scores.take(paths.taken) / normalizers).reshape(
            -1, self.levels
        )
        return level_log_probs @ np.ones(self.levels, np.float32)

    def gradient(
        self, parameters: np.ndarray, context_ids: np.ndarray, paths: TreePaths
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the summed negative log-likelihood with respect to each context
        token's embedding and to the dense (non-embedding) parameters."""
        _, w_hidden, _, w_output = layers = self._layers(parameters)
        inputs, hidden, grad_logits, normalizers = self._forward(
            layers, context_ids, paths
        )
        repeat_matrix = np.eye(self.levels, dtype=np.float32).repeat(BRANCHES, axis=1)
        grad_logits *= (1 / normalizers).reshape(-1, self.levels) @ repeat_matrix
        grad_logits.ravel()[paths.taken] -= 1
        grad_hidden = _tiled_matmul(grad_logits, w_output)
        grad_hidden *= hidden > 0
        grad_b_hidden = np.ones(len(hidden), np.float32) @ grad_hidden
        grad_w_hidden = _tiled_transpose_matmul(grad_hidden, inputs)
        grad_w_output = _tiled_transpose_matmul(grad_logits, hidden)
        grad_inputs = _tiled_matmul(grad_hidden, w_hidden).reshape(
            *context_ids.shape, self.embedding
        )
        return grad_inputs, np.concatenate(
            [grad_w_hidden, grad_b_hidden, grad_w_output], axis=None
        )

    def _forward(
        self, layers: list[np.ndarray], context_ids: np.ndarray, paths: TreePaths
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, unnormalized branch scores and their sums per node.

        NumPy is slow along short rows, so row-wise sums and repeats are done as matrix products.
        """
        embeddings, w_hidden, b_hidden, w_output = layers
        inputs = embeddings.take(context_ids, axis=0).reshape(len(context_ids), -1)
        hidden = _tiled_matmul(inputs, w_hidden.T)
        hidden += b_hidden.T
        hidden.clip(0, np.inf, out=hidden)
        scores = _tiled_matmul(hidden, w_output.T)
        np.exp(scores.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=scores), out=scores)
        scores *= paths.shares
        normalizers = scores.reshape(-1, BRANCHES) @ np.ones(BRANCHES, np.float32)
        return inputs, hidden, scores, normalizers

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.symbols, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.levels * BRANCHES, self.hidden),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        bounds = pairwise(accumulate(map(prod, shapes), initial=0))
        return [
            parameters[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]


class GradientDescent:
    """Gradient descent on a copy of the parameters.

    A batch uses few embeddings, so they get sparse updates with the per-symbol learning rates in
    `symbol_rates`. The dense parameters are updated with RMSProp.
    """

    _MEMORY = 0.99

    def __init__(
        self,
        network: WindowNetwork,
        parameters: np.ndarray,
        learning_rate: float,
        symbol_rates: np.ndarray,
    ):
        self.parameters = parameters.copy()
        self._network = network
        self._rate = learning_rate
        self._symbol_steps = -symbol_rates.astype(np.float32)
        embeddings, self._dense = np.split(
            self.parameters, [network.symbols * network.embedding]
        )
        # View the embeddings as complex numbers so that each addition updates two entries.
        self._pairs = embeddings.view(np.complex64)
        self._squares = np.zeros_like(self._dense)
        self._steps = 0

    def step(self, context_ids: np.ndarray, paths: TreePaths) -> None:
        grad_inputs, grad_dense = self._network.gradient(
            self.parameters, context_ids, paths
        )
        symbols = context_ids.ravel()
        updates = grad_inputs.ravel()
        width = self._network.embedding // 2
        updates *= self._symbol_steps.take(symbols).repeat(2 * width)
        # Compute indices on the fly; a lookup table would evict the embeddings from the CPU cache.
        indices = (width * (symbols - np.arange(len(symbols)))).repeat(width)
        indices += np.arange(len(indices))
        np.add.at(self._pairs, indices, updates.view(np.complex64))
        self._steps += 1
        self._squares += (1 - self._MEMORY) * (
            grad_dense * grad_dense + 1e-6 - self._squares
        )
        bias_correction = (1 - self._MEMORY**self._steps) ** 0.5
        self._dense -= (
            self._rate * bias_correction * grad_dense / np.sqrt(self._squares)
        )


def _split_into_tiles(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a matrix into two views: a stack of full row tiles and the remaining rows."""
    tiled_rows = len(matrix) - len(matrix) % _TILE_ROWS
    return (
        matrix[:tiled_rows].reshape(-1, _TILE_ROWS, matrix.shape[1]),
        matrix[tiled_rows:],
    )


def _tiled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` in row tiles."""
    right = np.ascontiguousarray(right)
    result = np.empty((len(left), right.shape[1]), np.result_type(left, right))
    for part, target in zip(_split_into_tiles(left), _split_into_tiles(result)):
        np.matmul(part, right, out=target)
    return result


def _tiled_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in row tiles."""
    (left_tiles, left_rest), (right_tiles, right_rest) = _split_into_tiles(
        left
    ), _split_into_tiles(right)
    return (left_tiles.swapaxes(1, 2) @ right_tiles).sum(
        axis=0
    ) + left_rest.T @ right_rest
