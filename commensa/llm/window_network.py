"""A small network that predicts a masked token from its left and right context, for any vocabulary size.

The output layer is a kernel softmax (Blanc and Rendle, 2018). The context produces a positive *query*, each token has a
positive *key*, and a token's probability is its unigram probability times

    dot(query, key) / dot(query, mean key).

The corpus mean key is a single short vector, so normalising over the vocabulary costs the same as scoring one token.
During training the mean is taken over the batch, which makes the loss a sampled softmax.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Padding symbol for both ends of a text. Used as context, but never predicted.
PADDING = 0

# A batch consists of many short strips spread across the stream, so its tokens are representative of the corpus.
_STRIP_TOKENS = 32
_BATCH_STRIPS = 56
_SYMBOL_LEARNING_RATE = 0.35
_LAYER_STEP = 0.04
_INITIAL_SPREADS = (0.25, 0.15, 0.1)
# Added to queries and keys after squaring, so no token has zero probability.
_MIN_VALUE = 0.003


class NetworkWeights(NamedTuple):
    """A symbol table (embedding and key roots per row) and two dense layers with the bias in the last column."""

    symbols: np.ndarray
    to_hidden: np.ndarray
    to_query: np.ndarray


class _ForwardPass(NamedTuple):
    """Activations, one column per masked position. ``context`` and ``hidden`` end with a row of ones for the bias."""

    context: np.ndarray
    hidden: np.ndarray
    query_roots: np.ndarray
    key_roots: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """A network that maps ``radius`` token embeddings per side through one hidden layer to a query of size ``n_key``.

    A *stream* has one row of symbols per token, whose vectors are summed, and ``radius`` padding rows around each
    text. The *state* is a flat array of all weights and their accumulated squared gradients; states trained from the
    same starting state can be averaged.
    """

    n_symbols: int
    radius: int = 2
    n_embedding: int = 8
    n_hidden: int = 32
    n_key: int = 24

    def __post_init__(self) -> None:
        if self.radius < 1 or (self.n_embedding + self.n_key) % 2:
            raise ValueError(
                "radius must be positive, and the sum of n_embedding and n_key even"
            )

    def initial_state(self) -> np.ndarray:
        """Return an initial state whose predictions approximate the unigram distribution."""
        state = np.ones(sum(map(math.prod, self._shapes)), np.float32)
        rng = np.random.default_rng(0)
        for weights, std in zip(self.layers(state), _INITIAL_SPREADS):
            weights[:] = rng.normal(0, std, weights.shape)
        self.layers(state).symbols[:, self.n_embedding :] += 1
        self.layers(state).to_query[:, -1] = 1
        return state

    def layers(self, state: np.ndarray) -> NetworkWeights:
        """Return the weights as views of ``state``."""
        return NetworkWeights(*self._arrays(state)[: len(NetworkWeights._fields)])

    def keys(self, layers: NetworkWeights, symbols: np.ndarray) -> np.ndarray:
        """Return the key vector of each token."""
        return _positive_squares(_embed_symbols(layers, symbols)[:, self.n_embedding :])

    def log_lifts(
        self, layers: NetworkWeights, stream: np.ndarray, mean_key: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of in-context probability to unigram probability for each token in ``stream``."""
        lifts = [np.zeros(0)]
        batch_size = _STRIP_TOKENS * _BATCH_STRIPS
        overlap = 2 * self.radius
        for start in range(0, len(stream) - overlap, batch_size):
            window = stream[start : start + batch_size + overlap]
            queries, keys = map(
                _positive_squares,
                self._forward(layers, window, _columnwise_product)[2:],
            )
            lifts.append(
                np.einsum("ij,ij->j", queries, keys)
                / _columnwise_product(mean_key, queries)
            )
        return np.log(np.concatenate(lifts))[
            stream[self.radius : -self.radius, 0] != PADDING
        ]

    def train(self, state: np.ndarray, stream: np.ndarray) -> None:
        """Update ``state`` in place with AdaGrad, masking every token of ``stream`` once."""
        layers = self.layers(state)
        accumulators = NetworkWeights(
            *self._arrays(state)[len(NetworkWeights._fields) :]
        )
        n_strips = math.ceil((len(stream) - 2 * self.radius) / _STRIP_TOKENS)
        n_batches = math.ceil(n_strips / _BATCH_STRIPS)
        strip_mask = np.pad(np.ones(_STRIP_TOKENS, bool), self.radius)
        for batch in range(n_batches):
            positions = _STRIP_TOKENS * np.arange(batch, n_strips, n_batches)[
                :, None
            ] + np.arange(len(strip_mask))
            window = stream.take(positions.ravel(), axis=0, mode="clip")
            mask = np.tile(strip_mask, len(positions)) & (window[:, 0] != PADDING)
            if mask.any():
                rows, grads = self.gradient(
                    layers, window, mask[self.radius : -self.radius]
                )
                accumulators.symbols[rows] += (
                    np.einsum("ij,ij->i", grads.symbols, grads.symbols)
                    / grads.symbols.shape[1]
                )
                updates = (
                    grads.symbols
                    * (_SYMBOL_LEARNING_RATE / np.sqrt(accumulators.symbols[rows]))[
                        :, None
                    ]
                )
                layers.symbols[rows] = layers.symbols.take(rows, axis=0) - updates
                for weights, accumulator, grad in zip(
                    layers[1:], accumulators[1:], grads[1:]
                ):
                    accumulator += grad * grad
                    weights -= _LAYER_STEP * grad / np.sqrt(accumulator)

    def gradient(
        self, layers: NetworkWeights, window: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, NetworkWeights]:
        """Return the distinct symbols in ``window`` and the gradient of the summed log loss, with a row for each.

        ``mask`` marks the positions to predict; ``window`` extends ``radius`` tokens beyond it on each side.
        """
        context, hidden, query_roots, key_roots = self._forward(layers, window)
        queries = _positive_squares(query_roots)
        keys = _positive_squares(key_roots)
        mask = mask.astype(hidden.dtype)
        mean_key = keys @ mask / mask.sum()
        target_scale = 2 * mask / np.einsum("ij,ij->j", queries, keys)
        norm_scale = 2 * mask / (mean_key @ queries)
        query_grad = query_roots * (
            np.outer(mean_key, norm_scale) - keys * target_scale
        )
        key_grad = key_roots * (
            np.outer(queries @ norm_scale / mask.sum(), mask) - queries * target_scale
        )
        hidden_grad = (layers.to_query[:, :-1].T @ query_grad) * (hidden[:-1] > 0)

        vector_grad = np.zeros(
            (self.n_embedding + self.n_key, len(window)), hidden.dtype
        )
        vector_grad[self.n_embedding :, self.radius : -self.radius] = key_grad
        context_grad = (layers.to_hidden[:, :-1].T @ hidden_grad).reshape(
            -1, self.n_embedding, len(mask)
        )
        for shift, embedding_grad in zip(self._shifts, context_grad):
            vector_grad[: self.n_embedding, shift : shift + len(mask)] += embedding_grad
        rows, symbol_grad = self._sum_by_symbol(window, vector_grad.T.copy())
        return rows, NetworkWeights(
            symbol_grad, hidden_grad @ context.T, query_grad @ hidden.T
        )

    @cached_property
    def _shifts(self) -> list[int]:
        return [shift for shift in range(2 * self.radius + 1) if shift != self.radius]

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        dense = [
            (self.n_hidden, 2 * self.radius * self.n_embedding + 1),
            (self.n_key, self.n_hidden + 1),
        ]
        return [
            (self.n_symbols, self.n_embedding + self.n_key),
            *dense,
            (self.n_symbols,),
            *dense,
        ]

    def _arrays(self, state: np.ndarray) -> list[np.ndarray]:
        bounds = pairwise(accumulate(map(math.prod, self._shapes), initial=0))
        return [
            state[start:stop].reshape(shape)
            for (start, stop), shape in zip(bounds, self._shapes)
        ]

    def _forward(
        self, layers: NetworkWeights, window: np.ndarray, matmul: Callable = np.matmul
    ) -> _ForwardPass:
        vectors = _embed_symbols(layers, window).T.copy()
        n = len(window) - 2 * self.radius
        hidden = np.ones((self.n_hidden + 1, n), vectors.dtype)
        context = np.concatenate(
            [
                *(
                    vectors[: self.n_embedding, shift : shift + n]
                    for shift in self._shifts
                ),
                hidden[-1:],
            ]
        )
        np.maximum(
            matmul(layers.to_hidden, context),
            np.zeros_like(hidden[-1]),
            out=hidden[:-1],
        )
        key_roots = vectors[self.n_embedding :, self.radius : -self.radius]
        return _ForwardPass(context, hidden, matmul(layers.to_query, hidden), key_roots)

    def _sum_by_symbol(
        self, window: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_present = np.zeros(self.n_symbols, bool)
        symbol_to_index = np.empty(self.n_symbols, np.intp)
        is_present[window] = True
        rows = np.flatnonzero(is_present)
        symbol_to_index[rows] = np.arange(len(rows))
        # View the values as complex numbers to add two columns for the cost of one.
        pairs = values.view(np.promote_types(values.dtype, np.complex64))
        sums = np.zeros(len(rows) * pairs.shape[1], pairs.dtype)
        flat_indices = np.arange(len(sums)).reshape(len(rows), -1)
        for column in window.T:
            np.add.at(
                sums,
                flat_indices.take(symbol_to_index[column], axis=0).ravel(),
                pairs.ravel(),
            )
        return rows, sums.view(values.dtype).reshape(len(rows), -1)


def _columnwise_product(weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute ``weights @ columns`` with identical rounding per column, so scores do not depend on batch position."""
    return np.einsum("...i,ij->...j", weights, columns)


def _positive_squares(roots: np.ndarray) -> np.ndarray:
    squares = roots * roots
    squares += _MIN_VALUE
    return squares


def _embed_symbols(layers: NetworkWeights, symbols: np.ndarray) -> np.ndarray:
    first, *rest = (layers.symbols.take(column, axis=0) for column in symbols.T)
    return sum(rest, first)
