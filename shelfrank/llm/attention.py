"""A small causal self-attention network in NumPy, evaluated on batches of windows.

A window holds `CONTEXT + STRIDE + 1` symbols, of which the last `STRIDE` are predicted. Each of them
attends to all preceding symbols in the window, with a learned relative position bias. A feed-forward
layer turns the result into mixture weights over a few learned next-symbol distributions. The mixture
is normalized exactly, at a cost independent of the vocabulary size.
"""

from math import gcd, prod
from typing import NamedTuple

import numpy as np

CONTEXT, STRIDE = 16, 16
WINDOW = CONTEXT + STRIDE + 1

# Padding symbol for window positions before the start or after the end of a text. It is never predicted.
BLANK = 0

_WIDTH, _HIDDEN = 16, 16
_LIMIT, _SQUARINGS = 30, 8
_CACHE_LINE_BYTES = 64
_MATMUL_BLOCK_ROWS = 1024
_TINY = np.finfo(np.float32).tiny
_DISTANCE = CONTEXT + np.arange(STRIDE)[:, None] - np.arange(CONTEXT + STRIDE)
_CAUSAL_MASK = _DISTANCE >= 0


class Weights(NamedTuple):
    """The trainable parameters."""

    embedding: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_own: np.ndarray
    from_context: np.ndarray
    to_mixture: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, symbols: int, seed: int = 0) -> "Weights":
        """Initialize random weights. Mixture components start far apart; otherwise most would never be used."""
        rng = np.random.default_rng(seed)
        table_shape = (symbols, _WIDTH)
        layer_shape = (_WIDTH, _HIDDEN)
        shapes = cls(
            table_shape,
            (_WIDTH, _WIDTH),
            CONTEXT + STRIDE,
            layer_shape,
            layer_shape,
            layer_shape[::-1],
            table_shape,
        )
        weights = cls(
            *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
        )
        return weights._replace(
            embedding=3 * weights.embedding, emission=10 * weights.emission
        )

    def flat(self) -> np.ndarray:
        """Flatten all parameters into one vector."""
        return np.concatenate([param.ravel() for param in self])

    def shaped(self, vector: np.ndarray) -> "Weights":
        """Unflatten `vector` into views with the same shapes as these weights."""
        chunks = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row by multiplying with a ones vector, which is several times faster than `sum` on short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _exp_inplace(scores: np.ndarray) -> np.ndarray:
    """Clip and exponentiate in place. For float32, scaling and squaring is accurate enough and three times faster."""
    scores.clip(-_LIMIT, _LIMIT, out=scores)
    if scores.dtype != np.float32:
        return np.exp(scores, out=scores)
    scores *= 0.5**0.5 / 2**_SQUARINGS
    scores += 0.5**0.5
    scores *= scores
    scores += 0.5
    for _ in range(_SQUARINGS):
        scores *= scores
    return scores


def _transpose_copy(matrices: np.ndarray) -> np.ndarray:
    """Copy with the last two axes swapped. Small matmuls are much slower if the right operand is a transposed view."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def _empty_aligned(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that SIMD accesses do not span two cache lines."""
    n_bytes = prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype.type)
        .reshape(shape)
    )


def _gather_rows(table: np.ndarray, symbols: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Gather the rows for `symbols`, which must be valid indices. Bounds checking would make NumPy buffer `out`."""
    return table.take(symbols, 0, out, "wrap")


def _blocked_matmul(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Compute `rows @ matrix` in blocks small enough for BLAS to multiply without copying, which is twice as fast."""
    n_blocks = len(rows) // gcd(len(rows), _MATMUL_BLOCK_ROWS)
    np.matmul(
        rows.reshape(n_blocks, -1, rows.shape[1]),
        matrix,
        out.reshape(n_blocks, -1, out.shape[1]),
    )
    return out


def _reshape_by_window(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STRIDE, rows.shape[1])


class _Pass(NamedTuple):
    """Forward-pass activations, with one row per predicted symbol, and scratch buffers for intermediate results."""

    seen: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    spare_scores: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    context: np.ndarray
    mixture: np.ndarray
    joint: np.ndarray
    hidden: np.ndarray
    spare_hidden: np.ndarray
    attention_total: np.ndarray

    @classmethod
    def empty(cls, n_windows: int, dtype: np.dtype) -> "_Pass":
        n_rows = n_windows * STRIDE
        seq_len = CONTEXT + STRIDE
        return cls(
            _empty_aligned(dtype, n_windows, seq_len, _WIDTH),
            _empty_aligned(dtype, n_windows, _WIDTH, seq_len),
            *_empty_aligned(dtype, 2, n_windows, STRIDE, seq_len),
            *_empty_aligned(dtype, 5, n_rows, _WIDTH),
            *_empty_aligned(dtype, 2, n_rows, _HIDDEN),
            _empty_aligned(dtype, n_rows, 1),
        )


class AttentionNetwork:
    """An attention network with the given `weights`, whose mixture components reweight the symbol `prior`.

    Buffers are reused across batches so that they stay in the CPU cache. As a result, instances are
    not thread-safe.
    """

    def __init__(self, weights: Weights, prior: np.ndarray):
        self._weights = weights
        self._prior = prior.astype(weights.emission.dtype)
        self._prior_by_part = self._prior[:, None].repeat(_WIDTH, axis=1)
        self._emission = _empty_aligned(weights.emission.dtype, *weights.emission.shape)
        self._cells = np.arange(weights.embedding.size // 2).reshape(len(prior), -1)
        self._pass = _Pass.empty(0, weights.embedding.dtype)
        self.refresh()

    def refresh(self) -> None:
        """Recompute cached values after the weights are updated in place."""
        weights, emission = self._weights, self._emission
        self._mask = _exp_inplace(weights.distance_bias[_DISTANCE]) * _CAUSAL_MASK
        np.copyto(emission, weights.emission)
        normalizers = self._prior @ _exp_inplace(emission)
        emission *= self._prior_by_part
        emission /= normalizers
        self._queries, self._from_own = (
            weights.embedding @ weights.query,
            weights.embedding @ weights.from_own,
        )

    def _forward(self, windows: np.ndarray) -> _Pass:
        weights = self._weights
        query_ids = windows[:, CONTEXT:-1].astype(np.intp).ravel()
        if windows.max() >= len(weights.embedding):
            raise IndexError(f"The network has no symbol {windows.max()}.")
        if len(self._pass.seen) != len(windows):
            self._pass = _Pass.empty(len(windows), weights.embedding.dtype)
        (
            inputs,
            keys,
            attention,
            _,
            residual,
            queries,
            context,
            mixture,
            joint,
            hidden,
            scratch,
            normalizer,
        ) = self._pass
        np.copyto(
            keys,
            _gather_rows(weights.embedding, windows[:, :-1], inputs).swapaxes(1, 2),
        )
        np.copyto(_reshape_by_window(residual), inputs[:, CONTEXT:])
        _exp_inplace(
            np.matmul(
                _reshape_by_window(_gather_rows(self._queries, query_ids, queries)),
                keys,
                attention,
            )
        )
        attention *= self._mask
        normalizer[:, 0] = _row_sums(attention.reshape(len(residual), -1))
        np.matmul(attention, inputs, _reshape_by_window(context))
        context /= normalizer
        _blocked_matmul(context, weights.from_context, hidden)
        hidden += _gather_rows(self._from_own, query_ids, scratch)
        scratch.view(np.uint8).fill(0)
        np.maximum(hidden, scratch, out=hidden)
        np.add(residual, context, out=mixture)
        mixture += _blocked_matmul(hidden, weights.to_mixture, joint)
        _gather_rows(self._emission, windows[:, -STRIDE:], _reshape_by_window(joint))
        joint *= _exp_inplace(mixture)
        return self._pass

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each of the last `STRIDE` symbols in each window, or 1 for padding."""
        state = self._forward(windows)
        probs = (
            _row_sums(state.joint).astype(float) / _row_sums(state.mixture)
        ).reshape(-1, STRIDE)
        return np.where(windows[:, -STRIDE:] == BLANK, 1.0, np.maximum(probs, _TINY))

    def gradient(self, windows: np.ndarray, balanced: bool = False) -> Weights:
        """Compute the gradient of the total log-likelihood of the predicted symbols.

        `balanced` roughly equalizes the components' total responsibility to prevent collapse early in training.
        Each forward-pass buffer is overwritten as soon as no later step needs it.
        """
        weights = self._weights
        state = self._forward(windows)
        targets = windows[:, -STRIDE:].ravel()
        is_padding = targets == BLANK
        posterior = np.divide(
            state.joint, (_row_sums(state.joint) + is_padding)[:, None], out=state.joint
        )
        if balanced:
            posterior /= _row_sums(posterior.T) + _TINY
            posterior /= (_row_sums(posterior) + is_padding)[:, None]
        mixture_probs = np.multiply(
            state.mixture,
            (~is_padding / _row_sums(state.mixture))[:, None],
            out=state.mixture,
        )
        d_logits = np.subtract(posterior, mixture_probs, out=mixture_probs)
        component_counts = _row_sums(posterior.T)
        d_emission = self._summed_by_symbol(targets, posterior)
        d_to_mixture = state.hidden.T @ d_logits
        d_hidden = _blocked_matmul(
            d_logits, _transpose_copy(weights.to_mixture), state.spare_hidden
        )
        d_hidden *= state.hidden > 0
        d_from_context = state.context.T @ d_hidden
        d_from_own = state.own.T @ d_hidden
        d_context = _blocked_matmul(
            d_hidden, _transpose_copy(weights.from_context), posterior
        )
        d_context += d_logits

        # Leave the attention unnormalized and divide the context gradient instead, as that array is half the size.
        d_context /= state.attention_total
        weighted_mean = _row_sums(
            np.multiply(state.context, d_context, out=state.context)
        ).reshape(-1, STRIDE, 1)
        d_residual = np.add(
            d_logits,
            _blocked_matmul(d_hidden, _transpose_copy(weights.from_own), state.context),
            out=d_logits,
        )
        d_scores = np.matmul(
            _reshape_by_window(d_context), state.keys, state.spare_scores
        )
        d_inputs = np.matmul(
            state.attention.swapaxes(1, 2),
            _reshape_by_window(d_context),
            state.keys.reshape(state.seen.shape),
        )
        d_scores -= weighted_mean
        d_scores *= state.attention
        d_bias = _row_sums(d_scores.reshape(len(windows), -1).T).reshape(
            _DISTANCE.shape
        )
        d_inputs += np.matmul(
            d_scores.swapaxes(1, 2),
            _reshape_by_window(state.queries),
            state.attention.reshape(d_inputs.shape),
        )
        d_queries = np.matmul(
            d_scores, state.seen, _reshape_by_window(state.queries)
        ).reshape(d_residual.shape)
        d_residual += _blocked_matmul(
            d_queries, _transpose_copy(weights.query), d_context
        )
        d_query_weights = state.own.T @ d_queries
        d_inputs[:, CONTEXT:] += _reshape_by_window(d_residual)
        d_embedding = self._summed_by_symbol(windows[:, :-1], d_inputs)
        d_emission -= self._emission * component_counts
        d_distance_bias = np.bincount(
            _DISTANCE[_CAUSAL_MASK], d_bias[_CAUSAL_MASK]
        ).astype(d_bias.dtype)
        return Weights(
            d_embedding,
            d_query_weights,
            d_distance_bias,
            d_from_own,
            d_from_context,
            d_to_mixture,
            d_emission,
        )

    def _summed_by_symbol(
        self, symbol_ids: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        """Sum `vectors` by symbol. Adjacent elements are added as one complex number to halve the scattered writes."""
        sums = np.zeros(self._cells.size, np.result_type(vectors, np.complex64))
        np.add.at(
            sums,
            self._cells.take(symbol_ids, axis=0).ravel(),
            vectors.view(sums.dtype).ravel(),
        )
        return sums.view(vectors.dtype).reshape(-1, _WIDTH)
