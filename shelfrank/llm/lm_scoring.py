"""Distributed training of the attention language model, and scoring of full texts with it.

Every subword has its own embedding, and its frequency over all training tokens is the model's prior. The
weights are trained for one epoch, with texts assigned by sample key to phases and to shards of bounded
size. Each shard runs Adam from its phase's initial weights, and the results are averaged. Early phases use
few shards, so that the mixture components are consistent across shards before parallelism increases. Sample
keys and row order depend only on row contents, so file layout and partitioning do not affect the model.

Windows overlap by half, so each token is predicted once, from the preceding 17 to 32 tokens.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfrank.llm import tokens
from shelfrank.llm.attention import (
    BLANK,
    CONTEXT,
    STRIDE,
    WINDOW,
    AttentionNetwork,
    Weights,
)
from shelfrank.llm.batches import (
    SMALL_SLICE_BYTES,
    WorkerSingleton,
    sizes_to_offsets,
    split_bytes,
    flat_bytes,
    positions_within_runs,
    sliced_udf,
    iter_slices,
    sum_segments,
)
from shelfrank.llm.shipping import PickleByValue
from shelfrank.llm.tokens import TOKEN_DTYPE

_NUM_SAMPLE_KEYS = 2**40
_WINDOWS_AT_ONCE = 256
_LEAST_STEPS, _LEAST_WINDOWS = 500, 4
_FIRST_SHARD_TOKENS = 1_000_000
_MOST_SHARD_TOKENS = 4_000_000
_FIRST_RATE, _LEAST_RATE = 0.02, 0.005
_BALANCED_SHARE = 0.5
# Sum weight deltas as fixed-point integers so that the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-40


class LanguageModel(NamedTuple):
    """The `prior` and `weights` over all symbols, ordered as blank, subwords, then end-of-text."""

    prior: np.ndarray
    weights: Weights

    @classmethod
    def untrained(cls, counts: np.ndarray) -> "LanguageModel":
        """Initialize a model from symbol `counts`, with add-one smoothing so that no text has zero probability."""
        smoothed = np.where(np.arange(len(counts)) == BLANK, 0, counts + 1.0)
        return cls(smoothed / smoothed.sum(), Weights.initial(len(counts)))


class _TrainingPhase(NamedTuple):
    """A sample key range [`start`, `end`), with its number of `shards` and its learning `rate`."""

    start: int
    end: int
    shards: int
    rate: float


def _plan_phases(total_tokens: int) -> Iterator[_TrainingPhase]:
    """Yield training phases that grow fourfold, so their number is logarithmic in `total_tokens`."""
    planned_tokens = 0
    for phase_index in count():
        if planned_tokens == total_tokens:
            return
        phase_tokens = min(
            _FIRST_SHARD_TOKENS * 4**phase_index, total_tokens - planned_tokens
        )
        key_range = (
            offset * _NUM_SAMPLE_KEYS // total_tokens
            for offset in (planned_tokens, planned_tokens + phase_tokens)
        )
        num_shards = ceil(
            phase_tokens / min(_FIRST_SHARD_TOKENS * 2**phase_index, _MOST_SHARD_TOKENS)
        )
        yield _TrainingPhase(
            *key_range, num_shards, max(_FIRST_RATE / 2**phase_index, _LEAST_RATE)
        )
        planned_tokens += phase_tokens


def get_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the smallest integer dtype that fits every symbol, used to store and shuffle ids."""
    return np.min_scalar_type(vocabulary_size + 1)


def encode_compact_ids(
    spark: SparkSession, text: Column | str, definition: str
) -> Column:
    """Encode each full text as one binary of `get_id_dtype` subword ids, the input format for training and scoring."""
    encode = tokens.token_encoder(spark, definition)
    id_dtype = get_id_dtype(tokens.vocabulary_size(definition))

    def encode_batch(texts: pa.Array) -> pa.Array:
        data, bounds = flat_bytes(encode(texts))
        return split_bytes(
            data.view(TOKEN_DTYPE).astype(id_dtype),
            bounds // TOKEN_DTYPE.itemsize * id_dtype.itemsize,
        )

    return sliced_udf(encode_batch, "binary", SMALL_SLICE_BYTES)(text)


def _unpack_symbols(packed: pa.Array, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat symbol array with end-of-text (`symbols - 1`) after each text, and the text offsets."""
    data, bounds = flat_bytes(packed)
    subwords = data.view(get_id_dtype(symbols - 2)) + 1
    bounds = bounds // subwords.itemsize
    return np.insert(subwords, bounds[1:], symbols - 1), bounds + np.arange(len(bounds))


def _build_windows(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding window view, the window starts that predict each symbol exactly once, and window counts per text."""
    text_lengths = np.diff(bounds)
    window_counts = -(-text_lengths // STRIDE)
    padded_offsets = sizes_to_offsets(CONTEXT + 1 + window_counts * STRIDE)
    segment_lengths = np.column_stack(
        [
            np.full(len(text_lengths), CONTEXT + 1),
            text_lengths,
            window_counts * STRIDE - text_lengths,
        ]
    )
    padded = np.full(padded_offsets[-1], BLANK, symbols.dtype)
    padded[
        np.repeat(
            np.tile([False, True, False], len(text_lengths)), segment_lengths.ravel()
        )
    ] = symbols
    starts = np.repeat(
        padded_offsets[:-1], window_counts
    ) + STRIDE * positions_within_runs(window_counts)
    return (
        np.lib.stride_tricks.sliding_window_view(padded, WINDOW),
        starts,
        window_counts,
    )


def _count_symbols(
    batches: Iterator[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(symbols, np.int64)
    for batch in batches:
        for packed in iter_slices(batch["ids"], SMALL_SLICE_BYTES):
            counts += np.bincount(
                _unpack_symbols(packed, symbols)[0], minlength=symbols
            )
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], ["place", "amount"]
    )


class _Adam:
    """Adam optimizer that performs gradient ascent on `values` in place, without allocating."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self._values = values
        self._rate = learning_rate
        self._steps = 0
        self._mean, self._square, self._work = np.zeros((3, len(values)), values.dtype)

    def _blend(self, average: np.ndarray, latest: np.ndarray, alpha: float) -> None:
        delta = np.subtract(latest, average, out=self._work)
        delta *= max(alpha, 1 / self._steps)
        average += delta

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._blend(self._mean, gradient, 0.1)
        self._blend(self._square, np.square(gradient, out=self._work), 0.01)
        scale = np.sqrt(self._square, out=self._work)
        # Gradients are summed over tokens, so this large epsilon only damps updates for rare symbols.
        scale += 0.01
        update = np.divide(self._mean, scale, out=self._work)
        update *= self._rate
        self._values += update


def _restrict_vocabulary(model: LanguageModel, is_present: np.ndarray) -> LanguageModel:
    """Restrict the model to the present symbols, plus one out-of-vocabulary symbol with the remaining probability mass."""
    prior, weights = model
    oov_prior = np.where(is_present, 0, prior) + np.finfo(float).eps
    oov_emission = np.log(oov_prior @ np.exp(weights.emission) / oov_prior.sum())
    embedding = np.vstack([weights.embedding[is_present], weights.embedding[BLANK]])
    emission = np.vstack(
        [weights.emission[is_present], oov_emission], dtype=embedding.dtype
    )
    restricted_weights = weights._replace(embedding=embedding, emission=emission)
    return LanguageModel(
        np.append(prior[is_present], oov_prior.sum()), restricted_weights
    )


def _expand_weight_delta(delta: Weights, is_present: np.ndarray) -> Weights:
    """Expand a restricted model's delta to the full vocabulary. Emissions are relative, so absent symbols need no update."""
    embedding, emission = np.zeros(
        (2, len(is_present), delta.embedding.shape[1]), delta.embedding.dtype
    )
    embedding[is_present], emission[is_present] = (
        delta.embedding[:-1],
        delta.emission[:-1] - delta.emission[-1],
    )
    return delta._replace(embedding=embedding, emission=emission)


def _train_one_pass(
    packed: pa.Array, model: LanguageModel, phase: _TrainingPhase
) -> Weights:
    """Return the weight delta from one Adam pass over the texts. Step cost scales only with the symbols they contain."""
    symbols, bounds = _unpack_symbols(packed, len(model.prior))
    is_present = np.arange(len(model.prior)) == BLANK
    is_present[symbols] = True
    windows, starts, _ = _build_windows(
        (is_present.cumsum() - 1).astype(symbols.dtype)[symbols], bounds
    )
    prior, initial_weights = _restrict_vocabulary(model, is_present)
    values = initial_weights.flat()
    network = AttentionNetwork(initial_weights.shaped(values), prior)
    optimizer = _Adam(values, phase.rate)
    batch_size = np.clip(len(starts) // _LEAST_STEPS, _LEAST_WINDOWS, _WINDOWS_AT_ONCE)
    shuffled_starts = np.random.default_rng(0).permutation(starts)
    for offset in range(0, len(shuffled_starts), batch_size):
        balanced = phase.start == 0 and offset < _BALANCED_SHARE * len(shuffled_starts)
        optimizer.step(
            network.gradient(
                windows[shuffled_starts[offset : offset + batch_size]], balanced
            ).flat()
        )
        network.refresh()
    return _expand_weight_delta(
        initial_weights.shaped(values - initial_weights.flat()), is_present
    )


def _compute_shard_delta(
    batches: Iterator[pa.RecordBatch], model: Broadcast, phase: _TrainingPhase
) -> Iterator[pa.RecordBatch]:
    if chunks := [batch["ids"].cast(pa.large_binary()) for batch in batches]:
        delta = _train_one_pass(pa.concat_arrays(chunks), model.value, phase).flat()
        indices = np.flatnonzero(delta)
        yield pa.record_batch(
            [
                indices,
                (delta[indices] / (phase.shards * _FIXED_POINT_UNIT)).astype(np.int64),
            ],
            ["place", "amount"],
        )


def _sum_sparse_vectors(df: DataFrame, map_fn: partial, size: int) -> np.ndarray:
    """Sum the sparse (`place`, `amount`) rows that `map_fn` emits per partition into a dense vector of length `size`."""
    indices, sums = (
        df.mapInArrow(map_fn, "place bigint, amount bigint")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    vector = np.zeros(size, np.int64)
    vector[indices.to_numpy()] = sums.to_numpy()
    return vector


def with_sample_keys(encoded_df: DataFrame) -> DataFrame:
    """Add the sample key `lot`, a hash of `doc_id` and `ids`. Storing rows sorted by it lets a phase read only its own."""
    return encoded_df.withColumn(
        "lot", expr(f"pmod(xxhash64(doc_id, ids), {_NUM_SAMPLE_KEYS})")
    ).sortWithinPartitions("lot")


def train_model(training_df: DataFrame, vocabulary_size: int) -> LanguageModel:
    """Train on every token in the subword `ids` of `training_df`, the output of `with_sample_keys`.

    Null ids are treated as empty, duplicate rows each count, and other columns are ignored. Empty input
    leaves the initial weights unchanged. The result does not depend on row order or partitioning.
    """
    num_symbols = vocabulary_size + 2
    counts = _sum_sparse_vectors(
        training_df.select("ids"),
        partial(_count_symbols, symbols=num_symbols),
        num_symbols,
    )
    model = LanguageModel.untrained(counts)
    for phase in _plan_phases(int(counts.sum())):
        shard_id = expr(
            f"int((lot - {phase.start}) DIV {max(ceil((phase.end - phase.start) / phase.shards), 1)})"
        )
        phase_df = training_df.filter(
            f"lot >= {phase.start} AND lot < {phase.end}"
        ).repartitionById(phase.shards, shard_id)
        broadcast_model = training_df.sparkSession.sparkContext.broadcast(
            PickleByValue(model)
        )
        values = model.weights.flat()
        compute_delta = partial(
            _compute_shard_delta, model=broadcast_model, phase=phase
        )
        values += (
            _sum_sparse_vectors(
                phase_df.sortWithinPartitions("lot", "ids").select("ids"),
                compute_delta,
                len(values),
            )
            * _FIXED_POINT_UNIT
        )
        model = model._replace(weights=model.weights.shaped(values))
        broadcast_model.destroy()
    return model


def _score_batch(packed: pa.Array, network: WorkerSingleton, symbols: int) -> pa.Array:
    windows, starts, window_counts = _build_windows(*_unpack_symbols(packed, symbols))
    chunks = np.split(starts, range(_WINDOWS_AT_ONCE, len(starts), _WINDOWS_AT_ONCE))
    window_log_probs = np.concatenate(
        [
            np.log10(network.get().probabilities(windows[chunk])).sum(axis=1)
            for chunk in chunks
        ]
    )
    return pa.array(sum_segments(window_log_probs, sizes_to_offsets(window_counts)))


def log10_probability(ids: Column | str, model: LanguageModel) -> Column:
    """Return the model's log10 probability of each row's `ids` followed by end-of-text, without truncation.

    Null ids are treated as empty, so only the end-of-text symbol is scored.
    """
    network = WorkerSingleton(
        SparkSession.active(), lambda lm: AttentionNetwork(lm.weights, lm.prior), model
    )
    return sliced_udf(
        partial(_score_batch, network=network, symbols=len(model.prior)),
        "double",
        SMALL_SLICE_BYTES,
    )(ids)
