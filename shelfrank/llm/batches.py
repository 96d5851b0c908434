"""Helpers for processing Arrow batches with NumPy on executors, in bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from shelfrank.llm.shipping import PickleByValue
from shelfrank.session import limit_batch_bytes

SLICE_BYTES = 2 * 2**20
# At this size, temporary arrays reuse memory the worker already holds, avoiding the CPU cost of new pages.
SMALL_SLICE_BYTES = 768 * 2**10


def _release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks, and glibc would otherwise retain peak memory."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


class WorkerSingleton:
    """An object built once per Python worker from broadcast `data` and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast(PickleByValue({"data": data}))

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
            _release_memory()
        return cache["built"]


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or binary array, each at most `slice_bytes` plus one value. Values are never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // slice_bytes)
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]
    pa.default_memory_pool().release_unused()


def iter_aligned_slices(
    *columns: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice all columns at the row boundaries that `iter_slices` chooses for the first column."""
    offset = 0
    for first_col_slice in iter_slices(columns[0], slice_bytes):
        yield [column.slice(offset, len(first_col_slice)) for column in columns]
        offset += len(first_col_slice)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to a string or binary column one slice at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(func, iter_slices(values, slice_bytes))
        _release_memory()

    limit_batch_bytes(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into a binary array at the given byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the `parts` between each pair of consecutive `offsets` into one binary value."""
    data, part_offsets = flat_bytes(parts)
    return split_bytes(data, part_offsets[offsets])


def split_words(
    texts: pa.Array, split: Callable = pc.ascii_split_whitespace
) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty words of all `texts` as a flat array, and the per-text word offsets."""
    word_lists = split(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), sizes_to_offsets(non_empty)[offsets])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`, returning 0 for empty segments."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
