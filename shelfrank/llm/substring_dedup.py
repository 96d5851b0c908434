"""Substring deduplication using Rabin-Karp hashes over fixed-size sliding windows of words.

1. Each batch of texts hashes all its windows and emits one entry per distinct hash, with the minimum
   document id. A passage that occurs in a third of all documents thus costs one entry per batch.
2. Spark shuffles the entries into shards of bounded size. When several documents share a hash, the
   window is marked as a duplicate in all but the document with the smallest id.
3. Each document looks up its duplicate hashes, and the matching windows are merged into maximal intervals.

A batch emits one packed row per shard. This takes 8 to 10 bytes per window up to tens of gigabytes of
text, and approaches one row per window beyond that. A second, independent hash selects the shard, so the
64-bit hash only has to be unique within a shard or batch: the collision probability per window stays
below 1 in 10^12 regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from shelfrank.llm.batches import (
    iter_aligned_slices,
    sizes_to_offsets,
    split_bytes,
    flat_bytes,
    positions_within_runs,
    find_run_starts,
    mix64,
    split_words,
)
from shelfrank.operators.joins import num_salt_buckets
from shelfrank.session import ARROW_BATCH_BYTES, limit_batch_bytes

WINDOW_WORDS = 13
SHARD_BYTES = 2 * 2**20

# Odd bases for the two polynomial hashes: one identifies a window, the other selects its shard.
_IDENTITY_BASE = 0x9E3779B97F4A7C15
_SHARD_BASE = 0xD1342543DE82EF95
_WINDOWS_AT_ONCE = 2**20
_SHARDS_PER_TASK = 64
# Packed rows delta-encode owner ids, one byte each. This escape value means "read the next id from `jumps`".
_DELTA_ESCAPE = 255
_PACKED_SHARD_SCHEMA = "shard bigint, hashes binary, steps binary, jumps binary"
_OWNER_ID_EXPR = f"coalesce(bigint(doc_id), {np.iinfo(np.int64).min}L)"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, text string"


class _Windows(NamedTuple):
    """Parallel arrays of window `hashes` and the ids of the documents containing them (`owners`)."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def joined(cls, chunks: Iterable["_Windows"]) -> "_Windows":
        return cls(*map(np.concatenate, zip(*chunks)))

    def at(self, selector: np.ndarray) -> "_Windows":
        return _Windows(self.hashes[selector], self.owners[selector])


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def _find_window_starts(
    bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start offset in the flattened word array and the index of its text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    return bounds[text_indices] + positions_within_runs(counts), text_indices


def rolling_hashes(tokens: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash each window of `width` tokens as the sum of token j times `base` to the power j, modulo 2^64.

    Each hash takes constant time: it is the difference of two prefix sums, rescaled to the window's start.
    """
    num_windows = max(len(tokens) - width + 1, 0)
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.full(len(tokens), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.full(
        num_windows, pow(base, -1, 2**64), np.uint64
    ).cumprod()


def _deduplicate_windows(windows: _Windows) -> tuple[_Windows, _Windows, np.ndarray]:
    """Return the distinct hashes with their minimum owner, the windows with a larger owner, and the inverse indices."""
    encoded = pa.array(windows.hashes).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    min_owners = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, inverse, windows.owners)
    return (
        _Windows(encoded.dictionary.to_numpy(), min_owners),
        windows.at(windows.owners > min_owners[inverse]),
        inverse,
    )


def _pack_windows(windows: _Windows, shards: np.ndarray) -> pa.RecordBatch:
    """Pack the windows into one row per shard. `shards` holds each window's destination."""
    order = np.lexsort([windows.owners, shards])
    (hashes, owners), shards = windows.at(order), shards[order]
    starts = find_run_starts(shards)
    deltas = np.minimum(
        np.diff(owners, prepend=0).view(np.uint64), _DELTA_ESCAPE
    ).astype(np.uint8)
    deltas[starts] = _DELTA_ESCAPE
    bounds = np.append(starts, len(order))
    escape_indices = np.flatnonzero(deltas == _DELTA_ESCAPE)
    columns = {
        "shard": shards[starts],
        "hashes": split_bytes(hashes, bounds * hashes.itemsize),
        "steps": split_bytes(deltas, bounds),
        "jumps": split_bytes(
            owners[escape_indices],
            np.searchsorted(escape_indices, bounds) * owners.itemsize,
        ),
    }
    return pa.record_batch(columns)


def _unpack_windows(packed: pa.RecordBatch) -> _Windows:
    hashes, deltas, absolute_ids = (
        flat_bytes(packed[name])[0] for name in ("hashes", "steps", "jumps")
    )
    is_escape = deltas == _DELTA_ESCAPE
    delta_sums = deltas.cumsum(dtype=np.int64)
    return _Windows(
        hashes.view(np.uint64),
        (absolute_ids.view(np.int64) - delta_sums[is_escape])[is_escape.cumsum() - 1]
        + delta_sums,
    )


def _hash_windows(
    texts: pa.Array, owners: np.ndarray, width: int, shards: int
) -> tuple[_Windows, np.ndarray]:
    """Return the hashed windows of all texts and the shard id of each window."""
    words, bounds = split_words(texts)
    tokens, (starts, text_indices) = _hash_words(words), _find_window_starts(
        bounds, width
    )
    shard_ids = mix64(
        rolling_hashes(mix64(tokens), width, _SHARD_BASE)[starts]
    ) % np.uint64(shards)
    return (
        _Windows(
            rolling_hashes(tokens, width, _IDENTITY_BASE)[starts], owners[text_indices]
        ),
        shard_ids,
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Assign windows to shards. Duplicates already found within a batch go to negative shard ids, by owner."""
    for batch in batches:
        for texts, owners in iter_aligned_slices(
            batch["text"], batch["owner"], slice_bytes=ARROW_BATCH_BYTES // 2
        ):
            windows, shard_ids = _hash_windows(texts, owners.to_numpy(), width, shards)
            distinct, duplicates, inverse = _deduplicate_windows(windows)
            destinations = np.empty(len(distinct.hashes), np.int64)
            destinations[inverse] = shard_ids
            yield _pack_windows(distinct, destinations)
            yield _pack_windows(duplicates, -1 - duplicates.owners % shards)


def _coalesce_windows(chunks: Iterable[_Windows]) -> Iterator[_Windows]:
    """Coalesce chunks of windows into fewer, larger chunks."""
    buffered, size = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        if (size := size + len(chunk.hashes) + 1) >= _WINDOWS_AT_ONCE:
            yield _Windows.joined(buffered)
            buffered, size = [], 0
    if buffered:
        yield _Windows.joined(buffered)


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, _Windows]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        bounds = [*find_run_starts(shards), len(batch)]
        yield from (
            (shards[start], _unpack_windows(batch[start:end]))
            for start, end in zip(bounds, bounds[1:])
        )


def _find_duplicate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[_Windows]:
    """Yield duplicate windows, processing each shard in chunks so only its distinct hashes stay in memory."""
    for shard, group in groupby(_split_by_shard(batches), itemgetter(0)):
        chunks = _coalesce_windows(chunk for _, chunk in group)
        distinct = None
        if shard < 0:
            yield from chunks
            continue
        for chunk in chunks:
            distinct, duplicates, _ = _deduplicate_windows(
                chunk if distinct is None else _Windows.joined([distinct, chunk])
            )
            yield duplicates


def _duplicate_window_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for hashes, owners in _find_duplicate_windows(batches):
        yield pa.record_batch([owners, hashes.view(np.int64)], ["owner", "hash"])


def _find_duplicate_hashes(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return each `owner` that shares windows with a smaller owner id, along with the shared `hashes`."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_tasks = max(
        total_bytes // (shard_bytes * _SHARDS_PER_TASK), num_salt_buckets(texts)
    )
    shards = num_tasks * (total_bytes // (shard_bytes * num_tasks) + 1)
    return (
        texts.mapInArrow(
            partial(_partition_windows, width=width, shards=shards),
            _PACKED_SHARD_SCHEMA,
        )
        .repartitionById(num_tasks, expr(f"int(pmod(shard, {num_tasks}))"))
        .sortWithinPartitions("shard")
        .mapInArrow(_duplicate_window_batches, "owner bigint, hash bigint")
        .groupBy("owner")
        .agg(expr("collect_set(hash) AS hashes"))
    )


def _find_duplicate_intervals(
    words: pa.Array, bounds: np.ndarray, duplicate_hashes: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Merge duplicate windows into maximal intervals: text index, and start and end word offsets in that text."""
    hashes = duplicate_hashes.flatten().to_numpy()
    duplicate_counts = duplicate_hashes.value_lengths().fill_null(0).to_numpy()
    affected_bounds = sizes_to_offsets(np.diff(bounds) * (duplicate_counts > 0))
    tokens = _hash_words(words.filter(np.repeat(duplicate_counts > 0, np.diff(bounds))))
    starts, text_indices = _find_window_starts(affected_bounds, width)
    # Salt the hashes per text so one lookup covers all texts and each matches only its own duplicates.
    salts = mix64(np.arange(len(duplicate_counts), dtype=np.uint64))
    salted = rolling_hashes(tokens, width, _IDENTITY_BASE)[starts] ^ salts[text_indices]
    is_duplicate = pc.is_in(
        salted, pa.array(hashes.view(np.uint64) ^ np.repeat(salts, duplicate_counts))
    )
    matches = np.flatnonzero(is_duplicate.to_numpy(zero_copy_only=False))
    text_indices, starts = (
        text_indices[matches],
        starts[matches] - affected_bounds[text_indices[matches]],
    )
    is_boundary = np.ones(len(matches) + 1, bool)
    is_boundary[1:-1] = (np.diff(text_indices) > 0) | (np.diff(starts) > width)
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_hashes: pa.Array, width: int
) -> pa.Array:
    words, bounds = split_words(texts)
    text_indices, starts, ends = _find_duplicate_intervals(
        words, bounds, duplicate_hashes, width
    )
    keep_mask = np.ones(len(words), bool)
    keep_mask[
        np.repeat(bounds[text_indices] + starts, ends - starts)
        + positions_within_runs(ends - starts)
    ] = False
    interval_offsets = np.searchsorted(text_indices, np.arange(len(bounds)))
    removed_before = sizes_to_offsets(ends - starts)[interval_offsets]
    intervals = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    remaining = pa.LargeListArray.from_arrays(
        bounds - removed_before, words.filter(keep_mask).cast(pa.string())
    )
    columns = {
        "n_words": pa.array(np.diff(bounds)),
        "n_removed": pa.array(np.diff(removed_before)),
        "removed": pa.ListArray.from_arrays(
            interval_offsets.astype(np.int32), intervals
        ),
        "text": pc.binary_join(remaining, " "),
    }
    return pa.StructArray.from_arrays(columns.values(), columns)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, the `removed` intervals and the remaining `text` per input row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it lies in
    a window of `window_words` words that also occurs in a document with a smaller id, even if it is removed
    there too. Repeats within a document do not count. Intervals are zero-based word offsets with an
    exclusive `end`. The remaining words are joined with single spaces.

    Texts are never truncated. A null or blank text has no words and yields '', and a text shorter than a
    window keeps all its words. A null id sorts first. Rows that share an id, identical or not, are not
    deduplicated against each other and each get their own result. Other columns are ignored, and empty
    input returns no rows. `shard_bytes`, the amount of text per shard, bounds task memory and does not
    affect the result.
    """
    if window_words < 1:
        raise ValueError(f"A window cannot have {window_words} words.")

    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            yield from (
                _remove_duplicate_spans(*slices, window_words)
                for slices in iter_aligned_slices(*columns)
            )

    limit_batch_bytes(docs.sparkSession)
    texts = docs.selectExpr("doc_id", f"{_OWNER_ID_EXPR} AS owner", "string(text)")
    with_hashes = texts.join(
        _find_duplicate_hashes(texts.drop("doc_id"), window_words, shard_bytes),
        "owner",
        "left",
    )
    result = arrow_udf(remove_spans, _RESULT_SCHEMA).asNondeterministic()(
        "text", "hashes"
    )
    return with_hashes.select("doc_id", result.alias("outcome")).select(
        "doc_id", "outcome.*"
    )
