"""Vectorized word lookup in a hash index that a worker caches across batches.

A dict would need a Python object per word, and Arrow's `index_in` rehashes all cached words on each call.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import flat_bytes, mix64

UNKNOWN = -1

_SLOTS_PER_WORD = 8
_WORDS_PER_BATCH = 2**15
_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. The high bits are the best distributed."""
    data, offsets = flat_bytes(words)
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    prefix_lengths = np.minimum(lengths, 8)
    mask = _PREFIX_MASKS.take(prefix_lengths)
    prefixes = byte_windows[offsets[:-1]] & mask
    suffixes = byte_windows[offsets[1:] - prefix_lengths] & mask
    return (mix64(prefixes) + suffixes + lengths.view(np.uint64)) * _HASH_MULTIPLIER


class WordIndex:
    """Hash index that assigns sequential IDs to at most `capacity` words.

    Each word hashes to a single slot and is skipped on collision. Lookups never return false
    positives, but callers need a fallback for words that are not indexed.
    """

    def __init__(self, capacity: int):
        bits = max(_SLOTS_PER_WORD * capacity, 1).bit_length()
        self._capacity = capacity
        self._shift = np.uint64(64 - bits)
        self._slots = np.full(2**bits, UNKNOWN, np.int32)
        self._words = pa.array([], pa.binary())

    def __len__(self) -> int:
        return len(self._words)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        return (_hash_words(words) >> self._shift).view(np.int64)

    def add(self, words: pa.Array) -> np.ndarray:
        """Insert the `words` that fit, giving earlier ones priority, and return their indices in `words`."""
        remaining_capacity = self._capacity - len(self._words)
        if not remaining_capacity:
            return np.arange(0)
        slots, first_indices = np.unique(self._slots_of(words), return_index=True)
        added_indices = np.sort(first_indices[self._slots[slots] == UNKNOWN])[
            :remaining_capacity
        ]
        words = words.take(added_indices).cast(pa.binary())
        self._slots[self._slots_of(words)] = len(self._words) + np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        return added_indices

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the ID of each word, or `UNKNOWN` if it is not indexed."""
        word_ids = np.full(len(words), UNKNOWN, np.int32)
        words = words.cast(pa.large_binary())
        for start in range(0, len(words) if len(self._words) else 0, _WORDS_PER_BATCH):
            batch = words.slice(start, _WORDS_PER_BATCH)
            candidate_ids = self._slots.take(self._slots_of(batch))
            is_match = pc.equal(
                self._words.take(np.maximum(candidate_ids, 0)), batch
            ).to_numpy(zero_copy_only=False)
            word_ids[start : start + len(batch)] = np.where(
                is_match, candidate_ids, UNKNOWN
            )
        return word_ids
