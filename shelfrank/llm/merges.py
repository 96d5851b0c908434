"""Vectorized BPE merges over batches of words, using NumPy.

The symbols of all words are stored in one flat array. Each pass looks up the rank of every new
adjacent pair in the pair key index, then merges the lowest-ranked pair of each word.
Words with no remaining merges are removed from the array.
"""

import numpy as np
import pandas as pd

from shelfrank.llm.batches import sizes_to_offsets, find_run_starts

_NO_MERGE = np.iinfo(np.int32).max


def build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest use characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class MergeTable:
    """Merge lookup table for the byte-level BPE `model` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        char_to_byte = build_char_to_byte_map()
        characters = sorted(char_to_byte, key=char_to_byte.get)
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocabulary[char] for char in characters], np.int32)
        self._last_ids = np.array(
            [vocabulary[char + suffix] for char in characters], np.int32
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        keys, ranks = np.unique(keys, return_index=True)
        # The index returns -1 for an unknown pair, which selects the trailing _NO_MERGE sentinel.
        self._keys = pd.Index(keys)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )

    def _rank(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging each symbol at `positions` with the next symbol in the same word."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._ranks[
            self._keys.get_indexer(
                symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
            )
        ]
        return np.where(
            (word_ids[positions] == word_ids[next_positions])
            & (next_positions > positions),
            ranks,
            _NO_MERGE,
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as flat bytes and word offsets, into flat token ids and word offsets."""
        symbols = self._inner_ids[data]
        word_lengths = np.diff(bounds)
        last_positions = bounds[1:] - 1
        symbols[last_positions] = self._last_ids[data[last_positions]]
        word_ids = np.repeat(np.arange(len(word_lengths), dtype=np.int32), word_lengths)
        ranks = self._rank(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            word_starts = find_run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            run_starts = find_run_starts(positions - np.arange(len(positions)))
            positions = positions[
                (
                    positions
                    - np.repeat(
                        positions[run_starts],
                        np.diff(run_starts, append=len(positions)),
                    )
                )
                % 2
                == 0
            ]
            symbols[positions] = self._results[ranks[positions]]
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            is_active[positions + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._rank(symbols, word_ids, stale_positions)
        tokens, token_word_ids = map(np.concatenate, zip(*finished))
        return tokens[np.argsort(token_word_ids, kind="stable")], sizes_to_offsets(
            np.bincount(token_word_ids, minlength=len(word_lengths))
        )
