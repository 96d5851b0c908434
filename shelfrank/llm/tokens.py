"""Tokenization of full texts, with a cache so each distinct word is encoded once.

A text's token ids are stored as one binary value of little-endian unsigned 32-bit integers, the format
that training data loaders memory-map. Read it with `numpy.frombuffer(ids, TOKEN_DTYPE)`.
"""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    split_bytes,
    flat_bytes,
    joined,
    sliced_udf,
    split_words,
)
from shelfrank.llm.merges import MergeTable
from shelfrank.llm.word_index import UNKNOWN, WordIndex

TOKEN_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern for tokenizers with end-of-word markers; it never matches whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

WORD_CACHE_SIZE = 400_000

_MAX_CACHED_WORD_LENGTH = 64

# ASCII except the apostrophe, plus Latin, Greek and Cyrillic letters. For such words, normalization only
# lowercases, and pre-tokenization splits around each digit and between letters and punctuation.
_SIMPLE_WORD = "^[!-&(-~À-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
_SIGN, _DIGIT, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(punctuation.encode())], _BYTE_CLASSES[list(digits.encode())] = (
    _SIGN,
    _DIGIT,
)

EncodeFn = Callable[[pa.Array], pa.Array]


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def vocabulary_size(definition: str) -> int:
    """Return the largest token id plus one for the tokenizer with the given JSON `definition`."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at offset `start` and return `buffer`, or a larger copy if they do not fit."""
    if len(buffer) < start + len(values):
        buffer = np.pad(buffer[:start], (0, len(values) + start // 4))
    buffer[start : start + len(values)] = values
    return buffer


class WordCache:
    """Bounded cache of token ids per word. Frequent words tend to appear early, so entries are never evicted."""

    def __init__(self, capacity: int = WORD_CACHE_SIZE):
        self._index = WordIndex(capacity)
        self._data = np.zeros(0, np.uint8)
        self._bounds = np.zeros(1, np.int64)

    def ids(self, words: pa.Array, bounds: np.ndarray, encode: EncodeFn) -> pa.Array:
        """Return the token ids of each run of `words` delimited by `bounds`, calling `encode` on cache misses."""
        word_indices = self._index.numbers(words)
        num_cached = len(self._index)
        misses = np.flatnonzero(word_indices == UNKNOWN)
        new_words = words.take(misses).dictionary_encode()
        new_ids = (
            encode(new_words.dictionary)
            if len(new_words)
            else pa.array([], pa.binary())
        )
        word_indices[misses] = num_cached + new_words.indices.to_numpy()
        ids = joined(self._store(num_cached, new_ids).take(word_indices), bounds)
        cacheable = np.flatnonzero(
            pc.binary_length(new_words.dictionary).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        self._store(
            num_cached,
            new_ids.take(
                cacheable[self._index.add(new_words.dictionary.take(cacheable))]
            ),
        )
        return ids

    def _store(self, num_cached: int, ids: pa.Array) -> pa.Array:
        """Write `ids` after the first `num_cached` entries. Return a view of all entries, valid until the next call."""
        (data, bounds), end = flat_bytes(ids), self._bounds[num_cached]
        self._data, self._bounds = _write_to_buffer(
            self._data, end, data
        ), _write_to_buffer(self._bounds, num_cached, end + bounds)
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), num_cached + len(ids), buffers)


def _is_end_of_word_bpe(config: dict) -> bool:
    """Return whether `config` is a lowercasing end-of-word BPE whose words can be encoded independently."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    expected = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ]
    return (
        (model["type"], [*normalizers, *pre_tokenizers]) == ("BPE", expected)
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token["normalized"] or " " in token["content"] for token in added_tokens
        )
    )


class _Encoder:
    """Produces the same ids as the tokenizers library, several times faster if words can be encoded independently."""

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._merges = (
            MergeTable(config["model"]) if _is_end_of_word_bpe(config) else None
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._cache = WordCache(cached_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._merges:
            return self._cache.ids(*split_words(texts), self._encode_words)
        return self._by_library(texts.fill_null(""))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD).to_numpy(
            zero_copy_only=False
        )
        for added_token in self._added:
            is_simple &= ~pc.match_substring(words, added_token).to_numpy(
                zero_copy_only=False
            )
        encoded = pa.concat_arrays(
            [
                self._by_merges(words.filter(is_simple)),
                self._by_library(words.filter(~is_simple)),
            ]
        )
        return encoded.take(
            np.where(
                is_simple, is_simple.cumsum(), is_simple.sum() + (~is_simple).cumsum()
            )
            - 1
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_merges(self, words: pa.Array) -> pa.Array:
        data, word_bounds = flat_bytes(pc.utf8_lower(words))
        byte_classes = _BYTE_CLASSES[data]
        is_boundary = np.append(
            (byte_classes != np.roll(byte_classes, 1)) | (byte_classes == _DIGIT), True
        )
        is_boundary[word_bounds] = True
        tokens, bounds = self._merges.encode(data, np.flatnonzero(is_boundary))
        return split_bytes(
            tokens.astype(TOKEN_DTYPE),
            bounds[sizes_to_offsets(is_boundary)[word_bounds]] * TOKEN_DTYPE.itemsize,
        )


def token_encoder(
    spark: SparkSession, definition: str, cached_words: int = WORD_CACHE_SIZE
) -> EncodeFn:
    """Return an executor-side function that encodes full texts using the JSON tokenizer `definition`.

    Null is treated as an empty string, and no special tokens are added.
    """
    encoder = WorkerSingleton(
        spark, partial(_Encoder, cached_words=cached_words), definition
    )
    return lambda texts: encoder.get().encode(texts)


def token_ids(spark: SparkSession, text: Column | str, definition: str) -> Column:
    """Return a column of token ids by applying `token_encoder` to `text`."""
    return sliced_udf(token_encoder(spark, definition), "binary")(text)
