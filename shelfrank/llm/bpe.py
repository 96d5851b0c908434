"""Byte-level BPE encoding and decoding of whole texts.

Texts are pre-tokenized into words, and words missing from the worker's cache go through the merge
passes as one batch. Decoding is a single gather from a lookup table of token bytes.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelfrank.llm.batches import (
    WorkerSingleton,
    split_bytes,
    flat_bytes,
    joined,
    sliced_udf,
)
from shelfrank.llm.merges import MergeTable, build_char_to_byte_map
from shelfrank.llm.tokens import WORD_CACHE_SIZE, TOKEN_DTYPE, WordCache

# Pre-tokenization pattern for byte-level tokenizers. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Past the Cyrillic blocks, Unicode versions disagree on what is a letter or a digit.
_VERSION_DEPENDENT = regex.compile(r"[^\x00-ԯ]")


def _parse_tokenizer_config(tokenizer_json: str) -> dict:
    """Parse the tokenizer config, raising `ValueError` for unsupported settings."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    return config


class _Encoder:
    def __init__(self, tokenizer_json: str, cached_words: int = WORD_CACHE_SIZE):
        config = _parse_tokenizer_config(tokenizer_json)
        self._merges = MergeTable(config["model"])
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_pattern = (
            "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_added = regex.compile(f"({added_pattern})").split
        self._quick_split = regex.compile(WORD_PATTERN).findall
        self._tokenizer_split = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
        self._begins_word = np.full(
            256, not any(" " in content for content in self._added)
        )
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(content.encode()[0] for content in self._added)]
        ] = False
        self._cache = WordCache(cached_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts in cacheable segments. A space before non-whitespace always starts a word, so it is a safe split."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.ids(
            split_bytes(data, boundaries),
            np.searchsorted(boundaries, offsets),
            self._encode_stretches,
        )

    def _find_words(self, text: str) -> list[str]:
        """Pre-tokenize `text`, falling back to the tokenizers library where the Unicode version matters."""
        if text.isascii() or not _VERSION_DEPENDENT.search(text):
            return self._quick_split(text)
        return [word for word, _ in self._tokenizer_split(text)]

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        words = []
        word_offsets = [0]
        added_positions = []
        added_ids = []
        for segment in segments.to_numpy(zero_copy_only=False):
            for i, part in enumerate(
                self._split_added(segment.decode(errors="replace"))
            ):
                if i % 2:
                    added_positions.append(len(words))
                    added_ids.append(self._added[part])
                # Use a single-symbol placeholder for each added token; its id is filled in below.
                words += ["?"] if i % 2 else self._find_words(part)
            word_offsets.append(len(words))
        tokens, token_offsets = self._merges.encode(
            *flat_bytes(pa.array(words, pa.large_string()))
        )
        tokens[token_offsets[added_positions]] = added_ids
        return split_bytes(
            tokens.astype(TOKEN_DTYPE),
            token_offsets[word_offsets] * TOKEN_DTYPE.itemsize,
        )


def token_bytes(config: dict) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    char_to_byte = build_char_to_byte_map()
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in config["model"]["vocab"].items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
        pa.large_binary(),
    )


def make_encoder(
    spark: SparkSession, tokenizer_json: str, cached_words: int = WORD_CACHE_SIZE
) -> Callable[[pa.Array], pa.Array]:
    """Create an executor-side function that encodes whole texts with the tokenizer defined by `tokenizer_json`."""
    _parse_tokenizer_config(tokenizer_json)
    encoder = WorkerSingleton(
        spark, partial(_Encoder, cached_words=cached_words), tokenizer_json
    )
    return lambda texts: encoder.get().encode(texts)


def _make_decoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[pa.Array], pa.Array]:
    lookup = spark.sparkContext.broadcast(
        token_bytes(_parse_tokenizer_config(tokenizer_json))
    )

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(packed_ids)
        tokens = lookup.value.take(
            np.minimum(data.view(TOKEN_DTYPE), len(lookup.value) - 1)
        )
        texts = joined(tokens, offsets // TOKEN_DTYPE.itemsize)
        return pa.array(
            [content.decode(errors="replace") for content in texts.to_pylist()],
            pa.string(),
        )

    return decode_batch


def encode(
    docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Encode each whole `text` into an `ids` column with the byte-level tokenizer defined by `tokenizer_json`.

    Special tokens are not added, but any that appear literally in a text get their ids. A null or empty
    text has no ids. Each input row produces one output row regardless of its other columns, and an
    existing `ids` column is replaced. Empty input returns no rows, and no shuffle is required.
    """
    return docs.withColumn(
        ids, sliced_udf(make_encoder(docs.sparkSession, tokenizer_json), "binary")(text)
    )


def decode(
    encoded_df: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode each row's `ids` into a `text` column, including special tokens.

    Null is treated as empty, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. An existing
    `text` column is replaced.
    """
    return encoded_df.withColumn(
        text,
        sliced_udf(_make_decoder(encoded_df.sparkSession, tokenizer_json), "string")(
            ids
        ),
    )


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Return each row's `doc_id`, its `ids` as in `encode` and their `decoded` text, using one worker per task."""
    encoder = make_encoder(docs.sparkSession, tokenizer_json)
    decoder = _make_decoder(docs.sparkSession, tokenizer_json)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    round_trip_col = sliced_udf(round_trip, "struct<ids: binary, decoded: string>")(
        "text"
    )
    return docs.select("doc_id", round_trip_col.alias("trip")).select(
        "doc_id", "trip.*"
    )
