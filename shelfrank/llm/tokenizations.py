"""Common interface for byte-level BPE and SentencePiece: encode space-prefixed text and expose each token's bytes."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from shelfrank.llm import bpe
from shelfrank.llm.batches import WorkerSingleton, split_bytes, flat_bytes
from shelfrank.llm.tokens import TOKEN_DTYPE, EncodeFn, WordCache

# Represents a space in a SentencePiece vocabulary.
_SPACE_MARKER = "▁"
# Sized for two tokenizers sharing a worker's memory.
_WORD_CACHE_SIZE = 120_000


class Tokenization(NamedTuple):
    """Executor-side tokenizer: `encode` maps space-prefixed texts to ids, and `token_bytes` maps ids to bytes."""

    encode: EncodeFn
    token_bytes: Broadcast


def read_sentencepiece_model(name: str, folder: str | None = None) -> bytes:
    """Read a SentencePiece model from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def build_byte_bpe_tokenization(spark: SparkSession, definition: str) -> Tokenization:
    """Build a byte-level BPE tokenizer from its JSON `definition`. Special tokens are treated as plain text."""
    config = json.loads(definition) | {"added_tokens": []}
    encode = bpe.make_encoder(spark, json.dumps(config), _WORD_CACHE_SIZE)
    return Tokenization(encode, spark.sparkContext.broadcast(bpe.token_bytes(config)))


def _piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """Return each piece's bytes: the raw byte for a byte piece such as `<0x0A>`, otherwise its UTF-8 text."""
    pieces = enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(piece_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for piece_id, piece in pieces
    ]


class _SentencePieceEncoder:
    """Produces the same ids as the sentencepiece library, which adds the leading space itself."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._ends_before_spaces = not any(
            b" " in piece.lstrip(b" ") for piece in _piece_bytes(self._processor)
        )
        self._cache = WordCache(_WORD_CACHE_SIZE)

    def encode(self, prefixed_texts: pa.Array) -> pa.Array:
        """Encode texts, splitting them into cacheable segments if no piece has a space after a non-space."""
        data, bounds = flat_bytes(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[1:-1] = self._ends_before_spaces and is_space[1:] > is_space[:-1]
        # Keep a trailing space in the preceding segment; on its own, the library would see an empty text.
        is_boundary[bounds[1:] - 1] = False
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        return self._cache.ids(
            split_bytes(data, segment_bounds),
            np.searchsorted(segment_bounds, bounds),
            self._encode_stretches,
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        texts = [segment[1:] for segment in segments.to_numpy(zero_copy_only=False)]
        ids = pa.array(
            self._processor.encode(texts, num_threads=1), pa.large_list(pa.uint32())
        )
        return split_bytes(
            ids.values.to_numpy().astype(TOKEN_DTYPE),
            ids.offsets.to_numpy() * TOKEN_DTYPE.itemsize,
        )


def build_sentencepiece_tokenization(spark: SparkSession, model: bytes) -> Tokenization:
    """Build a SentencePiece tokenizer from `model`, which must be configured to add a leading space."""
    encoder = WorkerSingleton(spark, _SentencePieceEncoder, model)
    token_bytes = pa.array(
        _piece_bytes(SentencePieceProcessor(model_proto=model)), pa.large_binary()
    )
    return Tokenization(
        lambda prefixed_texts: encoder.get().encode(prefixed_texts),
        spark.sparkContext.broadcast(token_bytes),
    )
