"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from excerpts of its training texts. A text
is compressed with every dictionary and assigned the language with the smallest output. Long texts are
compressed in chunks, because in a single stream matches against the text itself would soon outweigh
the dictionary.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession

from shelfrank.functions.sql import to_columns
from shelfrank.llm.batches import WorkerSingleton, sliced_udf

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_CHUNK_BYTES = 4096
# Faster levels accept any match, even one that increases the output size, which adds noise to the margins.
_COMPRESSION_LEVEL = 6
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class DictionarySize(NamedTuple):
    """Size limits for a language dictionary: up to `excerpts` samples of `excerpt_chars` characters each."""

    excerpts: int = 256
    excerpt_chars: int = 256


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip ASCII digits and punctuation, which are common to all languages."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )


def train_dictionaries(
    labelled_df: DataFrame, size: DictionarySize = DictionarySize()
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` from a sample of its `text`, bounded by `size` regardless of input size.

    Each row contributes an excerpt from a pseudo-random offset, hashed to one of the dictionary's slots.
    Each slot keeps the excerpt with the lowest hash, so the result is independent of ids, row order and
    duplicates. Rows with a null language or no letters are skipped, other columns are ignored, and empty
    input returns no dictionaries.
    """
    start_expr = f"1 + int(pmod(xxhash64(text), greatest(length(text) - {size.excerpt_chars}, 1)))"
    sample_df = (
        labelled_df.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
        .selectExpr(
            "string(lang) AS lang",
            f"substring(text, {start_expr}, {size.excerpt_chars}) AS excerpt",
        )
        .groupBy(*to_columns("lang", f"pmod(hash(excerpt), {size.excerpts}) AS slot"))
        .agg(*to_columns("min_by(excerpt, xxhash64(excerpt))"))
    )
    excerpts_by_lang: dict[str, list[str]] = {}
    for lang, _, excerpt in sorted(sample_df.collect()):
        excerpts_by_lang.setdefault(lang, []).append(excerpt)
    return {
        lang: _normalize_text(" ".join(excerpts))
        for lang, excerpts in excerpts_by_lang.items()
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._compressors = {
            lang: _build_compressor(content) for lang, content in dictionaries.items()
        }
        self._plain = _build_compressor(b"")
        self._min_margin = min_margin

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not self._compressors:
            return UNDETERMINED, 0.0, False
        data = _normalize_text(text)
        chunks = [
            data[start : start + _CHUNK_BYTES]
            for start in range(0, len(data), _CHUNK_BYTES)
        ]

        def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(chunk)) for chunk in chunks)

        (best_size, lang), *alternatives = sorted(
            (get_compressed_size(compressor), lang)
            for lang, compressor in self._compressors.items()
        )
        margin = max(
            0.0,
            1
            - best_size
            / (
                alternatives[0][0] if alternatives else get_compressed_size(self._plain)
            ),
        )
        return lang, margin, bool(alternatives) and margin < self._min_margin


def predict_language(
    spark: SparkSession,
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct column of `lang_pred`, `score` and `rejected`, computed on the full, untruncated text.

    The score is a margin from 0 to 1: the fraction of bytes the best dictionary saves over the second
    best. Texts scoring below `min_margin` are rejected but still get a prediction. Ties are broken by
    language name. Null texts and texts with no letters are labelled `und` and rejected.
    With one dictionary, the score is the saving over using no dictionary and `min_margin` does not
    apply. With no dictionaries, all texts are `und` and only those with no letters are rejected.
    """
    classifier = WorkerSingleton(
        spark, partial(_LanguageClassifier, min_margin=min_margin), dict(dictionaries)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(classifier.get().judge, texts.to_pylist())), _PREDICTION_TYPE
        )

    return sliced_udf(
        predict_batch, "struct<lang_pred: string, score: double, rejected: boolean>"
    )(text)


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for every input row, including duplicates and null ids.

    Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    prediction = predict_language(
        docs_df.sparkSession, "text", dictionaries, min_margin
    )
    return docs_df.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_rejected(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Filter out rows whose language prediction is rejected, preserving all columns. Requires no shuffle."""
    return docs_df.filter(
        ~predict_language(docs_df.sparkSession, "text", dictionaries, min_margin)[
            "rejected"
        ]
    )
