"""Word unigram scoring with add-one smoothing, an easily reproducible baseline for the language model.

Word counts are exact over all training texts. A bounded set of the most frequent words is broadcast
and covers nearly all tokens without a shuffle; the rest are looked up with a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import to_columns
from shelfrank.llm.batches import (
    SMALL_SLICE_BYTES,
    WorkerSingleton,
    sliced_udf,
    iter_slices,
    split_words,
    sum_segments,
)
from shelfrank.llm.documents import select_keyed_texts
from shelfrank.llm.frequent import estimate_count_threshold
from shelfrank.llm.word_index import UNKNOWN, WordIndex
from shelfrank.session import ARROW_BATCH_BYTES, materialize_as_parquet

MAX_BROADCAST_WORDS = 500_000

_MAX_BROADCAST_WORD_LENGTH = 40

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""


def _count_words_per_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([[_END_TOKEN], [len(batch)]], ["word", "count"])
        for texts in iter_slices(batch["text"], ARROW_BATCH_BYTES):
            yield pa.record_batch(
                split_words(pc.ascii_lower(texts))[0].value_counts().flatten(),
                ["word", "count"],
            )


def word_counts(training: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, after splitting on ASCII whitespace and lowercasing A-Z."""
    partial_counts = training.selectExpr("string(text)").mapInArrow(
        _count_words_per_slice, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(expr("sum(count) AS count"))


def _build_word_index(frequent: pa.Table) -> tuple[WordIndex, np.ndarray]:
    """Build an index of the `frequent` words and their log10(count + 1) values, with a trailing 0 for unknown words."""
    frequent, index = frequent.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ), WordIndex(len(frequent))
    added = index.add(frequent["word"].combine_chunks())
    return index, np.append(np.log10(frequent["count"].to_numpy()[added] + 1), 0)


def _look_up_log_counts(
    texts: pa.Array, frequent: WordIndex, log_counts: np.ndarray
) -> pa.Array:
    words, bounds = split_words(pc.ascii_lower(texts))
    word_indices = frequent.numbers(words)
    word_log_counts = log_counts.take(word_indices)
    rare_positions = np.flatnonzero(word_indices == UNKNOWN)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, bounds).astype(np.int32),
        words.take(rare_positions),
    )
    columns = [
        pa.array(np.diff(bounds)),
        pa.array(sum_segments(word_log_counts, bounds)),
        rare_words,
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "log_counts", "rare_words"])


def unigram_scores(
    docs: DataFrame, training: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Score each document, returning its key `doc`, `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    Tokens are the words plus one end-of-text token. The score is the sum of log10((c + 1) / (N + V + 1))
    over them, where c is the token's count in `training`, N the total token count and V the vocabulary
    size. Null text is treated as empty. Duplicate rows are scored once but all count toward training.
    Other columns are ignored, and every score is 0 if `training` is empty. `broadcast_words` affects
    only the query plan, not the result.
    """
    counts = materialize_as_parquet(word_counts(training))
    totals = to_columns(
        "count(*)",
        "coalesce(sum(count), 0)",
        f"coalesce(sum(count) FILTER (WHERE word = '{_END_TOKEN}'), 0)",
    )
    vocab_size, num_tokens, num_end_tokens = counts.agg(*totals).first()
    short_words = counts.filter(f"octet_length(word) <= {_MAX_BROADCAST_WORD_LENGTH}")
    frequent_words = short_words.filter(
        f"count >= {estimate_count_threshold(short_words, broadcast_words)}"
    )
    frequent_index = WorkerSingleton(
        docs.sparkSession, _build_word_index, frequent_words.toArrow()
    )

    return_type = (
        "struct<n_words: bigint, log_counts: double, rare_words: array<string>>"
    )
    lookup_udf = sliced_udf(
        lambda texts: _look_up_log_counts(texts, *frequent_index.get()),
        return_type,
        SMALL_SLICE_BYTES,
    )
    lookup_results = select_keyed_texts(docs).select(
        "doc", lookup_udf("text").alias("found")
    )
    doc_stats = materialize_as_parquet(
        lookup_results.selectExpr(
            "doc",
            "found.*",
            "size(found.rare_words) AS n_rare",
            "monotonically_increasing_id() AS row",
        )
    )
    # Both join inputs come directly from a shuffle, so AQE can split the partition of an unexpectedly skewed word.
    rare_word_stats = (
        doc_stats.selectExpr("row", "explode(rare_words) AS word")
        .join(counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            *to_columns("count(*) AS rare_known", "sum(log10(count + 1)) AS rare_logs")
        )
    )
    log_numerator_sql = (
        f"log_counts + coalesce(rare_logs, 0) + log10({num_end_tokens + 1}D)"
    )
    scores = doc_stats.join(rare_word_stats, "row", "left").selectExpr(
        "doc",
        "n_words + 1 AS n_tokens",
        f"n_words - n_rare + coalesce(rare_known, 0) + {int(num_end_tokens > 0)} AS n_known",
        f"{num_tokens}L AS train_tokens",
        f"{log_numerator_sql} - (n_words + 1) * log10({num_tokens + vocab_size + 1}D) AS base_score",
    )
    return scores.dropDuplicates(["doc"])
