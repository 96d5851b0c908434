"""Tests that word lookups are exact and avoid allocating a Python object per word. All words are synthetic."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.tokens import WordCache
from shelfrank.llm.unigram import unigram_scores
from tests.llm.corpus import create_dataframe, generate_text

SIMILAR_WORDS = [
    b"",
    b"\0",
    b"a",
    b"a\0",
    b"x" * 100,
    *(b"the-same-%d-at-both-ends" % number for number in range(10)),
]


@pytest.mark.parametrize("capacity", [0, 1, 20, 5000])
def test_cache_returns_correct_ids_at_any_capacity(capacity):
    def encode(words):
        return pa.array([word[::-1] + b"|" for word in words.to_pylist()], pa.binary())

    cache, rng = WordCache(capacity), Random(capacity)
    vocabulary = [
        *SIMILAR_WORDS,
        *(rng.randbytes(rng.randint(1, 20)) for _ in range(500)),
    ]
    for batch_size in (0, 10, 300, 40_000, 300, 0):
        words = pa.array(rng.choices(vocabulary, k=batch_size), pa.binary())
        assert cache.ids(words, np.arange(batch_size + 1), encode) == encode(words)


def test_cache_avoids_reencoding_and_per_word_allocations():
    words = pa.array([b"%060d" % i for i in range(50_000)])
    encoded_counts = []
    cache = WordCache(len(words))
    offsets = np.array([0, len(words)])
    tracemalloc.start()
    try:
        for _ in range(2):
            cache.ids(
                words,
                offsets,
                lambda misses: encoded_counts.append(len(misses)) or misses,
            )
        num_allocations = len(tracemalloc.take_snapshot().traces)
    finally:
        tracemalloc.stop()
    assert num_allocations < len(words) / 10
    assert sum(encoded_counts) < 1.1 * len(words)


def test_rare_words_are_exploded_once_and_use_sort_merge_join(spark, plan):
    docs_df = create_dataframe(spark, [(i, generate_text(i, 100)) for i in range(3)])
    query_plan = plan(unigram_scores(docs_df, docs_df, broadcast_words=5))
    assert query_plan.count("explode(rare_words") == 1
    assert (
        "ObjectHashAggregate" not in query_plan and "SortMergeJoin [word" in query_plan
    )
