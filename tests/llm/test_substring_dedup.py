"""Test substring deduplication against a brute-force comparison of word n-grams. All texts are synthetic."""

import re
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries, substring_dedup
from shelfrank.llm.substring_dedup import remove_repeated_passages, rolling_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    create_dataframe,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)


def run_reference_dedup(docs, width=13):
    tokenized_docs = [
        (
            (doc_id is not None, doc_id or 0),
            re.findall(r"[^\x20\x09-\x0D]+", text or ""),
        )
        for doc_id, text in docs
    ]
    first_doc_by_ngram = {}
    for doc_key, words in sorted(tokenized_docs):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(
                " ".join(words[start : start + width]), doc_key
            )
    for (doc_id, _), (doc_key, words) in zip(docs, tokenized_docs):
        removed_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            if first_doc_by_ngram[" ".join(words[start : start + width])] < doc_key:
                removed_mask[start : start + width] = [True] * width
        removed_runs = (
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed_mask.__getitem__
            )
            if is_removed
        )
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], deduplicated_text


def run_dedup(docs_df, **options):
    rows = remove_repeated_passages(docs_df, **options).collect()
    return to_sorted_tuples(
        (*row[:3], list(map(tuple, row.removed)), row.text) for row in rows
    )


@given(st.lists(st.integers(0, 2**64 - 1), max_size=30), st.integers(1, 15))
def test_rolling_hashes_match_polynomial_hash_of_each_window(tokens, width):
    windows = (
        tokens[start : start + width] for start in range(len(tokens) - width + 1)
    )
    expected = [
        sum(token * 12345**power for power, token in enumerate(window)) % 2**64
        for window in windows
    ]
    assert (
        rolling_hashes(np.array(tokens, np.uint64), width, 12345).tolist() == expected
    )


def test_dedup_matches_brute_force_on_edge_cases(spark, spread_out):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 13)
    long_text = generate_text(3, 700_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(4, 20)} {passage} {passage}",
        f"{generate_text(5, 9)} {passage.replace(' ', chr(10) + chr(9))} {generate_text(6, 3)} {passage}",
        short_passage,
        f"{short_passage} {passage}",
        short_passage.rpartition(" ")[0],
        short_passage.upper(),
        short_passage.replace(" ", "\xa0", 1),
        "la " * 500,
        "la " * 14 + "end",
        long_text,
        long_text[-900:] + " end",
    ]
    docs = [
        *enumerate(texts),
        (None, generate_text(7, 30)),
        (None, generate_text(7, 35)),
        (-(2**62), generate_text(7, 40)),
    ]
    docs += [
        (2**63 - 1, generate_text(7, 50)),
        (10, texts[10]),
        (40, generate_text(8, 30)),
        (40, f"{generate_text(8, 30)} {short_passage}"),
    ]
    assert run_dedup(
        with_clashing_columns(create_dataframe(spark, docs, partitions=3))
    ) == to_sorted_tuples(run_reference_dedup(docs))


@pytest.mark.parametrize("width", [1, 5])
def test_removes_frequent_duplicates_across_shards_and_partitions(
    spark, spread_out, monkeypatch, width
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 7)
    rng = Random(width)
    ids = rng.sample(range(-3000, 3000), 200)
    docs = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randrange(40)))) for doc_id in ids
    ]
    result = run_dedup(
        create_dataframe(spark, docs, partitions=5), window_words=width, shard_bytes=100
    )
    assert result == to_sorted_tuples(run_reference_dedup(docs, width))


def test_deduplicates_shard_spanning_multiple_arrow_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 1)
    docs = [
        (doc_id, f"{generate_text(0, 20)} {doc_id}")
        for doc_id in Random(0).sample(range(40), 40)
    ]
    assert run_dedup(create_dataframe(spark, docs)) == to_sorted_tuples(
        run_reference_dedup(docs)
    )


def test_shared_passage_is_deduplicated_per_batch_before_shuffle():
    batch = pa.record_batch(
        {"owner": range(1000), "text": [generate_text(0, 20)] * 1000}
    )
    shuffle_rows = pa.Table.from_batches(
        substring_dedup._partition_windows([batch], 13, 64)
    ).to_pylist()
    assert sum(len(row["steps"]) for row in shuffle_rows if row["shard"] >= 0) == 8
    assert max(len(row["steps"]) for row in shuffle_rows) <= 8 * 16


def test_empty_table(spark):
    assert run_dedup(create_dataframe(spark, [])) == []


def test_job_matches_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(queries.REPEATED_PASSAGES_SQL, sample_tables)
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
    assert to_sorted_tuples(
        queries.repeated_passages(spark, sample_tables)
    ) == to_sorted_tuples(expected)
