"""Test automaton-based search against a brute-force BM25 ranking. All texts are synthetic."""

import math
import re
from collections import Counter

import pytest

from shelfrank.llm import lexical_search, queries
from shelfrank.llm.lexical_search import BM25Params, search
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    create_dataframe,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def compute_expected_ranking(docs, items, depth=10, k1=8, b=75):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def compute_score(term_freqs, query_terms):
        length_norm = (
            100 - b + b * term_freqs.total() * len(doc_term_freqs) // total_terms
        )
        idf = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms
            if term_freqs[term]
        )

    for item_id, text in set(items):
        doc_scores = [
            (doc_id, compute_score(term_freqs, terms(text)))
            for doc_id, term_freqs in doc_term_freqs
        ]
        doc_scores.sort(key=lambda row: (-row[1], row[0] is not None, row[0]))
        yield from (
            (item_id, rank, *row)
            for rank, row in enumerate(doc_scores[:depth], 1)
            if row[1] > 0
        )


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 900])
def test_ranking_matches_brute_force_on_edge_cases(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "_CELLS_AT_ONCE", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + seed) for seed in range(80)),
        generate_text(1, 450_000) + " needle",
    ]
    docs = [
        *enumerate(texts),
        *((500 - n, "tied TEXT here") for n in range(25)),
        (None, "tied text, here"),
    ]
    docs += [(7, "other text under one id"), (20, texts[20])]
    query_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 12) for seed in range(8)),
        "tied tied",
        "Needle!",
        "absent",
        "?",
    ]
    items = [
        *enumerate(query_texts),
        (None, "test"),
        (9, "other text"),
        (10, query_texts[10]),
    ]
    input_dfs = map(
        with_clashing_columns,
        (
            create_dataframe(spark, docs, partitions=3),
            create_dataframe(spark, items, ITEMS_SCHEMA),
        ),
    )
    assert to_sorted_tuples(
        search(*input_dfs, block_bytes=block_bytes)
    ) == to_sorted_tuples(compute_expected_ranking(docs, items))


def test_matches_whole_terms_with_ascii_only_case_folding(spark):
    docs = [
        (1, "cat"),
        (2, "concat cats catécat"),
        (3, "_CAT_cat-Cat"),
        (4, "É"),
        (5, "é"),
        (6, "ca"),
        (7, "t"),
    ]
    result_df = search(
        create_dataframe(spark, docs, partitions=1),
        create_dataframe(spark, [(1, "cat"), (2, "é")], ITEMS_SCHEMA),
    )
    assert to_sorted_tuples(result_df.drop("score")) == [
        (1, 1, 3),
        (1, 2, 1),
        (2, 1, 5),
    ]


def test_depth_and_bm25_params_are_configurable(spark):
    docs = [(seed, generate_text(seed, 3 * seed)) for seed in range(40)]
    items = [(1, generate_text(99, 30))]
    result_df = search(
        create_dataframe(spark, docs),
        create_dataframe(spark, items, ITEMS_SCHEMA),
        3,
        BM25Params(saturation=12, length_effect=100),
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        compute_expected_ranking(docs, items, 3, 12, 100)
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "!")], [(1, "a")])],
)
def test_no_matches_returns_empty_result_with_expected_schema(spark, docs, items):
    result_df = search(
        create_dataframe(spark, docs), create_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()


def test_job_matches_reference_sql(spark, sample_tables):
    expected = run_duckdb_query(queries.BENCHMARK_MATCHES_SQL, sample_tables)
    assert expected and to_sorted_tuples(
        queries.benchmark_matches(spark, sample_tables)
    ) == to_sorted_tuples(expected)
