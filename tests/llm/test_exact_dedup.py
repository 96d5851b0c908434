"""Test exact deduplication against direct string comparison."""

from collections import defaultdict

import duckdb
import pytest

from shelfrank.llm import queries
from shelfrank.llm.exact_dedup import (
    BASES,
    PRIME,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def compute_expected_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return to_sorted_tuples(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("chunk_bytes", [7, 300, 2**16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "é", generate_text(1, 200) + "漢字"]
    result_df = compute_fingerprints(
        create_dataframe(spark, enumerate(texts)), chunk_bytes
    ).select("doc.doc_id", "hash_0", "hash_1")
    assert to_sorted_tuples(result_df) == [
        (
            doc_id,
            *(
                sum(
                    byte * pow(base, offset, PRIME)
                    for offset, byte in enumerate(text.encode())
                )
                % PRIME
                for base in BASES
            ),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_groups_identical_texts(spark, spread_out):
    long_text = generate_text(2, 300_000)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a\0",
        "é",
        "e\u0301",
        long_text,
        long_text,
        long_text[:-1] + "!",
        *["hot"] * 200,
        None,
    ]
    rows = list(enumerate(texts))
    assert to_sorted_tuples(
        find_exact_duplicates(
            with_clashing_columns(create_dataframe(spark, rows))
        ).select(RESULT_COLUMNS)
    ) == compute_expected_dedup(rows)


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    rows = list(enumerate(["abcdef", "abcdeX", "abcdef", "Xbcdef", "abcdeX", "abcdef"]))
    assert to_sorted_tuples(
        find_exact_duplicates(
            create_dataframe(spark, rows), chunk_bytes=2, modulus=1
        ).select(RESULT_COLUMNS)
    ) == compute_expected_dedup(rows)


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(create_dataframe(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples([(1, "a"), (1, "b"), (None, "c"), (3, "")])


def test_empty_table(spark):
    assert find_exact_duplicates(create_dataframe(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert to_sorted_tuples(
        queries.exact_duplicates(spark, sample_tables)
    ) == to_sorted_tuples(expected)
