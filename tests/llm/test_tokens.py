"""Tests for BPE encoding, decoding and sequence packing, using the tokenizers library as a reference."""

import hashlib
from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import bpe, queries
from shelfrank.llm.packing import assemble_sequences, pack_documents
from shelfrank.llm.tokens import TOKEN_DTYPE, token_ids, tokenizer_json
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

BYTE_LEVEL, WORD_ENDS = map(
    tokenizer_json, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER)
)


def generate_random_texts(count):
    """Generate random texts that exercise pre-tokenization word boundaries."""
    rng = Random(5)
    parts = [
        *" \n\t\u00a0\u2003'.=a1é漢Σ",
        "  ",
        "'s",
        "'ll",
        "aa",
        "the",
        "<|endoftext|>",
        "\u0301",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(count)]
    return [*texts, " ".join(f"a{chr(code)}b" for code in range(0x600))]


def packed(ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


def get_reference_token_ids(definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(1500),
    generate_text(1, 3000).replace(" ", ""),
    generate_text(2, 350_000),
]


def test_encode_matches_reference_and_decode_restores_text(spark):
    docs_df = with_clashing_columns(create_dataframe(spark, enumerate(TEXTS)))
    round_trip_df = bpe.decode(
        bpe.encode(docs_df, BYTE_LEVEL), BYTE_LEVEL, text="restored"
    )
    actual = sorted(round_trip_df.select("doc_id", "ids", "restored").collect())
    assert [row.ids for row in actual] == list(
        map(packed, get_reference_token_ids(BYTE_LEVEL, TEXTS))
    )
    assert [row.restored for row in actual] == [text or "" for text in TEXTS]


def test_pre_tokenization_matches_reference_for_unicode_planes_0_to_3(spark):
    """A contraction stays intact after a letter or digit; any other symbol is grouped with the apostrophe."""
    words = [f"{chr(code)}'s" for code in (*range(0xD800), *range(0xE000, 0x40000))]
    texts = [
        " ".join(words[start : start + 1000]) for start in range(0, len(words), 1000)
    ]
    actual = sorted(
        bpe.encode(create_dataframe(spark, enumerate(texts)), BYTE_LEVEL)
        .select("doc_id", "ids")
        .collect()
    )
    expected = map(packed, get_reference_token_ids(BYTE_LEVEL, texts))
    assert [
        row.doc_id for row, ids in zip(actual, expected, strict=True) if row.ids != ids
    ] == []


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = Random(3)
    tokenizer = Tokenizer.from_str(BYTE_LEVEL)
    sequences = [
        [],
        [50256, 60000],
        *(rng.choices(range(400), k=6) for _ in range(200)),
    ]
    df = create_dataframe(
        spark,
        [*enumerate(map(packed, sequences)), (len(sequences), None)],
        "doc_id bigint, ids binary",
    )
    actual = [row.text for row in sorted(bpe.decode(df, BYTE_LEVEL).collect())]
    assert actual == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*sequences, []]
    ]


def test_encode_preserves_duplicates_and_null_ids_and_handles_empty_input(spark):
    assert (
        to_sorted_tuples(
            bpe.encode(create_dataframe(spark, [(None, "a")] * 2), BYTE_LEVEL)
        )
        == [(None, "a", packed([64]))] * 2
    )
    assert (
        bpe.decode(
            bpe.encode(create_dataframe(spark, []), BYTE_LEVEL), BYTE_LEVEL
        ).collect()
        == []
    )


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(create_dataframe(spark, []), WORD_ENDS)


@pytest.mark.parametrize(
    "definition", [WORD_ENDS, BYTE_LEVEL], ids=["word by word", "whole texts"]
)
def test_token_ids_match_reference(spark, definition):
    actual = sorted(
        create_dataframe(spark, enumerate(TEXTS[:-1]))
        .select("doc_id", token_ids(spark, "text", definition))
        .collect()
    )
    assert [ids for _, ids in actual] == list(
        map(packed, get_reference_token_ids(definition, TEXTS[:-1]))
    )


def test_round_trip_job_hashes_ids_and_text(spark, tmp_path):
    create_dataframe(spark, [(7, "Hello world")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = [
        hashlib.sha256(content).hexdigest()
        for content in (packed([15496, 995]), b"Hello world")
    ]
    assert to_sorted_tuples(queries.token_round_trip(spark, str(tmp_path))) == [
        (7, 2, *digests)
    ]


def test_packing_assigns_each_token_once_and_fills_all_but_last_sequence(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40 * seed) for seed in range(30)),
        generate_text(0, 30_000),
    ]
    create_dataframe(spark, enumerate(texts), partitions=3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks = queries.packed_documents(spark, str(tmp_path)).collect()
    expected = [[*ids, 2] for ids in get_reference_token_ids(WORD_ENDS, texts)]
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.offset) == (
            doc_offsets[chunk.doc_id],
            seq_lengths[chunk.sequence_id],
        )
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(ids),
            crc32(packed(ids[chunk.start :][: chunk.length])),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == dict(enumerate(map(len, expected)))
    assert list(seq_lengths) == list(range(len(seq_lengths))) and set(
        list(seq_lengths.values())[:-1]
    ) == {4096}


@pytest.mark.parametrize(
    ("copies", "last"), [(5, [320, 2]), (7, [320, 2] * 3 + [9, 9])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, copies, last):
    docs_df = with_clashing_columns(create_dataframe(spark, [(None, "a")] * copies))
    first, second = sorted(
        assemble_sequences(pack_documents(docs_df, WORD_ENDS, 8), 8, pad_id=9).collect()
    )
    assert (first.ids, second.ids) == (packed([320, 2] * 4), packed(last))
    assert list(map(tuple, first.boundaries)) == [
        (offset, 2, None, 0) for offset in (0, 2, 4, 6)
    ]


def test_packing_handles_empty_input(spark):
    assert pack_documents(create_dataframe(spark, []), WORD_ENDS).collect() == []
