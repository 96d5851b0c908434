"""Test token alignment against both tokenizer libraries and a byte-by-byte reference. All texts are synthetic."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrank.llm import alignment, queries, tokenizations
from shelfrank.llm.diagonals import A_ENDS, B_ENDS, BOTH_END, compute_alignment_path
from shelfrank.llm.merges import build_char_to_byte_map
from shelfrank.llm.tokens import tokenizer_json
from shelfrank.session import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenize():
    """Return a function that encodes a text as a list of (id, bytes) tokens with each library.

    Both lists are empty if either tokenizer fails to round-trip the text.
    """
    bpe_tokenizer = Tokenizer.from_str(tokenizer_json(queries.BYTE_TOKENIZER))
    char_to_byte = build_char_to_byte_map()
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_proto=tokenizations.read_sentencepiece_model(queries.PIECE_TOKENIZER)
    )

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )

    def tokenize_with_both(text):
        encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        a = [
            (token_id, bytes(map(char_to_byte.get, token)))
            for token_id, token in zip(encoding.ids, encoding.tokens)
        ]
        b = [
            (piece_id, piece_to_bytes(sp_tokenizer.id_to_piece(piece_id)))
            for piece_id in sp_tokenizer.encode(text or "")
        ]
        decoded = {
            b"".join(token_bytes for _, token_bytes in tokens) for tokens in (a, b)
        }
        return (a, b) if text and decoded == {f" {text}".encode()} else ([], [])

    return tokenize_with_both


def compute_links_and_groups(a, b):
    byte_to_token = (
        [index for index, (_, token_bytes) in enumerate(tokens) for _ in token_bytes]
        for tokens in (a, b)
    )
    links = sorted(set(zip(*byte_to_token)))
    groups = []
    for (i, j), (prev_i, prev_j) in zip(links, [(-1, -1), *links]):
        if i != prev_i and j != prev_j:
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a[i][0]), str(b[j][0])
    serialized_groups = [
        f"{','.join(left.values())}|{','.join(right.values())}"
        for left, right in groups
    ]
    return [(a[i][0], b[j][0]) for i, j in links], serialized_groups


def compute_expected_alignment(docs, tokenize):
    tokenized = [(doc_id, tokenize(text)) for doc_id, text in docs]
    rows = [
        (doc_id, len(a), len(b), *compute_links_and_groups(a, b))
        for doc_id, (a, b) in tokenized
    ]
    link_counts = Counter(link for row in rows for link in row[3])
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for *doc_fields, links, groups in rows:
        num_best_links = sum(link_counts[link] == max_counts[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield *doc_fields, len(groups), len(links), num_best_links, sum(
            map(link_counts.get, links)
        ), digest


@given(
    st.lists(
        st.tuples(
            st.sampled_from([A_ENDS, B_ENDS, BOTH_END]),
            st.sampled_from([1, 1, 1, 2, 3, 47, 200]),
        )
    )
)
def test_recovers_alignment_path_from_token_end_offsets(runs):
    path = np.array([*(step for step, length in runs for _ in range(length)), BOTH_END])
    assert (
        compute_alignment_path(
            np.flatnonzero(path & A_ENDS), np.flatnonzero(path & B_ENDS)
        ).tolist()
        == path.tolist()
    )


def test_alignment_matches_reference_on_edge_cases(spark, tokenize, tmp_path):
    rng = Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "a",
        "the",
        "'s",
        "é",
        "漢",
        "🙂",
        "12",
        ".",
        "<s>",
        "\xa0",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ",
        "a ",
        "has ▁ a mark",
        "<unk> <0x41></s>",
        " " * 99,
        generate_text(0, 170_000),
    ]
    docs = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, "another text")]
    with_clashing_columns(create_dataframe(spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(
        queries.tokenizer_alignment(spark, tmp_path)
    ) == to_sorted_tuples(compute_expected_alignment(docs, tokenize))


def test_alignment_matches_reference_on_sample_data(spark, tokenize, input_folder):
    input_dir = input_folder("sf0.001")
    docs = zip(
        *pq.read_table(f"{input_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert to_sorted_tuples(
        queries.tokenizer_alignment(spark, input_dir)
    ) == to_sorted_tuples(compute_expected_alignment(docs, tokenize))


def test_joins_pairs_exceeding_broadcast_limit(spark, tokenize, spread_out):
    docs = [(0, None), *((seed, generate_text(seed, 50)) for seed in range(20))]
    a = tokenizations.build_byte_bpe_tokenization(
        spark, tokenizer_json(queries.BYTE_TOKENIZER)
    )
    b = tokenizations.build_sentencepiece_tokenization(
        spark, tokenizations.read_sentencepiece_model(queries.PIECE_TOKENIZER)
    )
    aligned = materialize_as_parquet(
        alignment.align(create_dataframe(spark, docs), a, b)
    )
    link_counts = materialize_as_parquet(alignment.count_links(aligned))
    for broadcast_limit in (0, 40):
        result = alignment.with_link_support(
            aligned, link_counts, broadcast_pairs=broadcast_limit
        )
        assert to_sorted_tuples(result) == to_sorted_tuples(
            row[:-1] for row in compute_expected_alignment(docs, tokenize)
        )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, tmp_path, docs):
    create_dataframe(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(queries.tokenizer_alignment(spark, tmp_path)) == [
        (row[0], *[0] * 6, "") for row in docs
    ]
