"""Test the attention model's math, and check attention and unigram scores against reference implementations."""

import re
from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest

from shelfrank.llm import lm_scoring, queries
from shelfrank.llm.attention import (
    BLANK,
    CONTEXT,
    STRIDE,
    WINDOW,
    AttentionNetwork,
    Weights,
)
from shelfrank.llm.frequent import estimate_count_threshold
from shelfrank.llm.lm_scoring import (
    LanguageModel,
    get_id_dtype,
    log10_probability,
    train_model,
    with_sample_keys,
)
from shelfrank.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)

ENCODED_SCHEMA = "doc_id bigint, ids binary"
PRIOR, INITIAL = LanguageModel.untrained(np.random.default_rng(0).integers(0, 50, 5002))
WEIGHTS = Weights(*(3 * param.astype(float) for param in INITIAL))
NETWORK = AttentionNetwork(WEIGHTS, PRIOR)
WINDOWS = np.random.default_rng(1).integers(0, 12, (3, WINDOW))


def create_encoded_df(spark, sequences, vocabulary_size):
    packed_ids = (
        None if ids is None else np.array(ids, get_id_dtype(vocabulary_size)).tobytes()
        for ids in sequences
    )
    return create_dataframe(spark, enumerate(packed_ids), ENCODED_SCHEMA)


def collect_scores(spark, sequences, model):
    scores_df = create_encoded_df(spark, sequences, len(model.prior) - 2).select(
        "doc_id", log10_probability("ids", model)
    )
    return [row[1] for row in sorted(scores_df.collect())]


def compute_expected_scores(texts, training_texts):
    """Return (token count, in-vocabulary token count, total training tokens, unigram score) for each text."""

    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    freqs_per_text = ([counts[token] for token in tokenize(text)] for text in texts)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(log10((count + 1) / (total + len(counts) + 1)) for count in freqs),
        )
        for freqs in freqs_per_text
    ]


def test_next_token_probabilities_sum_to_one():
    windows = np.tile(WINDOWS[0], (len(PRIOR) - 1, 1))
    windows[:, -1] = range(BLANK + 1, len(PRIOR))
    assert NETWORK.probabilities(windows)[:, -1].sum() == pytest.approx(1)


def test_batched_attention_matches_per_token_reference():
    def softmax(scores):
        return np.exp(scores) / np.exp(scores).sum(axis=0)

    weights = Weights(*(param.astype(float) for param in INITIAL))
    window = WINDOWS[0] + 1
    expected = []
    for position in range(CONTEXT + 1, WINDOW):
        prefix_embeddings = weights.embedding[window[:position]]
        context = (
            softmax(
                prefix_embeddings @ (prefix_embeddings[-1] @ weights.query)
                + weights.distance_bias[:position][::-1]
            )
            @ prefix_embeddings
        )
        hidden = np.maximum(
            prefix_embeddings[-1] @ weights.from_own + context @ weights.from_context, 0
        )
        distributions = softmax(np.log(PRIOR[1:, None]) + weights.emission[1:])
        expected.append(
            distributions[window[position] - 1]
            @ softmax(prefix_embeddings[-1] + context + hidden @ weights.to_mixture)
        )
    assert AttentionNetwork(weights, PRIOR).probabilities(window[None])[
        0
    ] == pytest.approx(expected)


def test_attention_is_causal_and_covers_full_context():
    window = WINDOWS[:1] + 1
    later_token_changed = window.copy()
    first_token_changed = window.copy()
    later_token_changed[0, -6], first_token_changed[0, 0] = 99, 99
    baseline = NETWORK.probabilities(window)
    assert np.array_equal(
        NETWORK.probabilities(later_token_changed)[0, :-6], baseline[0, :-6]
    )
    assert (NETWORK.probabilities(first_token_changed) != baseline).all()


@pytest.mark.parametrize("name", Weights._fields)
def test_gradient_matches_finite_differences(name):
    direction = np.random.default_rng(2).standard_normal(getattr(WEIGHTS, name).shape)

    def compute_log_likelihood(step):
        perturbed_weights = WEIGHTS._replace(
            **{name: getattr(WEIGHTS, name) + step * direction}
        )
        return np.log(
            AttentionNetwork(perturbed_weights, PRIOR).probabilities(WINDOWS)
        ).sum()

    directional_derivative = (
        getattr(NETWORK.gradient(WINDOWS), name) * direction
    ).sum()
    assert directional_derivative == pytest.approx(
        (compute_log_likelihood(1e-6) - compute_log_likelihood(-1e-6)) / 2e-6, rel=1e-4
    )


def test_single_precision_matches_double_precision():
    float32_network = AttentionNetwork(
        Weights(*(param.astype(np.float32) for param in WEIGHTS)), PRIOR
    )
    assert np.log10(float32_network.probabilities(WINDOWS)) == pytest.approx(
        np.log10(NETWORK.probabilities(WINDOWS)), abs=2e-3
    )


def test_overlapping_windows_score_each_token_once(spark):
    def compute_reference_score(ids):
        tokens, total = [*(ids or []), 5000], 0.0
        for position in range(len(tokens)):
            padded_prefix = [BLANK] * (CONTEXT + 1) + [
                token + 1 for token in tokens[: position + 1]
            ]
            window = (padded_prefix[position - position % STRIDE :] + [BLANK] * STRIDE)[
                :WINDOW
            ]
            total += log10(
                NETWORK.probabilities(np.array([window]))[0, position % STRIDE]
            )
        return total

    sequences = [
        None,
        *(
            Random(size).choices(range(5000), k=size)
            for size in (0, 1, 15, 16, 17, 200)
        ),
    ]
    assert collect_scores(
        spark, sequences, LanguageModel(PRIOR, WEIGHTS)
    ) == pytest.approx(list(map(compute_reference_score, sequences)))


def test_training_learns_context_dependencies(spark):
    """Every other token is the same filler, so the model needs attention to identify a sequence's token set."""

    def generate_sequence(seed, token_set_ids):
        rng = Random(seed)
        return [
            token
            for _ in range(400)
            for token in (0, 10 * rng.choice(token_set_ids) + rng.randint(1, 5))
        ]

    model = train_model(
        with_sample_keys(
            create_encoded_df(
                spark, [generate_sequence(seed, [seed % 4]) for seed in range(120)], 50
            )
        ),
        50,
    )
    consistent_score, mixed_score = collect_scores(
        spark,
        [generate_sequence(1000, [2]), generate_sequence(1001, [0, 1, 2, 3])],
        model,
    )
    assert mixed_score < 400 * log10(1 / 20) < 400 * log10(1 / 7) < consistent_score


def test_training_is_independent_of_partitioning_and_updates_all_seen_subwords(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_FIRST_SHARD_TOKENS", 500)
    sequences = [Random(seed).choices(range(9000), k=100) for seed in range(90)]
    trained_weights = []
    for num_partitions in (1, 4, 32):
        with_sample_keys(
            create_encoded_df(spark, sequences, 9000).repartition(num_partitions)
        ).write.parquet(f"{tmp_path}/{num_partitions}")
        trained_weights.append(
            train_model(
                spark.read.parquet(f"{tmp_path}/{num_partitions}"), 9000
            ).weights
        )
    assert all(
        np.array_equal(trained_weights[0].flat(), model.flat())
        for model in trained_weights
    )
    updated_ids = np.flatnonzero(
        (trained_weights[0].embedding != Weights.initial(9002).embedding).any(axis=1)
    )
    assert set(updated_ids) == {
        BLANK,
        *(token + 1 for sequence in sequences for token in sequence),
    }


@pytest.mark.parametrize(
    ("most_rows", "least"), [(0, 1024), (100, 960), (990, 11), (1000, 1)]
)
def test_count_threshold_keeps_frequent_words_within_row_limit(spark, most_rows, least):
    assert (
        estimate_count_threshold(spark.range(1, 1001).toDF("count"), most_rows) == least
    )


@pytest.mark.parametrize(
    "training",
    [[], [*EDGE_CASE_TEXTS, generate_text(1, 500), generate_text(1, 500)]],
    ids=["untrained", "trained"],
)
def test_unigram_scores_are_exact_for_non_broadcast_words(spark, training):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 100_000).upper()]
    docs_df = with_clashing_columns(
        create_dataframe(spark, [*enumerate(texts), *enumerate(texts)])
    )
    rows = sorted(
        unigram_scores(
            docs_df, create_dataframe(spark, enumerate(training)), broadcast_words=5
        ).collect()
    )
    assert np.array([row[1:] for row in rows]) == pytest.approx(
        np.array(compute_expected_scores(texts, training))
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(n, 60) for n in range(20)),
            generate_text(0, 80_000),
        ],
    ],
)
def test_job_fits_on_training_split_and_scores_every_document(spark, tmp_path, texts):
    ids = [*range(1, len(texts)), None][: len(texts)]
    ids, texts = ids + ids[10:12], texts + texts[10:12]
    with_clashing_columns(create_dataframe(spark, zip(ids, texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    held_out_flags = [
        doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids
    ]
    expected = compute_expected_scores(
        texts,
        [text for text, is_held_out in zip(texts, held_out_flags) if not is_held_out],
    )
    assert len(rows) == len(set(ids))
    for doc_id, is_held_out, expected_unigram in zip(ids, held_out_flags, expected):
        assert rows_by_id[doc_id].held_out == is_held_out and rows_by_id[doc_id][
            2:6
        ] == pytest.approx(expected_unigram)
        assert -np.inf < rows_by_id[doc_id].score < 0
