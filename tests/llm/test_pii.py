"""Personal data: the fixed patterns against plain regular expressions, and the classifier on unseen text.

Every address, number and key in this file is made up for the test.
"""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from shelfrank.llm import queries
from shelfrank.llm.pii.boosting import fit_classifier
from shelfrank.llm.pii.detection import (
    train_default_detector,
    redact,
    train_detector,
    with_pii_spans,
)
from shelfrank.llm.pii.examples import generate_examples
from shelfrank.llm.pii.features import extract_features
from shelfrank.llm.pii.patterns import LEARNED_KINDS, Span, find_rule_based_spans
from tests.llm.corpus import (
    to_sorted_tuples,
    create_dataframe,
    generate_text,
    with_clashing_columns,
)


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(values):
    return (
        sum(
            sum(digits(str(value * (1 + position % 2))))
            for position, value in enumerate(reversed(values))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}

REDACTION_CASES = {
    "Write to jo.doe@mail.example.com or 192.0.2.7.": "Write to [EMAIL] or [IP].",
    "👩 +1 (202) 555-0143 and 4111 1111 1111 1111!": "👩 [PHONE] and [CARD]!",
    "user@192.0.2.7 logged in": "[EMAIL] logged in",
    "Please call (202) 555-0143 today": "Please call [TELEPHONE] today",
    "reach me: jodoe [at] example [dot] org thanks": "reach me: [MAILBOX] thanks",
    "paid 4111111111111111 5555555555554444 twice": "paid [PAYMENT] [PAYMENT] twice",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "my SSN is 219-09-9999, ok": "my SSN is [SSN], ok",
    "seen from 2001:db8:85a3::8a2e:370:7334 once": "seen from [ADDRESS] once",
    'set token = "0123456789abcdef0123456789abcdef01234567" there': 'set token = "[SECRET]" there',
}
PII_FREE_TEXTS = [
    None,
    "",
    "commit 0123456789abcdef0123456789abcdef01234567 of 2021-03-14 at 12:30:45",
    "Licensed under CC BY-NC 4.0. ISBN 978-3-16-148410-0, pages 1990-2004.",
    "order 4111111111111112 came to 1 250 000 in total, on 999.1.2.3",
]


@pytest.fixture(scope="module")
def detector(spark):
    return train_default_detector(spark)


def test_rule_based_spans_match_reference_regexes():
    rng = Random(1)
    fragments = [
        *"@.-+ (_\n1aé",
        "25",
        "0007",
        "256",
        ".9",
        ".1.2",
        "b@c.d",
        "4111",
        "+1 2025550143",
        "4111111111111111",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 16)))
        matches = (
            (kind, match)
            for kind in REFERENCE_DETECTORS
            for match in re.finditer(REFERENCE_DETECTORS[kind][0], text)
        )
        expected = [
            (kind, *match.span())
            for kind, match in matches
            if REFERENCE_DETECTORS[kind][1](match[0])
        ]
        assert sorted(find_rule_based_spans(text)) == sorted(expected), text


def test_redacts_pii_and_preserves_similar_non_pii_text(spark, detector):
    docs_df = with_clashing_columns(
        create_dataframe(
            spark,
            [
                (None, text)
                for text in [*REDACTION_CASES, *PII_FREE_TEXTS, *PII_FREE_TEXTS]
            ],
        )
    )
    redacted_df = redact(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(redacted_df.select("text")) == to_sorted_tuples(
        (text,)
        for text in [*REDACTION_CASES.values(), *PII_FREE_TEXTS, *PII_FREE_TEXTS]
    )


def test_does_not_redact_code_file_paths_or_numeric_tables(spark, detector):
    texts = [
        "call a::b with 2 arguments",
        "evens = values[0::2]",
        "The key is src/main/java/com/example/v2/App",
        "see /usr/local/lib/python3/site-packages for more",
        "class Base64EncoderFactory extends Object",
        "MAX_RETRY_COUNT_LIMIT_2 is unused",
        "days 01 02 03 04 05 06 07 08 09 10",
        "sizes 128 256 512 1024 2048 4096 8192 in all",
        "loss 0.912 0.774 0.651 0.598 0.560 0.541 0.533",
    ]
    assert sorted(
        row.text
        for row in redact(create_dataframe(spark, enumerate(texts)), detector).collect()
    ) == sorted(texts)


def test_feature_extraction_does_not_truncate_long_candidates():
    letter_suffix_text, digit_suffix_text = (
        "a1" * 200 + suffix for suffix in ("aaa", "111")
    )
    letter_features, digit_features = extract_features(
        "secret",
        [
            (text, Span("secret", 0, 403))
            for text in (letter_suffix_text, digit_suffix_text)
        ],
    )
    assert letter_features.tolist() != digit_features.tolist()


def test_precision_and_recall_on_unseen_sentences(spark, detector):
    held_out_df = generate_examples(spark, 1500, first_seed=10**6).withColumnRenamed(
        "spans", "truth"
    )
    rows = with_pii_spans(held_out_df, detector).collect()
    is_correct = [
        span in row.truth
        for row in rows
        for span in row.spans
        if span.kind in LEARNED_KINDS
    ]
    is_detected = [
        span[1:] in [predicted[1:] for predicted in row.spans]
        for row in rows
        for span in row.truth
    ]
    assert np.mean(is_correct) >= 0.96 and np.mean(is_detected) >= 0.96


def test_probabilities_are_calibrated_and_threshold_meets_target_precision():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(12_000, 2))
    true_probs = np.where(features[:, 1] > 0.5, features[:, 0], 1 - features[:, 0])
    classifier = fit_classifier(
        features,
        rng.uniform(size=len(features)) < true_probs,
        np.arange(len(features)) % 3 == 0,
        0.9,
    )
    predicted_probs = classifier.probabilities(features)
    assert np.abs(predicted_probs - true_probs).mean() < 0.06
    assert true_probs[predicted_probs >= classifier.threshold].mean() == pytest.approx(
        0.9, abs=0.03
    )


def test_detects_pii_at_end_of_very_long_texts(spark, detector):
    texts = [
        f"{filler} a@b.example"
        for filler in (
            generate_text(1, 150_000),
            "a" * 10**6,
            "7" * 10**6,
            "ab." * 10**5,
        )
    ]
    result_df = with_pii_spans(
        create_dataframe(spark, enumerate(texts)), detector
    ).select("doc_id", "spans")
    assert [spans for _, spans in sorted(result_df.collect())] == [
        [("email", len(text) - 11, len(text))] for text in texts
    ]


def test_empty_tables(spark, detector):
    assert with_pii_spans(create_dataframe(spark, []), detector).collect() == []
    assert train_detector(generate_examples(spark, 0)) == {}


def test_job_counts_and_hashes_rule_based_spans_and_lists_all_spans(spark, tmp_path):
    rows = [(1, "1.2.3.4@b.example, call (202) 555-0143"), (2, None)]
    create_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    rule_based_spans = "email:0:17,ip:0:7"
    assert to_sorted_tuples(queries.personal_data(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(rule_based_spans.encode()).hexdigest(),
            f"{rule_based_spans},telephone:24:38",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
