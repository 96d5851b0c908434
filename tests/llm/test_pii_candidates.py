"""Test classifier-based PII detection against a per-candidate reference implementation and on out-of-domain text.

All addresses, numbers and keys in this file are synthetic test data.
"""

import ipaddress
import math
import re
import sysconfig
from pathlib import Path
from random import Random

import pytest

from shelfrank.llm.pii.detection import train_default_detector, with_pii_spans
from shelfrank.llm.pii.features import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    extract_features,
    iban_remainder,
)
from shelfrank.llm.pii.patterns import (
    LEARNED_KINDS,
    iter_candidate_spans,
    find_rule_based_spans,
    passes_luhn,
)
from tests.llm.corpus import create_dataframe

TEXT_FRAGMENTS = [
    *'   ,.-:/()+="\n1éÉ👩',
    *[
        "call ",
        "Téléphone: ",
        "order ",
        "token = ",
        "SSN ",
        "card ",
        "dot",
        "2021-03-14",
        "12 34 56",
    ],
    *[
        "(202) 555-0143",
        "+1 202 555 0143",
        "219-09-9999",
        "4111 1111 1111 1111",
        "5555555555554444",
        "192.0.2.7",
    ],
    *[
        "jo@b.example.org",
        "éva [at] example (dot) fr",
        "2001:db8::8a2e:370",
        "DE89 3704 0044 0532 0130 00",
    ],
    *["ghp_0123456789abcdefABCD", "0123456789abcdef0123456789abcdef"],
]
DATE_PATTERN = r"(19|20)\d\d[./-][01]?\d[./-][0-3]?\d(?!\d)|[0-3]?\d[./-][0-3]?\d[./-](19|20)\d\d(?!\d)"


@pytest.fixture(scope="module")
def detector(spark):
    return train_default_detector(spark)


def generate_random_texts(count):
    rng = Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)
    ]


def is_ipv6(value):
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


def compute_reference_features(text, kind, start, end):
    value = text[start:end]
    left_context = text[:start][-28:].lower()
    right_context = text[end:][:6]
    digit_groups = re.findall("[0-9]+", value)
    group_sizes = [len(group) for group in digit_groups] or [0]
    validators = {
        "mailbox": lambda: re.search(
            r"(?i)\W(com|org|net|edu|gov|io|de|fr|es|uk)\Z", value
        ),
        "address": lambda: is_ipv6(value),
        "iban": lambda: iban_remainder(value) == 1,
        "secret": lambda: value.startswith(KEY_PREFIXES),
        "telephone": lambda: value.startswith(("+", "(", "0")),
        "payment": lambda: passes_luhn("".join(digit_groups)),
        "ssn": lambda: group_sizes == [3, 2, 4],
    }
    adjacent_digit_matches = [
        re.search(r"[0-9]([ (),./:-]{0,2})\Z", left_context),
        re.match(r"([ (),./:-]{0,2})[0-9]", right_context),
    ]

    def compute_cue_distance(cues):
        matches = (
            match
            for cue in cues
            for match in re.finditer(
                rf"(?<![^\W_]){re.escape(cue)}(?![^\W_])", left_context
            )
        )
        return min((len(left_context) - match.end() for match in matches), default=28)

    return [
        *[
            len(value),
            sum(group_sizes),
            len(digit_groups),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ],
        int(digit_groups[0][0]) if digit_groups else -1,
        *[
            sum(map(str.isupper, value)),
            sum(map(str.islower, value)),
            len(set(value)),
            *map(value.count, " .-/:@+"),
        ],
        value.count("(") != value.count(")"),
        len(re.findall(r"(?i)[\[(](?:at|dot)[\])]", value)),
        *[
            bool(validators[kind]()),
            bool(re.search(DATE_PATTERN, value)),
            left_context[-1:].isalnum(),
            right_context[:1].isalnum(),
        ],
        (right_context[:1] == "." and right_context[1:2].isalpha())
        or "dot" in right_context,
        *(
            (
                0
                if not match
                else 1 if match[1].endswith(" ") and ")" not in match[1] else 2
            )
            for match in adjacent_digit_matches
        ),
        *[
            bool(re.search(r"""[=:] ?["']?\Z""", left_context)),
            compute_cue_distance(CUES[kind]),
            compute_cue_distance(NON_PII_CUES),
        ],
    ]


def compute_reference_probability(classifier, features):
    margin = 0
    for feature_indices, thresholds, leaves in zip(
        *(array.tolist() for array in classifier.forest)
    ):
        margin += leaves[
            sum(
                2**level
                for level, threshold in enumerate(thresholds)
                if features[feature_indices[level]] > threshold
            )
        ]
    return 1 / (1 + math.exp(-classifier.slope * margin - classifier.shift))


def compute_reference_spans(text, detector):
    def get_covered_offsets(spans):
        return {offset for _, start, end in spans for offset in range(start, end)}

    selected = find_rule_based_spans(text)
    probabilities = {
        span: compute_reference_probability(
            detector[span.kind], compute_reference_features(text, *span)
        )
        for span in iter_candidate_spans(text)
    }
    remaining = [
        span
        for span in sorted(probabilities)
        if probabilities[span] >= detector[span.kind].threshold
        and get_covered_offsets([span]) - get_covered_offsets(selected)
    ]
    while remaining:
        selected.append(
            max(
                remaining,
                key=lambda span: (round(probabilities[span], 1), span.end - span.start),
            )
        )
        remaining = [
            span
            for span in remaining
            if not get_covered_offsets([span]) & get_covered_offsets(selected[-1:])
        ]
    return sorted(selected)


@pytest.mark.parametrize("kind", LEARNED_KINDS)
def test_batched_features_match_per_candidate_reference(kind):
    candidates = [
        (text, span)
        for text in generate_random_texts(800)
        for span in iter_candidate_spans(text)
        if span.kind == kind
    ]
    assert extract_features(kind, candidates).tolist() == [
        compute_reference_features(text, *span) for text, span in candidates
    ]


def test_extracts_features_from_batch_without_digits():
    text = "jo at example dot org"
    (span,) = iter_candidate_spans(text)
    assert extract_features("mailbox", [(text, span)]).tolist() == [
        compute_reference_features(text, *span)
    ]


def test_selected_spans_match_reference(spark, detector):
    texts = generate_random_texts(800)
    result_df = with_pii_spans(
        create_dataframe(spark, enumerate(texts)), detector
    ).select("doc_id", "spans")
    expected = [compute_reference_spans(text, detector) for text in texts]
    assert {span.kind for spans in expected for span in spans} >= set(LEARNED_KINDS)
    assert [sorted(spans) for _, spans in sorted(result_df.collect())] == expected


def test_false_positive_rate_is_low_on_unseen_source_code(spark, detector):
    """Python's standard library contains example IPv6 addresses; any other classifier detection counts as a false positive."""
    texts = [
        path.read_text("utf-8")
        for path in sorted(Path(sysconfig.get_path("stdlib")).glob("[a-z]*.py"))
    ]
    rows = with_pii_spans(create_dataframe(spark, enumerate(texts)), detector).collect()
    detected_values = [
        row.text[start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind in LEARNED_KINDS
    ]
    false_positives = [value for value in detected_values if not is_ipv6(value)]
    assert len(false_positives) < 0.02 * sum(
        1 for text in texts for _ in iter_candidate_spans(text)
    )
    assert len(false_positives) < 0.25 * len(detected_values)
