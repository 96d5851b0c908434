"""Detect and redact personally identifiable information (PII).

Rule-based matches are always kept. In addition, high-recall patterns generate overlapping candidates;
one gradient-boosted tree classifier per PII kind scores each on format and context; and the top-scoring
candidates that meet their kind's calibrated threshold are added. Documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfrank.functions.sql import to_columns
from shelfrank.llm.batches import sliced_udf
from shelfrank.llm.pii.boosting import Classifier, fit_classifier
from shelfrank.llm.pii.examples import generate_examples
from shelfrank.llm.pii.features import extract_features
from shelfrank.llm.pii.patterns import (
    RULE_BASED_KINDS,
    LEARNED_KINDS,
    SPAN_LIST_TYPE,
    PREFILTER_PATTERN,
    Span,
    iter_candidate_spans,
    find_rule_based_spans,
)
from shelfrank.session import materialize_as_parquet

Detector = Mapping[str, Classifier]

_KIND_ORDER = (*RULE_BASED_KINDS, *LEARNED_KINDS)
_CANDIDATE_BATCH_SIZE = 4096
_LABELLED_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "kind": pa.string(),
        "label": pa.bool_(),
        "features": pa.list_(pa.float64()),
    }
)


def _featurize_candidates(
    texts: Mapping[int, str],
) -> Iterator[tuple[str, list[tuple[int, Span]], np.ndarray]]:
    """Yield (kind, candidates, features) in bounded batches, where each candidate is a (row index, span) pair."""
    all_candidates = (
        (row, span)
        for row, text in texts.items()
        for span in iter_candidate_spans(text)
    )
    for batch in batched(all_candidates, _CANDIDATE_BATCH_SIZE):
        by_kind = defaultdict(list)
        for candidate in batch:
            by_kind[candidate[1].kind].append(candidate)
        for kind, candidates in by_kind.items():
            yield kind, candidates, extract_features(
                kind, [(texts[row], span) for row, span in candidates]
            )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_hashes, texts, spans = batch.to_pydict().values()
        ground_truth = {
            (row, Span(**span))
            for row, row_spans in enumerate(spans)
            for span in row_spans or ()
        }
        for kind, candidates, features in _featurize_candidates(
            {row: text for row, text in enumerate(texts) if text}
        ):
            labels = [candidate in ground_truth for candidate in candidates]
            yield pa.record_batch(
                [
                    [text_hashes[row] for row, _ in candidates],
                    [kind] * len(candidates),
                    labels,
                    list(features),
                ],
                _LABELLED_SCHEMA,
            )


def train_detector(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> Detector:
    """Train one classifier per PII kind on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    Training uses at most `max_candidates` candidates, sampled by text hash. A quarter of the texts
    is held out to calibrate each kind's threshold to the target `precision`. A kind that is missing
    from either side of that split gets no classifier and is never reported.
    """
    hashed_examples = examples.selectExpr("xxhash64(text) AS lot", "text", "spans")
    candidates = hashed_examples.mapInArrow(
        _label_candidates, from_arrow_schema(_LABELLED_SCHEMA)
    )
    sample = (
        candidates.orderBy(*to_columns("lot", "xxhash64(kind, features)"))
        .limit(max_candidates)
        .toArrow()
    )
    detector = {}
    for kind in LEARNED_KINDS:
        kind_sample = sample.filter(pc.field("kind") == kind)
        held_out = kind_sample["lot"].to_numpy() % 4 == 0
        if 0 < held_out.sum() < len(kind_sample):
            features = (
                pc.list_flatten(kind_sample["features"])
                .to_numpy()
                .reshape(len(kind_sample), -1)
            )
            detector[kind] = fit_classifier(
                features,
                kind_sample["label"].to_numpy().astype(float),
                held_out,
                precision,
            )
    return detector


def train_default_detector(spark: SparkSession, n_sentences: int = 8000) -> Detector:
    """Train a detector on synthetic sentences."""
    # Materialize first: two Python steps in one task would double the workers that an executor keeps alive.
    return train_detector(materialize_as_parquet(generate_examples(spark, n_sentences)))


def _iter_accepted_candidates(
    texts: Mapping[int, str], detector: Detector
) -> Iterator[tuple[int, float, Span]]:
    """Yield (row index, probability, span) for each candidate that meets its classifier's threshold."""
    for kind, candidates, features in _featurize_candidates(texts):
        if classifier := detector.get(kind):
            probabilities = classifier.probabilities(features)
            for index in np.flatnonzero(probabilities >= classifier.threshold):
                row, span = candidates[index]
                yield row, probabilities[index], span


def _resolve_overlaps(text: str, accepted: list[tuple[float, Span]]) -> list[Span]:
    """Return the rule-based spans plus the most probable of overlapping candidates, preferring the longest on near-ties."""
    spans = find_rule_based_spans(text)
    rule_mask, learned_mask = np.zeros((2, len(text)), bool)
    for _, start, end in spans:
        rule_mask[start:end] = True
    for _, span in sorted(
        accepted,
        key=lambda entry: (
            -round(entry[0], 1),
            entry[1].start - entry[1].end,
            entry[1],
        ),
    ):
        if (
            not rule_mask[span.start : span.end].all()
            and not learned_mask[span.start : span.end].any()
        ):
            learned_mask[span.start : span.end] = True
            spans.append(span)
    return sorted(spans, key=lambda span: (span.start, _KIND_ORDER.index(span.kind)))


def _detect_spans(texts: pa.Array, detector: Detector) -> dict[int, list[Span]]:
    """Return the PII spans of each text that passes the prefilter, keyed by row index."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    candidate_texts = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
    accepted = {row: [] for row in candidate_texts}
    for row, probability, span in _iter_accepted_candidates(candidate_texts, detector):
        accepted[row].append((probability, span))
    return {
        row: _resolve_overlaps(text, accepted[row])
        for row, text in candidate_texts.items()
    }


def _detect_spans_batch(texts: pa.Array, detector: Detector) -> pa.Array:
    spans_by_row = _detect_spans(texts, detector)
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], SPAN_LIST_TYPE
    )


def _redact_batch(texts: pa.Array, detector: Detector) -> pa.Array:
    results = texts.to_pylist()
    for row, spans in _detect_spans(texts, detector).items():
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [results[row][cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        results[row] = "".join([*parts, results[row][cursor:]])
    return pa.array(results, pa.string())


def with_pii_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add the PII `spans` (`kind`, `start`, `end`) detected in each full `text`, sorted by start and then kind.

    The rule-based kinds are email, ip, card and phone. The learned kinds are mailbox (obfuscated or
    non-ASCII email), address (IPv6), iban, secret, telephone, payment and ssn. A null or empty text
    has no spans. Each input row produces one output row regardless of its other columns, and an
    existing `spans` column is replaced. Empty input produces empty output.
    """
    return docs.withColumn(
        "spans",
        sliced_udf(
            partial(_detect_spans_batch, detector=detector),
            from_arrow_type(SPAN_LIST_TYPE),
        )("text"),
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts without PII are unchanged.
    """
    return docs.withColumn(
        "text", sliced_udf(partial(_redact_batch, detector=detector), "string")("text")
    )
