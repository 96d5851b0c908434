"""Regex patterns for rule-based PII detection and for generating high-recall candidates to classify.

Every pattern runs in time linear in the text length, and none matches across a line break.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import regex

SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")


class Span(NamedTuple):
    """A text range given as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 14 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


# The lookbehinds do not affect the results. They only avoid retrying a failed match within the same character run.
_DETECTION_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
RULE_BASED_KINDS = tuple(_DETECTION_RULES)

# Allowed digit counts for the PII kinds that consist of digit groups.
_DIGIT_COUNTS = {
    "telephone": range(7, 16),
    "payment": range(13, 20),
    "ssn": range(9, 10),
}
_KINDS_BY_DIGIT_COUNT = {
    n_digits: [
        kind
        for kind, allowed_counts in _DIGIT_COUNTS.items()
        if n_digits in allowed_counts
    ]
    for n_digits in chain(*_DIGIT_COUNTS.values())
}
_MAX_DIGIT_GROUPS = 6
_DIGIT_RUN_PATTERN = regex.compile(r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGIT_GROUP_PATTERN = regex.compile(r"[+(]?([0-9]+)")

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = {
    "mailbox": regex.compile(
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+({_DOT}[\w-]{{1,63}}+){{1,5}}"
    ),
    "address": regex.compile(r"(?i)(?<![\w:])([0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7})"),
    "iban": regex.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}( ?[A-Z0-9]{1,4}){1,6}"
    ),
    "secret": regex.compile(
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{16,}+=*)"
    ),
}
LEARNED_KINDS = (*_CANDIDATE_PATTERNS, *_DIGIT_COUNTS)

# Texts and lines that do not match this pattern are skipped as containing no PII.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[(](?:at|dot)[\])]| dot "
_COMPILED_PREFILTER = regex.compile(PREFILTER_PATTERN)


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _COMPILED_PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield start, end


def find_rule_based_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind, dropping those that fail its validator."""
    return [
        Span(kind, *match.span())
        for start, end in _iter_candidate_lines(text)
        for kind, (pattern, is_valid) in _DETECTION_RULES.items()
        for match in pattern.finditer(text, start, end)
        if is_valid(match[0])
    ]


def _iter_number_candidates(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield candidates from sliding windows of digit groups, so that adjacent numbers can be detected separately."""
    window: list[tuple[int, int]] = []
    for match in _DIGIT_GROUP_PATTERN.finditer(text, start, end):
        window = [(match.start(), len(match[1])), *window[: _MAX_DIGIT_GROUPS - 1]]
        n_digits = 0
        span_end = match.end()
        for span_start, group_length in window:
            n_digits += group_length
            for kind in _KINDS_BY_DIGIT_COUNT.get(n_digits, ()):
                yield Span(kind, span_start, span_end)


def iter_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans, which may overlap. Each capture of a pattern's group marks a possible span end."""
    for start, end in _iter_candidate_lines(text):
        for kind, pattern in _CANDIDATE_PATTERNS.items():
            for match in pattern.finditer(text, start, end):
                yield from (
                    Span(kind, match.start(), span_end) for span_end in match.ends(1)
                )
        for digit_run in _DIGIT_RUN_PATTERN.finditer(text, start, end):
            yield from _iter_number_candidates(text, *digit_run.span())
