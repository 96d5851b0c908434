"""Vectorized extraction of format and context features for classifying PII candidates."""

import ipaddress
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.batches import find_run_starts
from shelfrank.llm.pii.patterns import Span

# Context words that indicate each PII kind, followed by those that indicate similar-looking non-PII values.
CUES = {
    "mailbox": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "address": ("ip", "ipv6", "host", "client", "address", "server"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "secret",
        "password",
        "passwd",
        "api_key",
        "apikey",
        "key",
        "bearer",
    ),
    "telephone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "payment": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "ssn": ("ssn", "social security", "taxpayer"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "checksum",
    "serial",
    "tracking",
    "total",
    "sku",
    "id",
)

# API key prefixes used by well-known services.
KEY_PREFIXES = ("sk_live_", "sk-", "ghp_", "xoxb-", "AKIA", "AIza")

_CONTEXT_CHARS = 28
_DATE_PATTERN = r"(19|20)\d\d[./-][01]?\d[./-][0-3]?\d(\D|$)|[0-3]?\d[./-][0-3]?\d[./-](19|20)\d\d(\D|$)"
_OBFUSCATED_SYMBOL_PATTERN = r"(?i)[\[(](?:at|dot)[\])]"
_COMMON_TLD_PATTERN = re.compile(r"(?i)\W(com|org|net|edu|gov|io|de|fr|es|uk)\Z")
# Separators allowed between adjacent numbers, and the subset that marks them as distinct numbers.
_GAP, _WIDE_GAP = "[ (),./:-]{0,2}", "[ (,./:-]? "
_ASSIGNMENT_PATTERN = """[=:] ?["']?$"""


def iban_remainder(text: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    compact = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


class _CodePointBatch:
    """A batch of strings flattened into one code point array, for computing character and ASCII digit group statistics."""

    def __init__(self, values: Sequence[str]):
        self.values = values
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        self._codes = np.frombuffer("".join(values).encode("utf-32-le"), "<i4")
        self._owners = np.repeat(np.arange(len(values)), self.lengths)
        self._alphabet = np.flatnonzero(np.bincount(self._codes)).tolist()
        self._is_digit = (self._codes >= ord("0")) & (self._codes <= ord("9"))
        self._opens_group = self._is_digit & ~np.append(
            False, self._is_digit[:-1] & (np.diff(self._owners) == 0)
        )
        self.digits, self.groups = self._total(self._is_digit), self._total(
            self._opens_group
        )

    def _total(self, selector: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners[selector], minlength=len(self.values))

    def count(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Count the characters in each value that satisfy `predicate`."""
        return self._total(
            np.isin(
                self._codes, [code for code in self._alphabet if predicate(chr(code))]
            )
        )

    def distinct(self) -> np.ndarray:
        """Count the distinct characters in each value."""
        return self._total(find_run_starts(np.sort(self._owners << 32 | self._codes)))

    def group_shapes(self) -> np.ndarray:
        """Return each value's first, last, min and max digit group lengths (0 if none) and first digit (-1 if none)."""
        group_lengths = np.bincount(self._opens_group.cumsum()[self._is_digit] - 1)
        has_digits = self.groups > 0
        ends = self.groups.cumsum()[has_digits]
        starts = ends - self.groups[has_digits]
        group_stats = np.tile([[0], [0], [0], [0], [-1]], len(self.values))
        group_stats[:, has_digits] = [
            group_lengths[starts],
            group_lengths[ends - 1],
            np.minimum.reduceat(group_lengths, starts),
            np.maximum.reduceat(group_lengths, starts),
            self._codes[self._opens_group][starts] - ord("0"),
        ]
        return group_stats

    def pass_luhn(self) -> np.ndarray:
        """Return whether each value's digits pass the Luhn checksum used by payment cards."""
        value_indices = self._owners[self._is_digit]
        offsets_from_end = (
            self.digits.cumsum()[value_indices] - 1 - np.arange(len(value_indices))
        )
        weighted_digits = (self._codes[self._is_digit] - ord("0")) << (
            offsets_from_end % 2
        )
        return (
            np.bincount(
                value_indices,
                weighted_digits - 9 * (weighted_digits > 9),
                len(self.values),
            )
            % 10
            == 0
        )


_FORMAT_VALIDATORS: dict[str, Callable[[_CodePointBatch], Sequence[bool]]] = {
    "mailbox": lambda batch: [
        bool(_COMMON_TLD_PATTERN.search(value)) for value in batch.values
    ],
    "address": lambda batch: list(map(_is_ipv6, batch.values)),
    "iban": lambda batch: [iban_remainder(value) == 1 for value in batch.values],
    "secret": lambda batch: [value.startswith(KEY_PREFIXES) for value in batch.values],
    "telephone": lambda batch: [value[0] in "+(0" for value in batch.values],
    "payment": _CodePointBatch.pass_luhn,
    "ssn": lambda batch: _matches_regex(
        pa.array(batch.values), r"^\D*\d{3}\D+\d{2}\D+\d{4}$"
    ),
}


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, pattern))


def _cue_distances(cues: Sequence[str], before: pa.Array) -> np.ndarray:
    """Return the distance from the last whole-word cue to the end of each text, or `_CONTEXT_CHARS` if there is none."""
    cue_pattern = "|".join(map(re.escape, cues))
    whole_word_pattern = re.compile(rf"(?<![^\W_])(?:{cue_pattern})(?![^\W_])")
    distances = np.full(len(before), _CONTEXT_CHARS)
    has_cue = _matches_regex(before, cue_pattern)
    distances[has_cue] = [
        min(
            (len(text) - match.end() for match in whole_word_pattern.finditer(text)),
            default=_CONTEXT_CHARS,
        )
        for text in before.filter(has_cue).to_pylist()
    ]
    return distances


def _extract_format_features(kind: str, values: list[str]) -> list[np.ndarray]:
    batch = _CodePointBatch(values)
    texts = pa.array(values)
    return [
        batch.lengths,
        batch.digits,
        batch.groups,
        *batch.group_shapes(),
        batch.count(str.isupper),
        batch.count(str.islower),
        batch.distinct(),
        *(pc.count_substring(texts, symbol) for symbol in " .-/:@+"),
        pc.not_equal(pc.count_substring(texts, "("), pc.count_substring(texts, ")")),
        pc.count_substring_regex(texts, _OBFUSCATED_SYMBOL_PATTERN),
        _FORMAT_VALIDATORS[kind](batch),
        _matches_regex(texts, _DATE_PATTERN),
    ]


def _extract_context_features(
    kind: str, before: pa.Array, after: pa.Array
) -> list[np.ndarray]:
    """Extract features from the text before and after each candidate.

    An adjacent number is encoded as 2 if it continues the candidate, and 1 if a space separates them.
    """
    second_char_is_alpha = np.asarray(
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(after, 1, 2))
    )
    return [
        pc.utf8_is_alnum(pc.utf8_slice_codeunits(before, -1)),
        pc.utf8_is_alnum(pc.utf8_slice_codeunits(after, 0, 1)),
        _matches_regex(after, r"^\.") & second_char_is_alpha
        | _matches_regex(after, "dot"),
        2 * _matches_regex(before, f"[0-9]{_GAP}$")
        - _matches_regex(before, f"[0-9]{_WIDE_GAP}$"),
        2 * _matches_regex(after, f"^{_GAP}[0-9]")
        - _matches_regex(after, f"^{_WIDE_GAP}[0-9]"),
        _matches_regex(before, _ASSIGNMENT_PATTERN),
        _cue_distances(CUES[kind], before),
        _cue_distances(NON_PII_CUES, before),
    ]


def extract_features(kind: str, candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    """Build a feature matrix with one row per (text, span) candidate of the given kind."""
    values = [text[start:end] for text, (_, start, end) in candidates]
    before = pa.array(
        [
            text[max(start - _CONTEXT_CHARS, 0) : start].lower()
            for text, (_, start, _) in candidates
        ]
    )
    after = pa.array([text[end : end + 6] for text, (_, _, end) in candidates])
    return np.column_stack(
        [
            *_extract_format_features(kind, values),
            *_extract_context_features(kind, before, after),
        ]
    ).astype(float)
