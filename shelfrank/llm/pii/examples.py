"""Generate synthetic labelled sentences with PII and hard negatives in varied contexts, for teams without annotated data.

Every value is randomly generated from a template; no real personal data is used.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.pii.features import CUES, NON_PII_CUES, KEY_PREFIXES, iban_remainder
from shelfrank.llm.pii.patterns import SPAN_LIST_TYPE, Span, extract_digits, passes_luhn

# In a template, each placeholder expands to a random character from its set, and ~ to a short random word.
_PLACEHOLDER_CHARSETS = {
    "#": digits,
    "%": "23456789",
    "<": "3456",
    "&": digits + "abcdef",
    "!": "abcdef",
    "^": ascii_uppercase,
    "*": ascii_letters + digits,
}

# Templates that are labelled as PII regardless of context.
_PII_TEMPLATES = {
    "mailbox": (
        "~.~@~.com",
        "~##@~#.~.org",
        "é~@~.fr",
        "~ [at] ~ [dot] net",
        "~(at)~.de",
        "~.~ at ~ dot com",
        "~@~.~",
    ),
    "address": (
        "2001:&&&:&&&&:&:&&&&:&&:&&&&:&&&&",
        "2a0#:&&&&:&&::&&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
        "2001:&&&::#",
    ),
    "iban": (
        "^^00 #### #### #### #### ##",
        "^^00##################",
        "^^00 ^^^^ #### #### ##",
        "^^00^^^^##############",
    ),
    "secret": tuple(
        prefix + "*" * length for prefix in KEY_PREFIXES for length in (16, 36)
    ),
    "telephone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+1 (###) ###-####",
        "1-%##-###-####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%##/#######",
        "+%# ### ### ###",
        "+%###########",
    ),
    "payment": (
        "<###############",
        "<### #### #### ####",
        "<###-####-####-####",
        "<###.####.####.####",
        "3### ###### #####",
    ),
    "ssn": ("###-##-####",),
}

# Templates that are labelled as PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "secret": ("&" * 32, "&" * 40, "&" * 64, "*" * 20, "*" * 44),
    "telephone": ("%#########", "%##-####", "%## ### ###", "%## ### ####"),
    "ssn": ("#########", "### ## ####"),
}

_NON_PII_TEMPLATES = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-1#-0% 1#:3#:2#",
    "1#:2#:4#",
    "19##-20##",
    "% ### ###",
    "%.###.###",
    "%#####.##",
    "978-#-###-#####-#",
    "978##########",
    "1############",
    "################",
    "#### #### #### ####",
    "%# %# %# %# %# %# %#",
    "19## 19## 20## 20##",
    "#.##.####.###",
    "%#.1##.2#.1##",
    "&&:&&:&&:&&:&&:&&",
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "^^##^^##########",
    "~/~/~#/~-~",
    "~_~_~_v#_~",
    "~ at ~.^~ #",
    "~ at the dot ~",
    "~ @ #.##",
    "~::~ #",
    "!::!",
    "!!!::!!!()",
    "~[#::#]",
    "~[::#]",
)
# Code identifiers and file paths, which are not PII even after a cue such as "key".
_IDENTIFIER_TEMPLATES = (
    "~/~/~/~/v#/^~",
    "/~/~#/~/~",
    "~-~-~-20##",
    "~^~^~#^~",
    "^~^~^~##",
    "~_~_~_##",
    "^^^^_^^^^^^_^^^^_#",
)
# Cell values for numeric tables.
_TABLE_CELL_TEMPLATES = ("#", "0#", "##", "###", "####", "#.#", "#.##", "0.###", "##.#")
_CUE_SEPARATORS = (
    " ",
    ": ",
    " = ",
    ' = "',
    "='",
    " is ",
    " number ",
    " no. ",
    '": "',
    "!! ",
)
_MENTION_SEPARATORS = (" ", " ", " ", ", ", ". ", " | ", "!! ", "\n", '" ', "; ")
_SCHEMA = pa.schema({"text": pa.string(), "spans": SPAN_LIST_TYPE})


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_pii_value(rng: Random, kind: str) -> str:
    value = _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
    if kind == "payment":
        return next(
            value[:-1] + check_digit
            for check_digit in digits
            if passes_luhn(extract_digits(value[:-1] + check_digit))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
    return value


def _generate_mention(rng: Random) -> tuple[str, str, str | None]:
    """Generate a random (cue, value, kind). The cue may be empty, and the kind is None for non-PII values."""
    non_pii_cue = rng.choice(["", rng.choice(NON_PII_CUES)])
    draw = rng.random()
    if draw < 0.42:
        kind = rng.choice(list(_PII_TEMPLATES))
        return (
            rng.choice(["", rng.choice(CUES[kind])]),
            _generate_pii_value(rng, kind),
            kind,
        )
    if draw < 0.64:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        return rng.choice(
            [(rng.choice(CUES[kind]), value, kind), (non_pii_cue, value, None)]
        )
    if draw < 0.7:
        return (
            rng.choice([non_pii_cue, *CUES["secret"]]),
            _fill_template(rng, rng.choice(_IDENTIFIER_TEMPLATES)),
            None,
        )
    if draw < 0.74:
        cell_templates = rng.choices(
            rng.choices(_TABLE_CELL_TEMPLATES, k=rng.randint(1, 2)),
            k=rng.randint(7, 12),
        )
        return non_pii_cue, _fill_template(rng, " ".join(cell_templates)), None
    return non_pii_cue, _fill_template(rng, rng.choice(_NON_PII_TEMPLATES)), None


def _generate_sentence(seed: int) -> dict:
    rng, text, spans = Random(seed), "", []
    for _ in range(rng.randint(1, 3)):
        cue, value, kind = _generate_mention(rng)
        text += _fill_template(rng, "~ " * rng.choice([0, 2, 4, 6])) + (
            cue and cue + rng.choice(_CUE_SEPARATORS)
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_MENTION_SEPARATORS)
    return {"text": text.upper() if rng.random() < 0.1 else text, "spans": spans}


def _generate_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_generate_sentence, batch["id"].to_pylist())), _SCHEMA
        )


def generate_examples(
    spark: SparkSession, n_examples: int, first_seed: int = 0
) -> DataFrame:
    """Generate `n_examples` deterministic rows of `text` and its PII `spans`."""
    return spark.range(first_seed, first_seed + n_examples).mapInArrow(
        _generate_sentence_batches, from_arrow_schema(_SCHEMA)
    )
