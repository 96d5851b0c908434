"""SQL expressions for parsing scraped text. Unparseable input returns null instead of raising an error."""

from shelfrank.functions.sql import literal

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"(?U)^\s*+([+-]?{_MANTISSA}(?:[eE][+-]?[0-9]++)?)\s*+\z"
_RANGE_NUMBER_PATTERN = (
    rf"(?U)(?<![^-])\s*+(\+?{_MANTISSA}(?:[eE]\+?[0-9]++)?)\s*+(?![^-])"
)
_INTEGER_PATTERN = r"(?U)^\s*+([+-]?[0-9]++)\s*+\z"
_MAX_DECIMALS = 340


def extract_all_matches(text: str, pattern: str, group: int = 1) -> str:
    """The given group of every match of a regular expression."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def extract_first_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract the given capture group from the first match, or null if none (`regexp_extract` returns '')."""
    return f"get({extract_all_matches(text, pattern, group)}, 0)"


def is_valid_regex(pattern: str) -> str:
    """Whether text is a regular expression the JVM accepts; the call gives null where it would throw."""
    return f"try_reflect('java.util.regex.Pattern', 'compile', coalesce({pattern}, '')) IS NOT NULL"


def replace_matches(text: str, pattern: str, replacement: str) -> str:
    """`text` with every match of a regular expression replaced."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def remove_substrings(text: str, *substrings: str) -> str:
    """Remove all occurrences of each substring from `text`, in the order given."""
    for substring in substrings:
        text = f"replace({text}, {literal(substring)}, '')"
    return text


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def folded(text: str) -> str:
    """Normalize a name into a grouping key: trimmed and lowercased, or null if blank."""
    return f"nullif(lower({trim_whitespace(text)}), '')"


def normalize_spec_label(text: str) -> str:
    """Convert a spec label to a column name: trim, lowercase, replace spaces with `_`, and drop `(`, `)` and `.`."""
    return rf"translate({folded(text)}, ' \n().', '__')"


def normalize_spec_value(text: str) -> str:
    """Normalize a spec value to a single trimmed line."""
    return trim_whitespace(rf"translate({text}, '\n\t\u00a0', '   ')")


def token_at(text: str, index: int) -> str:
    """Return the whitespace-delimited token at the zero-based `index`."""
    tokens = extract_all_matches(text, r"(?U)\S+", 0)
    return f"get({tokens}, {index})"


def split_part(text: str, separator: str, index: int) -> str:
    """The piece at `index`, counted from 0, of `text` split on a regular expression."""
    return f"get(split({text}, {literal(separator)}), {index})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def _extract_finite_numbers(text: str, pattern: str) -> str:
    # Filter the array of matches so the regex is evaluated only once.
    values = f"CAST({extract_all_matches(text, pattern)} AS ARRAY<DOUBLE>)"
    return f"array_remove(array_remove({values}, double('inf')), double('-inf'))"


def number(text: str) -> str:
    """Parse a decimal string as a double. A plain cast would also accept 'NaN', '1d' and '0x1p3'."""
    return f"get({_extract_finite_numbers(text, _NUMBER_PATTERN)}, 0)"


def parse_range_numbers(text: str) -> str:
    """Parse the numeric parts of a dash-separated range such as '19 - 24.4'."""
    return _extract_finite_numbers(text, _RANGE_NUMBER_PATTERN)


def parse_integer(text: str, sql_type: str = "INT") -> str:
    """Parse a signed integer as `sql_type`, returning null on overflow."""
    return f"try_cast({extract_first_match(text, _INTEGER_PATTERN)} AS {sql_type})"


def parse_euros(text: str) -> str:
    """Parse a French-formatted price such as '1 249,90€' as a double."""
    return number(f"translate(btrim({text}, '€'), ', ', '.')")


def format_decimal(value: str) -> str:
    """Format a double in its shortest decimal form, with at least one decimal place and no exponent."""
    return f"format_number({value}, '0.0' || repeat('#', {_MAX_DECIMALS}))"


def format_integer_part(value: str) -> str:
    """Format the integer part of a double, regardless of its magnitude."""
    return f"IF({value} IS NULL, NULL, format_string('%.0f', {value} - {value} % 1))"


def escape_html(text: str) -> str:
    """Escape `text` for use in HTML element content or a double-quoted attribute."""
    for character, entity in [
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ]:
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text
