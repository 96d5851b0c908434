"""URL filtering by site rules and by a blocklist of any size, in pure Spark SQL.

The blocklist is summarized in a blocked Bloom filter (Putze, Sanders and Singler, 2007): a URL hashes to
one block of eight 64-bit words and one bit in each, so a membership test takes a single lookup. The filter
is capped in size and broadcast. Pages that miss the filter are never shuffled; possible hits go
through an exact hash join with the blocklist, which removes the false positives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfrank.functions.sql import to_columns, literal
from shelfrank.operators.joins import salted_join
from shelfrank.session import checkpoint_reliably

BITS_PER_URL = 16
MAX_FILTER_BYTES = 64 * 2**20

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_BLOCK_WORD_INDICES = range(8)
_BLOCK_BYTES = 8 * len(_BLOCK_WORD_INDICES)
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class SiteRule(NamedTuple):
    """A `verdict`, allow or block, for a lower-case host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add the `host`, `path` and `canonical` form of `url`. `canonical` is null if there is no host.

    Canonicalization strips the scheme, user info, default port, leading `www.`, trailing dot or slash,
    fragment and tracking parameters, and sorts the remaining query parameters.
    """
    host, path, query = (
        f"regexp_extract(coalesce(url, ''), r'{_URL_PARTS_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    lower_host = (
        f"translate({host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    canonical_host = (
        r"nullif(regexp_replace(host, r'^(.*@)?(www\.)?|\.?(:80|:443)?\z', ''), '')"
    )
    filtered_params = f"filter(split({query}, '&'), p -> p <> '' AND p NOT RLIKE '{TRACKING_PARAMETER}')"
    canonical_query = f"trim(TRAILING '?' FROM concat('?', array_join(sort_array({filtered_params}), '&')))"
    parsed = df.selectExpr("*", f"{lower_host} AS host", f"{path} AS path")
    return parsed.selectExpr(
        "*",
        f"concat({canonical_host}, trim(TRAILING '/' FROM path), {canonical_query}) AS canonical",
    )


def _with_bloom_hashes(df: DataFrame, blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(canonical), {blocks}) AS block",
        "xxhash64(1, canonical) AS bits",
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bits, {6 * word_index}) & 63))"


def with_bloom_filter_hits(
    df: DataFrame, blocked_urls: DataFrame, blocks: int
) -> DataFrame:
    """Add `possible_hit`, which is true for every `canonical` in `blocked_urls` and for a few false positives."""
    word_aggs = to_columns(
        *(f"bit_or({_bit_mask_sql(i)}) AS word_{i}" for i in _BLOCK_WORD_INDICES)
    )
    bloom_filter = (
        _with_bloom_hashes(blocked_urls, blocks).groupBy("block").agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"(word_{i} & {_bit_mask_sql(i)}) <> 0" for i in _BLOCK_WORD_INDICES
    )
    probed = _with_bloom_hashes(df, blocks).join(
        broadcast(bloom_filter), "block", "left"
    )
    return probed.selectExpr(
        *df.columns,
        f"coalesce(canonical IS NOT NULL AND {all_bits_set}, false) AS possible_hit",
    )


def _matching_rule_sql(rules: Sequence[SiteRule]) -> str:
    """Build SQL for the `name` and `verdict` of the longest matching rule. Block rules win ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")
    cases = [
        f"WHEN endswith(concat('.', host), {literal('.' + host)}) AND startswith(path, {literal(path)}) "
        f"THEN named_struct('name', {literal(host + path)}, 'verdict', '{verdict}')"
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return (
        f"CASE {' '.join(cases)} END"
        if cases
        else "CAST(NULL AS struct<name: string, verdict: string>)"
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify each page, returning `page_id`, `host`, `path`, the matching `rule`, `verdict` and a `listed` flag.

    The longest matching rule takes precedence. If none matches, a page is blocked when its `url` has the
    same canonical form as a `url` in `blocklist`. A blocklist too large for `max_filter_bytes` only sends
    more pages to the join and does not affect verdicts. A null url, or one without `://`, has an empty
    host and path and is allowed; in the blocklist it is ignored, as are duplicates. Duplicate pages and
    rows with null ids are preserved, other columns are ignored, and either input may be empty.
    """
    canonical = _with_url_parts(blocklist.select("url")).select("canonical")
    blocked_urls = checkpoint_reliably(canonical.distinct()).filter(
        "canonical IS NOT NULL"
    )
    filter_bytes = min(blocked_urls.count() * bits_per_url // 8, max_filter_bytes)
    parsed = _with_url_parts(pages.select("page_id", "url")).drop("url")
    probed = with_bloom_filter_hits(
        parsed, blocked_urls, max(filter_bytes // _BLOCK_BYTES, 1)
    )
    exact_lookup = blocked_urls.selectExpr("canonical", "true AS listed").hint(
        "shuffle_hash"
    )
    checked = salted_join(
        probed.filter("possible_hit"), exact_lookup, "canonical", "page_id", "left"
    )
    return (
        checked.unionByName(probed.filter("NOT possible_hit"), allowMissingColumns=True)
        .selectExpr(
            "page_id",
            "host",
            "path",
            "listed IS NOT NULL AS listed",
            f"{_matching_rule_sql(rules)} AS fit",
        )
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fit.name AS rule",
            "coalesce(fit.verdict, IF(listed, 'block', 'allow')) AS verdict",
            "listed",
        )
    )
