"""Scores, matches and shortlists for any number of buyers, with their settings kept in DataFrames.

Each buyer is a row with an array of rules. Each product is a row with arrays of features and z-scores,
which rules access by index (slot). Both sides are hashed into blocks and cross joined, with one partition
(tile) of bounded size per pair of blocks. The query plan and number of scans are therefore independent of
the number of buyers, and buyers are never collected to the driver.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import array, to_columns, literal, struct
from shelfrank.functions.text import is_valid_regex, finite_or_null
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.ordering import window_group_limit_threshold, top_n
from shelfrank.operators.ranking import PAGE_SIZE
from shelfrank.operators.scaling import moments, scaled
from shelfrank.operators.scoring import ranking_order
from shelfrank.preferences import (
    CHOSEN_PRICE,
    FILTERED_FEATURES,
    POPULATION_FILTERS,
    PROFILE_ROW_CONDITION,
    RULE_ROW_ERROR_EXPR,
    TEXT_FEATURES,
    rule_row_points_expr,
)
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.schemas import CATALOG_SCHEMA

BUYERS_PER_TILE = 256
PRODUCTS_PER_TILE = 50_000

_IS_KNOWN_BASIS = f"price_basis IN ({', '.join(map(literal, POPULATION_FILTERS))})"
_IS_VALID_PATTERN = is_valid_regex("type_c_pattern")
_NEVER_MATCH_PATTERN = "(?!)"

# A product's `numbers` array holds its raw numeric features, followed by their z-scores for each population.
_NUMERIC_FEATURES = [name for name in CATALOG_SCHEMA.names if name not in TEXT_FEATURES]
_SCALING_POPULATIONS = [None, *dict.fromkeys(POPULATION_FILTERS.values())]
_NUMERIC_SLOTS = [
    (population, feature)
    for population in _SCALING_POPULATIONS
    for feature in _NUMERIC_FEATURES
]


def _price_basis_case(choices: dict[str, object]) -> str:
    return f"CASE price_basis {' '.join(f'WHEN {literal(basis)} THEN {value}' for basis, value in choices.items())} END"


_POINTS = rule_row_points_expr(
    "rule", "numbers[rule.number_slot]", "texts[rule.text_slot]"
)
_TOTAL = (
    f"coalesce(aggregate(rules, 0D, (total, rule) -> total + {_POINTS}), 0D) AS total"
)


class Buyers(NamedTuple):
    """The checkpointed `rows` of valid buyers, their `count`, and the feature slots their rules reference."""

    rows: DataFrame
    count: int
    number_slots: frozenset[int] = frozenset()
    text_slots: frozenset[int] = frozenset()

    def columns(self) -> list[str]:
        """Return the product columns required for scoring and filtering."""
        numeric_columns = (
            _NUMERIC_SLOTS[slot][1] for slot in sorted(self.number_slots)
        )
        text_columns = (TEXT_FEATURES[slot] for slot in sorted(self.text_slots))
        return list(
            dict.fromkeys(
                [
                    "product_id",
                    *POPULATION_FILTERS,
                    *FILTERED_FEATURES,
                    *numeric_columns,
                    *text_columns,
                ]
            )
        )


def settings_problems(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per validation error: `profile_id`, `rule_id` (null for profile-level errors) and `reason`."""
    reason_expr = f"IF({_IS_KNOWN_BASIS}, IF({_IS_VALID_PATTERN}, NULL, 'invalid_pattern'), 'unknown_price_basis') AS reason"
    rule_errors = rules.join(
        profiles.selectExpr("profile_id", "TRUE AS known"), "profile_id", "left"
    ).selectExpr(
        "profile_id",
        "rule_id",
        f"IF(known, {RULE_ROW_ERROR_EXPR}, 'unknown_profile') AS reason",
    )
    return rule_errors.union(
        profiles.selectExpr("profile_id", "NULL", reason_expr)
    ).filter("reason IS NOT NULL")


def _clean_profiles(profiles: DataFrame) -> DataFrame:
    cleaned_columns = {
        "type_c_pattern": expr(
            f"IF({_IS_VALID_PATTERN}, type_c_pattern, '{_NEVER_MATCH_PATTERN}')"
        ),
        "page_start": expr("bigint(greatest(page_start, 0))"),
    }
    return profiles.filter(_IS_KNOWN_BASIS).withColumns(cleaned_columns)


def prepare_buyers_for_filtering(profiles: DataFrame) -> Buyers:
    """Prepare buyers without their rules, which `matches` does not need."""
    buyers_df = checkpoint_reliably(_clean_profiles(profiles))
    return Buyers(buyers_df, buyers_df.count())


def prepare_buyers_for_scoring(profiles: DataFrame, rules: DataFrame) -> Buyers:
    """Prepare buyers with their rules. The tables are hand-edited, so invalid rows are skipped rather than failing the job."""

    def feature_index_sql(features: Sequence[str]) -> str:
        feature_expr = f"IF(rule.feature = '{CHOSEN_PRICE}', price_basis, rule.feature)"
        return f"int(nullif(array_position({array(map(literal, features))}, {feature_expr}), 0)) - 1"

    population_index = _price_basis_case(
        {
            basis: _SCALING_POPULATIONS.index(population)
            for basis, population in POPULATION_FILTERS.items()
        }
    )
    resolved_rule = struct(
        number_slot=f"{feature_index_sql(_NUMERIC_FEATURES)} + IF(rule.scaled, {population_index}, 0) * {len(_NUMERIC_FEATURES)}",
        text_slot=feature_index_sql(TEXT_FEATURES),
        **{name: f"rule.{name}" for name in ("kind", "weight", "threshold", "terms")},
    )
    sorted_rules_expr = "sort_array(collect_list(struct(rule_id, feature, kind, scaled, weight, threshold, terms))) AS rules"
    rules_by_buyer = (
        rules.filter(f"{RULE_ROW_ERROR_EXPR} IS NULL")
        .groupBy("profile_id")
        .agg(expr(sorted_rules_expr))
    )
    joined_df = _clean_profiles(profiles).join(rules_by_buyer, "profile_id", "left")
    buyers_df = checkpoint_reliably(
        joined_df.withColumn(
            "rules", expr(f"transform(rules, rule -> {resolved_rule})")
        )
    )
    aggs = (
        "count_if(coalesce(place, 0) = 0)",
        "collect_set(rule.number_slot)",
        "collect_set(rule.text_slot)",
    )
    buyer_count, *slots = (
        buyers_df.selectExpr("posexplode_outer(rules) AS (place, rule)")
        .selectExpr(*aggs)
        .first()
    )
    return Buyers(buyers_df, buyer_count, *map(frozenset, slots))


def _with_feature_arrays(features: DataFrame, buyers: Buyers) -> DataFrame:
    """Add the `numbers` and `texts` arrays, with null in slots that no rule references."""
    used_slots = {slot: _NUMERIC_SLOTS[slot] for slot in buyers.number_slots}
    exprs = {
        slot: f"IF({population or 'TRUE'}, double({name}), NULL)"
        for slot, (population, name) in used_slots.items()
    }
    exprs_to_scale = {
        slot: exprs[slot] for slot, (population, _) in used_slots.items() if population
    }
    if exprs_to_scale:
        exprs |= {
            slot: scaled(exprs[slot], scale)
            for slot, scale in moments(features, exprs_to_scale).items()
        }
    numeric_array = array(
        exprs.get(slot, "double(NULL)") for slot in range(len(_NUMERIC_SLOTS))
    )
    text_array = array(
        name if slot in buyers.text_slots else "string(NULL)"
        for slot, name in enumerate(TEXT_FEATURES)
    )
    return features.selectExpr(
        "*", f"{numeric_array} AS numbers", f"{text_array} AS texts"
    )


def _join_buyer_populations(products: DataFrame, buyers: Buyers) -> DataFrame:
    """Join each buyer to every product in their population, using one task per tile."""
    parallelism = products.sparkSession.sparkContext.defaultParallelism
    num_buyer_blocks = max(ceil(buyers.count / BUYERS_PER_TILE), 1)
    num_product_blocks = max(
        ceil(products.count() / PRODUCTS_PER_TILE), ceil(parallelism / num_buyer_blocks)
    )

    def replicate_to_tiles(
        df: DataFrame, first_tile: str, num_tiles: int, step: int
    ) -> DataFrame:
        tile_expr = f"explode(sequence({first_tile}, {first_tile} + {(num_tiles - 1) * step}, {step})) AS tile"
        return df.selectExpr("*", tile_expr).repartitionById(
            num_buyer_blocks * num_product_blocks, "tile"
        )

    tiled_products = replicate_to_tiles(
        products,
        f"pmod(hash(product_id), {num_product_blocks}) * {num_buyer_blocks}",
        num_buyer_blocks,
        1,
    )
    tiled_buyers = replicate_to_tiles(
        buyers.rows,
        f"pmod(hash(profile_id), {num_buyer_blocks})",
        num_product_blocks,
        num_buyer_blocks,
    )
    return tiled_products.join(tiled_buyers.hint("shuffle_hash"), "tile").filter(
        _price_basis_case(POPULATION_FILTERS)
    )


def _with_scores(totals: DataFrame, buyer_products: DataFrame) -> DataFrame:
    """Add a min-max scaled `score`. Ranges use a separate pass to avoid materializing every buyer-product total."""
    range_aggs = to_columns(
        "min(total) AS least",
        f"nullif({finite_or_null('max(total) - min(total)')}, 0) AS span",
    )
    ranges = (
        buyer_products.selectExpr("profile_id", _TOTAL)
        .groupBy("profile_id")
        .agg(*range_aggs)
    )
    return totals.join(broadcast_if_small(ranges), "profile_id").selectExpr(
        "*", "(total - least) / span AS score"
    )


def matches(features: DataFrame, buyers: Buyers) -> DataFrame:
    """Return the products in each buyer's population that pass all their filters. Expects materialized `features`."""
    return (
        _join_buyer_populations(features, buyers)
        .filter(PROFILE_ROW_CONDITION)
        .select("profile_id", *features.columns)
    )


def scores(features: DataFrame, buyers: Buyers) -> DataFrame:
    """Compute each buyer's `total` and `score` for every product in their population. Expects materialized `features`."""
    buyer_products = _join_buyer_populations(
        _with_feature_arrays(features, buyers), buyers
    )
    totals = buyer_products.selectExpr("profile_id", "product_id", _TOTAL)
    return _with_scores(totals, buyer_products).select(*totals.columns, "score")


def shortlists(features: DataFrame, buyers: Buyers) -> DataFrame:
    """Return the requested page of each buyer's ranking. Only deep pagination requires a full sort."""
    buyer_products = _join_buyer_populations(
        _with_feature_arrays(features, buyers), buyers
    )
    price_expr = f"{_price_basis_case({basis: basis for basis in POPULATION_FILTERS})} AS {CHOSEN_PRICE}"
    matched_df = buyer_products.filter(PROFILE_ROW_CONDITION).selectExpr(
        "profile_id", "page_start", "product_id", price_expr, _TOTAL
    )
    is_deep_expr = (
        f"page_start + {PAGE_SIZE} > {window_group_limit_threshold(features)}"
    )
    max_offsets = dict(
        buyers.rows.groupBy(expr(is_deep_expr)).max("page_start").collect()
    ) or {False: 0}
    ranked_dfs = (
        top_n(
            matched_df.filter(f"({is_deep_expr}) = {is_deep}"),
            ["profile_id"],
            ranking_order(),
            offset + PAGE_SIZE,
            "place",
        )
        for is_deep, offset in max_offsets.items()
    )
    pages = reduce(DataFrame.union, ranked_dfs).filter(
        f"place - page_start BETWEEN 1 AND {PAGE_SIZE}"
    )
    return _with_scores(pages, buyer_products).selectExpr(
        "profile_id",
        "bigint(place) AS position",
        f"int(page_start DIV {PAGE_SIZE} + 1) AS page_no",
        "product_id",
        "score",
        CHOSEN_PRICE,
    )
