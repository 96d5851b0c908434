"""Lenient fallback parsing of spec text, to recover values that strict cleaning drops.

Cleaning stays strict so that scores remain comparable and format changes are detected. This
module accepts decimal commas, unspaced and alternative units, filler words and other date formats,
and proposes a value only if it is in a plausible range for a laptop.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.spec_text import SPEC_SHEET_FEATURES, build_derived_features
from shelfrank.functions.sql import array, literal, alias_exprs, struct
from shelfrank.functions.text import extract_first_match, replace_matches

_NUMBER_CAPTURE_PATTERN = r"(?<![\d.])(\d++(?:\.\d++)?)"
_ANY_NUMBER_PATTERN = r"(?<![\d.])[\d.]++"


class RepairRule(NamedTuple):
    """A feature's source field, the SQL expression that parses its normalized `text`, and its valid range."""

    field: str
    value: str
    least: float
    greatest: float


def _extract_number(pattern: str, factor: float = 1.0) -> str:
    """Build SQL for the number at '#' in `pattern`, times `factor`. '@' matches any number; a space, optional whitespace."""
    pattern = (
        pattern.replace(" ", r"\s*+")
        .replace("#", _NUMBER_CAPTURE_PATTERN)
        .replace("@", _ANY_NUMBER_PATTERN)
    )
    return f"double({extract_first_match('text', pattern)}) * {literal(factor)}"


def _coalesce_sql(*exprs: str) -> str:
    return f"coalesce({', '.join(exprs)})"


def _extract_drive_size(drive_type: str) -> str:
    return _coalesce_sql(
        _extract_number(f"# g[ob] {drive_type}"),
        _extract_number(f"# t[ob] {drive_type}", 1000.0),
    )


_CLOCK_UNIT_FACTOR = "IF(contains(text, 'mhz'), 0.001D, 1)"
_LENGTH_UNIT_FACTOR = "IF(contains(text, 'cm'), 10, 1)"

REPAIR_RULES = {
    "list_price": RepairRule(
        "prix_public",
        _coalesce_sql(_extract_number("# (?:€|eur)"), _extract_number("#")),
        20,
        50_000,
    ),
    "cores": RepairRule(
        "frequence", _extract_number("# (?:x|c(?:oe|œ)urs?|cores?)"), 1, 256
    ),
    "min_freq": RepairRule(
        "frequence",
        f"{_extract_number('# (?:[gm]hz|(?:à|a|-) @ [gm]hz)')} * {_CLOCK_UNIT_FACTOR}",
        0.2,
        10,
    ),
    # A CPU with a single clock speed runs at a fixed frequency, so that speed is also its maximum.
    "max_freq": RepairRule(
        "frequence",
        f"{_extract_number('# [gm]hz(?!.*[gm]hz)')} * {_CLOCK_UNIT_FACTOR}",
        0.2,
        10,
    ),
    "tdp_w": RepairRule("pdt_max", _extract_number("# w"), 1, 300),
    "ram_gb": RepairRule(
        "memoire_ram",
        _coalesce_sql(_extract_number("# g[ob]"), _extract_number("# m[ob]", 1 / 1024)),
        0.25,
        1024,
    ),
    "hdd_size": RepairRule("stockage", _extract_drive_size("hdd"), 8, 32_000),
    "hdd_speed": RepairRule(
        "stockage", _extract_number("# (?:tr/min|rpm)"), 3000, 15_000
    ),
    "ssd_size": RepairRule("stockage", _extract_drive_size("ssd"), 8, 32_000),
    "res_width": RepairRule("resolution", _extract_number("# x @"), 640, 16_000),
    "screen_in": RepairRule(
        "taille",
        _coalesce_sql(
            _extract_number("""# (?:"|''|″|pouces?)"""),
            _extract_number("# cm", 1 / 2.54),
        ),
        5,
        25,
    ),
    "width": RepairRule(
        "dimensions", f"{_extract_number('# x @')} * {_LENGTH_UNIT_FACTOR}", 100, 700
    ),
    "depth": RepairRule(
        "dimensions", f"{_extract_number('@ x #')} * {_LENGTH_UNIT_FACTOR}", 80, 500
    ),
    "height": RepairRule(
        "dimensions",
        f"greatest({_extract_number('@ x @ x #')}, {_extract_number('@ x @ x @ (?:-|à) #')}) * {_LENGTH_UNIT_FACTOR}",
        3,
        100,
    ),
    "weight_kg": RepairRule(
        "poids",
        _coalesce_sql(_extract_number("# k"), _extract_number("# g", 0.001)),
        0.2,
        15,
    ),
    "day": RepairRule(
        "date_sortie",
        _coalesce_sql(
            _extract_number(r"\d{4}-\d\d?-(\d\d?)"),
            _extract_number(r"\b(\d\d?)\D\d\d?\D\d{4}"),
        ),
        1,
        31,
    ),
    "month": RepairRule(
        "date_sortie",
        _coalesce_sql(
            _extract_number(r"\d{4}-(\d\d?)"), _extract_number(r"\b(\d\d?)[-/.]\d{4}")
        ),
        1,
        12,
    ),
    "year": RepairRule("date_sortie", _extract_number(r"\b(\d{4})\b"), 1980, 2100),
}

# Normalize case, spaces, decimal commas and multiplication signs; for prices, also strip thousands separators.
_NORMALIZED_TEXT = "translate(lower(raw_value), ',×\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}', '.x  ')"
_WITHOUT_THOUSANDS_SEPARATORS = replace_matches(
    _NORMALIZED_TEXT, r"(?<=\d)[. ](?=\d{3}(?!\d))", ""
)


def propose_repairs(spec_sheets: DataFrame) -> DataFrame:
    """Return one row per null or out-of-range feature value that lenient parsing can recover.

    `strict_value` is the result of strict cleaning and `repaired_value` is the proposed replacement.
    A strict value within the valid range is never overridden.
    """
    feature_structs = array(
        struct(
            feature=literal(feature),
            field=literal(rule.field),
            raw_value=rule.field,
            strict_value=f"double({SPEC_SHEET_FEATURES[feature]})",
            low=literal(float(rule.least)),
            high=literal(float(rule.greatest)),
        )
        for feature, rule in REPAIR_RULES.items()
    )
    invalid_values = spec_sheets.selectExpr(
        "product_id", f"inline({feature_structs})"
    ).filter(
        "raw_value <> '' AND NOT coalesce(strict_value BETWEEN low AND high, FALSE)"
    )
    normalized_text = f"IF(field = 'prix_public', {_WITHOUT_THOUSANDS_SEPARATORS}, {_NORMALIZED_TEXT})"
    when_clauses = " ".join(
        f"WHEN {literal(feature)} THEN {rule.value}"
        for feature, rule in REPAIR_RULES.items()
    )
    return (
        invalid_values.selectExpr("*", f"{normalized_text} AS text")
        .selectExpr(
            "*",
            f"explode(array(round(CASE feature {when_clauses} END, 6))) AS repaired_value",
        )
        .filter("repaired_value BETWEEN low AND high")
        .selectExpr(
            "product_id",
            "field",
            "raw_value",
            "feature",
            "strict_value",
            "repaired_value",
        )
    )


def apply_repairs(features: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the full feature table with the proposed repairs applied and derived features recomputed."""
    repairs_by_product = proposals.groupBy("product_id").agg(
        expr(
            "map_from_entries(collect_list(struct(feature, repaired_value))) AS repaired"
        )
    )
    column_types = dict(features.dtypes)
    derived_exprs = build_derived_features("cores", "screen_in", "width", "depth")
    repair_exprs = {
        name: f"coalesce(CAST(repaired['{name}'] AS {column_types[name]}), {name})"
        for name in REPAIR_RULES
    }
    repaired = features.join(repairs_by_product, "product_id", "left")
    for replacements in (repair_exprs, derived_exprs):
        repaired = repaired.selectExpr(
            *alias_exprs({name: replacements.get(name, name) for name in column_types})
        )
    return repaired
