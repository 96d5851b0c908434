"""Parse raw spec text into typed features and report values that cannot be parsed."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfrank.functions.spec_text import HEIGHT_TEXT, SPEC_SHEET_FEATURES
from shelfrank.functions.sql import array, to_columns, literal, alias_exprs, struct
from shelfrank.functions.text import parse_range_numbers, trim_whitespace


def _all_parsed(*features: str) -> str:
    return " AND ".join(
        f"({SPEC_SHEET_FEATURES[feature]}) IS NOT NULL" for feature in features
    )


_HEIGHT_PARSED = f"({HEIGHT_TEXT} IS NOT NULL AND size({parse_range_numbers(HEIGHT_TEXT)}) = size(split({HEIGHT_TEXT}, '-')))"

# Maps each field that contains numbers to a SQL predicate that is true when all of them parse.
PARSE_CHECKS = {
    "prix_public": _all_parsed("list_price"),
    "frequence": _all_parsed("cores", "min_freq", "max_freq"),
    "pdt_max": _all_parsed("tdp_w"),
    "memoire_ram": _all_parsed("ram_gb"),
    "resolution": _all_parsed("res_width"),
    "taille": _all_parsed("screen_in"),
    "poids": _all_parsed("weight_kg"),
    "dimensions": f"{_all_parsed('width', 'depth')} AND {_HEIGHT_PARSED}",
    "date_sortie": _all_parsed("day", "month", "year"),
}


def select_features(sheets: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns`, parsing any feature columns from the raw text. Does not shuffle."""
    return sheets.selectExpr(
        *alias_exprs({name: SPEC_SHEET_FEATURES.get(name, name) for name in columns})
    )


def _validate_fields(sheets: DataFrame) -> DataFrame:
    fields = array(
        struct(field=literal(field), raw_value=field, readable=check)
        for field, check in PARSE_CHECKS.items()
    )
    checked = sheets.selectExpr("product_id", f"inline({fields})")
    return checked.selectExpr(
        "*", f"coalesce({trim_whitespace('raw_value')}, '') = '' AS blank"
    )


def find_unparseable_values(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet and field with a non-blank value that cannot be parsed."""
    return (
        _validate_fields(sheets)
        .filter("NOT readable AND NOT blank")
        .selectExpr("product_id", "field", "raw_value")
    )


def field_quality(sheets: DataFrame) -> DataFrame:
    """For each field, count all sheets and those where the value is missing or unparseable."""
    counts = (
        "count(*) AS sheets",
        "count_if(blank) AS missing",
        "count_if(NOT readable AND NOT blank) AS unreadable",
    )
    return _validate_fields(sheets).groupBy("field").agg(*to_columns(*counts))
