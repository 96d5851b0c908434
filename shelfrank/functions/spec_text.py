"""SQL expressions that parse typed features from raw spec sheet columns."""

import math

from shelfrank.functions.sql import literal
from shelfrank.functions.text import (
    parse_euros,
    extract_first_match,
    parse_integer,
    number,
    split_part,
    parse_range_numbers,
    replace_matches,
    token_at,
    trim_whitespace,
    remove_substrings,
)

# The source site's formats for HDDs (size, speed) and SSDs (size).
_HDD_PATTERN = r'(\d+) GoHDD\d\.\d"(\d+) tr/min'
_SSD_PATTERN = r"(\d+) GoSSD"
_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"

_MM_PER_INCH = 25.4
# No laptop weighs this many kilograms, so values at or above this are treated as grams.
_GRAMS_THRESHOLD = 100


def _extract_drive_spec(pattern: str, group: int) -> str:
    return f"coalesce(try_cast({extract_first_match('stockage', pattern, group)} AS INT), 0)"


def build_derived_features(
    cores: str, diagonal: str, width: str, depth: str
) -> dict[str, str]:
    """Build expressions for the derived features. Screen dimensions are in mm and assume a 16:9 aspect ratio."""
    screen_width = (
        f"({diagonal} * {literal(_MM_PER_INCH)} * 16 / {literal(math.hypot(16, 9))})"
    )
    screen_height = f"({screen_width} * 9 / 16)"
    return {
        "single_core_benchmark": f"try_divide(cpu_benchmark, {cores})",
        "screen_size_h": screen_width,
        "screen_size_v": screen_height,
        "screen_to_body": f"try_divide({screen_width} * {screen_height}, {width} * {depth})",
    }


_CORES = number(token_at("frequence", 0))
_DIAGONAL = number("substring_index(taille, '\" ', 1)")
_WIDTH = number(split_part("dimensions", "x", 0))
_DEPTH = number(split_part("dimensions", "x", 1))
_WEIGHT = number(remove_substrings("poids", "kg", "g"))
_DERIVED_FEATURES = build_derived_features(_CORES, _DIAGONAL, _WIDTH, _DEPTH)

# The height of a wedge-shaped chassis is listed as a range.
HEIGHT_TEXT = remove_substrings(split_part("dimensions", "x", 2), " mm")

_ISO_DATE = replace_matches(
    extract_first_match("date_sortie", _DATE_PATTERN, 0), _DATE_PATTERN, "$3-$2-$1"
)
RELEASE_DATE = f"try_cast({_ISO_DATE} AS DATE)"

GENERAL_FEATURES = {
    "list_price": parse_euros("prix_public"),
    "brand": "marque",
    "model": "reference",
    "resolution": "resolution",
    "panel": "type_de_dalle",
    "anti_glare": "anti_reflets",
    "material": "coalesce(composition, '')",
    "day": parse_integer(split_part("date_sortie", "/", 0)),
    "month": parse_integer(split_part("date_sortie", "/", 1)),
    "year": parse_integer(split_part("date_sortie", "/", 2)),
}

# These also depend on the two benchmark columns, which are joined upstream.
PROCESSOR_FEATURES = {
    "cores": _CORES,
    "min_freq": number(token_at("frequence", 2)),
    "max_freq": number(token_at("frequence", 4)),
    "tdp_w": number(token_at("pdt_max", 0)),
    "ram_gb": number(token_at("memoire_ram", 0)),
    "cpu_benchmark": "cpu_benchmark",
    "gpu_benchmark": "gpu_benchmark",
    "single_core_benchmark": _DERIVED_FEATURES["single_core_benchmark"],
    "cpu_label": remove_substrings("processeur", "Intel Core"),
    "gpu_label": trim_whitespace(
        remove_substrings("puce_graphique_dediee", "Nvidia", "GeForce", "GTX")
    ),
}

STORAGE_FEATURES = {
    "storage": "coalesce(stockage, '')",
    "sshd": "coalesce(contains(stockage, 'cache SSD'), FALSE)",
    "hdd_size": _extract_drive_spec(_HDD_PATTERN, 1),
    "hdd_speed": _extract_drive_spec(_HDD_PATTERN, 2),
    "ssd_size": _extract_drive_spec(_SSD_PATTERN, 1),
    "type_c": "IF(contains(usb, 'Type-C'), substring_index(usb, 'Type-C', -1), '')",
}

CHASSIS_FEATURES = {
    "res_width": number(token_at("resolution", 0)),
    "screen_in": _DIAGONAL,
    "width": _WIDTH,
    "depth": _DEPTH,
    "height": f"coalesce(array_max({parse_range_numbers(HEIGHT_TEXT)}), 0D)",
    "screen_size_h": _DERIVED_FEATURES["screen_size_h"],
    "screen_size_v": _DERIVED_FEATURES["screen_size_v"],
    "screen_to_body": _DERIVED_FEATURES["screen_to_body"],
    "weight_kg": f"{_WEIGHT} / IF({_WEIGHT} < {_GRAMS_THRESHOLD}, 1, 1000)",
}

SPEC_SHEET_FEATURES = (
    GENERAL_FEATURES | PROCESSOR_FEATURES | STORAGE_FEATURES | CHASSIS_FEATURES
)
