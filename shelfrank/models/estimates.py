"""Training examples for the product price and CPU benchmark models.

Both targets scale multiplicatively, so both regressions are fitted in log space.
"""

from pyspark.sql import DataFrame

from shelfrank.functions.sql import array, literal
from shelfrank.functions.text import folded
from shelfrank.models.ridge import NUM_FOLDS, UNSEEN_FOLD, log_inputs
from shelfrank.operators.ordering import number_rows

# Used when the catalog is so small that there is no other fold to train on.
FALLBACK_PRICE = 800.0

CPU_INPUTS = ["cores", "min_freq", "max_freq", "tdp_w"]
_PERFORMANCE_INPUTS = ["cpu_benchmark", "gpu_benchmark", *CPU_INPUTS, "ram_gb"]
_NUMERIC_INPUTS = [
    *_PERFORMANCE_INPUTS,
    "ssd_size",
    "hdd_size",
    "res_width",
    "screen_in",
    "weight_kg",
    "height",
]
# Keywords that indicate a premium or budget build, keyed by the column they appear in.
_KEYWORDS = {
    "material": ("Aluminium", "Métal", "Plastique"),
    "type_c": ("Gen", "Thunderbolt"),
    "panel": ("IPS",),
}
_BRAND_HASH_BUCKETS = 48

PRICE_INPUTS = [*_NUMERIC_INPUTS, *_KEYWORDS, "gpu_label", "brand"]


def price_examples(products: DataFrame) -> DataFrame:
    """Build one example per product with a positive price, using only `PRICE_INPUTS`. Brands are feature-hashed."""
    flags = [
        *(
            f"contains({feature}, {literal(keyword)})"
            for feature, keywords in _KEYWORDS.items()
            for keyword in keywords
        ),
        "gpu_label <> ''",
        *(f"brand_slot = {bucket}" for bucket in range(_BRAND_HASH_BUCKETS)),
    ]
    inputs = array(
        [*log_inputs(_NUMERIC_INPUTS), *(f"IF({flag}, 1D, 0D)" for flag in flags)]
    )
    hashed_df = products.selectExpr(
        "*", f"pmod(xxhash64({folded('brand')}), {_BRAND_HASH_BUCKETS}) AS brand_slot"
    )
    return hashed_df.filter("price > 0").selectExpr(
        "product_id",
        "price",
        f"int(pmod(xxhash64(product_id), {NUM_FOLDS})) AS fold",
        f"{inputs} AS inputs",
        "ln(price) AS target",
    )


def cpu_examples(processors: DataFrame) -> DataFrame:
    """Build one example per spec sheet with cores and clock rates. `known_score` is null for failed lookups.

    Folds are grouped by processor name to prevent leakage between sheets with the same chip.
    They are assigned round-robin, so two distinct names are enough to give each a model.
    """
    valid_processors = processors.filter(
        "cores > 0 AND min_freq > 0 AND max_freq > 0"
    ).selectExpr("*", "IF(cpu_benchmark > 0, cpu_benchmark, NULL) AS known_score")
    names = (
        valid_processors.filter("known_score IS NOT NULL")
        .select("processeur")
        .distinct()
    )
    numbered_names = number_rows(names, ["xxhash64(processeur)", "processeur"], "turn")
    return valid_processors.join(numbered_names, "processeur", "left").selectExpr(
        "product_id",
        "known_score",
        f"int(coalesce(turn % {NUM_FOLDS}, {UNSEEN_FOLD})) AS fold",
        f"{array(log_inputs(CPU_INPUTS))} AS inputs",
        "ln(known_score) AS target",
    )
