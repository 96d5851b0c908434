"""Weight-independent product comparisons: the Pareto front, Pareto tiers and cheaper alternatives.

All three reduce to a dominance query: find the best offer among products with at least a given CPU,
GPU and RAM. To avoid pairwise comparison, CPU and RAM are ranked and decomposed into the ranges of
a binary indexed tree (Fenwick, 1994), which turns the inequalities into equi-join keys. A running
minimum handles the GPU dimension. The cost is O(n log² n) in the number of distinct configurations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import to_columns
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import number_rows, top_n
from shelfrank.session import checkpoint_reliably

PERFORMANCE_FEATURES = ["cpu_benchmark", "gpu_benchmark", "ram_gb"]
_POINT_COLUMNS = ["price", *PERFORMANCE_FEATURES]
_RANGE_COLUMNS = ["cpu_range", "ram_range"]


def _tree_ranges(axis: str, max_rank: int) -> list[str]:
    """Build SQL for the tree ranges that contain `rank` (`_hold`) and that cover ranks 1 to `rank` (`_cover`).

    Rank 1 is the best, and a range is identified by its last rank. The covering ranges of one value
    and the containing ranges of another share an ID if and only if the other is at least as good.
    """
    bits = f"sequence(0, {max_rank.bit_length()})"
    containing_range = "shiftleft(shiftright(rank - 1, bit) + 1, bit)"
    containing_bits = f"filter({bits}, bit -> getbit(rank - 1, bit) = 0 AND {containing_range} <= {max_rank})"
    covering_bits = f"filter({bits}, bit -> getbit(rank, bit) = 1)"
    return [
        f"transform({containing_bits}, bit -> {containing_range}) AS {axis}_hold",
        f"transform({covering_bits}, bit -> shiftleft(shiftright(rank, bit), bit)) AS {axis}_cover",
    ]


def _with_range_index(points: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each point's rank by `order_by` as `standing`, plus the tree ranges for its CPU and RAM."""
    points = number_rows(points, order_by, "standing")
    values = points.selectExpr(
        "posexplode(array(ram_gb, cpu_benchmark)) AS (axis, value)"
    ).distinct()
    ranks = number_rows(values, ["axis", "-value"], "rank")
    max_ram_rank, max_cpu_rank = ranks.selectExpr(
        "count_if(axis = 0)", "count(*)"
    ).first()
    ram_ranges = ranks.filter("axis = 0").selectExpr(
        "value AS ram_gb", *_tree_ranges("ram", max_ram_rank)
    )
    cpu_ranges = ranks.filter("axis = 1").selectExpr(
        "value AS cpu_benchmark", *_tree_ranges("cpu", max_cpu_rank)
    )
    return checkpoint_reliably(
        points.join(ram_ranges, "ram_gb").join(cpu_ranges, "cpu_benchmark")
    )


def _best_dominating_ranks(indexed: DataFrame) -> DataFrame:
    """For each configuration, return the `best` rank among points that match or exceed its performance."""

    def explode_ranges(range_type: str, *columns: str) -> DataFrame:
        by_cpu = indexed.selectExpr(
            *columns, f"ram_{range_type}", f"explode(cpu_{range_type}) AS cpu_range"
        )
        return by_cpu.selectExpr(
            *columns, "cpu_range", f"explode(ram_{range_type}) AS ram_range"
        )

    # Pre-aggregation limits each window partition to one row per score in the GPU benchmark table.
    running_min = f"min(best) OVER (PARTITION BY {', '.join(_RANGE_COLUMNS)} ORDER BY gpu_benchmark DESC)"
    queries = explode_ranges("cover", *PERFORMANCE_FEATURES)
    range_minimums = (
        explode_ranges("hold", "gpu_benchmark", "standing")
        .unionByName(queries, allowMissingColumns=True)
        .groupBy(*_RANGE_COLUMNS, "gpu_benchmark")
        .agg(*to_columns("min(standing) AS best", "bool_or(standing IS NULL) AS asked"))
        .selectExpr(*_RANGE_COLUMNS, "gpu_benchmark", "asked", f"{running_min} AS best")
        .filter("asked AND best IS NOT NULL")
    )
    return (
        queries.join(range_minimums, [*_RANGE_COLUMNS, "gpu_benchmark"])
        .groupBy(*PERFORMANCE_FEATURES)
        .agg(expr("min(best) AS best"))
    )


def cheaper_alternatives(candidates: DataFrame) -> DataFrame:
    """For each candidate, find the cheapest lower-priced one with equal or better performance, if any."""
    cheapest = candidates.groupBy(*PERFORMANCE_FEATURES).agg(
        expr("min(struct(price, product_id)) AS offer")
    )
    offers = _with_range_index(cheapest, ["offer.price", "offer.product_id"])
    best_offers = _best_dominating_ranks(offers).join(
        offers.selectExpr("standing AS best", "offer"), "best"
    )
    return skew_safe_join(candidates, best_offers, PERFORMANCE_FEATURES).selectExpr(
        "product_id",
        "price",
        "IF(offer.price < price, offer.product_id, NULL) AS alternative_id",
        "IF(offer.price < price, offer.price, NULL) AS alternative_price",
        "price - alternative_price AS saving",
    )


def value_tiers(candidates: DataFrame, tiers: int) -> DataFrame:
    """Return the candidates in the first `tiers` Pareto fronts, using non-dominated sorting."""
    if tiers < 1:
        raise ValueError("Ask for at least one tier.")
    # Each lower price for the same configuration pushes a point down a tier, so only the cheapest `tiers` can qualify.
    points = top_n(
        candidates.select(*_POINT_COLUMNS).distinct(),
        PERFORMANCE_FEATURES,
        ["price"],
        tiers,
        "place",
    ).drop("place")
    # A point sorts before any point it dominates, so non-dominated points have `best = standing`.
    remaining = _with_range_index(
        points, ["price", *(f"-{feature}" for feature in PERFORMANCE_FEATURES)]
    )
    fronts = []
    for tier in range(1, tiers + 1):
        with_best_rank = checkpoint_reliably(
            remaining.join(_best_dominating_ranks(remaining), PERFORMANCE_FEATURES)
        )
        fronts.append(
            with_best_rank.filter("best = standing").selectExpr(
                *_POINT_COLUMNS, f"{tier} AS tier"
            )
        )
        remaining = with_best_rank.filter("best < standing").drop("best")
    return candidates.join(
        reduce(DataFrame.unionByName, fronts), _POINT_COLUMNS
    ).selectExpr("product_id", "tier", *_POINT_COLUMNS)
