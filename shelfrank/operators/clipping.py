"""Sigma clipping: the mean and standard deviation per snapshot after iteratively removing all outliers.

Each pass runs over a price histogram rather than individual products. A snapshot's remaining prices
always form one contiguous range, so a pass is a single aggregation that updates one state row per snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import to_columns
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.session import checkpoint_reliably

_SIGMA_THRESHOLD = 3
_RANGE_AGGS = ("sum(copies) AS kept", "min(price) AS low", "max(price) AS high")


def _is_outlier(price_expr: str) -> str:
    return f"coalesce(abs({price_expr} - mean_price) > {_SIGMA_THRESHOLD} * std_price, FALSE)"


def _run_clipping_pass(histogram: DataFrame, stats: DataFrame) -> DataFrame:
    """Remove each snapshot's outliers and recompute its statistics.

    Prices are offset by the minimum, which keeps results exact for equal and boundary prices. If this
    pass removes the minimum itself, the moments stay null until the next pass.
    """
    return (
        histogram.join(stats, "snapshot_ts")
        .filter(f"price BETWEEN low AND high AND NOT {_is_outlier('price')}")
        .selectExpr(
            "snapshot_ts",
            "priced",
            "rounds",
            "kept AS before",
            "price",
            "copies",
            "price - low AS above",
        )
        .groupBy("snapshot_ts", "priced", "rounds", "before")
        .agg(
            *to_columns(
                *_RANGE_AGGS,
                "IF(min(above) = 0, sum(copies * above), NULL) AS total",
                "sum(copies * above * above) AS squares",
            )
        )
        .selectExpr(
            "* EXCEPT (rounds, before, total, squares)",
            "rounds + int(kept < before) AS rounds",
            "low + total / kept AS mean_price",
            "sqrt(try_divide(squares - total * (total / kept), kept - 1)) AS std_price",
        )
    )


def clipped_moments(prices: DataFrame) -> DataFrame:
    """Return each snapshot's kept and removed counts, number of passes that removed outliers, and clipped moments."""
    histogram = checkpoint_reliably(
        prices.filter("price IS NOT NULL")
        .groupBy("snapshot_ts", "price")
        .agg(expr("count(*) AS copies"))
    )
    initial_exprs = (
        "sum(copies) AS priced",
        "0 AS rounds",
        "double(NULL) AS mean_price",
        "double(NULL) AS std_price",
    )
    stats = broadcast_if_small(
        histogram.groupBy("snapshot_ts").agg(*to_columns(*_RANGE_AGGS, *initial_exprs))
    )
    while not stats.filter(
        f"mean_price IS NULL OR {_is_outlier('low')} OR {_is_outlier('high')}"
    ).isEmpty():
        stats = broadcast_if_small(_run_clipping_pass(histogram, stats))
    return stats.selectExpr(
        "snapshot_ts",
        "kept",
        "priced - kept AS removed",
        "rounds",
        "mean_price",
        "std_price",
    )
