"""Approximate aggregations using fixed-size, mergeable sketches, for when exact counts need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import array, to_columns
from shelfrank.functions.times import format_month, utc_date

# Rank error is at most 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
# Enough counters to keep the frequency error below 0.1% of the row count.
_TRACKED_PRODUCTS = 4000


def price_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate price percentiles per snapshot. Each result is an observed price."""
    fractions = array(f"{percentile} / 100D" for percentile in percentiles)
    return (
        prices.filter("price IS NOT NULL")
        .groupBy("snapshot_ts")
        .agg(
            *to_columns(
                "count(*) AS priced",
                f"approx_percentile(price, {fractions}, {_QUANTILE_ACCURACY}) AS prices",
            )
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays({array(map(str, percentiles))}, prices)) AS (percent, price)",
        )
        .selectExpr("snapshot_ts", "percent", "priced", "price")
    )


def daily_product_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the available products for each UTC `day`."""
    available_by_day = observations.filter("price IS NOT NULL").groupBy(
        expr(f"{utc_date('snapshot_ts')} AS day")
    )
    return available_by_day.agg(
        expr(f"hll_sketch_agg(xxhash64(product_id), {_HLL_BITS}) AS sketch")
    )


def distinct_products(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts per day, per month and overall by merging the daily sketches."""
    periods = f"map('day', string(day), 'month', {format_month('day')}, 'all', 'all')"
    return (
        daily_sketches.selectExpr(f"explode({periods}) AS (grain, period)", "sketch")
        .groupBy("grain", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS products"))
    )


def frequent_products(observations: DataFrame) -> DataFrame:
    """Find each month's heavy hitters: every product with at least 1% of the rows, and none below 0.5%.

    The threshold is the midpoint, so the margin on either side exceeds the sketch's error.
    """
    return (
        observations.groupBy(
            expr(f"trunc({utc_date('snapshot_ts')}, 'MONTH') AS month")
        )
        .agg(
            *to_columns(
                "count(*) AS month_rows",
                f"approx_top_k(product_id, 200, {_TRACKED_PRODUCTS}) AS leaders",
            )
        )
        .selectExpr("*", "inline(leaders) AS (product_id, sightings)")
        .filter("sightings >= 0.0075D * month_rows")
        .selectExpr(
            f"{format_month('month')} AS month", "product_id", "sightings", "month_rows"
        )
    )
