"""Reports on the price history."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.operators import history, sketches
from shelfrank.operators.clipping import clipped_moments
from shelfrank.plans.lows import get_listing_partial_lows
from shelfrank.plans.past import read_archived_prices, read_past_observations
from shelfrank.sources.workspace import Workspace


def historical_min_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include_current: bool = False,
    before: int | None = None,
) -> DataFrame:
    """Return each listed product's minimum archived price.

    The minimum may exceed the current price unless `include_current` is set.
    If `before` (epoch seconds) is given, only earlier snapshots are included.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    listing = workspace.current("current_listing")
    partial_mins = get_listing_partial_lows(workspace, before)
    if include_current:
        filtered_listing = (
            listing
            if before is None
            else listing.filter(f"snapshot_ts < {literal(before)}")
        )
        partial_mins = partial_mins.unionByName(history.single_lows(filtered_listing))
    return history.lowest_price_report(listing, partial_mins)


def price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a change log of price drops, price increases, stockouts and restocks."""
    return history.price_changes(
        read_archived_prices(Workspace(spark, data_dir, out_dir))
    )


def price_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the archive into validity periods, one per consecutive run of the same price, and save them."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "price_periods", history.price_periods(read_archived_prices(workspace))
    )


def listing_churn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report new, returning and removed products per snapshot. A spike indicates an incomplete crawl."""
    return history.listing_churn(
        read_archived_prices(Workspace(spark, data_dir, out_dir))
    )


def current_deals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find products currently at least 10% below their usual price, and flag all-time lows."""
    workspace = Workspace(spark, data_dir, out_dir)
    return history.current_deals(
        workspace.current("current_listing"), read_archived_prices(workspace)
    )


def trailing_low_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag whether each price cut is a real discount or only reverses an increase from the previous 30 days."""
    return history.price_cuts(read_archived_prices(Workspace(spark, data_dir, out_dir)))


def price_lookback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each listed product's price as of a week, a month and a quarter ago."""
    workspace = Workspace(spark, data_dir, out_dir)
    return history.price_lookback(
        workspace.current("current_listing"), read_archived_prices(workspace)
    )


def price_glitches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine mistyped archived prices, which would distort a product's minimum price and therefore its score."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "price_glitches", history.price_glitches(read_archived_prices(workspace))
    )


def price_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a chained price index that is unaffected by products entering or leaving the market."""
    return history.price_index(
        read_archived_prices(Workspace(spark, data_dir, out_dir))
    )


def clipped_price_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute an outlier-robust mean and standard deviation per snapshot for more stable z-scores."""
    return clipped_moments(read_archived_prices(Workspace(spark, data_dir, out_dir)))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute five approximate price quantiles for each archived listing."""
    return sketches.price_quantiles(
        read_archived_prices(Workspace(spark, data_dir, out_dir))
    )


def approx_distinct_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches of available products and use them to estimate daily, monthly and total distinct counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    daily_sketches = sketches.daily_product_sketches(read_past_observations(workspace))
    return sketches.distinct_products(
        workspace.save("daily_product_sketches", daily_sketches)
    )


def frequent_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each month's heavy hitters (frequently repeated sponsored products) without counting every product."""
    return sketches.frequent_products(
        read_past_observations(Workspace(spark, data_dir, out_dir))
    )
