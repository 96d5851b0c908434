"""Streaming jobs over the input tables.

Each run processes the data added since the previous run, in micro-batches of at most 1/`batches` of the table.
To use another source, such as a message queue, pass its stream to the job's `connect`.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.workspace import Workspace
from shelfrank.streaming.feed import feed, feed_in_order
from shelfrank.streaming.fetches import (
    DetailFollowUp,
    LiveListing,
    LiveSpecs,
    RetrySessions,
)
from shelfrank.streaming.sightings import (
    PriceRanges,
    RecordLowAlerts,
    WeeklyBrandPrices,
)

DEFAULT_NUM_BATCHES = 3


def stream_listing_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert into the live listing as result pages arrive, without waiting for a crawl to finish."""
    return feed(Workspace(spark, data_dir, out_dir), LiveListing, batches)


def stream_spec_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Upsert into the long-format spec table as product pages arrive, replacing each spec sheet in full."""
    return feed(Workspace(spark, data_dir, out_dir), LiveSpecs, batches)


def stream_min_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Update each product's minimum, maximum and latest price as observations arrive."""
    return feed(Workspace(spark, data_dir, out_dir), PriceRanges, batches)


def stream_record_low_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Emit an alert as soon as a product's price drops more than 5% below its previous minimum."""
    return feed_in_order(Workspace(spark, data_dir, out_dir), RecordLowAlerts, batches)


def stream_weekly_brand_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain weekly price and availability aggregates per brand, including late-arriving rows."""
    return feed(Workspace(spark, data_dir, out_dir), WeeklyBrandPrices, batches)


def stream_retry_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Sessionize each page's fetches to detect retry storms and pages that never recover."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save("retry_sessions", feed(workspace, RetrySessions, batches))


def stream_detail_followup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Check whether each product's detail page was fetched within a day of the product being listed."""
    return feed(Workspace(spark, data_dir, out_dir), DetailFollowUp, batches)
