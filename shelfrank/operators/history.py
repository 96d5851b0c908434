"""Price history: minimum prices, changes, validity periods, deals and the market price index.

`counted_prices` first deduplicates sightings to one row per product and snapshot. It uses partial
aggregation, so a sponsored product seen on every page is combined before any shuffle, and later
window partitions hold at most one row per snapshot, even for hot keys.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shelfrank.functions.sql import array, to_columns, literal, struct
from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.listings import LISTED_COLUMNS
from shelfrank.operators.ordering import get_latest_records_at_scale

PRODUCT_HISTORY_WINDOW = "PARTITION BY product_id ORDER BY snapshot_ts"
# Unpartitioned, so used only on tables that have been reduced to one row per snapshot.
_SNAPSHOT_WINDOW = "ORDER BY snapshot_ts"


def counted_prices(sightings: DataFrame, *by: str) -> DataFrame:
    """Return the latest sighting's `seen_id` and `price` (even if null) per product, snapshot and `by` columns."""
    latest_aggs = to_columns(
        "max(seen_id) AS seen_id", "max_by(price, seen_id) AS price"
    )
    return sightings.groupBy("product_id", "snapshot_ts", *by).agg(*latest_aggs)


def deduplicate_listings(
    sightings: DataFrame, sources: Sequence[str] = ()
) -> DataFrame:
    """Return the full record of the latest sighting for each product and snapshot.

    If `sources` is given, each sighting's `source` must be one of them, and earlier entries take priority.
    The merged history is then range-partitioned by snapshot, ready for a write partitioned by snapshot.
    """
    if not sources:
        return get_latest_records_at_scale(
            sightings, ["product_id", "snapshot_ts"], ["seen_id"], LISTED_COLUMNS
        )
    order_by = [f"-array_position({array(map(literal, sources))}, source)", "seen_id"]
    return get_latest_records_at_scale(
        sightings,
        ["snapshot_ts", "product_id"],
        order_by,
        ["source", *LISTED_COLUMNS],
        in_ranges=True,
    )


def select_offers_by_priority(listings: Mapping[str, DataFrame]) -> DataFrame:
    """For each product and snapshot, select the row from the first listing that has one, tagged with its `source`.

    Ties within a listing are broken by price, then URL and image URL, all ascending with nulls last.
    """
    tagged = (
        df.selectExpr(
            "product_id",
            "snapshot_ts",
            f"{literal(source)} AS source",
            *LISTED_COLUMNS,
            f"{rank} AS rank",
        )
        for rank, (source, df) in enumerate(listings.items())
    )
    order_by = ", ".join(
        f"{column} IS NULL, {column}" for column in ("price", "url", "image_url")
    )
    first_offer = to_columns(
        f"min_by(struct(source, {', '.join(LISTED_COLUMNS)}), struct(rank, {order_by})) AS first"
    )
    offers = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("product_id", "snapshot_ts")
        .agg(*first_offer)
    )
    return offers.select("product_id", "snapshot_ts", "first.*")


def with_prior_min_price(prices: DataFrame) -> DataFrame:
    """Add `price_min`, the lowest price in the product's earlier snapshots."""
    prior_window = (
        f"{PRODUCT_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return prices.selectExpr("*", f"min(price) OVER ({prior_window}) AS price_min")


def filter_before_listing(prices: DataFrame, listing: DataFrame) -> DataFrame:
    """Keep `prices` older than the product's row in `listing`, or than the newest listing row if it is unlisted.

    The bounds are literals, so later partitions are pruned. A join is needed only for snapshots
    between the listing's earliest and latest timestamps, when some catalogs are older than others.
    """
    earliest, latest = listing.selectExpr(
        "min(snapshot_ts)", "max(snapshot_ts)"
    ).first()
    if latest is None:
        return prices
    prior_prices = prices.filter(f"snapshot_ts < {literal(earliest)}")
    if earliest == latest:
        return prior_prices
    in_range = f"snapshot_ts >= {literal(earliest)} AND snapshot_ts < {literal(latest)}"
    cutoffs = listing.filter(in_range).selectExpr(
        "product_id AS listed_id", "snapshot_ts AS listed_ts"
    )
    at_or_after_cutoff = to_columns(
        "product_id = listed_id", "snapshot_ts >= listed_ts"
    )
    return prior_prices.unionByName(
        prices.filter(in_range).join(cutoffs, at_or_after_cutoff, "left_anti")
    )


def with_lowest_price(listing: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `price_min`, the lowest of a product's `prices`."""
    return listing.join(
        prices.groupBy("product_id").agg(*to_columns("min(price) AS price_min")),
        "product_id",
        "left",
    )


def single_lows(prices: DataFrame) -> DataFrame:
    """Convert each price to a partial aggregate: a minimum `price` and a count of `priced` snapshots."""
    return prices.selectExpr(
        "product_id", "price", "IF(price IS NULL, 0L, 1L) AS priced"
    )


def merge_partial_min_prices(partial_mins: DataFrame) -> DataFrame:
    """Merge partial minimum prices that cover disjoint snapshots into one row per product."""
    return partial_mins.groupBy("product_id").agg(
        *to_columns("min(price) AS price", "sum(priced) AS priced")
    )


def lowest_price_report(listing: DataFrame, partial_mins: DataFrame) -> DataFrame:
    """Report each listed product's `price`, with its `price_min` and priced snapshot count from `partial_mins`."""
    joined = listing.join(
        merge_partial_min_prices(partial_mins).withColumnRenamed("price", "price_min"),
        "product_id",
        "left",
    )
    return joined.selectExpr(
        "product_id", "price", "price_min", "coalesce(priced, 0) AS priced_snapshots"
    )


def to_min_price_summaries(prices: DataFrame) -> DataFrame:
    """Convert each deduplicated price to a single-snapshot summary for `merge_min_price_summaries`."""
    return prices.selectExpr(
        "*",
        "1L AS snapshots",
        "price AS price_min",
        "snapshot_ts AS price_min_ts",
        "snapshot_ts AS last_snapshot_ts",
    )


def merge_min_price_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries of disjoint snapshots into the lowest price and when it was first seen."""
    combined = summaries.groupBy(*by).agg(
        *to_columns(
            "sum(snapshots) AS snapshots",
            "min(struct(price_min, price_min_ts)) FILTER (WHERE price_min IS NOT NULL) AS low",
            "max(last_snapshot_ts) AS last_snapshot_ts",
        )
    )
    return combined.selectExpr(*by, "snapshots", "low.*", "last_snapshot_ts")


def _with_previous_price(prices: DataFrame) -> DataFrame:
    return prices.selectExpr(
        "*",
        f"lag(snapshot_ts) OVER ({PRODUCT_HISTORY_WINDOW}) AS previous_ts",
        f"lag(price) OVER ({PRODUCT_HISTORY_WINDOW}) AS previous_price",
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Return one row each time a product's price differs from the last time it was listed."""
    changed = _with_previous_price(prices).filter(
        "previous_ts IS NOT NULL AND NOT price <=> previous_price"
    )
    return changed.selectExpr(
        "product_id",
        "snapshot_ts",
        "previous_ts",
        "previous_price AS old_price",
        "price AS new_price",
        """CASE WHEN price IS NULL THEN 'sold_out'
                WHEN previous_price IS NULL THEN 'restocked'
                WHEN price < previous_price THEN 'drop'
                ELSE 'rise' END AS change""",
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Return one validity period (SCD Type 2) per run of consecutive snapshots listing a product at the same price."""
    snapshots = prices.select("snapshot_ts").distinct()
    calendar = snapshots.selectExpr(
        "*", f"lead(snapshot_ts) OVER ({_SNAPSHOT_WINDOW}) AS next_ts"
    )
    is_same_period = f"lag(next_ts) OVER ({PRODUCT_HISTORY_WINDOW}) <=> snapshot_ts AND lag(price) OVER ({PRODUCT_HISTORY_WINDOW}) <=> price"
    return (
        prices.join(broadcast_if_small(calendar), "snapshot_ts")
        .selectExpr("*", f"IF({is_same_period}, NULL, snapshot_ts) AS start_ts")
        .selectExpr("*", f"max(start_ts) OVER ({PRODUCT_HISTORY_WINDOW}) AS valid_from")
        .groupBy("product_id", "valid_from")
        .agg(
            *to_columns(
                "max_by(next_ts, snapshot_ts) AS valid_to",
                "max(price) AS price",
                "count(*) AS snapshots",
            )
        )
    )


def _snapshot_transitions(prices: DataFrame) -> DataFrame:
    """Return counts per snapshot and a `stayed` struct summarizing products retained from the previous one.

    Rows are grouped by when their product was last listed. Only the latest such timestamp can be the
    previous snapshot. Checking that after aggregation avoids joining product rows to the snapshot calendar.
    """
    log_ratio = (
        "IF(price > 0 AND previous_price > 0, ln(price) - ln(previous_price), NULL)"
    )
    transitions = (
        _with_previous_price(prices)
        .groupBy("snapshot_ts", "previous_ts")
        .agg(
            *to_columns(
                "count(*) AS products",
                "count(price) AS priced",
                f"count({log_ratio}) AS matched",
                f"avg({log_ratio}) AS log_link",
            )
        )
    )
    per_snapshot = transitions.groupBy("snapshot_ts").agg(
        *to_columns(
            "sum(products) AS listed",
            "sum(priced) AS priced",
            "sum(IF(previous_ts IS NULL, products, 0)) AS first_seen",
            "max(struct(previous_ts, products, matched, log_link)) AS latest",
        )
    )
    return per_snapshot.selectExpr(
        "* EXCEPT (latest)",
        f"IF(latest.previous_ts = lag(snapshot_ts) OVER ({_SNAPSHOT_WINDOW}), latest, NULL) AS stayed",
    )


def listing_churn(prices: DataFrame) -> DataFrame:
    """Count the new, relisted and delisted products in each snapshot."""
    retained_count = "coalesce(stayed.products, 0)"
    return _snapshot_transitions(prices).selectExpr(
        "* EXCEPT (stayed)",
        f"listed - first_seen - {retained_count} AS returned",
        f"lag(listed, 1, 0) OVER ({_SNAPSHOT_WINDOW}) - {retained_count} AS gone",
    )


def price_index(prices: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100). Each link is the geometric mean price ratio of matched products."""
    log_link = "coalesce(stayed.log_link, 0)"
    return _snapshot_transitions(prices).selectExpr(
        "snapshot_ts",
        "coalesce(stayed.matched, 0) AS matched",
        f"exp({log_link}) AS link",
        f"100 * exp(sum({log_link}) OVER ({_SNAPSHOT_WINDOW})) AS price_index",
    )


def current_deals(
    listing: DataFrame, prices: DataFrame, min_discount: float = 0.1
) -> DataFrame:
    """Return the listed products discounted by at least `min_discount` from their historical median price."""
    price_stats = (
        prices.filter("price > 0")
        .groupBy("product_id")
        .agg(*to_columns("median(price) AS usual_price", "min(price) AS lowest_price"))
    )
    return (
        listing.filter("price > 0")
        .selectExpr("product_id", "price")
        .join(price_stats, "product_id")
        .selectExpr(
            "*",
            "1 - price / usual_price AS discount",
            "price < lowest_price AS record_low",
        )
        .filter(f"round(discount, 9) >= {literal(min_discount)}")
    )


def price_cuts(prices: DataFrame) -> DataFrame:
    """Return every price cut, flagged `genuine` if it is below the product's lowest price of the previous 30 days."""
    trailing_window = f"{PRODUCT_HISTORY_WINDOW} RANGE BETWEEN {30 * SECONDS_PER_DAY} PRECEDING AND 1 PRECEDING"
    return (
        _with_previous_price(prices.filter("price > 0"))
        .selectExpr(
            "product_id",
            "snapshot_ts",
            "price",
            "previous_price",
            f"min(price) OVER ({trailing_window}) AS low_30d",
        )
        .filter("price < previous_price")
        .selectExpr("*", "price < low_30d AS genuine")
    )


def price_lookback(
    listing: DataFrame, prices: DataFrame, days_back: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Return each listed product's price as of each `days_back` offset before its listing, using a single join."""
    historical_prices = prices.selectExpr(
        "product_id", "snapshot_ts AS then_ts", "price AS then_price"
    )
    aggregates, horizons = ["max(price) AS price"], []
    for days in days_back:
        eligible_ts = (
            f"IF(then_ts <= snapshot_ts - {days * SECONDS_PER_DAY}, then_ts, NULL)"
        )
        aggregates += [
            f"max({eligible_ts}) AS ts_{days}",
            f"max_by(then_price, {eligible_ts}) AS price_{days}",
        ]
        horizons.append(
            struct(
                days_back=str(days),
                price="price",
                then_ts=f"ts_{days}",
                then_price=f"price_{days}",
            )
        )
    return (
        listing.join(historical_prices, "product_id", "left")
        .groupBy("product_id")
        .agg(*to_columns(*aggregates))
        .selectExpr("product_id", f"inline({array(horizons)})")
        .selectExpr("*", "price - then_price AS difference")
    )


def price_glitches(
    prices: DataFrame, factor: int = 4, min_observations: int = 5
) -> DataFrame:
    """Return price outliers more than `factor` times off the product's median, with its minimum excluding them."""
    over_product = "OVER (PARTITION BY product_id)"
    return (
        prices.filter("price IS NOT NULL")
        .selectExpr(
            "*",
            f"median(price) {over_product} AS median_price",
            f"count(*) {over_product} AS prices",
        )
        .filter(f"prices >= {min_observations}")
        .selectExpr(
            "*",
            f"price < median_price / {factor} OR price > median_price * {factor} AS glitch",
        )
        .selectExpr("*", f"min(IF(glitch, NULL, price)) {over_product} AS clean_min")
        .filter("glitch")
        .selectExpr("product_id", "snapshot_ts", "price", "median_price", "clean_min")
    )


def with_corrected_min_prices(features: DataFrame, outliers: DataFrame) -> DataFrame:
    """For products with price `outliers`, replace `price_min` with the minimum that excludes them."""
    corrected_mins = outliers.select("product_id", "clean_min").distinct()
    columns = (
        "coalesce(clean_min, price_min) AS price_min" if name == "price_min" else name
        for name in features.columns
    )
    return features.join(corrected_mins, "product_id", "left").selectExpr(*columns)
