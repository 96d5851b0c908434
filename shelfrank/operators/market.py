"""Market aggregates: price statistics by bin, brand, age and seller, and feature correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from shelfrank.functions.spec_text import RELEASE_DATE, SPEC_SHEET_FEATURES
from shelfrank.functions.sql import array, to_columns, literal, struct
from shelfrank.functions.text import folded
from shelfrank.functions.times import utc_date
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.ordering import exact_medians
from shelfrank.session import checkpoint_reliably

_QUARTER_DAYS = 91


def price_histogram(
    products: DataFrame, width: int = 100, num_bins: int = 29
) -> DataFrame:
    """Count products per price bin starting at 0, including empty bins. The last bin includes its upper bound.

    `population` counts all priced products, including those outside the bins.
    """
    bin_expr = f"IF(price BETWEEN 0 AND {width * num_bins}, int(least(floor(price / {width}), {num_bins - 1})), -1) AS band"
    counts = products.filter("price IS NOT NULL").groupBy(expr(bin_expr)).count()
    return (
        counts.selectExpr(
            "map_from_entries(collect_list(struct(band, count))) AS counts",
            "sum(count) AS priced",
        )
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS band")
        .selectExpr(
            f"band * {width} AS bin_from",
            f"(band + 1) * {width} AS bin_to",
            "coalesce(try_element_at(counts, band), 0) AS products",
            "coalesce(priced, 0) AS population",
        )
    )


def brand_year_rollup(listing: DataFrame, spec_sheets: DataFrame) -> DataFrame:
    """Aggregate product counts and prices by brand and release year, by each separately, and overall."""
    products = listing.join(spec_sheets, "product_id", "left").selectExpr(
        f"{folded('marque')} AS brand",
        f"{SPEC_SHEET_FEATURES['year']} AS year",
        "price",
    )
    grouping_sets = array(
        struct(level=literal(level), brand=brand, year=year)
        for level, brand, year in [
            ("brand_year", "brand", "year"),
            ("brand", "brand", "NULL"),
            ("year", "NULL", "year"),
            ("all", "NULL", "NULL"),
        ]
    )
    counts = checkpoint_reliably(
        products.groupBy("brand", "year", "price").agg(expr("count(*) AS products"))
    )
    exploded = counts.selectExpr(
        f"explode({grouping_sets}) AS cell", "price", "products"
    )
    totals = exploded.groupBy("cell").agg(
        *to_columns(
            "sum(products) AS products",
            "sum(IF(price IS NULL, 0, products)) AS priced",
            "min(price) AS min_price",
            "sum(price * products) AS price_sum",
        )
    )
    return totals.join(
        exact_medians(exploded, "cell", "price", "median_price", weight="products"),
        "cell",
        "left",
    ).selectExpr(
        "cell.*",
        "products",
        "priced",
        "min_price",
        "try_divide(price_sum, priced) AS mean_price",
        "median_price",
    )


def depreciation_curve(prices: DataFrame, spec_sheets: DataFrame) -> DataFrame:
    """Compute the median ratio of street price to list price by brand and model age in quarters."""
    models = spec_sheets.selectExpr(
        "product_id",
        f"coalesce({folded('marque')}, '') AS brand",
        f"{SPEC_SHEET_FEATURES['list_price']} AS list_price",
        f"{RELEASE_DATE} AS released",
    )
    age_days = f"datediff({utc_date('snapshot_ts')}, released)"
    group_key = struct(
        brand="brand", age_quarter=f"int({age_days} DIV {_QUARTER_DAYS})"
    )
    ratios = checkpoint_reliably(
        prices.join(models, "product_id")
        .filter(f"price > 0 AND list_price > 0 AND {age_days} >= 0")
        .groupBy(
            "product_id",
            *to_columns(f"{group_key} AS cell", "price / list_price AS ratio"),
        )
        .agg(expr("count(*) AS observations"))
    )
    totals = ratios.groupBy("cell").agg(
        *to_columns(
            "sum(observations) AS observations",
            "count(DISTINCT product_id) AS products",
        )
    )
    return totals.join(
        exact_medians(ratios, "cell", "ratio", "median_ratio", weight="observations"),
        "cell",
    ).selectExpr("cell.*", "* EXCEPT (cell)")


def seller_summary(listing: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate counts and prices per seller over the listed products for which it has the top offer."""
    sellers = offers.selectExpr(
        "url", f"{folded('seller')} AS seller", "offer_url IS NOT NULL AS has_link"
    )
    seller_stats = checkpoint_reliably(
        skew_safe_join(listing, sellers.filter("seller IS NOT NULL"), "url", "inner")
        .groupBy("seller")
        .agg(
            *to_columns(
                "count(*) AS products",
                "count_if(has_link) AS linked",
                "min(price) AS min_price",
                "avg(price) AS mean_price",
            )
        )
    )
    total_products = seller_stats.selectExpr("sum(products)").scalar()
    return seller_stats.withColumn(
        "share", try_divide("products", total_products)
    ).selectExpr("seller", "products", "linked", "share", "min_price", "mean_price")


def correlations(products: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the products where both are non-null."""
    pairs = list(combinations(sorted(features), 2))
    pair_values = array(
        struct(pair=str(index), a=f"double({a})", b=f"double({b})")
        for index, (a, b) in enumerate(pairs)
    )
    has_variance = "min(a) < max(a) AND min(b) < max(b)"
    coefficient = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats = (
        products.selectExpr(f"inline({pair_values})")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            *to_columns(
                "count(*) AS products",
                f"IF({has_variance}, {coefficient}, NULL) AS correlation",
            )
        )
    )
    pair_names = array(
        struct(feature_a=literal(a), feature_b=literal(b)) for a, b in pairs
    )
    all_pairs = products.sparkSession.sql(
        f"SELECT posexplode({pair_names}) AS (pair, names)"
    )
    return all_pairs.join(pair_stats, "pair", "left").selectExpr(
        "names.*", "coalesce(products, 0) AS products", "correlation"
    )
