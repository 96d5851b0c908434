"""Check catalog crawls for completeness and build the listing to publish."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfrank.functions.sql import to_columns
from shelfrank.operators import listings
from shelfrank.operators.listings import CATALOG_KEY, LISTED_COLUMNS, PAGE_KEY
from shelfrank.operators.ordering import newest
from shelfrank.session import checkpoint_reliably, materialize_as_parquet

_CATALOG_URL_SQL = "left(url, length(url) - length(substring_index(url, '/', -1)))"


class Release(NamedTuple):
    """A `report` per crawl and catalog, the updated `listing`, and the `missing` pages that block publication."""

    report: DataFrame
    listing: DataFrame
    missing: DataFrame


def _check_completeness(
    fetches: DataFrame, parsed_pages: DataFrame, page_counts: DataFrame
) -> DataFrame:
    """Assign a `verdict` per crawl and catalog. Windows hold one row per crawl, so they stay small for any page count."""
    in_range = (
        parsed_pages.select(PAGE_KEY)
        .join(page_counts, CATALOG_KEY)
        .filter("page_no BETWEEN 1 AND last_page")
    )
    latest_complete_ts = (
        "max(IF(found = last_page, crawl_ts, NULL)) OVER (PARTITION BY catalog_url)"
    )
    return (
        fetches.select(CATALOG_KEY)
        .distinct()
        .join(page_counts, CATALOG_KEY, "left")
        .join(
            in_range.groupBy(CATALOG_KEY).agg(*to_columns("count(*) AS found")),
            CATALOG_KEY,
            "left",
        )
        .selectExpr(
            *CATALOG_KEY,
            "last_page",
            "coalesce(last_page, 0) - coalesce(found, 0) AS missing_pages",
            f"""CASE WHEN last_page IS NULL THEN 'no_root'
                     WHEN NOT found <=> last_page THEN 'incomplete'
                     WHEN crawl_ts = {latest_complete_ts} THEN 'published'
                     ELSE 'superseded' END AS verdict""",
        )
    )


def _find_missing_pages(
    crawl_statuses: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    missing_roots = crawl_statuses.filter("verdict = 'no_root'").selectExpr(
        *CATALOG_KEY, "int(NULL) AS page_no"
    )
    missing_result_pages = listings.expected_pages(
        crawl_statuses.filter("verdict = 'incomplete'")
    ).join(parsed_pages, PAGE_KEY, "left_anti")
    return missing_roots.union(missing_result_pages.select(PAGE_KEY)).selectExpr(
        "*", "concat_ws('', catalog_url, page_no) AS url"
    )


def _build_report(
    crawl_statuses: DataFrame,
    blocks: DataFrame,
    published_products: DataFrame,
    current_listing: DataFrame,
) -> DataFrame:
    product_counts = (
        blocks.select(*CATALOG_KEY, "product_id")
        .distinct()
        .join(
            current_listing.selectExpr("product_id", "catalog_url", "TRUE AS known"),
            ["product_id", "catalog_url"],
            "left",
        )
        .groupBy(CATALOG_KEY)
        .agg(*to_columns("count(*) AS products", "count(known) AS stayed"))
    )
    return (
        crawl_statuses.join(product_counts, CATALOG_KEY, "left")
        .join(
            published_products.groupBy(CATALOG_KEY).agg(
                *to_columns("count(*) AS listed")
            ),
            CATALOG_KEY,
            "left",
        )
        .join(
            current_listing.groupBy("catalog_url").agg(
                *to_columns("count(*) AS before")
            ),
            "catalog_url",
            "left",
        )
        .fillna(0, ["products", "stayed", "listed", "before"])
        .selectExpr(
            *crawl_statuses.columns[:-1],
            "products",
            "before - stayed AS vanished",
            "verdict",
            "listed",
        )
    )


def gated_release(fetches: DataFrame, listing: DataFrame) -> Release:
    """Replace each catalog in `listing` with its latest complete crawl; catalogs without one keep their rows.

    A fetched page with no products does not count as missing. A product in several catalogs is deduplicated to its last block.
    """
    parsed_pages = listings.parse_crawled_pages(fetches)
    page_counts = materialize_as_parquet(
        listings.page_counts(parsed_pages).filter("last_page >= 1")
    )
    crawl_statuses = materialize_as_parquet(
        _check_completeness(fetches, parsed_pages, page_counts)
    )
    published_catalogs = crawl_statuses.filter("verdict = 'published'").select(
        CATALOG_KEY
    )
    blocks = listings.select_valid_products(
        listings.listed_blocks(parsed_pages, page_counts)
    )
    published_blocks = blocks.join(published_catalogs, CATALOG_KEY, "left_semi")
    published_products = checkpoint_reliably(
        newest(
            published_blocks,
            ["product_id"],
            [*PAGE_KEY, "position"],
            [*CATALOG_KEY, *LISTED_COLUMNS],
        )
    )

    current_listing = listing.selectExpr("*", f"{_CATALOG_URL_SQL} AS catalog_url")
    retained_products = current_listing.join(
        published_catalogs, "catalog_url", "left_anti"
    ).join(published_products, "product_id", "left_anti")
    updated_listing = (
        published_products.withColumnRenamed("crawl_ts", "snapshot_ts")
        .unionByName(retained_products)
        .select(listing.columns)
    )
    return Release(
        _build_report(crawl_statuses, blocks, published_products, current_listing),
        updated_listing,
        _find_missing_pages(crawl_statuses, parsed_pages),
    )
