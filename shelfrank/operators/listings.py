"""Parse catalog result pages into listings: one row per product with its links and price."""

from pyspark.sql import DataFrame

from shelfrank.functions.extractors import extract_result_page
from shelfrank.functions.text import parse_euros, parse_integer, token_at
from shelfrank.operators.ordering import newest
from shelfrank.operators.pages import (
    get_latest_fetches,
    filter_successful_fetches,
    with_attempt_counts,
)
from shelfrank.session import checkpoint_reliably

CATALOG_KEY = ["crawl_ts", "catalog_url"]
PAGE_KEY = [*CATALOG_KEY, "page_no"]
LISTED_COLUMNS = ["url", "image_url", "price"]

_PAGES_PER_CHUNK = 10_000


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Replace `html` with the page's product `blocks` and the `last_page` from its pagination links."""
    parsed = pages.withColumn("parsed", extract_result_page(pages.sparkSession))
    last_page = parse_integer(token_at("parsed.last_arrow", 0))
    return parsed.selectExpr(
        "* EXCEPT (html, parsed)", "parsed.blocks", f"{last_page} AS last_page"
    )


def parse_crawled_pages(fetches: DataFrame) -> DataFrame:
    """Parse successful fetches, keep the latest per crawl and page, and checkpoint the result for reuse."""
    return checkpoint_reliably(
        get_latest_fetches(
            parse_result_pages(filter_successful_fetches(fetches)),
            ["blocks", "last_page"],
            PAGE_KEY,
        )
    )


def explode_product_blocks(parsed_pages: DataFrame) -> DataFrame:
    """Return one raw row per product block, with its `position` on the page and its validation `status`."""
    blocks = parsed_pages.selectExpr(
        "* EXCEPT (blocks, last_page)", "posexplode(blocks) AS (index, block)"
    )
    return blocks.selectExpr(
        "* EXCEPT (index, block)",
        "index + 1 AS position",
        "block.*",
        """CASE WHEN block.product_id IS NULL THEN 'no_id'
                WHEN block.href IS NULL THEN 'no_link'
                WHEN contains(block.href, 'tablette') THEN 'tablet'
                ELSE 'kept' END AS status""",
    )


def select_valid_products(blocks: DataFrame) -> DataFrame:
    """Filter to valid blocks, build each product's `url` from its catalog URL, and parse its `price`."""
    return (
        blocks.filter("status = 'kept'")
        .drop("url")
        .selectExpr(
            "*",
            "catalog_url || substring_index(href, '/', -1) AS url",
            f"{parse_euros('price_text')} AS price",
        )
    )


def find_malformed_blocks(blocks: DataFrame) -> DataFrame:
    """Return blocks with a missing link or an unparseable price, which suggest that the site has changed."""
    problem_expr = f"""CASE WHEN status = 'no_link' THEN status
        WHEN status = 'kept' AND price_text IS NOT NULL AND {parse_euros("price_text")} IS NULL THEN 'unreadable_price' END"""
    flagged = blocks.selectExpr(
        *PAGE_KEY, "position", "product_id", "price_text", f"{problem_expr} AS problem"
    )
    return flagged.filter("problem IS NOT NULL")


def page_counts(parsed_pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return the root page's `last_page` for each crawl and catalog, capped at `max_pages`."""
    last_page = (
        "last_page" if max_pages is None else f"least(last_page, {int(max_pages)})"
    )
    root_pages = parsed_pages.filter("page_no IS NULL AND last_page IS NOT NULL")
    return root_pages.selectExpr(*CATALOG_KEY, f"{last_page} AS last_page")


def expected_pages(counts: DataFrame) -> DataFrame:
    """Generate one row per page from 1 to `last_page`, in chunks so that large catalogs span many tasks."""
    chunks = counts.filter("last_page >= 1").selectExpr(
        "*", f"explode(sequence(1, last_page, {_PAGES_PER_CHUNK})) AS start"
    )
    return chunks.repartition(*CATALOG_KEY, "start").selectExpr(
        "* EXCEPT (start)",
        f"explode(sequence(start, start + least(last_page - start, {_PAGES_PER_CHUNK - 1}))) AS page_no",
    )


def listed_blocks(parsed_pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the product blocks of pages 1 to `last_page`, excluding root pages and out-of-range pages."""
    return explode_product_blocks(
        parsed_pages.drop("last_page")
        .join(counts, CATALOG_KEY)
        .filter("page_no BETWEEN 1 AND last_page")
    )


def build_snapshots(blocks: DataFrame) -> DataFrame:
    """Build one listing per crawl, deduplicated to each product's last valid block even if its price is null."""
    order_by = ["catalog_url", "page_no", "position"]
    deduplicated = newest(
        select_valid_products(blocks),
        ["product_id", "crawl_ts"],
        order_by,
        LISTED_COLUMNS,
    )
    return deduplicated.withColumnRenamed("crawl_ts", "snapshot_ts")


def missing_pages(
    fetches: DataFrame, fetched_pages: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return `kind`, `url` and `attempts` for roots without a page count and pages not in `fetched_pages`."""
    catalogs_without_count = (
        fetches.select(*CATALOG_KEY).distinct().join(counts, CATALOG_KEY, "left_anti")
    )
    missing_roots = with_attempt_counts(
        catalogs_without_count, fetches.filter("page_no IS NULL"), CATALOG_KEY
    )
    missing_result_pages = with_attempt_counts(
        expected_pages(counts).join(fetched_pages, PAGE_KEY, "left_anti"),
        fetches,
        PAGE_KEY,
    )
    return missing_roots.selectExpr(
        "'root' AS kind", "catalog_url AS url", "attempts"
    ).unionByName(
        missing_result_pages.selectExpr(
            "'listing' AS kind", "catalog_url || page_no AS url", "attempts"
        )
    )
