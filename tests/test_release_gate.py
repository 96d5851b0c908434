"""Tests that the release gate publishes only fully crawled catalogs. The pages are synthetic test data."""

from collections import Counter
from datetime import datetime

import pytest

from shelfrank.plans import prices, ranking, refresh, top_up
from shelfrank.preferences import Filters, Preferences
from shelfrank.sources.schemas import INPUT_SCHEMAS
from shelfrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import (
    assert_rows,
    count_table_versions,
    read_table,
    stopped_before_commit,
    write_tables,
)


def run_release_gate(tables):
    """Compute the expected release verdicts and updated listing in plain Python."""
    pages = by_hand.read_result_pages(tables)
    page_counts = by_hand.get_page_counts(tables)
    crawls = sorted(
        {
            (fetch.crawl_ts, fetch.catalog_url)
            for fetch in read_table(tables, "listing_pages")
        }
    )
    expected_pages = {
        key: [
            pages.get((*key, page_no + 1)) for page_no in range(page_counts.get(key, 0))
        ]
        for key in crawls
    }
    products_by_crawl = {
        key: [
            row
            for fetch in filter(None, expected_pages[key])
            for row in by_hand.products(fetch)
        ]
        for key in crawls
    }
    published = {
        key[1]: key
        for key in crawls
        if expected_pages[key] and all(expected_pages[key])
    }
    latest_by_product = {
        row[0]: (key, row)
        for key in sorted(published.values())
        for row in products_by_crawl[key]
    }
    current_listing = read_table(tables, "current_listing")
    catalog_by_row = {
        tuple(vars(row).values()): row.url[: row.url.rfind("/") + 1]
        for row in current_listing
    }
    listed_counts = Counter(key for key, _ in latest_by_product.values())
    verdicts = []
    for key, fetches in expected_pages.items():
        product_ids = {row[0] for row in products_by_crawl[key]}
        missing_count = sum(
            catalog_url == key[1] and row[0] not in product_ids
            for row, catalog_url in catalog_by_row.items()
        )
        if fetches and all(fetches):
            verdict = "published" if published[key[1]] == key else "superseded"
        else:
            verdict = "incomplete" if fetches else "no_root"
        verdicts.append(
            (
                *key,
                len(fetches) or None,
                fetches.count(None),
                len(product_ids),
                missing_count,
                verdict,
                listed_counts[key],
            )
        )
    retained_rows = [
        row
        for row, catalog_url in catalog_by_row.items()
        if catalog_url not in published and row[0] not in latest_by_product
    ]
    return verdicts, retained_rows + [
        (*row, key[0]) for key, row in latest_by_product.values()
    ]


@pytest.mark.also_on_sample
def test_verdicts_and_listing_match_reference(spark, tables, tmp_path):
    verdicts, listing = run_release_gate(tables)
    assert_rows(refresh.crawl_release_gate(spark, tables, tmp_path), verdicts)
    assert_rows(Workspace(spark, tables, tmp_path).current("current_listing"), listing)


def page(fetch_id, catalog, page_no, crawl_ts=20, price=50):
    product_html = f"<div class=product id={catalog}><a class=white href=x></a><a class=go>{price}€</a></div>"
    html = f"<a aria-label=Next rel=1></a>{product_html}"
    return fetch_id, "u", f"{catalog}/", page_no, crawl_ts, datetime(2017, 7, 1), html


def test_incomplete_catalog_is_published_when_missing_page_arrives(spark, tmp_path):
    fetches = [page(1, "a", None), page(2, "a", 1), page(3, "b", None)]
    listing = [(catalog, f"{catalog}/x", None, 90, 10) for catalog in "ab"]
    tables = write_tables(
        tmp_path / "in", listing_pages=fetches, current_listing=listing
    )
    folders = (tables, tmp_path / "out")
    with stopped_before_commit("current_listing", 1):
        refresh.crawl_release_gate(spark, *folders)
    for _ in range(2):
        verdicts_df = refresh.crawl_release_gate(spark, *folders).select(
            "catalog_url", "verdict", "vanished"
        )
        assert_rows(verdicts_df, [("a/", "published", 0), ("b/", "incomplete", 1)])
    assert_rows(
        Workspace(spark, *folders).table("holding_pages").read(), [(20, "b/", 1, "b/1")]
    )
    assert_rows(
        prices.historical_min_price(spark, *folders),
        [("a", 50.0, 90.0, 1), ("b", 90.0, None, 0)],
    )

    write_tables(tables, listing_pages=[*fetches, page(4, "b", 1)])
    assert_rows(
        refresh.crawl_release_gate(spark, *folders).select("verdict"),
        [("published",)] * 2,
    )
    assert_rows(
        prices.historical_min_price(spark, *folders),
        [(catalog, 50.0, 90.0, 1) for catalog in "ab"],
    )
    assert count_table_versions(folders[1])["listing_archive"] == 2


PAGES_MISSING_CATALOG_B = [page(1, "a", None), page(2, "a", 1), page(3, "b", None)]


@pytest.fixture
def folders(tmp_path):
    listing = [(catalog, f"{catalog}/x", None, 90, 10) for catalog in "ab"]
    input_rows = dict.fromkeys(INPUT_SCHEMAS, ()) | {
        "listing_pages": PAGES_MISSING_CATALOG_B,
        "current_listing": listing,
    }
    return write_tables(tmp_path / "in", **input_rows), tmp_path / "out"


def test_rerank_keeps_incomplete_catalog_in_old_and_new_rankings(spark, folders):
    def rerank(**options):
        movements_df = ranking.rerank_after_refresh(
            spark, *folders, Preferences(filters=Filters()), **options
        )
        return movements_df.select(
            "product_id", "old_price", "new_price", "old_price_min", "new_price_min"
        )

    refresh.crawl_release_gate(spark, *folders)
    assert_rows(
        rerank(), [("a", 90.0, 50.0, None, 90.0), ("b", 90.0, 90.0, None, None)]
    )
    pages_missing_catalog_a = [
        page(4, "a", None, 30),
        page(5, "b", None, 30),
        page(6, "b", 1, 30, price=70),
    ]
    write_tables(
        folders[0], listing_pages=PAGES_MISSING_CATALOG_B + pages_missing_catalog_a
    )
    assert_rows(
        rerank(gated=True),
        [("a", 50.0, 50.0, 90.0, 90.0), ("b", 90.0, 70.0, None, 90.0)],
    )
    assert count_table_versions(folders[1])["current_listing"] == 2


def test_gated_top_up_keeps_incomplete_catalog(spark, folders):
    assert_rows(
        top_up.top_up_catalog(spark, *folders, gated=True).select("product_id"),
        [("a",), ("b",)],
    )
    assert_rows(
        Workspace(spark, *folders).table("holding_pages").read().select("url"),
        [("b/1",)],
    )
