"""Jobs that extract data from fetched pages and compute the crawl frontier."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import chips, images, listings, pages, specs
from shelfrank.operators.labels import unify_labels
from shelfrank.operators.ordering import newest
from shelfrank.plans.extracts import get_page_sheets
from shelfrank.plans.inputs import get_latest_crawl
from shelfrank.sources.workspace import Workspace


def _page_counts(fetches: DataFrame) -> DataFrame:
    return listings.page_counts(
        listings.parse_crawled_pages(fetches.filter("page_no IS NULL"))
    )


def _latest_successful_fetches(fetches: DataFrame) -> DataFrame:
    return newest(
        fetches.filter("html IS NOT NULL"),
        listings.PAGE_KEY,
        pages.FETCH_ORDER,
        ["fetch_id"],
    )


def page_count(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the number of result pages per catalog and crawl, as reported by the root page."""
    return _page_counts(Workspace(spark, data_dir, out_dir).source("listing_pages"))


def page_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each crawl's expected result pages with their latest successful `fetch_id`, or null if none."""
    fetches = Workspace(spark, data_dir, out_dir).source("listing_pages")
    return (
        listings.expected_pages(_page_counts(fetches))
        .join(_latest_successful_fetches(fetches), listings.PAGE_KEY, "left")
        .selectExpr(
            *listings.PAGE_KEY, "last_page", "catalog_url || page_no AS url", "fetch_id"
        )
    )


def retry_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the root, result and product pages to retry in the next fetch run."""
    workspace = Workspace(spark, data_dir, out_dir)
    _, fetches = get_latest_crawl(workspace)
    result_pages = listings.missing_pages(
        fetches, _latest_successful_fetches(fetches), _page_counts(fetches)
    )
    listing = workspace.current("current_listing")
    product_pages = specs.urls_without_specs(
        listing, get_page_sheets(workspace, listing), workspace.source("detail_pages")
    )
    return workspace.save("retry_frontier", result_pages.unionByName(product_pages))


def chip_page_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return benchmark pages with no successful fetch, and the number of sheets that depend on each."""
    workspace = Workspace(spark, data_dir, out_dir)
    return chips.missing_benchmark_pages(
        workspace.current("spec_sheets"), workspace.source("chip_pages")
    )


def listing_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract raw product blocks from all fetched result pages, with the reason each is kept or dropped."""
    fetches = pages.filter_successful_fetches(
        Workspace(spark, data_dir, out_dir).source("listing_pages")
    ).select("fetch_id", "html")
    parsed = listings.parse_result_pages(fetches)
    return listings.explode_product_blocks(parsed.dropDuplicates(["fetch_id"]))


def spec_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract specs in long format, with one normalized label and value per row, including unknown labels."""
    return specs.explode_specs(get_page_sheets(Workspace(spark, data_dir, out_dir)))


def offer_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the seller and absolute URL of the first offer on each product page."""
    return specs.leading_offers(
        Workspace(spark, data_dir, out_dir).source("detail_pages")
    )


def unify_spec_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each spec label to the canonical label it shares with its synonyms."""
    return unify_labels(spec_extract(spark, data_dir, out_dir))


def crawl_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count fetches, failures and recoveries per hour for each of the three page stores."""
    workspace = Workspace(spark, data_dir, out_dir)
    return pages.hourly_health(
        {
            store: workspace.source(f"{store}_pages")
            for store in ("listing", "detail", "chip")
        }
    )


def image_download_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a manifest of the product images missing from the image directory."""
    workspace = Workspace(spark, data_dir, out_dir)
    manifest = images.missing_images(
        workspace.current("current_listing"), workspace.source("image_files")
    )
    return workspace.save("image_manifest", manifest)


def image_store_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report misnamed, orphaned and empty files in the image directory without deleting them."""
    workspace = Workspace(spark, data_dir, out_dir)
    return images.find_invalid_files(
        workspace.source("image_files"), workspace.current("current_listing")
    )
