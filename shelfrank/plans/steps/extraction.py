"""Steps that extract raw tables from fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.extractors import extract_spec_cells
from shelfrank.functions.sql import literal
from shelfrank.functions.text import normalize_spec_label, normalize_spec_value
from shelfrank.operators import chips, images, listings, pages, specs
from shelfrank.operators.joins import skew_safe_join
from shelfrank.plans.extracts import refresh_fetch_index, get_page_sheets
from shelfrank.plans.inputs import get_latest_crawl
from shelfrank.sources.workspace import Workspace


def _get_filtered_blocks(workspace: Workspace, *columns: str) -> DataFrame:
    parsed_df = listings.parse_crawled_pages(get_latest_crawl(workspace)[1])
    valid_df = listings.select_valid_products(
        listings.listed_blocks(parsed_df, listings.page_counts(parsed_df))
    )
    return valid_df.selectExpr(
        "catalog_url", "page_no", "position", "product_id", *columns
    )


def _extract_spec_rows(workspace: Workspace) -> DataFrame:
    parsed_df = pages.filter_successful_fetches(
        workspace.source("detail_pages")
    ).withColumn("cells", extract_spec_cells(workspace.spark))
    cells_df = pages.get_latest_fetches(parsed_df, ["cells"]).selectExpr(
        "url", "posexplode(cells) AS (index, cell)"
    )
    normalized_exprs = (
        f"{normalize_spec_label('cell.raw_label')} AS label",
        f"{normalize_spec_value('cell.raw_value')} AS value",
    )
    return cells_df.selectExpr(
        "url", "index + 1 AS position", "cell.*", *normalized_exprs
    )


def _extract_benchmark_scores(workspace: Workspace, chip: chips.Chip) -> DataFrame:
    return chips.extract_benchmark_scores(
        workspace.current("spec_sheets"), workspace.source("chip_pages"), chip
    )


def _build_lookup_urls(workspace: Workspace, chip: chips.Chip) -> DataFrame:
    return chips.with_lookup_url(
        chips.distinct_chip_names(workspace.current("spec_sheets"), chip), chip
    )


def page_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: int | None = None,
) -> DataFrame:
    """Return each listed product's page, or nulls if it was never fetched successfully.

    If `before` (epoch seconds) is set, use the latest fetch before that time. With an output directory,
    fetches are selected from the stored page index, so only new files and files with a selected page are read.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    products_df = workspace.current("current_listing").select("product_id", "url")
    fetches_df = workspace.source("detail_pages")
    index_df = (
        refresh_fetch_index(workspace)
        if workspace.is_kept
        else pages.build_fetch_index(fetches_df)
    )
    if before is not None:
        index_df = index_df.filter(
            f"fetched_at < timestampadd(SECOND, {literal(before)}, TIMESTAMP_NTZ '1970-01-01')"
        )
    return pages.look_up_pages(products_df, fetches_df, index_df)


def listing_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest crawl's listing blocks, excluding ads, tablets and blocks without a link."""
    return _get_filtered_blocks(Workspace(spark, data_dir, out_dir), "href")


def canonical_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each valid block's link and its canonical URL under the catalog root."""
    return _get_filtered_blocks(Workspace(spark, data_dir, out_dir), "href", "url")


def clean_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each valid block's raw price text and parsed price."""
    return _get_filtered_blocks(
        Workspace(spark, data_dir, out_dir), "price_text", "price"
    )


def clean_spec_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw and normalized text of every labelled product page row, including duplicates."""
    return _extract_spec_rows(Workspace(spark, data_dir, out_dir))


def normalize_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each distinct raw label with its normalized column name and occurrence count."""
    spec_rows_df = _extract_spec_rows(Workspace(spark, data_dir, out_dir)).filter(
        "label IS NOT NULL"
    )
    return spec_rows_df.groupBy("raw_label", "label").count()


def spec_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the specs to one row per product page and one column per known label."""
    return specs.spec_columns(get_page_sheets(Workspace(spark, data_dir, out_dir)))


def listing_specs_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left join the current listing to its page specs, keeping products without a page."""
    workspace = Workspace(spark, data_dir, out_dir)
    sheets_df = specs.spec_columns(get_page_sheets(workspace))
    return skew_safe_join(workspace.current("current_listing"), sheets_df, "url")


def distinct_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the distinct CPU and GPU names that a refresh needs to look up."""
    workspace = Workspace(spark, data_dir, out_dir)
    sheets_df = workspace.current("spec_sheets")
    cpu_names_df, gpu_names_df = (
        chips.distinct_chip_names(sheets_df, chip).selectExpr(
            f"'{chip.kind}' AS kind", f"{chip.name} AS chip_name"
        )
        for chip in (chips.CPU, chips.GPU)
    )
    return cpu_names_df.unionByName(gpu_names_df)


def cpu_lookup_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the benchmark lookup URL for each CPU name."""
    return _build_lookup_urls(Workspace(spark, data_dir, out_dir), chips.CPU)


def gpu_lookup_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the benchmark lookup URL for each GPU name."""
    return _build_lookup_urls(Workspace(spark, data_dir, out_dir), chips.GPU)


def cpu_benchmark_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each CPU's score from its benchmark page, without saving a table."""
    return _extract_benchmark_scores(
        Workspace(spark, data_dir, out_dir), chips.CPU
    ).select("cpu_name", "measured")


def gpu_benchmark_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each GPU's unadjusted score from its benchmark page."""
    return _extract_benchmark_scores(
        Workspace(spark, data_dir, out_dir), chips.GPU
    ).select("gpu_name", "measured")


def gpu_score_adjust(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each GPU's score before and after the dual-card and desktop adjustments."""
    return _extract_benchmark_scores(
        Workspace(spark, data_dir, out_dir), chips.GPU
    ).drop("lookup_url")


def missing_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the images that still need to be downloaded, without writing a manifest."""
    workspace = Workspace(spark, data_dir, out_dir)
    return images.missing_images(
        workspace.current("current_listing"), workspace.source("image_files")
    )
