"""Periodic jobs that rebuild the saved tables from fetched pages.

Each job labels its table with a fingerprint of its inputs and writes it last, after any side outputs. Reruns
on the same inputs are therefore idempotent: they resume an interrupted run and leave a completed one unchanged.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.operators import chips, images, listings, specs
from shelfrank.operators.history import with_lowest_price
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.release import gated_release
from shelfrank.plans import wide_specs
from shelfrank.plans.extracts import get_page_sheets
from shelfrank.plans.inputs import SPEC_INPUTS, get_latest_crawl
from shelfrank.plans.lows import get_archived_lows
from shelfrank.plans.past import ARCHIVE, HISTORY_INPUTS, get_snapshot_table
from shelfrank.session import run_in_parallel, checkpoint_reliably
from shelfrank.sources.schemas import INPUT_SCHEMAS, SNAPSHOT_SCHEMA, SPEC_LABELS
from shelfrank.sources.workspace import Workspace

_PRICED_LISTING_COLUMNS = ["product_id", "url", "image_url", "price", "price_min"]


def _archive_listing(workspace: Workspace, crawl_ts: int | None) -> None:
    """Archive the listing that is about to be replaced, unless it is an earlier version of the same crawl."""
    if workspace.is_saved("current_listing"):
        replaced_df = workspace.current("current_listing").filter(
            f"snapshot_ts IS DISTINCT FROM {literal(crawl_ts)}"
        )
    elif workspace.has_source("current_listing"):
        replaced_df = workspace.source("current_listing")
    else:
        return
    archive_table = get_snapshot_table(workspace, ARCHIVE)
    archive_table.save_once(
        workspace.stamp("current_listing"),
        lambda: replaced_df.select(*SNAPSHOT_SCHEMA.names),
    )


def _get_latest_snapshot_ts(listing_df: DataFrame) -> int | None:
    return listing_df.selectExpr("max(snapshot_ts)").first()[0]


def read_previous_listing(workspace: Workspace) -> DataFrame:
    """Read the listing that preceded the latest published crawl, or an empty DataFrame if there was none.

    Returns the full listing, whereas the archive omits rows from catalogs blocked by the release gate.
    """
    table = workspace.table("current_listing")
    if previous_versions := table.versions[:-1]:
        crawl_ts = _get_latest_snapshot_ts(workspace.current("current_listing"))
        for version in reversed(previous_versions):
            listing_df = table.read_version(version, INPUT_SCHEMAS["current_listing"])
            if _get_latest_snapshot_ts(listing_df) not in (None, crawl_ts):
                return listing_df
    return workspace.source("current_listing", optional=True)


def publish_listing(workspace: Workspace, max_pages: int | None = None) -> DataFrame:
    """Run the `refresh_listing` logic as a stage of a larger job."""
    table = workspace.table("current_listing")
    fingerprint = workspace.stamp("listing_pages", settings=max_pages)
    if table.is_at(fingerprint):
        return table.read()
    workspace.check("listing_pages", "current_listing")
    crawl_ts, fetches_df = get_latest_crawl(workspace)
    parsed_df = listings.parse_crawled_pages(fetches_df)
    page_counts_df = listings.page_counts(parsed_df, max_pages)
    blocks_df = listings.listed_blocks(parsed_df, page_counts_df)
    run_in_parallel(
        workspace.spark,
        partial(_archive_listing, workspace, crawl_ts),
        partial(
            workspace.refresh,
            "listing_problems",
            fingerprint,
            lambda: listings.find_malformed_blocks(blocks_df),
        ),
        partial(
            workspace.refresh,
            "missing_result_pages",
            fingerprint,
            lambda: listings.missing_pages(fetches_df, parsed_df, page_counts_df),
        ),
    )
    return table.save(
        listings.build_snapshots(blocks_df).selectExpr(
            *INPUT_SCHEMAS["current_listing"].names
        ),
        fingerprint,
    )


def _build_gate_label(workspace: Workspace) -> str:
    return workspace.stamp("listing_pages", settings="gated")


def _publish_complete_catalogs(workspace: Workspace) -> DataFrame:
    """Publish the fully crawled catalogs and return the release gate report."""
    table = workspace.table("current_listing")
    fingerprint = _build_gate_label(workspace)
    if table.is_at(fingerprint):
        return workspace.table("release_verdicts").read()
    workspace.check("listing_pages", "current_listing")
    old_listing_df = (
        workspace.current("current_listing")
        if table.versions
        else workspace.source("current_listing", optional=True)
    )
    release = gated_release(workspace.source("listing_pages"), old_listing_df)
    new_listing_df = checkpoint_reliably(release.listing)
    replaced_df = old_listing_df.join(
        new_listing_df, ["product_id", "snapshot_ts"], "left_anti"
    ).select(SNAPSHOT_SCHEMA.names)
    get_snapshot_table(workspace, ARCHIVE).save_once(
        workspace.stamp("current_listing", settings=fingerprint), lambda: replaced_df
    )
    report_df = workspace.save(
        "release_verdicts", release.report, fingerprint, holding_pages=release.missing
    )
    table.save(new_listing_df, fingerprint)
    return report_df


def publish_listing_with_optional_gate(workspace: Workspace, gated: bool) -> DataFrame:
    """Publish the listing, using the release gate if `gated` is set or the gate already ran on the same pages."""
    if gated or workspace.table("current_listing").is_at(_build_gate_label(workspace)):
        _publish_complete_catalogs(workspace)
        return workspace.current("current_listing")
    return publish_listing(workspace)


def publish_specs(workspace: Workspace) -> DataFrame:
    """Run the `refresh_specs` logic as a stage of a larger job."""
    workspace.check(*SPEC_INPUTS)
    fingerprint = workspace.stamp(*SPEC_INPUTS)

    def build_spec_sheets() -> DataFrame:
        listing_df = workspace.current("current_listing")
        sheets_df = checkpoint_reliably(get_page_sheets(workspace, listing_df))
        missing_specs_df = listing_df.join(sheets_df, "url", "left_anti").selectExpr(
            "product_id", "url"
        )
        manifest_df = images.missing_images(
            listing_df, workspace.source("image_files", optional=True)
        )
        run_in_parallel(
            workspace.spark,
            partial(
                workspace.refresh,
                "products_without_specs",
                fingerprint,
                lambda: missing_specs_df,
            ),
            partial(
                workspace.refresh, "image_manifest", fingerprint, lambda: manifest_df
            ),
        )
        products_df = with_lowest_price(listing_df, get_archived_lows(workspace)).join(
            sheets_df, "url", "left"
        )
        return specs.spec_columns(
            products_df.selectExpr(*_PRICED_LISTING_COLUMNS, "specs")
        )

    return workspace.refresh("spec_sheets", fingerprint, build_spec_sheets)


def publish_chip_scores(
    workspace: Workspace, chip: chips.Chip, site: str = chips.BENCHMARK_SITE
) -> DataFrame:
    """Run the `refresh_cpu_scores` or `refresh_gpu_scores` logic as a stage of a larger job."""

    def build_scores() -> DataFrame:
        sheets_df = workspace.current("spec_sheets")
        fetches_df = workspace.source("chip_pages")
        return chips.extract_benchmark_scores(sheets_df, fetches_df, chip, site).drop(
            "measured"
        )

    workspace.check("spec_sheets", "chip_pages")
    return workspace.refresh(
        chip.table,
        workspace.stamp("spec_sheets", "chip_pages", settings=site),
        build_scores,
    )


def publish_all(workspace: Workspace) -> None:
    """Rebuild the listing, then the specs, then both score tables, skipping stages that are up to date."""
    publish_listing(workspace)
    publish_specs(workspace)
    run_in_parallel(
        workspace.spark,
        *(
            partial(publish_chip_scores, workspace, chip)
            for chip in (chips.CPU, chips.GPU)
        ),
    )


def refresh_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Publish the latest crawl as the current listing and archive the one it replaces.

    Also writes the product blocks with a missing link or unparseable price, and the pages still to fetch.
    `max_pages` limits the number of pages read per catalog, for trial runs.
    """
    return publish_listing(Workspace(spark, data_dir, out_dir), max_pages)


def crawl_release_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each catalog's latest complete crawl, so that a failed page fetch never delists a product.

    Catalogs with no complete crawl keep their existing rows and snapshot timestamps. Replaced rows are
    archived. Returns the gate result per crawl and catalog, and also writes the missing pages that block
    publication. Once those pages are fetched, a rerun publishes the blocked catalogs.
    """
    return _publish_complete_catalogs(Workspace(spark, data_dir, out_dir))


def refresh_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the wide spec table for the current listing, with each product's lowest archived price.

    Also writes the products with no extracted specs and a manifest of images to download. With an output
    directory, parsing is incremental: page content seen by an earlier run is skipped.
    """
    return publish_specs(Workspace(spark, data_dir, out_dir))


def refresh_cpu_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = chips.BENCHMARK_SITE,
) -> DataFrame:
    """Rebuild the CPU score table, with one benchmark lookup per distinct processor name."""
    return publish_chip_scores(Workspace(spark, data_dir, out_dir), chips.CPU, site)


def refresh_gpu_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = chips.BENCHMARK_SITE,
) -> DataFrame:
    """Rebuild the GPU score table, adjusting for dual GPUs and for benchmarks of desktop variants."""
    return publish_chip_scores(Workspace(spark, data_dir, out_dir), chips.GPU, site)


def _join_listing_specs(workspace: Workspace, how: str) -> DataFrame:
    listing_df = workspace.current("current_listing")
    return skew_safe_join(
        listing_df, get_page_sheets(workspace, listing_df), "url", how
    )


def merge_spec_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly extracted spec sheets into the saved table, adding a `garantie` column.

    Unlike `refresh_specs`, this retains delisted products and keeps the existing sheet when a page fails.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def build_merged_sheets() -> DataFrame:
        existing_df = (
            workspace.table("spec_sheets")
            .read()
            .drop("merge_action", *_PRICED_LISTING_COLUMNS[1:])
        )
        updates_df = _join_listing_specs(workspace, "inner").select(
            "product_id", "specs"
        )
        return specs.upsert_sheets(
            existing_df,
            specs.spec_columns(updates_df, {**SPEC_LABELS, "garantie": "garantie"}),
        )

    workspace.check("current_listing", "detail_pages")
    return workspace.refresh(
        "spec_sheets",
        workspace.stamp("current_listing", "detail_pages"),
        build_merged_sheets,
    )


def wide_spec_table(workspace: Workspace) -> DataFrame:
    """Return the listing with one column per distinct spec label, refreshing the table if it is stale."""
    fingerprint = workspace.stamp("current_listing", "detail_pages")
    if not wide_specs.is_published(workspace, fingerprint):
        workspace.check("current_listing", "detail_pages")
        wide_specs.publish_wide_specs(
            workspace, _join_listing_specs(workspace, "left"), fingerprint
        )
    return wide_specs.read_wide_specs(workspace)


def widen_spec_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the listing with one column per distinct spec label, and profile those columns.

    A rerun writes only the sheets that changed, even if they introduce a new label.
    """
    wide_df = wide_spec_table(Workspace(spark, data_dir, out_dir))
    return specs.column_profile(
        wide_df, wide_df.columns[len(INPUT_SCHEMAS["current_listing"]) :]
    )


def spec_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the spec values that the site has added, changed or removed since the sheets were saved."""
    workspace = Workspace(spark, data_dir, out_dir)
    return specs.changed_values(
        workspace.current("spec_sheets"), _join_listing_specs(workspace, "inner")
    )
