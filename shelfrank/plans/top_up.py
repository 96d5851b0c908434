"""Incremental job that enriches newly listed products between weekly refreshes, without recomputing stored data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import chips, specs
from shelfrank.operators.chips import CPU, GPU, Chip
from shelfrank.operators.joins import skew_safe_join
from shelfrank.plans.extracts import extract_sheets_incrementally
from shelfrank.plans.inputs import CATALOG_INPUTS, build_scored_catalog
from shelfrank.plans.refresh import publish_listing_with_optional_gate
from shelfrank.preferences import DEFAULT_PREFERENCES, Preferences
from shelfrank.session import (
    run_in_parallel,
    checkpoint_reliably,
    materialize_as_parquet,
)
from shelfrank.sources.saved import Version
from shelfrank.sources.schemas import SPEC_LABELS
from shelfrank.sources.workspace import BACKUP_LABEL, Workspace

_TOP_UP_LABEL = "topup"
_HAS_SPECS = f"coalesce({', '.join(SPEC_LABELS)}) IS NOT NULL"


def _get_refresh_versions(workspace: Workspace, table_name: str) -> list[Version]:
    """Return the table versions built by other jobs, excluding top-ups and backups."""
    return [
        version
        for version in workspace.table(table_name).versions
        if not version.label.startswith((_TOP_UP_LABEL, BACKUP_LABEL))
    ]


def _read_table_before_run(
    workspace: Workspace, table_name: str, label: str
) -> DataFrame:
    """Read a table as it was before the run with this label, so that reruns and restarts are idempotent."""
    table = workspace.table(table_name)
    prior_versions = table.versions[:-1] if table.is_at(label) else table.versions
    return (
        table.read_version(prior_versions[-1])
        if prior_versions
        else workspace.source(table_name, optional=True)
    )


def _top_up_sheets(
    workspace: Workspace, listing_df: DataFrame, label: str
) -> DataFrame:
    """Upsert missing spec sheets and return each listed product's `url`, `sheet_source` and chip names."""
    stored_df = _read_table_before_run(workspace, "spec_sheets", label)
    products = listing_df.select("product_id", "url")
    missing_specs_df = checkpoint_reliably(
        products.join(stored_df.filter(_HAS_SPECS), "product_id", "left_anti")
    )
    extracted_df = skew_safe_join(
        missing_specs_df,
        extract_sheets_incrementally(workspace, missing_specs_df),
        "url",
        "inner",
    ).drop("url")
    new_sheets_df = materialize_as_parquet(
        specs.spec_columns(extracted_df).filter(_HAS_SPECS)
    )
    updates_df = new_sheets_df.join(stored_df.drop(*SPEC_LABELS), "product_id", "left")
    merge_sheets = partial(
        stored_df.join(new_sheets_df, "product_id", "left_anti").unionByName, updates_df
    )
    sheets_df = workspace.refresh("spec_sheets", label, merge_sheets).select(
        "product_id", *SPEC_LABELS
    )
    source_expr = f"CASE WHEN is_fresh THEN 'page' WHEN {_HAS_SPECS} THEN 'stored' ELSE 'none' END AS sheet_source"
    return checkpoint_reliably(
        products.join(sheets_df, "product_id", "left")
        .join(
            new_sheets_df.selectExpr("product_id", "TRUE AS is_fresh"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id", "url", source_expr, CPU.sheet_column, GPU.sheet_column
        )
    )


def _top_up_scores(
    workspace: Workspace, products: DataFrame, chip: Chip, site: str, label: str
) -> DataFrame:
    """Upsert chip scores that are missing or 0, and return all scores by name with a `looked_up_<kind>` flag."""
    stored_df = _read_table_before_run(workspace, chip.table, label)
    chip_names_df = chips.distinct_chip_names(
        products.filter(f"{chip.sheet_column} IS NOT NULL"), chip
    )
    unscored_df = materialize_as_parquet(
        chip_names_df.join(
            stored_df.filter(f"{chip.score} <> 0"), chip.name, "left_anti"
        )
    )
    urls_df = chips.with_lookup_url(unscored_df, chip, site).selectExpr(
        "lookup_url AS url"
    )
    fetches_df = workspace.source("chip_pages").join(urls_df, "url", "left_semi")
    new_scores_df = chips.extract_benchmark_scores(
        unscored_df.toDF(chip.sheet_column), fetches_df, chip, site
    ).select(stored_df.columns)
    scores_df = workspace.refresh(
        chip.table,
        label,
        partial(stored_df.join(unscored_df, chip.name, "anti").union, new_scores_df),
    )
    flagged_df = scores_df.join(
        unscored_df.selectExpr("*", f"1 AS looked_up_{chip.kind}"), chip.name, "left"
    )
    columns = (
        f"{chip.name} AS {chip.sheet_column}",
        chip.score,
        f"looked_up_{chip.kind}",
    )
    return materialize_as_parquet(flagged_df.selectExpr(*columns))


def _find_pages_to_fetch(
    enriched_df: DataFrame, chip_pages: DataFrame, site: str
) -> DataFrame:
    """Return the `kind` and `url` of the pages needed to fill in missing spec sheets and chip scores."""
    product_pages_df = (
        enriched_df.filter("sheet_source = 'none'")
        .selectExpr("'detail' AS kind", "url")
        .distinct()
    )
    unscored_chip_exprs = (
        f"IF({chip.score} = 0, {chip.sheet_column}, NULL) AS {chip.sheet_column}"
        for chip in (CPU, GPU)
    )
    benchmark_pages_df = chips.missing_benchmark_pages(
        enriched_df.selectExpr(*unscored_chip_exprs), chip_pages, site
    )
    return product_pages_df.union(benchmark_pages_df.select(product_pages_df.columns))


def top_up_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    site: str = chips.BENCHMARK_SITE,
    gated: bool = False,
) -> DataFrame:
    """Publish the latest listing, fill in only its missing spec sheets and chip scores, and score it.

    Stored sheets with at least one spec and stored non-zero scores are kept, even if newer pages differ.
    Writes each product's `sheet_source`, chip lookup count (`looked_up`) and score, along with the product
    and benchmark pages still to be fetched. If `gated` is set, publishes the same way as `crawl_release_gate`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check(*CATALOG_INPUTS, "detail_pages", "chip_pages")
    listing_df = publish_listing_with_optional_gate(workspace, gated)
    refresh_versions = [
        _get_refresh_versions(workspace, name)
        for name in ("spec_sheets", CPU.table, GPU.table)
    ]
    label = _TOP_UP_LABEL + workspace.stamp(
        "current_listing",
        "detail_pages",
        "chip_pages",
        settings=(site, refresh_versions),
    )
    products = _top_up_sheets(workspace, listing_df, label)
    lookup_tasks = (
        partial(_top_up_scores, workspace, products, chip, site, label)
        for chip in (CPU, GPU)
    )
    cpu_scores_df, gpu_scores_df = run_in_parallel(spark, *lookup_tasks)
    enriched_df = products.join(cpu_scores_df, CPU.sheet_column, "left").join(
        gpu_scores_df, GPU.sheet_column, "left"
    )
    scores_df = build_scored_catalog(workspace, preferences).select(
        "product_id", "total", "score"
    )
    lookup_count_expr = (
        "coalesce(looked_up_cpu, 0) + coalesce(looked_up_gpu, 0) AS looked_up"
    )
    columns = (
        "product_id",
        "sheet_source",
        CPU.score,
        GPU.score,
        lookup_count_expr,
        "total",
        "score",
    )
    return workspace.save(
        "topped_up_catalog",
        enriched_df.join(scores_df, "product_id", "left").selectExpr(*columns),
        top_up_frontier=_find_pages_to_fetch(
            enriched_df, workspace.source("chip_pages"), site
        ),
    )
