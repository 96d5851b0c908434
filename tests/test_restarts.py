"""Tests for jobs that are interrupted before a commit, rerun or run in sequence."""

import shutil
from collections import Counter
from datetime import datetime

import pytest

from shelfrank.plans import buyers, cleaning, crawl, prices, ranking, refresh, storage
from shelfrank.plans.inputs import catalog
from shelfrank.plans.past import ARCHIVE, get_snapshot_table
from shelfrank.sources.schemas import INPUT_SCHEMAS
from shelfrank.sources.workspace import Workspace
from tests import awkward, by_hand
from tests.support import (
    assert_rows,
    assert_table,
    count_table_versions,
    read_table,
    stated,
    stopped_before_commit,
    write_tables,
)

NOON = datetime(2017, 7, 1, 12)


@pytest.fixture
def saved(spark, awkward_tables, tmp_path):
    return lambda name: Workspace(spark, awkward_tables, tmp_path).table(name).read()


def test_listing_refresh_does_not_lose_or_duplicate_snapshots(
    spark, awkward_tables, tmp_path, saved
):
    with stopped_before_commit("current_listing", 1):
        refresh.refresh_listing(spark, awkward_tables, tmp_path)
    for _ in range(2):
        assert_rows(
            refresh.refresh_listing(spark, awkward_tables, tmp_path),
            by_hand.get_latest_listing(awkward_tables),
        )
    assert set(count_table_versions(tmp_path).values()) == {1}
    assert {row.problem for row in saved("listing_problems").collect()} == {
        "no_link",
        "unreadable_price",
    }
    assert ("listing", f"{awkward.CATALOG_URL}3", 0) in saved(
        "missing_result_pages"
    ).collect()

    assert refresh.refresh_listing(
        spark, awkward_tables, tmp_path, max_pages=0
    ).isEmpty()
    archive_df = get_snapshot_table(
        Workspace(spark, awkward_tables, tmp_path), ARCHIVE
    ).read()
    replaced_rows = [
        vars(row).values() for row in read_table(awkward_tables, "current_listing")
    ]
    assert_rows(
        archive_df.select(*INPUT_SCHEMAS["current_listing"].names), replaced_rows
    )


def test_spec_refresh_writes_one_new_version_and_one_backup(
    spark, awkward_tables, tmp_path, saved
):
    with stopped_before_commit("spec_sheets", 2):
        refresh.refresh_specs(spark, awkward_tables, tmp_path)
    for _ in range(2):
        refresh.refresh_specs(spark, awkward_tables, tmp_path)
    table = Workspace(spark, awkward_tables, tmp_path).table("spec_sheets")
    backup, _ = table.versions
    assert_rows(
        table.read_version(backup),
        [vars(row).values() for row in read_table(awkward_tables, "spec_sheets")],
    )
    assert_table(
        saved("image_manifest"), stated(awkward_tables, "image_download_manifest")
    )
    sheets_by_url = by_hand.extract_sheets_by_url(awkward_tables)
    products_without_specs = [
        (row.product_id, row.url)
        for row in read_table(awkward_tables, "current_listing")
        if row.url not in sheets_by_url
    ]
    assert_rows(saved("products_without_specs"), products_without_specs)


def test_initial_rebuild_requires_only_pages_and_resumes_after_interruption(
    spark, awkward_tables, tmp_path
):
    pages_dir = tmp_path / "pages"
    output_dir = tmp_path / "out"
    pages_dir.mkdir()
    for name in ("listing_pages", "detail_pages", "chip_pages"):
        shutil.copy(f"{awkward_tables}/{name}.parquet", pages_dir)
    with stopped_before_commit("gpu_scores", 1):
        ranking.rebuild_ranking_from_pages(spark, pages_dir, output_dir)
    resumed_rows = ranking.rebuild_ranking_from_pages(
        spark, pages_dir, output_dir
    ).collect()
    assert resumed_rows and set(count_table_versions(output_dir).values()) == {1}
    assert_rows(ranking.rank_catalog(spark, pages_dir, output_dir), resumed_rows)


def test_each_refresh_archives_previous_listing(spark, tmp_path):
    fetches = []
    for crawl_ts, price in enumerate([500, 400, 300]):
        html = f"<a aria-label=Next rel=1></a><div class=product id=p1><a class=white href=p1></a><a class=go>{price}€"
        fetches += [
            (len(fetches) + index, "/", "/", page_no, crawl_ts, NOON, html)
            for index, page_no in enumerate([None, 1])
        ]
        tables = write_tables(tmp_path / "pages", listing_pages=fetches)
        refresh.refresh_listing(spark, tables, tmp_path / "out")
    assert_rows(
        prices.historical_min_price(spark, tables, tmp_path / "out"),
        [("p1", 300.0, 400.0, 2)],
    )


def test_merging_redelivered_sheets_leaves_values_unchanged(
    spark, awkward_tables, tmp_path
):
    first_run_rows = (
        refresh.merge_spec_sheets(spark, awkward_tables, tmp_path / "out")
        .drop("merge_action")
        .collect()
    )
    redelivered_tables = write_tables(tmp_path / "again", **awkward.tables())
    assert_rows(
        refresh.merge_spec_sheets(spark, redelivered_tables, tmp_path / "out").drop(
            "merge_action"
        ),
        first_run_rows,
    )
    assert count_table_versions(tmp_path / "out") == {
        "spec_sheets": 3,
        "page_index": 2,
        "page_extracts": 1,
    }


def test_backfill_skips_committed_crawls_and_retries_uncommitted_crawl(
    spark, awkward_tables, tmp_path
):
    with stopped_before_commit("crawl_snapshots", 2):
        storage.backfill_snapshots(spark, awkward_tables, tmp_path, crawls_per_commit=1)
    assert_rows(
        storage.backfill_snapshots(spark, awkward_tables, tmp_path),
        by_hand.snapshots(awkward_tables),
    )
    versions = (
        Workspace(spark, awkward_tables, tmp_path).table("crawl_snapshots").versions
    )
    assert (
        tuple(int(version.label.split("x")[0]) for version in versions)
        == awkward.CRAWL_TIMESTAMPS
    )


def test_merge_min_prices_resumes_and_ingests_appended_rows(
    spark, awkward_tables, tmp_path
):
    observations = awkward.tables()["listing_history"]
    partial_tables = write_tables(
        tmp_path / "partial",
        listing_history=[row for row in observations if row[0] <= 300],
    )
    with stopped_before_commit("monthly_min_prices", 2):
        storage.merge_min_prices(spark, partial_tables, tmp_path / "out")
    storage.merge_min_prices(spark, partial_tables, tmp_path / "out")
    assert_table(
        storage.merge_min_prices(spark, awkward_tables, tmp_path / "out"),
        stated(awkward_tables, "merge_min_prices"),
    )
    version_counts = count_table_versions(tmp_path / "out")
    storage.merge_min_prices(spark, awkward_tables, tmp_path / "out")
    assert count_table_versions(tmp_path / "out") == version_counts

    min_prices_df = catalog(
        Workspace(spark, awkward_tables, tmp_path / "out"), ["product_id", "price_min"]
    )
    assert not any("listing_history" in file for file in min_prices_df.inputFiles())
    assert_table(
        min_prices_df,
        stated(awkward_tables, "historical_min_price").select(min_prices_df.columns),
    )


def test_feature_table_is_reused_until_input_changes(spark, awkward_tables, tmp_path):
    tables = write_tables(tmp_path / "in", **awkward.tables())
    cleaning.clean_catalog(spark, tables, tmp_path / "out")
    features_df = catalog(
        Workspace(spark, tables, tmp_path / "out"),
        ["product_id", "price_min", "cpu_benchmark"],
    )
    assert all("/out/catalog/" in file for file in features_df.inputFiles())
    assert_table(
        ranking.rank_page(spark, tables, tmp_path / "out"),
        stated(awkward_tables, "rank_page"),
    )
    write_tables(tables, cpu_scores=[])
    assert_rows(
        catalog(
            Workspace(spark, tables, tmp_path / "out"), ["cpu_benchmark"]
        ).distinct(),
        [(None,)],
    )


def test_backup_is_imported_once_when_new_files_arrive_before_restart(spark, tmp_path):
    # Synthetic backups; the first contains one malformed record of each kind.
    files = [
        ("listing_1.csv", ",url\np1,a\np2\np3,a,b\n,a\n"),
        ("listing_2.csv", ",url\np1,b\n"),
    ]
    with stopped_before_commit("imported_listings", 1):
        storage.import_listing_backups(
            spark,
            write_tables(tmp_path / "in", backup_files=files[:1]),
            tmp_path / "out",
        )
    for _ in range(2):
        imported_df = storage.import_listing_backups(
            spark, write_tables(tmp_path / "in", backup_files=files), tmp_path / "out"
        )
        assert_rows(imported_df.select("snapshot_ts", "url"), [(1, "a"), (2, "b")])
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantined_records")
    ).select("record", "reason")
    assert_rows(
        quarantined_df,
        [("p2", "too_few_fields"), ("p3,a,b", "too_many_fields"), (",a", "no_id")],
    )


def test_manifest_rerun_lists_only_pending_images(spark, tmp_path):
    listing = [(product, product, "photo", None, 1) for product in ("p1", "p2")]
    for downloaded, pending in [
        ([], [("p1",), ("p2",)]),
        ([("p1.jpg", 0, NOON)], [("p2",)]),
    ]:
        tables = write_tables(
            tmp_path / "in", current_listing=listing, image_files=downloaded
        )
        assert_rows(
            crawl.image_download_manifest(spark, tables, tmp_path / "out").select(
                "product_id"
            ),
            pending,
        )


def test_quality_counts_match_quarantined_records(
    spark, awkward_tables, tmp_path, saved
):
    parse_error_counts = Counter(
        row.field
        for row in cleaning.spec_quality_audit(
            spark, awkward_tables, tmp_path
        ).collect()
    )
    sheets = read_table(awkward_tables, "spec_sheets")
    expected = [
        (
            field,
            len(sheets),
            sum(not (getattr(sheet, field) or "").strip() for sheet in sheets),
            count,
        )
        for field, count in parse_error_counts.items()
    ]
    assert_rows(saved("spec_field_quality"), expected)


def test_every_invalid_setting_is_reported(spark, awkward_tables):
    reasons = [
        "unknown_kind",
        "unknown_feature",
        *["kind_unfit_for_type"] * 2,
        "missing_weight",
        "missing_threshold",
        "missing_terms",
    ]
    expected = [
        (3, rule_id, reason) for rule_id, reason in enumerate(reasons, start=12)
    ]
    expected += [
        (99, 20, "unknown_profile"),
        (4, None, "invalid_pattern"),
        (5, None, "unknown_price_basis"),
    ]
    assert_rows(buyers.settings_audit(spark, awkward_tables), expected)
