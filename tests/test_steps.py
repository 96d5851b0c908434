"""Check individual pipeline steps against the reference output of the jobs they belong to."""

from collections import Counter
from statistics import fmean, stdev

import pyarrow.compute as pc
import pytest

from shelfrank.plans import crawl
from shelfrank.plans.steps import cleaning, extraction, scoring
from shelfrank.plans.steps import tables as table_steps
from tests import by_hand
from tests.support import (
    assert_rows,
    assert_table,
    group_by_key,
    read_table,
    stated,
    compute_reference_rows,
)

HAS_PRICE = pc.field("price").is_valid()

# Maps each reference SQL statement to its steps and their output columns, excluding `product_id`.
STEP_COLUMNS = {
    "sheet_features": {
        cleaning.benchmark_join: "processeur cpu_benchmark puce_graphique_dediee gpu_benchmark",
        cleaning.fill_defaults: "storage type_c material",
        cleaning.cpu_frequency: "frequence cores min_freq max_freq",
        cleaning.per_core_benchmark: "cpu_benchmark cores single_core_benchmark",
        cleaning.leading_quantities: "pdt_max tdp_w memoire_ram ram_gb resolution res_width",
        cleaning.hybrid_drive_flag: "stockage sshd",
        cleaning.hdd_features: "stockage hdd_size hdd_speed",
        cleaning.ssd_capacity: "stockage ssd_size",
        cleaning.screen_diagonal: "taille screen_in",
        cleaning.body_dimensions: "dimensions width depth",
        cleaning.height_range_max: "dimensions height",
        cleaning.screen_geometry: "screen_in screen_size_h screen_size_v",
        cleaning.screen_to_body: "screen_in width depth screen_to_body",
        cleaning.weight_to_kg: "poids weight_kg",
        cleaning.usb_c_features: "usb type_c",
        cleaning.date_parts: "date_sortie day month year",
        cleaning.component_labels: "processeur cpu_label puce_graphique_dediee gpu_label",
    },
    "scaled_rule_points": {
        scoring.rule_linear: (
            "pts_price_min pts_single_core_benchmark pts_cores pts_ram_gb pts_min_freq pts_max_freq pts_tdp_w "
            "pts_weight_kg pts_height pts_screen_to_body"
        ),
        scoring.rule_eased: "pts_gpu_benchmark",
        scoring.rule_step_blend: "pts_ssd_size",
    },
    "fixed_rule_points": {
        scoring.rule_flag_bonus: "pts_hdd_speed pts_sshd",
        scoring.rule_bands: "pts_screen_in pts_res_width",
        scoring.rule_keywords: "pts_material pts_type_c pts_url",
        scoring.rule_category: "pts_brand",
    },
    "score_catalog": {
        scoring.score_total: "total",
        scoring.minmax_score: "total score",
        scoring.rank_by_score: "total score position",
    },
    "rank_catalog": {
        scoring.result_projection: (
            "url score brand model cpu_label gpu_label ram_gb ssd_size screen_in res_width price_min"
        )
    },
    "image_download_manifest": {extraction.missing_images: "image_url file_name"},
    "counted_prices": {table_steps.dedup_last_wins: "snapshot_ts url image_url price"},
    "listed_products": {
        table_steps.snapshot_publish: "snapshot_ts url image_url price"
    },
}


@pytest.mark.parametrize(
    ("statement", "step"),
    [(name, step) for name, steps in STEP_COLUMNS.items() for step in steps],
)
def test_step_columns_match_reference_sql(spark, awkward_tables, statement, step):
    result = step(spark, awkward_tables)
    expected = stated(awkward_tables, statement)
    if statement == "sheet_features":
        expected = expected.filter(pc.field("has_sheet"))
    assert sorted(result.columns) == sorted(
        ["product_id", *STEP_COLUMNS[statement][step].split()]
    )
    assert_table(result, expected.select(result.columns))


@pytest.mark.parametrize(
    ("step", "columns", "condition"),
    [
        (scoring.available_products, "price price_min list_price", HAS_PRICE),
        (
            scoring.filter_threshold,
            "cpu_benchmark res_width",
            (pc.field("cpu_benchmark") > 3000) & (pc.field("res_width") >= 1920),
        ),
        (
            scoring.filter_range,
            "screen_in",
            (pc.field("screen_in") >= 13.3) & (pc.field("screen_in") <= 15.6),
        ),
        (
            scoring.filter_text,
            "type_c",
            pc.match_substring(pc.field("type_c"), "Thunderbolt"),
        ),
        (
            scoring.filter_category,
            "brand",
            pc.field("brand").is_null() | (pc.field("brand") != "Dell"),
        ),
    ],
)
def test_filter_steps(spark, awkward_tables, step, columns, condition):
    expected = stated(awkward_tables, "clean_catalog").filter(HAS_PRICE & condition)
    assert_table(
        step(spark, awkward_tables), expected.select(["product_id", *columns.split()])
    )


@pytest.mark.parametrize("step", [scoring.apply_rules, scoring.score_breakdown_join])
def test_step_returns_points_for_all_rules(spark, awkward_tables, step):
    result = step(spark, awkward_tables)
    for statement in ("scaled_rule_points", "fixed_rule_points"):
        expected = stated(awkward_tables, statement)
        assert_table(result.select(*expected.column_names), expected)


def test_zscores_have_zero_mean_and_unit_stddev(spark, awkward_tables):
    _, *columns = zip(*scoring.zscore(spark, awkward_tables).collect())
    assert len(columns) == 12
    for non_null_values in (
        [value for value in column if value is not None] for column in columns
    ):
        assert (fmean(non_null_values), stdev(non_null_values)) == pytest.approx(
            (0, 1), abs=1e-9
        )


def test_listing_steps(spark, awkward_tables):
    assert_rows(
        crawl.page_count(spark, awkward_tables),
        [
            (*key, count)
            for key, count in by_hand.get_page_counts(awkward_tables).items()
        ],
    )
    pages = by_hand.read_result_pages(awkward_tables)
    latest_crawl_ts = by_hand.get_latest_crawl_ts(awkward_tables)
    valid_rows = [
        ((*key[1:], position, product), href, url, price_text, price)
        for key in by_hand.get_expected_pages(awkward_tables)
        if key[0] == latest_crawl_ts and key in pages
        for (position, product, href, _, price_text, _), (_, url, _, price) in zip(
            (block for block in by_hand.blocks(pages[key].html) if block[-1] == "kept"),
            by_hand.products(pages[key]),
        )
    ]
    assert_rows(
        extraction.listing_filter(spark, awkward_tables),
        [(*row[0], row[1]) for row in valid_rows],
    )
    assert_rows(
        extraction.canonical_urls(spark, awkward_tables),
        [(*row[0], *row[1:3]) for row in valid_rows],
    )
    assert_rows(
        extraction.clean_prices(spark, awkward_tables),
        [(*row[0], *row[3:]) for row in valid_rows],
    )


def test_spec_steps(spark, awkward_tables):
    sheets = by_hand.extract_sheets_by_url(awkward_tables)
    listing = read_table(awkward_tables, "current_listing")
    pages = {
        url: (fetch.fetch_id, fetch.html)
        for url, fetch in by_hand.read_pages_by_url(
            awkward_tables, "detail_pages"
        ).items()
    }
    expected_lookups = [
        (row.url, row.product_id, *pages.get(row.url, (None, None))) for row in listing
    ]
    assert_rows(extraction.page_lookup(spark, awkward_tables), expected_lookups)
    assert_rows(
        extraction.spec_pivot(spark, awkward_tables),
        [(url, *by_hand.get_spec_values(sheet)) for url, sheet in sheets.items()],
    )
    joined_df = extraction.listing_specs_join(spark, awkward_tables).drop(
        "url", "image_url", "snapshot_ts"
    )
    assert_rows(
        joined_df,
        [
            (
                row.product_id,
                row.price,
                *by_hand.get_spec_values(sheets.get(row.url, {})),
            )
            for row in listing
        ],
    )

    rows = [
        row
        for row in sorted(extraction.clean_spec_text(spark, awkward_tables).collect())
        if row.label is not None
    ]
    assert {(row.url, row.label): row.value for row in rows} == {
        (url, label): value
        for url, sheet in sheets.items()
        for label, value in sheet.items()
    }
    label_counts = Counter((row.raw_label, row.label) for row in rows)
    assert label_counts["PDT (max.)", "pdt_max"] > 0
    assert_rows(
        extraction.normalize_columns(spark, awkward_tables),
        [(*label_pair, count) for label_pair, count in label_counts.items()],
    )


def test_cpu_and_gpu_steps(spark, awkward_tables):
    sheets = read_table(awkward_tables, "spec_sheets")
    cpu_rows = list(
        by_hand.cpu_scores(awkward_tables, [sheet.processeur for sheet in sheets])
    )
    gpu_rows = list(
        by_hand.gpu_scores(
            awkward_tables, [sheet.puce_graphique_dediee for sheet in sheets]
        )
    )
    components = [("cpu", row[0]) for row in cpu_rows] + [
        ("gpu", row[0]) for row in gpu_rows
    ]
    assert_rows(extraction.distinct_components(spark, awkward_tables), components)
    assert_rows(
        extraction.cpu_lookup_keys(spark, awkward_tables), [row[:2] for row in cpu_rows]
    )
    assert_rows(
        extraction.gpu_lookup_keys(spark, awkward_tables), [row[:2] for row in gpu_rows]
    )
    assert_rows(
        extraction.cpu_benchmark_extract(spark, awkward_tables),
        [row[::2] for row in cpu_rows],
    )
    adjusted_scores = extraction.gpu_score_adjust(spark, awkward_tables).collect()
    assert {row[1:] for row in adjusted_scores} == {
        (0, 0),
        (650, 650),
        (4445, 4445),
        (4445, 4000),
        (10001, 10801),
    }
    assert_rows(
        extraction.gpu_benchmark_extract(spark, awkward_tables),
        [row[:2] for row in adjusted_scores],
    )


def test_table_steps(spark, awkward_tables):
    listing = read_table(awkward_tables, "current_listing")
    price_history = compute_reference_rows(awkward_tables, "counted_prices")
    expected_csv_rows = [
        (row.product_id, row.url, row.image_url or None, row.price, row.snapshot_ts)
        for row in listing
    ]
    assert_rows(table_steps.csv_sink(spark, awkward_tables), expected_csv_rows)
    assert_rows(
        table_steps.snapshot_scan(spark, awkward_tables),
        [(100, 1, 6, 3), (200, 1, 4, 1), (300, 1, 3, 1)],
    )
    widened_rows = [
        (*vars(sheet).values(), None)
        for sheet in read_table(awkward_tables, "spec_sheets")
    ]
    assert_rows(table_steps.widen_schema(spark, awkward_tables), widened_rows)

    history_by_product = group_by_key(price_history, lambda row: row.product_id)
    joined_rows = [
        (
            row.product_id,
            row.price,
            history_row and history_row.snapshot_ts,
            history_row and history_row.price,
        )
        for row in listing
        for history_row in history_by_product[row.product_id] or [None]
    ]
    assert_rows(table_steps.price_history_join(spark, awkward_tables), joined_rows)
    latest_by_product = {
        row.product_id: row
        for row in sorted(price_history + listing, key=lambda row: row.snapshot_ts)
    }
    union_df = table_steps.union_batches(spark, awkward_tables).select(
        "product_id", "price", "seen_id"
    )
    assert_rows(
        union_df,
        [
            (product, row.price, getattr(row, "seen_id", None))
            for product, row in latest_by_product.items()
        ],
    )
