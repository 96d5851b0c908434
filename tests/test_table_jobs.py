"""Brute-force checks for jobs whose exact results are hard to express in plain SQL."""

import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from statistics import fmean, stdev

import numpy as np
import pytest

from shelfrank.operators.clipping import clipped_moments
from shelfrank.operators.components import connected_components
from shelfrank.operators.duplicates import near_duplicates
from shelfrank.operators.families import product_families
from shelfrank.operators.neighbors import nearest_neighbors
from shelfrank.plans import cleaning, market, prices, storage
from shelfrank.sources.schemas import (
    DOUBLE,
    LONG,
    SPEC_LABELS,
    TEXT,
    schema,
    create_small_dataframe,
)
from tests import by_hand
from tests.support import assert_rows, group_by_key, read_table, compute_reference_rows


def test_import_listing_backups(spark, tables):
    assert_rows(
        storage.import_listing_backups(spark, tables), by_hand.parse_backup_rows(tables)
    )


def test_export_specs_csv_round_trips(spark, tables):
    expected = [
        [value or None for value in vars(sheet).values()]
        for sheet in read_table(tables, "spec_sheets")
    ]
    assert_rows(storage.export_specs_csv(spark, tables), expected)


def _render_expected_card(product):
    def format_fixed_point(value):
        digits = format(Decimal(repr(value)), "f")
        return digits if "." in digits else f"{digits}.0"

    def round_to_one_decimal(value):
        return Decimal(repr(value)).quantize(Decimal("0.1"), ROUND_HALF_UP)

    formatters = {
        "screen_in": format_fixed_point,
        "price": format_fixed_point,
        "price_min": format_fixed_point,
        "min_freq": round_to_one_decimal,
        "max_freq": round_to_one_decimal,
    }
    formatters |= {"cores": int, "ram_gb": int}
    formatted_fields = {
        name: formatters.get(name, str)(value)
        for name, value in vars(product).items()
        if value is not None
    }
    templates = [
        "{product_id}",
        "{brand} {model}",
        'Écran de {screen_in}" {panel}'
        + (" (anti-reflets)" if product.anti_glare == "oui" else ""),
        "Résolution {resolution}",
        "Processeur {cpu_label} ({cores} x {min_freq} à {max_freq} GHz) - ({cpu_benchmark})",
        "Carte graphique: {gpu_label} - ({gpu_benchmark})",
        "Ram: {ram_gb} Go",
        "{storage}",
        "{price} € (min {price_min} €)",
        "{url}",
        "{image_url}",
    ]
    return [
        (
            template.format(**formatted_fields)
            if set(re.findall(r"{(\w+)}", template)) <= formatted_fields.keys()
            else None
        )
        for template in templates
    ]


def test_product_summary(spark, tables):
    assert_rows(
        cleaning.product_summary(spark, tables),
        map(_render_expected_card, compute_reference_rows(tables, "clean_catalog")),
    )


def _compute_reference_families(rows):
    family_by_product = {row.product_id: {row.product_id} for row in rows}
    for column in ("url", "image_url"):
        for url, listings in group_by_key(
            rows, lambda row, column=column: getattr(row, column)
        ).items():
            if url:
                merged_family = set().union(
                    *(
                        family_by_product[product]
                        for product in {listing.product_id for listing in listings}
                    )
                )
                family_by_product.update(dict.fromkeys(merged_family, merged_family))
    priced_rows_by_product = group_by_key(
        (row for row in rows if row.price and row.price > 0), lambda row: row.product_id
    )
    min_prices = {
        product: min(row.price for row in group)
        for product, group in priced_rows_by_product.items()
    }
    return [
        (
            product,
            min(family),
            len(family),
            min(
                (min_prices[member] for member in family if member in min_prices),
                default=None,
            ),
        )
        for product, family in family_by_product.items()
    ]


def test_product_families(spark, tables):
    rows = read_table(tables, "listing_history") + read_table(tables, "current_listing")
    assert_rows(
        market.product_families(spark, tables), _compute_reference_families(rows)
    )


def test_product_families_handles_chain_and_star_graphs_without_broadcast(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr("shelfrank.operators.joins.MAX_BROADCAST_ROWS", 0)
    chain_rows = [
        (f"c{index:03}", f"page{index // 2}", f"photo{(index + 1) // 2}", 1.0 + index)
        for index in range(60)
    ]
    star_rows = [
        (f"h{index}", f"own{index}", "placeholder", None) for index in range(30)
    ]
    listings_df = create_small_dataframe(
        spark,
        [*chain_rows, *star_rows, ("alone", "photo3", "", 0.0)],
        schema(product_id=TEXT, url=TEXT, image_url=TEXT, price=DOUBLE),
    )
    assert_rows(
        product_families(listings_df),
        _compute_reference_families(listings_df.collect()),
    )


def test_long_chain_forms_one_connected_component(spark):
    roots_df = connected_components(
        spark.range(30_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert roots_df.selectExpr("count(*)", "count(DISTINCT root)").first() == (
        30_001,
        1,
    )


def _compute_reference_sigma_clipping(tables):
    priced_rows = [
        row
        for row in compute_reference_rows(tables, "counted_prices")
        if row.price is not None
    ]
    for snapshot_ts, rows in group_by_key(
        priced_rows, lambda row: row.snapshot_ts
    ).items():
        inliers, iterations = [row.price for row in rows], 0
        while len(inliers) > 1:
            mean, sigma = fmean(inliers), stdev(inliers)
            next_inliers = [
                price for price in inliers if abs(price - mean) <= 3 * sigma
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        yield snapshot_ts, len(inliers), len(rows) - len(inliers), iterations, fmean(
            inliers
        ), (stdev(inliers) if len(inliers) > 1 else None)


def test_clipped_price_scaling(spark, tables):
    assert_rows(
        prices.clipped_price_scaling(spark, tables),
        _compute_reference_sigma_clipping(tables),
    )


def test_sigma_clipping_keeps_boundary_and_constant_prices(spark, spread_out):
    boundary_prices = [899.99] * 17 + [799.99, 999.99]
    snapshots = [boundary_prices, [*boundary_prices, 0.01, 99_999.9], [0.1] * 7, [5.0]]
    rows = [
        (snapshot_ts, price)
        for snapshot_ts, snapshot_prices in enumerate(snapshots)
        for price in snapshot_prices
    ]
    actual = sorted(
        clipped_moments(
            create_small_dataframe(spark, rows, schema(snapshot_ts=LONG, price=DOUBLE))
        ).collect()
    )
    assert_rows(
        actual[:2], [(0, 19, 0, 0, 899.99, 100 / 3), (1, 19, 2, 2, 899.99, 100 / 3)]
    )
    assert actual[2:] == [(2, 7, 0, 0, 0.1, 0.0), (3, 1, 0, 0, 5.0, None)]


def _find_near_duplicates(sheets):
    spec_sets = {
        sheet.product_id: {
            (column, text)
            for column in SPEC_LABELS
            if (text := (getattr(sheet, column) or "").strip().lower())
        }
        for sheet in sheets
    }
    for a, b in combinations(
        sorted(product for product in spec_sets if len(spec_sets[product]) >= 12), 2
    ):
        intersection_size = len(spec_sets[a] & spec_sets[b])
        if 5 * intersection_size >= 4 * (
            union_size := len(spec_sets[a]) + len(spec_sets[b]) - intersection_size
        ):
            yield a, b, intersection_size / union_size


def test_near_duplicate_sheets(spark, tables):
    assert_rows(
        market.near_duplicate_sheets(spark, tables),
        _find_near_duplicates(read_table(tables, "spec_sheets")),
    )


@pytest.mark.parametrize("direct_limit", [1, 12])
def test_near_duplicates_with_large_buckets_and_many_exact_duplicates(
    spark, spread_out, direct_limit
):
    rng = np.random.default_rng(1)
    variants = [
        rng.choice(["a", "b", None], len(SPEC_LABELS), p=[0.87, 0.05, 0.08]).tolist()
        for _ in range(70)
    ]
    rows = [
        (f"p{index}", *values)
        for index, values in enumerate(variants + [["a"] * len(SPEC_LABELS)] * 260)
    ]
    sheets_df = create_small_dataframe(
        spark, rows, schema(product_id=TEXT, **dict.fromkeys(SPEC_LABELS, TEXT))
    )
    assert_rows(
        near_duplicates(sheets_df, direct_limit),
        _find_near_duplicates(sheets_df.collect()),
    )


def _assert_nearest_neighbours(result, vectors, k):
    """Assert that each product lists its `k` nearest neighbours, excluding itself, with the correct distances."""
    neighbors_by_product = group_by_key(result.collect(), lambda row: row.product_id)
    assert set(neighbors_by_product) == (set(vectors) if len(vectors) > 1 else set())
    if not neighbors_by_product:
        return
    index_by_product = {product: index for index, product in enumerate(vectors)}
    points = np.array(list(vectors.values()), dtype=float)
    points /= np.where(np.ptp(points, axis=0) > 0, points.std(axis=0, ddof=1), 1)
    for product, rows in neighbors_by_product.items():
        rows.sort(key=lambda row: row.place)
        distances = np.linalg.norm(points - points[index_by_product[product]], axis=1)
        assert [row.place for row in rows] == list(range(1, min(k + 1, len(vectors))))
        assert len({row.neighbor_id for row in rows} - {product}) == len(rows)
        for expected_distances in (
            [distances[index_by_product[row.neighbor_id]] for row in rows],
            np.sort(distances)[1 : k + 1],
        ):
            np.testing.assert_allclose(
                [row.distance for row in rows], expected_distances, rtol=0, atol=1e-9
            )


def test_similar_products(spark, tables):
    vectors = {
        row.product_id: [getattr(row, name) for name in market.SIMILARITY_FEATURES]
        for row in compute_reference_rows(tables, "clean_catalog")
    }
    complete_vectors = {
        product: vector for product, vector in vectors.items() if None not in vector
    }
    _assert_nearest_neighbours(
        market.similar_products(spark, tables), complete_vectors, 5
    )


@pytest.mark.parametrize(("products", "cell_size"), [(3, 512), (450, 4)])
def test_nearest_neighbors_across_cells_with_ties_and_duplicate_points(
    spark, spread_out, products, cell_size
):
    rng = np.random.default_rng(2)
    vectors = {
        f"p{index}": (
            [0.5, 1.0, 7.0]
            if index % 3 == 0
            else [rng.lognormal(), float(rng.integers(3)), 7.0]
        )
        for index in range(products)
    }
    features_df = create_small_dataframe(
        spark,
        [(product, *vector) for product, vector in vectors.items()],
        schema(product_id=TEXT, x=DOUBLE, y=DOUBLE, z=DOUBLE),
    )
    _assert_nearest_neighbours(
        nearest_neighbors(features_df, ["x", "y", "z"], 5, cell_size), vectors, 5
    )
