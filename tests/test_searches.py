"""Tests for formula searches and weight sweeps."""

from datetime import datetime
from itertools import product
from statistics import fmean, median, median_low

import pytest

from shelfrank.cli import main
from shelfrank.formulas import Formula, FormulaError
from shelfrank.plans import ranking, searches
from shelfrank.preferences import UNFILTERED_PREFERENCES, Filters, Preferences, Rule
from shelfrank.sources.schemas import INPUT_SCHEMAS
from shelfrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import (
    assert_rows,
    assert_table,
    stated,
    compute_reference_rows,
    write_tables,
)


def test_formulas_match_python_predicates(spark, awkward_tables):
    rows = [
        row
        for row in compute_reference_rows(awkward_tables, "clean_catalog")
        if row.price is not None
    ]
    sheets = by_hand.extract_sheets_by_url(awkward_tables)
    prices = [row.price for row in rows]

    def get_brand_prices(row):
        return [other.price for other in rows if other.brand == row.brand]

    def parse_weight(row):
        return by_hand.number(
            next(iter((sheets.get(row.url, {}).get("poids") or "").split()), None)
        )

    predicates = {
        "1 / price > 0": lambda row: row.price > 0,
        "not 1 / price > 0": lambda row: not row.price > 0,
        "-price ** 2 < -abs(250_000 - 0)": lambda row: row.price**2 > 250_000,
        "brand != 'Dell'": lambda row: row.brand not in (None, "Dell"),
        "brand not in ('Dell', 'it\\'s')": lambda row: row.brand
        not in ("Dell", "it's"),
        "'dell' in lower(brand) or missing(ram_gb)": lambda row: "dell"
        in str(row.brand).lower()
        or row.ram_gb is None,
        "sshd and 440 < price <= 720": lambda row: row.sshd and 440 < row.price <= 720,
        "price > mean(price) or price == lowest(price)": lambda row: not min(prices)
        < row.price
        <= fmean(prices),
        "price >= median(price, by=brand)": lambda row: row.brand is not None
        and row.price >= median(get_brand_prices(row)),
        "not price < highest(price, by=brand)": lambda row: row.brand is None
        or row.price == max(get_brand_prices(row)),
        "number(spec('poids')) > 0": lambda row: (parse_weight(row) or 0) > 0,
        "not matches(spec('no such label'), '.*')": lambda row: True,
    }
    expected = [
        (formula, row.product_id)
        for formula, predicate in predicates.items()
        for row in rows
        if predicate(row)
    ]
    assert {formula for formula, _ in expected} == predicates.keys()
    matches_df = searches.search_by_formula(
        spark, awkward_tables, searches={formula: formula for formula in predicates}
    )
    assert_rows(matches_df.select("search", "product_id"), expected)


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("price <", "invalid syntax"),
        ("colour == 'red'", "unknown column colour"),
        ("price + 1", "is a number, where a condition is needed"),
        ("brand > 3", "is a number, where text is needed"),
        ("price is 3", "missing"),
        ("matches(model, brand)", "no function matches"),
        ("median(price, per=brand) > 1", "not supported"),
        ("reflect('java.lang.System', 'exit', 1)", "no function reflect"),
        ("brand.upper() == 'A'", "not supported"),
    ],
)
def test_invalid_formula_is_rejected_with_reason(text, reason):
    with pytest.raises(FormulaError, match=reason):
        Formula(text)


def test_invalid_regex_is_rejected_before_reading_tables(spark):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        searches.search_by_formula(
            spark, "unused", searches={"broken": "matches(model, '[')"}
        )


def test_formula_filter_applies_to_rerank_and_funnel(spark, tmp_path):
    fetched_at = datetime(2017, 7, 1)
    offers = {"p1": 100, "p2": 200, "p3": 900}
    product_template = "<div class=product id={0}><a class=white href={0}></a><a class=go>{1}€</a></div>"
    html = "<a aria-label=Next rel=1></a>" + "".join(
        product_template.format(*offer) for offer in offers.items()
    )
    input_rows = {
        "current_listing": [
            (product_id, f"/{product_id}", None, 1000 - price, 1)
            for product_id, price in offers.items()
        ],
        "listing_pages": [
            (n, "/", "/", n or None, 2, fetched_at, html) for n in (0, 1)
        ],
        "detail_pages": [
            (
                n,
                f"/p{n}",
                fetched_at,
                "<div id=specs><tr><th scope=row>Garantie</th><td>2 ans",
            )
            for n in (2, 3)
        ],
    }
    tables = write_tables(
        tmp_path / "in", **dict.fromkeys(INPUT_SCHEMAS, ()) | input_rows
    )
    formula = "'ans' in spec('garantie') and price < mean(price)"
    (tmp_path / "buyer.json").write_text('{"filters": {}}')
    options = [
        f"--input={tables}",
        f"--output={tmp_path}/out",
        f"--preferences={tmp_path}/buyer.json",
    ]
    main(["rerank_after_refresh", *options, "--where", formula])
    movements_df = (
        Workspace(spark, tables, tmp_path / "out").table("ranking_movements").read()
    )
    assert_rows(
        movements_df.select("product_id", "movement"),
        [("p2", "entered"), ("p3", "left")],
    )
    assert_rows(
        ranking.filter_funnel(
            spark, tables, None, UNFILTERED_PREFERENCES.with_formulas(formula)
        ),
        [(1, formula, 1, 1, 2)],
    )


@pytest.mark.parametrize("job", [searches.search_by_formula, searches.weight_sweep])
def test_job_matches_reference_query_on_sample(spark, sample_tables, job):
    assert_table(job(spark, sample_tables), stated(sample_tables, job.__name__))


def test_weight_sweep_supports_custom_groups_and_factors(
    spark, awkward_tables, tmp_path, spread_out
):
    preferences = Preferences(
        "price",
        [Rule("chosen_price", "linear", -1), Rule("ssd_size", "linear", 1)],
        Filters(),
    )
    rows = [
        row
        for row in compute_reference_rows(awkward_tables, "clean_catalog")
        if row.price is not None
    ]

    def rank_products(cost_factor, rest_factor):
        sorted_rows = sorted(
            rows,
            key=lambda row: (
                round(cost_factor * row.price - rest_factor * row.ssd_size, 9),
                row.product_id,
            ),
        )
        return {row.product_id: rank for rank, row in enumerate(sorted_rows, start=1)}

    rankings = {
        factors: rank_products(*factors) for factors in product((0.0, 3.0), repeat=2)
    }
    expected = []
    for product_id, baseline_rank in rank_products(1, 1).items():
        ranks = [ranked[product_id] for ranked in rankings.values()]
        counts = ranks.count(1), sum(rank <= 5 for rank in ranks)
        expected.append(
            (
                product_id,
                baseline_rank,
                min(ranks),
                median_low(ranks),
                max(ranks),
                *counts,
            )
        )
    assert_rows(
        searches.weight_sweep(
            spark, awkward_tables, tmp_path, preferences, {"cost": ["price"]}, [0, 3]
        ),
        expected,
    )
    top_products_df = (
        Workspace(spark, awkward_tables, tmp_path).table("sweep_leaders").read()
    )
    expected_top_products = [
        (*factors, *entry)
        for factors, ranked in rankings.items()
        for entry in list(ranked.items())[:5]
    ]
    assert_rows(
        top_products_df.select("factors.cost", "factors.rest", "product_id", "place"),
        expected_top_products,
    )


@pytest.mark.parametrize(
    "options",
    [{"groups": {"a": ["year"]}}, {"groups": {"a": ["cores"] * 2}}, {"factors": []}],
)
def test_weight_sweep_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        searches.weight_sweep(spark, "unused", **options)
