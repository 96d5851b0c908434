"""End-to-end tests on five synthetic products, from spec text to score explanation, against precomputed values."""

from datetime import datetime

import pytest

from shelfrank.functions.easing import ease
from shelfrank.operators.scaling import with_min_max_scaling, with_zscores
from shelfrank.plans import cleaning, prices, ranking
from shelfrank.preferences import DEFAULT_PREFERENCES, Filters, Preferences, Rule
from shelfrank.sources.schemas import DOUBLE, schema, create_small_dataframe
from shelfrank.sources.workspace import Workspace
from tests.support import assert_rows, write_tables

GRAPHICS_CARDS = [
    "Nvidia GeForce GTX 1050 4 Go de mémoire vive",
    "Nvidia GeForce GTX 1080 (SLI) 8 Go de mémoire vive",
]
SPEC_SHEETS = {
    "product_id": ["p1", "p2", "p3", "p4"],
    "marque": ["Dell", "Ombrix", "Velquor", "Kyrnos"],
    "reference": ["<D15> & co", None, "G17", "A14"],
    "prix_public": ["1 799,90€", "1 099€", "3 199,00€", None],
    "processeur": ["Intel Core k7", "Intel Core k5", "Intel Core k7", "Pico"],
    "frequence": [
        "4 x 2.8 à 3.8 GHz",
        "2 x 2.5 à 3.1 GHz",
        "4 x 2.8 à 3.8 GHz",
        "2 x 1.6 à 2.5 GHz",
    ],
    "pdt_max": ["45 W", "15 W", "45 W", "6 W"],
    "memoire_ram": ["16 Go", "8 Go", "32 Go", "4 Go"],
    "puce_graphique_dediee": [GRAPHICS_CARDS[0], None, GRAPHICS_CARDS[1], None],
    "stockage": [
        "512 GoSSD",
        "256 GoSSD",
        '1000 GoHDD2.5"7200 tr/min 256 GoSSD',
        '500 GoHDD2.5"5400 tr/min (8 Go cache SSD)',
    ],
    "resolution": ["3840 x 2160", "1920 x 1080", "1920 x 1080", "1366 x 768"],
    "taille": [
        '15.6" (39.6 cm)',
        '13.3" (33.8 cm)',
        '17.3" (43.9 cm)',
        '14" (35.6 cm)',
    ],
    "dimensions": [
        "357 x 235 x 11 - 17 mm",
        "310 x 216 x 13.9 mm",
        "428 x 287 x 49 mm",
        None,
    ],
    "poids": ["2 kg", "980 g", "4.1 kg", None],
    "usb": [
        "2 USB 3.0 1 Type-C Gen 2 Thunderbolt Charging",
        "1 Type-C Gen 1 1 Type-C Thunderbolt",
        "1 Type-C Gen 2 Thunderbolt",
        None,
    ],
    "composition": ["Aluminium", "Métal, Plastique", "Plastique", None],
}
ARCHIVED_PRICES = {
    "p1": [1699, 1499],
    "p2": [949, None],
    "p3": [3100, 2999],
    "p5": [700],
    "p9": [100],
}
URLS = {"p1": "javascript:alert(1)", "p2": 'https://shop.example/?q="'}
CURRENT_PRICES = {"p1": 1599.9, "p2": 899, "p3": 2900, "p4": 299, "p5": None}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    observations = [
        (product, price, day)
        for product, history in ARCHIVED_PRICES.items()
        for day, price in enumerate(history)
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        current_listing=[
            (product, URLS.get(product, product), None, price, 9)
            for product, price in CURRENT_PRICES.items()
        ],
        listing_history=[
            (seen_id, product, product, None, price, day, datetime(2017, 7, 1))
            for seen_id, (product, price, day) in enumerate(observations)
        ],
        spec_sheets=[
            dict(zip(SPEC_SHEETS, values)) for values in zip(*SPEC_SHEETS.values())
        ],
        cpu_scores=[("Intel Core k7", 8900), ("Intel Core k5", 4700), ("Pico", 0)],
        gpu_scores=zip(GRAPHICS_CARDS, [4000, 10800]),
    )


def test_historical_min_price_excludes_current_price_by_default(spark, example):
    def get_min_prices(**options):
        return [
            row.price_min
            for row in sorted(
                prices.historical_min_price(spark, example, **options).collect()
            )
        ]

    assert get_min_prices() == [1499, 949, 2999, None, 700]
    assert get_min_prices(include_current=True) == [1499, 899, 2900, 299, 700]


def test_features(spark, example):
    rows = sorted(cleaning.clean_catalog(spark, example).collect())
    expected = {
        "list_price": [1799.9, 1099, 3199, None, None],
        "single_core_benchmark": [2225, 2350, 2225, 0, None],
        "gpu_label": [
            "1050 4 Go de mémoire vive",
            None,
            "1080 (SLI) 8 Go de mémoire vive",
            None,
            None,
        ],
        "hdd_speed": [0, 0, 7200, 5400, 0],
        "height": [17, 13.9, 49, 0, 0],
        "screen_to_body": [0.799674, 0.728262, 0.671686, None, None],
        "weight_kg": [2, 0.98, 4.1, None, None],
        "type_c": [
            " Gen 2 Thunderbolt Charging",
            " Thunderbolt",
            " Gen 2 Thunderbolt",
            "",
            "",
        ],
    }
    for feature, values in expected.items():
        assert [row[feature] for row in rows] == pytest.approx(
            values, abs=1e-6
        ), feature


def test_scores(spark, example, tmp_path):
    rows = sorted(ranking.score_catalog(spark, example, tmp_path).collect())
    assert [row.total for row in rows] == pytest.approx(
        [3.500292, 1.412708, -5.380208, -3.272765], abs=1e-6
    )
    assert [row.score for row in rows] == pytest.approx(
        [1, 0.764925, 0, 0.237311], abs=1e-6
    )
    assert [row.position for row in rows] == [1, 2, 4, 3]
    for _, *points, total, _ in (
        Workspace(spark, example, tmp_path).table("scores").read().collect()
    ):
        assert len(points) == 20 and sum(points) == pytest.approx(total)


def test_filters_do_not_affect_scores_or_histogram(spark, example, tmp_path):
    rows = sorted(ranking.rank_catalog(spark, example, tmp_path).collect())
    assert [(row.product_id, round(row.score, 6)) for row in rows] == [
        ("p1", 1),
        ("p2", 0.764925),
    ]
    workspace = Workspace(spark, example, tmp_path)
    histogram_df = workspace.table("price_histogram").read().filter("products > 0")
    assert_rows(
        histogram_df,
        [(bin_start, bin_start + 100, 1, 4) for bin_start in (200, 800, 1500, 2800)],
    )
    assert min(
        workspace.table("ranking_explanations").read().collect()
    ).plus_line.endswith("ssd_s: 0.21")


def test_explanation(spark, example):
    assert tuple(max(ranking.score_explanation(spark, example).collect())) == (
        "p4",
        "total: -3.27",
        "heigh: 0.48 / tdp_w: 0.16 / sshd: 0.10 / ",
        "res_w: -2.00 / singl: -0.75 / cores: -0.43 / min_f: -0.29 / max_f: -0.26 / ram_g: -0.18 / ssd_s: -0.11",
    )


def test_coverage_reports_points_from_missing_height_and_failed_lookup(spark, example):
    rows = sorted(ranking.score_coverage(spark, example).collect())
    assert [row.coverage for row in rows] == pytest.approx([1, 11 / 12, 1, 0.5])
    assert rows[1].unknown_features == "gpu_benchmark"
    assert [row.points_from_unknowns for row in rows] == pytest.approx(
        [0, 0, 0, 0.482162 - 0.748988], abs=1e-6
    )


def test_cards_escape_scraped_text_and_link_only_to_http_urls(spark, example):
    first, second = sorted(ranking.ranking_cards(spark, example).collect())
    assert first.html.startswith(
        "<article><h2>Dell &lt;D15&gt; &amp; co</h2><ul><li>Résolution 3840 x 2160</li>"
    )
    assert "<li>1599.9 € (min 1499.0 €)</li></ul><pre>total: 3.50\n" in first.html
    assert (
        "<h2>p2</h2>" in second.html
        and '<a href="https://shop.example/?q=&quot;">' in second.html
    )


def test_rank_page_with_custom_rules_and_offset(spark, example):
    rules = [
        Rule("ram_gb", "formula", 1, formula="least({x}, 16)"),
        Rule("chosen_price", "linear", -0.001),
    ]
    page_df = ranking.rank_page(
        spark,
        example,
        preferences=Preferences("list_price", rules, Filters()),
        offset=1,
        pages=1,
    )
    assert_rows(
        page_df.select("position", "product_id", "total"),
        [(2, "p3", 12.801), (3, "p2", 6.901), (4, "p4", 4.0), (5, "p5", 0.0)],
    )


def test_ranking_without_rules_orders_by_product_id(spark, example):
    ranking_df = ranking.rank_catalog(spark, example, preferences=Preferences(rules=()))
    assert_rows(
        ranking_df.select("position", "product_id", "score"),
        [(1, "p1", None), (2, "p2", None)],
    )


def test_invalid_regex_is_rejected_before_scoring(spark, example):
    with pytest.raises(ValueError, match="regular expression"):
        ranking.rank_catalog(
            spark,
            example,
            preferences=DEFAULT_PREFERENCES.with_filters(type_c_pattern="Gen ("),
        )


def test_scaling_skips_nulls_and_returns_null_for_constant_column(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, 0.1)],
        schema(x=DOUBLE, same=DOUBLE),
    )
    column_mapping = {"scaled_x": "x", "scaled_same": "same"}
    assert_rows(
        with_zscores(df, column_mapping).select(*column_mapping),
        [(z, None) for z in (-1.0, 0.0, 1.0, None)],
    )
    assert_rows(
        with_min_max_scaling(df, column_mapping).select(*column_mapping),
        [(scaled, None) for scaled in (0.0, 0.5, 1.0, None)],
    )


def test_easing_functions(spark):
    cases = [
        ("-4D", "sqrt"),
        ("-4D", "log"),
        ("-1D", "log_asym"),
        ("1D", "log_asym"),
        ("-1e6D", "sqrt_asym"),
    ]
    eased = spark.range(1).selectExpr(*(ease(*case) for case in cases)).first()
    assert list(eased) == pytest.approx(
        [-2, -1.609438, -1.718282, 0.693147, -1.014232e304]
    )
    with pytest.raises(ValueError, match="Unknown easing method"):
        ease("x", "cubic")


@pytest.mark.parametrize(
    "make",
    [
        lambda: Preferences("cheapest"),
        lambda: Preferences(rules=[Rule("battery", "linear", 1)]),
        lambda: DEFAULT_PREFERENCES.with_weights("material", 1),
        lambda: DEFAULT_PREFERENCES.with_weights("cores", float("nan")),
    ],
)
def test_invalid_preferences_are_rejected(make):
    with pytest.raises(ValueError):
        make()
