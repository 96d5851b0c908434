"""Small inputs with hand-computed results, for jobs that are otherwise checked only against reference SQL."""

from datetime import datetime, timedelta

import pytest

from shelfrank.cli import get_jobs
from shelfrank.sources.schemas import INPUT_SCHEMAS
from tests.support import assert_rows, write_tables

NOON, DAY = datetime(2017, 7, 1, 12), 86_400
T1, T2, T3, T4, T5, NOW = (day * DAY for day in (10, 20, 30, 40, 50, 57))
ABSENT = "absent"

# The prices of two products in the five archived snapshots.
OBSERVED_PRICES = {"a": [100, 200, 150, 10, 150], "b": [400, 400, ABSENT, None, 300]}

TABLES = {
    "listing_history": [
        (ts + index, product, "u", None, price, ts, NOON)
        for index, (product, prices) in enumerate(OBSERVED_PRICES.items())
        for ts, price in zip((T1, T2, T3, T4, T5), prices)
        if price != ABSENT
    ],
    "current_listing": [
        ("a", "u/a", None, 120, NOW),
        ("b", "u/b", None, 280, NOW),
        ("c", "u/c", None, 300, NOW),
    ],
    "spec_sheets": [
        {
            "product_id": "a",
            "marque": "Acer",
            "memoire_ram": "4 Go",
            "processeur": "core  I5x",
        },
        {
            "product_id": "b",
            "marque": "Dell",
            "memoire_ram": "12",
            "prix_public": "500€",
            "date_sortie": "1/11/1969",
        },
        {"product_id": "c", "marque": "Acer", "memoire_ram": "8 Go"},
    ],
    "cpu_scores": [("Core i5", 5000), ("core i5x", 0)],
    "detail_pages": [
        (fetch_id, "u/a", NOON + timedelta(minutes=minutes), html)
        for fetch_id, minutes, html in [
            (1, 0, None),
            (2, 30, None),
            (2, 30, None),
            (3, 90, ""),
        ]
    ],
    "image_files": [
        ("a.jpg", 5, NOON),
        ("b.jpg", 0, NOON),
        ("z.jpg", 0, NOON),
        ("c.JPG", 5, NOON),
    ],
    "buyer_profiles": [
        {"profile_id": 1, "price_basis": "price", "brand_not": "Dell"},
        {
            "profile_id": 2,
            "price_basis": "price_min",
            "url_lacks": "/c",
            "page_start": 1,
        },
        {
            "profile_id": 3,
            "price_basis": "price",
            "brand_is": "Dell",
            "page_start": 5000,
        },
    ],
    "scoring_rules": [
        (1, 1, "ram_gb", "linear", True, 2, None, None),
        (2, 1, "brand", "one_of", False, 1, None, ["Acer"]),
        (3, 2, "chosen_price", "below", False, 1, 300, None),
    ],
}

EXPECTED = {
    "price_changes": [
        ("a", T2, T1, 100.0, 200.0, "rise"),
        ("a", T3, T2, 200.0, 150.0, "drop"),
        ("a", T4, T3, 150.0, 10.0, "drop"),
        ("a", T5, T4, 10.0, 150.0, "rise"),
        ("b", T4, T2, 400.0, None, "sold_out"),
        ("b", T5, T4, None, 300.0, "restocked"),
    ],
    "price_periods": [
        ("a", T1, T2, 100.0, 1),
        ("a", T2, T3, 200.0, 1),
        ("a", T3, T4, 150.0, 1),
        ("a", T4, T5, 10.0, 1),
        ("a", T5, None, 150.0, 1),
        ("b", T1, T3, 400.0, 2),
        ("b", T4, T5, None, 1),
        ("b", T5, None, 300.0, 1),
    ],
    "listing_churn": [
        (T1, 2, 2, 2, 0, 0),
        (T2, 2, 2, 0, 0, 0),
        (T3, 1, 1, 0, 0, 1),
        (T4, 2, 1, 0, 1, 0),
        (T5, 2, 2, 0, 0, 0),
    ],
    "current_deals": [
        ("a", 120.0, 150.0, 10.0, 0.2, False),
        ("b", 280.0, 400.0, 300.0, 0.3, True),
    ],
    "trailing_low_check": [
        ("a", T3, 150.0, 200.0, 100.0, False),
        ("a", T4, 10.0, 150.0, 100.0, True),
        ("b", T5, 300.0, 400.0, 400.0, True),
    ],
    "price_lookback": [
        ("a", 7, 120.0, T5, 150.0, -30.0),
        ("a", 30, 120.0, T2, 200.0, -80.0),
        ("a", 90, 120.0, None, None, None),
        ("b", 7, 280.0, T5, 300.0, -20.0),
        ("b", 30, 280.0, T2, 400.0, -120.0),
        ("b", 90, 280.0, None, None, None),
        *(("c", days, 300.0, None, None, None) for days in (7, 30, 90)),
    ],
    "price_glitches": [("a", T4, 10.0, 150.0, 100.0)],
    "price_index": [
        (T1, 0, 1.0, 100.0),
        (T2, 2, 2**0.5, 100 * 2**0.5),
        (T3, 1, 0.75, 75 * 2**0.5),
        (T4, 1, 1 / 15, 5 * 2**0.5),
        (T5, 1, 15.0, 75 * 2**0.5),
    ],
    "merge_min_prices": [("a", 5, 10.0, T4, T5), ("b", 4, 300.0, T5, T5)],
    "depreciation_curve": [("dell", 0, 2, 1, 0.8), ("dell", 1, 1, 1, 0.6)],
    "market_rollup": [
        ("brand_year", "acer", None, 2, 2, 120.0, 210.0, 210.0),
        ("brand_year", "dell", 1969, 1, 1, 280.0, 280.0, 280.0),
        ("brand", "acer", None, 2, 2, 120.0, 210.0, 210.0),
        ("brand", "dell", None, 1, 1, 280.0, 280.0, 280.0),
        ("year", None, None, 2, 2, 120.0, 210.0, 210.0),
        ("year", None, 1969, 1, 1, 280.0, 280.0, 280.0),
        ("all", None, None, 3, 3, 120.0, 700 / 3, 280.0),
    ],
    "pareto_front": [("a", 120.0, 0, 0, 4.0), ("b", 280.0, 0, 0, 12.0)],
    "value_tiers": [
        ("a", 1, 120.0, 0, 0, 4.0),
        ("b", 1, 280.0, 0, 0, 12.0),
        ("c", 2, 300.0, 0, 0, 8.0),
    ],
    "cheaper_alternatives": [
        ("a", 120.0, None, None, None),
        ("b", 280.0, None, None, None),
        ("c", 300.0, "b", 280.0, 20.0),
    ],
    "chip_name_suggestions": [("cpu", "core  I5x", 1, "Core i5", 5000, 1)],
    "crawl_health": [
        ("detail", NOON, 2, 2, 1, 1, 1.0),
        ("detail", NOON + timedelta(hours=1), 1, 0, 1, 0, 0.0),
    ],
    "image_store_audit": [
        ("b.jpg", "b", "empty", 0),
        ("z.jpg", "z", "orphan", 0),
        ("c.JPG", None, "stray", 5),
    ],
    "profile_scores": [
        *[(1, "a", -1.0, 0.0), (1, "b", 2.0, 1.0), (1, "c", 1.0, 2 / 3)],
        *[(2, "a", 1.0, 1.0), (2, "b", 0.0, 0.0), (2, "c", 0.0, 0.0)],
        *[(3, product, 0.0, None) for product in "abc"],
    ],
    "profile_matches": [
        *[(1, "a", "Acer", None, 120.0), (1, "c", "Acer", None, 300.0)],
        *[(2, "a", "Acer", None, 120.0), (2, "b", "Dell", None, 280.0)],
        (3, "b", "Dell", None, 280.0),
    ],
    "profile_shortlists": [
        (1, 1, 1, "c", 2 / 3, 300.0),
        (1, 2, 1, "a", 0.0, 120.0),
        (2, 2, 1, "b", 0.0, 300.0),
    ],
}


@pytest.fixture(scope="module")
def paper_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("paper"), **dict.fromkeys(INPUT_SCHEMAS, ()) | TABLES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, paper_tables, name):
    assert_rows(get_jobs()[name](spark, paper_tables), EXPECTED[name])


def test_ranking_changes_only_when_price_rule_is_excluded(spark, paper_tables):
    """The totals are 1.92, -0.92 and 0 with all rules, and -0.2, 1.2 and 0 without the price rule."""
    results = {
        row.rule: row[1:]
        for row in get_jobs()["rule_sensitivity"](spark, paper_tables).collect()
    }
    assert results.pop("price_min") == ("b", 3, 4 / 3)
    assert len(results) == 19 and set(results.values()) == {("a", 3, 0.0)}
