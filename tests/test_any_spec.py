"""Tests for scoring rules and filters on scraped specs."""

import json
from datetime import datetime
from statistics import fmean, stdev

import pytest

from shelfrank.cli import main
from shelfrank.plans import ranking
from shelfrank.preferences import (
    DEFAULT_PREFERENCES,
    TRAVELLER_PREFERENCES,
    Constraint,
    Filters,
    Preferences,
    Rule,
)
from shelfrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import assert_rows, compute_reference_rows, write_tables


@pytest.mark.also_on_sample
def test_rank_by_any_spec(spark, tables):
    sheets = by_hand.extract_sheets_by_url(tables)
    features = {
        row.product_id: row for row in compute_reference_rows(tables, "clean_catalog")
    }
    totals = {
        row.product_id: row.total
        for row in compute_reference_rows(tables, "score_catalog")
    }
    specs = {product: sheets.get(features[product].url, {}) for product in totals}
    battery_tokens = {
        product: (sheet.get("autonomie_max") or "").split()
        for product, sheet in specs.items()
    }
    hours = {
        product: by_hand.number(tokens[0]) if tokens else None
        for product, tokens in battery_tokens.items()
    }
    non_null_hours = [value for value in hours.values() if value is not None]
    points = {}
    mean, stddev = (
        (fmean(non_null_hours), stdev(non_null_hours))
        if len(set(non_null_hours)) > 1
        else (0, float("inf"))
    )
    for product, sheet in specs.items():
        points[product] = 0.5 * (
            0.0 if hours[product] is None else (hours[product] - mean) / stddev
        )
        points[product] += 0.2 * (sheet.get("clavier_rétro-éclairé") == "oui")
        points[product] += 0.3 * any(
            term in (sheet.get("garantie") or "") for term in ("2 ans", "3 ans")
        )
        totals[product] += points[product]
    ranked_products = [
        product
        for product in sorted(
            totals, key=lambda product: (-round(totals[product], 9), product)
        )
        if (hours[product] or 0) >= 7
        and "Sans" not in (specs[product].get("système") or "")
        and features[product].brand not in ("Ombrix", "Tavolune")
    ]
    min_total = min(totals.values(), default=0)
    max_total = max(totals.values(), default=0)
    expected = []
    for position, product in enumerate(ranked_products, start=1):
        score = (
            (totals[product] - min_total) / (max_total - min_total)
            if max_total > min_total
            else None
        )
        metrics = (hours[product], points[product], totals[product], score)
        expected.append((position, product, features[product].brand, *metrics))
    assert_rows(ranking.rank_by_any_spec(spark, tables), expected)


def test_preferences_file_accepts_any_label_and_reports_unknown_labels(spark, tmp_path):
    hours = {
        "long": "12 h",
        "short": "7 h 30",
        "vague": "environ 9 h",
        "acer": "20 h",
        "msi": "20 h",
    }
    input_dir = write_tables(
        tmp_path / "in",
        current_listing=[(product, product, None, 500, 9) for product in hours],
        detail_pages=[
            (
                n,
                product,
                datetime(2017, 1, 1),
                f"<div id=specs><tr><th scope=row>Autonomie (max.)</th><td>{text}",
            )
            for n, (product, text) in enumerate(hours.items())
        ],
        spec_sheets=[
            {"product_id": "acer", "marque": "Acer"},
            {"product_id": "msi", "marque": "MSI"},
        ],
        **dict.fromkeys(["listing_history", "cpu_scores", "gpu_scores"], ()),
    )
    settings = {
        "rules": [
            {
                "feature": "hours",
                "kind": "linear",
                "weight": 1,
                "label": "autonomie_max",
            },
            {
                "feature": "pen",
                "kind": "one_of",
                "weight": 1,
                "terms": ["oui"],
                "label": "stylet",
            },
        ],
        "filters": {
            "demands": [
                {"feature": "brand", "test": "none_of", "values": ["Acer", "MSI"]}
            ]
        },
    }
    (tmp_path / "buyer.json").write_text(json.dumps(settings))
    main(
        [
            "rank_by_any_spec",
            "--input",
            input_dir,
            f"--output={tmp_path}/out",
            f"--preferences={tmp_path}/buyer.json",
        ]
    )
    workspace = Workspace(spark, input_dir, tmp_path / "out")
    expected = [(1, "long", 0.6), (2, "short", 0.35), (3, "vague", 0.0)]
    first_page_df = ranking.rank_page(
        spark, input_dir, preferences=DEFAULT_PREFERENCES.updated(settings)
    )
    for ranked_df in (workspace.table("spec_ranking").read(), first_page_df):
        assert_rows(ranked_df.select("position", "product_id", "score"), expected)
    assert_rows(workspace.table("unknown_labels").read(), [("stylet", "rule", "pen")])
    assert [
        row.remaining
        for row in ranking.filter_funnel(
            spark, input_dir, None, TRAVELLER_PREFERENCES
        ).collect()
    ] == [4, 4, 4]


@pytest.mark.parametrize(
    ("demand", "complaint"),
    [
        (Constraint("price", "at_most", [900], label="prix"), "unusable_name"),
        (Constraint("colour", "one_of", ["Gris"]), "unknown_feature"),
        (Constraint("price", "about", [900]), "unknown_test"),
        (Constraint("brand", "none_of", "Dell"), "missing_values"),
        (Constraint("brand", "at_least", [3]), "value_unfit_for_type"),
        (
            Constraint("hours", "contains", ["h"], label="autonomie_max"),
            "two different readings",
        ),
    ],
)
def test_rejects_invalid_constraint(demand, complaint):
    with pytest.raises(ValueError, match=complaint):
        Preferences(
            rules=[Rule("hours", "linear", 1, label="autonomie_max")],
            filters=Filters(demands=[demand]),
        )
