"""Tests for spec value repair and label unification. The malformed inputs are synthetic."""

from datetime import datetime

import pytest

from shelfrank.operators.labels import unify_labels
from shelfrank.plans import cleaning, crawl, ranking
from shelfrank.sources.schemas import (
    CATALOG_SCHEMA,
    TEXT,
    schema,
    create_small_dataframe,
)
from tests.support import assert_rows, write_tables

REPAIR_CASES = [
    ("prix_public", "1.299,00€", {"list_price": 1299}),
    ("prix_public", "dès 1\xa0499€ ", {"list_price": 1499}),
    ("prix_public", "N/C", {}),
    ("frequence", "4 x 2,4 à 3,2 GHz", {"min_freq": 2.4, "max_freq": 3.2}),
    ("frequence", "4x2.5 GHz", {"cores": 4, "min_freq": 2.5, "max_freq": 2.5}),
    ("frequence", "2 x 900 à 2200 MHz", {"min_freq": 0.9, "max_freq": 2.2}),
    ("frequence", "4 x 2.4 à 3.1 GHz", {}),
    ("pdt_max", "4,5W", {"tdp_w": 4.5}),
    ("memoire_ram", "8Go", {"ram_gb": 8}),
    ("memoire_ram", "4096 Mo", {"ram_gb": 4}),
    ("memoire_ram", "NaN", {}),
    ("stockage", "1 ToSSD", {"ssd_size": 1000}),
    (
        "stockage",
        '1,5 ToHDD2.5"5400 tr/min 256 Go SSD',
        {"hdd_size": 1500, "hdd_speed": 5400, "ssd_size": 256},
    ),
    ("stockage", "500 gohdd (8 Go cache ssd)", {"hdd_size": 500}),
    ("stockage", "32 GoeMMC", {}),
    ("resolution", "1920x1080", {"res_width": 1920}),
    ("resolution", "Haute définition", {}),
    ("taille", '15,6" (39,6 cm)', {"screen_in": 15.6}),
    ("taille", "14 pouces", {"screen_in": 14}),
    ("taille", "35,56 cm", {"screen_in": 14}),
    (
        "dimensions",
        "377 × 259 × 19 - 24,5 mm",
        {"width": 377, "depth": 259, "height": 24.5},
    ),
    ("dimensions", "38 x 25.6 x 2 cm", {"width": 380, "depth": 256, "height": 20}),
    ("dimensions", "380 x 256 mm", {"depth": 256}),
    ("dimensions", "0 x 0 x 0 mm", {}),
    ("poids", "env. 1,8 Kg", {"weight_kg": 1.8}),
    ("poids", "99 g", {}),
    ("date_sortie", "2016-11-03", {"day": 3, "month": 11, "year": 2016}),
    ("date_sortie", "06/2016", {"month": 6, "year": 2016}),
    ("date_sortie", "bientôt", {}),
]


def test_repair_spec_values(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        spec_sheets=[
            {"product_id": text, field: text} for field, text, _ in REPAIR_CASES
        ],
    )
    expected = [
        (field, text, feature, float(value))
        for field, text, values in REPAIR_CASES
        for feature, value in values.items()
    ]
    assert_rows(
        cleaning.repair_spec_values(spark, tables).drop("product_id", "strict_value"),
        expected,
    )


def test_repaired_values_propagate_to_derived_features(spark, tmp_path):
    sheet = {
        "product_id": "p1",
        "processeur": "k5",
        "frequence": "4x2.5 GHz",
        "stockage": "1 ToSSD",
        "poids": "2 kg",
    }
    tables = write_tables(
        tmp_path,
        current_listing=[("p1", "u", None, 500, 1)],
        listing_history=[],
        spec_sheets=[sheet],
        cpu_scores=[("k5", 4000)],
        gpu_scores=[],
    )
    repaired_df = cleaning.repaired_catalog(spark, tables)
    assert repaired_df.schema.simpleString() == CATALOG_SCHEMA.simpleString()
    assert_rows(
        repaired_df.select("cores", "single_core_benchmark", "ssd_size", "weight_kg"),
        [(4.0, 1000.0, 1000, 2.0)],
    )


@pytest.mark.usefixtures("spread_out")
def test_unifies_labels_by_name_similarity_or_distinctive_values(spark):
    colours = ["Gris", "Noir", "Bleu", "Blanc"]
    generic_values = ["oui", "non", "1", "2"]
    values_by_label = {
        "couleur": colours * 5,
        "teinte": [colour.upper() for colour in colours],
        "teintes": ["Rouge"],
        "type_de_dalle": ["IPS", "TN"],
        "dalle_type": [None],
        "webcam": generic_values * 3,
        "stylet": generic_values,
        "port_n°_1": ["USB"],
        "port_n°_2": ["USB"],
    }
    pairs_df = create_small_dataframe(
        spark,
        [
            (label, value)
            for label, values in values_by_label.items()
            for value in values
        ],
        schema(label=TEXT, value=TEXT),
    )
    remapped_labels = {
        "teinte": ("couleur", "values"),
        "teintes": ("couleur", "wording"),
        "dalle_type": ("type_de_dalle", "wording"),
    }
    expected = [
        (label, *remapped_labels.get(label, (label, None)), len(values))
        for label, values in values_by_label.items()
    ]
    assert_rows(unify_labels(pairs_df).drop("wordings"), expected)


def test_unifies_many_synonyms_despite_noisy_values(spark):
    colours = ["Gris", "Noir", "Bleu", "Blanc"]
    synonyms = ["couleur", "coloris", "teinte", "ton", "nuance", "finition"]
    rows = [
        (label, value)
        for label in synonyms
        for value in [*colours * 5, f"stray {label}"]
    ] + [("couleur", "Gris")]
    rows += [("marque", value) for value in [*colours, *["Dell", "Acer", "Asus"] * 40]]
    unified_df = unify_labels(
        create_small_dataframe(spark, rows, schema(label=TEXT, value=TEXT))
    ).select("label", "unified_label")
    assert_rows(
        unified_df, [("marque", "marque"), *((label, "couleur") for label in synonyms)]
    )


def test_unifies_only_true_synonyms_in_sample_pages(spark, sample_tables):
    remapped_df = (
        crawl.unify_spec_labels(spark, sample_tables)
        .filter("label <> unified_label")
        .select("label", "unified_label")
    )
    assert_rows(
        remapped_df, [("coloris", "couleur"), ("autonomie_annoncée", "autonomie_max")]
    )


def test_corrected_ranking_drops_price_outlier_and_scores_repaired_spec(
    spark, tmp_path
):
    observations = [("typo", 0), *[("typo", 900)] * 4, ("glued", 500), ("plain", 500)]
    ram_by_product = {"typo": "8 Go", "glued": "32Go", "plain": "16 Go"}
    tables = write_tables(
        tmp_path,
        current_listing=[(product, "u", None, 700, 9) for product in ram_by_product],
        listing_history=[
            (ts, product, "u", None, price, ts, datetime(2017, 1, 1))
            for ts, (product, price) in enumerate(observations)
        ],
        spec_sheets=[
            {"product_id": product, "memoire_ram": text}
            for product, text in ram_by_product.items()
        ],
        cpu_scores=[],
        gpu_scores=[],
    )
    ranking_df = ranking.corrected_ranking(spark, tables)
    assert_rows(
        ranking_df.select("product_id", "position", "usual_position"),
        [("glued", 1, 3), ("plain", 2, 2), ("typo", 3, 1)],
    )
