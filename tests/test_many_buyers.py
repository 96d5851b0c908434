"""Buyer jobs scale to thousands of profiles by keeping scoring rules in DataFrames."""

from random import Random

import pytest

from shelfrank.operators import buyers as buyer_operators
from shelfrank.plans import buyers
from shelfrank.sources.schemas import CATALOG_SCHEMA
from tests import awkward
from tests.support import assert_table, read_table, stated, write_tables

KINDS = [
    "linear",
    "sqrt",
    "log",
    "sqrt_asym",
    "log_asym",
    "above",
    "below",
    "equal",
    "contains",
    "one_of",
]


@pytest.fixture
def crowd(awkward_tables, tmp_path):
    """Return a factory that writes the edge-case tables with `count` variants of known profiles and random rules."""

    def write_buyer_tables(count):
        rng = Random(count)
        templates = read_table(awkward_tables, "buyer_profiles")
        offsets = [None, -1, 0, 0, 3, 20]
        profiles = [
            vars(templates[n % len(templates)])
            | {"profile_id": n, "page_start": rng.choice(offsets)}
            for n in range(count)
        ]
        features = [*CATALOG_SCHEMA.names, "chosen_price"]
        rules = [
            (
                n,
                n % count,
                rng.choice(features),
                rng.choice(KINDS),
                n % 3 > 0,
                rng.uniform(-1, 1),
                1,
                ["Dell"],
            )
            for n in range(4 * count)
        ]
        overrides = {"buyer_profiles": profiles, "scoring_rules": rules}
        return write_tables(tmp_path / str(count), **awkward.tables() | overrides)

    return write_buyer_tables


def test_actions_do_not_depend_on_buyer_count_and_buyers_are_not_collected(
    spark, crowd, monkeypatch
):
    df_class, actions = type(spark.range(0)), []

    def spy_on(method):
        original = getattr(df_class, method)
        monkeypatch.setattr(
            df_class,
            method,
            lambda df: actions.append((method, original(df))) or actions[-1][1],
        )

    for method in ("collect", "count", "checkpoint"):
        spy_on(method)
    for method in ("toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, method, lambda *_: pytest.fail("fetched rows"))
    actions_per_run = []
    for tables in (crowd(10), crowd(5000)):
        actions.clear()
        shortlists = buyers.profile_shortlists(spark, tables)
        actions_per_run.append([method for method, _ in actions])
        assert max(len(rows) for method, rows in actions if method == "collect") < 100
    assert actions_per_run[0] == actions_per_run[1]
    assert_table(shortlists, stated(tables, "profile_shortlists"))


@pytest.mark.parametrize(
    "job", [buyers.profile_scores, buyers.profile_matches, buyers.profile_shortlists]
)
def test_small_tiles_join_each_buyer_product_pair_once(
    spark, crowd, monkeypatch, spread_out, configure, job
):
    monkeypatch.setattr(buyer_operators, "BUYERS_PER_TILE", 9)
    monkeypatch.setattr(buyer_operators, "PRODUCTS_PER_TILE", 25)
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    tables = crowd(30)
    assert_table(job(spark, tables), stated(tables, job.__name__))
