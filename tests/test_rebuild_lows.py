"""Tests that rankings read minimum prices from a rebuilt spec table, falling back to the history when it is stale."""

from datetime import datetime

import pytest

from shelfrank.plans import inputs, refresh, storage
from shelfrank.sources.workspace import Workspace
from tests.support import assert_rows, write_tables
from tests.test_history_shuffles import page

NOON = datetime(2017, 7, 1, 12)
# The observations, pages and backups in this file are synthetic test data.
OBSERVATIONS = [
    (1, "corrected", "u", None, 1.0, 5, NOON),
    (2, "corrected", "u", None, 70.0, 5, NOON),
    (2, "corrected", "u", None, 70.0, 5, NOON),
    (3, "replaced", "u", None, 60.0, 5, NOON),
    (4, "unpriced", None, None, float("nan"), 5, NOON),
    (5, None, "u", None, 2.0, 5, NOON),
]
EXPECTED_MIN_PRICES = {
    "corrected": 70.0,
    "replaced": 50.0,
    "unpriced": None,
    "new": None,
}
TABLES = {
    "listing_history": OBSERVATIONS,
    "current_listing": [("replaced", "u", None, 50, 30)] * 2
    + [(None, None, None, 3, 30)],
    "listing_pages": [
        page(1, 40, None),
        page(2, 40, 1, **dict.fromkeys(EXPECTED_MIN_PRICES, 10)),
    ],
    "backup_files": [("listing_3.csv", ",prix\nnew,4\n")],
    "detail_pages": [],
}


def read_min_prices(workspace):
    return inputs.catalog(workspace, ["product_id", "price_min"])


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, write_tables(tmp_path, **TABLES), tmp_path / "out")


@pytest.fixture
def rebuilt(workspace):
    refresh.publish_listing(workspace)
    refresh.publish_specs(workspace)
    return workspace


def test_rebuilt_spec_table_avoids_rescanning_history(rebuilt):
    assert_rows(read_min_prices(rebuilt), list(EXPECTED_MIN_PRICES.items()))
    assert not any(
        "listing_history" in path for path in read_min_prices(rebuilt).inputFiles()
    )


def test_null_and_duplicate_listing_rows_keep_min_prices(workspace):
    refresh.publish_specs(workspace)
    assert_rows(read_min_prices(workspace), [("replaced", 60.0)] * 4 + [(None, None)])


def test_min_prices_include_observation_added_after_rebuild(rebuilt, tmp_path):
    write_tables(
        tmp_path, listing_history=[*OBSERVATIONS, (6, "new", "u", None, 8.0, 6, NOON)]
    )
    assert_rows(
        read_min_prices(rebuilt), list({**EXPECTED_MIN_PRICES, "new": 8.0}.items())
    )


def test_min_prices_include_backup_consolidated_after_rebuild(rebuilt):
    storage.publish_price_history(rebuilt)
    assert_rows(
        read_min_prices(rebuilt), list({**EXPECTED_MIN_PRICES, "new": 4.0}.items())
    )
