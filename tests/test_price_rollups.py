"""Tests that minimum-price rollups preserve results, skip old partitions and are invalidated by late data."""

from datetime import datetime

import pytest

from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.plans import lows, prices, ranking, storage
from shelfrank.preferences import Filters, Preferences
from shelfrank.sources.saved import SavedTable
from tests.support import (
    assert_rows,
    count_table_versions,
    group_by_key,
    stopped_before_commit,
    write_tables,
)
from tests.test_price_history import (
    NO_SPECS,
    compute_reference_history,
    read_current_listing,
)

WEEK = 7 * SECONDS_PER_DAY


def make_observation(seen_id, week, price, product="p1"):
    return seen_id, product, "u", None, price, week * WEEK, datetime(2017, 7, 1)


def make_listing_rows(**week_by_product):
    return [
        (product, "u", None, 500, week * WEEK)
        for product, week in week_by_product.items()
    ]


def get_scanned_weeks(df):
    partitions = (
        path.partition("snapshot_ts=")[2].partition("/")[0] for path in df.inputFiles()
    )
    return {int(ts) // WEEK for ts in partitions if ts}


FALLING_PRICE_HISTORY = [
    make_observation(week, week, 100 - week) for week in range(1, 10)
]


@pytest.fixture
def folders(tmp_path):
    input_rows = {
        "current_listing": make_listing_rows(p1=10),
        "listing_history": FALLING_PRICE_HISTORY,
        **NO_SPECS,
    }
    return write_tables(tmp_path / "in", **input_rows), tmp_path / "out"


@pytest.fixture
def rolled_weeks(monkeypatch):
    """Record which weeks' partitions are scanned by each rollup write."""
    scanned_weeks, original_save = [], SavedTable.save

    def save_spy(table, df, *args):
        if table.path.endswith(lows.ROLLUP_TABLE):
            scanned_weeks.append(get_scanned_weeks(df))
        return original_save(table, df, *args)

    monkeypatch.setattr(SavedTable, "save", save_spy)
    return scanned_weeks


@pytest.mark.also_on_sample
def test_rollup_aggregates_snapshots_before_cutoff_and_preserves_min_prices(
    spark, tables, tmp_path
):
    def aggregate_prices(rows, before):
        non_null_prices = [
            row[5] for row in rows if row[1] < before and row[5] is not None
        ]
        return min(non_null_prices, default=None), len(non_null_prices)

    history_by_product = group_by_key(
        compute_reference_history(tables), lambda row: row[0]
    )
    listing = read_current_listing(tables)
    cutoff_ts = (
        max((row[4] for row in listing), default=0)
        - lows.ROLLUP_LAG_DAYS * SECONDS_PER_DAY
    )
    expected = [
        (product, *aggregate_prices(rows, cutoff_ts))
        for product, rows in history_by_product.items()
        if rows[0][1] < cutoff_ts
    ]
    assert_rows(storage.roll_up_price_lows(spark, tables, tmp_path), expected)
    expected = [
        (row[0], row[3], *aggregate_prices(history_by_product[row[0]], row[4]))
        for row in listing
    ]
    assert_rows(prices.historical_min_price(spark, tables, tmp_path), expected)


def test_readers_and_next_rollup_scan_only_partitions_after_last_rollup(
    spark, folders, rolled_weeks
):
    storage.roll_up_price_lows(spark, *folders)
    min_prices_df = prices.historical_min_price(spark, *folders)
    assert_rows(min_prices_df, [("p1", 500.0, 91.0, 9)])
    assert min(get_scanned_weeks(min_prices_df)) == 7
    write_tables(folders[0], current_listing=make_listing_rows(p1=12))
    with stopped_before_commit(lows.ROLLUP_TABLE, 2):
        storage.roll_up_price_lows(spark, *folders)
    for _ in range(2):
        assert_rows(storage.roll_up_price_lows(spark, *folders), [("p1", 92.0, 8)])
    assert (
        rolled_weeks == [set(range(1, 7)), {7, 8}, {7, 8}]
        and count_table_versions(folders[1])[lows.ROLLUP_TABLE] == 2
    )


def test_late_correction_invalidates_only_affected_rollups(
    spark, folders, rolled_weeks
):
    write_tables(
        folders[0],
        listing_history=[
            *FALLING_PRICE_HISTORY,
            mistyped_row := make_observation(20, 5, 9.5),
        ],
    )
    for lag_days in (42, 21):
        storage.roll_up_price_lows(spark, *folders, lag_days)
    write_tables(
        folders[0],
        listing_history=[
            *FALLING_PRICE_HISTORY,
            mistyped_row,
            make_observation(21, 5, None),
        ],
    )
    storage.consolidate_price_history(spark, *folders)
    min_prices_df = prices.historical_min_price(spark, *folders)
    assert_rows(min_prices_df, [("p1", 500.0, 91.0, 8)])
    assert min(get_scanned_weeks(min_prices_df)) == 4
    assert_rows(storage.roll_up_price_lows(spark, *folders), [("p1", 94.0, 5)])
    assert rolled_weeks == [{1, 2, 3}, {4, 5, 6}, {4, 5, 6}]


def test_rollup_does_not_leak_future_prices(spark, folders):
    storage.roll_up_price_lows(spark, *folders)
    for week, min_price, snapshot_count in [(6, 95.0, 5), (7, 94.0, 6)]:
        assert_rows(
            prices.historical_min_price(spark, *folders, before=week * WEEK),
            [("p1", 500.0, min_price, snapshot_count)],
        )
    unfiltered = Preferences(filters=Filters())
    assert (
        ranking.rank_as_of(spark, *folders, unfiltered, days_back=42).first().price_min
        == 97.0
    )
    write_tables(folders[0], current_listing=make_listing_rows(p1=3, p2=10))
    storage.merge_min_prices(spark, *folders)
    storage.consolidate_price_history(spark, *folders)
    ranked_df = ranking.rank_catalog(spark, *folders, unfiltered)
    assert_rows(
        ranked_df.select("product_id", "price_min"), [("p1", 98.0), ("p2", None)]
    )
