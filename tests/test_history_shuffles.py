"""Tests that jobs minimize shuffles of the price history, by far the largest table, without changing results."""

from datetime import datetime

import pytest

from shelfrank.operators import history, ordering
from shelfrank.plans import past, ranking, storage
from shelfrank.preferences import Filters, Preferences
from shelfrank.sources.saved import SavedTable
from shelfrank.sources.workspace import Workspace
from tests.support import assert_rows, write_tables
from tests.test_price_history import NO_SPECS

NOON = datetime(2017, 7, 1, 12)
UNFILTERED = Preferences(filters=Filters())
PRODUCTS, SNAPSHOTS = 100, 20
OBSERVATIONS = [
    (ts * PRODUCTS + number, f"p{number}", "u", None, float(100 - ts), ts, NOON)
    for ts in range(SNAPSHOTS)
    for number in range(PRODUCTS)
]


def page(fetch_id, crawl_ts, page_no, **offers):
    offer_template = "<div class=product id={0}><a class=white href={0}></a><a class=go>{1}€</a></div>"
    html = "<a aria-label=Next rel=1></a>" + "".join(
        offer_template.format(*offer) for offer in offers.items()
    )
    return fetch_id, "/", "/", page_no, crawl_ts, NOON, html


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame saved to each table, keyed by table name."""
    saved_dfs, original_save = {}, SavedTable.save

    def spy_save(table, df, *args):
        saved_dfs[table.path.rpartition("/")[2]] = df
        return original_save(table, df, *args)

    monkeypatch.setattr(SavedTable, "save", spy_save)
    return saved_dfs


def test_price_history_is_partitioned_by_snapshot_with_one_shuffle(
    spark, tmp_path, monkeypatch, written, plan
):
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 500)
    backups = [(f"listing_{ts}.csv", ",prix\np0,1\nold,2\n") for ts in range(SNAPSHOTS)]
    input_tables = {
        "listing_history": OBSERVATIONS,
        "current_listing": [("p0", "u", None, 5, 50)],
        "backup_files": backups,
    }
    history_df = storage.publish_price_history(
        Workspace(spark, write_tables(tmp_path, **input_tables))
    )
    assert plan(written[past.PRICE_HISTORY]).count("Exchange") == 1
    assert len(history_df.inputFiles()) < 1.5 * SNAPSHOTS
    assert_rows(
        history_df.groupBy("source").count(),
        [("archive", len(OBSERVATIONS)), ("backup", SNAPSHOTS), ("current", 1)],
    )


@pytest.mark.parametrize("hot_sightings", [0, 3000])
def test_source_precedence_holds_with_nulls_duplicates_and_skewed_keys(
    spark, tmp_path, monkeypatch, hot_sightings
):
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 500)
    edge_case_rows = [
        (9001, None, "first", None, 3.0, 5, NOON),
        (9002, None, None, None, float("nan"), 5, NOON),
        (9002, None, None, None, float("nan"), 5, NOON),
        (None, "no_id", "u", None, 4.0, 5, NOON),
        (9003, "listed", "u", "i", 1.0, 5, NOON),
        (-1, "hot", "u", None, 7.0, 5, NOON),
    ]
    hot_key_rows = [
        (-2 - i, "hot", "u", None, 1.0, 5, NOON) for i in range(hot_sightings)
    ]
    input_dir = write_tables(
        tmp_path,
        listing_history=[*OBSERVATIONS, *edge_case_rows, *hot_key_rows],
        current_listing=[("listed", None, None, None, 5)] * 2,
        listing_pages=[page(1, 5, None), page(2, 5, 1, no_id=2, hot=2, crawled=9)],
        backup_files=[
            ("listing_5.csv", ",prix\nhot,1\ncrawled,1\nsaved,8\nsaved,6\nsaved,\n")
        ],
    )
    actual_df = storage.consolidate_price_history(spark, input_dir).filter(
        "product_id IS NULL OR product_id NOT LIKE 'p%'"
    )
    assert_rows(
        actual_df.select("product_id", "source", "url", "price"),
        [
            (None, "archive", None, None),
            ("no_id", "archive", "u", 4.0),
            ("listed", "current", None, None),
            ("hot", "archive", "u", 7.0),
            ("crawled", "crawl", "/crawled", 9.0),
            ("saved", "backup", None, 6.0),
        ],
    )


def get_scanned_snapshots(df):
    partitions = (
        path.partition("snapshot_ts=")[2].partition("/")[0] for path in df.inputFiles()
    )
    return [int(ts) for ts in set(partitions) if ts]


def test_rerank_scans_shared_history_once_for_both_rankings(
    spark, tmp_path, monkeypatch
):
    scanned_snapshots = []
    single_lows = history.single_lows
    monkeypatch.setattr(
        history,
        "single_lows",
        lambda df: scanned_snapshots.extend(get_scanned_snapshots(df))
        or single_lows(df),
    )
    input_dir = write_tables(
        tmp_path,
        listing_history=OBSERVATIONS,
        current_listing=[("p0", "u", None, 50, 30)],
        listing_pages=[page(1, 40, None), page(2, 40, 1, p0=10)],
        **NO_SPECS,
    )
    reranked_df = ranking.rerank_after_refresh(spark, input_dir, preferences=UNFILTERED)
    assert_rows(
        reranked_df.select("product_id", "old_price_min", "new_price_min"),
        [("p0", 81.0, 50.0)],
    )
    assert sorted(ts for ts in scanned_snapshots if ts < 30) == list(range(SNAPSHOTS))


@pytest.mark.parametrize(
    ("listing", "expected"),
    [
        ([], [("p0", None, 81.0), ("p1", None, 81.0), ("unpriced", None, None)]),
        (
            [
                ("p0", None, None, 500, 3),
                ("p1", "u", None, 50, 30),
                ("p2", "u", None, None, 30),
            ],
            [("p0", 98.0, 81.0), ("p1", 81.0, 50.0), ("unpriced", None, None)],
        ),
    ],
)
def test_shared_history_does_not_leak_future_prices_into_older_rows(
    spark, tmp_path, listing, expected
):
    edge_case_rows = [
        (9001, None, "u", None, 1.0, 1, NOON),
        (9002, "unpriced", None, None, None, 1, NOON),
    ]
    input_dir = write_tables(
        tmp_path,
        listing_history=[*OBSERVATIONS, *edge_case_rows, *edge_case_rows],
        current_listing=listing,
        listing_pages=[page(1, 40, None), page(2, 40, 1, p0=10, p1=20, unpriced=30)],
        **NO_SPECS,
    )
    reranked_df = ranking.rerank_after_refresh(spark, input_dir, preferences=UNFILTERED)
    assert_rows(
        reranked_df.select("product_id", "old_price_min", "new_price_min"), expected
    )
