"""Tests for the consolidated price history: its sources, downstream jobs and incremental reruns."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfrank.plans import cleaning, past, prices, ranking, refresh, storage, streams
from shelfrank.plans.steps import tables as table_steps
from shelfrank.preferences import Filters, Preferences
from shelfrank.sources.schemas import INPUT_SCHEMAS, SchemaError, create_small_dataframe
from shelfrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import (
    assert_rows,
    count_table_versions,
    read_table,
    sum_scan_metric,
    compute_reference_rows,
    stopped_before_commit,
    write_tables,
)

NOON = datetime(2017, 7, 1, 12)
NO_SPECS = {"spec_sheets": [], "cpu_scores": [], "gpu_scores": []}


def page(fetch_id, crawl_ts, page_no, **offers):
    product_template = "<div class=product id={0}><a class=white href={0}></a><a class=go>{1}€</a></div>"
    html = "<a aria-label=Next rel=2></a>" + "".join(
        product_template.format(*offer) for offer in offers.items()
    )
    return fetch_id, "/", "/", page_no, crawl_ts, NOON, html


def compute_reference_history(tables):
    """Yield the expected history rows, deduplicated per product and snapshot by source priority."""

    def nulls_last_key(row):
        return [(value is None, value) for value in (row[5], row[3], row[4])]

    def to_offer_tuples(rows):
        return [
            (row.snapshot_ts, row.product_id, row.url, row.image_url, row.price)
            for row in rows
        ]

    sources = {
        "current": to_offer_tuples(read_table(tables, "current_listing")),
        "archive": to_offer_tuples(compute_reference_rows(tables, "counted_prices")),
        "crawl": by_hand.snapshots(tables),
        "backup": [
            row[1:]
            for row in sorted(by_hand.parse_backup_rows(tables), key=nulls_last_key)
        ],
    }
    deduplicated, min_prices = {}, {}
    for source, rows in sources.items():
        for snapshot_ts, product, *offer in rows:
            deduplicated.setdefault((product, snapshot_ts), (source, *offer))
    for (product, snapshot_ts), (*offer, price) in sorted(deduplicated.items()):
        yield product, snapshot_ts, *offer, price, min_prices.get(product)
        if price is not None:
            min_prices[product] = min(price, min_prices.get(product, price))


def test_consolidate_price_history(spark, tables):
    assert_rows(
        storage.consolidate_price_history(spark, tables),
        compute_reference_history(tables),
    )


def compute_reference_ranking(tables, listing, folder):
    """Rank listing rows with the reference query, using each row's minimum price before its snapshot."""
    min_prices = {row[:2]: row[-1] for row in compute_reference_history(tables)}
    spec_tables = {name: list(map(vars, read_table(tables, name))) for name in NO_SPECS}
    history = [
        (n, row[0], "u", None, min_prices[row[0], row[4]], 0, NOON)
        for n, row in enumerate(listing)
    ]
    input_rows = (
        dict.fromkeys(INPUT_SCHEMAS, ())
        | spec_tables
        | {"current_listing": listing, "listing_history": history}
    )
    price_by_product = {row[0]: row[3] for row in listing}
    ranked = compute_reference_rows(write_tables(folder, **input_rows), "rank_catalog")
    return {
        row.product_id: (
            row.position,
            row.score,
            price_by_product[row.product_id],
            row.price_min,
        )
        for row in ranked
    }


def read_current_listing(tables):
    return [tuple(vars(row).values()) for row in read_table(tables, "current_listing")]


@pytest.mark.also_on_sample
def test_min_prices_and_scores_match_consolidated_history(spark, tables, tmp_path):
    folders = (tables, tmp_path / "out")
    history = list(compute_reference_history(tables))
    listing = read_current_listing(tables)
    storage.consolidate_price_history(spark, *folders)
    min_prices_df = prices.historical_min_price(spark, *folders)
    assert not any("listing_history" in file for file in min_prices_df.inputFiles())
    assert_rows(
        min_prices_df.select("product_id", "price_min"),
        [(row[0], row[-1]) for row in history if row[2] == "current"],
    )
    listed_at = {row[0]: row[4] for row in listing}
    joined_df = (
        table_steps.price_history_join(spark, *folders)
        .filter("snapshot_ts IS NOT NULL")
        .drop("price")
    )
    assert_rows(
        joined_df,
        [
            (*row[:2], row[5])
            for row in history
            if row[0] in listed_at and row[1] < listed_at[row[0]]
        ],
    )
    expected = [
        (product, *metrics[:2])
        for product, metrics in compute_reference_ranking(
            tables, listing, tmp_path / "plain"
        ).items()
    ]
    assert_rows(
        ranking.rank_catalog(spark, *folders).select("product_id", "position", "score"),
        expected,
    )


def test_rank_as_of_uses_point_in_time_history(spark, tables, tmp_path):
    history = list(compute_reference_history(tables))
    latest_ts = max((row[4] for row in read_current_listing(tables)), default=0)
    as_of_ts = max(
        (row[1] for row in history if row[1] <= latest_ts - 30 * 86400), default=None
    )
    listing = [(row[0], *row[3:6], as_of_ts) for row in history if row[1] == as_of_ts]
    expected = [
        (as_of_ts, product, *metrics)
        for product, metrics in compute_reference_ranking(
            tables, listing, tmp_path
        ).items()
    ]
    assert_rows(ranking.rank_as_of(spark, tables), expected)


def test_min_price_prunes_later_partitions_and_applies_per_product_cutoff(
    spark, tmp_path, configure
):
    observations = [
        (2 * ts + n, f"p{n}", "u", None, 100 - ts, ts, NOON)
        for ts in range(1, 10)
        for n in (0, 1)
    ]
    listing = [("p0", "u", None, 500, 3), ("p1", "u", None, 500, 6)]
    folders = (
        write_tables(
            tmp_path / "in", current_listing=listing, listing_history=observations
        ),
        tmp_path / "out",
    )
    storage.consolidate_price_history(spark, *folders)
    configure({"spark.sql.adaptive.enabled": "false"})
    min_prices_df = prices.historical_min_price(spark, *folders)
    assert_rows(min_prices_df, [("p0", 500.0, 98.0, 2), ("p1", 500.0, 95.0, 5)])
    assert sum_scan_metric(min_prices_df, "numPartitions") == 5
    assert_rows(
        prices.historical_min_price(spark, *folders, before=2).select("price_min"),
        [(99.0,), (99.0,)],
    )


def test_rerun_rewrites_only_changed_snapshots(spark, tmp_path):
    observations = [(ts, "p1", "u", None, 100, ts, NOON) for ts in (2, 3, 4)]
    fetches = [page(1, 20, None), page(2, 20, 1, p1=70)]
    input_rows = {
        "current_listing": [("p1", "u", None, 10, 9)],
        "listing_history": observations,
        "listing_pages": fetches,
    }
    folders = (write_tables(tmp_path / "in", **input_rows), tmp_path / "out")
    with stopped_before_commit(past.SNAPSHOT_STATES, 1):
        storage.consolidate_price_history(spark, *folders)
    storage.consolidate_price_history(spark, *folders)
    write_tables(
        folders[0],
        listing_history=[*observations, (5, "p1", "u", None, 60, 3, NOON)],
        backup_files=[("listing_1.csv", ",prix\np1,80\n")],
        listing_pages=[*fetches, (3, "/", "/", None, 20, NOON, "<p>closed")],
    )
    history_df = storage.consolidate_price_history(spark, *folders).select(
        "snapshot_ts", "price", "price_min"
    )
    assert_rows(
        history_df,
        [
            (1, 80.0, None),
            (2, 100.0, 80.0),
            (3, 60.0, 80.0),
            (4, 100.0, 60.0),
            (9, 10.0, 60.0),
        ],
    )
    table = past.get_snapshot_table(Workspace(spark, *folders), past.PRICE_HISTORY)
    written_partitions = [
        set(map(int, table.partitions_of(version))) for version in table.versions
    ]
    assert written_partitions == [{2, 3, 4, 9, 20}, {1, 3}]


@pytest.mark.also_on_sample
def test_rerank_compares_rankings_and_recovers_from_interruption(
    spark, tables, tmp_path
):
    old = compute_reference_ranking(
        tables, read_current_listing(tables), tmp_path / "old"
    )
    new = compute_reference_ranking(
        tables, by_hand.get_latest_listing(tables), tmp_path / "new"
    )
    expected = []
    for product in old.keys() | new.keys():
        if product in old and product in new:
            rank_gain = old[product][0] - new[product][0]
            movement = "up" if rank_gain > 0 else "down" if rank_gain else "same"
        else:
            movement = "left" if product in old else "entered"
        pairs = zip(old.get(product, [None] * 4), new.get(product, [None] * 4))
        expected.append(
            (product, movement, *(metric for pair in pairs for metric in pair))
        )
    with stopped_before_commit("price_history", 1):
        ranking.rerank_after_refresh(spark, tables, tmp_path / "out")
    assert_rows(ranking.rerank_after_refresh(spark, tables, tmp_path / "out"), expected)
    assert set(count_table_versions(tmp_path / "out").values()) == {1}


def test_min_price_deduplicates_stored_prices_and_excludes_later_snapshots(
    spark, tmp_path
):
    backups = [
        ("listing_1.csv", ",prix\np1,50\np1,60\n"),
        ("listing_5.csv", ",prix\np1,1\n"),
    ]
    tables = write_tables(
        tmp_path / "in",
        current_listing=[("p1", "u", None, 10, 9)],
        listing_history=[(1, "p1", "u", None, 800, 5, NOON)],
        listing_pages=[
            page(1, 7, None),
            page(2, 7, 1, p1=100),
            page(3, 20, None),
            page(4, 20, 1, p1=2),
        ],
        backup_files=backups,
        **NO_SPECS,
    )
    folders = (tables, tmp_path / "out")
    cleaning.clean_catalog(spark, *folders)
    min_price_by_job = {
        storage.publish_snapshots: 800.0,
        storage.backfill_snapshots: 100.0,
        storage.import_listing_backups: 50.0,
    }
    for snapshot_count, (job, min_price) in enumerate(
        min_price_by_job.items(), start=1
    ):
        job(spark, *folders)
        assert_rows(
            prices.historical_min_price(spark, *folders),
            [("p1", 10.0, min_price, snapshot_count)],
        )
    assert_rows(storage.merge_min_prices(spark, *folders), [("p1", 3, 50.0, 1, 7)])
    assert (
        ranking.rank_catalog(spark, *folders, Preferences(filters=Filters()))
        .first()
        .price_min
        == 50.0
    )


def test_history_jobs_read_archive_of_workspace_bootstrapped_from_pages(
    spark, tmp_path
):
    fetches = [
        page(1, 10, None),
        page(2, 10, 1, gone=500),
        page(3, 20, None),
        page(4, 20, 1, new=300),
    ]
    for fetch_count in (2, 4):
        folders = (
            write_tables(tmp_path / "in", listing_pages=fetches[:fetch_count]),
            tmp_path / "out",
        )
        refresh.refresh_listing(spark, *folders)
    all_offers = [("gone", 500.0), ("new", 300.0)]
    for job in (table_steps.union_batches, storage.consolidate_price_history):
        assert_rows(job(spark, *folders).select("product_id", "price"), all_offers)
    for job in (
        table_steps.dedup_last_wins,
        prices.frequent_products,
        storage.merge_min_prices,
    ):
        assert_rows(job(spark, *folders).select("product_id"), [("gone",)])
    assert {
        row.products
        for row in prices.approx_distinct_products(spark, *folders).collect()
    } == {1}


def test_late_page_reprocesses_only_affected_crawl(spark, tmp_path):
    fetches = [
        page(10 * ts + n, ts, n or None, p1=ts) for ts in (1, 2, 3) for n in (0, 1)
    ]
    late_fetches = [page(40, 2, 2, p2=7), (41, "/", "/", None, 3, NOON, "<p>closed")]
    for available_fetches in (fetches, fetches + late_fetches, fetches + late_fetches):
        tables = write_tables(tmp_path / "in", listing_pages=available_fetches)
        result_df = storage.backfill_snapshots(spark, tables, tmp_path / "out")
    assert_rows(
        result_df.select("snapshot_ts", "product_id"), [(1, "p1"), (2, "p1"), (2, "p2")]
    )
    versions = (
        Workspace(spark, tmp_path / "in", tmp_path / "out")
        .table("crawl_snapshots")
        .versions
    )
    assert [version.label for version in versions] == ["1x2_2x2_3x2", "2x3_3x3"]


def test_merge_min_prices_reads_each_history_file_once(spark, tmp_path, monkeypatch):
    reads = []
    original_source_part = Workspace.source_part
    monkeypatch.setattr(
        Workspace, "source", lambda *_, **__: pytest.fail("read the whole history")
    )
    monkeypatch.setattr(
        Workspace,
        "source_part",
        lambda *args: reads.append(args[2]) or original_source_part(*args),
    )
    for seen_id, price in [(1, 5.0), (2, 8.0)]:
        batch_df = create_small_dataframe(
            spark,
            [(seen_id, "p1", "u", None, price, 9, NOON)],
            INPUT_SCHEMAS["listing_history"],
        )
        batch_df.write.parquet(
            f"{tmp_path}/new files/listing_history.parquet", "append"
        )
        for _ in range(2):
            min_prices_df = storage.merge_min_prices(
                spark, tmp_path / "new files", tmp_path / "out"
            )
            assert_rows(min_prices_df, [("p1", 1, price, 9, 9)])
    assert list(map(len, reads)) == [1, 1] and reads[0] != reads[1]


@pytest.mark.parametrize(
    "job",
    [
        refresh.refresh_listing,
        storage.backfill_snapshots,
        streams.stream_listing_upsert,
        refresh.refresh_cpu_scores,
    ],
)
def test_renamed_column_fails_job_before_any_commit(spark, tmp_path, job):
    tables = write_tables(
        tmp_path / "in", listing_pages=[page(1, 1, None)], chip_pages=[], **NO_SPECS
    )
    for path in (tmp_path / "in").glob("*_pages.parquet"):
        pq.write_table(pq.read_table(path).rename_columns({"html": "body"}), path)
    with pytest.raises(SchemaError, match="html should be string but is missing"):
        job(spark, tables, tmp_path / "out")
    assert not count_table_versions(tmp_path / "out")
