"""Saved table layouts avoid shuffles in joins and limit reads during pagination."""

import pytest

from shelfrank.plans import ranking, refresh, searches, storage
from shelfrank.plans.inputs import catalog
from shelfrank.preferences import UNFILTERED_PREFERENCES
from shelfrank.sources.bucketed import BucketedTable
from shelfrank.sources.ranked import Cursor, RankedTable
from shelfrank.sources.saved import SavedTable
from shelfrank.sources.workspace import Workspace
from tests import awkward
from tests.support import (
    assert_rows,
    assert_table,
    count_table_versions,
    sum_scan_metric,
    stated,
    compute_reference_rows,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_catalog_joins_saved_listing_specs_and_min_prices_without_shuffle(
    spark, awkward_tables, tmp_path, plan
):
    folders = (awkward_tables, tmp_path / "my tables")
    storage.bucket_catalog_tables(spark, *folders)
    storage.merge_min_prices(spark, *folders)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    features = catalog(
        Workspace(new_session, *folders),
        ["product_id", "price", "price_min", "ram_gb", "weight_kg"],
    )
    plan_text = plan(features)
    assert plan_text.count("SortMergeJoin") == 2 and "Exchange" not in plan_text
    assert_table(
        features, stated(awkward_tables, "clean_catalog").select(features.columns)
    )
    assert not spark.catalog.listTables()


def test_refreshed_tables_have_matching_buckets(
    spark, awkward_tables, tmp_path, plan, configure
):
    listing = refresh.refresh_listing(spark, awkward_tables, tmp_path)
    sheets = refresh.refresh_specs(spark, awkward_tables, tmp_path)
    configure(NO_BROADCASTS)
    joined = listing.join(sheets, "product_id")
    assert "Exchange" not in plan(joined) and joined.count() == listing.count() > 0


def test_joins_unbucketed_empty_and_differently_bucketed_versions(
    spark, tmp_path, configure
):
    df = spark.range(100)
    SavedTable(spark, str(tmp_path)).save(df)
    table = BucketedTable(spark, str(tmp_path), "id")
    table.save(df)
    configure(NO_BROADCASTS | {"spark.sql.shuffle.partitions": "3"})
    table.save(df)
    table.save(df.filter("FALSE"))
    unbucketed, four_buckets, three_buckets, empty = map(
        table.read_version, table.versions
    )
    assert (
        unbucketed.join(four_buckets, "id")
        .join(three_buckets, "id")
        .join(empty, "id", "left_anti")
        .count()
        == 100
    )


@pytest.mark.parametrize(
    ("after", "groups"),
    [(0, 1), (43_210, 1), (44_998, 2), (39_997, 2), (49_998, 1), (50_000, 0)],
)
def test_page_at_any_offset_reads_at_most_two_row_groups(
    spark, tmp_path, configure, after, groups
):
    ranked = spark.range(1, 50_001, numPartitions=2).selectExpr(
        "id AS position", "string(-id) AS product_id"
    )
    table = RankedTable(
        spark, str(tmp_path), ranked.schema, shelf_rows=10_000, group_rows=500
    )
    table.save(ranked)
    configure({"spark.sql.adaptive.enabled": "false"})
    page = table.read_after(Cursor(1, after), 5)
    assert_rows(
        page,
        [
            (position, str(-position))
            for position in range(after + 1, min(after + 5, 50_000) + 1)
        ],
    )
    assert (
        sum_scan_metric(page, "numOutputRows") == 500 * groups
        and sum_scan_metric(page, "numFiles") <= 2
    )


def test_cursor_pagination_stays_on_same_ranking_when_catalog_changes(
    spark, awkward_tables, tmp_path
):
    folders = (write_tables(tmp_path / "in", **awkward.tables()), tmp_path / "out")
    pages = [
        searches.browse_ranking(
            spark, *folders, UNFILTERED_PREFERENCES, page_size=20
        ).collect()
    ]
    assert (
        ranking.rank_page(spark, *folders, UNFILTERED_PREFERENCES, offset=35).count()
        == 10
    )
    write_tables(folders[0], current_listing=[])
    while cursor := pages[-1][0].next_cursor:
        pages.append(
            searches.browse_ranking(
                spark, *folders, cursor=cursor, page_size=20
            ).collect()
        )
    expected = [
        (row.position, row.product_id, row.score)
        for row in compute_reference_rows(awkward_tables, "score_catalog")
    ]
    assert_rows(
        [(row.position, row.product_id, row.score) for page in pages for row in page],
        expected,
    )
    assert [page[0].previous_cursor for page in pages] == [None, "1:0", "1:20"]
    assert count_table_versions(folders[1]) == {"served_rankings": 1}
    assert searches.browse_ranking(spark, *folders, UNFILTERED_PREFERENCES).isEmpty()


@pytest.mark.parametrize(
    ("cursor", "complaint"), [("next", "is no cursor"), ("7:0", "no ranking number 7")]
)
def test_rejects_invalid_cursor(spark, tmp_path, cursor, complaint):
    with pytest.raises(ValueError, match=complaint):
        searches.browse_ranking(spark, tmp_path, tmp_path, cursor=cursor)
