"""Selecting the latest records keeps sort tasks bounded, regardless of file layout or product key skew."""

from datetime import datetime

import pytest

from shelfrank.operators import ordering
from shelfrank.plans import storage
from shelfrank.plans.steps import tables as steps
from tests.support import assert_rows, write_tables

NOON = datetime(2017, 7, 1, 12)
LATEST_SEEN_IDS = {
    "hot": 5999,
    **{f"p{seen_id % 100}": seen_id for seen_id in range(5900, 6000, 10)},
}


@pytest.fixture
def hot_history(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    spark.range(6000, numPartitions=4).selectExpr(
        "id AS seen_id",
        "IF(id % 10 > 0, 'hot', 'p' || id % 100) AS product_id",
        "'u' AS url",
        "string(NULL) AS image_url",
        "double(id) AS price",
        "9L AS snapshot_ts",
        f"TIMESTAMP_NTZ '{NOON}' AS stored_at",
    ).write.parquet(f"{tmp_path}/listing_history.parquet")
    return write_tables(tmp_path, current_listing=[])


def test_union_batches_splits_skewed_partition_before_sorting(spark, hot_history, plan):
    union_df = steps.union_batches(spark, hot_history)
    assert {
        row.product_id: row.seen_id for row in union_df.collect()
    } == LATEST_SEEN_IDS
    assert "skewed" in plan(union_df)


def test_dedup_last_wins_splits_skewed_partition_before_sorting(
    spark, hot_history, plan
):
    deduped_df = steps.dedup_last_wins(spark, hot_history)
    assert_rows(
        deduped_df,
        [
            (product, 9, "u", None, float(seen_id))
            for product, seen_id in LATEST_SEEN_IDS.items()
        ],
    )
    assert "skewed" in plan(deduped_df)


@pytest.mark.parametrize("hot_sightings", [0, 3000])
def test_publish_snapshots_bounds_rows_per_sort_task_with_one_shuffle_partition(
    spark, tmp_path, configure, monkeypatch, hot_sightings
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 200, raising=False)
    captured_dfs = []
    by_snapshot = storage._by_snapshot
    monkeypatch.setattr(
        storage, "_by_snapshot", lambda df: captured_dfs.append(df) or by_snapshot(df)
    )
    keys = [
        (product, ts)
        for product in (None, *(f"p{number}" for number in range(500)))
        for ts in (7, 8, 9)
    ]
    indexed_keys = list(enumerate([*keys, *keys[::5], *[("hot", 9)] * hot_sightings]))
    history = [
        (seen_id, product, "u", None, float(seen_id), ts, NOON)
        for seen_id, (product, ts) in indexed_keys
    ]
    published = storage.publish_snapshots(
        spark, write_tables(tmp_path, listing_history=history, current_listing=[])
    )
    latest = {key: float(seen_id) for seen_id, key in indexed_keys}
    assert_rows(
        published,
        [
            (ts, product, "u", None, price, ts == 9)
            for (product, ts), price in latest.items()
        ],
    )
    per_task = (
        captured_dfs[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in per_task) < 400


def test_hot_key_is_spread_across_partitions_regardless_of_compression(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 100)
    monkeypatch.setattr(
        ordering, "newest", lambda df, *_: df.selectExpr("spark_partition_id() AS task")
    )
    df = spark.range(6000).selectExpr("'hot' AS product_id", "id AS seen_id")
    per_task = (
        ordering.get_latest_records_at_scale(
            df, ["product_id"], ["seen_id"], ["seen_id"]
        )
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in per_task) < 3000
