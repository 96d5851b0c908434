"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from shelfrank.operators.joins import skew_safe_join
from shelfrank.plans import cleaning, crawl, prices, ranking


@pytest.mark.parametrize(
    "job", [crawl.listing_extract, crawl.spec_extract, crawl.offer_extract]
)
def test_each_page_is_parsed_once_and_no_html_is_shuffled(
    spark, awkward_tables, plan, job
):
    plan_text = plan(job(spark, awkward_tables))
    assert (
        plan_text.count("EvalPython"),
        plan_text.count("ArrowEvalPython"),
        plan_text.count("Exchange"),
    ) == (1, 1, 1)
    assert (
        plan_text.index("Exchange")
        < plan_text.index("ArrowEvalPython")
        < plan_text.index("html")
    )


def test_cleaning_prunes_columns_and_avoids_python_udfs_and_shuffles(
    spark, awkward_tables, plan
):
    plan_text = plan(cleaning.storage_features(spark, awkward_tables))
    assert "Python" not in plan_text and "Exchange" not in plan_text
    assert (
        "ReadSchema: struct<product_id:string,stockage:string,usb:string>" in plan_text
    )


def test_price_changes_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, awkward_tables, plan
):
    plan_text = plan(prices.price_changes(spark, awkward_tables))
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_max_by", plan_text)
    assert (
        "ReadSchema: struct<seen_id:bigint,product_id:string,price:double,snapshot_ts:bigint>"
        in plan_text
    )


def test_rank_page_avoids_global_sort(spark, awkward_tables, plan):
    plan_text = plan(ranking.rank_page(spark, awkward_tables))
    assert "TakeOrderedAndProject" in plan_text and "Exchange" not in plan_text


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_tables, plan):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan(ranking.ranking_over_time(spark, awkward_tables)),
    )


def test_skewed_partition_is_split_when_joined_to_aggregate(spark, configure, plan):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).selectExpr("max(payload)", "max(count)")
    assert joined_df.collect()[0][1] == 20_000
    assert "skew=true" in plan(joined_df)
