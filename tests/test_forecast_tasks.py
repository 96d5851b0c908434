"""Tests for partitioning the price forecast training data."""

from shelfrank.models import drop_forecast


def test_random_forest_receives_all_examples_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(drop_forecast, "_EXAMPLES_PER_TASK", 300, raising=False)
    monkeypatch.setattr(
        drop_forecast.RandomForestRegressor, "fit", lambda _, training_df: training_df
    )
    prices_df = spark.range(2000).selectExpr(
        "string(id % 100) AS product_id", "id DIV 100 AS snapshot_ts", "1D AS price"
    )
    training_df = drop_forecast.fit(
        drop_forecast.build_examples(prices_df).coalesce(1), 19
    )
    partition_sizes = [
        size
        for _, size in training_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1800 and max(partition_sizes) < 400
