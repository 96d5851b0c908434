"""Tests for a single k-means iteration, computed for all restarts at once."""

from shelfrank.models import segments


def test_cluster_stats_are_aggregated_without_exploding_points_per_restart(
    spark, monkeypatch, plan
):
    points_df = spark.range(6, numPartitions=2).selectExpr(
        "array(double(id), 1D) AS point", "2L AS copies", "8D AS prices"
    )
    plans = []
    original_collect = type(points_df).collect
    monkeypatch.setattr(
        type(points_df),
        "collect",
        lambda df: plans.append(plan(df)) or original_collect(df),
    )
    cluster_stats = segments._compute_cluster_stats(
        points_df, {7: [[1.0, 1.0], [99.0, 1.0], [3.0, 1.0]]}, {7: [[0.0, 1.0]] * 3}
    )
    assert list(map(tuple, cluster_stats[7])) == [
        (7, 0, [1.0, 1.0], 4.0, 6, 0, 4.0, (1.0, [2.0, 1.0])),
        (7, 2, [4.0, 1.0], 4.0, 6, 6, 10.0, (4.0, [5.0, 1.0])),
    ]
    assert "Generate" not in plans[0]
