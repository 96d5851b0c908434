"""Tests for record-low alerts, which bucket products to share state rows and Python calls."""

from shelfrank.sources.workspace import Workspace
from shelfrank.streaming.sightings import RecordLowAlerts
from tests.support import assert_rows


def test_bucketed_state_preserves_per_product_min_price_across_restart(spark, tmp_path):
    for start_id, price_factor in ((0, 1.0), (50, 0.5)):
        batch_df = spark.range(start_id, start_id + 50).selectExpr(
            "id AS seen_id",
            "string(id % 50) AS product_id",
            "9L AS snapshot_ts",
            f"{price_factor}D * (id % 50 + 1) AS price",
        )
        batch_df.write.parquet(f"{tmp_path}/in", "append")
        job = RecordLowAlerts(Workspace(spark, tmp_path, tmp_path / "out"), buckets=2)
        writer = job.connect(
            spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/in")
        )
        query = (
            writer.option("checkpointLocation", f"{tmp_path}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert_rows(
        job.read(), [(50 + n, str(n), 9, (n + 1) / 2, n + 1.0) for n in range(50)]
    )
