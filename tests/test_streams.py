"""Tests for streaming jobs under restarts, duplicate delivery and out-of-order data."""

from datetime import datetime, timedelta
from random import Random

import pytest

from shelfrank.plans import streams
from shelfrank.sources.schemas import (
    INPUT_SCHEMAS,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
    create_small_dataframe,
)
from shelfrank.sources.workspace import Workspace
from shelfrank.streaming.fetches import DetailFollowUp, LiveSpecs
from tests import awkward, by_hand
from tests.support import (
    assert_rows,
    assert_table,
    count_table_versions,
    sum_scan_metric,
    stated,
    stopped_before_commit,
    write_tables,
)

NOON = datetime(2017, 7, 1, 12)
SPEC_SHEET_HTML = "<div id=specs><tr><th scope=row>Poids</th><td>2 kg"


def make_observation(seen_id, price, snapshot_ts=9):
    return seen_id, "p1", "u", None, price, snapshot_ts, NOON


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to an input table's directory as a new Parquet file."""

    def append_rows(table_name, rows):
        create_small_dataframe(spark, rows, INPUT_SCHEMAS[table_name]).write.parquet(
            f"{tmp_path}/in/{table_name}.parquet", "append"
        )
        return tmp_path / "in", tmp_path / "out"

    return append_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_min_price, "price_ranges"),
        (streams.stream_record_low_alerts, "record_low_alerts"),
        (streams.stream_weekly_brand_prices, "weekly_brand_prices"),
        (streams.stream_retry_sessions, "fetch_half_hours"),
    ],
)
def test_stream_resumes_after_failure_in_second_batch(
    spark, awkward_tables, tmp_path, job, table
):
    with stopped_before_commit(table, 2):
        job(spark, awkward_tables, tmp_path)
    assert_table(
        job(spark, awkward_tables, tmp_path), stated(awkward_tables, job.__name__)
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (streams.stream_listing_upsert, "live_listing", by_hand.live_listing),
        (streams.stream_spec_upsert, "live_spec_fetches", by_hand.live_specs),
        (streams.stream_detail_followup, "detail_follow_ups", by_hand.follow_ups),
    ],
)
def test_page_stream_resumes_after_failure_in_second_batch(
    spark, awkward_tables, tmp_path, job, table, expected
):
    with stopped_before_commit(table, 2):
        job(spark, awkward_tables, tmp_path)
    assert_rows(job(spark, awkward_tables, tmp_path), expected(awkward_tables))


def test_page_stays_in_retry_queue_until_newer_fetch_has_specs(spark, deliver):
    refetched_at = NOON + timedelta(hours=1)
    io_dirs = deliver(
        "detail_pages",
        [(1, "mended", NOON, None), (2, "broken", NOON, SPEC_SHEET_HTML)],
    )
    streams.stream_spec_upsert(spark, *io_dirs)
    assert_rows(LiveSpecs(Workspace(spark, *io_dirs)).retries(), [("mended", 1, NOON)])
    deliver(
        "detail_pages",
        [
            (3, "mended", refetched_at, SPEC_SHEET_HTML),
            (4, "broken", refetched_at, "<p>"),
        ],
    )
    expected = [("mended", "poids", "2 kg", 3), ("broken", "poids", "2 kg", 2)]
    assert_rows(streams.stream_spec_upsert(spark, *io_dirs), expected)
    assert_rows(
        LiveSpecs(Workspace(spark, *io_dirs)).retries(), [("broken", 4, refetched_at)]
    )


def test_late_observation_alerts_once_without_changing_existing_alerts(spark, deliver):
    streams.stream_record_low_alerts(
        spark,
        *deliver(
            "listing_history", [make_observation(1, 100), make_observation(5, 80)]
        ),
    )
    io_dirs = deliver(
        "listing_history",
        [make_observation(3, 90), make_observation(3, 90), make_observation(5, 80)],
    )
    late_alert = (3, "p1", 9, 90.0, 100.0)
    assert_rows(
        streams.stream_record_low_alerts(spark, *io_dirs),
        [late_alert, (5, "p1", 9, 80.0, 100.0)],
    )


def test_out_of_order_observations_store_same_alerts_as_id_order(
    spark, awkward_tables, deliver
):
    observations = awkward.tables()["listing_history"]
    Random(0).shuffle(observations)
    for batch in (observations[:400], observations[300:]):
        input_dir, output_dir = deliver("listing_history", batch)
    expected = stated(awkward_tables, "stream_record_low_alerts")
    assert_table(
        streams.stream_record_low_alerts(spark, input_dir, output_dir), expected
    )
    assert_table(
        spark.read.parquet(str(output_dir / "record_low_alerts")).drop("version"),
        expected,
    )
    assert count_table_versions(output_dir) == {"record_low_alerts": 3}


def test_late_fetch_merges_two_sessions(spark, deliver):
    half_hour = timedelta(minutes=30)
    fetches = [(1, "u", NOON, None), (2, "u", NOON + 2 * half_hour, "")]
    io_dirs = deliver("detail_pages", fetches)
    assert_rows(
        streams.stream_retry_sessions(spark, *io_dirs), [("u", NOON, NOON, 1, 1, False)]
    )
    deliver("detail_pages", [(3, "u", NOON + half_hour, None), fetches[0]])
    assert_rows(
        streams.stream_retry_sessions(spark, *io_dirs),
        [("u", NOON, NOON + 2 * half_hour, 3, 2, True)],
    )


def test_directory_source_streams_in_place_and_deduplicates_redelivered_rows(
    spark, awkward_tables, deliver
):
    observations = awkward.tables()["listing_history"]
    for batch in (observations[:400], observations[300:]):
        input_dir, output_dir = deliver("listing_history", batch)
        result = streams.stream_min_price(spark, input_dir, output_dir)
    assert_table(result, stated(awkward_tables, "stream_min_price"))
    assert count_table_versions(output_dir)["price_ranges"] == 2 and not list(
        output_dir.glob("streams/*/inbox")
    )


def test_single_file_source_stages_only_new_rows_and_required_columns(spark, tmp_path):
    for row_count in (100, 101):
        input_dir = write_tables(
            tmp_path / "in",
            listing_history=[
                make_observation(seen_id, 5) for seen_id in range(row_count)
            ],
        )
        result = streams.stream_min_price(spark, input_dir, tmp_path / "out", batches=2)
    assert_rows(result, [("p1", 101, 5.0, 5.0, 9, 5.0)])
    staged_df = spark.read.parquet(
        str(tmp_path / "out/streams/PriceRanges/inbox/listing_history")
    )
    assert (
        staged_df.count(),
        len(staged_df.columns),
        count_table_versions(tmp_path / "out")["price_ranges"],
    ) == (101, 4, 3)


def test_batch_does_not_scan_unrelated_days(spark, tmp_path, configure):
    def make_events(days, fetch_id):
        rows = [
            ("u", NOON + timedelta(days=day, seconds=second), fetch_id)
            for day in days
            for second in range(10)
        ]
        return create_small_dataframe(
            spark, rows, schema(url=TEXT, at=TIMESTAMP_NTZ, fetch_id=LONG)
        )

    job = DetailFollowUp(Workspace(spark, tmp_path, tmp_path))
    job.apply(make_events(range(0, 25, 5), None).union(make_events([10], 7)), 0)
    configure({"spark.sql.adaptive.enabled": "false"})
    timeline_df = job.timeline(
        make_events([0, 20], None).selectExpr("*", "unix_date(date(at)) AS day")
    )
    timeline_df.collect()
    assert sum_scan_metric(timeline_df, "numOutputRows") == 20
