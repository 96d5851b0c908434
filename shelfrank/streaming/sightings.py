"""Streaming jobs over product observations: price ranges, record lows and weekly brand statistics.

Each job takes a streaming DataFrame from any source and returns a writer, to which the caller adds
a checkpoint location and a trigger. Late rows are always accepted, so there is no watermark and seen
ids stay in Spark's state store. With RocksDB, a micro-batch only incurs lookups for its own ids.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfrank.functions.sql import to_columns
from shelfrank.functions.text import folded
from shelfrank.functions.times import utc_date, week_start
from shelfrank.sources.saved import AppendedTable, KeyedTable
from shelfrank.sources.schemas import DATE, DOUBLE, LONG, TEXT, schema
from shelfrank.sources.workspace import Workspace, nullify_non_finite_price
from shelfrank.streaming.feed import batch_label

_OBSERVATION_INPUTS = {
    "listing_history": ("seen_id", "product_id", "snapshot_ts", "price")
}
_ALERTS_SCHEMA = schema(
    seen_id=LONG, product_id=TEXT, snapshot_ts=LONG, price=DOUBLE, previous_low=DOUBLE
)
_SUMMARIES_SCHEMA = schema(
    product_id=TEXT,
    week_start=DATE,
    **dict.fromkeys(["count_all", "price_count"], LONG),
    **dict.fromkeys(["price_min", "price_max", "price_sum"], DOUBLE),
)


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    return nullify_non_finite_price(observations).dropDuplicates(["seen_id"])


def _upsert(table: KeyedTable, changed: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch, even on replay, because evaluating it commits the aggregation state."""
    table.save(changed, batch_label(batch_id))


class PriceRanges:
    """Track each product's observation count and its minimum, maximum and latest price."""

    READS = _OBSERVATION_INPUTS
    _SCHEMA = schema(
        product_id=TEXT,
        sightings=LONG,
        lowest_seen=DOUBLE,
        highest_seen=DOUBLE,
        last_snapshot_ts=LONG,
        last_price=DOUBLE,
    )

    def __init__(self, workspace: Workspace):
        self._ranges = KeyedTable(
            workspace.spark,
            workspace.path("price_ranges"),
            self._SCHEMA,
            ["product_id"],
        )

    def connect(self, observations: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the products updated in each micro-batch."""
        aggregations = to_columns(
            "count(*) AS sightings",
            "min(price) AS lowest_seen",
            "max(price) AS highest_seen",
            "max(snapshot_ts) AS last_snapshot_ts",
            "max_by(price, struct(snapshot_ts, seen_id)) AS last_price",
        )
        ranges = (
            _deduplicate_observations(observations)
            .groupBy("product_id")
            .agg(*aggregations)
        )
        return ranges.writeStream.outputMode("update").foreachBatch(
            partial(_upsert, self._ranges)
        )

    def read(self) -> DataFrame:
        """Return the current statistics for each product."""
        return self._ranges.read()


def _filter_batch_record_lows(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep rows that set a product's record low within their Arrow batch. Few remain, even for a sponsored product."""
    for batch in batches:
        rows = batch.sort_values("seen_id")
        yield rows[
            rows.price == rows.groupby("product_id").price.cummin()
        ].drop_duplicates(["product_id", "price"])


def _update_bucket_state(
    key: tuple[int],
    parts: Iterator[pd.DataFrame],
    state: GroupState,
    below_share: float,
) -> Iterator[pd.DataFrame]:
    """Merge new observations into a bucket's record-low state (products, ids and prices) and yield any alerts."""
    price_histories = defaultdict(list)
    for product_id, seen_id, price in zip(*state.getOption or ()):
        price_histories[product_id].append((seen_id, False, price, 0))
    for batch in parts:
        for seen_id, product_id, snapshot_ts, price, _ in zip(
            *batch.to_numpy(object).T
        ):
            price_histories[product_id].append((seen_id, True, price, snapshot_ts))
    record_lows, alerts = [], []
    for product_id, history in price_histories.items():
        min_price = None
        for seen_id, is_new, price, snapshot_ts in sorted(history):
            if is_new and min_price is not None and price < below_share * min_price:
                alerts.append((seen_id, product_id, snapshot_ts, price, min_price))
            if min_price is None or price < min_price:
                record_lows.append((product_id, seen_id, min_price := price))
    state.update(tuple(map(list, zip(*record_lows))))
    if alerts:
        yield pd.DataFrame(alerts, columns=_ALERTS_SCHEMA.names)


class RecordLowAlerts:
    """Alert when a price is below `below_share` times the product's minimum over known observations with a smaller id.

    Only a record low can trigger an alert or set its threshold, so the state store keeps only record lows,
    and duplicates have no effect. Late rows are evaluated on arrival, and alerts are never retracted.

    Each state key costs one Python call per micro-batch, so products are hashed into `buckets` groups. State
    is looked up by bucket, so do not change the bucket count while reusing a checkpoint.
    """

    READS = _OBSERVATION_INPUTS

    def __init__(
        self, workspace: Workspace, below_share: float = 0.95, buckets: int = 4096
    ):
        self._judge = partial(_update_bucket_state, below_share=below_share)
        self._bucket = f"pmod(xxhash64(product_id), {buckets}) AS bucket"
        self._alerts = AppendedTable(
            workspace.spark, workspace.path("record_low_alerts"), _ALERTS_SCHEMA
        )

    def connect(self, observations: DataFrame) -> DataStreamWriter:
        """Return a writer that appends new alerts."""
        priced = (
            nullify_non_finite_price(observations)
            .where("price > 0")
            .select(_ALERTS_SCHEMA.names[:-1])
        )
        by_bucket = (
            priced.mapInPandas(_filter_batch_record_lows, priced.schema)
            .selectExpr("*", self._bucket)
            .groupBy("bucket")
        )
        state_schema = "products array<string>, ids array<bigint>, lows array<double>"
        alerts = by_bucket.applyInPandasWithState(
            self._judge,
            _ALERTS_SCHEMA,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return alerts.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()

    def _append(self, alerts: DataFrame, batch_id: int) -> None:
        if self._alerts.find(batch_label(batch_id)):
            # Don't append a replayed batch twice, but still evaluate it to commit the state.
            alerts.write.save(format="noop", mode="overwrite")
        else:
            self._alerts.save(alerts, batch_label(batch_id))


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by product and week to reduce skew from sponsored products before the brand join.

    This is done in Arrow because the streaming query supports only one aggregation.
    """
    aggregations = [
        ([], "count_all"),
        *(("price", name) for name in ("count", "min", "max", "sum")),
    ]
    for batch in batches:
        by_week = pa.table(batch).group_by(
            ["product_id", "week_start"], use_threads=False
        )
        yield from by_week.aggregate(aggregations).select(
            _SUMMARIES_SCHEMA.names
        ).to_batches()


class WeeklyBrandPrices:
    """Aggregate observation counts and prices by UTC week and brand. Late rows update their event-time week."""

    READS = _OBSERVATION_INPUTS
    _SCHEMA = schema(
        week_start=DATE,
        brand=TEXT,
        sightings=LONG,
        priced=LONG,
        min_price=DOUBLE,
        max_price=DOUBLE,
        mean_price=DOUBLE,
    )

    def __init__(self, workspace: Workspace):
        key = ["week_start", "brand"]
        workspace.check("spec_sheets")
        self._brands = workspace.current("spec_sheets").selectExpr(
            "product_id", f"{folded('marque')} AS brand"
        )
        self._weeks = KeyedTable(
            workspace.spark, workspace.path("weekly_brand_prices"), self._SCHEMA, key
        )

    def connect(self, observations: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the (week, brand) rows updated in each micro-batch."""
        week_expr = f"{week_start(utc_date('snapshot_ts'))} AS week_start"
        aggregations = to_columns(
            "sum(count_all) AS sightings",
            "sum(price_count) AS priced",
            "min(price_min) AS min_price",
            "max(price_max) AS max_price",
            "try_divide(sum(price_sum), sum(price_count)) AS mean_price",
        )
        weekly_stats = (
            _deduplicate_observations(observations)
            .selectExpr("product_id", week_expr, "price")
            .mapInArrow(_preaggregate_batches, _SUMMARIES_SCHEMA)
            .join(self._brands, "product_id", "left")
            .groupBy(*to_columns("week_start", "coalesce(brand, '') AS brand"))
            .agg(*aggregations)
        )
        return weekly_stats.writeStream.outputMode("update").foreachBatch(
            partial(_upsert, self._weeks)
        )

    def read(self) -> DataFrame:
        """Return the current statistics, including the week in progress."""
        return self._weeks.read()
