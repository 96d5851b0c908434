"""Streaming jobs over fetched pages: live listing, live specs, retry sessions and follow-up fetches.

The first three use Spark's stateful aggregations and upsert the changed rows. The last looks
up earlier rows in its own output tables, which are partitioned by day.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.functions.sql import to_columns
from shelfrank.functions.times import EPOCH
from shelfrank.operators.listings import (
    LISTED_COLUMNS,
    select_valid_products,
    parse_result_pages,
    explode_product_blocks,
)
from shelfrank.operators.ordering import newest, with_preceding_min
from shelfrank.operators.pages import FETCH_ORDER
from shelfrank.operators.specs import parse_sheets, explode_specs
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.saved import AppendedTable, KeyedTable
from shelfrank.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
)
from shelfrank.sources.workspace import Workspace
from shelfrank.streaming.feed import batch_label

_RESULT_PAGE_INPUTS = {
    "listing_pages": ("fetch_id", "catalog_url", "fetched_at", "html")
}
_PRODUCT_PAGE_INPUTS = {"detail_pages": ("fetch_id", "url", "fetched_at", "html")}


def _extract_listed_products(listing_pages: DataFrame) -> DataFrame:
    return select_valid_products(
        explode_product_blocks(
            parse_result_pages(listing_pages.filter("html IS NOT NULL"))
        )
    )


class LiveListing:
    """Maintains the latest record for each product, based on result page fetch time."""

    READS = _RESULT_PAGE_INPUTS
    _SCHEMA = schema(
        product_id=TEXT, url=TEXT, image_url=TEXT, price=DOUBLE, fetch_id=LONG
    )

    def __init__(self, workspace: Workspace):
        self._listing = KeyedTable(
            workspace.spark,
            workspace.path("live_listing"),
            self._SCHEMA,
            ["product_id"],
        )

    def connect(self, listing_pages: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each batch's products. Late-arriving pages never overwrite newer data."""
        order_cols = [*FETCH_ORDER, "position"]
        value_cols = [*LISTED_COLUMNS, "fetch_id"]
        latest_df = newest(
            _extract_listed_products(listing_pages),
            ["product_id"],
            order_cols,
            value_cols,
        )
        return latest_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        """Read the current listing."""
        return self._listing.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        # Write replayed batches again: the aggregation state is only committed when the batch is computed.
        self._listing.save(updates_df, batch_label(batch_id))


class LiveSpecs:
    """Maintains the long-format spec table, where each page's latest spec sheet fully replaces the previous one."""

    READS = _PRODUCT_PAGE_INPUTS
    _PAIRS = schema(url=TEXT, label=TEXT, value=TEXT, fetch_id=LONG)
    _FETCHES = schema(
        url=TEXT, fetch_id=LONG, fetched_at=TIMESTAMP_NTZ, has_specs=BOOLEAN
    )

    def __init__(self, workspace: Workspace):
        self._pairs = KeyedTable(
            workspace.spark, workspace.path("live_specs"), self._PAIRS, ["url"]
        )
        self._fetches = KeyedTable(
            workspace.spark, workspace.path("live_spec_fetches"), self._FETCHES, ["url"]
        )

    def connect(self, detail_pages: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts spec sheets and records whether each page's latest fetch had specs."""
        sheets_df = parse_sheets(detail_pages).selectExpr(
            "*", "coalesce(size(specs) > 0, FALSE) AS has_specs"
        )
        agg_exprs = to_columns(
            "max_by(struct(fetch_id, specs), IF(has_specs, struct(fetched_at, fetch_id), NULL)) AS sheet",
            "max(struct(fetched_at, fetch_id, has_specs)) AS last_fetch",
        )
        return (
            sheets_df.groupBy("url")
            .agg(*agg_exprs)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        """Read the current spec labels and values."""
        return self._pairs.read()

    def retries(self) -> DataFrame:
        """Return each page's latest fetch if it failed or had no specs."""
        return self._fetches.read().filter("NOT has_specs").drop("has_specs")

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df, label = checkpoint_reliably(updates_df), batch_label(batch_id)
        self._pairs.save_once(
            label, lambda: explode_specs(updates_df.select("url", "sheet.*"))
        )
        self._fetches.save_once(label, lambda: updates_df.select("url", "last_fetch.*"))


class RetrySessions:
    """Sessionizes each page's fetches, starting a new session after a gap of more than 30 minutes.

    Fetches in the same 30-minute window always share a session, so the stream keeps one aggregate per
    page and window: at most 48 a day, even during a retry storm. A late-arriving fetch updates only
    its own window, and windows are merged into sessions on read.
    """

    READS = _PRODUCT_PAGE_INPUTS
    _GAP = "INTERVAL 30 MINUTES"
    _HALF_HOURS = schema(
        url=TEXT,
        half_hour=LONG,
        started_at=TIMESTAMP_NTZ,
        attempts=LONG,
        failures=LONG,
        last=schema(fetched_at=TIMESTAMP_NTZ, fetch_id=LONG, succeeded=BOOLEAN),
    )

    def __init__(self, workspace: Workspace):
        key_cols = ["url", "half_hour"]
        self._half_hours = KeyedTable(
            workspace.spark,
            workspace.path("fetch_half_hours"),
            self._HALF_HOURS,
            key_cols,
        )

    def connect(self, detail_pages: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the 30-minute aggregates affected by each batch."""
        agg_exprs = to_columns(
            "min(fetched_at) AS started_at",
            "count(*) AS attempts",
            "count_if(NOT succeeded) AS failures",
            "max(struct(fetched_at, fetch_id, succeeded)) AS last",
        )
        return (
            detail_pages.selectExpr(
                "fetch_id", "url", "fetched_at", "html IS NOT NULL AS succeeded"
            )
            .dropDuplicates(["fetch_id"])
            .groupBy(
                *to_columns(
                    "url", f"(fetched_at - {EPOCH}) DIV {self._GAP} AS half_hour"
                )
            )
            .agg(*agg_exprs)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        """Return sessions with at least one failed fetch, including sessions that are still open."""
        window_spec = "OVER (PARTITION BY url ORDER BY half_hour)"
        same_session_expr = (
            f"started_at <= lag(last.fetched_at) {window_spec} + {self._GAP}"
        )
        agg_exprs = to_columns(
            "max(last.fetched_at) AS ended_at",
            "sum(attempts) AS attempts",
            "sum(failures) AS failures",
            "max(last).succeeded AS recovered",
        )
        return (
            self._half_hours.read()
            .selectExpr(
                "* EXCEPT (started_at)",
                f"IF({same_session_expr}, NULL, started_at) AS opens_at",
            )
            .selectExpr("*", f"max(opens_at) {window_spec} AS started_at")
            .groupBy("url", "started_at")
            .agg(*agg_exprs)
            .filter("failures > 0")
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self._half_hours.save(updates_df, batch_label(batch_id))


def _build_day_partition_filter(days: Iterable[int], *offsets: int) -> str:
    """Build a partition filter that matches any of `days` shifted by any of the `offsets`."""
    partition_days = sorted({day + offset for day in days for offset in offsets})
    return (
        f"day IN ({', '.join(map(str, partition_days))})" if partition_days else "FALSE"
    )


class DetailFollowUp:
    """Matches each product URL on each result page to the first fetch of its detail page within 24 hours.

    The sponsored product is a hot key: it is on every result page and fetched constantly, so a range
    join would cause a row explosion. Instead, both streams are unioned into one timeline per URL.
    Each batch reads only the day partitions it has rows for and the adjacent ones.
    """

    READS = _RESULT_PAGE_INPUTS | _PRODUCT_PAGE_INPUTS
    _PATIENCE = "INTERVAL 24 HOURS"
    _VISITS = schema(url=TEXT, at=TIMESTAMP_NTZ, day=INT)
    _FOLLOW_UPS = schema(
        fetch_id=LONG,
        url=TEXT,
        listed_at=TIMESTAMP_NTZ,
        detail_at=TIMESTAMP_NTZ,
        day=INT,
    )

    def __init__(self, workspace: Workspace):
        spark = workspace.spark
        key_cols = ["day", "fetch_id", "url"]
        self._visits = AppendedTable(
            spark, workspace.path("detail_visits"), self._VISITS, "day"
        )
        self._follow_ups = KeyedTable(
            spark,
            workspace.path("detail_follow_ups"),
            self._FOLLOW_UPS,
            key_cols,
            "day",
        )

    def connect(
        self, listing_pages: DataFrame, detail_pages: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that stores each listing event immediately and updates it when a matching visit arrives."""
        listings_df = _extract_listed_products(listing_pages).selectExpr(
            "url", "fetched_at AS at", "fetch_id"
        )
        visits_df = detail_pages.filter("html IS NOT NULL").selectExpr(
            "url", "fetched_at AS at"
        )
        return listings_df.unionByName(
            visits_df, allowMissingColumns=True
        ).writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of events. Rows with a null `fetch_id` are detail page visits."""
        events_df = checkpoint_reliably(
            batch_df.selectExpr("*", "unix_date(date(at)) AS day")
        )
        label = batch_label(batch_id)
        visits_df = events_df.filter("fetch_id IS NULL").drop("fetch_id")
        self._visits.save_once(label, lambda: visits_df.hint("rebalance", "day"))
        self._follow_ups.save_once(
            label,
            lambda: self._matched(checkpoint_reliably(self.timeline(events_df))).hint(
                "rebalance", "day"
            ),
        )

    def read(self) -> DataFrame:
        """Read all listing events, with a null `detail_at` for those without a matching visit."""
        return self._follow_ups.read().drop("day")

    def timeline(self, events_df: DataFrame) -> DataFrame:
        """Union the listing events that a batch adds or may update with the stored visits that could match them."""
        batch_days = (
            events_df.selectExpr("day", "fetch_id IS NULL AS visited")
            .distinct()
            .collect()
        )
        visited_urls_df = events_df.filter("fetch_id IS NULL").select("url").distinct()
        affected_listings_df = (
            self._follow_ups.read()
            .filter(
                _build_day_partition_filter(
                    (day for day, is_visit in batch_days if is_visit), -1, 0
                )
            )
            .join(visited_urls_df, "url", "left_semi")
            .selectExpr("url", "listed_at AS at", "fetch_id", "day")
        )
        candidate_visits_df = self._visits.read().filter(
            _build_day_partition_filter((day for day, _ in batch_days), -1, 0, 1)
        )
        visits_df = candidate_visits_df.join(
            events_df.select("url").distinct(), "url", "left_semi"
        )
        listings_df = (
            events_df.filter("fetch_id IS NOT NULL")
            .unionByName(affected_listings_df)
            .distinct()
        )
        return listings_df.unionByName(
            visits_df.selectExpr("*", "at AS visited_at"), allowMissingColumns=True
        )

    def _matched(self, timeline_df: DataFrame) -> DataFrame:
        latest_first_order = [f"{EPOCH} - at", "fetch_id IS NOT NULL", "fetch_id"]
        detail_at_expr = f"IF(next_visit <= at + {self._PATIENCE}, next_visit, NULL)"
        return (
            with_preceding_min(
                timeline_df, "url", latest_first_order, "visited_at", "next_visit"
            )
            .filter("fetch_id IS NOT NULL")
            .selectExpr("*", "at AS listed_at", f"{detail_at_expr} AS detail_at")
        )
