"""The unified price history used by all jobs, as of the current listing.

Refreshes archive the listing they replace, and other jobs publish snapshots, backfill crawls and
import backups. All such sources in the output directory are combined and deduplicated by product and
snapshot. Only snapshots older than the listing count as history. Once the sources are consolidated into
one table partitioned by snapshot, jobs read only the partitions that precede the listing.
"""

from pyspark.sql import DataFrame

from shelfrank.functions.sql import literal
from shelfrank.operators import history
from shelfrank.sources import backups
from shelfrank.sources.saved import AppendedTable, PartitionedTable, Version
from shelfrank.sources.schemas import DOUBLE, LONG, SNAPSHOT_SCHEMA, TEXT, schema
from shelfrank.sources.workspace import Workspace

ARCHIVE = "listing_archive"
PUBLISHED = "listing_snapshots"
CRAWLS = "crawl_snapshots"
IMPORTED = "imported_listings"
MIN_PRICES_TABLE = "min_prices"

# Snapshot tables in priority order: for each product and snapshot, the first table with a row takes precedence.
_SNAPSHOT_TABLES = (ARCHIVE, PUBLISHED, CRAWLS, IMPORTED)
HISTORY_INPUTS = ("listing_history", *_SNAPSHOT_TABLES)

# The consolidated history, the state table that tracks each snapshot's sources, and their inputs.
PRICE_HISTORY = "price_history"
SNAPSHOT_STATES = "price_history_states"
CONSOLIDATED_INPUTS = (
    "current_listing",
    *HISTORY_INPUTS,
    "listing_pages",
    "backup_files",
)

_CONSOLIDATED_SCHEMA = schema(
    product_id=TEXT,
    snapshot_ts=LONG,
    source=TEXT,
    url=TEXT,
    image_url=TEXT,
    price=DOUBLE,
)


def _parse_crawl_label(version: Version) -> dict[str, str]:
    return dict(crawl.partition("x")[::2] for crawl in version.label.split("_"))


class CrawlTable(PartitionedTable):
    """Snapshots built from crawls. Each version's label lists its crawl timestamps and their fetch counts."""

    def save_crawls(self, df: DataFrame, fetch_counts: dict[int, int]) -> None:
        """Overwrite the snapshots of the given crawls, including crawls that now produce no rows."""
        self.save(
            df,
            "_".join(f"{crawl_ts}x{count}" for crawl_ts, count in fetch_counts.items()),
        )

    def fetch_counts(self) -> dict[int, int]:
        """Return the fetch count of each completed crawl as of its last read, keyed by crawl timestamp."""
        return {
            int(ts): int(count or 0)
            for version in self.versions
            for ts, count in _parse_crawl_label(version).items()
        }

    def partitions(self) -> dict[str, str]:
        partition_dirs = {}
        for version in self.versions:
            partition_dirs |= dict.fromkeys(
                _parse_crawl_label(version)
            ) | self.partitions_of(version)
        return {crawl_ts: path for crawl_ts, path in partition_dirs.items() if path}


def get_snapshot_table(
    workspace: Workspace, name: str
) -> PartitionedTable | AppendedTable:
    """Return the named snapshot table, partitioned by `snapshot_ts`."""
    table_cls = {
        CRAWLS: CrawlTable,
        ARCHIVE: AppendedTable,
        IMPORTED: AppendedTable,
    }.get(name, PartitionedTable)
    table_schema = {
        IMPORTED: backups.IMPORTED_SCHEMA,
        PRICE_HISTORY: _CONSOLIDATED_SCHEMA,
    }.get(name, SNAPSHOT_SCHEMA)
    return table_cls(workspace.spark, workspace.path(name), table_schema, "snapshot_ts")


def read_snapshot_states(workspace: Workspace) -> dict[int, str]:
    """Return a digest of each consolidated snapshot's inputs, keyed by snapshot timestamp."""
    return (
        dict(workspace.table(SNAPSHOT_STATES).read().collect())
        if workspace.is_saved(SNAPSHOT_STATES)
        else {}
    )


def is_consolidated(workspace: Workspace) -> bool:
    """Check whether the consolidated history is up to date with its sources."""
    return workspace.is_current(SNAPSHOT_STATES, *CONSOLIDATED_INPUTS)


def read_consolidated_history(workspace: Workspace) -> DataFrame:
    """Read all snapshots of the consolidated history. Filtering on `snapshot_ts` prunes partitions."""
    return get_snapshot_table(workspace, PRICE_HISTORY).read_partitions(
        read_snapshot_states(workspace)
    )


def _filter_as_of_listing(workspace: Workspace, prices: DataFrame) -> DataFrame:
    if workspace.is_saved("current_listing") or workspace.has_source("current_listing"):
        return history.filter_before_listing(
            prices, workspace.current("current_listing")
        )
    return prices


def read_input_observations(workspace: Workspace) -> DataFrame:
    """Read the input history, which is absent in a workspace bootstrapped from its own first crawl."""
    return workspace.source(
        "listing_history",
        optional=any(map(workspace.is_saved, ("current_listing", *_SNAPSHOT_TABLES))),
    )


def union_stored_observations(workspace: Workspace, input_df: DataFrame) -> DataFrame:
    """Union input history rows with `read_stored_observations`, projected to the columns of `input_df`."""
    stored_df = read_stored_observations(workspace)
    return (
        input_df
        if stored_df is None
        else input_df.unionByName(stored_df.select(*input_df.columns))
    )


def read_stored_observations(workspace: Workspace) -> DataFrame | None:
    """Return one stored observation per product and snapshot missing from the input history.

    Archived listings are historical by definition. The other tables are filtered to snapshots that precede
    the current listing. Returns None if no snapshots are stored.
    """
    tables = {
        name: get_snapshot_table(workspace, name)
        for name in _SNAPSHOT_TABLES
        if workspace.is_saved(name)
    }
    timestamps = {
        ts
        for table in tables.values()
        for version in table.versions
        for ts in table.partitions_of(version)
    }
    if not timestamps:
        return None
    listings = {
        name: (
            table.read()
            if name == ARCHIVE
            else _filter_as_of_listing(workspace, table.read())
        )
        for name, table in tables.items()
    }
    input_df = read_input_observations(workspace).filter(
        f"snapshot_ts IN ({', '.join(literal(int(ts)) for ts in sorted(timestamps))})"
    )
    return (
        history.select_offers_by_priority(listings)
        .join(
            input_df.select("product_id", "snapshot_ts").distinct(),
            ["product_id", "snapshot_ts"],
            "left_anti",
        )
        .selectExpr(
            "* EXCEPT (source)",
            "0L AS seen_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS stored_at",
        )
    )


def read_past_observations(workspace: Workspace) -> DataFrame:
    """Read all historical observations with the `listing_history` schema."""
    return union_stored_observations(workspace, read_input_observations(workspace))


def read_archived_prices(workspace: Workspace) -> DataFrame:
    """Read one `price` per `product_id` and historical `snapshot_ts`, using the consolidated history if up to date."""
    if is_consolidated(workspace):
        return _filter_as_of_listing(
            workspace,
            read_consolidated_history(workspace).select(
                "product_id", "snapshot_ts", "price"
            ),
        )
    return union_stored_observations(
        workspace,
        history.counted_prices(read_input_observations(workspace)).drop("seen_id"),
    )
