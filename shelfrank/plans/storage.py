"""Jobs that import, export, publish and maintain stored tables. All are safe to rerun after an interruption."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import to_columns, literal
from shelfrank.functions.times import format_month, utc_date
from shelfrank.operators import history, listings
from shelfrank.plans import past
from shelfrank.plans.lows import ROLLUP_LAG_DAYS, roll_up_min_prices
from shelfrank.plans.past import MIN_PRICES_TABLE, get_snapshot_table
from shelfrank.session import (
    run_in_parallel,
    checkpoint_reliably,
    materialize_as_parquet,
)
from shelfrank.sources import backups
from shelfrank.sources.keyed_csv import KeyedCsvTable
from shelfrank.sources.saved import AppendedTable, PartitionedTable
from shelfrank.sources.schemas import (
    DOUBLE,
    INPUT_SCHEMAS,
    LONG,
    SNAPSHOT_SCHEMA,
    TEXT,
    schema,
    create_small_dataframe,
)
from shelfrank.sources.workspace import BACKUP_LABEL, Workspace

_CRAWLS_PER_COMMIT = 8
_COUNTED_PRICES_SCHEMA = schema(
    product_id=TEXT, snapshot_ts=LONG, seen_id=LONG, price=DOUBLE, month=TEXT
)
_LOADS_SCHEMA = schema(
    product_id=TEXT, snapshot_ts=LONG, seen_id=LONG, price=DOUBLE, load=TEXT
)
_STATES_SCHEMA = schema(snapshot_ts=LONG, state=TEXT)
_FILES_SCHEMA = schema(path=TEXT, length=LONG, modified=LONG)
_MONTHLY_LOWS_SCHEMA = schema(
    product_id=TEXT,
    month=TEXT,
    snapshots=LONG,
    price_min=DOUBLE,
    price_min_ts=LONG,
    last_snapshot_ts=LONG,
)


def _by_snapshot(rows: DataFrame) -> DataFrame:
    """Rebalance by snapshot so that small snapshots get a single file and large ones are split across tasks."""
    return rows.hint("rebalance", "snapshot_ts")


def _import_new_backups(
    workspace: Workspace,
    paths_df: DataFrame,
    label: str,
    read_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Import the new backups in `paths_df`. `read_records` returns the typed records for a subset of the paths."""
    spark = workspace.spark
    imported_table = get_snapshot_table(workspace, past.IMPORTED)
    file_registry = AppendedTable(
        spark, workspace.path("imported_files"), schema(file_path=TEXT)
    )
    quarantine_table = AppendedTable(
        spark, workspace.path("quarantined_records"), backups.QUARANTINE_SCHEMA
    )
    file_registry.save_once(
        label, partial(paths_df.join, file_registry.read(), "file_path", "left_anti")
    )
    for version in file_registry.versions:
        if not imported_table.find(version.label):
            records_df = checkpoint_reliably(
                read_records(file_registry.read_version(version))
            )
            valid_df = records_df.filter("reason IS NULL")
            invalid_df = records_df.filter("reason IS NOT NULL")
            quarantine_table.save_once(
                version.label,
                partial(invalid_df.selectExpr, *backups.QUARANTINE_SCHEMA.names),
            )
            imported_table.save(
                _by_snapshot(valid_df.selectExpr(*backups.IMPORTED_SCHEMA.names)),
                version.label,
            )
    return imported_table.read()


def _import_backups(workspace: Workspace) -> DataFrame:
    workspace.check("backup_files")
    files_df = backups.filter_listing_backups(workspace.source("backup_files"))

    def read_records(paths_df: DataFrame) -> DataFrame:
        return backups.parse_backup_records(
            files_df.join(paths_df, "file_path", "left_semi")
        )

    return _import_new_backups(
        workspace,
        files_df.select("file_path"),
        workspace.stamp("backup_files"),
        read_records,
    )


def import_listing_backups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backup_dir: str | None = None,
    backup_prefix: str = backups.DEFAULT_BACKUP_PREFIX,
) -> DataFrame:
    """Load the listing's timestamped CSV backups into a typed history table, quarantining invalid records.

    Backups are read from the `backup_files` table or, if `backup_dir` is set, from files of any size under it
    named `<backup_prefix>..._<time>.csv`. New files are added to a registry before they are read.
    A restart completes only the pending registry entries, and a registered file is never imported twice.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    if backup_dir is None:
        return _import_backups(workspace)
    folder_args = (spark, str(backup_dir), backup_prefix)
    paths_df = backups.list_backup_folder(*folder_args)
    label = paths_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(file_path)), 0))"
    ).first()[0]
    return _import_new_backups(
        workspace, paths_df, label, partial(backups.read_backup_folder, *folder_args)
    )


def export_specs_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw spec table as keyed CSV and read it back."""
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check("spec_sheets")
    table = KeyedCsvTable(
        spark, workspace.path("spec_sheets_csv"), INPUT_SCHEMAS["spec_sheets"]
    )
    return table.save(workspace.current("spec_sheets"))


def publish_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every listing version as one partition of a history table, one row per product.

    The current listing is published and then republished, as happens after every correction.
    Republishing overwrites only that listing's partition.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check("listing_history", "current_listing")
    table = get_snapshot_table(workspace, past.PUBLISHED)
    label = workspace.stamp(
        *(name for name in past.HISTORY_INPUTS if name != past.PUBLISHED)
    )
    table.save_once(
        label,
        lambda: _by_snapshot(
            history.deduplicate_listings(past.read_past_observations(workspace))
        ),
    )
    current_df = workspace.current("current_listing").selectExpr(*SNAPSHOT_SCHEMA.names)
    table.save(current_df, "published")
    table.save(current_df, "republished")
    latest_ts = max(map(int, table.partitions()), default=None)
    return table.read().selectExpr(
        "*", f"snapshot_ts = {literal(latest_ts)} AS is_current"
    )


def materialize_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a cached listing at each lifecycle stage: computed, reused, force-refreshed and backed up.

    The first `materialize` call is given the latest archived listing, and the next two the current listing.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check("listing_history", "current_listing")
    table = workspace.table("cached_listing")

    def read_latest_archived_listing() -> DataFrame:
        observations_df = past.read_past_observations(workspace)
        latest_ts = observations_df.selectExpr("max(snapshot_ts)").first()[0]
        return history.deduplicate_listings(
            observations_df.filter(f"snapshot_ts = {literal(latest_ts)}")
        ).drop("snapshot_ts")

    def read_current_listing() -> DataFrame:
        return workspace.current("current_listing").drop("snapshot_ts")

    def with_stage(stage: str, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(f"{literal(stage)} AS stage", "*")

    return (
        with_stage("computed", table.materialize(read_latest_archived_listing))
        .unionByName(with_stage("reused", table.materialize(read_current_listing)))
        .unionByName(
            with_stage("forced", table.materialize(read_current_listing, force=True))
        )
        .unionByName(with_stage("backup", table.read_version(table.versions[-2])))
    )


def bucket_catalog_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the input listing and spec sheets to the output directory as bucketed tables and return their join.

    Refreshes already bucket these tables. This job is for catalogs that are ranked often before
    their first refresh, so that downstream jobs avoid shuffling the spec sheets.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table_names = ("current_listing", "spec_sheets")
    workspace.check(*table_names)
    unsaved_names = (name for name in table_names if not workspace.is_saved(name))
    run_in_parallel(
        spark,
        *(
            partial(workspace.table(name).save, workspace.source(name), BACKUP_LABEL)
            for name in unsaved_names
        ),
    )
    listing_df, sheets_df = map(workspace.current, table_names)
    return listing_df.join(sheets_df, "product_id", "left")


def _backfill_crawls(
    workspace: Workspace, crawls_per_commit: int = _CRAWLS_PER_COMMIT
) -> DataFrame:
    workspace.check("listing_pages")
    table = get_snapshot_table(workspace, past.CRAWLS)
    fetches_df = workspace.source("listing_pages")
    fetch_counts = dict(fetches_df.groupBy("crawl_ts").count().collect())
    for crawl_batch in map(
        dict,
        batched(
            sorted(fetch_counts.items() - table.fetch_counts().items()),
            crawls_per_commit,
        ),
    ):
        parsed_df = listings.parse_crawled_pages(
            fetches_df.filter(f"crawl_ts IN ({', '.join(map(literal, crawl_batch))})")
        )
        table.save_crawls(
            listings.build_snapshots(
                listings.listed_blocks(parsed_df, listings.page_counts(parsed_df))
            ),
            crawl_batch,
        )
    return table.read()


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crawls_per_commit: int = _CRAWLS_PER_COMMIT,
) -> DataFrame:
    """Backfill missing crawl snapshots, processing up to `crawls_per_commit` crawls per scan of the pages.

    Each commit records the completed crawls and their fetch counts. A restart resumes from the
    last commit, and a late-arriving page causes only its own crawl to be reprocessed.
    """
    return _backfill_crawls(Workspace(spark, data_dir, out_dir), crawls_per_commit)


class _HistorySource(NamedTuple):
    """A price history source: its `rows`, and per-snapshot `states` used for change detection."""

    rows: DataFrame
    states: list[tuple[int, str]]


def _build_stored_source(workspace: Workspace, name: str) -> _HistorySource:
    table = get_snapshot_table(workspace, name)
    return _HistorySource(
        table.read(),
        [
            (int(ts), path.removeprefix(table.path))
            for ts, path in table.partition_folders()
        ],
    )


def _build_current_listing_source(workspace: Workspace) -> _HistorySource:
    listing_df = workspace.current("current_listing")
    stamp = workspace.stamp("current_listing")
    return _HistorySource(
        listing_df,
        [
            (row.snapshot_ts, stamp)
            for row in listing_df.select("snapshot_ts").distinct().collect()
        ],
    )


def _build_input_history_source(workspace: Workspace) -> _HistorySource:
    """Build the source for the input history.

    It is unpartitioned, so snapshot changes are detected by checksums, recomputed when its files change.
    """
    observations_df = past.read_input_observations(workspace)
    checksum_columns = to_columns(
        "concat_ws(':', count(*), sum(hash(seen_id, product_id, url, image_url, price))) AS checksum"
    )
    compute_checksums = partial(
        observations_df.groupBy("snapshot_ts").agg, *checksum_columns
    )
    checksums_df = workspace.table("sighting_checksums").save_once(
        workspace.stamp("listing_history"), compute_checksums
    )
    return _HistorySource(observations_df, checksums_df.collect())


def _load_source(
    workspace: Workspace, name: str, raw_input: str, load: Callable[[Workspace], object]
) -> _HistorySource:
    if workspace.has_source(raw_input):
        load(workspace)
    return _build_stored_source(workspace, name)


def _get_history_sources(workspace: Workspace) -> dict[str, _HistorySource]:
    """Return the history sources in order of precedence.

    Published snapshots are copies, so they are used only when no other source has the snapshot.
    """
    readers = {
        "current": partial(_build_current_listing_source, workspace),
        "replaced": partial(_build_stored_source, workspace, past.ARCHIVE),
        "archive": partial(_build_input_history_source, workspace),
        "crawl": partial(
            _load_source, workspace, past.CRAWLS, "listing_pages", _backfill_crawls
        ),
        "backup": partial(
            _load_source, workspace, past.IMPORTED, "backup_files", _import_backups
        ),
    }
    sources = dict(zip(readers, run_in_parallel(workspace.spark, *readers.values())))
    known_timestamps = {ts for source in sources.values() for ts, _ in source.states}
    published_df, states = _build_stored_source(workspace, past.PUBLISHED)
    return sources | {
        "published": _HistorySource(
            published_df,
            [(ts, state) for ts, state in states if ts not in known_timestamps],
        )
    }


def _read_stored_states(workspace: Workspace, label: str) -> dict[int, str]:
    """Read the stored snapshot states, invalidating snapshots overwritten by an interrupted run on other inputs."""
    table = get_snapshot_table(workspace, past.PRICE_HISTORY)
    states = past.read_snapshot_states(workspace)
    for version in reversed(table.versions):
        if version.label == label or workspace.table(past.SNAPSHOT_STATES).find(
            version.label
        ):
            break
        states |= dict.fromkeys(map(int, table.partitions_of(version)), "unfinished")
    return states


def _merge_by_precedence(source_dfs: dict[str, DataFrame]) -> DataFrame:
    """Keep the highest-precedence row per product and snapshot, repartitioned by snapshot.

    `source_dfs` must be in order of precedence. The archive is by far the largest source, so the others
    are merged first and unioned with it. A single shuffle then selects the latest observation, applies
    the precedence and repartitions.
    """
    if "archive" not in source_dfs:
        return _by_snapshot(history.select_offers_by_priority(source_dfs))
    observations_df = source_dfs["archive"].selectExpr("*", "'archive' AS source")
    if other_dfs := {name: df for name, df in source_dfs.items() if name != "archive"}:
        # Materialize to avoid recomputation: the observations are counted and sampled before the shuffle.
        observations_df = observations_df.unionByName(
            materialize_as_parquet(history.select_offers_by_priority(other_dfs)),
            allowMissingColumns=True,
        )
    return history.deduplicate_listings(observations_df, list(source_dfs))


def _consolidate_history(workspace: Workspace) -> None:
    """Write the snapshots whose sources have changed, then save the state of every snapshot."""
    sources = _get_history_sources(workspace)
    source_states_by_ts = defaultdict(list)
    for name, source in sources.items():
        for ts, state in source.states:
            source_states_by_ts[ts].append((name, state))
    table = get_snapshot_table(workspace, past.PRICE_HISTORY)
    label = workspace.stamp(*past.CONSOLIDATED_INPUTS)
    states = {
        ts: workspace.stamp(settings=source_states)
        for ts, source_states in source_states_by_ts.items()
    }
    changed_states = dict(
        states.items() - _read_stored_states(workspace, label).items()
    )
    source_dfs = {
        name: source.rows.filter(
            f"snapshot_ts IN ({', '.join(map(literal, sorted(timestamps)))})"
        )
        for name, source in sources.items()
        if (timestamps := {ts for ts, _ in source.states if ts in changed_states})
    }
    if source_dfs and not table.is_at(label):
        table.save(
            _merge_by_precedence(source_dfs).replace(
                ["replaced", "published"], "archive", "source"
            ),
            label,
        )
    elif not table.versions:
        table.save(table.read(), label)
    workspace.save(
        past.SNAPSHOT_STATES,
        create_small_dataframe(workspace.spark, states.items(), _STATES_SCHEMA),
        label,
    )


def publish_price_history(workspace: Workspace) -> DataFrame:
    """Refresh the consolidated history if it is stale and return it, as a stage of a larger job."""
    if not workspace.table(past.SNAPSHOT_STATES).is_at(
        workspace.stamp(*past.CONSOLIDATED_INPUTS)
    ):
        workspace.check(*past.CONSOLIDATED_INPUTS)
        _consolidate_history(workspace)
    return past.read_consolidated_history(workspace)


def consolidate_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the current listing, archive, unpublished crawls and backups into one price history table.

    For each product and snapshot, sources take precedence in that order. A rerun parses only
    crawls with new pages and new backups, and rewrites only the snapshots that changed.
    `price_min`, the minimum price before each row, is computed on read so that backfilling a snapshot
    does not rewrite later partitions.
    """
    return history.with_prior_min_price(
        publish_price_history(Workspace(spark, data_dir, out_dir))
    )


def roll_up_price_lows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settled_days: float = ROLLUP_LAG_DAYS,
) -> DataFrame:
    """Roll up older history into one row per product, so that rankings read only recent snapshots.

    Snapshots more than `settled_days` older than the listing are included. Returns each product's minimum
    price and number of priced snapshots in that range. A rerun adds only newly eligible snapshots.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    publish_price_history(workspace)
    return roll_up_min_prices(workspace, settled_days).selectExpr(
        "product_id", "price AS price_min", "priced AS priced_snapshots"
    )


def _ingest_new_history_files(workspace: Workspace, stamp: str) -> AppendedTable:
    """Ingest each new history file once and store the deduplicated prices, partitioned by arrival month."""
    file_registry = AppendedTable(
        workspace.spark, workspace.path("loaded_history_files"), _FILES_SCHEMA
    )
    loads_table = AppendedTable(
        workspace.spark, workspace.path("history_loads"), _LOADS_SCHEMA, "load"
    )
    if workspace.has_source("listing_history"):
        new_files_df = checkpoint_reliably(
            workspace.source_files("listing_history").join(
                file_registry.read(), _FILES_SCHEMA.names, "left_anti"
            )
        )
        if paths := [file.path for file in new_files_df.collect()]:
            observations_df = workspace.source_part("listing_history", paths)
            incoming_df = observations_df.selectExpr(
                "*", f"{format_month('stored_at')} AS load"
            )
            loads_table.save_once(
                stamp, lambda: history.counted_prices(incoming_df, "load")
            )
            file_registry.save(new_files_df, stamp)
    return loads_table


def _merge_loads(workspace: Workspace, stamp: str) -> DataFrame:
    prices_table = PartitionedTable(
        workspace.spark,
        workspace.path("counted_prices"),
        _COUNTED_PRICES_SCHEMA,
        "month",
    )
    monthly_min_table = PartitionedTable(
        workspace.spark,
        workspace.path("monthly_min_prices"),
        _MONTHLY_LOWS_SCHEMA,
        "month",
    )
    month_expr = f"{format_month(utc_date('snapshot_ts'))} AS month"
    workspace.check("listing_history")
    loads_table = _ingest_new_history_files(workspace, stamp)
    for version in loads_table.versions:
        for load_month in sorted(loads_table.partitions_of(version)):
            label = f"{load_month}_{version.number}"
            if monthly_min_table.find(label):
                continue
            incoming_df = (
                loads_table.read_version(version)
                .filter(f"load = {literal(load_month)}")
                .drop("load")
            )
            affected_months = (
                literal(row.month)
                for row in incoming_df.selectExpr(month_expr).distinct().collect()
            )
            existing_df = (
                prices_table.read()
                .filter(f"month IN ({', '.join(affected_months)})")
                .drop("month")
            )
            merged_df = history.counted_prices(existing_df.unionByName(incoming_df))
            stored_df = prices_table.save_once(
                label, partial(merged_df.selectExpr, "*", month_expr)
            )
            monthly_min_table.save(
                history.merge_min_price_summaries(
                    history.to_min_price_summaries(stored_df), ["product_id", "month"]
                ),
                label,
            )
    return history.merge_min_price_summaries(monthly_min_table.read(), ["product_id"])


def merge_min_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each product's minimum archived price from monthly loads, reading each history file once.

    A late-arriving row can replace an observation and raise the minimum, which a running minimum cannot
    handle. Minimums are therefore stored per snapshot month, and a load recomputes only the affected
    months. While they are up to date, scoring jobs with the same output directory read them
    instead of the history. Listings that other jobs stored in that directory are also included.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    stamp = workspace.stamp("listing_history")
    stored_observations_df = past.read_stored_observations(workspace)
    if (
        not (
            workspace.has_source("listing_history")
            or workspace.is_saved("current_listing")
        )
        and stored_observations_df is None
    ):
        raise FileNotFoundError(workspace.source_path("listing_history"))
    min_prices_df = workspace.refresh(
        MIN_PRICES_TABLE, stamp, partial(_merge_loads, workspace, stamp)
    )
    if stored_observations_df is None:
        return min_prices_df
    return history.merge_min_price_summaries(
        min_prices_df.unionByName(
            history.to_min_price_summaries(stored_observations_df).select(
                *min_prices_df.columns
            )
        ),
        ["product_id"],
    )
