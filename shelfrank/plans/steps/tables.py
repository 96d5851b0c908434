"""Steps that read, write and combine stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import to_columns
from shelfrank.operators import history, specs
from shelfrank.operators.ordering import get_latest_records_at_scale
from shelfrank.plans.past import (
    PUBLISHED,
    read_archived_prices,
    read_past_observations,
    get_snapshot_table,
)
from shelfrank.sources import backups
from shelfrank.sources.keyed_csv import KeyedCsvTable
from shelfrank.sources.schemas import INPUT_SCHEMAS
from shelfrank.sources.workspace import Workspace


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Parse the listing backups, or those in `backup_dir`, into typed records, with a reason for each invalid one."""
    if backup_dir is not None:
        return backups.read_backup_folder(spark, str(backup_dir))
    return backups.parse_backup_records(
        backups.filter_listing_backups(
            Workspace(spark, data_dir, out_dir).source("backup_files")
        )
    )


def snapshot_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backup_dir: str | None = None,
) -> DataFrame:
    """Count backup files, records and invalid records per snapshot timestamp in the file names."""
    count_exprs = (
        "count(DISTINCT file_path) AS files",
        "count(*) AS records",
        "count(reason) AS bad_records",
    )
    return (
        csv_scan(spark, data_dir, out_dir, backup_dir)
        .groupBy("snapshot_ts")
        .agg(*to_columns(*count_exprs))
    )


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current listing as keyed CSV and read it back with its schema."""
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check("current_listing")
    table = KeyedCsvTable(
        spark, workspace.path("current_listing_csv"), INPUT_SCHEMAS["current_listing"]
    )
    return table.save(workspace.current("current_listing"))


def snapshot_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish only the current listing to its partition of the snapshot table."""
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.check("current_listing")
    table = get_snapshot_table(workspace, PUBLISHED)
    table.save(workspace.current("current_listing"), "published")
    return table.read()


def dedup_last_wins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate observations, keeping the latest per product and snapshot."""
    return history.deduplicate_listings(
        read_past_observations(Workspace(spark, data_dir, out_dir))
    )


def price_history_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Left join listed products to their archived prices. A new product gets one row with null history columns."""
    workspace = Workspace(spark, data_dir, out_dir)
    archived_df = read_archived_prices(workspace).withColumnRenamed(
        "price", "archived_price"
    )
    return (
        workspace.current("current_listing")
        .select("product_id", "price")
        .join(archived_df, "product_id", "left")
    )


def widen_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the missing `garantie` column to the spec table to prepare it for a merge."""
    return specs.with_missing_text_columns(
        Workspace(spark, data_dir, out_dir).current("spec_sheets"), ["garantie"]
    )


def union_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each known product's current listing row, falling back to its latest archived observation."""
    workspace = Workspace(spark, data_dir, out_dir)
    observations_df = read_past_observations(workspace)
    value_columns = observations_df.drop("product_id").columns
    latest_df = get_latest_records_at_scale(
        observations_df, ["product_id"], ["snapshot_ts", "seen_id"], value_columns
    )
    return specs.union_batches(latest_df, workspace.current("current_listing"))
