"""Jobs that export and rank catalogs stored as a folder of CSV files."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import alias_exprs, quoted
from shelfrank.operators import chips, history, ranking, scoring
from shelfrank.operators.features import select_features
from shelfrank.operators.filtering import validate_filters, apply_filters
from shelfrank.operators.specs import spec_columns
from shelfrank.preferences import CAUTIOUS_PREFERENCES, DEFAULT_PREFERENCES, Preferences
from shelfrank.session import run_in_parallel, checkpoint_reliably
from shelfrank.sources import backups, csv_folder
from shelfrank.sources.csv_folder import FolderLayout
from shelfrank.sources.keyed_csv import write_keyed_csv
from shelfrank.sources.schemas import LABEL_USAGE_SCHEMA, create_small_dataframe
from shelfrank.sources.workspace import Workspace


def export_csv_folder(workspace: Workspace) -> str:
    """Export the listing, spec and score tables and the backups to a new CSV folder, and return its path."""
    folder = workspace.path(f"csv_folders/{uuid.uuid4().hex}")
    workspace.check(*csv_folder.TABLES, "backup_files")
    run_in_parallel(
        workspace.spark,
        partial(
            csv_folder.write_backups,
            workspace.source("backup_files", optional=True),
            f"{folder}/backups",
        ),
        *(
            partial(write_keyed_csv, workspace.current(name), f"{folder}/{name}.csv")
            for name in csv_folder.TABLES
        ),
    )
    return folder


def _read_csv_folder(
    spark: SparkSession, folder: str, layout: FolderLayout, labels: Sequence[str]
) -> tuple[list[csv_folder.CsvTable], DataFrame]:
    """Read the four CSV tables and the typed backup records in parallel."""
    *tables, backup_records = run_in_parallel(
        spark,
        *(
            partial(csv_folder.read_table, spark, folder, name, layout, labels)
            for name in csv_folder.TABLES
        ),
        lambda: checkpoint_reliably(
            backups.read_backup_folder(spark, folder, layout.backup_prefix)
        ),
    )
    return tables, backup_records


def _rank_csv_folder(
    workspace: Workspace,
    folder: str,
    layout: FolderLayout,
    preferences: Preferences,
    shown_labels: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Return prices for listed products, rankings for scored products, and the accompanying reports."""
    spark = workspace.spark
    label_usages = preferences.wished_labels()
    validate_filters(spark, preferences.filters)
    tables, backup_records = _read_csv_folder(
        spark, folder, layout, [*shown_labels, *(label for *_, label in label_usages)]
    )
    listing, sheets, cpu_scores, gpu_scores = tables

    products = checkpoint_reliably(
        history.with_lowest_price(listing.rows, backup_records.filter("reason IS NULL"))
    )
    enriched = products.filter(preferences.population).join(
        sheets.rows, "product_id", "left"
    )
    enriched = chips.with_benchmark_score(
        chips.with_benchmark_score(enriched, cpu_scores.rows, chips.CPU),
        gpu_scores.rows,
        chips.GPU,
    )
    enriched = enriched.selectExpr("*", *alias_exprs(preferences.scraped()))
    scored = scoring.with_scores(
        checkpoint_reliably(
            select_features(enriched, [*preferences.columns(), "specs"])
        ),
        preferences,
    )
    filtered = apply_filters(scored, preferences.filters)
    points = ranking.rank_products(
        filtered.select(
            "product_id", *scoring.points_columns(filtered), "total", "score"
        )
    )
    scores = spec_columns(
        scored.select("product_id", "total", "score", "specs"),
        {label: label for label in shown_labels},
    )

    invalid_backups = backup_records.filter("reason IS NOT NULL").select(
        *backups.QUARANTINE_SCHEMA.names
    )
    reports = {
        "csv_ranking_points": points,
        "csv_quarantine": reduce(
            DataFrame.unionByName, (table.bad for table in tables), invalid_backups
        ),
        "skipped_backups": csv_folder.find_skipped_files(spark, folder, layout),
        "absent_columns": create_small_dataframe(
            spark,
            (usage for usage in label_usages if usage[-1] not in sheets.header),
            LABEL_USAGE_SCHEMA,
        ),
    }
    positions = points.select("product_id", "position")
    return (
        products.select("product_id", "price", "price_min"),
        scores.join(positions, "product_id", "left"),
        reports,
    )


def rank_from_csv_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Score and rank products directly from a CSV folder, taking lowest prices from its timestamped backups.

    `data_dir` contains `current_listing.csv`, `spec_sheets.csv`, `cpu_scores.csv` and `gpu_scores.csv`, plus
    backups named `listing..._<time>.csv` at any depth. Writes every listed product, with a score if it is
    available and a position if it passes the filters, and the same reports as `adopt_cache_folder`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    folder = str(data_dir).rstrip("/")
    products, rankings, reports = _rank_csv_folder(
        workspace, folder, FolderLayout(), preferences
    )
    return workspace.save(
        "csv_ranking", products.join(rankings, "product_id", "left"), **reports
    )


def adopt_cache_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = CAUTIOUS_PREFERENCES,
    listing_file: str = "offres.csv",
    specs_file: str = "fiches.csv",
    cpu_file: str = "cpu.csv",
    gpu_file: str = "gpu.csv",
    backup_prefix: str = "offres",
    shown_labels: Sequence[str] = ("garantie",),
) -> DataFrame:
    """Rank products from another tool's cache folder, using its file names and headers, without modifying it.

    Rules, filters and formulas may reference any column of the cached spec table by its normalized header,
    and `shown_labels` are copied to the result. Writes every scored product, along with reports of the
    per-rule points of ranked products, unparseable records, CSV files not recognized as backups, and
    preferences that reference missing columns.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    folder = str(data_dir).rstrip("/")
    layout = FolderLayout(
        listing_file, specs_file, cpu_file, gpu_file, backup_prefix, open_specs=True
    )
    products, rankings, reports = _rank_csv_folder(
        workspace, folder, layout, preferences, shown_labels
    )
    columns = [
        *products.columns,
        *map(quoted, shown_labels),
        "total",
        "score",
        "position",
    ]
    return workspace.save(
        "csv_ranking", products.join(rankings, "product_id").select(columns), **reports
    )
