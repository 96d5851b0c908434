"""Wide spec table with schema evolution on read.

The first version of `wide_specs` has a row for every product. Later versions contain only the products whose
spec sheet changed, with only the columns they use, and are combined through Parquet schema merging. A narrow
listing table maps each product to its current stored sheet, so neither a new label nor a
price refresh rewrites unchanged sheets.
"""

from pyspark.sql import DataFrame

from shelfrank.functions.sql import quoted
from shelfrank.operators import specs
from shelfrank.session import checkpoint_reliably, settle_counted
from shelfrank.sources.schemas import (
    INPUT_SCHEMAS,
    TEXT,
    schema,
    create_small_dataframe,
)
from shelfrank.sources.workspace import Workspace

SHEETS = "wide_specs"
_MEMBERS = "wide_spec_members"
_LABELS = "wide_spec_labels"

_LISTING_COLUMNS = INPUT_SCHEMAS["current_listing"].names
# Spec labels never contain spaces, so they cannot collide with this column name.
_DIGEST_COLUMN = "sheet digest"
_SHEET_KEY = ["product_id", _DIGEST_COLUMN]


def _read_stored_sheets(workspace: Workspace) -> DataFrame:
    table = workspace.table(SHEETS)
    return workspace.spark.read.parquet(
        *map(table.folder, table.versions), mergeSchema=True
    )


def publish_wide_specs(
    workspace: Workspace, products_df: DataFrame, version_label: str
) -> None:
    """Publish `products_df`, the listing with a `specs` map column, as the table's current rows."""
    products_df = checkpoint_reliably(
        products_df.selectExpr(
            *_LISTING_COLUMNS,
            "specs",
            f"md5(coalesce(to_json(specs), '')) AS `{_DIGEST_COLUMN}`",
        )
    )
    sheets_table = workspace.table(SHEETS)
    spec_labels = specs.discover_labels(products_df)
    if not sheets_table.versions:
        sheets_table.save(
            specs.spec_columns(products_df, {name: name for name in spec_labels}),
            version_label,
        )
    else:
        changed_df, changed_count = settle_counted(
            products_df.join(_read_stored_sheets(workspace), _SHEET_KEY, "left_anti")
        )
        if changed_count:
            sheets_table.save(
                specs.spec_columns(
                    changed_df,
                    {name: name for name in specs.discover_labels(changed_df)},
                ),
                version_label,
            )
    workspace.save(
        _LABELS,
        create_small_dataframe(workspace.spark, zip(spec_labels), schema(label=TEXT)),
        version_label,
    )
    workspace.save(_MEMBERS, products_df.drop("specs"), version_label)


def is_published(workspace: Workspace, version_label: str) -> bool:
    """Return whether the table's current rows were published under `version_label`."""
    return workspace.table(_MEMBERS).is_at(version_label)


def read_wide_specs(workspace: Workspace) -> DataFrame:
    """Return one row per product: the listing columns, then one column per spec label in use, sorted by name."""
    members_table = workspace.table(_MEMBERS)
    labels_table = workspace.table(_LABELS)
    listing_df = members_table.read()
    spec_labels = sorted(
        row.label
        for row in labels_table.read_version(
            labels_table.find(members_table.versions[-1].label)
        ).collect()
    )
    columns = list(map(quoted, spec_labels))
    sheets_df = _read_stored_sheets(workspace).select(*_SHEET_KEY, *columns)
    return listing_df.join(sheets_df, _SHEET_KEY).select(*_LISTING_COLUMNS, *columns)
