"""Workspace inputs shared by multiple jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.functions.sql import literal, alias_exprs
from shelfrank.operators.chips import CPU, GPU, with_benchmark_score
from shelfrank.operators.features import select_features
from shelfrank.operators.history import with_lowest_price
from shelfrank.operators.joins import skew_safe_join
from shelfrank.operators.scoring import with_scores
from shelfrank.plans.extracts import get_page_sheets
from shelfrank.plans.lows import get_archived_lows
from shelfrank.plans.past import HISTORY_INPUTS, MIN_PRICES_TABLE, SNAPSHOT_STATES
from shelfrank.preferences import Preferences
from shelfrank.session import repartition_small_input, checkpoint_reliably
from shelfrank.sources.schemas import (
    CATALOG_SCHEMA,
    LABEL_USAGE_SCHEMA,
    create_small_dataframe,
)
from shelfrank.sources.workspace import Workspace

FEATURE_TABLE = "catalog"
SPEC_INPUTS = ("current_listing", *HISTORY_INPUTS, "detail_pages", "image_files")
CATALOG_INPUTS = (
    "current_listing",
    *HISTORY_INPUTS,
    SNAPSHOT_STATES,
    "spec_sheets",
    "cpu_scores",
    "gpu_scores",
)


def get_latest_crawl(workspace: Workspace) -> tuple[int | None, DataFrame]:
    """Return the latest crawl's start time and fetches, filtering on a literal to allow predicate pushdown."""
    fetches = workspace.source("listing_pages")
    crawl_ts = fetches.selectExpr("max(crawl_ts)").first()[0]
    return crawl_ts, fetches.filter(f"crawl_ts = {literal(crawl_ts)}")


def read_spec_sheets(workspace: Workspace) -> DataFrame:
    """Read the spec table, repartitioning it if small, for jobs that parse the text of every sheet."""
    return repartition_small_input(workspace.current("spec_sheets"))


def typed(workspace: Workspace, sheets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the requested feature columns from raw spec sheets, joining benchmark tables only as needed."""
    if {CPU.score, "single_core_benchmark"} & set(columns):
        sheets = with_benchmark_score(sheets, workspace.current(CPU.table), CPU)
    if GPU.score in columns:
        sheets = with_benchmark_score(sheets, workspace.current(GPU.table), GPU)
    return select_features(sheets, columns)


def _is_stored_price_min_current(workspace: Workspace) -> bool:
    """Check whether the `price_min` that a refresh stored in the spec table is up to date with the history.

    The table's label does not track the consolidated history or the minimum price table, so those take precedence.
    """
    has_other_min_prices = workspace.is_saved(SNAPSHOT_STATES) or workspace.is_saved(
        MIN_PRICES_TABLE
    )
    return not has_other_min_prices and workspace.is_current(
        "spec_sheets", *SPEC_INPUTS
    )


def catalog(
    workspace: Workspace,
    columns: Sequence[str],
    where: str = "TRUE",
    need_sheet: bool = False,
) -> DataFrame:
    """Return the requested feature columns for products whose listing row matches `where`.

    Features are read from the saved feature table if it is up to date, and computed otherwise. The history,
    by far the largest input, is read only when `price_min` is requested and the spec table cannot supply it.
    The saved listing, spec and minimum price tables are bucketed, so joining them needs no shuffle.
    """
    if not need_sheet and workspace.is_current(FEATURE_TABLE, *CATALOG_INPUTS):
        return (
            workspace.table(FEATURE_TABLE)
            .read()
            .filter(where)
            .selectExpr(*dict.fromkeys(columns))
        )
    products = workspace.current("current_listing").filter(where)
    sheets = workspace.current("spec_sheets")
    if "price_min" in columns and _is_stored_price_min_current(workspace):
        table = workspace.table("spec_sheets")
        sheets = table.read_version(
            table.versions[-1],
            StructType([*sheets.schema, CATALOG_SCHEMA["price_min"]]),
        )
    elif "price_min" in columns:
        products = with_lowest_price(products, get_archived_lows(workspace))
    elif not workspace.is_saved("current_listing"):
        products = repartition_small_input(products)
    return typed(
        workspace,
        products.join(sheets, "product_id", "inner" if need_sheet else "left"),
        columns,
    )


def with_scraped_specs(
    load_features: Callable[[list[str]], DataFrame],
    sheets: DataFrame,
    preferences: Preferences,
    columns: Sequence[str],
) -> DataFrame:
    """Return the requested product `columns`, which may include the buyer's scraped specs and the `specs` map.

    `load_features` supplies the cleaned features. The rest come from the `sheets` scraped from product pages.
    """
    scraped_exprs = {**preferences.scraped(), "specs": "specs"}
    products = load_features(
        ["url", *(name for name in columns if name not in scraped_exprs)]
    )
    return skew_safe_join(products, sheets, "url").selectExpr(
        *alias_exprs({name: scraped_exprs.get(name, name) for name in columns})
    )


def load_buyer_catalog(
    workspace: Workspace, preferences: Preferences, columns: Sequence[str], where: str
) -> DataFrame:
    """Load the `catalog`, reading product pages only if `columns` includes scraped specs."""
    load_features = partial(catalog, workspace, where=where)
    if {*preferences.scraped(), "specs"}.isdisjoint(columns):
        return load_features(columns)
    return with_scraped_specs(
        load_features, get_page_sheets(workspace), preferences, columns
    )


def unknown_labels(products: DataFrame, preferences: Preferences) -> DataFrame:
    """Return each requested `label` that appears in no product's `specs`, with the `kind` and `feature` using it."""
    requested_labels = create_small_dataframe(
        products.sparkSession, preferences.wished_labels(), LABEL_USAGE_SCHEMA
    )
    return requested_labels.join(
        products.selectExpr("explode(map_keys(specs)) AS label").distinct(),
        "label",
        "left_anti",
    )


def prepare_scoring_input(
    workspace: Workspace, preferences: Preferences, *extra_columns: str
) -> DataFrame:
    """Load the required columns of a buyer's product population, checkpointed because scoring takes several passes."""
    columns = [*preferences.columns(), *extra_columns]
    return checkpoint_reliably(
        load_buyer_catalog(workspace, preferences, columns, preferences.population)
    )


def build_scored_catalog(
    workspace: Workspace, preferences: Preferences, *extra_columns: str
) -> DataFrame:
    """Return a buyer's product population with features, points, `total` and `score`, before filtering."""
    return with_scores(
        prepare_scoring_input(workspace, preferences, *extra_columns), preferences
    )
