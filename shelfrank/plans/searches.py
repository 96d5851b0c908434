"""Jobs for exploring the scored catalog: formula search, weight sweeps and pagination."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.formulas import Formula
from shelfrank.functions.sql import literal
from shelfrank.operators import sweeps
from shelfrank.operators.filtering import validate_filters, apply_filters, search_hits
from shelfrank.operators.ordering import number_rows_per_group
from shelfrank.operators.ranking import PAGE_SIZE
from shelfrank.operators.scoring import ranking_order, with_points
from shelfrank.plans.inputs import build_scored_catalog, prepare_scoring_input
from shelfrank.plans.ranking import get_or_create_ranking_version, served_rankings
from shelfrank.preferences import (
    CHOSEN_PRICE,
    DEFAULT_PREFERENCES,
    UNFILTERED_PREFERENCES,
    Preferences,
)
from shelfrank.sources.ranked import Cursor
from shelfrank.sources.workspace import Workspace

# Default searches, used when the buyer provides none.
SAVED_SEARCHES = {
    "value": "(cpu_benchmark + coalesce(gpu_benchmark, 0)) / price >= 8",
    "travel": "weight_kg < 1.5 or 0 < width * depth * height < 1_500_000",
    "series": "matches(model, 'UX 1[345]-') and not panel == 'TN'",
    "cheap_for_brand": "ram_gb >= 8 and price < median(price, by=brand)",
}

# Groups of scoring features that buyers typically weight together.
RULE_GROUPS = {
    "price": (CHOSEN_PRICE,),
    "processor": ("single_core_benchmark", "cores", "min_freq", "max_freq", "tdp_w"),
    "graphics": ("gpu_benchmark",),
    "body": ("weight_kg", "height", "screen_to_body", "material"),
}


def search_by_formula(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = UNFILTERED_PREFERENCES,
    searches: Mapping[str, str] = SAVED_SEARCHES,
) -> DataFrame:
    """Write a ranking for each named search, given as a predicate in `shelfrank.formulas` syntax.

    The catalog is scored once for all searches, and searches do not affect scores. Formulas that are
    malformed or reference an unknown column raise a descriptive error before any data is processed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    search_prefs = preferences.with_formulas(*searches.values())
    validate_filters(spark, search_prefs.filters)
    formulas = {name: Formula(text) for name, text in searches.items()}
    hits_df = search_hits(
        build_scored_catalog(workspace, search_prefs), formulas, preferences.filters
    )
    projected_df = hits_df.select("search", "product_id", "total", "price", "score")
    ranked_df = number_rows_per_group(
        projected_df, ["search"], ranking_order(), "position"
    )
    return workspace.save(
        "search_rankings",
        ranked_df.select("search", "product_id", "position", "price", "score"),
    )


def weight_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    groups: Mapping[str, Sequence[str]] = RULE_GROUPS,
    factors: Sequence[float] = (0.5, 1, 2),
) -> DataFrame:
    """Rank under every combination of weight `factors` across rule `groups`, and write each product's position range.

    Ungrouped rules form one additional group. Z-scores are still computed over the full population, and
    filters apply as usual. Also writes the factors and first page of results for each combination.
    """
    column_aliases = {CHOSEN_PRICE: preferences.price_basis}
    columns_by_group = {
        name: [column_aliases.get(feature, feature) for feature in features]
        for name, features in groups.items()
    }
    sweep = sweeps.Sweep.over(preferences.rules_by_feature(), columns_by_group, factors)
    workspace = Workspace(spark, data_dir, out_dir)
    validate_filters(spark, preferences.filters)
    points_df = apply_filters(
        with_points(prepare_scoring_input(workspace, preferences), preferences),
        preferences.filters,
    )
    rankings_df = sweeps.rank_per_setting(points_df, sweep)
    return workspace.save(
        "weight_sweep",
        sweeps.position_ranges(rankings_df),
        sweep_leaders=sweeps.first_pages(rankings_df, sweep),
    )


def browse_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    cursor: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a saved ranking, with score explanations and cursors for the previous and next pages.

    Without a `cursor`, returns the first page of the buyer's current ranking, saving the ranking if needed. A
    cursor is pinned to its ranking version, so rows are never repeated or skipped even if the catalog is
    refreshed between requests. Each page reads only one or two row groups, regardless of its offset.
    """
    if page_size < 1:
        raise ValueError(f"A page cannot hold {page_size} products.")
    workspace = Workspace(spark, data_dir, out_dir)
    start_cursor = (
        Cursor.parse(cursor)
        if cursor
        else Cursor(get_or_create_ranking_version(workspace, preferences), 0)
    )
    table = served_rankings(workspace)
    end_cursor = start_cursor.moved(page_size)
    cursors = {
        "previous_cursor": (
            str(start_cursor.moved(-page_size)) if start_cursor.after else None
        ),
        "next_cursor": (
            None if table.read_after(end_cursor, 1).isEmpty() else str(end_cursor)
        ),
    }
    page_df = table.read_after(start_cursor, page_size)
    return page_df.selectExpr(
        "*", *(f"string({literal(token)}) AS {name}" for name, token in cursors.items())
    )
