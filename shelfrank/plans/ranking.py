"""Jobs that score, rank and explain the catalog based on a buyer's preferences."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.easing import EASINGS, ease
from shelfrank.functions.sql import sum_terms, to_columns, literal
from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.operators import explain, history, market, ranking, repair, scoring
from shelfrank.operators.filtering import validate_filters, apply_filters
from shelfrank.operators.ordering import top_n
from shelfrank.operators.scaling import with_zscores
from shelfrank.operators.scoring import points_columns
from shelfrank.plans.extracts import get_page_sheets
from shelfrank.plans.inputs import (
    CATALOG_INPUTS,
    load_buyer_catalog,
    catalog,
    build_scored_catalog,
    prepare_scoring_input,
    read_spec_sheets,
    typed,
    unknown_labels,
    with_scraped_specs,
)
from shelfrank.plans.lows import get_partial_lows_before, roll_up_min_prices
from shelfrank.plans.past import read_archived_prices, read_snapshot_states
from shelfrank.plans.refresh import (
    publish_all,
    publish_listing_with_optional_gate,
    read_previous_listing,
)
from shelfrank.plans.storage import publish_price_history
from shelfrank.preferences import (
    DEFAULT_PREFERENCES,
    POPULATION_FILTERS,
    TRAVELLER_PREFERENCES,
    Filters,
    Preferences,
)
from shelfrank.session import run_in_parallel, checkpoint_reliably
from shelfrank.sources.ranked import Cursor, RankedTable
from shelfrank.sources.schemas import CATALOG_SCHEMA, DOUBLE, LONG, TEXT, schema
from shelfrank.sources.workspace import Workspace

DISPLAY_FEATURES = (
    "brand",
    "model",
    "cpu_label",
    "gpu_label",
    "ram_gb",
    "ssd_size",
    "screen_in",
    "res_width",
)

_SERVED_RANKING_SCHEMA = schema(
    position=LONG,
    **{
        name: CATALOG_SCHEMA[name].dataType
        for name in ("product_id", "url", "price", *DISPLAY_FEATURES)
    },
    **dict.fromkeys(["score", "total"], DOUBLE),
    **dict.fromkeys(["total_line", "plus_line", "minus_line"], TEXT),
)


def _load_products_with_points(
    workspace: Workspace, preferences: Preferences
) -> DataFrame:
    return scoring.with_points(
        prepare_scoring_input(workspace, preferences), preferences
    )


def compute_rule_points(workspace: Workspace, preferences: Preferences) -> DataFrame:
    """Return each product in the scoring population with its points for every feature that has a rule."""
    unfiltered_prefs = replace(preferences, filters=Filters())
    if scoring.scaled_features(unfiltered_prefs):
        points_df = _load_products_with_points(workspace, unfiltered_prefs)
    else:
        points_df = scoring.with_points(
            load_buyer_catalog(
                workspace, unfiltered_prefs, unfiltered_prefs.columns(), "TRUE"
            ),
            unfiltered_prefs,
        )
    return points_df.selectExpr("product_id", *points_columns(points_df))


def rank_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    refresh: bool = False,
) -> DataFrame:
    """Run the main job: clean, score, filter and rank the catalog, then write the ranking.

    Also writes each ranked product's points and explanation, and the price histogram of all scored
    products. The saved listing, spec and score tables are reused unless `refresh` is set, which
    first rebuilds them from the fetched pages.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validate_filters(spark, preferences.filters)
    if refresh:
        publish_all(workspace)
    workspace.check(*CATALOG_INPUTS)
    scored_df = build_scored_catalog(workspace, preferences, "url", *DISPLAY_FEATURES)
    ranked_df = ranking.rank_products(apply_filters(scored_df, preferences.filters))
    return workspace.save(
        "ranking",
        ranked_df.selectExpr(
            "position",
            "product_id",
            "url",
            "score",
            *DISPLAY_FEATURES,
            preferences.price_basis,
        ),
        ranking_explanations=explain.with_explanation(
            ranked_df.selectExpr(
                "position", "product_id", *points_columns(ranked_df), "total"
            )
        ),
        price_histogram=market.price_histogram(scored_df),
    )


def rebuild_ranking_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Refresh all saved tables from raw pages, then rank the catalog. A restart skips completed stages."""
    return rank_catalog(spark, data_dir, out_dir, preferences, refresh=True)


def _rank_listings(
    workspace: Workspace, preferences: Preferences, *listing_dfs: DataFrame
) -> list:
    """Score, filter and rank each listing independently, using the lowest earlier prices in the consolidated history."""
    columns = [*preferences.columns(), "price_min"]
    page_sheets_df = get_page_sheets(workspace) if preferences.scraped() else None

    def rank_listing(listing_df: DataFrame) -> DataFrame:
        products_df = history.with_lowest_price(
            listing_df.filter(preferences.population),
            get_partial_lows_before(workspace, listing_df),
        )
        build_features = partial(
            typed,
            workspace,
            products_df.join(workspace.current("spec_sheets"), "product_id", "left"),
        )
        features_df = (
            build_features(columns)
            if page_sheets_df is None
            else with_scraped_specs(
                build_features, page_sheets_df, preferences, columns
            )
        )
        ranked_df = ranking.rank_products(
            apply_filters(
                scoring.with_scores(checkpoint_reliably(features_df), preferences),
                preferences.filters,
            )
        )
        return ranked_df.select("product_id", "position", "score", "price", "price_min")

    return run_in_parallel(
        workspace.spark,
        *(partial(rank_listing, listing_df) for listing_df in listing_dfs),
    )


def rerank_after_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    gated: bool = False,
) -> DataFrame:
    """Run the routine price-only refresh, rerank, and report which products entered, left or changed position.

    The new and previous listings are scored independently, using the saved spec sheets, chip scores
    and each listing's lowest earlier prices in the consolidated history. Also writes the new ranking.
    If `gated` is set, publishes like `crawl_release_gate`, so a failed page fetch cannot drop a product.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validate_filters(spark, preferences.filters)
    workspace.check(*CATALOG_INPUTS, "listing_pages", "backup_files")
    new_listing_df = publish_listing_with_optional_gate(workspace, gated)
    publish_price_history(workspace)
    old_listing_df = read_previous_listing(workspace)
    if workspace.is_kept:
        roll_up_min_prices(workspace)
    else:
        # A temporary workspace gets no late-arriving rows, so the rollup can cover all history shared by both rankings.
        min_snapshot_ts = (
            old_listing_df.unionByName(new_listing_df)
            .selectExpr("min(snapshot_ts)")
            .first()[0]
        )
        roll_up_min_prices(workspace, settled_days=0, now=min_snapshot_ts)
    old_ranking_df, new_ranking_df = _rank_listings(
        workspace, preferences, old_listing_df, new_listing_df
    )
    return workspace.save(
        "ranking_movements",
        ranking.compare_rankings(old_ranking_df, new_ranking_df),
        refreshed_ranking=new_ranking_df,
    )


def rank_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    days_back: float = 30,
) -> DataFrame:
    """Build a point-in-time ranking of the latest snapshot at least `days_back` days older than the current one.

    Rows and their lowest prices come from the consolidated history, so future prices cannot leak into
    a backtest of a buyer's rules. Returns an empty DataFrame if no snapshot is old enough.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    validate_filters(spark, preferences.filters)
    price_history_df = publish_price_history(workspace)
    latest_ts = (
        workspace.current("current_listing").selectExpr("max(snapshot_ts)").first()[0]
    )
    eligible_timestamps = (
        ts
        for ts in read_snapshot_states(workspace)
        if latest_ts is not None and ts <= latest_ts - days_back * SECONDS_PER_DAY
    )
    as_of_expr = f"bigint({literal(max(eligible_timestamps, default=None))})"
    [ranked_df] = _rank_listings(
        workspace, preferences, price_history_df.filter(f"snapshot_ts = {as_of_expr}")
    )
    return workspace.save(
        "past_ranking", ranked_df.selectExpr(f"{as_of_expr} AS snapshot_ts", "*")
    )


def rank_by_any_spec(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = TRAVELLER_PREFERENCES,
) -> DataFrame:
    """Rank using rules and filters on any scraped spec, such as battery life, as well as the standard features.

    Returns the numeric specs and `spec_points`, the total points from all specs. Also writes the
    points per feature, and the rules and requirements whose label matches no scored product.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    spec_criteria = preferences.labelled()
    validate_filters(spark, preferences.filters)
    scored_df = build_scored_catalog(workspace, preferences, "brand", "specs")
    ranked_df = ranking.rank_products(
        apply_filters(scored_df.drop("specs"), preferences.filters)
    )
    numeric_features = dict.fromkeys(
        criterion.feature for criterion in spec_criteria if not criterion.reads_text
    )
    spec_rule_features = dict.fromkeys(
        rule.feature for rule in preferences.rules if rule.label is not None
    )
    spec_points_expr = sum_terms(
        scoring.POINTS_PREFIX + feature for feature in spec_rule_features
    )
    return workspace.save(
        "spec_ranking",
        ranked_df.selectExpr(
            "position",
            "product_id",
            "brand",
            *numeric_features,
            f"{spec_points_expr} AS spec_points",
            "total",
            "score",
        ),
        spec_ranking_points=ranked_df.selectExpr(
            "position", "product_id", *points_columns(ranked_df), "total"
        ),
        unknown_labels=unknown_labels(scored_df, preferences),
    )


def score_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Score and rank all available products without filtering, and write the ranking and points breakdown."""
    workspace = Workspace(spark, data_dir, out_dir)
    scored_df = build_scored_catalog(workspace, preferences)
    return workspace.save(
        "full_ranking",
        ranking.rank_products(scored_df.selectExpr("product_id", "total", "score")),
        scores=scored_df.selectExpr(
            "product_id", *points_columns(scored_df), "total", "score"
        ),
    )


def served_rankings(workspace: Workspace) -> RankedTable:
    """Return the serving table for paginated rankings, with one version per catalog state and set of preferences."""
    return RankedTable(
        workspace.spark, workspace.path("served_rankings"), _SERVED_RANKING_SCHEMA
    )


def get_or_create_ranking_version(
    workspace: Workspace, preferences: Preferences
) -> int:
    """Return the version number of the current catalog's served ranking, writing it first if it does not exist."""
    input_names = (
        *CATALOG_INPUTS,
        *(["detail_pages"] if preferences.scraped() else []),
    )
    table = served_rankings(workspace)
    fingerprint = workspace.stamp(*input_names, settings=preferences)
    if not table.find(fingerprint):
        validate_filters(workspace.spark, preferences.filters)
        workspace.check(*input_names)
        scored_df = build_scored_catalog(
            workspace, preferences, "url", *DISPLAY_FEATURES
        )
        explained_df = explain.with_explanation(
            ranking.rank_products(apply_filters(scored_df, preferences.filters))
        )
        table.save(explained_df.select(_SERVED_RANKING_SCHEMA.names), fingerprint)
    return table.find(fingerprint).number


def rank_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    offset: int = 0,
    pages: int = 2,
) -> DataFrame:
    """Return consecutive pages of five products from the filtered ranking, starting at `offset`.

    With an output directory, the ranking is materialized once and each page is a small read until the
    catalog changes. Otherwise, a top-N query runs against the scored catalog.
    """
    if offset < 0:
        raise ValueError(f"A page cannot start at offset {offset}.")
    workspace = Workspace(spark, data_dir, out_dir)
    limit = pages * ranking.PAGE_SIZE
    if workspace.is_kept:
        start_cursor = Cursor(
            get_or_create_ranking_version(workspace, preferences), offset
        )
        pages_df = served_rankings(workspace).read_after(start_cursor, limit)
    else:
        scored_df = build_scored_catalog(workspace, preferences, "url")
        pages_df = ranking.top_n_with_offset(
            apply_filters(scored_df, preferences.filters), offset, limit
        )
    return pages_df.selectExpr(
        ranking.page_number(offset),
        "position",
        "product_id",
        "url",
        "score",
        "total",
        "price",
    )


def ranking_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Render the filtered ranking as ready-to-serve HTML cards, each with a score explanation."""
    scored_df = build_scored_catalog(
        Workspace(spark, data_dir, out_dir), preferences, *CATALOG_SCHEMA.names
    )
    ranked_df = ranking.rank_products(apply_filters(scored_df, preferences.filters))
    return explain.with_html_card(ranked_df).selectExpr(
        "position", "product_id", "html"
    )


def corrected_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Return the full ranking after excluding erroneous archived prices and repairing malformed specs.

    A single archived price of 0 can move a product to the top, so each row also includes the
    product's score and position in the uncorrected ranking.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    baseline_df = prepare_scoring_input(workspace, preferences, *CATALOG_SCHEMA.names)
    repaired_df = repair.apply_repairs(
        baseline_df, repair.propose_repairs(read_spec_sheets(workspace))
    )
    corrected_df = history.with_corrected_min_prices(
        repaired_df, history.price_glitches(read_archived_prices(workspace))
    )

    def score_and_rank(features_df: DataFrame) -> DataFrame:
        return ranking.rank_products(
            scoring.with_scores(features_df, preferences).selectExpr(
                "product_id", "total", "score"
            )
        )

    baseline_ranking_df = score_and_rank(baseline_df).selectExpr(
        "product_id", "score AS usual_score", "position AS usual_position"
    )
    return (
        score_and_rank(
            checkpoint_reliably(corrected_df.selectExpr(*preferences.columns()))
        )
        .drop("total")
        .join(baseline_ranking_df, "product_id")
    )


def score_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Measure how much each score depends on missing data, to find products whose rank is inflated by it."""
    points_df = _load_products_with_points(
        Workspace(spark, data_dir, out_dir), preferences
    )
    return explain.coverage(points_df, scoring.scaled_features(preferences))


def scaled_rule_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Compute points for the rules that compare products using z-scores."""
    return compute_rule_points(
        Workspace(spark, data_dir, out_dir), preferences.only(lambda rule: rule.scaled)
    )


def fixed_rule_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Compute points for the rules that evaluate each product independently: flags, size bands, keywords and brand."""
    return compute_rule_points(
        Workspace(spark, data_dir, out_dir),
        preferences.only(lambda rule: not rule.scaled),
    )


def ease_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feature: str = "gpu_benchmark",
) -> DataFrame:
    """Apply each of the four easing functions to a feature's z-scores, to help a buyer choose one."""
    feature_df = checkpoint_reliably(
        catalog(
            Workspace(spark, data_dir, out_dir),
            ["product_id", feature],
            "price IS NOT NULL",
        )
    )
    easing_exprs = (f"{ease('z', method)} AS eased_{method}" for method in EASINGS)
    return with_zscores(feature_df, {"z": feature}).selectExpr("*", *easing_exprs)


def score_drivers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """List the rules that raise or lower each product's score, largest contribution first."""
    return explain.score_reasons(
        _load_products_with_points(Workspace(spark, data_dir, out_dir), preferences)
    )


def score_explanation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Summarize each product's score in three short lines: total, strengths and weaknesses."""
    explained_df = explain.with_explanation(
        _load_products_with_points(Workspace(spark, data_dir, out_dir), preferences)
    )
    return explained_df.selectExpr(
        "product_id", "total_line", "plus_line", "minus_line"
    )


def filter_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Count the products removed by each filter, to show which filters are worth relaxing."""
    workspace = Workspace(spark, data_dir, out_dir)
    products_df = load_buyer_catalog(
        workspace, preferences, preferences.filters.columns(), preferences.population
    )
    return ranking.filter_funnel(products_df, preferences.filters)


def price_basis_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Score each product under every price basis: current, lowest archived and list price."""
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = checkpoint_reliably(
        load_buyer_catalog(
            workspace,
            preferences,
            [*preferences.columns(), *POPULATION_FILTERS],
            "TRUE",
        )
    )
    variants = [replace(preferences, price_basis=basis) for basis in POPULATION_FILTERS]
    score_exprs = (
        f"score_{index} AS score_{basis}"
        for index, basis in enumerate(POPULATION_FILTERS)
    )
    return scoring.with_scores_per_buyer(features_df, variants).selectExpr(
        "product_id", *score_exprs
    )


def best_per_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Return the three highest-scoring products within each budget from 100 to 2,900 euros."""
    return ranking.best_per_budget(
        build_scored_catalog(Workspace(spark, data_dir, out_dir), preferences)
    )


def rule_sensitivity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Measure each rule's effect on the ranking with a leave-one-out analysis."""
    return ranking.rule_sensitivity(
        _load_products_with_points(Workspace(spark, data_dir, out_dir), preferences)
    )


def ranking_over_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
    places: int = 10,
) -> DataFrame:
    """Return the top `places` products per archived snapshot, scoring each snapshot independently at its own prices.

    Rules on the current listing's URLs, scraped specs or lowest price do not apply to past snapshots and are excluded.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    applicable_prefs = preferences.only(
        lambda rule: not rule.label
        and rule.feature not in ("url", "image_url", "price_min")
    )
    snapshot_prefs = replace(applicable_prefs, price_basis="price", filters=Filters())
    # Collect each product's per-snapshot prices into one row so that its spec sheet is parsed only once.
    timelines_df = (
        read_archived_prices(workspace)
        .filter("price IS NOT NULL")
        .groupBy("product_id")
        .agg(*to_columns("collect_list(struct(snapshot_ts, price)) AS timeline"))
    )
    columns = [column for column in snapshot_prefs.columns() if column != "price"]
    sheets_df = timelines_df.join(
        workspace.current("spec_sheets"), "product_id", "left"
    )
    features_df = checkpoint_reliably(
        typed(workspace, sheets_df, [*columns, "timeline"])
    ).selectExpr(*columns, "inline(timeline)")
    scored_df = scoring.with_scores(features_df, snapshot_prefs, by="snapshot_ts")
    output_columns = ["product_id", "price", "total", "score"]
    top_products_df = top_n(
        scored_df.selectExpr("snapshot_ts", *output_columns),
        ["snapshot_ts"],
        scoring.ranking_order(),
        places,
        "position",
    )
    return top_products_df.selectExpr("snapshot_ts", "position", *output_columns)
