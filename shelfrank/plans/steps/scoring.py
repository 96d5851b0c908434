"""Steps that score and rank products from their features, using the default preferences."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import ranking, scoring
from shelfrank.operators.scaling import with_zscores
from shelfrank.plans.inputs import catalog, build_scored_catalog, prepare_scoring_input
from shelfrank.plans.ranking import DISPLAY_FEATURES, compute_rule_points
from shelfrank.preferences import DEFAULT_FILTERS, DEFAULT_PREFERENCES, Filters
from shelfrank.sources.workspace import Workspace


def _compute_feature_points(workspace: Workspace, *features: str) -> DataFrame:
    return compute_rule_points(
        workspace, DEFAULT_PREFERENCES.only(lambda rule: rule.feature in features)
    )


def _filter_catalog(workspace: Workspace, filters: Filters) -> DataFrame:
    return catalog(
        workspace, ["product_id", *filters.tests()], DEFAULT_PREFERENCES.population
    ).filter(filters.condition())


def available_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the products eligible for scoring, with the three prices usable as the price basis."""
    workspace = Workspace(spark, data_dir, out_dir)
    return catalog(
        workspace,
        ["product_id", "price", "price_min", "list_price"],
        DEFAULT_PREFERENCES.population,
    )


def zscore(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute each product's z-score for every scaled feature."""
    zscore_columns = {
        f"z_{feature}": feature
        for feature in scoring.scaled_features(DEFAULT_PREFERENCES)
    }
    workspace = Workspace(spark, data_dir, out_dir)
    return with_zscores(
        prepare_scoring_input(workspace, DEFAULT_PREFERENCES), zscore_columns
    ).selectExpr("product_id", *zscore_columns)


def apply_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each product's points for all twenty default rules."""
    return compute_rule_points(Workspace(spark, data_dir, out_dir), DEFAULT_PREFERENCES)


def rule_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute points for the scaled linear rules (weight times z-score)."""
    workspace = Workspace(spark, data_dir, out_dir)
    return compute_rule_points(
        workspace,
        DEFAULT_PREFERENCES.only(lambda rule: rule.scaled and rule.kind == "linear"),
    )


def rule_eased(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute GPU points, with diminishing returns above the mean and a steep penalty below it."""
    return _compute_feature_points(Workspace(spark, data_dir, out_dir), "gpu_benchmark")


def rule_step_blend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute SSD points as a step bonus for above-average size plus an eased component."""
    return _compute_feature_points(Workspace(spark, data_dir, out_dir), "ssd_size")


def rule_flag_bonus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute bonus points for a fast hard disk and for a hybrid drive."""
    return _compute_feature_points(
        Workspace(spark, data_dir, out_dir), "hdd_speed", "sshd"
    )


def rule_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute points for the screen size and resolution bands."""
    return _compute_feature_points(
        Workspace(spark, data_dir, out_dir), "screen_in", "res_width"
    )


def rule_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute points for keyword matches in the material, USB-C capabilities and URL."""
    return _compute_feature_points(
        Workspace(spark, data_dir, out_dir), "material", "type_c", "url"
    )


def rule_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute points for the brand."""
    return _compute_feature_points(Workspace(spark, data_dir, out_dir), "brand")


def score_total(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum each product's points."""
    workspace = Workspace(spark, data_dir, out_dir)
    return scoring.with_points(
        prepare_scoring_input(workspace, DEFAULT_PREFERENCES), DEFAULT_PREFERENCES
    ).select("product_id", "total")


def minmax_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each product's total and its min-max scaled score in [0, 1]."""
    return build_scored_catalog(
        Workspace(spark, data_dir, out_dir), DEFAULT_PREFERENCES
    ).select("product_id", "total", "score")


def score_breakdown_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per product with its scored features, points per feature, total and score."""
    return build_scored_catalog(
        Workspace(spark, data_dir, out_dir), DEFAULT_PREFERENCES
    )


def rank_by_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all scored products, without writing the ranking."""
    return ranking.rank_products(minmax_score(spark, data_dir, out_dir))


def filter_threshold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return available products that meet the default CPU score and resolution thresholds."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _filter_catalog(
        workspace,
        Filters(cpu_above=DEFAULT_FILTERS.cpu_above, res_from=DEFAULT_FILTERS.res_from),
    )


def filter_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return available products whose screen size is in the default range."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _filter_catalog(
        workspace,
        Filters(
            screen_from=DEFAULT_FILTERS.screen_from, screen_to=DEFAULT_FILTERS.screen_to
        ),
    )


def filter_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return available products whose USB-C capabilities match the default pattern."""
    return _filter_catalog(
        Workspace(spark, data_dir, out_dir),
        Filters(type_c_pattern=DEFAULT_FILTERS.type_c_pattern),
    )


def filter_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, brand: str = "Dell"
) -> DataFrame:
    """Return available products excluding `brand`. Products with an unknown brand are kept."""
    return _filter_catalog(
        Workspace(spark, data_dir, out_dir), Filters(brand_not=brand)
    )


def result_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the display columns for products that pass the default filters."""
    workspace = Workspace(spark, data_dir, out_dir)
    filtered_df = build_scored_catalog(
        workspace, DEFAULT_PREFERENCES, *DISPLAY_FEATURES
    ).filter(DEFAULT_FILTERS.condition())
    return filtered_df.selectExpr(
        "product_id", "url", "score", *DISPLAY_FEATURES, DEFAULT_PREFERENCES.price_basis
    )
