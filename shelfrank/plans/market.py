"""Reports on the overall market and on relationships between products."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import dominance, families, market
from shelfrank.operators.duplicates import near_duplicates
from shelfrank.operators.neighbors import nearest_neighbors
from shelfrank.operators.scoring import scaled_features
from shelfrank.operators.specs import leading_offers
from shelfrank.plans.inputs import load_buyer_catalog, catalog, read_spec_sheets
from shelfrank.plans.past import read_archived_prices, read_past_observations
from shelfrank.preferences import DEFAULT_PREFERENCES, Preferences
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.workspace import Workspace

SIMILARITY_FEATURES = (
    "price",
    "cpu_benchmark",
    "ram_gb",
    "ssd_size",
    "screen_in",
    "weight_kg",
)


def price_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count available products per 100-euro price bin, up to 2,900 euros."""
    return market.price_histogram(
        Workspace(spark, data_dir, out_dir).current("current_listing")
    )


def market_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate supply and minimum, mean and median prices by brand and release year, with subtotals."""
    workspace = Workspace(spark, data_dir, out_dir)
    return market.brand_year_rollup(
        workspace.current("current_listing"), workspace.current("spec_sheets")
    )


def depreciation_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute market price relative to list price by brand and model age."""
    workspace = Workspace(spark, data_dir, out_dir)
    return market.depreciation_curve(
        read_archived_prices(workspace), read_spec_sheets(workspace)
    )


def seller_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize each seller's share of the catalog's leading offers and the prices of those offers."""
    workspace = Workspace(spark, data_dir, out_dir)
    listing = workspace.current("current_listing")
    return market.seller_summary(
        listing, leading_offers(workspace.source("detail_pages"), listing)
    )


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Compute correlations between scaled features, so a buyer can avoid weighting redundant ones."""
    workspace = Workspace(spark, data_dir, out_dir)
    features = scaled_features(preferences)
    return market.correlations(
        load_buyer_catalog(workspace, preferences, features, preferences.population),
        features,
    )


def _load_dominance_candidates(workspace: Workspace) -> DataFrame:
    products = catalog(
        workspace,
        ["product_id", "price", *dominance.PERFORMANCE_FEATURES],
        "price > 0",
        need_sheet=True,
    )
    return checkpoint_reliably(products.fillna(0, dominance.PERFORMANCE_FEATURES))


def pareto_front(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the products that are Pareto-optimal on price, CPU, GPU and memory."""
    return value_tiers(spark, data_dir, out_dir, tiers=1).drop("tier")


def value_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, tiers: int = 5
) -> DataFrame:
    """Return the first `tiers` Pareto fronts. Later fronts offer alternatives when the best products sell out."""
    return dominance.value_tiers(
        _load_dominance_candidates(Workspace(spark, data_dir, out_dir)), tiers
    )


def cheaper_alternatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each product's cheapest alternative with equal or better CPU, GPU and memory."""
    return dominance.cheaper_alternatives(
        _load_dominance_candidates(Workspace(spark, data_dir, out_dir))
    )


def product_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group products that have ever shared a page or image into families, so relistings share a price history."""
    workspace = Workspace(spark, data_dir, out_dir)
    listing = workspace.current("current_listing")
    return families.product_families(
        listing.unionByName(read_past_observations(workspace).select(*listing.columns))
    )


def similar_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = 5
) -> DataFrame:
    """Find each available product's nearest neighbors by price, performance, storage and size."""
    workspace = Workspace(spark, data_dir, out_dir)
    products = checkpoint_reliably(
        catalog(workspace, ["product_id", *SIMILARITY_FEATURES], "price IS NOT NULL")
    )
    return nearest_neighbors(products.dropna(), SIMILARITY_FEATURES, places)


def near_duplicate_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find product pairs with near-duplicate spec sheets, which suggest the same product was listed twice."""
    return near_duplicates(read_spec_sheets(Workspace(spark, data_dir, out_dir)))
