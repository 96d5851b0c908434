"""Jobs that score and filter the catalog for each buyer in the profile and rule tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import buyers
from shelfrank.plans.inputs import catalog
from shelfrank.preferences import FILTERED_FEATURES
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.saved import SavedTable
from shelfrank.sources.workspace import Workspace

_SCORE_FOLDERS = 64


def _load_settings(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return workspace.source("buyer_profiles"), workspace.source("scoring_rules")


def settings_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return invalid profiles and rules, with the reason each cannot be applied."""
    return buyers.settings_problems(
        *_load_settings(Workspace(spark, data_dir, out_dir))
    )


def profile_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write scores using each buyer's rules and price basis, plus a report of invalid settings.

    Scores are partitioned by profile ID modulo 64 and sorted by ID, so reads for one buyer can skip the rest.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    buyer_group = buyers.prepare_buyers_for_scoring(*_load_settings(workspace))
    scores = buyers.scores(
        checkpoint_reliably(catalog(workspace, buyer_group.columns())), buyer_group
    )
    workspace.save(
        "settings_problems", buyers.settings_problems(*_load_settings(workspace))
    )
    with_partition_key = scores.selectExpr(
        "*", f"pmod(profile_id, {_SCORE_FOLDERS}) AS profile_group"
    )
    table = SavedTable(
        spark, workspace.path("profile_scores"), partition="profile_group"
    )
    return table.save(
        with_partition_key.sortWithinPartitions("profile_group", "profile_id")
    ).select(scores.columns)


def profile_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the products that match each buyer's threshold, range, pattern and brand filters."""
    workspace = Workspace(spark, data_dir, out_dir)
    output_columns = ["product_id", "brand", "model", "price"]
    features = checkpoint_reliably(
        catalog(workspace, [*output_columns, *FILTERED_FEATURES])
    )
    buyer_group = buyers.prepare_buyers_for_filtering(
        workspace.source("buyer_profiles")
    )
    return buyers.matches(features, buyer_group).select("profile_id", *output_columns)


def profile_shortlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the requested page of each buyer's ranking, with five products per page."""
    workspace = Workspace(spark, data_dir, out_dir)
    buyer_group = buyers.prepare_buyers_for_scoring(*_load_settings(workspace))
    return workspace.save(
        "shortlists",
        buyers.shortlists(
            checkpoint_reliably(catalog(workspace, buyer_group.columns())), buyer_group
        ),
    )
