"""Compute points, totals and scores between 0 and 1 from product features.

Rules compile to plain column expressions. Scoring makes two aggregation passes over the feature
table, one for means and standard deviations and one for the range of the totals, without shuffling
product rows. Pass in a materialized table so those passes do not recompute the joins and cleaning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.sql import sum_terms, alias_exprs
from shelfrank.operators.scaling import with_min_max_scaling, with_zscores
from shelfrank.preferences import Preferences

POINTS_PREFIX = "pts_"


def ranking_order(total_column: str = "total") -> list[str]:
    """Return the sort keys for ranking. Rounding prevents floating-point noise from breaking ties."""
    return [f"-round({total_column}, 9)", "product_id"]


def rule_names(scored: DataFrame) -> list[str]:
    """Return the features that have a points column in `scored`, in rule order."""
    return [
        name.removeprefix(POINTS_PREFIX)
        for name in scored.columns
        if name.startswith(POINTS_PREFIX)
    ]


def points_columns(scored: DataFrame) -> list[str]:
    """Return the names of the points columns in `scored`, in rule order."""
    return [POINTS_PREFIX + rule for rule in rule_names(scored)]


def scaled_features(preferences: Preferences) -> list[str]:
    """Return the features whose z-score is used by at least one rule."""
    feature_rules = preferences.rules_by_feature().items()
    return [
        feature
        for feature, rules in feature_rules
        if any(rule.scaled and not rule.reads_text for rule in rules)
    ]


def _points_exprs(preferences: Preferences, z_prefix: str) -> dict[str, str]:
    return {
        POINTS_PREFIX
        + feature: sum_terms(
            rule.points(
                z_prefix + feature if rule.scaled and not rule.reads_text else feature
            )
            for rule in rules
        )
        for feature, rules in preferences.rules_by_feature().items()
    }


def with_points(
    features: DataFrame, preferences: Preferences, by: str | None = None
) -> DataFrame:
    """Filter to the buyer's population and add `pts_<feature>` for each feature with rules, plus their `total`.

    If `by` is given, features are standardized within each group.
    """
    zscores = {f"z_{feature}": feature for feature in scaled_features(preferences)}
    points = _points_exprs(preferences, "z_")
    standardized = with_zscores(features.filter(preferences.population), zscores, by)
    return standardized.selectExpr(*features.columns, *alias_exprs(points)).selectExpr(
        "*", f"{sum_terms(points)} AS total"
    )


def with_scores(
    features: DataFrame, preferences: Preferences, by: str | None = None
) -> DataFrame:
    """Apply `with_points` and add a `score` ranging from 0 for the lowest total to 1 for the highest.

    Filters are not applied here: they only control which products are shown and never affect scores.
    """
    return with_min_max_scaling(
        with_points(features, preferences, by), {"score": "total"}, by
    )


def with_scores_per_buyer(
    features: DataFrame, buyers: Sequence[Preferences]
) -> DataFrame:
    """Add `total_<i>` and `score_<i>` for each buyer, null outside that buyer's population.

    All buyers share the same two aggregation passes, and those with the same population share z-scores.
    """
    populations = sorted({buyer.population for buyer in buyers})
    prefixes = {
        population: f"z{index}_" for index, population in enumerate(populations)
    }
    zscores = {
        prefixes[buyer.population] + feature: f"IF({buyer.population}, {feature}, NULL)"
        for buyer in buyers
        for feature in scaled_features(buyer)
    }
    totals = {
        f"total_{index}": f"IF({buyer.population}, {sum_terms(_points_exprs(buyer, prefixes[buyer.population]).values())}, NULL)"
        for index, buyer in enumerate(buyers)
    }
    with_totals = with_zscores(features, zscores).selectExpr(
        *features.columns, *alias_exprs(totals)
    )
    return with_min_max_scaling(
        with_totals,
        {f"score_{index}": total_column for index, total_column in enumerate(totals)},
    )
