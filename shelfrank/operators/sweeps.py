"""Sensitivity analysis: rank products under every combination of weight factors to find those with stable ranks."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.functions.sql import sum_terms, array, to_columns, literal
from shelfrank.operators.ordering import number_rows
from shelfrank.operators.ranking import PAGE_SIZE, rank_products
from shelfrank.operators.scoring import POINTS_PREFIX, ranking_order

REST = "rest"


@dataclass(frozen=True)
class Sweep:
    """A parameter grid that weights each of the named feature `groups` by each of the `factors`.

    A setting is an integer whose digits in base `len(factors)` select each group's factor, so the
    combinations never need to be built as a list.
    """

    groups: Mapping[str, Sequence[str]]
    factors: Sequence[float]

    @classmethod
    def over(
        cls,
        rule_features: Collection[str],
        groups: Mapping[str, Sequence[str]],
        factors: Sequence[float],
    ) -> "Sweep":
        """Build a validated sweep, assigning any ungrouped `rule_features` to the 'rest' group."""
        grouped = [feature for features in groups.values() for feature in features]
        if invalid_features := [
            name
            for name in grouped
            if name not in rule_features or grouped.count(name) > 1
        ]:
            raise ValueError(
                f"Not ruled, or in several groups: {', '.join(dict.fromkeys(invalid_features))}"
            )
        if not factors or not all(map(math.isfinite, factors)):
            raise ValueError("A sweep needs finite factors.")
        rest_features = [
            *groups.get(REST, ()),
            *(feature for feature in rule_features if feature not in grouped),
        ]
        return cls(
            {**groups, REST: rest_features} if rest_features or not groups else groups,
            tuple(map(float, factors)),
        )

    @property
    def settings(self) -> int:
        """The number of factor combinations."""
        return len(self.factors) ** len(self.groups)

    def factor_of(self, group_index: int) -> str:
        """Build SQL that decodes the factor for the group at `group_index` from the `setting` column."""
        base = len(self.factors)
        return f"{array(map(literal, self.factors))}[int(setting DIV {base**group_index} % {base})]"


def rank_per_setting(points: DataFrame, sweep: Sweep) -> DataFrame:
    """Return each product's rank (`place`) for each `setting`, along with its baseline `position`.

    All rankings are numbered consecutively in a single distributed sort. They have equal row counts,
    so the rank within a setting can be derived from the global row number.
    """
    group_sums = array(
        sum_terms(POINTS_PREFIX + feature for feature in features)
        for features in sweep.groups.values()
    )
    baseline = rank_products(
        points.selectExpr("product_id", "total", f"{group_sums} AS sums")
    )
    weighted_total = sum_terms(
        f"{sweep.factor_of(index)} * sums[{index}]"
        for index in range(len(sweep.groups))
    )
    with_settings = baseline.selectExpr(
        "*", f"explode(sequence(0L, {sweep.settings - 1}L)) AS setting"
    )
    totals = with_settings.selectExpr(
        "setting", "product_id", "position", f"{weighted_total} AS total"
    )
    numbered = number_rows(totals, ["setting", *ranking_order()], "overall")
    return numbered.selectExpr(
        "* EXCEPT (overall)",
        f"overall - setting * {literal(baseline.count())} AS place",
    )


def position_ranges(rankings: DataFrame) -> DataFrame:
    """Compute each product's best, median and worst rank, and how often it ranks first or on the first page."""
    return rankings.groupBy("product_id", "position").agg(
        *to_columns(
            "min(place) AS best_position",
            "bigint(percentile_disc(0.5) WITHIN GROUP (ORDER BY place)) AS median_position",
            "max(place) AS worst_position",
            "int(count_if(place = 1)) AS wins",
            f"int(count_if(place <= {PAGE_SIZE})) AS first_pages",
        )
    )


def first_pages(rankings: DataFrame, sweep: Sweep) -> DataFrame:
    """Return the first page of products for each setting, with the setting's `factors` by group."""
    entries = ", ".join(
        f"{literal(name)}, {sweep.factor_of(index)}"
        for index, name in enumerate(sweep.groups)
    )
    top_products = rankings.filter(f"place <= {PAGE_SIZE}")
    return top_products.selectExpr(
        "setting", f"map({entries}) AS factors", "place", "product_id", "total"
    )
