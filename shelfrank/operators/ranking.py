"""Ranking, pagination and sensitivity analysis for scored products."""

from pyspark.sql import DataFrame

from shelfrank.functions.sql import sum_terms, array, to_columns, literal, struct
from shelfrank.operators.filtering import with_group_statistics
from shelfrank.operators.ordering import number_rows, top_n
from shelfrank.operators.scoring import POINTS_PREFIX, ranking_order, rule_names
from shelfrank.preferences import Filters

PAGE_SIZE = 5


def rank_products(scored: DataFrame) -> DataFrame:
    """Add each product's rank as `position`, where 1 is the best."""
    return number_rows(scored, ranking_order(), "position")


def compare_rankings(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Return each product in either ranking, with its `movement` and other columns as `old_...` and `new_...`."""
    value_columns = old_ranking.drop("product_id").columns
    before, after = (
        df.selectExpr("product_id", f"struct({', '.join(value_columns)}) AS {side}")
        for side, df in (("old", old_ranking), ("new", new_ranking))
    )
    return before.join(after, "product_id", "full").selectExpr(
        "product_id",
        """CASE WHEN old IS NULL THEN 'entered'
                WHEN new IS NULL THEN 'left'
                WHEN new.position < old.position THEN 'up'
                WHEN new.position > old.position THEN 'down'
                ELSE 'same' END AS movement""",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in value_columns
            for side in ("old", "new")
        ),
    )


def top_n_with_offset(scored: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return `limit` products after the first `offset`, with their `position`, without ranking the rest."""
    top_products = top_n(scored, [], ranking_order(), offset + limit, "place")
    return top_products.filter(f"place > {offset}").selectExpr(
        "* EXCEPT (place)", "bigint(place) AS position"
    )


def page_number(offset: int) -> str:
    """Build the SQL expression for the `page_no` of a `position`, with a page boundary at `offset`."""
    return f"int((position - 1 - {offset % PAGE_SIZE}) DIV {PAGE_SIZE} + 1) AS page_no"


def best_per_budget(
    scored: DataFrame, step: int = 100, max_budget: int = 2900, limit: int = 3
) -> DataFrame:
    """Return the top `limit` affordable products for each `budget` from `step` to `max_budget`.

    Only the top products of a price bin can rank top for a budget, so only those are exploded across budgets.
    """
    binned = scored.filter(f"price > 0 AND price <= {max_budget}").selectExpr(
        "product_id",
        "price",
        "total",
        "score",
        f"int(greatest(ceil(price / {step}), 1)) * {step} AS band",
    )
    top_per_bin = top_n(binned, ["band"], ranking_order(), limit, "band_place")
    candidates = top_per_bin.selectExpr(
        "*", f"explode(sequence(band, {max_budget}, {step})) AS budget"
    )
    return top_n(candidates, ["budget"], ranking_order(), limit, "place").selectExpr(
        "budget", "place", "product_id", "price", "score"
    )


def rule_sensitivity(rule_points: DataFrame) -> DataFrame:
    """Measure how the ranking changes when each rule's points are excluded in turn.

    All leave-one-out rankings are numbered consecutively in one distributed sort. They have the same
    row count, so the position within each can be derived from the global row number.
    """
    rules = rule_names(rule_points)
    leave_one_out_totals = array(
        sum_terms(POINTS_PREFIX + rule for rule in rules if rule != excluded_rule)
        for excluded_rule in rules
    )
    baseline = rank_products(
        rule_points.selectExpr(
            "product_id", "total", f"{leave_one_out_totals} AS reduced_totals"
        )
    )
    alternatives = baseline.selectExpr(
        "product_id", "position", "posexplode(reduced_totals) AS (rule_no, reduced)"
    )
    numbered = number_rows(
        alternatives, ["rule_no", *ranking_order("reduced")], "overall"
    )
    return (
        numbered.selectExpr(
            "*", f"overall - rule_no * {literal(baseline.count())} AS new_position"
        )
        .groupBy("rule_no")
        .agg(
            *to_columns(
                "collect_list(product_id) FILTER (WHERE new_position = 1)[0] AS winner_id",
                "int(count_if(position <= 10 AND new_position <= 10)) AS top10_kept",
                "avg(abs(new_position - position)) AS mean_shift",
            )
        )
        .selectExpr(
            f"{array(map(literal, rules))}[rule_no] AS rule", "* EXCEPT (rule_no)"
        )
    )


def filter_funnel(products: DataFrame, filters: Filters) -> DataFrame:
    """For each feature or formula filter, count the products that pass it, remain after it, and fail only it."""
    predicates = filters.steps()
    if not predicates:
        raise ValueError("A funnel needs at least one filter.")
    flags = [f"passes_{index}" for index in range(len(predicates))]
    steps = array(
        struct(
            step=str(index + 1),
            feature=literal(feature),
            passing=f"count_if({flag})",
            remaining=f"count_if({' AND '.join(flags[: index + 1])})",
            only_blocker=f"count_if({' AND '.join(f'NOT {other}' if other == flag else other for other in flags)})",
        )
        for index, (feature, flag) in enumerate(zip(predicates, flags))
    )
    flag_exprs = (
        f"coalesce({predicate}, FALSE) AS {flag}"
        for predicate, flag in zip(predicates.values(), flags)
    )
    flagged = with_group_statistics(products, filters.checked_formulas()).selectExpr(
        *flag_exprs
    )
    return flagged.selectExpr(f"{steps} AS steps").selectExpr("inline(steps)")
