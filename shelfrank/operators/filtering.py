"""Apply a buyer's filters and formulas to scored products."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfrank.formulas import Formula, GroupAggregate
from shelfrank.functions.sql import array, to_columns, literal
from shelfrank.functions.text import is_valid_regex
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.operators.ordering import exact_medians
from shelfrank.preferences import Filters


def validate_filters(spark: SparkSession, filters: Filters) -> None:
    """Raise before any scoring is spent if one of the filters' regular expressions is invalid."""
    patterns = {filters.type_c_pattern or "": "type_c_pattern"}
    for formula in filters.checked_formulas():
        patterns |= dict.fromkeys(formula.patterns, f"A pattern in {formula.text!r}")
    for pattern, source in patterns.items():
        if not spark.sql(
            f"SELECT {is_valid_regex(':pattern')}", {"pattern": pattern}
        ).first()[0]:
            raise ValueError(f"{source} is not a valid regular expression: {pattern!r}")


def _with_group_statistic(
    products: DataFrame, name: str, aggregate: GroupAggregate
) -> DataFrame:
    values = products.selectExpr(
        f"{aggregate.by or 0} AS _group", f"{aggregate.value} AS value"
    ).filter("_group IS NOT NULL")
    if aggregate.statistic == "median":
        groups = exact_medians(values, "_group", "value", name)
    else:
        groups = values.groupBy("_group").agg(
            *to_columns(f"{aggregate.statistic}(value) AS {name}")
        )
    if aggregate.by is None:
        return products.selectExpr(
            "*",
            f"double({literal(groups.selectExpr(f'max({name})').first()[0])}) AS {name}",
        )
    return products.join(
        broadcast_if_small(groups), to_columns(f"{aggregate.by} = _group"), "left"
    ).drop("_group")


def with_group_statistics(
    products: DataFrame, formulas: Iterable[Formula]
) -> DataFrame:
    """Add the group aggregates referenced by `formulas`, computing each once over all `products`."""
    for name, aggregate in {
        name: aggregate
        for formula in formulas
        for name, aggregate in formula.figures.items()
    }.items():
        products = _with_group_statistic(products, name, aggregate)
    return products


def apply_filters(products: DataFrame, filters: Filters) -> DataFrame:
    """Return the products that pass every filter. Group aggregates are computed before filtering."""
    formulas = filters.checked_formulas()
    temp_columns = (name for formula in formulas for name in formula.figures)
    return (
        with_group_statistics(products, formulas)
        .filter(filters.condition())
        .drop(*temp_columns)
    )


def search_hits(
    products: DataFrame, searches: Mapping[str, Formula], filters: Filters
) -> DataFrame:
    """Return one row per named `search` and product matching its formula and the shared `filters`, in one scan."""
    matched_searches = array(
        f"IF({formula.condition}, {literal(name)}, NULL)"
        for name, formula in searches.items()
    )
    candidates = with_group_statistics(
        products, [*searches.values(), *filters.checked_formulas()]
    ).filter(filters.condition())
    hits = candidates.selectExpr(
        f"explode(CAST({matched_searches} AS ARRAY<STRING>)) AS search",
        *products.columns,
    )
    return hits.filter("search IS NOT NULL")
