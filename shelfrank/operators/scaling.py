"""Column scaling using global or per-group statistics.

A scale is an (origin, unit) pair: mean and standard deviation for z-scores, minimum and range for
min-max scaling. The input is scanned once for the statistics and again for the result, so
materialize it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfrank.functions.sql import array, to_columns, literal, alias_exprs
from shelfrank.functions.text import finite_or_null
from shelfrank.operators.joins import broadcast_if_small

Scale = tuple[float | None, float | None]

_ZSCORE_AGGS = ("avg(value)", "stddev_samp(value)")
_MIN_MAX_AGGS = ("min(value)", "max(value) - min(value)")


def _compute_scales(
    df: DataFrame, exprs: Mapping[str, str], by: Sequence[str], aggs: tuple[str, str]
) -> DataFrame:
    """Compute `origin` and `unit` for each expression, indexed by `place`. The unit is null for constants.

    The values are unpivoted because one aggregate per column generates a method too large to compile.
    """
    origin, unit = aggs
    values_array = array(f"double({expr})" for expr in exprs.values())
    return (
        df.selectExpr(*by, f"posexplode({values_array}) AS (place, value)")
        .groupBy(*by, "place")
        .agg(
            *to_columns(
                f"{origin} AS origin",
                f"IF(min(value) < max(value), {finite_or_null(unit)}, NULL) AS unit",
            )
        )
    )


def _collect_global_scales(
    df: DataFrame, exprs: Mapping[str, str], aggs: tuple[str, str]
) -> dict[str, Scale]:
    scales_by_index = {
        index: (origin, unit)
        for index, origin, unit in _compute_scales(df, exprs, [], aggs).collect()
    }
    return {
        name: scales_by_index.get(index, (None, None))
        for index, name in enumerate(exprs)
    }


def _with_scaled(
    df: DataFrame, exprs: Mapping[str, str], by: str | None, aggs: tuple[str, str]
) -> DataFrame:
    if not exprs:
        return df
    if by is None:
        scales = _collect_global_scales(df, exprs, aggs)
        return df.selectExpr(
            "*",
            *alias_exprs(
                {name: scaled(expr, scales[name]) for name, expr in exprs.items()}
            ),
        )
    scales_agg = to_columns(
        "sort_array(collect_list(struct(place, origin, unit))) AS _scales"
    )
    group_scales = _compute_scales(df, exprs, [by], aggs).groupBy(by).agg(*scales_agg)
    scaled_exprs = {
        name: f"try_divide(double({expr}) - _scales[{index}].origin, _scales[{index}].unit)"
        for index, (name, expr) in enumerate(exprs.items())
    }
    return df.join(broadcast_if_small(group_scales), by).selectExpr(
        "* EXCEPT (_scales)", *alias_exprs(scaled_exprs)
    )


def scaled(expr: str, scale: Scale) -> str:
    """Build SQL for `(expr - origin) / unit` using a precomputed scale."""
    origin, unit = scale
    return f"((double({expr}) - {literal(origin)}) / {literal(unit or None)})"


def moments(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, Scale]:
    """Return the mean and sample standard deviation (None if constant) of each named SQL expression."""
    return _collect_global_scales(df, exprs, _ZSCORE_AGGS)


def with_zscores(
    df: DataFrame, exprs: Mapping[str, str], by: str | None = None
) -> DataFrame:
    """Add the z-score of each named SQL expression. Null or constant values yield null."""
    return _with_scaled(df, exprs, by, _ZSCORE_AGGS)


def with_min_max_scaling(
    df: DataFrame, exprs: Mapping[str, str], by: str | None = None
) -> DataFrame:
    """Add each named SQL expression min-max scaled to [0, 1], or null if its minimum equals its maximum."""
    return _with_scaled(df, exprs, by, _MIN_MAX_AGGS)
