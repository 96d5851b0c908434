"""Exact k-nearest-neighbor search using spatial partitioning.

The space is split recursively at quantiles, as in a k-d tree, into cells with similar point counts.
Each query searches its own cell first to bound its search radius, and then searches only the cells
within that radius. Products with identical feature vectors share a single query.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.functions.sql import sum_terms, array, literal, struct
from shelfrank.operators.joins import MAX_BROADCAST_ROWS, skew_safe_join
from shelfrank.operators.ordering import top_n
from shelfrank.operators.scaling import moments, scaled
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.schemas import (
    DOUBLE,
    DOUBLE_ARRAY,
    LONG,
    TEXT,
    TEXT_ARRAY,
    schema,
)

POINTS_PER_CELL = 2048
_MAX_FANOUT = 3
_QUERY_BATCH_SIZE = 64
# Maximum offset added to a coordinate during cell assignment, so that splits can separate tied values.
_JITTER = "1e-6D"
_NEIGHBORS_SCHEMA = schema(
    cell=LONG,
    product_id=TEXT,
    point=DOUBLE_ARRAY,
    reach=DOUBLE,
    ids=TEXT_ARRAY,
    distances=DOUBLE_ARRAY,
)

# A transform that adds the split `axis` and thresholds (`cuts`) of each row's `cell` at one tree level.
TreeLevel = Callable[[DataFrame], DataFrame]


def _build_tree_level(splits: DataFrame, num_cells: int) -> TreeLevel:
    """Build a transform that adds splits as literals at the root, or by a join (broadcast if small) below it."""
    if num_cells == 1:
        _, axis, thresholds = splits.first()
        return lambda df: df.selectExpr(
            "*", f"{axis} AS axis", f"{array(map(literal, thresholds))} AS cuts"
        )
    checkpointed = checkpoint_reliably(splits)
    return lambda df: df.join(
        broadcast(checkpointed) if num_cells <= MAX_BROADCAST_ROWS else checkpointed,
        "cell",
    )


def _partition_into_cells(
    points: DataFrame, num_dims: int, cell_size: int
) -> tuple[DataFrame, list[TreeLevel]]:
    """Return `points` with their `cell`, and the tree levels. Each cell is split on its highest-variance axis."""
    target_cells = max(points.count() / cell_size, 1)
    depth = math.ceil(math.log(target_cells, _MAX_FANOUT))
    assigned = points.selectExpr(
        "*",
        "0L AS cell",
        f"pmod(xxhash64(product_id), 1000000) / 1e6D * {_JITTER} AS jitter",
    )
    levels, num_cells = [], 1
    for remaining_levels in range(depth, 0, -1):
        fan_out = min(
            max(math.ceil((target_cells / num_cells) ** (1 / remaining_levels)), 2),
            _MAX_FANOUT,
        )
        quantiles = array(literal(index / fan_out) for index in range(1, fan_out))
        candidate_splits = array(
            struct(
                spread=f"var_pop(point[{axis}])",
                axis=str(axis),
                cuts=f"approx_percentile(point[{axis}] + jitter, {quantiles}, 200)",
            )
            for axis in range(num_dims)
        )
        best_splits = assigned.groupBy("cell").agg(
            expr(f"array_max({candidate_splits}) AS widest")
        )
        levels.append(
            _build_tree_level(
                best_splits.selectExpr("cell", "widest.axis", "widest.cuts"), num_cells
            )
        )
        child_index = "size(filter(cuts, cut -> cut < point[axis] + jitter))"
        child_cell = f"cell * {_MAX_FANOUT} + {child_index} AS cell"
        assigned = assigned.transform(levels[-1]).selectExpr(
            "* EXCEPT (cell, axis, cuts)", child_cell
        )
        num_cells *= fan_out
    return assigned.drop("jitter"), levels


def _cells_within_radius(
    queries: DataFrame, levels: Sequence[TreeLevel], num_dims: int
) -> DataFrame:
    """Return one row per query and `cell` within its radius (`reach`), with per-axis distances in `gaps`."""
    candidate_cells = queries.selectExpr(
        "*", "0L AS cell", f"array_repeat(0D, {num_dims}) AS gaps"
    )
    axis_distance = f"greatest(gaps[axis], get(cuts, part - 1) - {_JITTER} - point[axis], point[axis] - get(cuts, part))"
    updated_distances = array(
        f"IF(axis = {axis}, {axis_distance}, gaps[{axis}])" for axis in range(num_dims)
    )
    other_axes_sq_distance = sum_terms(
        f"IF(axis = {axis}, 0, gaps[{axis}] * gaps[{axis}])" for axis in range(num_dims)
    )
    for level in levels:
        candidate_cells = (
            candidate_cells.transform(level)
            .selectExpr("*", "explode(sequence(0, size(cuts))) AS part")
            .where(
                f"{other_axes_sq_distance} + {axis_distance} * {axis_distance} < reach * reach"
            )
            .selectExpr(
                *queries.columns,
                f"cell * {_MAX_FANOUT} + part AS cell",
                f"{updated_distances} AS gaps",
            )
        )
    return candidate_cells


def _point_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["point"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def _k_nearest_within_radius(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray, k: int
) -> tuple:
    """Return the indices of queries with a candidate within their radius, and of their `k` nearest candidates."""
    centroid = candidates.mean(axis=0)
    queries = queries - centroid
    candidates = candidates - centroid
    # |q - c|^2 = |q|^2 + dot((q, 1), (-2c, |c|^2)), so one matrix multiplication covers all pairs.
    left = np.column_stack([queries, np.ones(len(queries))])
    right = np.vstack([-2 * candidates.T, (candidates**2).sum(axis=1)])
    thresholds = radii**2 - (queries**2).sum(axis=1)
    query_indices, neighbor_indices = [], []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        dot_products = left[start : start + _QUERY_BATCH_SIZE] @ right
        matched = np.flatnonzero(
            dot_products.min(axis=1) < thresholds[start : start + _QUERY_BATCH_SIZE]
        )
        query_indices.append(start + matched)
        neighbor_indices.append(
            np.argpartition(dot_products[matched], k - 1, axis=1)[:, :k].copy()
        )
    return np.concatenate(query_indices), np.concatenate(neighbor_indices)


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's `k` nearest candidates per cell, skipping cells with none within its radius (`reach`)."""

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return to_arrow_schema(_NEIGHBORS_SCHEMA).empty_table()
        query_points = _point_matrix(query_table)
        candidate_points = _point_matrix(candidate_table)
        num_neighbors = min(k, candidate_table.num_rows)
        query_indices, neighbor_indices = _k_nearest_within_radius(
            query_points,
            query_table["reach"].to_numpy(),
            candidate_points,
            num_neighbors,
        )
        ids = (
            candidate_table["product_id"]
            .take(neighbor_indices.ravel())
            .combine_chunks()
        )
        distances = pa.array(
            np.linalg.norm(
                candidate_points[neighbor_indices] - query_points[query_indices, None],
                axis=2,
            ).ravel()
        )
        offsets = pa.array(
            np.arange(len(query_indices) + 1) * num_neighbors, pa.int32()
        )
        list_columns = [
            pa.ListArray.from_arrays(offsets, values) for values in (ids, distances)
        ]
        return pa.table(
            [*query_table.take(query_indices).columns, *list_columns],
            to_arrow_schema(_NEIGHBORS_SCHEMA),
        )

    queries_by_cell = queries.selectExpr(
        "cell", "product_id", "point", "reach"
    ).groupBy("cell")
    # Both sides share the same lineage, so alias these columns to avoid ambiguous references.
    candidates_by_cell = candidates.selectExpr(
        "cell AS cell", "product_id AS product_id", "point AS point"
    ).groupBy("cell")
    return queries_by_cell.cogroup(candidates_by_cell).applyInArrow(
        search_cell, _NEIGHBORS_SCHEMA
    )


def nearest_neighbors(
    products: DataFrame,
    features: Sequence[str],
    k: int,
    cell_size: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each product's `k` nearest neighbors by Euclidean distance over the z-scores of non-null `features`."""
    feature_stats = moments(products, {feature: feature for feature in features})
    point_expr = array(
        f"coalesce({scaled(feature, stats)}, 0D)"
        for feature, stats in feature_stats.items()
    )
    points = products.selectExpr("product_id", f"{point_expr} AS point")
    # Each point also matches itself, so search for k + 1. Duplicate points beyond that many can be dropped.
    search_k = k + 1
    candidates, levels = _partition_into_cells(
        checkpoint_reliably(top_n(points, ["point"], ["product_id"], search_k, "copy")),
        len(features),
        cell_size,
    )
    distinct_points = candidates.where("copy = 1").selectExpr(
        "*", "double('inf') AS reach"
    )
    same_cell_matches = checkpoint_reliably(
        _search_cells(distinct_points, candidates, search_k)
    )
    radius_expr = (
        f"IF(size(distances) = {search_k}, array_max(distances), double('inf'))"
    )
    queries = same_cell_matches.selectExpr(
        "product_id", "point", "cell AS home", f"{radius_expr} AS reach"
    )
    cross_cell_queries = _cells_within_radius(queries, levels, len(features)).where(
        "cell <> home"
    )
    matches = (
        same_cell_matches.unionByName(
            _search_cells(cross_cell_queries, candidates, search_k)
        )
        .selectExpr(
            "product_id",
            "point",
            "reach",
            "explode(arrays_zip(distances, ids)) AS other",
        )
        .where("other.distances < reach")
    )
    neighbors_by_point = (
        top_n(
            matches, ["product_id"], ["other.distances", "other.ids"], search_k, "place"
        )
        .groupBy("product_id", "point")
        .agg(expr("sort_array(collect_list(other)) AS closest"))
        .drop("product_id")
    )
    neighbors_excluding_self = (
        f"slice(filter(closest, other -> other.ids <> product_id), 1, {k})"
    )
    return (
        skew_safe_join(points, neighbors_by_point, "point", "inner")
        .selectExpr(
            "product_id", f"posexplode({neighbors_excluding_self}) AS (index, other)"
        )
        .selectExpr(
            "product_id",
            "index + 1 AS place",
            "other.ids AS neighbor_id",
            "other.distances AS distance",
        )
    )
