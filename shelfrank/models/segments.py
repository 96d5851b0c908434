"""Market segmentation with k-means on standardized log features.

K-means needs restarts to avoid poor local optima. All restarts share each pass over the products, so each
seed draw and Lloyd iteration is a single aggregation that returns one row per restart and cluster.
Tasks pre-aggregate each batch in NumPy, which avoids materializing or sorting a row per point and restart.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.functions.sql import array, to_columns, literal
from shelfrank.operators.scaling import Scale, moments, scaled
from shelfrank.session import checkpoint_reliably
from shelfrank.sources.schemas import DOUBLE, INT, TEXT, schema, create_small_dataframe

_RESTARTS = 10
_CONVERGENCE_TOLERANCE = 0.01
_MODEL_SCHEMA = schema(
    segment=INT, feature=TEXT, centre=DOUBLE, log_mean=DOUBLE, log_deviation=DOUBLE
)
_POINT_TYPE = pa.list_(pa.float64())
_SEED_CANDIDATE_SCHEMA = pa.schema(
    {"run": pa.int32(), "point": _POINT_TYPE, "time": pa.float64()}
)
_CLUSTER_STATS_SCHEMA = pa.schema(
    {
        "run": pa.int32(),
        "cluster": pa.int32(),
        "totals": _POINT_TYPE,
        "prices": pa.float64(),
        "copies": pa.int64(),
        "moved": pa.int64(),
        "cost": pa.float64(),
        "square": pa.float64(),
        "point": _POINT_TYPE,
    }
)

Centroids = Sequence[Sequence[float]]


class Segmentation(NamedTuple):
    """Each product's `segment` and `distance`, plus the fitted centroids and scaling parameters."""

    assignments: DataFrame
    model: DataFrame


def _nested_literal(value: object, sql_type: str) -> str:
    """Encode `value` as a single SQL constant, so queries that differ only in centroids reuse generated code."""
    return f"from_json({literal(json.dumps(value))}, '{sql_type}')"


def _squared_distances_sql(centroids_expr: str, shape_template: Centroids) -> str:
    """Build SQL for the squared distances from `point` to `centroids_expr`, which is shaped like `shape_template`."""
    distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {centroids_expr}[{index}][{axis}], 2)"
            for axis in range(len(centroid))
        )
        for index, centroid in enumerate(shape_template)
    )
    return f"CAST({array(distance_exprs)} AS ARRAY<DOUBLE>)"


def _nearest_centroid_sql(distances_expr: str) -> str:
    return f"int(array_position({distances_expr}, array_min({distances_expr}))) - 1"


def _coordinate_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's point coordinates as a matrix with one row per dimension."""
    return np.ascontiguousarray(
        batch["point"].flatten().to_numpy().reshape(len(batch), -1).T
    )


def _batch_squared_distances(coords: np.ndarray, centroids: Centroids) -> np.ndarray:
    """Compute the NumPy equivalent of `_squared_distances_sql` for a batch, with one row per centroid."""
    return sum(
        np.square(values - centroid_values[:, None])
        for values, centroid_values in zip(coords, np.transpose(centroids))
    )


def _sample_seed_candidates(
    batches: Iterator[pa.RecordBatch], seeds: Mapping[int, Centroids]
) -> Iterator[pa.RecordBatch]:
    """Yield the point with the smallest `time` (exponential draw / sampling weight) per batch and run."""
    for batch in batches:
        coords = _coordinate_matrix(batch)
        counts = batch["copies"].to_numpy()
        candidates = []
        exp_draws = batch["waits"].flatten().to_numpy().reshape(len(batch), -1)
        for run, centroids in seeds.items():
            weights = counts * (
                _batch_squared_distances(coords, centroids).min(axis=0)
                if centroids
                else 1
            )
            if len(eligible_indices := np.flatnonzero(weights)):
                sample_keys = (
                    exp_draws[eligible_indices, run] / weights[eligible_indices]
                )
                candidates.append(
                    (
                        run,
                        coords[:, eligible_indices[sample_keys.argmin()]].tolist(),
                        sample_keys.min(),
                    )
                )
        if candidates:
            yield pa.record_batch(list(zip(*candidates)), _SEED_CANDIDATE_SCHEMA)


def _init_centroids(points: DataFrame, k: int) -> dict[int, Centroids]:
    """Choose k-means++ seeds, using exponential draws to sample points in proportion to their squared distance."""
    seeds = {run: [] for run in range(_RESTARTS)}
    for draw in range(k):
        exp_draws = array(
            f"-ln((pmod(xxhash64(point, {run}, {draw}), 1000000007) + 1) / 1000000008D)"
            for run in seeds
        )
        sampled_seeds = (
            points.selectExpr("point", "copies", f"{exp_draws} AS waits")
            .mapInArrow(
                partial(_sample_seed_candidates, seeds=seeds),
                from_arrow_schema(_SEED_CANDIDATE_SCHEMA),
            )
            .groupBy("run")
            .agg(expr("min_by(point, time) AS point"))
        )
        for run, point in sampled_seeds.collect():
            seeds[run].append(point)
    return seeds


def _partial_cluster_stats(
    batches: Iterator[pa.RecordBatch],
    now: Mapping[int, Centroids],
    before: Mapping[int, Centroids],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums and the point farthest from the centroid for each batch, run and cluster."""
    for batch in batches:
        coords = _coordinate_matrix(batch)
        counts = batch["copies"].to_numpy()
        prices = batch["prices"].to_numpy()
        rows = []
        for run, centroids in now.items():
            sq_dists = _batch_squared_distances(coords, centroids)
            labels, min_sq_dists = sq_dists.argmin(axis=0), sq_dists.min(axis=0)
            reassigned = counts * (
                labels != _batch_squared_distances(coords, before[run]).argmin(axis=0)
            )
            metrics = (
                *(coords * counts),
                prices,
                counts,
                reassigned,
                counts * min_sq_dists,
            )
            sums = np.transpose(
                [np.bincount(labels, metric) for metric in metrics]
            ).tolist()
            for cluster, (
                *coord_sums,
                price_sum,
                size,
                num_reassigned,
                cost,
            ) in enumerate(sums):
                if size:
                    max_sq_dist = min_sq_dists[in_cluster := labels == cluster].max()
                    farthest = max(
                        coords[:, in_cluster & (min_sq_dists == max_sq_dist)].T.tolist()
                    )
                    rows.append(
                        (
                            run,
                            cluster,
                            coord_sums,
                            price_sum,
                            int(size),
                            int(num_reassigned),
                            cost,
                            max_sq_dist,
                            farthest,
                        )
                    )
        yield pa.record_batch(list(zip(*rows)), _CLUSTER_STATS_SCHEMA)


def _compute_cluster_stats(
    points: DataFrame, now: Mapping[int, Centroids], before: Mapping[int, Centroids]
) -> dict[int, list[Row]]:
    """Compute each run's cluster statistics for the `now` centroids, counting products reassigned since `before`."""
    axes = range(len(next(iter(now.values()))[0]))
    aggs = to_columns(
        f"{array(f'sum(totals[{axis}]) / sum(copies)' for axis in axes)} AS mean",
        "sum(prices) / sum(copies) AS price",
        "sum(copies) AS size",
        "sum(moved) AS moved",
        "sum(cost) AS cost",
        "max(struct(square, point)) AS farthest",
    )
    partial_stats = points.mapInArrow(
        partial(_partial_cluster_stats, now=now, before=before),
        from_arrow_schema(_CLUSTER_STATS_SCHEMA),
    )
    stats_by_run = defaultdict(list)
    for row in sorted(partial_stats.groupBy("run", "cluster").agg(*aggs).collect()):
        stats_by_run[row.run].append(row)
    return stats_by_run


def _update_centroids(clusters: Sequence[Row], k: int) -> Centroids:
    """Return the cluster means, reseeding each empty cluster with a point far from its assigned centroid."""
    means = {cluster.cluster: cluster.mean for cluster in clusters}
    outliers = cycle(sorted((cluster.farthest for cluster in clusters), reverse=True))
    return [means.get(index) or next(outliers).point for index in range(k)]


def _fit_kmeans(points: DataFrame, k: int) -> tuple[Centroids, list[Row]]:
    """Return the lowest-cost run's centroids and clusters. A run converges once no cluster is empty and few points move."""

    def sum_field(clusters: Sequence[Row], field: str) -> float:
        return sum(cluster[field] for cluster in clusters)

    centroids = _init_centroids(points, k)
    if not (k := len(centroids[0])):
        return [], []
    clusters, converged_runs = _compute_cluster_stats(points, centroids, centroids), []
    while centroids:
        next_centroids = {run: _update_centroids(clusters[run], k) for run in centroids}
        next_clusters = _compute_cluster_stats(points, next_centroids, centroids)
        for run, stats in next_clusters.items():
            if len(clusters[run]) == k and sum_field(
                stats, "moved"
            ) <= _CONVERGENCE_TOLERANCE * sum_field(stats, "size"):
                converged_runs.append(
                    (
                        round(sum_field(stats, "cost"), 6),
                        run,
                        centroids[run],
                        clusters[run],
                    )
                )
                del next_centroids[run]
        centroids, clusters = next_centroids, next_clusters
    return min(converged_runs)[2:]


def _model_rows(means: Centroids, scales: dict[str, Scale]) -> list[tuple]:
    return [
        (segment, feature, value, *scales[feature])
        for segment, mean in enumerate(means, start=1)
        for feature, value in zip(scales, mean)
    ]


def segment_market(
    products: DataFrame, features: Sequence[str], num_segments: int
) -> Segmentation:
    """Cluster products on positive `features`, numbering segments from 1 by ascending mean price."""
    log_exprs = {feature: f"ln({feature})" for feature in features}
    scales = moments(products, log_exprs)
    point_expr = array(
        f"coalesce({scaled(log_exprs[feature], scale)}, 0D)"
        for feature, scale in scales.items()
    )
    product_points = products.selectExpr(
        "product_id", "price", f"{point_expr} AS point"
    )
    points = checkpoint_reliably(
        product_points.groupBy("point").agg(
            *to_columns("count(*) AS copies", "sum(price) AS prices")
        )
    )
    centroids, clusters = _fit_kmeans(points, num_segments)

    sorted_clusters = sorted(
        clusters, key=lambda cluster: (cluster.price, cluster.mean)
    )
    means = [cluster.mean for cluster in sorted_clusters]
    cluster_ids = [cluster.cluster for cluster in sorted_clusters]
    assignments = product_points.selectExpr(
        "*",
        f"{_nested_literal(centroids, 'array<array<double>>')} AS centres",
        f"{_nested_literal(means, 'array<array<double>>')} AS means",
    ).selectExpr(
        "product_id",
        f"int(array_position({_nested_literal(cluster_ids, 'array<int>')}, {_nearest_centroid_sql(_squared_distances_sql('centres', centroids))})) AS segment",
        f"sqrt({_squared_distances_sql('means', means)}[segment - 1]) AS distance",
    )
    return Segmentation(
        assignments,
        create_small_dataframe(
            products.sparkSession, _model_rows(means, scales), _MODEL_SCHEMA
        ),
    )
