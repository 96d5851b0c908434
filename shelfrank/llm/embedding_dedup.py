"""Embedding near-duplicate detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine checks.

For unit vectors, high cosine similarity means a small Euclidean distance. Each hash table's key
combines several randomly shifted, quantized Gaussian projections, so similar vectors are likely to
share a bucket in at least one table. Buckets are compared in tiles using matrix multiplication.
Instead of emitting pairs, a tile emits each vector's link count and one edge to its local connected
component. A pair is counted only in the first table where it collides. Identical vectors are
deduplicated before hashing.

A dense cluster would collide, and be compared pairwise, in every table. To avoid this, vectors in
oversized buckets are first clustered (the `crowd` column) around hubs they are verified to be near.
Pairs within a cluster are evaluated once, and the hash tables handle only the remaining pairs.
Members within half the threshold angle of the hub form the cluster's core. By the triangle inequality
all core members are linked, so their links are counted without comparing them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from math import acos, ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfrank.functions.sql import to_columns
from shelfrank.llm.batches import mix64
from shelfrank.llm.tiles import TILE_ROWS, compare_in_tiles
from shelfrank.operators.components import connected_components, min_connected_ids
from shelfrank.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    with_group_totals,
)
from shelfrank.session import materialize_as_parquet, settle_counted

THRESHOLD = 0.9
RECALL = 0.99

_TARGET_BUCKET_ROWS = 128
_TABLES_PER_PASS = 32
_HASH_BATCH_ROWS = 2048
# These three only affect cluster membership. The hash tables still handle all remaining pairs.
_DENSITY_ESTIMATION_TABLES = 16
_MAX_HUB_CANDIDATES = 3
_CLUSTER_RADIUS_FACTOR = 1.25
# In radians; well above the rounding error of a double-precision angle.
_ANGLE_MARGIN = 1e-6
_IS_VALID_EMBEDDING = "coalesce(exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('Infinity')), false)"


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two points `distance` apart to the same grid cell."""
    ratio = width / distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of `tables` hash tables, each using `projections` projections with cell size `width`."""

    width: float
    projections: int
    tables: int

    @classmethod
    def plan(cls, num_vectors: int, threshold: float, recall: float) -> "HashFamily":
        """Choose enough projections to keep buckets small and enough tables to reach `recall` at `threshold`."""
        max_distance = max(sqrt(2 - 2 * threshold), 0.01)
        width = 4 * max_distance
        projections = max(
            ceil(
                log(
                    _TARGET_BUCKET_ROWS / max(num_vectors, 1),
                    collision_probability(sqrt(2), width),
                )
            ),
            2,
        )
        return cls(
            width,
            projections,
            ceil(
                log(
                    1 - recall,
                    1 - collision_probability(max_distance, width) ** projections,
                )
            ),
        )

    @cached_property
    def _grids(self) -> dict:
        return {}

    def keys(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return each vector's bucket key in each of the given `tables`."""
        dimension = vectors.shape[1]
        if dimension not in self._grids:
            rng = np.random.default_rng(dimension)
            shape = (self.tables, self.projections)
            self._grids[dimension] = (
                _quantize(rng.standard_normal((*shape, dimension))),
                rng.uniform(0, self.width, shape),
                rng.integers(2**64, size=shape, dtype=np.uint64),
            )
        directions, shifts, salts = (
            params[tables.start : tables.stop] for params in self._grids[dimension]
        )
        unit_vectors = _quantize(
            vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        )
        cells = np.floor(
            (np.tensordot(unit_vectors, directions, (1, 2)) + shifts) / self.width
        ).astype(np.int64)
        return mix64(cells.view(np.uint64) + salts).sum(axis=2).view(np.int64)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round values so that dot products are exact and every task computes the same key for a vector."""
    return np.round(values * 2**20) / 2**20


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert same-dimension embeddings to a float64 matrix, scaled by powers of two so squares cannot overflow."""
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            matching_rows = batch.filter(dimensions == dimension)
            for start in range(0, len(matching_rows), _HASH_BATCH_ROWS):
                yield matching_rows.slice(start, _HASH_BATCH_ROWS)


def _hash_batches(
    batches: Iterator[pa.RecordBatch], family: HashFamily, tables: range
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_dimension(batches):
        keys = family.keys(_to_scaled_matrix(batch["embedding"]), tables)
        repeated_ids = batch.select(["node", "crowd"]).take(
            np.repeat(np.arange(len(batch)), len(tables))
        )
        columns = [*repeated_ids.columns, np.tile(tables, len(batch)), keys.ravel()]
        yield pa.record_batch(columns, ["node", "crowd", "table", "bucket"])


def _assign_buckets(
    vectors_df: DataFrame, family: HashFamily, tables: range
) -> DataFrame:
    """Return one row per `node` and hash `table`, with the node's cluster (`crowd`) and `bucket`."""
    hash_fn = partial(_hash_batches, family=family, tables=tables)
    output_schema = "node bigint, crowd bigint, table bigint, bucket bigint"
    return materialize_as_parquet(
        vectors_df.select("node", "crowd", "embedding").mapInArrow(
            hash_fn, output_schema
        )
    )


def _compute_hub_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_dimension(batches):
        vectors = _to_scaled_matrix(batch["embedding"])
        hubs = _to_scaled_matrix(batch["hub"])
        cosines = (vectors * hubs).sum(axis=1) / np.sqrt(
            (vectors * vectors).sum(axis=1) * (hubs * hubs).sum(axis=1)
        )
        angles = pa.array(np.arccos(cosines.clip(-1, 1)))
        yield batch.select(["node", "choice", "crowd", "copies"]).append_column(
            "angle", angles
        )


def _find_candidate_hubs(buckets_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return candidate hubs (`crowd`) for each `node` in an oversized bucket, ranked by `choice`.

    A vector's local density is estimated as the sum of its bucket sizes. A bucket's hub is its
    highest-density vector, so the buckets of one cluster usually select the same hub near its center.
    """
    oversized_df, num_oversized = settle_counted(
        buckets_df.groupBy("bucket").count().filter(f"count > {tile_rows}")
    )
    density_df = (
        broadcast_or_salted_join(
            buckets_df, oversized_df, num_oversized, "bucket", "node"
        )
        .groupBy("node")
        .agg(*to_columns("sum(count) AS density", "collect_list(bucket) AS buckets"))
        .selectExpr("node", "density", "explode(buckets) AS bucket")
    )
    return (
        with_group_totals(
            density_df, ["bucket"], "node", ["max(struct(density, node)) AS hub"]
        )
        .groupBy("node")
        .agg(
            expr(
                f"slice(sort_array(collect_set(hub), false), 1, {_MAX_HUB_CANDIDATES}) AS hubs"
            )
        )
        .selectExpr("node", "posexplode(hubs.node) AS (choice, crowd)")
    )


def _assign_hub_clusters(
    distinct_df: DataFrame, family: HashFamily, threshold: float, tile_rows: int
) -> DataFrame:
    """Assign nodes near a hub to its cluster, returning `node`, `copies`, the hub id (`crowd`) and a `core` flag."""
    unclustered_df = distinct_df.selectExpr("*", "bigint(NULL) AS crowd")
    candidates_df = materialize_as_parquet(
        _find_candidate_hubs(
            _assign_buckets(
                unclustered_df,
                family,
                range(family.tables)[:_DENSITY_ESTIMATION_TABLES],
            ),
            tile_rows,
        )
    )
    hubs_df = distinct_df.selectExpr("node AS crowd", "embedding AS hub")
    return (
        salted_join(
            distinct_df.join(candidates_df, "node"),
            hubs_df,
            "crowd",
            "node",
            keys=candidates_df,
        )
        .mapInArrow(
            _compute_hub_angles,
            "node bigint, choice int, crowd bigint, copies bigint, angle double",
        )
        .filter(col("angle") <= _CLUSTER_RADIUS_FACTOR * acos(threshold))
        .groupBy("node", "copies")
        .agg(
            *to_columns(
                "min_by(crowd, choice) AS crowd", "min_by(angle, choice) AS angle"
            )
        )
        .select(
            "node",
            "copies",
            "crowd",
            (col("angle") <= acos(threshold) / 2 - _ANGLE_MARGIN).alias("core"),
        )
    )


def _count_core_links(clusters_df: DataFrame) -> DataFrame:
    """Count each core node's `links` to the rest of its core, using the core's smallest node id as `anchor`."""
    cores_df = clusters_df.filter("core")
    totals_df, num_cores = settle_counted(
        cores_df.groupBy("crowd").agg(
            *to_columns("sum(copies) AS total", "min(node) AS anchor")
        )
    )
    joined_df = broadcast_or_salted_join(
        cores_df, totals_df, num_cores, "crowd", "node"
    )
    return joined_df.filter("total > copies").selectExpr(
        "node", "total - copies AS links", "anchor"
    )


def _find_candidate_rows(
    vectors: np.ndarray, left: slice, right: slice, threshold: float
) -> np.ndarray:
    """Return a mask of tile rows that may have a link, using float32 with a worst-case rounding tolerance."""
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    is_similar = (
        unit_vectors[left] @ unit_vectors[right].T.copy()
        >= threshold - (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    )
    if left == right:
        np.fill_diagonal(is_similar, False)
    is_candidate = np.zeros(len(vectors), bool)
    is_candidate[left] |= is_similar.any(axis=1)
    is_candidate[right] |= is_similar.any(axis=0)
    return is_candidate


def _find_tile_links(
    tile: pa.RecordBatch,
    left: slice,
    right: slice,
    family: HashFamily,
    threshold: float,
) -> tuple:
    """Return linked nodes, link counts and anchors, excluding pairs within a cluster or found by an earlier table."""
    vectors = _to_scaled_matrix(tile["embedding"])
    table = tile["table"][0].as_py()
    is_candidate = _find_candidate_rows(vectors, left, right, threshold)
    if not is_candidate.any():
        return tuple(np.empty((3, 0), np.int64))
    nodes, copies, cluster_ids = (
        tile[name].fill_null(-1).to_numpy()[is_candidate]
        for name in ("node", "copies", "crowd")
    )
    vectors = vectors[is_candidate]
    num_left = int(is_candidate[left].sum())
    is_diagonal = left == right
    left = slice(0, num_left)
    right = slice(0 if is_diagonal else num_left, len(vectors))

    squared_norms = (vectors * vectors).sum(axis=1)
    is_match = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        >= threshold
    )
    is_match &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] < 0
    )
    src, dst = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
    dst += right.start
    if len(src):
        for keys in family.keys(vectors, range(table)).T:
            is_new = keys[src] != keys[dst]
            src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    anchors = min_connected_ids(nodes, src, dst)
    return (
        nodes[link_counts > 0],
        link_counts[link_counts > 0].astype(np.int64),
        anchors[link_counts > 0],
    )


def _assign_blocks(buckets_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split buckets into blocks. The largest cluster's blocks come last and are compared only with the others."""
    bucket_stats_df = (
        buckets_df.groupBy("bucket", "crowd")
        .count()
        .groupBy("bucket")
        .agg(
            *to_columns(
                "max(struct(IF(crowd IS NULL, 0, count) AS size, crowd)) AS main",
                "sum(count) AS size",
            )
        )
        .filter("size > greatest(main.size, 1)")
    )
    num_other_blocks = f"ceil((size - main.size) / {tile_rows})"
    num_main_blocks = f"ceil(main.size / {tile_rows})"
    return broadcast_or_salted_join(
        buckets_df, *settle_counted(bucket_stats_df), "bucket", "node"
    ).selectExpr(
        *buckets_df.columns,
        f"IF(crowd = main.crowd, {num_other_blocks} + pmod(hash(node), {num_main_blocks}), pmod(hash(node), {num_other_blocks})) AS block",
        f"IF(crowd = main.crowd, {num_other_blocks}, {num_other_blocks} + {num_main_blocks}) AS partners",
    )


def _find_links(
    distinct_df: DataFrame, threshold: float, recall: float, tile_rows: int
) -> DataFrame:
    """Return rows of `node`, a partial `links` count and a connected `anchor`. No link is counted twice."""
    family = HashFamily.plan(distinct_df.count(), threshold, recall)
    compare_fn = partial(_find_tile_links, family=family, threshold=threshold)

    def search_buckets(buckets_df: DataFrame) -> DataFrame:
        blocks_df = _assign_blocks(buckets_df, tile_rows).join(distinct_df, "node")
        return materialize_as_parquet(
            compare_in_tiles(
                blocks_df, compare_fn, "node bigint, links bigint, anchor bigint"
            )
        )

    clusters_df, num_clustered = settle_counted(
        _assign_hub_clusters(distinct_df, family, threshold, tile_rows)
    )
    # Treat each cluster as one bucket and its core as the `crowd`, so pairs within the core are skipped.
    intra_cluster_df = clusters_df.selectExpr(
        "node", "crowd AS bucket", "0L AS table", "IF(core, crowd, NULL) AS crowd"
    )
    link_dfs = (
        [_count_core_links(clusters_df), search_buckets(intra_cluster_df)]
        if num_clustered
        else []
    )

    with_clusters_df = distinct_df.join(
        clusters_df.select("node", "crowd"), "node", "left"
    )
    # Each table shuffles a copy of the vectors, so limit the tables per pass to bound the shuffle size.
    for start in range(0, family.tables, _TABLES_PER_PASS):
        link_dfs.append(
            search_buckets(
                _assign_buckets(
                    with_clusters_df,
                    family,
                    range(family.tables)[start:][:_TABLES_PER_PASS],
                )
            )
        )
    return reduce(DataFrame.union, link_dfs)


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links`, `component_id` (smallest id in its connected component) and `kept`.

    Pairs with cosine similarity below `threshold` are never linked. Pairs exactly at the threshold are
    found with probability `recall` at any input size, and more similar pairs with higher probability.
    An `embedding` that is null, empty, all zeros or has a null or non-finite element gets no links, and
    vectors of different dimensions are never linked. Duplicate rows count as one vector, while different
    vectors with the same id are treated separately. `component_id` is null only if the component has no
    non-null id. Other columns are ignored, and empty input returns no rows.
    """
    input_df = embeddings_df.select("vec_id", "embedding").distinct()
    vectors_df = materialize_as_parquet(
        input_df.selectExpr(
            "*",
            "monotonically_increasing_id() AS row",
            f"{_IS_VALID_EMBEDDING} AS usable",
        )
    )
    aggregations = ["min(row) AS node", "count(*) AS copies"]
    valid_df = materialize_as_parquet(
        with_group_totals(
            vectors_df.filter("usable"), ["embedding"], "row", aggregations
        )
    )
    distinct_df = valid_df.filter("row = node").select("node", "embedding", "copies")

    links_df = _find_links(distinct_df, threshold, recall, tile_rows)
    roots_df = connected_components(
        links_df.filter("anchor <> node")
        .selectExpr("anchor AS a", "node AS b")
        .distinct()
    )
    link_counts_df = (
        links_df.groupBy("node").agg(expr("sum(links) AS links")).join(roots_df, "node")
    )

    members_df = salted_join(
        valid_df.drop("embedding"), link_counts_df, "node", "row", "left"
    ).selectExpr(
        "vec_id",
        "row",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS root",
    )
    components_df = with_group_totals(
        materialize_as_parquet(members_df),
        ["root"],
        "row",
        ["min(vec_id) AS component_id"],
    )
    invalid_df = vectors_df.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        components_df.select(invalid_df.columns)
        .union(invalid_df)
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
