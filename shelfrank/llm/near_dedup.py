"""Near-duplicate detection with BagMinHash signatures, LSH banding and exact verification of shingle multisets.

Two documents are linked if the weighted Jaccard similarity of their shingle counts reaches the
threshold, and a class is a connected component of those links. Only a few links are needed to find the classes:

1. Documents with the same multiset are deduplicated to one representative.
2. Each is verified against the most frequent hub (smallest node) of its buckets. This connects a group
   of near duplicates of any size with one comparison per member.
3. Buckets that still contain several classes are searched exhaustively, in tiles, comparing only
   signatures from different classes. Documents with similar signatures form candidate components.
4. Each candidate component is verified across its classes, again in tiles, by matrix multiplication.

A tile emits one link per document rather than all pairs, and no bucket is truncated. With the default
bands, the false negative rate is below 1 in 10,000 for a link at exactly 0.8, and below 1 in a million at 0.85.
"""

from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import array, to_columns
from shelfrank.llm.bag_minhash import build_shingle_bags, compute_signatures
from shelfrank.llm.batches import split_bytes, flat_bytes, find_run_starts, sliced_udf
from shelfrank.llm.documents import apply_dedup_decisions, select_keyed_texts
from shelfrank.llm.tiles import TILE_ROWS, compare_in_tiles
from shelfrank.operators.components import connected_components, min_connected_ids
from shelfrank.operators.joins import (
    broadcast_materialized_if_small,
    broadcast_if_small,
    broadcast_or_salted_join,
    salted_join,
    with_group_totals,
)
from shelfrank.session import materialize_as_parquet, settle_counted

_SIGNATURE_BATCH_BYTES = 2**20
_SIGNATURE_BATCH_ROWS = 48
_COMPARISON_BATCH_ROWS = 16
_SHINGLE_BATCH_SIZE = 1024
# Above roughly this many blocks, counting a bucket's shingles is cheaper than comparing its signatures.
_HOT_BUCKET_BLOCKS = 8
_CANDIDATE_SCHEMA = (
    "bucket bigint, node bigint, class bigint, weight bigint, anchor bigint"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    @property
    def components(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum matching components for a candidate pair: 4.5 standard deviations below the mean at the threshold."""
        return self.components * self.threshold - 4.5 * sqrt(
            self.components * self.threshold * (1 - self.threshold)
        )


def _compute_minhash_batch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(bags.shingles[start:end])
        for start, end in zip(bags.bounds, bags.bounds[1:])
    ]
    signature_batches = []
    for offset in range(0, len(texts), _SIGNATURE_BATCH_ROWS):
        bounds = bags.bounds[offset : offset + _SIGNATURE_BATCH_ROWS + 1]
        batch_bags = bags._replace(
            shingles=bags.shingles[bounds[0] : bounds[-1]], bounds=bounds - bounds[0]
        )
        signature_batches.append(compute_signatures(batch_bags, similarity.components))
    signatures = np.concatenate(signature_batches)
    packed = split_bytes(
        signatures, np.arange(len(signatures) + 1) * signatures[0].nbytes
    )
    columns = [pa.array(digests), pa.array(np.diff(bags.bounds)), packed]
    return pa.StructArray.from_arrays(columns, ["bag", "weight", "signature"])


def _hash_shingle_occurrences(
    texts: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    return pa.ListArray.from_arrays(
        bags.bounds.astype(np.int32), bags.occurrences().view(np.int64)
    )


def _find_shared_buckets(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` of every LSH `bucket` with multiple members, with the bucket's smallest node as `hub`."""
    band_bytes = 2 * similarity.band_size
    bucket_keys = (
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(similarity.bands)
    )
    members = bags.selectExpr("node", f"explode({array(bucket_keys)}) AS bucket")
    aggregates = ["min(node) AS hub", "count(*) AS size"]
    return with_group_totals(
        members, ["bucket"], "node", aggregates, having="size > 1"
    ).drop("size")


def _filter_by_nodes(
    df: DataFrame, materialized_nodes: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Semi-join `df` to `materialized_nodes`. A small node set is broadcast to filter wide rows before any shuffle."""
    return df.join(
        broadcast_if_small(
            materialized_nodes.selectExpr(f"{node_col} AS node").distinct()
        ),
        "node",
        "left_semi",
    )


def _find_verified_hub_links(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Link each node `b` to its most frequent hub `a` if their weighted Jaccard similarity reaches `threshold`."""
    hubs = (
        members.filter("node <> hub")
        .groupBy("node")
        .agg(*to_columns("mode(hub, true) AS hub", "count(*) AS buckets"))
    )
    pairs = materialize_as_parquet(
        hubs.filter("buckets > 1").selectExpr("hub AS a", "node AS b")
    )
    with_b_shingles = shingles.toDF("b", "of_b").join(
        broadcast_materialized_if_small(pairs), "b"
    )
    return (
        salted_join(
            with_b_shingles,
            _filter_by_nodes(shingles, pairs, "a").toDF("a", "of_a"),
            "a",
            "b",
            keys=pairs,
        )
        .selectExpr(
            "a",
            "b",
            "size(array_intersect(of_a, of_b)) AS shared",
            "size(of_a) + size(of_b) AS total",
        )
        .filter(f"shared / (total - shared) >= {threshold}D")
    )


def _find_candidate_links(
    tile: pa.RecordBatch, left: slice, right: slice, similarity: SimilarityConfig
) -> tuple:
    """Return rows with a similar signature in another class, each with its smallest connected node as the anchor."""
    buckets, nodes, classes, weights = (
        tile[name].to_numpy() for name in ("bucket", "node", "class", "weight")
    )
    signatures = flat_bytes(tile["signature"])[0].view("<u2").reshape(len(tile), -1)
    weight_ratio = np.minimum.outer(weights[left], weights[right]) / np.maximum.outer(
        weights[left], weights[right]
    )
    is_candidate = (classes[left, None] != classes[right]) & (
        weight_ratio >= similarity.threshold
    )
    for start in range(0, left.stop, _COMPARISON_BATCH_ROWS):
        batch = slice(start, min(start + _COMPARISON_BATCH_ROWS, left.stop))
        is_candidate[batch] &= (signatures[batch, None] == signatures[right]).sum(
            axis=2, dtype=np.int16
        ) >= similarity.least_agreement
    rows_a, rows_b = np.nonzero(is_candidate)
    has_candidate = np.zeros(len(tile), bool)
    has_candidate[rows_a] = has_candidate[right.start + rows_b] = True
    anchors = min_connected_ids(nodes, rows_a, right.start + rows_b)
    return tuple(
        column[has_candidate] for column in (buckets, nodes, classes, weights, anchors)
    )


def _count_shared_shingles(bags: pa.Array, left: slice, right: slice) -> np.ndarray:
    """Count the shingles shared by each pair of left and right bags, skipping shingles unique to one bag."""
    shingle_ids = bags.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    positions = np.flatnonzero(is_shared[shingle_ids])
    positions = positions[np.argsort(shingle_ids[positions])]
    batch_ids, columns = np.divmod(
        is_shared.cumsum()[shingle_ids[positions]], _SHINGLE_BATCH_SIZE
    )
    bag_ids = np.repeat(np.arange(len(bags)), bags.value_lengths().to_numpy())[
        positions
    ]
    overlaps = np.zeros((left.stop, right.stop - right.start))
    split_points = find_run_starts(batch_ids)[1:]
    for batch_bag_ids, batch_columns in zip(
        np.split(bag_ids, split_points), np.split(columns, split_points)
    ):
        rows, local_rows = np.unique(batch_bag_ids, return_inverse=True)
        incidence = np.zeros((len(rows), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[local_rows, batch_columns] = 1
        on_left = rows < left.stop
        on_right = rows >= right.start
        overlaps[np.ix_(rows[on_left], rows[on_right] - right.start)] += (
            incidence[on_left] @ incidence[on_right].T
        )
    return overlaps


def _find_exact_links(
    tile: pa.RecordBatch, left: slice, right: slice, threshold: float
) -> tuple:
    """Return a spanning set of links (`a`, `b`) connecting all classes that have a similar pair in the tile."""
    classes = tile["class"].to_numpy()
    weights = tile["shingles"].value_lengths().to_numpy()
    overlaps = _count_shared_shingles(tile["shingles"], left, right)
    rows_a, rows_b = np.nonzero(
        overlaps / (np.add.outer(weights[left], weights[right]) - overlaps) >= threshold
    )
    anchors = min_connected_ids(classes, rows_a, right.start + rows_b)
    return anchors[anchors != classes], classes[anchors != classes]


def _find_mixed_buckets(members: DataFrame, row_cost_expr: str = "1") -> DataFrame:
    """Return the members of multi-class buckets, with the total row cost of the `largest` class and of the `others`.

    Bucket statistics are counted first. Otherwise Spark may broadcast the members, which puts a whole bucket in one task.
    """
    bucket_stats = (
        members.groupBy("bucket", "class")
        .agg(expr(f"sum({row_cost_expr}) AS count"))
        .groupBy("bucket")
        .agg(
            *to_columns(
                "max(struct(count, class)) AS largest",
                "sum(count) - max(count) AS others",
            )
        )
    )
    return broadcast_or_salted_join(
        members, *settle_counted(bucket_stats.filter("others > 0")), "bucket", "node"
    )


def _prune_hot_buckets(
    mixed_members: DataFrame,
    shingles: DataFrame,
    threshold: float,
    hot_bucket_rows: int,
) -> DataFrame:
    """Remove documents from hot buckets when they collide only because of shared boilerplate.

    A link requires at least a `threshold` fraction of a document's shingles to occur in another class
    in the hot buckets. Counting those is linear, while comparing the buckets in tiles is quadratic.
    """
    hot_members = mixed_members.filter(f"others > {hot_bucket_rows}").select(
        "bucket", "node", "class"
    )
    if hot_members.isEmpty():
        return mixed_members
    hot_docs = hot_members.select("node", "class").distinct().join(shingles, "node")
    occurrences = hot_docs.selectExpr(
        "node", "class", "size(shingles) AS weight", "explode(shingles) AS shingle"
    )
    shared_shingles = with_group_totals(
        occurrences,
        ["shingle"],
        "node",
        ["min(class) < max(class) AS common"],
        having="common",
    )
    eligible_nodes = (
        shared_shingles.groupBy("node", "weight")
        .count()
        .filter(f"count / weight >= {threshold}D")
    )
    remaining_members = _find_mixed_buckets(
        materialize_as_parquet(hot_members.join(eligible_nodes, "node", "left_semi"))
    )
    return mixed_members.filter(f"others <= {hot_bucket_rows}").unionByName(
        remaining_members
    )


def _assign_blocks(mixed_members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign members to blocks. The largest class gets the last blocks, which are compared with the rest but not each other."""
    other_blocks = f"ceil(others / {tile_rows})"
    largest_blocks = f"ceil(largest.count / {tile_rows})"
    return mixed_members.selectExpr(
        "bucket",
        "node",
        "class",
        f"IF(class = largest.class, {other_blocks} + pmod(hash(node), {largest_blocks}), pmod(hash(node), {other_blocks})) AS block",
        f"IF(class = largest.class, {other_blocks}, {other_blocks} + {largest_blocks}) AS partners",
    )


def _rebucket_by_component(
    candidate_links: DataFrame, max_component_size: int
) -> DataFrame:
    """Use each candidate's connected component as its only `bucket`, so that its shingles are shuffled once.

    Components with more than `max_component_size` nodes keep their original buckets, which need fewer tiles.
    """
    links = (
        candidate_links.filter("anchor <> node")
        .selectExpr("anchor AS a", "node AS b")
        .distinct()
    )
    roots = materialize_as_parquet(connected_components(links))
    components = broadcast_or_salted_join(
        roots,
        *settle_counted(roots.groupBy("root").agg(expr("count(*) AS size"))),
        "root",
        "node",
    )
    bucket_expr = f"IF(size <= {max_component_size}, root, bucket) AS bucket"
    distinct_members = candidate_links.drop("anchor").distinct()
    return (
        distinct_members.join(components, "node")
        .selectExpr(bucket_expr, "node", "class", "weight")
        .distinct()
    )


def _merge_linked_classes(member_classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes connected by `links`, relabelling each `class` with the root of its component."""
    roots = materialize_as_parquet(connected_components(links).toDF("class", "root"))
    with_roots = broadcast_or_salted_join(
        member_classes, roots, roots.count(), "class", "node", "left"
    )
    return with_roots.selectExpr("bucket", "node", "coalesce(root, class) AS class")


def _assign_classes(
    texts: DataFrame, bags: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return the `class` of each `node` in the distinct `bags` that shares a bucket with another node."""
    members = materialize_as_parquet(_find_shared_buckets(bags, similarity))
    threshold = similarity.threshold
    candidates = materialize_as_parquet(
        bags.select("doc", "node").join(members, "node", "left_semi")
    )
    shingles_udf = sliced_udf(
        partial(_hash_shingle_occurrences, similarity=similarity), "array<bigint>"
    )
    candidate_texts = texts.join(
        broadcast_materialized_if_small(candidates), "doc"
    ).dropDuplicates(["node"])
    shingles = materialize_as_parquet(
        candidate_texts.select("node", shingles_udf("text").alias("shingles"))
    )
    singleton_classes = members.selectExpr("bucket", "node", "node AS class")
    member_classes = materialize_as_parquet(
        _merge_linked_classes(
            singleton_classes, _find_verified_hub_links(members, shingles, threshold)
        )
    )

    mixed_members = _prune_hot_buckets(
        materialize_as_parquet(_find_mixed_buckets(member_classes)),
        shingles,
        threshold,
        _HOT_BUCKET_BLOCKS * tile_rows,
    )
    signature_blocks = _assign_blocks(mixed_members, tile_rows).join(
        _filter_by_nodes(bags.drop("doc"), candidates), "node"
    )
    candidate_links = materialize_as_parquet(
        compare_in_tiles(
            signature_blocks,
            partial(_find_candidate_links, similarity=similarity),
            _CANDIDATE_SCHEMA,
        )
    )

    rebucketed = materialize_as_parquet(
        _rebucket_by_component(candidate_links, similarity.bands * tile_rows)
    )
    row_cost_expr = f"least(ceil(weight / {_SHINGLE_BATCH_SIZE}), {tile_rows})"
    shingle_blocks = _assign_blocks(
        _find_mixed_buckets(rebucketed, row_cost_expr), tile_rows
    ).join(_filter_by_nodes(shingles, rebucketed), "node")
    links = compare_in_tiles(
        shingle_blocks,
        partial(_find_exact_links, threshold=threshold),
        "a bigint, b bigint",
    )
    # Materialize the links: two Python operators in one task would double the workers an executor keeps alive.
    return (
        _merge_linked_classes(member_classes, materialize_as_parquet(links))
        .groupBy("node")
        .agg(expr("min(class) AS class"))
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` (the smallest id in its class), `class_size` and `kept` flag.

    Texts are split on whitespace, lower-cased and compared in full. A text shorter than one shingle only
    matches texts with the same words; null, empty and blank texts form one class. Duplicate rows count as
    one document, with the row count in `n_rows`. Documents are keyed by `doc`, so a null id sorts first and
    different texts with the same id are treated separately. Other columns are ignored, and empty input
    returns no rows. `tile_rows` limits memory per task without dropping any candidates.
    """
    texts = select_keyed_texts(docs)
    return_type = "struct<bag: binary, weight: bigint, signature: binary>"
    minhash_udf = sliced_udf(
        partial(_compute_minhash_batch, similarity=similarity),
        return_type,
        _SIGNATURE_BATCH_BYTES,
    )
    signatures = texts.select("doc", minhash_udf("text").alias("signed"))
    nodes = materialize_as_parquet(
        signatures.selectExpr(
            "doc", "signed.*", "monotonically_increasing_id() AS node"
        )
    )
    representatives = nodes.groupBy("bag").agg(
        expr("min(struct(node, doc, weight, signature)) AS first")
    )
    classes = _assign_classes(
        texts,
        materialize_as_parquet(representatives.select("first.*")),
        similarity,
        tile_rows,
    )

    distinct_docs = nodes.groupBy("doc", "bag").agg(
        *to_columns("min(node) AS node", "count(*) AS n_rows")
    )
    joined = materialize_as_parquet(
        distinct_docs.join(classes.toDF("node", "found"), "node", "left")
    )
    doc_classes = materialize_as_parquet(
        with_group_totals(
            joined, ["bag"], "doc", ["coalesce(min(found), min(node)) AS class"]
        )
    )
    return with_group_totals(
        doc_classes, ["class"], "doc", ["min(doc) AS first", "count(*) AS class_size"]
    ).selectExpr(
        "doc.doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "doc = first AS kept",
        "n_rows",
        "doc",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to a single row per class, keeping the smallest id and preserving all columns."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, similarity))
