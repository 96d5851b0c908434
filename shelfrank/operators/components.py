"""Connected components for graphs of any size and topology."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.operators.joins import broadcast_or_salted_join
from shelfrank.session import settle_counted

_BYTES_COMBINED_AT_ONCE = 8 * 2**20


def min_connected_ids(
    ids: np.ndarray, rows_a: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    """Return the smallest ID in each row's connected component, given edges between row indices.

    One edge from each row to that ID yields the same components as the full edge list.
    """
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    nodes_a = node_indices[rows_a]
    nodes_b = node_indices[rows_b]
    while len(nodes_a):
        np.minimum.at(
            parents, np.maximum(nodes_a, nodes_b), np.minimum(nodes_a, nodes_b)
        )
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[nodes_a] != parents[nodes_b]
        nodes_a = parents[nodes_a[is_unmerged]]
        nodes_b = parents[nodes_b[is_unmerged]]
    return unique_ids[parents[node_indices]]


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite each component as a star rooted at its smallest node by (hash, ID). Isolated nodes keep a self-loop."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[node_indices] = np.concatenate([edges["lot_a"], edges["lot_b"]])
    order = np.lexsort([pc.rank(nodes).to_numpy(), hashes])
    ranks = np.arange(len(nodes))
    roots = min_connected_ids(ranks, *np.argsort(order)[node_indices].reshape(2, -1))
    keep_mask = (roots != ranks) | (np.bincount(roots)[roots] == 1)
    return pa.record_batch(
        [nodes.take(order[roots[keep_mask]]), nodes.take(order[keep_mask])], ["a", "b"]
    )


def _star_batches(
    batches: Iterator[pa.RecordBatch], combined_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= combined_bytes:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _contract_locally(edges: DataFrame, step: int) -> DataFrame:
    """Rewrite each partition's `edges`, in chunks of bounded size, as stars that this step can collapse."""
    hash_exprs = (
        f"{f'xxhash64({step}, {endpoint})' if step else '0L'} AS lot_{endpoint}"
        for endpoint in "ab"
    )
    to_stars = partial(_star_batches, combined_bytes=_BYTES_COMBINED_AT_ONCE)
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.selectExpr("a", "b", *hash_exprs).mapInArrow(
        to_stars, f"a {node_type}, b {node_type}"
    )


def _assign_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Assign each node the `leader` it merges into: the minimum of itself and its neighbours.

    Edges usually point to a component's smallest node, so the first step orders by ID and collapses
    all such stars at once. Later steps order by hash, so chains shrink however their nodes are numbered.
    """
    sort_key_a, sort_key_b = (
        f"struct(xxhash64({step}, {endpoint}) AS lot, {endpoint} AS id)"
        for endpoint in "ab"
    )
    leader_expr = (
        f"min(least({sort_key_a}, {sort_key_b})).id" if step else "min(least(a, b))"
    )
    return (
        edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
        .groupBy("node")
        .agg(expr(f"{leader_expr} AS leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in the edge list (`a`, `b`) with a `root` that uniquely identifies its component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the smallest hash, which shrinks any graph, including chains, by a constant factor per step.
    Once no edges remain, roots are propagated back through the merges. Before each step, edges are contracted
    within each partition, like a partial aggregation, so a path within one partition takes a single step.
    """
    # Tables give Spark accurate size statistics. A checkpoint would inherit an estimate whose digit count triples each step.
    (edges, edge_count), merges = settle_counted(_contract_locally(edges, 0)), []
    while edge_count:
        leaders, node_count = settle_counted(_assign_leaders(edges, len(merges)))
        merges.append((leaders, node_count))
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = broadcast_or_salted_join(
                edges,
                leaders.toDF(endpoint, f"leader_{endpoint}"),
                node_count,
                endpoint,
                other_endpoint,
            )
        leader_edges = (
            edges.filter("leader_a <> leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
        edges, edge_count = settle_counted(_contract_locally(leader_edges, len(merges)))
    roots, labeled_count = merges.pop() if merges else (edges, 0)
    for leaders, node_count in reversed(merges):
        joined_df = broadcast_or_salted_join(
            leaders,
            roots.toDF("leader", "root"),
            labeled_count,
            "leader",
            "node",
            "left",
        )
        roots = joined_df.selectExpr("node", "coalesce(root, leader) AS root")
        labeled_count = node_count
    return roots.toDF("node", "root")
