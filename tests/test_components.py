"""Tests that connected components match a reference implementation regardless of edge partitioning."""

from collections import defaultdict
from random import Random

import pytest

from shelfrank.operators import components, joins
from shelfrank.operators.components import connected_components
from shelfrank.session import settle_counted


def compute_reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        {tuple(sorted(component)) for component in component_by_node.values()}
    )


def compute_actual_components(edges_df):
    nodes_by_root = defaultdict(list)
    for node, root in connected_components(edges_df).collect():
        nodes_by_root[root].append(node)
    return sorted(tuple(sorted(component)) for component in nodes_by_root.values())


def build_mixed_graph(to_node_id):
    rng = Random(1)
    path = rng.sample(range(300), 300)
    star_edges = [(1000, leaf) for leaf in range(900, 1100)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        *random_edges,
        *random_edges[:20],
        (-5, -5),
    ]
    return [(to_node_id(a), to_node_id(b)) for a, b in rng.sample(edges, len(edges))]


@pytest.mark.parametrize(("kind", "name"), [("bigint", int), ("string", "é{}".format)])
def test_handles_paths_stars_duplicate_edges_and_self_loops_across_partitions(
    spark, spread_out, kind, name
):
    edges = build_mixed_graph(name)
    assert compute_actual_components(
        spark.createDataFrame(edges, f"a {kind}, b {kind}").repartition(5)
    ) == compute_reference_components(edges)


def test_matches_reference_with_small_merge_batches_and_salted_joins(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "60"})
    monkeypatch.setattr(components, "_BYTES_COMBINED_AT_ONCE", 3000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    edges = build_mixed_graph(int)
    assert compute_actual_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ) == compute_reference_components(edges)


def test_partition_local_paths_contract_in_one_iteration(spark, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        components,
        "settle_counted",
        lambda df: materialized_columns.append(df.columns) or settle_counted(df),
    )
    edges_df = spark.range(0, 20_000, 1, 4).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges_df).groupBy("root").count().select(
        "count"
    ).collect() == [(20_001,)]
    assert materialized_columns.count(["node", "leader"]) == 2


def test_empty_graph_has_no_components(spark):
    assert (
        compute_actual_components(spark.createDataFrame([], "a string, b string")) == []
    )
