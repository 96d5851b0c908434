"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from shelfrank.llm import embedding_dedup
from shelfrank.llm.embedding_dedup import HashFamily, find_embedding_duplicates
from shelfrank.llm.tiles import compare_in_tiles
from tests.llm.corpus import (
    to_sorted_tuples,
    create_dataframe,
    find_connected_components,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def build_adjacency_matrix(vectors):
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def make_cluster(size, cosine, rng, center=None):
    center = (
        normalize_vectors(rng.standard_normal((1, 32))) if center is None else center
    )
    return make_vectors_at_cosine(np.repeat(center, size, axis=0), cosine, rng)


def deduplicate_brute_force(vectors):
    adjacency = build_adjacency_matrix(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return to_sorted_tuples(
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    )


def test_dense_clusters_and_duplicates_are_counted_exactly_across_tiles_and_passes(
    spark,
):
    rng = np.random.default_rng(1)
    cluster = make_vectors_at_cosine(
        np.repeat(normalize_vectors(rng.standard_normal((1, 16))), 120, axis=0),
        0.94,
        rng,
    )
    vectors = np.concatenate(
        [
            rng.standard_normal((100, 16)),
            cluster,
            cluster[:1].repeat(30, axis=0),
            3 * cluster[:5],
        ]
    )
    adjacency = build_adjacency_matrix(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_embedding_duplicates(
        create_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        recall=1 - 1e-15,
        tile_rows=50,
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (vec_id, int(adjacency[vec_id].sum()), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    )


def test_overlapping_clusters_with_mixed_density_and_duplicates_match_brute_force(
    spark, spread_out
):
    rng = np.random.default_rng(4)
    center = normalize_vectors(rng.standard_normal((1, 32)))
    clusters = [
        make_cluster(120, 0.995, rng, center),
        make_cluster(120, rng.uniform(0.85, 1, (120, 1)), rng, center),
        make_cluster(90, 0.99, rng, make_vectors_at_cosine(center, 0.91, rng)),
        make_cluster(90, 0.95, rng),
    ]
    vectors = np.concatenate(
        [rng.standard_normal((60, 32)), *clusters, clusters[0][:9], clusters[1][:9]]
    )
    result_df = find_embedding_duplicates(
        create_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
        recall=1 - 1e-12,
        tile_rows=30,
    )
    assert to_sorted_tuples(result_df) == deduplicate_brute_force(vectors)


def test_replication_per_vector_stays_bounded_as_dense_cluster_grows(
    spark, monkeypatch
):
    replica_counts = []

    def compare_in_tiles_spy(members_df, *args):
        replica_counts.append(
            members_df.selectExpr("coalesce(sum(partners), 0)").first()[0]
        )
        return compare_in_tiles(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", compare_in_tiles_spy)
    for size in (1000, 4000):
        replica_counts.clear()
        rng = np.random.default_rng(5)
        vectors = np.concatenate(
            [make_cluster(size, 0.995, rng), rng.standard_normal((size // 4, 32))]
        )
        result_df = find_embedding_duplicates(
            create_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
            tile_rows=128,
        )
        cluster_df = (
            result_df.filter(f"vec_id < {size}")
            .select("n_links", "component_id")
            .distinct()
        )
        assert to_sorted_tuples(cluster_df) == [(size - 1, 0)]
        assert (
            sum(replica_counts)
            < 1.5 * len(vectors) * HashFamily.plan(len(vectors), 0.9, 0.99).tables
        )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((1500, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:1000], 0.9001, rng),
            make_vectors_at_cosine(base_vectors[1000:], 0.8999, rng),
        ]
    )
    rows = sorted(
        find_embedding_duplicates(
            create_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


@pytest.mark.parametrize("table_size", [10**3, 10**6, 10**9])
def test_planned_hash_family_maintains_recall_across_table_sizes(table_size):
    rng = np.random.default_rng(3)
    family = HashFamily.plan(table_size, 0.9, 0.99)
    base_vectors = normalize_vectors(rng.standard_normal((500, 64)))
    keys, neighbor_keys = (
        family.keys(vectors, range(family.tables))
        for vectors in (base_vectors, make_vectors_at_cosine(base_vectors, 0.9, rng))
    )
    assert (keys == neighbor_keys).any(axis=1).mean() >= 0.97


def test_handles_invalid_vectors_duplicate_rows_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        *[(1, [3.0, 1.0, 0.0])] * 2,
        (2, [3.0, 0.0, 1.0]),
        (3, [3.0, 1.0]),
        (4, [-1e300, 1e300]),
        (None, [-1e-300, 1e-300]),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (None, 1, 4, False),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid_vectors, 100)
    ]
    result_df = find_embedding_duplicates(
        with_clashing_columns(create_dataframe(spark, rows, VECTORS_SCHEMA)),
        recall=0.99999,
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected + singletons)


def test_empty_table(spark):
    assert (
        find_embedding_duplicates(create_dataframe(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
