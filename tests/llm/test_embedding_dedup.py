"""Test embedding deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from staffcast.llm import queries
from staffcast.llm.cross_polytope import CrossPolytopeLSH, rotate
from staffcast.llm.embedding_dedup import EmbeddingDedup
from staffcast.sources.tables import literal_table
from tests.llm.support import (
    collect_multiset,
    reference_components,
    read_sample_rows,
    with_conflicting_columns,
)


def table(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(literal_table(spark, rows, schema))


def brute_force_dedup(rows: list[tuple]) -> Counter:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = [
        ids[list(group)].min()
        for group in reference_components(len(rows), np.argwhere(adjacency))
    ]
    return Counter(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


def test_sample_vectors_match_brute_force(spark, large):
    rows = [tuple(row.values()) for row in read_sample_rows(large, "embeddings")]
    assert collect_multiset(
        queries.embedding_near_dedup(spark, large.path)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("chunk_rows", [24, 1024])
def test_skewed_clusters_with_duplicates_match_brute_force(spark, chunk_rows):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(40, 48))
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 40, 300)])
    noise = rng.choice([0.001, 0.03, 0.14], (500, 1))
    vectors = centroids[cluster_ids] + noise * rng.normal(size=(500, 48))
    vectors = np.vstack([vectors, vectors[::7], 3 * vectors[::11]])
    rows = [(i, vector.tolist(), int(i % 5 == 0)) for i, vector in enumerate(vectors)]
    assert collect_multiset(
        EmbeddingDedup(chunk_rows=chunk_rows).groups(table(spark, rows))
    ) == brute_force_dedup(rows)


def test_overlapping_dense_clusters_with_outliers_match_brute_force(spark, either_size):
    rng = np.random.default_rng(8)
    centroids = rng.normal(size=64) + 0.08 * rng.normal(size=(2, 64))
    noise = rng.choice([0.02, 0.1, 0.2], (700, 1), p=[0.6, 0.3, 0.1])
    vectors = centroids[np.arange(700) % 2] + noise * rng.normal(size=(700, 64))
    rows = [
        (i, vector.tolist(), 0) for i, vector in enumerate([*vectors, *vectors[::9]])
    ]
    assert collect_multiset(
        EmbeddingDedup(chunk_rows=64).groups(table(spark, rows))
    ) == brute_force_dedup(rows)


def test_counts_each_edge_once_when_some_chunks_are_empty(spark):
    rng = np.random.default_rng(10)
    noise = rng.choice([0.02, 0.13], (60, 1))
    vectors = rng.normal(size=64) + noise * rng.normal(size=(60, 64))
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    assert collect_multiset(
        EmbeddingDedup(chunk_rows=2).groups(table(spark, rows))
    ) == brute_force_dedup(rows)


def test_counts_dense_cluster_edges_without_pairwise_comparison(spark):
    jittered_vector_sql = (
        "transform(sequence(1, 16), axis -> axis + pmod(hash(id, axis), 1000) / 1e4)"
    )
    cluster_df = spark.range(40_000).selectExpr(
        "id AS vec_id", f"{jittered_vector_sql} AS embedding", "0 AS label"
    )
    result_df = EmbeddingDedup().groups(cluster_df)
    assert collect_multiset(result_df.select("n_links", "component_id")) == {
        (39_999, 0): 40_000
    }


def test_higher_dimensional_vector_does_not_split_duplicate_pairs(
    spark, fixed_partitions
):
    pairs = np.repeat(np.random.default_rng(9).normal(size=(30, 32)), 2, axis=0)
    rows = [(i, (vector * (1 + i % 2)).tolist(), 0) for i, vector in enumerate(pairs)]
    result_df = EmbeddingDedup().groups(table(spark, [*rows, (99, [1.0] * 200, 0)]))
    assert collect_multiset(result_df) == brute_force_dedup(rows) + Counter(
        [(99, 0, 99, True)]
    )


@pytest.mark.parametrize("n_dimensions", [3, 64, 300])
def test_lsh_recall_at_similarity_threshold(n_dimensions):
    basis = np.linalg.qr(
        np.random.default_rng(4).normal(size=(4000, n_dimensions, 2))
    ).Q
    left_probes = CrossPolytopeLSH().probes(basis[:, :, 0])
    right_probes = CrossPolytopeLSH().probes(basis @ [0.98, math.sqrt(1 - 0.98**2)])
    collisions = (left_probes == right_probes[:, :, :1]) | (
        right_probes == left_probes[:, :, :1]
    )
    assert collisions.any(axis=(1, 2)).mean() >= 0.9995


def test_rotation_is_orthogonal():
    rotated = rotate(
        np.eye(16), np.random.default_rng(5).choice([-1.0, 1.0], (3, 16, 1))
    )
    np.testing.assert_allclose(rotated.T @ rotated, np.eye(16), atol=1e-12)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(2 * invalid_vectors)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0], 2)]
    rows += [(15, [1.0, 0.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(20, [1.0, 0.0], 1), (21, [1e300, 0.0], 1), (22, [1e-300, -0.0], 1)]
    rows += [(23, [1.0, 0.1], 1), (23, [1.0, 0.1], 1), (None, [1.0, 0.0], 1)]
    duplicates = [(row[0], 5, 20, row[0] == 20) for row in rows[len(singletons) :]]
    assert collect_multiset(EmbeddingDedup().groups(table(spark, rows))) == Counter(
        singletons + duplicates
    )


def test_empty_input_returns_no_groups(spark):
    assert EmbeddingDedup().groups(table(spark, [])).collect() == []
