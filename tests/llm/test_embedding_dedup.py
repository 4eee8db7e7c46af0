"""Tests for cross-polytope LSH and vector clustering, checked against an all-pairs comparison."""

import math

import numpy as np
import pytest

from meterhouse.llm.embedding_dedup import (
    CrossPolytopeConfig,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from meterhouse.sources.literals import create_literal_table
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_pairs_at_threshold_collide_and_random_pairs_rarely_do(dimensions):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(1500, dimensions)))
    noise = rng.normal(size=(1500, dimensions))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    keys, neighbour_keys = map(
        CrossPolytopeConfig().keys,
        (base, 0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal),
    )

    def collision_rate(a, b):
        return ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=(1, 2)).mean()

    assert collision_rate(keys, neighbour_keys) >= 0.999
    assert collision_rate(keys, neighbour_keys[::-1]) < (
        0.2 if dimensions == 3 else 0.002
    )


@pytest.mark.parametrize(
    "block_vectors", [1024, 16], ids=["whole buckets", "cut buckets"]
)
def test_neighbour_counts_and_clusters_match_brute_force(
    spark, as_if_large, block_vectors
):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(60, 32)))[[0] * 120 + list(range(60)) * 2]
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(
        0, 0.04, (len(centres), 1)
    )
    vectors = np.vstack((vectors, vectors[:30], 3 * vectors[:5]))
    labels = rng.integers(2, size=len(vectors))

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    cluster_ids = np.linalg.matrix_power(adjacency, 64).argmax(axis=1).tolist()
    expected = [
        (n, int(adjacency[n].sum()) - 1, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    vectors_df = create_literal_table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS kept", "0 AS digest"
    )
    config = CrossPolytopeConfig(block_vectors=block_vectors)
    assert_same_rows(find_near_duplicate_vectors(vectors_df, index=config), expected)


def test_invalid_vectors_stay_singletons_and_null_ids_are_handled(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 2e300], 0),
        (31, [1e-300, 2e-300], 0),
        *[(None, [1.0, 2.0], 0)] * 2,
    ]
    clustered = [(30, 3, 30, True), (31, 3, 30, False), *[(None, 3, 30, False)] * 2]
    assert_same_rows(
        find_near_duplicate_vectors(create_literal_table(spark, rows, VECTOR_SCHEMA)),
        singletons + clustered,
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        find_near_duplicate_vectors(
            create_literal_table(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )
