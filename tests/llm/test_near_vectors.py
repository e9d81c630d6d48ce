"""Tests that LSH embedding search finds the same neighbors as an all-pairs comparison."""

import math
from functools import partial

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.near_vectors import PStableLSH, find_near_vectors
from riskloom.runtime import create_small_dataframe
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import rows, measure_shuffle_rows

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_neighbor_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(60, 32)))
    base_vectors = np.repeat(centroids, [120, *[4] * 59], axis=0)
    vectors = base_vectors + rng.normal(size=base_vectors.shape) * rng.uniform(
        0, 0.09, (len(base_vectors), 1)
    )
    duplicates = [vectors[:1].repeat(150, axis=0), 3 * vectors[:9]]
    vectors = rng.permutation(np.concatenate([vectors, *duplicates]))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in range(len(vectors))
    ]

    embeddings_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    assert (
        rows(
            find_near_vectors(
                embeddings_df, miss_probability=1e-6, block_rows=block_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("vectors", [1_000, 10_000_000])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(vectors):
    rng = np.random.default_rng(1)
    anchors, unrelated = l2_normalize(rng.normal(size=(2, 5000, 64)))
    orthogonal = l2_normalize(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    lsh = PStableLSH.sized(vectors, 0.9, miss_probability=0.01)
    collisions = lsh.buckets(anchors) == lsh.buckets(
        0.9 * anchors + math.sqrt(0.19) * orthogonal
    )
    assert collisions.any(axis=1).mean() > 0.98
    assert (lsh.buckets(anchors) == lsh.buckets(unrelated)).mean() < min(
        0.01, 2000 / vectors
    )


def test_shuffle_size_is_linear_for_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=16) + rng.normal(0, 0.01, (3000, 16))
    embeddings_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    actual = []
    search = partial(find_near_vectors, embeddings_df, block_rows=20)
    shuffle_rows = measure_shuffle_rows(spark, lambda: actual.extend(rows(search())))
    assert actual == [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)]
    assert shuffle_rows < 3000 * PStableLSH.sized(3000, 0.9, 1e-3).tables


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    input_rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-320, 0.0]),
        (22, [1.0, 0.1]),
    ]
    input_rows += [
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (24, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, input_rows, SCHEMA)
    )
    assert rows(find_near_vectors(embeddings_df)) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        (23, 0, 23, True),
        *[(24, 1, 24, True)] * 2,
    ]
    assert find_near_vectors(embeddings_df.limit(0)).count() == 0


def test_unrelated_embeddings_are_all_kept(spark, tiny_dir):
    result_df = queries.near_vector_components(spark, tiny_dir)
    assert result_df.filter("kept AND n_links = 0").count() == result_df.count() == 500
