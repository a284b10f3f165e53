"""Tests for binary codes, vector deduplication and nearest-neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from deedflow.llm import queries
from deedflow.llm.binary_codes import MultiIndex, fit_quantizer, hamming_matrix, packed
from deedflow.llm.embedding_dedup import find_near_duplicate_vectors
from deedflow.llm.neighbours import nearest_neighbours
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    documents,
    find_connected_components,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
    [1.0, 0.0, 0.0],
]


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        documents(spark, rows, VECTORS_SCHEMA), "id", "vector", "digest", "rank"
    )


def compute_recall(neighbours, matrix, query_ids, k=10):
    """Return recall@k, asserting that scores are the true Euclidean distances in ascending order."""
    by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours):
        by_query[row.query_id].append(row)
    assert set(by_query) == set(query_ids)
    for query_id, rows in by_query.items():
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / (k * len(by_query))


def test_learned_rotation_reduces_quantization_error_and_balances_bits():
    sample = (
        np.random.default_rng(0).standard_normal((2000, 16)) * np.arange(1, 17) + 30
    )
    trained = fit_quantizer(sample, 16)
    baseline = fit_quantizer(sample, 16, iterations=0)
    assert np.allclose(trained.projection.T @ trained.projection, np.eye(16), atol=1e-5)
    margins = [
        np.abs((sample - quantizer.centre) @ quantizer.projection).mean()
        for quantizer in (trained, baseline)
    ]
    assert margins[0] > margins[1]
    assert np.abs(trained.bits(sample).mean(axis=0) - 0.5).max() < 0.06


@pytest.mark.parametrize("rows, n_bits", [(1, 64), (700, 64), (3000, 100)])
def test_multi_index_search_returns_all_codes_within_radius(rows, n_bits):
    rng = np.random.default_rng(rows)
    bits = rng.random((rows, n_bits)) < 0.3
    query_bits = rng.random((20, n_bits)) < 0.3
    index = MultiIndex(bits)
    distances = hamming_matrix(packed(query_bits), packed(bits))
    for radius in (0, 17, 25, 36, n_bits):
        assert (index.search(query_bits, radius=radius) == (distances <= radius)).all()
    k = min(rows, 9)
    assert (
        index.search(query_bits, k) == (distances <= np.sort(distances)[:, [k - 1]])
    ).all()


@pytest.mark.parametrize("offset", [0.0, 1.5])
def test_finds_near_duplicates_in_chains_and_dense_clusters(spark, offset):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((500, 32)) + offset
    perturbed = base[:150] + rng.standard_normal((150, 32)) * rng.uniform(
        0.05, 0.6, (150, 1)
    )
    dense_cluster = base[0] + rng.standard_normal((300, 32)) * 0.1
    matrix = rng.permutation(
        np.vstack(
            [
                base,
                perturbed,
                dense_cluster,
                3 * perturbed[:20],
                np.tile(base[1], (200, 1)),
            ]
        )
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = find_connected_components(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )

    result = sorted(
        find_near_duplicate_vectors(
            create_vectors_df(spark, enumerate(matrix.tolist())), block_rows=70
        ).collect()
    )
    link_counts = np.array([row.n_links for row in result])
    expected_counts = adjacency.sum(axis=1) - 1
    assert (link_counts <= expected_counts).all() and (
        expected_counts - link_counts
    ).sum() <= 2
    assert sum(row.component_id != component_ids[row.vec_id] for row in result) <= 1
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_invalid_vectors_have_no_near_duplicates(spark):
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, 0.0]),
        (23, [0.0, 1.0]),
    ]
    result = find_near_duplicate_vectors(
        create_vectors_df(
            spark, [*enumerate(INVALID_VECTORS), *rows, (None, [1.0, 0.0])]
        )
    )
    expected_duplicates = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
    ]
    assert_rows_equal(
        result,
        [
            *[
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(len(INVALID_VECTORS)), 23, None]
            ],
            *expected_duplicates,
        ],
    )


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((2000, 24)) * rng.uniform(0.5, 2, (2000, 1))
    matrix = rng.permutation(np.vstack([base, np.tile(base[0], (1000, 1))]))
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), shard_rows=1200, block_queries=80
    )
    assert compute_recall(neighbours.collect(), matrix, range(0, 3000, 20)) >= 0.95


def test_neighbour_search_handles_invalid_vectors_and_too_few_candidates(spark):
    rows = [
        (20, [1.0, 0.0]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
        (21, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = create_vectors_df(spark, [*enumerate(INVALID_VECTORS), *rows])
    assert_rows_equal(
        nearest_neighbours(vectors, vectors.filter("vec_id <= 20")),
        [(20, 1, 21, 2.0), (20, 2, 22, 2.0)],
    )
    single_vector = vectors.filter("vec_id = 20")
    assert nearest_neighbours(single_vector, single_vector).count() == 0


def test_empty_input_returns_no_rows(spark):
    empty = create_vectors_df(spark, [])
    assert (
        find_near_duplicate_vectors(empty).count()
        == nearest_neighbours(empty, empty).count()
        == 0
    )


def test_recall_and_link_counts_on_sample_embeddings(spark, data_dir):
    rows = sorted(
        to_row_tuples(
            read_export(spark, data_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    matrix = np.array([vector for _, vector in rows])
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, data_dir).collect(),
            matrix,
            range(0, len(rows), 100),
        )
        >= 0.9
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_counts = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    assert_rows_equal(
        queries.embedding_groups(spark, data_dir).select("vec_id", "n_links"),
        enumerate(expected_counts.tolist()),
    )
