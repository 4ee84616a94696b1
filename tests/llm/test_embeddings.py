from collections import Counter

import numpy as np
import pytest

from starprofile.llm import embeddings
from starprofile.llm.cliques import find_cliques
from starprofile.llm.multi_index import fit_index, normalize_rows
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpus import create_test_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(n_clusters, cluster_size, noise, n_dims=24):
    rng = np.random.default_rng(n_clusters)
    centroids = np.repeat(rng.normal(size=(n_clusters, n_dims)), cluster_size, axis=0)
    return centroids + noise * rng.normal(size=centroids.shape)


def expected_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_near_duplicates_and_edge_cases_match_brute_force_with_small_tiles(
    spark, as_if_large
):
    dense_cluster = generate_clustered_vectors(1, 150, 0.02)
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:20],
            dense_cluster[:5] * 1e-3,
            generate_clustered_vectors(60, 3, 0.05),
        ]
    )
    labels = np.arange(len(vectors)) % 2
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    adjacency = expected_adjacency_matrix(vectors, labels)
    expected = [
        *zip(ids, adjacency.sum(axis=1).tolist(), smallest_reachable(ids, adjacency))
    ]
    valid_vector = dense_cluster[0].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        *([value, *valid_vector[1:]] for value in (None, np.nan, np.inf)),
    ]
    singletons = [
        *((vector, 0) for vector in invalid_vectors * 2),
        (valid_vector, None),
        (valid_vector, None),
        (valid_vector[:-1], 0),
    ]
    rows = [*zip(ids, vectors.tolist(), labels.tolist()), (None, valid_vector, 0)]
    rows += [(1000 + i, *row) for i, row in enumerate(singletons)]
    rows += [(2000, [1e300], 0), (2000, [1e300], 0), (2001, [1e-300], 0)]
    expected += [(1000 + i, 0, 1000 + i) for i in range(len(singletons))]
    expected += [(None, 0, None), (2000, 2, 2000), (2000, 2, 2000), (2001, 2, 2000)]

    actual = embeddings.find_near_duplicates(
        create_test_df(spark, rows, SCHEMA), tile_vectors=40
    ).collect()

    assert Counter(row[:3] for row in actual) == Counter(expected)
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_recall_near_similarity_threshold(spark):
    vectors = generate_clustered_vectors(700, 4, 0.27)
    expected_degrees = expected_adjacency_matrix(vectors, np.zeros(len(vectors))).sum(
        axis=1
    )
    rows = [(i, vector, 7) for i, vector in enumerate(vectors.tolist())]
    result = (
        embeddings.find_near_duplicates(create_test_df(spark, rows, SCHEMA))
        .toArrow()
        .sort_by("vec_id")
    )
    actual_degrees = result["n_links"].to_numpy()
    assert 0.3 < expected_degrees.mean() / 3 < 0.7
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.98 * expected_degrees.sum()


def test_preserves_cross_clique_edges_in_dispersed_cluster(spark):
    vectors = np.vstack(
        [
            generate_clustered_vectors(1, 300, 0.1),
            generate_clustered_vectors(1, 200, 0.3),
        ]
    )
    assert len(find_cliques(normalize_rows(vectors), 0.93).pivots) > 0
    rows = [(i, vector, 7) for i, vector in enumerate(vectors.tolist())]
    result_df = embeddings.find_near_duplicates(
        create_test_df(spark, rows, SCHEMA), target_recall=1, tile_vectors=99
    )
    actual_degrees = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    expected_degrees = expected_adjacency_matrix(vectors, np.zeros(len(vectors))).sum(
        axis=1
    )
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.99 * expected_degrees.sum()


def test_empty_table(spark):
    assert (
        embeddings.find_near_duplicates(create_test_df(spark, [], SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("n_dims", [3, 16])
def test_nearest_cells_are_ordered_by_distance(n_dims):
    sample = normalize_rows(generate_clustered_vectors(500, 1, 0, n_dims))
    index = fit_index(sample, 8, 0.93, 0.9, seed=0)
    centroids = np.array(
        [[*a, *b] for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    distances = np.linalg.norm(sample[:, None] - centroids, axis=2)
    assert (index.nearest_cells(sample, 64) == distances.argsort(axis=1)).all()
    assert 1 < index.n_probes < 32 and index.recall >= 0.9
