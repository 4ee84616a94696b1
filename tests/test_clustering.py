import re

import numpy as np
import pandas as pd
import pytest

from starprofile.operators import kmeans, neighbors, silhouette
from starprofile.operators.centres import ClusterModel
from starprofile.operators.profiles import build_profiles
from starprofile.operators.star import Star
from starprofile.plans import clustering
from starprofile.queries import clusters
from starprofile.queries.clusters_sql import DROPPED_LOCATIONS, MEMBER_SILHOUETTES
from starprofile.runtime import create_dataframe
from tests import brute_force
from tests.support import capture_executed_plans, run_duckdb_sql, to_sorted_tuples


def create_points_df(spark, matrix, *clusterings):
    labels = np.column_stack(clusterings or [np.zeros(len(matrix), int)])
    rows = zip(range(len(matrix)), np.asarray(matrix, float).tolist(), labels.tolist())
    return create_dataframe(
        spark,
        rows,
        location_id="bigint",
        features="array<double>",
        labels="array<bigint>",
    )


def make_blobs(n, dimensions=10, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.choice(4, n, p=[0.5, 0.3, 0.15, 0.05])
    return (
        rng.normal(size=(4, dimensions))[labels] + rng.normal(size=(n, dimensions)),
        labels,
    )


def predict_labels(points_df, fit):
    labelled_df = kmeans.label(points_df.drop("labels"), [fit]).orderBy("location_id")
    return np.array([row.labels[0] for row in labelled_df.collect()])


def assert_converged(matrix, labels, inertia):
    """Assert first-seen label order, correct inertia and at least 99% nearest-centroid labels."""
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert inertia == pytest.approx(brute_force.inertia(matrix, labels))
    nearest = brute_force.pairwise_distances(
        matrix, brute_force.cluster_means(matrix, labels)
    ).argmin(1)
    assert (nearest == labels).mean() >= 0.99


def test_cluster_locations(spark, any_dir):
    z = brute_force.compute_z_scores(any_dir)
    result = (
        clusters.cluster_locations(spark, any_dir).orderBy("location_id").toPandas()
    )
    assert list(result.location_id) == list(z.index)
    if len(z):
        labels = result.cluster_id.to_numpy()
        assert_converged(z.values, labels, result.inertia[0])
        assert result.inertia[0] <= 1.05 * brute_force.best_inertia(z.values, 4)
        scores = brute_force.silhouette_scores(z.values, labels)
        assert result.silhouette[0] == pytest.approx(scores.mean())


def test_sweep_cluster_counts(spark, any_dir):
    z = brute_force.compute_z_scores(any_dir)
    rows = to_sorted_tuples(clusters.sweep_cluster_counts(spark, any_dir))
    assert [row[:2] for row in rows] == [(k, len(z)) for k in range(2, min(11, len(z)))]
    points_df = build_profiles(Star.from_folder(spark, any_dir)).points
    fits = kmeans.select_best_fits(kmeans.fit_all_starts(points_df, range(2, 11)))
    for (k, _, inertia, score), fit in zip(rows, fits, strict=True):
        labels = predict_labels(points_df, fit)
        assert inertia == pytest.approx(brute_force.inertia(z.values, labels))
        assert inertia <= 1.1 * brute_force.best_inertia(z.values, k)
        assert score == pytest.approx(
            brute_force.silhouette_scores(z.values, labels).mean()
        )


def test_each_measure_is_clustered_independently(spark, any_dir):
    result = (
        clusters.cluster_each_measure(spark, any_dir).orderBy("location_id").toPandas()
    )
    for (measure,) in to_sorted_tuples(
        run_duckdb_sql("SELECT DISTINCT measure_name FROM dim_measure", any_dir)
    ):
        z = brute_force.compute_z_scores(any_dir, measure)
        measure_rows = result[result.measure_name == measure]
        assert list(measure_rows.location_id) == (
            list(z.index) if len(z.drop_duplicates()) > 4 else []
        )
        if len(measure_rows):
            assert_converged(
                z.values, measure_rows.cluster_id.to_numpy(), measure_rows.inertia.max()
            )
            assert measure_rows.inertia.max() <= 1.05 * brute_force.best_inertia(
                z.values, 4
            )


def test_restart_agreement_is_adjusted_rand_index_against_best_fit(spark, any_dir):
    z = brute_force.compute_z_scores(any_dir)
    result = (
        clusters.cluster_restart_stability(spark, any_dir)
        .orderBy("location_id")
        .toPandas()
    )
    restarts = [rows for _, rows in result.groupby("start_no")]
    assert len(restarts) == (10 if len(z) else 0)
    for rows in restarts:
        best_labels = min(
            restarts, key=lambda restart: restart.inertia.max()
        ).cluster_id.to_numpy()
        labels = rows.cluster_id.to_numpy()
        assert_converged(z.values, labels, rows.inertia.max())
        assert rows.agreement.max() == pytest.approx(
            brute_force.adjusted_rand_index(labels, best_labels)
        )


def test_refinement_matches_lloyd_kmeans_from_stored_centroids(spark, any_dir):
    z = brute_force.compute_z_scores(any_dir)
    result = (
        clusters.refine_stored_clusters(spark, any_dir).orderBy("location_id").collect()
    )
    stored_labels = dict(
        to_sorted_tuples(run_duckdb_sql("FROM country_cluster", any_dir))
    )
    assert [row[:2] for row in result] == [
        (key, stored_labels.get(key)) for key in z.index
    ]
    if len(z):
        initial_centroids = z.groupby(z.index.map(stored_labels)).mean()
        distances = brute_force.pairwise_distances(
            z.values, brute_force.run_lloyd_kmeans(z.values, initial_centroids.values)
        )
        assert [row.cluster_id for row in result] == list(
            initial_centroids.index[distances.argmin(axis=1)]
        )
        assert [row.distance for row in result] == pytest.approx(distances.min(axis=1))


def test_empty_cluster_keeps_its_centroid(spark):
    fit = kmeans.fit_from_centroids(
        create_points_df(spark, [[0], [2], [10]]), np.array([[0.0], [99.0], [9.0]])
    )
    assert fit.means.tolist() == [[1], [99], [10]]


def test_fit_converges_on_full_dataset_regardless_of_partitioning(spark):
    matrix, _ = make_blobs(6000)
    matrix[:2000] = matrix[0]
    points_df = create_points_df(spark, matrix)
    settings = kmeans.KMeansSettings(starts=4)
    few_partitions_fit, many_partitions_fit = (
        kmeans.select_best_fits(
            kmeans.fit_all_starts(points_df.repartition(n), [4], settings)
        )[0]
        for n in (2, 33)
    )
    assert few_partitions_fit.iterations > 1
    assert_converged(
        matrix,
        predict_labels(points_df, few_partitions_fit),
        few_partitions_fit.inertia,
    )
    assert few_partitions_fit.inertia <= 1.05 * brute_force.best_inertia(matrix, 4)
    assert many_partitions_fit.centres == pytest.approx(few_partitions_fit.centres)


def test_initialization_finds_rare_points_among_duplicates(spark):
    points_df = create_points_df(
        spark, [[0, 1]] * 3000 + [[1, 1], [2, 1], [3, 1], [50, 1]]
    )
    fits = kmeans.select_best_fits(kmeans.fit_all_starts(points_df, [4, 5]))
    assert [(fit.k, fit.inertia) for fit in fits] == [(4, 0.5)]


def test_floating_point_error_does_not_make_points_distinct(spark):
    noisy_points = [[x + noise, 0.5] for x in (0.1, 1.0, 2.0) for noise in (0, 4e-16)]
    assert kmeans.fit_all_starts(create_points_df(spark, noisy_points), [4]) == []


def test_extreme_outlier_does_not_cause_precision_loss(spark):
    matrix = np.vstack([make_blobs(300, dimensions=3)[0], [[1e10] * 3]])
    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    points_df = create_points_df(spark, matrix)
    (fit,) = kmeans.select_best_fits(kmeans.fit_all_starts(points_df, [4]))
    assert_converged(matrix, predict_labels(points_df, fit), fit.inertia)
    neighbors_df = neighbors.find_nearest_neighbors(points_df, reach=1, cell_rows=30)
    assert [row[2] for row in to_sorted_tuples(neighbors_df)] == list(
        brute_force_neighbors(matrix)[1].ravel()
    )


def test_refit_overwrites_stored_tables(spark, warehouse, sample_dir):
    profiles = build_profiles(Star.from_folder(spark, sample_dir))
    statuses = run_duckdb_sql(DROPPED_LOCATIONS, sample_dir)["status"].to_pylist()
    assert profiles.n_incomplete == statuses.count("incomplete")
    clustering.fit_and_store(warehouse, profiles, k=5)
    assert clustering.fit_and_store(
        warehouse, profiles, k=3
    ).n_written == statuses.count("kept")

    assignments_df = warehouse.table("country_cluster")
    assert assignments_df.count() == profiles.n_kept
    assert [
        row[0] for row in to_sorted_tuples(warehouse.table(clustering.ROSTERS_TABLE))
    ] == [0, 1, 2]
    model = ClusterModel.from_frame(warehouse.table(clustering.MODEL_TABLE))
    assert model.scaling == profiles.scaling
    assert to_sorted_tuples(
        model.place(profiles.points).select(*assignments_df.columns)
    ) == to_sorted_tuples(assignments_df)


@pytest.mark.parametrize(
    ("values", "labels", "mean"),
    [
        ([0, 1, 4, 6], [0, 0, 1, 1], 0.653734),
        ([0, 1, 4], [0, 0, 1], 0.472222),
        ([1e3 / 3] * 4, [0, 0, 1, 1], 0),
        ([0, 1], [5, 5], None),
    ],
    ids=["plain distance", "lone member", "all equal", "one cluster"],
)
def test_mean_silhouette_on_small_inputs(spark, values, labels, mean):
    points_df = create_points_df(spark, [[value, 0.1] for value in values], labels)
    for method in ("exact", "sampled"):
        assert silhouette.compute_mean_silhouettes(points_df, method).get(
            0
        ) == pytest.approx(mean, abs=1e-6)


def test_sampled_silhouette_does_not_shuffle_feature_vectors(spark):
    with capture_executed_plans(spark) as plans:
        silhouette.compute_mean_silhouettes(
            create_points_df(spark, *make_blobs(200)), "sampled"
        )
    assert not re.search(r"Exchange\nInput .*features", "".join(plans))


def test_silhouettes_are_exact_across_blocks(spark):
    matrix, labels = make_blobs(150)
    matrix[:50] = matrix[0]
    clusterings = (labels, np.arange(150) // 149)
    scores_df = silhouette.compute_silhouettes(
        create_points_df(spark, matrix, *clusterings), block_bytes=1600
    )
    actual = [
        row.silhouette
        for row in scores_df.orderBy("clustering", "location_id").collect()
    ]
    expected = np.concatenate(
        [
            brute_force.silhouette_scores(matrix, cluster_labels)
            for cluster_labels in clusterings
        ]
    )
    assert actual == pytest.approx(expected, abs=1e-11)


def test_silhouette_sample_size_is_increased_when_too_small(spark):
    matrix, labels = make_blobs(9000, dimensions=3)
    exact_scores = pd.Series(brute_force.silhouette_scores(matrix, labels))
    rows = to_sorted_tuples(
        silhouette.estimate_cluster_silhouettes(
            create_points_df(spark, matrix, labels), n_scored=30
        )
    )
    assert [row[1] for row in rows] == list(np.bincount(labels))
    assert [row[2] for row in rows] == pytest.approx(
        exact_scores.groupby(labels).mean(), abs=0.02
    )
    assert rows[0][3] == pytest.approx(exact_scores.mean(), abs=0.02)


def test_cluster_silhouettes(spark, any_dir):
    exact_sql = f"""SELECT DISTINCT cluster_id, count(*) OVER own, avg(silhouette) OVER own,
                       avg(silhouette) OVER ()
                FROM ({MEMBER_SILHOUETTES}) WINDOW own AS (PARTITION BY cluster_id)"""
    expected = [
        pytest.approx(row, abs=0.02)
        for row in to_sorted_tuples(run_duckdb_sql(exact_sql, any_dir))
    ]
    assert (
        to_sorted_tuples(clusters.approx_cluster_silhouette(spark, any_dir)) == expected
    )


def brute_force_neighbors(matrix):
    distances = brute_force.pairwise_distances(matrix, matrix)
    np.fill_diagonal(distances, np.inf)
    return (
        distances,
        np.argsort(distances, axis=1, kind="stable")[:, : min(5, len(matrix) - 1)],
    )


def test_similar_locations(spark, any_dir):
    z = brute_force.compute_z_scores(any_dir)
    rows = to_sorted_tuples(clusters.approx_similar_locations(spark, any_dir))
    assert [row[:2] for row in rows] == [
        (key, rank) for key in z.index for rank in range(1, 6)
    ]
    if len(z):
        distances, nearest = brute_force_neighbors(z.values)
        approx_distances = np.reshape([row[3] for row in rows], (-1, 5))
        assert (approx_distances <= np.sort(distances)[:, [4]] + 1e-9).mean() > 0.95
        points_df = build_profiles(Star.from_folder(spark, any_dir)).points
        exact_rows = to_sorted_tuples(
            neighbors.find_nearest_neighbors(points_df, reach=1)
        )
        assert [row[2] for row in exact_rows] == list(z.index[nearest.ravel()])
        assert [row[3] for row in exact_rows] == pytest.approx(
            np.sort(distances)[:, :5].ravel()
        )


@pytest.mark.parametrize("n_points", [1, 3, 400])
def test_exact_neighbor_search_handles_ties_and_small_cells(spark, n_points):
    matrix = np.random.default_rng(1).integers(0, 7, (n_points, 3)).astype(float)
    matrix[::3] = matrix[0]
    points_df = create_points_df(spark, matrix)
    neighbors_df = neighbors.find_nearest_neighbors(
        points_df, reach=1, cell_rows=6, block_rows=40
    )
    assert [row[2] for row in to_sorted_tuples(neighbors_df)] == list(
        brute_force_neighbors(matrix)[1].ravel()
    )


def test_default_neighbor_search_has_high_recall(spark):
    matrix, _ = make_blobs(5000)
    result = neighbors.find_nearest_neighbors(
        create_points_df(spark, matrix), cell_rows=50
    ).toPandas()
    distances, _ = brute_force_neighbors(matrix)
    assert len(result.drop_duplicates(["location_id", "neighbor_id"])) == 5 * len(
        matrix
    )
    assert result.distance.to_numpy() == pytest.approx(
        distances[result.location_id, result.neighbor_id]
    )
    assert (
        result.distance <= np.sort(distances)[result.location_id, 4] + 1e-12
    ).mean() > 0.95


def test_over_relaxation_reduces_iterations_without_degrading_inertia(
    spark, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(2000, 3)).tolist()
    points_df = spark.createDataFrame(
        enumerate(vectors), "location_id long, features array<double>"
    )
    accelerated_fits = kmeans.fit_all_starts(points_df.coalesce(1), [5])
    monkeypatch.setattr(kmeans, "_OVERSHOOT", 1.0)
    baseline_fits = kmeans.fit_all_starts(points_df.coalesce(1), [5])
    assert sum(fit.iterations for fit in accelerated_fits) < sum(
        fit.iterations for fit in baseline_fits
    )
    assert min(fit.inertia for fit in accelerated_fits) <= 1.001 * min(
        fit.inertia for fit in baseline_fits
    )
