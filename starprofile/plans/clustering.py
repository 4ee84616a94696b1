"""Cluster locations by cause profile: select k, fit k-means, and update the assignments."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators import clusters, kmeans
from starprofile.operators.centres import ClusterModel
from starprofile.operators.joins import broadcast_by_row_count
from starprofile.operators.profiles import (
    LOCATION_COLUMNS,
    Profiles,
    build_cause_matrix,
    build_profiles_by_measure,
    to_wide_table,
)
from starprofile.operators.silhouette import SilhouetteMethod, compute_mean_silhouettes
from starprofile.operators.star import Star
from starprofile.runtime import run_concurrently, materialize, create_dataframe
from starprofile.schema import CLUSTER_ASSIGNMENTS
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_K = 4
CAUSE_MATRIX_TABLE = "cause_matrix"
CAUSE_MATRIX_COLUMNS_TABLE = "cause_matrix_columns"
MODEL_TABLE = "cluster_model"
RATE_PROFILES_TABLE = "cluster_rate_profiles"
ROSTERS_TABLE = "cluster_rosters"


@dataclass(frozen=True)
class ClusteringResult:
    """Result of :func:`fit_and_store`. The scores are ``None`` if no model could be fitted."""

    # Columns: ``location_id``, ``location_name`` and ``cluster_id``.
    members: DataFrame
    inertia: float | None
    silhouette: float | None
    n_written: int


@dataclass(frozen=True)
class RefinementResult:
    # Columns: ``location_id``, ``previous_cluster_id``, ``cluster_id`` and centroid ``distance``.
    moves: DataFrame
    iterations: int
    n_moved: int


def store_cause_matrix(warehouse: Warehouse, star: Star) -> list[str]:
    """Write the rates pivoted to one column per cause, and return the causes in column order.

    Column names do not support every character, so a second table maps each column to its
    original cause name.
    """
    matrix, causes = build_cause_matrix(star)
    wide_df = to_wide_table(matrix, causes)
    column_mapping = create_dataframe(
        warehouse.spark,
        zip(wide_df.drop(*LOCATION_COLUMNS).columns, causes),
        column_name="string",
        cause_name="string",
    )
    warehouse.replace_all(
        {CAUSE_MATRIX_TABLE: wide_df, CAUSE_MATRIX_COLUMNS_TABLE: column_mapping}
    )
    return causes


def sweep_k(
    profiles: Profiles,
    k_values: Sequence[int] = range(2, 11),
    settings: kmeans.KMeansSettings = kmeans.DEFAULT_SETTINGS,
    silhouette: SilhouetteMethod = "exact",
) -> DataFrame:
    """Return the inertia and silhouette score of the best fit for each k, to help choose k.

    The exact silhouette compares every pair of locations. The sampled one is accurate to 0.02.
    """
    fits = kmeans.select_best_fits(
        kmeans.fit_all_starts(profiles.points, k_values, settings)
    )
    labelled_df = kmeans.label(profiles.points.select("location_id", "features"), fits)
    scores = compute_mean_silhouettes(materialize(labelled_df, "labelled"), silhouette)
    return create_dataframe(
        profiles.points.sparkSession,
        (
            (fit.k, profiles.n_kept, fit.inertia, scores.get(i))
            for i, fit in enumerate(fits)
        ),
        k="int",
        n_locations="bigint",
        inertia="double",
        silhouette="double",
    )


def fit_and_store(
    warehouse: Warehouse,
    profiles: Profiles,
    k: int = DEFAULT_K,
    settings: kmeans.KMeansSettings = kmeans.DEFAULT_SETTINGS,
    silhouette: SilhouetteMethod = "exact",
) -> ClusteringResult:
    """Fit ``k`` clusters and overwrite the assignment, model, rate profile and membership tables.

    With ``k`` or fewer distinct profiles, no model is fitted and the tables are empty.
    """
    fits = kmeans.select_best_fits(
        kmeans.fit_all_starts(profiles.points, [k], settings)
    )
    labelled_df = materialize(
        kmeans.label(profiles.points.drop("rates"), fits), "labelled"
    )
    members = labelled_df.selectExpr(
        "location_id", "location_name", "labels[0] AS cluster_id"
    )
    assignments = members.selectExpr("location_id", "bigint(cluster_id) AS cluster_id")
    centroids = {
        int(cid): c.tolist()
        for fit in fits
        for cid, c in zip(fit.cluster_ids, fit.means)
    }
    tables = {
        CLUSTER_ASSIGNMENTS.name: assignments,
        MODEL_TABLE: ClusterModel(profiles.scaling, centroids).to_frame(
            warehouse.spark
        ),
        RATE_PROFILES_TABLE: clusters.compute_rate_profiles(profiles, assignments),
        ROSTERS_TABLE: clusters.summarize_cluster_members(assignments, profiles.points),
    }
    n_written, scores = run_concurrently(
        warehouse.spark,
        {
            "tables": partial(warehouse.replace_all, tables),
            "scores": partial(compute_mean_silhouettes, labelled_df, silhouette),
        },
    ).values()
    inertia = fits[0].inertia if fits else None
    result = ClusteringResult(
        members, inertia, scores.get(0), n_written[CLUSTER_ASSIGNMENTS.name]
    )
    log.info(
        "wrote %d assignments with silhouette %s", result.n_written, result.silhouette
    )
    return result


def refine_clusters(
    warehouse: Warehouse,
    profiles: Profiles,
    previous_assignments: DataFrame,
    settings: kmeans.KMeansSettings = kmeans.DEFAULT_SETTINGS,
) -> RefinementResult:
    """Warm-start k-means from the previous assignments' centroids, keeping cluster ids stable."""
    model = ClusterModel.learn(profiles, previous_assignments)
    iterations = 0
    if model.centres:
        fit = kmeans.fit_from_centroids(
            profiles.points, np.array(list(model.centres.values())), settings
        )
        model = ClusterModel(
            model.scaling, dict(zip(model.centres, fit.means.tolist()))
        )
        iterations = fit.iterations
    previous_df = previous_assignments.selectExpr(
        "location_id", "cluster_id AS previous_cluster_id"
    )
    reassignments = materialize(
        model.place(profiles.points)
        .join(previous_df, "location_id", "left")
        .select("location_id", "previous_cluster_id", "cluster_id", "distance"),
        "moves",
    )
    warehouse.replace_all(
        {
            CLUSTER_ASSIGNMENTS.name: reassignments.select(
                *CLUSTER_ASSIGNMENTS.columns
            ),
            MODEL_TABLE: model.to_frame(warehouse.spark),
        }
    )
    n_moved = reassignments.filter("cluster_id <> previous_cluster_id").count()
    log.info("%d locations moved in %d iterations", n_moved, iterations)
    return RefinementResult(reassignments, iterations, n_moved)


def assign_unclustered(
    warehouse: Warehouse, profiles: Profiles, assignments: DataFrame
) -> DataFrame:
    """Save a model derived from the assignments, and predict clusters for unassigned locations."""
    model = ClusterModel.learn(profiles, assignments)
    warehouse.replace(MODEL_TABLE, model.to_frame(warehouse.spark))
    unassigned_df = profiles.points.join(assignments, "location_id", "left_anti")
    return model.place(unassigned_df.select("location_id", "rates")).drop("rates")


def compare_restarts(
    profiles: Profiles,
    k: int = DEFAULT_K,
    settings: kmeans.KMeansSettings = kmeans.DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each restart's assignments, inertia and adjusted Rand index against the best fit."""
    fits = kmeans.fit_all_starts(profiles.points, [k], settings)
    points = profiles.points.select("location_id", "features")
    labelled_df = materialize(kmeans.label(points, fits).drop("features"), "labelled")
    best_index = min(range(len(fits)), key=lambda i: fits[i].inertia, default=0)
    ari_scores = dict(clusters.agreement(labelled_df, best_index).collect())
    scores = create_dataframe(
        points.sparkSession,
        ((i, fit.start, fit.inertia, ari_scores[i]) for i, fit in enumerate(fits)),
        clustering="int",
        start_no="int",
        inertia="double",
        agreement="double",
    )
    return (
        labelled_df.selectExpr(
            "location_id", "posexplode(labels) AS (clustering, cluster_id)"
        )
        .join(broadcast_by_row_count(scores, len(fits)), "clustering")
        .select("start_no", "location_id", "cluster_id", "inertia", "agreement")
    )


def fit_per_measure(
    star: Star,
    k: int = DEFAULT_K,
    settings: kmeans.KMeansSettings = kmeans.DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the locations once per measure. All measures share each pass over the points."""
    spark = star.dimension("measure").sparkSession
    points = reduce(
        DataFrame.union,
        (
            profiles.points.select(F.lit(measure), "location_id", "features")
            for measure, profiles in build_profiles_by_measure(star).items()
        ),
        create_dataframe(
            spark, [], segment="string", location_id="bigint", features="array<double>"
        ),
    )
    fits = kmeans.select_best_fits(kmeans.fit_all_starts(points, [k], settings))
    scores = create_dataframe(
        spark,
        ((fit.segment, fit.inertia) for fit in fits),
        segment="string",
        inertia="double",
    )
    return (
        kmeans.label(points, fits)
        .join(broadcast_by_row_count(scores, len(fits)), "segment")
        .selectExpr(
            "segment AS measure_name",
            "location_id",
            "labels[0] AS cluster_id",
            "inertia",
        )
    )
