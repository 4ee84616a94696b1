"""Queries that build cause profiles, fit clusters on them and summarize the stored clusters.

A profile is a location's mean DALYs rate per cause. Profiles are built only for locations that
have a country code and a rate for every cause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.operators import centres, clusters, neighbors, profiles, silhouette
from starprofile.operators.star import Star
from starprofile.plans import clustering
from starprofile.runtime import materialize
from starprofile.schema import CLUSTER_ASSIGNMENTS, DIM_LOCATION
from starprofile.sources.tables import read_table
from starprofile.sources.warehouse import Warehouse


def _load_profiles(spark: SparkSession, data_dir: str) -> profiles.Profiles:
    return profiles.build_profiles(Star.from_folder(spark, data_dir))


def _load_profiles_and_assignments(
    spark: SparkSession, data_dir: str
) -> tuple[profiles.Profiles, DataFrame]:
    return _load_profiles(spark, data_dir), read_table(
        spark, data_dir, CLUSTER_ASSIGNMENTS
    )


def _load_labelled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    cause_profiles, assignments = _load_profiles_and_assignments(spark, data_dir)
    members = cause_profiles.points.join(assignments, "location_id")
    labelled = members.select(
        "location_id", "features", F.array("cluster_id").alias("labels")
    )
    return materialize(labelled, "members")


def pivot_cause_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rates pivoted to one column per cause, and return that table in long format."""
    warehouse = Warehouse.temporary(spark)
    causes = clustering.store_cause_matrix(warehouse, Star.from_folder(spark, data_dir))
    return profiles.unpivot_wide_table(
        warehouse.table(clustering.CAUSE_MATRIX_TABLE), causes
    )


def report_dropped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location is eligible for clustering and, if not, why."""
    return profiles.explain_dropped_locations(Star.from_folder(spark, data_dir))


def standardize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score for each location and cause."""
    return _load_profiles(spark, data_dir).by_cause()


def sweep_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score (accurate to within 0.02) for k = 2 to 10."""
    return clustering.sweep_k(_load_profiles(spark, data_dir), silhouette="sampled")


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store four clusters, and return the assignments with inertia and silhouette score."""
    warehouse = Warehouse.temporary(spark)
    fitted = clustering.fit_and_store(
        warehouse, _load_profiles(spark, data_dir), silhouette="sampled"
    )
    scores = {"inertia": fitted.inertia, "silhouette": fitted.silhouette}
    return fitted.members.withColumns(
        {n: F.lit(v).cast("double") for n, v in scores.items()}
    )


def cluster_each_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four location clusters separately on each measure's rates."""
    return clustering.fit_per_measure(Star.from_folder(spark, data_dir))


def cluster_restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters from ten random initializations and compare each run with the best one."""
    return clustering.compare_restarts(_load_profiles(spark, data_dir))


def refine_stored_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the stored clusters to the current rates, and return each location's new assignment."""
    return clustering.refine_clusters(
        Warehouse.temporary(spark), *_load_profiles_and_assignments(spark, data_dir)
    ).moves


def assign_unclustered_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest stored clusters for each unassigned location."""
    warehouse = Warehouse.temporary(spark)
    return clustering.assign_unclustered(
        warehouse, *_load_profiles_and_assignments(spark, data_dir)
    )


def cluster_transitions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest stored cluster for each location and year."""
    cause_profiles, assignments = _load_profiles_and_assignments(spark, data_dir)
    model = centres.ClusterModel.learn(cause_profiles, assignments)
    return centres.assign_yearly_clusters(
        Star.from_folder(spark, data_dir), cause_profiles, model
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored cluster's inertia (within-cluster sum of squares) on current profiles."""
    return clusters.inertia(*_load_profiles_and_assignments(spark, data_dir))


def silhouette_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each location in its stored cluster."""
    return silhouette.compute_silhouettes(_load_labelled_members(spark, data_dir)).drop(
        "clustering"
    )


def approx_cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored cluster's mean silhouette to within 0.02, for any number of locations."""
    return silhouette.estimate_cluster_silhouettes(
        _load_labelled_members(spark, data_dir)
    )


def approx_similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five approximate nearest neighbors by profile."""
    return neighbors.find_nearest_neighbors(_load_profiles(spark, data_dir).points)


def cluster_rate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored cluster's mean rate per cause."""
    return clusters.compute_rate_profiles(
        *_load_profiles_and_assignments(spark, data_dir)
    )


def cluster_signature_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes that distinguish each stored cluster by mean z-score."""
    return clusters.rank_signature_causes(
        *_load_profiles_and_assignments(spark, data_dir)
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's five closest and five farthest members from its centroid."""
    return clusters.select_exemplars(*_load_profiles_and_assignments(spark, data_dir))


def cluster_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's size and first ten location names."""
    return clusters.summarize_cluster_members(
        *(read_table(spark, data_dir, t) for t in (CLUSTER_ASSIGNMENTS, DIM_LOCATION))
    )


def cluster_region_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the stored clusters against world regions."""
    tables = (
        read_table(spark, data_dir, table)
        for table in (CLUSTER_ASSIGNMENTS, DIM_LOCATION)
    )
    return clusters.build_region_crosstab(*tables)
