"""Cluster summaries and metrics. Assignments have ``location_id`` and ``cluster_id`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starprofile.functions.vectors import squared_distance
from starprofile.operators.centres import ClusterModel
from starprofile.operators.groups import cross_join_categories, top_per_group
from starprofile.operators.joins import materialize_for_join
from starprofile.operators.profiles import Profiles


def _aggregate_by_cluster_and_cause(
    profiles: Profiles, assignments: DataFrame, *agg_exprs: str
) -> DataFrame:
    members = profiles.points.join(assignments, "location_id")
    return (
        members.selectExpr(
            "cluster_id", "rates", "posexplode_outer(features) AS (pos, z)"
        )
        .selectExpr("cluster_id", "pos", "z", "rates[pos] AS rate")
        .groupBy("cluster_id", "pos")
        .agg(F.count("*").alias("n_members"), *map(F.expr, agg_exprs))
        .withColumn("cause_name", F.get(profiles.scaling.as_array(), "pos").cause_name)
    )


def compute_rate_profiles(profiles: Profiles, assignments: DataFrame) -> DataFrame:
    """Compute the mean unscaled rate per cluster and cause, rounded half-even to a whole number."""
    means = _aggregate_by_cluster_and_cause(
        profiles, assignments, "rint(avg(rate)) AS mean_rate"
    )
    return means.select("cluster_id", "cause_name", "n_members", "mean_rate")


def inertia(profiles: Profiles, assignments: DataFrame) -> DataFrame:
    """Compute the sum of squared distances to the centroid, per cluster and in total."""
    cluster_inertia = (
        _aggregate_by_cluster_and_cause(
            profiles, assignments, "count(1) * var_pop(z) AS squares"
        )
        .groupBy("cluster_id", "n_members")
        .agg(F.sum("squares").alias("inertia"))
    )
    return cluster_inertia.selectExpr(
        "collect_list(struct(*)) AS clusters", "sum(inertia) AS total_inertia"
    ).selectExpr("inline(clusters)", "total_inertia")


def rank_signature_causes(profiles: Profiles, assignments: DataFrame) -> DataFrame:
    """Rank each cluster's causes by the mean z-score of its members, highest first."""
    cause_stats = _aggregate_by_cluster_and_cause(
        profiles, assignments, "avg(z) AS mean_z", "avg(int(z > 0)) AS share_above"
    )
    # Round so that floating-point summation order cannot break ties between equal means.
    window = Window.partitionBy("cluster_id").orderBy(
        F.round("mean_z", 12).desc(), "cause_name"
    )
    rank = F.row_number().over(window).alias("place")
    return cause_stats.select("cluster_id", "cause_name", "mean_z", "share_above", rank)


def select_exemplars(
    profiles: Profiles, assignments: DataFrame, n: int = 5
) -> DataFrame:
    """Select the ``n`` members nearest to each cluster's centroid and the ``n`` farthest."""
    centroid = ClusterModel.learn(profiles, assignments).centre_of("cluster_id")
    candidates = (
        profiles.points.join(assignments, "location_id")
        .withColumn("distance", F.sqrt(squared_distance("features", centroid)))
        .selectExpr("*", "stack(2, 'typical', 1, 'unusual', -1) AS (side, direction)")
    )
    order = [F.expr("direction * round(distance, 9)"), "location_id"]
    return top_per_group(candidates, ["cluster_id", "side"], order, n, "place").select(
        "cluster_id", "side", "place", "location_id", "location_name", "distance"
    )


def summarize_cluster_members(
    assignments: DataFrame, locations: DataFrame, n: int = 10
) -> DataFrame:
    """Return each cluster's size and the names of its ``n`` members with the smallest ids."""
    members = assignments.join(locations, "location_id")
    member_names = (
        top_per_group(members, ["cluster_id"], ["location_id"], n, "place")
        .groupBy("cluster_id")
        .agg(
            F.expr(
                "sort_array(collect_list((place, location_name))).location_name AS names"
            )
        )
    )
    return (
        members.groupBy("cluster_id")
        .agg(F.count("*").alias("n_members"))
        .join(member_names, "cluster_id")
        .selectExpr(
            "cluster_id",
            "n_members",
            f"array_join(names, ', ') || IF(n_members > {n}, ' ...', '') AS roster",
        )
    )


def build_region_crosstab(assignments: DataFrame, locations: DataFrame) -> DataFrame:
    """Count locations per cluster and region, including zero counts, with shares and lift."""
    counts = (
        assignments.join(locations.filter("region IS NOT NULL"), "location_id")
        .groupBy("cluster_id", "region")
        .agg(F.count("*").alias("n"))
    )
    region_totals = counts.groupBy("region").agg(
        F.expr("map_from_entries(collect_list((cluster_id, n))) AS by_cluster"),
        F.sum("n").alias("in_region"),
    )
    cluster_totals = counts.groupBy("cluster_id").agg(F.sum("n").alias("in_cluster"))
    return (
        cross_join_categories(region_totals, cluster_totals)
        .selectExpr(
            "*",
            "coalesce(try_element_at(by_cluster, cluster_id), 0L) AS n_locations",
            "sum(in_cluster) OVER (PARTITION BY region) AS in_all",
        )
        .selectExpr(
            "cluster_id",
            "region",
            "n_locations",
            "n_locations / in_cluster AS share_of_cluster",
            "n_locations / in_region AS share_of_region",
            "(n_locations / in_region) / (in_cluster / in_all) AS lift",
        )
    )


def cluster_map(
    shapes: DataFrame, assignments: DataFrame, locations: DataFrame
) -> DataFrame:
    """Label each shape with the most frequent cluster among locations with its country code."""
    dominant_clusters = (
        assignments.join(locations, "location_id")
        .groupBy("iso3_code", "cluster_id")
        .agg(F.count("*").alias("n"))
        .groupBy("iso3_code")
        .agg(
            F.expr("min_by(cluster_id, (-n, cluster_id)) AS cluster_id"),
            F.max("n").alias("n_in_cluster"),
            F.sum("n").alias("n_locations"),
        )
    )
    return (
        shapes.join(materialize_for_join(dominant_clusters), "iso3_code", "left")
        .select("feature_id", "iso3_code", "cluster_id", "n_in_cluster", "n_locations")
        .fillna(0, ["n_in_cluster", "n_locations"])
    )


def agreement(labels_df: DataFrame, baseline_index: int) -> DataFrame:
    """Compute the adjusted Rand index of each clustering in ``labels`` against a baseline.

    The baseline is the clustering at ``baseline_index``. The score is derived from the
    contingency table of the two clusterings and its marginal totals.
    """
    label_pairs = labels_df.selectExpr(
        f"labels[{baseline_index}] AS base", "posexplode(labels) AS (clustering, own)"
    )
    contingency = label_pairs.groupBy("clustering", "base", "own").agg(
        F.count("*").alias("n")
    )
    levels = [("base", "own"), ("base",), ("own",), ()]
    return (
        contingency.groupingSets(
            [("clustering", *level) for level in levels], *contingency.columns[:3]
        )
        .agg(F.expr("double(sum(n)) * (sum(n) - 1) / 2 AS pairs"))
        .groupBy("clustering")
        .agg(
            F.expr(
                "sum(pairs) FILTER (WHERE base IS NOT NULL AND own IS NOT NULL) AS in_both"
            ),
            F.expr(
                "sum(pairs) FILTER (WHERE base IS NOT NULL AND own IS NULL) AS in_base"
            ),
            F.expr(
                "sum(pairs) FILTER (WHERE base IS NULL AND own IS NOT NULL) AS in_own"
            ),
            F.expr("sum(pairs) FILTER (WHERE base IS NULL AND own IS NULL) AS in_all"),
        )
        .selectExpr("*", "try_divide(in_base, in_all) * in_own AS by_chance")
        .selectExpr(
            "clustering",
            "coalesce(try_divide(in_both - by_chance, (in_base + in_own) / 2 - by_chance), 1D) "
            "AS agreement",
        )
    )
