"""A nearest-centroid model for assigning new profiles to clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprofile.functions.vectors import squared_distance
from starprofile.operators.profiles import (
    Profiles,
    ScalingParams,
    filter_complete_profiles,
    pivot_rates,
)
from starprofile.operators.star import Star
from starprofile.runtime import (
    collect_distinct_values,
    nested_literal,
    create_dataframe,
)
from starprofile.schema import DALYS, RATE


@dataclass(frozen=True)
class ClusterModel:
    """Rate scaling parameters and each cluster's centroid in z-scores."""

    scaling: ScalingParams
    centres: Mapping[int, Sequence[float]]

    @classmethod
    def learn(cls, profiles: Profiles, assignments: DataFrame) -> ClusterModel:
        """Compute each cluster's centroid as the mean of its members that have a profile."""
        means = (
            profiles.points.join(assignments, "location_id")
            .select("cluster_id", F.posexplode_outer("features"))
            .groupBy("cluster_id", "pos")
            .avg("col")
        )
        centroids: dict[int, list[float]] = {}
        for cluster_id, _, mean in sorted(
            collect_distinct_values(means, "centre coordinates")
        ):
            centroids.setdefault(cluster_id, []).append(mean)
        return cls(profiles.scaling, centroids)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per cluster and cause."""
        scaling = self.scaling
        rows = (
            (cluster_id, *cause_fields)
            for cluster_id, centroid in self.centres.items()
            for cause_fields in zip(
                scaling.causes, scaling.means, scaling.deviations, centroid
            )
        )
        return create_dataframe(
            spark,
            rows,
            cluster_id="bigint",
            cause_name="string",
            cause_mean="double",
            cause_std="double",
            centre="double",
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> ClusterModel:
        """Load a model from a DataFrame produced by :meth:`to_frame`."""
        rows = sorted(collect_distinct_values(model_df, "centre coordinates"))
        cause_stats = sorted(
            {(row.cause_name, row.cause_mean, row.cause_std) for row in rows}
        )
        centroids: dict[int, list[float]] = {}
        for row in rows:
            centroids.setdefault(row.cluster_id, []).append(row.centre)
        return cls(ScalingParams(*zip(*cause_stats)), centroids)

    def centre_of(self, cluster_id_col: str) -> Column:
        return F.try_element_at(F.map_from_entries(self._centres()), cluster_id_col)

    def place(self, df: DataFrame) -> DataFrame:
        """Add the two nearest clusters and their distances to rows with complete ``rates``.

        Ties are broken by the smaller cluster id. A model without centroids returns no rows.
        """
        distances = F.transform(
            self._centres(),
            lambda c: F.struct(
                F.sqrt(squared_distance("features", c.centre)).alias("gap"), c.id
            ),
        )
        return (
            df.filter(F.lit(bool(self.centres)))
            .withColumn("features", self.scaling.standardize("rates"))
            .withColumn("ranking", F.sort_array(distances))
            .selectExpr(
                *df.columns,
                "get(ranking, 0).id AS cluster_id",
                "get(ranking, 0).gap AS distance",
                "get(ranking, 1).id AS second_cluster_id",
                "get(ranking, 1).gap AS second_distance",
            )
        )

    def _centres(self) -> Column:
        entries = [
            {"id": key, "centre": list(centroid)}
            for key, centroid in self.centres.items()
        ]
        return nested_literal(
            entries, "array<struct<id: bigint, centre: array<double>>>"
        )


def assign_yearly_clusters(
    star: Star, profiles: Profiles, model: ClusterModel, measure: str = DALYS
) -> DataFrame:
    """Assign each profiled location to a cluster for every year in which it has all causes."""
    facts = star.only(metric=RATE, measure=measure).facts("cause")
    yearly_rates = filter_complete_profiles(
        pivot_rates(facts, ["location_id", "year"], model.scaling.causes)
    )
    window = Window.partitionBy("location_id").orderBy("year")
    return model.place(
        yearly_rates.join(profiles.points, "location_id", "left_semi")
    ).select(
        "location_id",
        "year",
        "cluster_id",
        "distance",
        F.lag("year").over(window).alias("previous_year"),
        F.lag("cluster_id").over(window).alias("previous_cluster_id"),
    )
