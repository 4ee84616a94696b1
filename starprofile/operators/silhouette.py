"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance.

MLlib's evaluator uses squared distances, which gives different, higher scores.

``members`` has the columns ``location_id``, ``features`` and ``labels``, the point's cluster in
each of one or more clusterings. Each distance is computed once and reused for all clusterings.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starprofile.functions.vectors import (
    as_matrix,
    distance_matrix,
    iter_row_chunks,
    deterministic_uniform,
)
from starprofile.runtime import (
    collect_distinct_values,
    register_pickle_by_value,
    create_dataframe,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Exact scoring is quadratic in the number of members; sampled scoring is linear.
SilhouetteMethod = Literal["exact", "sampled"]

BLOCK_BYTES = 4 * 2**20
_DISTANCE_SUMS_SCHEMA = (
    "clustering bigint, location_id bigint, cluster_id bigint, "
    "target bigint, n bigint, total double"
)
_CONFIDENCE_Z_SCORE = 4


def compute_silhouettes(
    members: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the exact silhouette score of each member in each ``clustering``.

    Singleton clusters score 0, and a clustering with one cluster produces no rows. Members are
    hashed into blocks of at most about ``block_bytes``. Each task compares two blocks at a time
    and returns only one distance sum per point and cluster.
    """
    n_bytes = (
        members.agg(F.sum(8 * (F.size("features") + F.size("labels") + 1))).first()[0]
        or 0
    )
    n_cores = members.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(n_bytes / block_bytes, math.sqrt(n_cores)))
    blocks = (
        members.groupBy(F.pmod(F.xxhash64("location_id"), n_blocks).alias("own"))
        .agg(
            F.collect_list(F.struct("location_id", "features", "labels")).alias("rows")
        )
        .selectExpr(
            "own", "rows.location_id", "flatten(rows.features)", "flatten(rows.labels)"
        )
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
        )
    )
    n_tasks = min(n_blocks**2, 16 * max(n_blocks, n_cores))
    left, right = (
        blocks.toDF(
            side, *(f"{side}_{field}" for field in _PointBlock._fields), other_side
        )
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    tiles = left.repartition(n_tasks, "left", "right").join(
        right.hint("merge"), ["left", "right"]
    )

    def sum_tile_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in zip(*batch.columns)):
            yield _compute_distance_sums(
                _PointBlock.unpacked(*tile[:3]), [_PointBlock.unpacked(*tile[3:])]
            )

    return _compute_scores(
        tiles.drop("left", "right").mapInArrow(
            sum_tile_distances, _DISTANCE_SUMS_SCHEMA
        )
    )


def compute_mean_silhouettes(
    members: DataFrame,
    method: SilhouetteMethod = "exact",
    tolerance: float = 0.02,
    n_scored: int = 4096,
    seed: int = 0,
) -> dict[int, float]:
    """Compute the mean silhouette score of each clustering.

    With ``sampled``, about ``n_scored`` random members are scored exactly against all members.
    The sample size is increased until the margin of error of the mean is within ``tolerance``.
    """
    if method == "sampled":
        _, means = _estimate_mean_scores(members, False, tolerance, n_scored, seed)
    elif method == "exact":
        means = _summarize_scores(compute_silhouettes(members), per_cluster=False)
        log.info(
            "silhouette: scored all %d members exactly",
            max((r.n for r in means), default=0),
        )
    else:
        raise ValueError(f"the silhouette is 'exact' or 'sampled', not {method!r}")
    return {row.clustering: row.mean for row in means}


def estimate_cluster_silhouettes(
    members: DataFrame, tolerance: float = 0.02, n_scored: int = 4096, seed: int = 0
) -> DataFrame:
    """Estimate the mean silhouette score of each cluster in a single clustering.

    Applies the ``sampled`` method of :func:`compute_mean_silhouettes` to each cluster.
    """
    sizes, estimates = _estimate_mean_scores(members, True, tolerance, n_scored, seed)
    overall_mean = sum(
        row.mean * sizes[row.stratum] / sum(sizes.values()) for row in estimates
    )
    return create_dataframe(
        members.sparkSession,
        (
            (row.stratum, sizes[row.stratum], row.mean, overall_mean)
            for row in estimates
        ),
        cluster_id="bigint",
        n_members="bigint",
        silhouette="double",
        overall_silhouette="double",
    )


class _PointBlock(NamedTuple):
    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> _PointBlock:
        ids = batch["location_id"].to_numpy()
        return cls(ids, as_matrix(batch["features"]), as_matrix(batch["labels"]))

    @classmethod
    def unpacked(cls, ids: pa.ListScalar, *flat_matrices: pa.ListScalar) -> _PointBlock:
        matrices = (
            flat.values.to_numpy().reshape(len(ids), -1) for flat in flat_matrices
        )
        return cls(ids.values.to_numpy(), *matrices)


def _compute_distance_sums(
    query_block: _PointBlock, blocks: Iterable[_PointBlock]
) -> pa.RecordBatch:
    """Count and sum the distances from each query point to ``blocks``, per ``target`` cluster."""
    sizes = defaultdict(int)
    totals = defaultdict(float)
    for members in blocks:
        targets = [
            (i, label)
            for i, labels in enumerate(members.labels.T)
            for label in np.unique(labels)
        ]
        membership = np.column_stack(
            [members.labels[:, i] == label for i, label in targets]
        ).astype(float)
        chunk_sums = [
            distance_matrix(query_block.features[chunk], members.features) @ membership
            for chunk in iter_row_chunks(len(query_block.ids), len(members.ids))
        ]
        for target, size, total in zip(
            targets, membership.sum(axis=0), np.vstack(chunk_sums).T
        ):
            sizes[target] += size
            totals[target] += total
    clustering, target = np.array(list(sizes), np.int64).reshape(-1, 2).T
    int_columns = {
        "clustering": np.repeat(clustering, len(query_block.ids)),
        "location_id": np.tile(query_block.ids, len(target)),
        "cluster_id": query_block.labels.T[clustering].ravel(),
        "target": np.repeat(target, len(query_block.ids)),
        "n": np.repeat(list(sizes.values()), len(query_block.ids)),
    }
    columns = {name: values.astype(np.int64) for name, values in int_columns.items()}
    return pa.record_batch({**columns, "total": np.ravel(list(totals.values()))})


def _compute_scores(distance_sums: DataFrame) -> DataFrame:
    point_key = ("clustering", "location_id", "cluster_id")
    # Round so that floating-point summation order cannot break ties between equidistant clusters.
    sort_key = "(rint(mean * 1e12) AS rounded, target, mean)"
    return (
        distance_sums.groupBy(*point_key, "target")
        .agg(
            F.expr("try_divide(sum(total), sum(n) - int(target = cluster_id)) AS mean")
        )
        .groupBy(*point_key)
        .agg(
            F.expr("max(mean) FILTER (WHERE target = cluster_id) AS own"),
            F.expr(f"min({sort_key}) FILTER (WHERE target <> cluster_id) AS other"),
        )
        .filter("other IS NOT NULL")
        .selectExpr(
            *point_key,
            "own AS own_distance",
            "other.target AS other_cluster_id",
            "other.mean AS other_distance",
            "coalesce(try_divide(other.mean - own, greatest(own, other.mean)), 0D) AS silhouette",
        )
    )


def _score_sample(members: DataFrame, sample: pa.Table) -> DataFrame:
    """Score the sample against all members, broadcasting it to avoid shuffling the members."""
    broadcast_sample = members.sparkSession.sparkContext.broadcast(sample)

    def sum_sample_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if len(broadcast_sample.value):
            yield _compute_distance_sums(
                _PointBlock.of(broadcast_sample.value),
                map(_PointBlock.of, filter(len, batches)),
            )

    return _compute_scores(
        members.mapInArrow(sum_sample_distances, _DISTANCE_SUMS_SCHEMA)
    )


def _summarize_scores(scores: DataFrame, per_cluster: bool) -> list[Row]:
    strata = scores.groupBy(
        "clustering", "cluster_id" if per_cluster else F.lit(0).alias("all")
    )
    summary = strata.agg(F.count("*"), F.avg("silhouette"), F.var_pop("silhouette"))
    renamed = summary.toDF("clustering", "stratum", "n", "mean", "variance")
    return sorted(collect_distinct_values(renamed, "clusters"))


def _estimate_mean_scores(
    members: DataFrame, per_cluster: bool, tolerance: float, n_scored: int, seed: int
) -> tuple[dict[int, int], list[Row]]:
    """Return the size of each stratum and its estimated mean score per clustering.

    A stratum is one cluster if ``per_cluster`` is set, otherwise all members. Score variance is
    at most 1, so the sample size required for a given tolerance is bounded for any input.
    """
    members = members.select("location_id", "features", "labels")
    stratum = F.expr(f"bigint({'labels[0]' if per_cluster else 0})")
    sizes = dict(
        collect_distinct_values(
            members.groupBy(stratum.alias("stratum")).count(), "clusters"
        )
    )
    if not sizes:
        return sizes, []
    stratum_size = F.expr(f"map({', '.join(f'{s}L, {n}L' for s, n in sizes.items())})")[
        stratum
    ]
    while True:
        sample = members.filter(
            deterministic_uniform("location_id", seed) * stratum_size < n_scored
        ).toArrow()
        estimates = _summarize_scores(_score_sample(members, sample), per_cluster)
        partially_sampled = [row for row in estimates if row.n < sizes[row.stratum]]
        margin_of_error = _CONFIDENCE_Z_SCORE * max(
            (math.sqrt(r.variance / r.n) for r in partially_sampled), default=0
        )
        if margin_of_error <= tolerance:
            log_args = len(sample), sum(sizes.values()), margin_of_error
            log.info("silhouette: scored %d of %d members, good to %.4f", *log_args)
            return sizes, estimates
        n_scored = math.ceil(1.25 * n_scored * (margin_of_error / tolerance) ** 2)
