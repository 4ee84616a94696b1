"""K-nearest-neighbor join over location profiles, without an all-pairs comparison.

Random pivots partition the space into Voronoi cells. Each query point first searches its own
cell, which bounds its search radius, and then the cells whose boundary is near enough for them to
contain a closer neighbor
(Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.functions.vectors import (
    as_matrix,
    iter_row_chunks,
    round_features,
    squared_distance_matrix,
    deterministic_uniform,
)
from starprofile.operators.groups import top_per_group
from starprofile.operators.tiles import BLOCK_ROWS, map_tiles
from starprofile.runtime import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Upper bound on the relative rounding error of a matrix product, so rounding never drops a tie.
_FLOAT_TOLERANCE = 1e-13
# Search radius for a point with too few neighbors so far. Finite, to keep arithmetic well defined.
_UNBOUNDED_RADIUS = 1e100


def find_nearest_neighbors(
    points: DataFrame,
    n: int = 5,
    reach: float = 0.5,
    cell_rows: int | None = None,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the ``n`` nearest neighbors of each point.

    Returns ``location_id``, the rank ``place``, ``neighbor_id`` and the exact ``distance``.

    Another cell is searched if its boundary is within ``reach`` times the distance to the n-th
    neighbor in the point's own cell. A reach of 1 is exact. A smaller value searches far fewer
    cells with little loss of recall, since very little of a ball's volume lies beyond a plane
    near its surface.

    Cells hold about ``cell_rows`` points, by default twice the square root of the point count.
    With that default, the cell size and the number of broadcast pivots both grow sublinearly.
    """
    points = points.select("location_id", "features")
    # Ties are broken by the smaller id, so only the first n + 1 duplicates can be neighbors.
    capped_points = top_per_group(
        points, [round_features("features")], ["location_id"], n + 1, "copy_no"
    )
    candidates, n_candidates = materialize_and_count(
        capped_points.drop("copy_no"), "candidates"
    )
    n_cells = math.ceil(
        n_candidates / cell_rows if cell_rows else math.sqrt(n_candidates) / 2
    )
    pivot_rows = candidates.orderBy(deterministic_uniform("location_id", seed)).take(
        n_cells
    )
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(
        np.array([row.features for row in pivot_rows])
    )
    unbounded_radius = F.lit(_UNBOUNDED_RADIUS).alias("radius")

    def search_cells(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return _find_nearest_in_tile(left, right, n)

        schema = "location_id bigint, neighbor_id bigint, distance double"
        return map_tiles(query_df, reference_df, search_tile, schema, block_rows)

    def select_top_neighbors(pairs_df: DataFrame) -> DataFrame:
        top_df = top_per_group(
            pairs_df, ["location_id"], ["distance", "neighbor_id"], n, "place"
        )
        return top_df.select("location_id", "place", "neighbor_id", "distance")

    reference_df = materialize(_assign_cells(candidates, broadcast_pivots), "residents")
    query_df = materialize(_assign_cells(points, broadcast_pivots), "seekers")
    same_cell_neighbors = materialize(
        select_top_neighbors(
            search_cells(query_df.select("*", unbounded_radius), reference_df)
        ),
        "home-neighbors",
    )
    radii_df = same_cell_neighbors.filter(F.col("place") == n).selectExpr(
        "location_id", "distance AS radius"
    )
    bounded_query_df = (
        query_df.withColumnRenamed("cell", "home")
        .join(radii_df, "location_id", "left")
        .fillna({"radius": _UNBOUNDED_RADIUS})
    )
    cross_cell_query_df = materialize(
        _assign_cells(bounded_query_df, broadcast_pivots, reach).drop("home"),
        "visitors",
    )
    return select_top_neighbors(
        same_cell_neighbors.drop("place").union(
            search_cells(cross_cell_query_df, reference_df)
        )
    )


def _assign_cells(
    points: DataFrame, pivots: Broadcast, reach: float | None = None
) -> DataFrame:
    """Add each point's own ``cell`` or, given ``reach``, replicate it to other cells to search."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin = np.median(pivots.value, axis=0)
            centered_pivots = pivots.value - origin
            for chunk in iter_row_chunks(len(batch), len(centered_pivots)):
                rows = batch[chunk]
                features = as_matrix(rows["features"]) - origin
                sq_distances = squared_distance_matrix(features, centered_pivots)
                row_idx = np.arange(len(rows))
                cell_idx = sq_distances.argmin(axis=1)
                if reach is not None:
                    # Distance to another cell's boundary: sq_distance_diffs / (2 * pivot_distances).
                    sq_distance_diffs = (
                        sq_distances - sq_distances[row_idx, cell_idx, None]
                    )
                    pivot_distances = np.sqrt(
                        squared_distance_matrix(
                            centered_pivots[cell_idx], centered_pivots
                        )
                    )
                    thresholds = (
                        2 * pivot_distances * reach * rows["radius"].to_numpy()[:, None]
                    )
                    search_mask = (
                        sq_distance_diffs
                        <= _add_rounding_tolerance(thresholds, features)
                        + _FLOAT_TOLERANCE * sq_distances
                    )
                    search_mask[row_idx, rows["home"].to_numpy()] = False
                    row_idx, cell_idx = np.nonzero(search_mask)
                yield rows.take(row_idx).append_column(
                    "cell", pa.array(cell_idx, pa.int32())
                )

    return points.mapInArrow(assign_batches, f"{points.schema.toDDL()}, cell int")


def _add_rounding_tolerance(
    sq_thresholds: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Widen each point's squared-distance thresholds by their possible rounding error."""
    return sq_thresholds + _FLOAT_TOLERANCE * (
        sq_thresholds + (points**2).sum(axis=1, keepdims=True)
    )


def _find_nearest_in_tile(queries: pa.Table, references: pa.Table, n: int) -> pa.Table:
    """Find each query's ``n`` nearest reference points within its radius, including ties."""
    query_ids = queries["location_id"].to_numpy()
    reference_ids = references["location_id"].to_numpy()
    i = j = np.empty(0, np.int64)
    distances = np.empty(0)
    if len(queries) and len(references):
        query_features = as_matrix(queries["features"])
        reference_features = as_matrix(references["features"])
        origin = np.median(reference_features, axis=0)
        match_indices = []
        centered_queries = query_features - origin
        centered_references = reference_features - origin
        thresholds = _add_rounding_tolerance(
            queries["radius"].to_numpy()[:, None] ** 2, centered_queries
        )
        for chunk in iter_row_chunks(len(query_features), len(reference_features)):
            sq_distances = squared_distance_matrix(
                centered_queries[chunk], centered_references
            )
            match_mask = sq_distances <= thresholds[chunk]
            # Keep n + 1 matches, since the query point may itself be a reference point.
            if (needs_pruning := np.count_nonzero(match_mask, axis=1) > n + 1).any():
                cutoffs = np.partition(sq_distances[needs_pruning], n, axis=1)[:, [n]]
                match_mask[needs_pruning] = sq_distances[
                    needs_pruning
                ] <= _add_rounding_tolerance(
                    cutoffs, centered_queries[chunk][needs_pruning]
                )
            match_indices.append(
                np.flatnonzero(match_mask) + chunk.start * len(reference_features)
            )
        i, j = np.divmod(np.concatenate(match_indices), len(reference_features))
        is_not_self = query_ids[i] != reference_ids[j]
        i, j = i[is_not_self], j[is_not_self]
        distances = np.linalg.norm(query_features[i] - reference_features[j], axis=1)
    return pa.table(
        {
            "location_id": query_ids[i],
            "neighbor_id": reference_ids[j],
            "distance": distances,
        }
    )
