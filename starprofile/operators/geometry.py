"""Operators on the shapes that :func:`starprofile.sources.geojson.parse_features` returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.functions.rings import compute_keep_mask
from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# In degrees, treated as planar.
DEFAULT_TOLERANCE = 0.05


def filter_readable(shapes: DataFrame) -> DataFrame:
    return shapes.filter("status <> 'unreadable'")


def filter_polygons(shapes: DataFrame) -> DataFrame:
    """Keep only polygons and multipolygons."""
    return shapes.filter("status = 'ok'")


def summarize_shapes(shapes: DataFrame) -> DataFrame:
    """Replace each shape's coordinates with polygon, ring and point counts and a bounding box."""
    passthrough_cols = ("feature_id", "status", "iso3_code", "geom_type")
    return (
        shapes.selectExpr("*", "flatten(flatten(polygons)) AS points")
        .selectExpr(
            "*",
            "transform(points, p -> p[0]) AS x",
            "transform(points, p -> p[1]) AS y",
        )
        .selectExpr(
            *passthrough_cols,
            "array_size(polygons) AS n_polygons",
            "array_size(flatten(polygons)) AS n_rings",
            "array_size(points) AS n_points",
            *(
                f"array_{bound}({axis}) AS {bound}_{axis}"
                for bound in ("min", "max")
                for axis in "xy"
            ),
        )
    )


def simplify(shapes: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Simplify ``polygons`` and add a ``kept`` column with each retained point's original index.

    Removed points lie within ``tolerance`` of the new outline, every ring keeps at least four
    points, and a valid shape stays valid. Shared borders are simplified independently and may
    no longer align. No shuffle is required.
    """

    def get_retained_positions(
        x: pa.Array, y: pa.Array, ring_sizes: pa.Array, polygon_sizes: pa.Array
    ) -> pa.Array:
        return _compute_retained_positions(x, y, ring_sizes, polygon_sizes, tolerance)

    # Pass only flat lists to the UDF. For a nested list whose inner levels are all empty, the
    # JVM sends no offsets, and PyArrow then reads out of bounds.
    flat_exprs = (
        "transform(flatten(flatten(polygons)), point -> point[0])",
        "transform(flatten(flatten(polygons)), point -> point[1])",
        "transform(flatten(polygons), ring -> size(ring))",
        "transform(polygons, rings -> size(rings))",
    )
    retained_positions = F.arrow_udf(
        get_retained_positions, "array<array<array<int>>>"
    )(*map(F.expr, flat_exprs))
    simplified_expr = """zip_with(polygons, kept, (rings, kept_in_rings) ->
                 zip_with(rings, kept_in_rings, (ring, nos) -> transform(nos, no -> ring[no])))"""
    return shapes.withColumn("kept", retained_positions).withColumn(
        "polygons", F.expr(simplified_expr)
    )


def _compute_retained_positions(
    x: pa.Array,
    y: pa.Array,
    ring_sizes: pa.Array,
    polygon_sizes: pa.Array,
    tolerance: float,
) -> pa.Array:
    """Return retained point indices, nested by polygon and ring, from flat per-shape lists."""
    points = x.flatten().to_numpy() + 1j * y.flatten().to_numpy()
    n_points = ring_sizes.flatten().to_numpy()
    n_rings = polygon_sizes.flatten().to_numpy()
    n_polygons = polygon_sizes.value_lengths().fill_null(0).to_numpy()
    ring_to_shape = ring_sizes.value_parent_indices().to_numpy()
    retained_indices = np.flatnonzero(
        compute_keep_mask(points, n_points, ring_to_shape, tolerance)
    )
    ring_indices = np.repeat(np.arange(len(n_points)), n_points)[retained_indices]
    positions = pa.array(
        retained_indices - (np.cumsum(n_points) - n_points)[ring_indices], pa.int32()
    )
    for sizes in (
        np.bincount(ring_indices, minlength=len(n_points)),
        n_rings,
        n_polygons,
    ):
        positions = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)], positions)
    return positions


def explode_points(shapes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode shapes to one row per point. Simplified shapes keep their original ``point_no``."""
    point_no_expr = (
        "kept[polygon_no][ring_no][place]" if "kept" in shapes.columns else "place"
    )
    return (
        shapes.selectExpr("*", "posexplode_outer(polygons) AS (polygon_no, rings)")
        .selectExpr("*", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (place, point)")
        .selectExpr(
            "feature_id",
            "polygon_no",
            "ring_no",
            f"{point_no_expr} AS point_no",
            *passthrough_cols,
            "point[0] AS x",
            "point[1] AS y",
        )
    )
