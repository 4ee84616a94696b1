import json
import time
from collections import defaultdict

import numpy as np
import pytest

from starprofile.functions.rings import compute_keep_mask
from starprofile.operators import geometry
from starprofile.queries import maps
from starprofile.runtime import create_dataframe
from starprofile.schema import BOUNDARY_FEATURES
from starprofile.sources import geojson
from starprofile.sources.tables import read_table
from tests import brute_force
from tests.support import capture_executed_plans, run_duckdb_sql, to_sorted_tuples

TOLERANCE = 0.05


def get_retained_indices(polygons):
    """Return the vertex indices retained by simplification, per polygon and ring."""
    rings = [ring for polygon in polygons for ring in polygon]
    sizes = np.array([len(ring) for ring in rings])
    points = np.array([complex(*point) for ring in rings for point in ring])
    keep_mask = compute_keep_mask(points, sizes, np.zeros(len(rings), int), TOLERANCE)
    ring_masks = iter(np.split(keep_mask, np.cumsum(sizes)))
    return [
        [list(np.flatnonzero(next(ring_masks))) for _ in polygon]
        for polygon in polygons
    ]


def n_points(polygons):
    return sum(len(ring) for rings in polygons for ring in rings)


def simplify_naively(polygons):
    def simplify_ring(ring):
        simplified = brute_force.douglas_peucker(ring, TOLERANCE)
        return simplified if len(simplified) >= 4 else ring

    return [[simplify_ring(ring) for ring in rings] for rings in polygons]


def assert_valid_simplification(polygons, retained_indices):
    result = []
    for rings, indices_by_ring in zip(polygons, retained_indices, strict=True):
        result.append(
            [
                [ring[i] for i in indices]
                for ring, indices in zip(rings, indices_by_ring)
            ]
        )
        for ring, indices in zip(rings, indices_by_ring, strict=True):
            assert (
                len(indices) >= 4 and indices[0] == 0 and indices[-1] == len(ring) - 1
            )
            for start, end in zip(indices, indices[1:]):
                for point in ring[start:end]:
                    distance = brute_force.distance_to_segment(
                        point, ring[start], ring[end]
                    )
                    assert distance <= TOLERANCE + 1e-12
    assert brute_force.is_valid(result) or not brute_force.is_valid(polygons)
    naive_result = simplify_naively(polygons)
    assert n_points(result) <= 1.1 * n_points(naive_result) or not brute_force.is_valid(
        naive_result
    )
    return result


def test_simplify_boundaries(spark, any_dir):
    points_by_ring = defaultdict(dict)
    for feature_id, polygon, ring, point, x, y in to_sorted_tuples(
        maps.simplify_boundaries(spark, any_dir)
    ):
        points_by_ring[feature_id, polygon, ring][point] = [x, y]
    valid_features_sql = "FROM boundary_features WHERE json_valid(feature)"
    for feature_id, feature_json in to_sorted_tuples(
        run_duckdb_sql(valid_features_sql, any_dir)
    ):
        match json.loads(feature_json)["geometry"]:
            case {"type": "Polygon", "coordinates": rings}:
                polygons = [rings]
            case {"type": "MultiPolygon", "coordinates": polygons}:
                pass
            case _:
                continue
        retained_indices = [[] for _ in polygons]
        for polygon_idx, rings in enumerate(polygons):
            for ring_idx, ring in enumerate(rings):
                points = points_by_ring.pop((feature_id, polygon_idx, ring_idx))
                assert all(ring[i] == point for i, point in points.items())
                retained_indices[polygon_idx].append(list(points))
        assert_valid_simplification(polygons, retained_indices)
    assert not points_by_ring


BULGING_RING = [[0, 0], [0.5, -0.04], [1, 0], [1, 1], [0.5, 1.01], [0, 1], [0, 0]]


@pytest.mark.parametrize(
    "polygons",
    [
        [[BULGING_RING, [[0.45, -0.02], [0.55, -0.02], [0.5, 0.3], [0.45, -0.02]]]],
        [[BULGING_RING, [[0.45, -0.02], [0.55, -0.02], [0.5, -0.01], [0.45, -0.02]]]],
        [[[[0, 0], [0.5, -0.04], [1, 0], [1, 1], [0.5, -0.02], [0, 1], [0, 0]]]],
    ],
    ids=[
        "hole across the shortcut",
        "hole beyond the shortcut",
        "inlet across the shortcut",
    ],
)
def test_retains_vertex_needed_to_preserve_topology(polygons):
    assert brute_force.is_valid(polygons)
    assert not brute_force.is_valid(simplify_naively(polygons))
    result = assert_valid_simplification(polygons, get_retained_indices(polygons))
    assert [0.5, -0.04] in result[0][0] and [0.5, 1.01] not in result[0][0]


def densify_ring(*corners):
    """Build a closed ring with 200 points interpolated along each edge."""
    edges = (
        np.linspace(a, b, 200, endpoint=False)
        for a, b in zip(corners, corners[1:] + corners)
    )
    return [*np.vstack(list(edges)).tolist(), list(corners[0])]


SQUARE_RING = densify_ring((0, 0), (1, 0), (1, 1), (0, 1))


@pytest.mark.parametrize(
    "polygons",
    [
        [[SQUARE_RING], [densify_ring((1, 1), (2, 1), (2, 2), (1, 2))]],
        [[SQUARE_RING], [densify_ring((1, 0), (2, 0), (2, 1), (1, 1))]],
        [[SQUARE_RING, densify_ring((0.5, 0), (0.75, 0.25), (0.5, 0.5), (0.25, 0.25))]],
    ],
    ids=["islands at a corner", "islands along a side", "hole at the outline"],
)
def test_touching_rings_retain_only_corners(polygons):
    assert n_points(get_retained_indices(polygons)) == 10


def test_hole_touching_exterior_ring_stays_inside_polygon():
    polygons = [[BULGING_RING, [[0, 0], [0.5, -0.03], [0.5, -0.01], [0, 0]]]]
    assert brute_force.is_valid(polygons)
    assert [0.5, -0.04] in assert_valid_simplification(
        polygons, get_retained_indices(polygons)
    )[0][0]


def test_long_vertical_sawtooth_simplifies_within_time_limit():
    sawtooth = [[0.2 * (i % 2), i / 10] for i in range(100_000)]
    start_time = time.process_time()
    assert n_points(
        get_retained_indices([[[*sawtooth, [9, 10_000], [9, 0], sawtooth[0]]]])
    ) >= len(sawtooth)
    assert time.process_time() - start_time < 20


def test_island_in_shallow_concavity_stays_outside_polygon():
    mainland = [[0, 0], [0.5, 0.04], [1, 0], [1, 1], [0, 1], [0, 0]]
    island = [[0.45, 0.01], [0.55, 0.01], [0.5, 0.02], [0.45, 0.01]]
    assert 1 in get_retained_indices([[mainland], [island]])[0][0]


@pytest.mark.parametrize(
    "ring",
    [
        [[1, 1]] * 500,
        [[x, 0] for x in (0, 1, 2, 3, 2, 1, 0)],
        [[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]],
    ],
    ids=["one point", "no area", "bow tie"],
)
def test_degenerate_rings_retain_at_least_four_points(ring):
    assert len(get_retained_indices([[ring]])[0][0]) >= 4


@pytest.mark.parametrize(
    "polygons", ["NULL", "array()", "array(array())", "array(array(array()))"]
)
def test_batch_of_null_or_empty_geometries_is_unchanged(spark, polygons):
    polygons_type = "array<array<array<array<double>>>>"
    shapes_df = spark.range(16).selectExpr(
        f"CAST({polygons} AS {polygons_type}) AS polygons"
    )
    assert (
        geometry.simplify(shapes_df).select("polygons").collect() == shapes_df.collect()
    )


def test_preserves_topology_of_random_closely_spaced_rings():
    rng = np.random.default_rng(3)

    def generate_ring(center, radius):
        angles = np.sort(rng.uniform(0, 2 * np.pi, rng.integers(6, 40)))
        points = center + radius * rng.uniform(0.85, 1, len(angles)) * np.exp(
            1j * angles
        )
        points = np.repeat(points, rng.choice([1, 2], len(points), p=[0.9, 0.1]))
        return [[float(p.real), float(p.imag)] for p in (*points, points[0])]

    n_topology_errors_avoided = 0
    for size in rng.uniform(0.02, 0.6, 300):
        hole = generate_ring(
            size * rng.uniform(0.5, 0.8), size * rng.uniform(0.01, 0.15)
        )
        polygons = [
            [generate_ring(0, size), hole],
            [generate_ring(1.4j * size, size / 2)],
        ]
        result = assert_valid_simplification(polygons, get_retained_indices(polygons))
        naive_result = simplify_naively(polygons)
        n_topology_errors_avoided += brute_force.is_valid(
            result
        ) and not brute_force.is_valid(naive_result)
    assert n_topology_errors_avoided > 10


def test_feature_collections_round_trip_all_geometries(spark, awkward_dir, tmp_path):
    shapes_df = geojson.parse_features(
        read_table(spark, awkward_dir, BOUNDARY_FEATURES)
    )
    shapes_df = shapes_df.filter("status <> 'unreadable'")
    with capture_executed_plans(spark) as plans:
        geojson.write_feature_collections(
            shapes_df, str(tmp_path / "out"), max_bytes=600
        )
    assert "Exchange" not in "".join(plans)

    file_contents = [file.read_bytes() for file in (tmp_path / "out").glob("part-*")]
    documents = list(map(json.loads, file_contents))
    assert all(
        len(content) < 650 or len(json.loads(content)["features"]) == 1
        for content in file_contents
    )
    assert len(documents) > 1
    assert {document["type"] for document in documents} == {"FeatureCollection"}
    features_df = geojson.read_feature_collections(spark, str(tmp_path / "out"))
    round_trip_df = geojson.parse_features(features_df, ["iso3_code"])
    assert to_sorted_tuples(round_trip_df.drop("feature_id")) == to_sorted_tuples(
        shapes_df.drop("feature_id")
    )
    assert to_sorted_tuples(round_trip_df.select("feature_id")) == [
        (i + 1,) for i in range(shapes_df.count())
    ]


POINT_FEATURE_TEMPLATE = '{"type":"Feature","properties":{},"geometry":{"type":"Point","coordinates":[%d,0]}}'


def test_feature_with_trailing_content_is_marked_unreadable(spark):
    # These synthetic suffixes are crafted to bypass the parser's validation.
    suffixes = [" \n", ',"x":1', ",{}", "]", '],"x":[1', "}", ',{"mark":0}]} ', " 1"]
    rows = enumerate(POINT_FEATURE_TEMPLATE % 0 + suffix for suffix in suffixes)
    shapes_df = geojson.parse_features(
        create_dataframe(spark, rows, **BOUNDARY_FEATURES.columns)
    )
    assert to_sorted_tuples(
        shapes_df.filter("status <> 'unreadable'").select("feature_id")
    ) == [(0,)]


def test_reader_accepts_only_feature_collections_and_newline_delimited_features(
    spark, tmp_path
):
    (tmp_path / "a.geojsonl").write_text(
        f"\n{POINT_FEATURE_TEMPLATE % 1}\n{POINT_FEATURE_TEMPLATE % 2}\n"
    )
    collection = (
        f'{{"type":"FeatureCollection","features":[\n{POINT_FEATURE_TEMPLATE % 3}\n]}}'
    )
    (tmp_path / "b.geojson").write_text(collection)
    features_df = geojson.read_feature_collections(spark, str(tmp_path))
    assert to_sorted_tuples(features_df) == [
        (i, POINT_FEATURE_TEMPLATE % i) for i in (1, 2, 3)
    ]
    (tmp_path / "c.json").write_text('{"type":"Topology","objects":{}}')
    with pytest.raises(Exception, match="neither a FeatureCollection"):
        geojson.read_feature_collections(spark, str(tmp_path))
