"""Queries for boundary shapes and choropleth map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starprofile.operators import clusters, geometry, layers
from starprofile.operators.star import Star
from starprofile.plans import maps
from starprofile.runtime import new_scratch_path
from starprofile.schema import BOUNDARY_FEATURES, RATE
from starprofile.sources import geojson, lookup_json
from starprofile.sources.tables import read_table
from starprofile.sources.warehouse import Warehouse


def _load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.parse_features(read_table(spark, data_dir, BOUNDARY_FEATURES))


def _load_map_rates(spark: SparkSession, data_dir: str) -> Star:
    return layers.filter_map_rates(Star.from_folder(spark, data_dir))


def build_choropleth_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of the map's data, and return each shape's colour and tooltip in each layer."""
    star = Star.from_folder(spark, data_dir)
    features = read_table(spark, data_dir, BOUNDARY_FEATURES)
    return maps.build_map(Warehouse.temporary(spark), star, features)


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features' codes and coordinates, and return each one's size and bounding box."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("boundaries", _load_shapes(spark, data_dir))
    return geometry.summarize_shapes(warehouse.table("boundaries"))


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the simplified shapes and return their remaining vertices."""
    features = read_table(spark, data_dir, BOUNDARY_FEATURES)
    return geometry.explode_points(
        maps.store_shapes(Warehouse.temporary(spark), features)
    )


def export_boundaries_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write polygons as GeoJSON with only an id and a code, and return the round-tripped points."""
    output_dir = new_scratch_path(spark, "geojson")
    geojson.write_feature_lines(
        geometry.filter_polygons(_load_shapes(spark, data_dir)), output_dir
    )
    reloaded_shapes = geojson.parse_features(
        geojson.read_feature_lines(spark, output_dir), ["iso3_code"]
    )
    return geometry.explode_points(reloaded_shapes, "iso3_code", "geom_type")


def export_feature_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all parseable shapes as FeatureCollection files, then read back and summarize them."""
    output_dir = new_scratch_path(spark, "geojson")
    geojson.write_feature_collections(
        geometry.filter_readable(_load_shapes(spark, data_dir)), output_dir
    )
    features = geojson.read_feature_collections(spark, output_dir, have_ids=True)
    return geometry.summarize_shapes(geojson.parse_features(features, ["iso3_code"]))


def build_layer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map's lookup as JSON and return the round-tripped entries."""
    output_dir = new_scratch_path(spark, "lookup")
    values = layers.compute_layer_values(_load_map_rates(spark, data_dir))
    lookup_json.write_lookup(
        layers.lookup(values, layers.build_layer_grid(values)), output_dir
    )
    return lookup_json.read_lookup(spark, output_dir)


def select_map_layer(
    spark: SparkSession,
    data_dir: str,
    measure: str | None = None,
    cause: str | None = None,
) -> DataFrame:
    """Return the entries of one layer, defaulting to the map's initial layer."""
    return layers.select_layer(_load_map_rates(spark, data_dir), measure, cause)


def list_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every selectable (measure, cause) pair with its sort position and fact and code counts."""
    return layers.list_layers(
        layers.compute_layer_values(_load_map_rates(spark, data_dir))
    )


def build_layer_legends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six legend bins for each layer."""
    return layers.build_legends(
        layers.compute_layer_values(_load_map_rates(spark, data_dir))
    )


def classify_location_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's rate and colour class per measure, cause, year, age and sex."""
    return layers.classify_locations(_load_map_rates(spark, data_dir))


def top_locations_per_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by rate per measure, cause, year, age and sex."""
    return layers.get_top_locations(Star.from_folder(spark, data_dir).only(metric=RATE))


def approx_layer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five rate quantiles per measure and cause, for use as robust colour breaks."""
    return layers.compute_quantile_breaks(
        Star.from_folder(spark, data_dir).only(metric=RATE)
    )


def audit_layer_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find map entries where multiple facts share the same (measure, cause, country code) key."""
    return layers.find_overwritten_entries(_load_map_rates(spark, data_dir))


def audit_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each country code has both a value and a shape on the map."""
    shapes = geometry.filter_readable(_load_shapes(spark, data_dir))
    return layers.compute_coverage(_load_map_rates(spark, data_dir), shapes)


def build_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shape the most common cluster among the locations with its country code."""
    star = Star.from_folder(spark, data_dir)
    shapes = geometry.filter_readable(_load_shapes(spark, data_dir))
    return clusters.cluster_map(shapes, star.assignments(), star.dimension("location"))
