"""Build the tables and JSON files for the choropleth map."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starprofile.functions.colors import DEFAULT_SCALE, ColorScale
from starprofile.operators import geometry, layers
from starprofile.operators.star import Star
from starprofile.runtime import run_concurrently, repartition_small_scan
from starprofile.sources.geojson import parse_features, write_feature_collections
from starprofile.sources.lookup_json import write_lookup
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Output tables.
SHAPES_TABLE = "map_shapes"
ENTRIES_TABLE = "map_entries"
STYLES_TABLE = "map_styles"
# JSON output directories. Resolve their paths with ``Warehouse.current_folder``.
GEOJSON_OUTPUT = "map_geojson"
LOOKUP_OUTPUT = "map_lookup"
LEGENDS_OUTPUT = "map_legends"
MEASURES_OUTPUT = "map_measures"
CAUSES_OUTPUT = "map_causes"


def store_shapes(
    warehouse: Warehouse,
    features: DataFrame,
    tolerance: float = geometry.DEFAULT_TOLERANCE,
) -> DataFrame:
    """Parse and simplify the readable features into ``map_shapes``, and return that table."""
    shapes = geometry.filter_readable(parse_features(repartition_small_scan(features)))
    n_shapes = warehouse.replace(SHAPES_TABLE, geometry.simplify(shapes, tolerance))
    log.info("stored %d shapes", n_shapes)
    return warehouse.table(SHAPES_TABLE)


def build_map(
    warehouse: Warehouse,
    star: Star,
    features: DataFrame,
    measures: Sequence[str] = layers.MAP_MEASURES,
    tolerance: float = geometry.DEFAULT_TOLERANCE,
    scale: ColorScale = DEFAULT_SCALE,
) -> DataFrame:
    """Write the map's shapes, lookup, legends and selector options, and return ``map_styles``.

    That table has the colour and tooltip of every shape in every layer. Facts and features are
    each read once; all outputs derive from the stored shapes and the aggregated layer values.
    """
    shapes, layer_values = run_concurrently(
        warehouse.spark,
        {
            "shapes": partial(store_shapes, warehouse, features, tolerance),
            "values": partial(
                layers.compute_layer_values, layers.filter_map_rates(star, measures)
            ),
        },
    ).values()

    grid = layers.build_layer_grid(layer_values)
    file_writers = {
        GEOJSON_OUTPUT: partial(write_feature_collections, shapes),
        LOOKUP_OUTPUT: partial(write_lookup, layers.lookup(layer_values, grid)),
        LEGENDS_OUTPUT: layers.build_legends(layer_values, scale).write.json,
        MEASURES_OUTPUT: layers.list_selector_options(grid, "measure").write.json,
        CAUSES_OUTPUT: layers.list_selector_options(grid, "cause").write.json,
    }
    tables = {
        ENTRIES_TABLE: layers.filter_layer_entries(layer_values),
        STYLES_TABLE: layers.assign_shape_colors(shapes, layer_values, grid, scale),
    }
    writes = {
        name: partial(write, warehouse.next_folder(name))
        for name, write in file_writers.items()
    }
    writes |= {
        name: partial(warehouse.replace, name, df) for name, df in tables.items()
    }
    log.info(
        "wrote the map with %d entries",
        run_concurrently(warehouse.spark, writes)[ENTRIES_TABLE],
    )
    return warehouse.table(STYLES_TABLE)
