"""Map layers: one per measure and cause, with one rate per country code.

The order of the steps matters. A layer's maximum is computed after its values are deduplicated
and rounded, and before shapes are joined, so a country without a shape still affects the scale.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.functions.colors import DEFAULT_SCALE, ColorScale, format_rate_tooltip
from starprofile.functions.rounding import round_hundredths
from starprofile.operators.groups import (
    cross_join_categories,
    top_per_group,
    with_category_totals,
    with_group_totals,
)
from starprofile.operators.joins import broadcast_if_small
from starprofile.operators.star import Star, get_last_loaded
from starprofile.runtime import collect_distinct_values, materialize, create_dataframe
from starprofile.schema import DALYS, DEATHS, RATE, STRATUM_COLUMNS

MAP_MEASURES = (DEATHS, DALYS)
LAYER_KEY = ("measure_name", "cause_name")


def filter_map_rates(star: Star, measures: Sequence[str] = MAP_MEASURES) -> Star:
    """Filter the star to the rates shown on the map."""
    return star.only(metric=RATE, measure=measures)


def compute_layer_values(star: Star) -> DataFrame:
    """Deduplicate a slice to one row per layer and country code, as input for the other operators.

    The last loaded fact supplies ``location_id``, ``location_name`` and the rounded ``val``.
    Locations without a code are grouped into a row with a null code, which is never rendered but
    keeps its layer selectable. The result is materialized, so the facts are scanned only once.
    """
    per_location_df = (
        star.facts()
        .groupBy("measure_id", "cause_id", "location_id")
        .agg(
            F.max("fact_id").alias("fact_id"),
            F.max_by("val", "fact_id").alias("val"),
            F.count("*").alias("n_facts"),
        )
    )
    per_country_df = (
        star.with_names(per_location_df, "measure", "cause", "location")
        .groupBy(*LAYER_KEY, "iso3_code")
        .agg(
            F.max_by("location_id", "fact_id").alias("location_id"),
            F.max_by("val", "fact_id").alias("val"),
            F.sum("n_facts").alias("n_facts"),
        )
    )
    # Join the name afterwards: aggregating a string column would force a sort-based aggregate.
    location_names = star.dimension("location").select("location_id", "location_name")
    layer_values = per_country_df.join(location_names, "location_id").withColumn(
        "val", round_hundredths(F.col("val"))
    )
    return materialize(layer_values, "layer-values")


def filter_layer_entries(layer_values: DataFrame) -> DataFrame:
    """Keep the layer values that have a country code, the join key for shapes."""
    return layer_values.filter("iso3_code IS NOT NULL")


def assign_color_classes(df: DataFrame, scale: ColorScale = DEFAULT_SCALE) -> DataFrame:
    """Add ``layer_max``, each ``val``'s ``share`` of it, and its ``class_idx`` and ``color``."""
    return _with_colors(
        with_group_totals(df, LAYER_KEY, F.max("val").alias("layer_max")), scale
    )


def _with_colors(df: DataFrame, scale: ColorScale) -> DataFrame:
    return (
        df.withColumn("share", F.try_divide("val", "layer_max"))
        .withColumn("class_idx", scale.class_of(F.col("share")))
        .withColumn("color", scale.color_of(F.col("class_idx")))
    )


def build_layer_grid(layer_values: DataFrame) -> DataFrame:
    """Build the cross product of selectable measures and causes, including pairs with no data.

    ``measure_pos`` and ``cause_pos`` are 1-based positions in each selector, in code point order.
    """
    distinct_layers = collect_distinct_values(
        layer_values.select(*LAYER_KEY).distinct(), "layers"
    )
    measures, causes = (
        sorted({layer[column] for layer in distinct_layers}) for column in LAYER_KEY
    )
    pairs = product(enumerate(measures, 1), enumerate(causes, 1))
    return create_dataframe(
        layer_values.sparkSession,
        ((*measure, *cause) for measure, cause in pairs),
        measure_pos="int",
        measure_name="string",
        cause_pos="int",
        cause_name="string",
    )


def list_selector_options(grid: DataFrame, dimension: str) -> DataFrame:
    """Return the sorted options of the ``measure`` or ``cause`` selector."""
    options_df = (
        grid.select(f"{dimension}_name", f"{dimension}_pos").coalesce(1).distinct()
    )
    return options_df.sortWithinPartitions(f"{dimension}_pos")


def list_layers(layer_values: DataFrame) -> DataFrame:
    """Return the selectable layers with their fact and country code counts."""
    counts_df = layer_values.groupBy(*LAYER_KEY).agg(
        F.sum("n_facts").alias("n_facts"), F.count("iso3_code").alias("n_codes")
    )
    return (
        build_layer_grid(layer_values)
        .join(counts_df, list(LAYER_KEY), "left")
        .fillna(0, ["n_facts", "n_codes"])
        .select(*LAYER_KEY, "measure_pos", "cause_pos", "n_facts", "n_codes")
    )


def select_layer(
    star: Star, measure: str | None = None, cause: str | None = None
) -> DataFrame:
    """Return one layer's entries. ``measure`` and ``cause`` default to their first option."""
    # A selector's options do not depend on the other selection, so defaults need unfiltered data.
    needs_default = measure is None or cause is None
    layer_values = compute_layer_values(
        star if needs_default else star.only(measure=measure, cause=cause)
    )
    selections = zip(LAYER_KEY, (measure, cause))
    selected_key_df = layer_values.agg(
        *(
            F.coalesce(F.lit(value), F.min(column)).alias(column)
            for column, value in selections
        )
    )
    layer_df = filter_layer_entries(layer_values).join(
        selected_key_df, list(LAYER_KEY), "left_semi"
    )
    return assign_color_classes(layer_df).select(
        "iso3_code", *LAYER_KEY, "location_name", "val", "layer_max"
    )


def lookup(layer_values: DataFrame, grid: DataFrame) -> DataFrame:
    """Return one row per grid layer, with ``entries`` mapping country codes to a name and value."""
    # The list is bounded: one entry per country code, regardless of location and fact counts.
    entry_lists_df = (
        filter_layer_entries(layer_values)
        .groupBy(*LAYER_KEY)
        .agg(
            F.expr(
                "collect_list((iso3_code, struct(location_name AS name, val))) AS listed"
            )
        )
    )
    return grid.join(entry_lists_df, list(LAYER_KEY), "left").selectExpr(
        *LAYER_KEY, "map_from_entries(sort_array(coalesce(listed, array()))) AS entries"
    )


def build_legends(
    layer_values: DataFrame, scale: ColorScale = DEFAULT_SCALE
) -> DataFrame:
    """Build the legend bins for every layer that has entries."""
    layer_max_df = (
        filter_layer_entries(layer_values)
        .groupBy(*LAYER_KEY)
        .agg(F.max("val").alias("layer_max"))
    )
    return layer_max_df.select(
        *LAYER_KEY, F.inline(scale.legend_bins(F.col("layer_max")))
    )


def assign_shape_colors(
    shapes: DataFrame,
    layer_values: DataFrame,
    grid: DataFrame,
    scale: ColorScale = DEFAULT_SCALE,
) -> DataFrame:
    """Assign a color and tooltip to every shape in every layer. Shapes with no value are gray."""
    join_keys = [*LAYER_KEY, "iso3_code"]
    tooltip = format_rate_tooltip(
        F.col("location_name"), F.col("measure_name"), F.col("val")
    )
    styles_df = assign_color_classes(
        filter_layer_entries(layer_values), scale=scale
    ).select(*join_keys, "val", "color", tooltip.alias("tooltip"))
    return (
        cross_join_categories(shapes.select("feature_id", "iso3_code"), grid)
        .join(broadcast_if_small(styles_df), join_keys, "left")
        .fillna({"color": scale.no_data})
        .select(*LAYER_KEY, "feature_id", "iso3_code", "val", "color", "tooltip")
    )


def _get_latest_location_rates(star: Star) -> DataFrame:
    """Return the last loaded value for each location, layer and stratum."""
    key_columns = (*LAYER_KEY, *STRATUM_COLUMNS, "location_id")
    rates_df = get_last_loaded(star.facts("measure", "cause"), key_columns, "val")
    return star.with_names(rates_df, "location").select(
        *key_columns, "location_name", "val"
    )


def classify_locations(star: Star, scale: ColorScale = DEFAULT_SCALE) -> DataFrame:
    """Assign color classes per location rather than per country, scaling each stratum separately."""
    rounded_df = _get_latest_location_rates(star).withColumn(
        "val", round_hundredths(F.col("val"))
    )
    layer_max = F.max("val").alias("layer_max")
    return _with_colors(
        with_category_totals(rounded_df, (*LAYER_KEY, *STRATUM_COLUMNS), layer_max),
        scale,
    )


def get_top_locations(star: Star, n: int = 10) -> DataFrame:
    """Return the ``n`` locations with the highest rate in each layer and stratum."""
    group_columns = (*LAYER_KEY, *STRATUM_COLUMNS)
    top_df = top_per_group(
        _get_latest_location_rates(star),
        group_columns,
        [F.desc("val"), "location_id"],
        n,
        "place",
    )
    return top_df.selectExpr(
        *group_columns, "place", "location_id", "location_name", "val AS rate"
    )


def compute_quantile_breaks(
    star: Star, percentiles: Sequence[int] = (16, 33, 50, 66, 83), accuracy: int = 1000
) -> DataFrame:
    """Compute color breaks that are robust to outliers, with a rank error under ``1 / accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        star.facts("measure", "cause")
        .groupBy(*LAYER_KEY)
        .agg(
            F.count("*").alias("n_facts"),
            F.percentile_approx("val", quantiles, accuracy).alias("break_value"),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select(*LAYER_KEY, "n_facts", F.inline(F.arrays_zip("pct", "break_value")))
        .select(*LAYER_KEY, "pct", "n_facts", "break_value")
    )


def find_overwritten_entries(star: Star) -> DataFrame:
    """Find layer entries with multiple facts, and report the fact that deduplication keeps."""
    per_location_year_df = (
        star.facts()
        .groupBy("measure_id", "cause_id", "location_id", "year")
        .agg(
            F.count("*").alias("n_facts"),
            F.max("fact_id").alias("fact_id"),
            F.max_by("val", "fact_id").alias("val"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
        )
    )
    return (
        filter_layer_entries(
            star.with_names(per_location_year_df, "measure", "cause", "location")
        )
        .groupBy(*LAYER_KEY, "iso3_code")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count_distinct("location_id").alias("n_locations"),
            F.count_distinct("year").alias("n_years"),
            F.max("fact_id").alias("kept_fact_id"),
            F.max_by("location_id", "fact_id").alias("kept_location_id"),
            F.max_by("val", "fact_id").alias("kept_val"),
            F.min("min_val").alias("min_val"),
            F.max("max_val").alias("max_val"),
        )
        .filter("n_facts > 1")
    )


def compute_coverage(star: Star, shapes: DataFrame) -> DataFrame:
    """Report whether each country code has values, shapes or both."""
    locations_with_facts = star.with_names(
        star.facts().select("location_id").distinct(), "location"
    )
    return (
        locations_with_facts.selectExpr("iso3_code", "true AS is_location")
        .union(shapes.selectExpr("iso3_code", "false"))
        .groupBy("iso3_code")
        .agg(
            F.expr("count_if(is_location) AS n_locations"),
            F.expr("count_if(NOT is_location) AS n_features"),
        )
        .filter("iso3_code IS NOT NULL")
        .selectExpr(
            "*",
            """CASE WHEN n_features = 0 THEN 'no_shape' WHEN n_locations = 0 THEN 'no_value'
                    ELSE 'drawn' END AS status""",
        )
    )
