"""Colour classes, legend bins and tooltips for choropleth maps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starprofile.functions.rounding import format_decimal, round_half_ceiling


@dataclass(frozen=True)
class ColorScale:
    """Colour scale that bins each value by its ratio to the layer maximum."""

    # Class breaks as ratios of the maximum, one colour per class, and the colour for missing data.
    breaks: tuple[float, ...] = (0.16, 0.33, 0.5, 0.66, 0.83)
    palette: tuple[str, ...] = (
        "#ffffb2",
        "#fed976",
        "#feb24c",
        "#fd8d3c",
        "#f03b20",
        "#bd0026",
    )
    no_data: str = "#d3d3d3"

    def __post_init__(self) -> None:
        if len(self.palette) != len(self.breaks) + 1 or list(self.breaks) != sorted(
            self.breaks
        ):
            raise ValueError(
                "a scale needs ascending breaks and one more colour than breaks"
            )

    def class_of(self, ratio: Column) -> Column:
        """Return the class index: the number of breaks strictly below ``ratio``, or 0 for null."""
        exceeded_flags = [(ratio > threshold).cast("int") for threshold in self.breaks]
        return F.coalesce(sum(exceeded_flags, F.lit(0)), F.lit(0))

    def color_of(self, class_idx: Column) -> Column:
        return F.get(F.lit(list(self.palette)), class_idx)

    def legend_bins(self, layer_max: Column) -> Column:
        """Return an array of structs with each bin's index, integer bounds, colour and label."""
        lower_ratios = F.lit([0.0, *self.breaks])
        bounds = F.transform(
            lower_ratios, lambda ratio: round_half_ceiling(ratio * layer_max)
        )

        def build_bin(lower: Column, bin_no: Column) -> Column:
            upper = F.get(bounds, bin_no + 1)
            label_suffix = F.coalesce(
                F.concat(F.lit("–"), upper.cast("string")), F.lit("+")
            )
            return F.struct(
                bin_no.alias("bin_no"),
                lower.alias("lower_bound"),
                upper.alias("upper_bound"),
                self.color_of(bin_no).alias("color"),
                F.concat(lower.cast("string"), label_suffix).alias("label"),
            )

        return F.transform(bounds, build_bin)


DEFAULT_SCALE = ColorScale()


def format_rate_tooltip(location: Column, measure: Column, value: Column) -> Column:
    """Format the tooltip for a map shape. Names are not HTML-escaped."""
    return F.format_string(
        "<b>%s</b><br>%s rate per 100k: %s", location, measure, format_decimal(value)
    )
