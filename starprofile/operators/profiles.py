"""Cause profiles: one vector of rates per location, standardized for clustering."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.operators.groups import collect_category_array, pivot_to_array
from starprofile.operators.star import Star
from starprofile.runtime import (
    collect_distinct_values,
    run_concurrently,
    materialize,
    nested_literal,
)
from starprofile.schema import DALYS, RATE

log = logging.getLogger(__name__)

LOCATION_COLUMNS = ("location_id", "location_name", "iso3_code")

# Averaging equal values leaves floating-point noise, so a standard deviation this small relative
# to the mean is treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class ScalingParams:
    """The ordered causes of a profile, with each one's mean and population standard deviation."""

    causes: tuple[str, ...] = ()
    means: tuple[float, ...] = ()
    deviations: tuple[float, ...] = ()

    def as_array(self) -> Column:
        """Return an array with one ``(cause_name, cause_mean, cause_std)`` struct per cause."""
        fields = ("cause_name", "cause_mean", "cause_std")
        return nested_literal(
            [
                dict(zip(fields, row))
                for row in zip(self.causes, self.means, self.deviations)
            ],
            "array<struct<cause_name: string, cause_mean: double, cause_std: double>>",
        )

    def standardize(self, rates: Column | str) -> Column:
        """Convert an array of rates to z-scores. A cause with zero variance yields 0."""

        def z_score(rate: Column, cause_stats: Column) -> Column:
            return F.coalesce(
                F.try_divide(rate - cause_stats.cause_mean, cause_stats.cause_std),
                F.lit(0.0),
            )

        return F.zip_with(rates, self.as_array(), z_score)


@dataclass(frozen=True)
class Profiles:
    """Profiles of the locations that have a country code and a rate for every cause.

    ``points`` has ``location_id``, ``location_name`` and the arrays ``rates`` and ``features``
    (their z-scores). ``n_incomplete`` counts locations that have a country code but lack a cause.
    """

    points: DataFrame
    scaling: ScalingParams
    n_kept: int
    n_incomplete: int

    def by_cause(self) -> DataFrame:
        """Return one row per location and cause, with its rate, scaling parameters and z-score."""
        zipped = F.arrays_zip(
            self.scaling.as_array().alias("cause"), "rates", "features"
        )
        return self.points.select("location_id", F.inline(zipped)).selectExpr(
            "location_id",
            "cause.cause_name",
            "rates AS rate",
            "cause.cause_mean",
            "cause.cause_std",
            "features AS z",
        )


def pivot_rates(
    df: DataFrame, index_columns: Sequence[str], causes: Sequence[str]
) -> DataFrame:
    """Pivot to a ``rates`` array per index key: the mean ``val`` of each cause, null if missing."""
    pivoted_df = pivot_to_array(df, index_columns, "cause_name", causes, "avg(val)")
    return pivoted_df.withColumnRenamed("values", "rates")


def filter_complete_profiles(pivoted_df: DataFrame) -> DataFrame:
    return pivoted_df.filter("forall(rates, rate -> rate IS NOT NULL)")


def build_cause_matrix(star: Star, measure: str = DALYS) -> tuple[DataFrame, list[str]]:
    """Return ``rates`` for each location with a country code, and the sorted causes with data.

    Rates are averaged over all years, ages, sexes and duplicates in the slice.
    """
    pivoted_df, causes = _pivot_coded_location_rates(star.only(measure=measure))
    matrix_df, causes, _ = _drop_unused_causes(pivoted_df, causes)
    return matrix_df, causes


def build_profiles(star: Star, measure: str = DALYS) -> Profiles:
    """Standardize the complete rows of :func:`build_cause_matrix`, scanning the facts once."""
    return _standardize_profiles(
        *_pivot_coded_location_rates(star.only(measure=measure))
    )


def build_profiles_by_measure(star: Star) -> dict[str, Profiles]:
    """Build profiles for every measure, each with its own causes, in one pass over the facts."""
    pivoted_df, causes = _pivot_coded_location_rates(star, "measure")
    return run_concurrently(
        pivoted_df.sparkSession,
        {
            measure: partial(
                _standardize_profiles,
                pivoted_df.filter(F.col("measure_name") == measure),
                causes,
            )
            for measure in star.member_names("measure")
        },
    )


def _pivot_coded_location_rates(
    star: Star, *group_dimensions: str
) -> tuple[DataFrame, list[str]]:
    """Pivot rates over all known causes, grouped by location and ``group_dimensions``."""
    causes = star.member_names("cause")
    name_columns = [f"{dimension}_name" for dimension in group_dimensions]
    facts = star.only(metric=RATE).facts("cause", *group_dimensions)
    pivoted_df = star.with_names(
        pivot_rates(facts, ["location_id", *name_columns], causes), "location"
    )
    coded_locations = pivoted_df.filter("iso3_code IS NOT NULL").select(
        *LOCATION_COLUMNS, *name_columns, "rates"
    )
    return materialize(coded_locations, "cause-rates"), causes


def _drop_unused_causes(
    pivoted_df: DataFrame, causes: Sequence[str]
) -> tuple[DataFrame, list[str], int]:
    """Drop all-null causes, returning the DataFrame, the remaining causes and the row count."""
    cause_counts = collect_distinct_values(
        pivoted_df.select(F.posexplode("rates"))
        .groupBy("pos")
        .agg(F.count("col").alias("n_rates"), F.count("*").alias("n_rows")),
        "causes",
    )
    used_positions = sorted(row.pos for row in cause_counts if row.n_rates)
    rates_expr = f"CAST(array({', '.join(f'rates[{pos}]' for pos in used_positions)}) AS array<double>)"
    n_rows = cause_counts[0].n_rows if cause_counts else 0
    return (
        pivoted_df.withColumn("rates", F.expr(rates_expr)),
        [causes[pos] for pos in used_positions],
        n_rows,
    )


def _standardize_profiles(pivoted_df: DataFrame, causes: Sequence[str]) -> Profiles:
    matrix_df, causes, n_rows = _drop_unused_causes(pivoted_df, causes)
    complete_df = filter_complete_profiles(matrix_df)
    cause_stats = collect_distinct_values(
        complete_df.select(F.posexplode("rates"))
        .groupBy("pos")
        .agg(
            F.avg("col").alias("mean"),
            F.stddev_pop("col").alias("std"),
            F.count("*").alias("n"),
        ),
        "causes",
    )
    cause_stats.sort(key=lambda row: row.pos)
    scaling = ScalingParams(
        tuple(causes[row.pos] for row in cause_stats),
        tuple(row.mean for row in cause_stats),
        tuple(
            row.std if row.std > _ZERO_VARIANCE_TOLERANCE * abs(row.mean) else 0.0
            for row in cause_stats
        ),
    )
    points = complete_df.select(
        "location_id",
        "location_name",
        "rates",
        scaling.standardize("rates").alias("features"),
    )
    n_kept = cause_stats[0].n if cause_stats else 0
    log.info("kept %d locations, dropped %d that lack a cause", n_kept, n_rows - n_kept)
    return Profiles(points, scaling, n_kept, n_rows - n_kept)


def to_wide_table(matrix_df: DataFrame, causes: Sequence[str]) -> DataFrame:
    """Expand ``rates`` into one column per cause, named like ``c3_road_injuries``."""
    slugs = (re.sub(r"[^a-z0-9]+", "_", cause.lower()).strip("_") for cause in causes)
    rate_exprs = (
        f"rates[{pos}] AS c{pos + 1}_{slug}" for pos, slug in enumerate(slugs)
    )
    return matrix_df.selectExpr(*LOCATION_COLUMNS, *rate_exprs)


def unpivot_wide_table(wide_df: DataFrame, causes: Sequence[str]) -> DataFrame:
    """Unpivot :func:`to_wide_table` output to one row per location and cause, keeping nulls."""
    rates_expr = f"CAST(array({', '.join(wide_df.drop(*LOCATION_COLUMNS).columns)}) AS array<double>)"
    return (
        wide_df.selectExpr(
            *LOCATION_COLUMNS, f"posexplode({rates_expr}) AS (pos, rate)"
        )
        .withColumn(
            "cause_name", F.get(nested_literal(list(causes), "array<string>"), "pos")
        )
        .selectExpr(
            "location_id",
            "cause_name",
            *LOCATION_COLUMNS[1:],
            "pos + 1 AS cause_pos",
            "rate",
        )
    )


def explain_dropped_locations(star: Star, measure: str = DALYS) -> DataFrame:
    """Report whether each location gets a profile and which causes it is missing."""
    present_causes_df = (
        star.only(metric=RATE, measure=measure)
        .facts("cause")
        .groupBy("location_id")
        .agg(F.collect_set("cause_name").alias("present"))
    )
    location_codes = star.dimension("location").select("location_id", "iso3_code")
    locations = materialize(
        location_codes.join(present_causes_df, "location_id", "left"), "present-causes"
    )
    coded_locations = locations.filter("iso3_code IS NOT NULL")
    required_causes = collect_category_array(
        coded_locations.select(F.explode("present").alias("cause")).distinct()
    ).cause
    missing_causes = F.array_except(required_causes, F.coalesce("present", F.array()))
    return locations.withColumn("missing", missing_causes).selectExpr(
        "location_id",
        """CASE WHEN present IS NULL THEN 'no_facts' WHEN iso3_code IS NULL THEN 'no_code'
                WHEN size(missing) > 0 THEN 'incomplete' ELSE 'kept' END AS status""",
        "size(missing) AS n_missing",
        "array_join(missing, '; ') AS missing_causes",
    )
