"""Aggregations for the dashboard's overview, cluster and country pages.

Filter the :class:`~starprofile.operators.star.Star` to restrict causes, measures or years.
Totals never mix measures or strata, and rates are never summed across locations.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starprofile.operators.groups import pivot_to_array, with_category_totals
from starprofile.operators.star import Star, get_last_loaded
from starprofile.runtime import nested_literal
from starprofile.schema import DALYS, NUMBER, RATE, STRATUM_COLUMNS

PEOPLE_PER_RATE = 100_000
_TOTAL_GROUP_COLUMNS = ("measure_name", *STRATUM_COLUMNS)


def kpi_totals(star: Star) -> DataFrame:
    """Return the total and the distinct location and cause counts per measure and stratum."""
    # Two distinct counts in one aggregation would expand every fact into three rows. Instead,
    # count each location under its first cause only, then count the causes.
    return (
        star.only(metric=NUMBER)
        .facts("measure", "cause")
        .groupBy("location_id", *_TOTAL_GROUP_COLUMNS)
        .agg(F.sum("val").alias("total"), F.collect_set("cause_id").alias("causes"))
        .selectExpr("*", "posexplode(sort_array(causes)) AS (nth, cause_id)")
        .groupBy(*_TOTAL_GROUP_COLUMNS, "cause_id")
        .agg(
            F.expr("sum(IF(nth = 0, total, 0)) AS total"),
            F.expr("count_if(nth = 0) AS n_first"),
        )
        .groupBy(*_TOTAL_GROUP_COLUMNS)
        .agg(
            F.sum("total").alias("total"),
            F.sum("n_first").alias("n_locations"),
            F.count("*").alias("n_causes"),
        )
    )


def rank_causes(star: Star) -> DataFrame:
    """Rank causes by total number within each measure and stratum; ties share a rank."""
    totals = (
        star.only(metric=NUMBER)
        .facts("measure", "cause")
        .groupBy(*_TOTAL_GROUP_COLUMNS, "cause_name")
        .agg(F.sum("val").alias("total"))
    )
    group_window = Window.partitionBy(*_TOTAL_GROUP_COLUMNS)
    return totals.select(
        "*",
        F.rank().over(group_window.orderBy(F.desc("total"))).alias("cause_rank"),
        F.try_divide("total", F.sum("total").over(group_window)).alias("share"),
    )


def location_totals(star: Star) -> DataFrame:
    """Sum values across causes for each location, measure, metric and stratum."""
    key = ("location_id", "measure_name", "metric_name", *STRATUM_COLUMNS)
    totals = (
        star.facts("measure", "metric", "cause").groupBy(*key)
        # Cause cardinality is low, so use collect_set to avoid a distinct count's second shuffle.
        .agg(
            F.sum("val").alias("total"),
            F.expr("bigint(size(collect_set(cause_id))) AS n_causes"),
        )
    )
    return star.with_names(totals, "location").select(
        *key, "location_name", "iso3_code", "total", "n_causes"
    )


def cluster_lookup(star: Star) -> DataFrame:
    """Return every location with its cluster, or null if it is unassigned."""
    return star.dimension("location").join(star.assignments(), "location_id", "left")


def cluster_cause_matrix(star: Star) -> DataFrame:
    """Compute the mean rate per measure, cluster and cause, weighting locations equally."""
    facts = star.only(metric=RATE).facts("measure", "cause")
    rates = _compute_mean_rates(facts, "measure_name", "cause_name", "location_id")
    return (
        rates.join(star.assignments(), "location_id")
        .groupBy("measure_name", "cluster_id", "cause_name")
        .agg(F.avg("rate").alias("mean_rate"), F.count("*").alias("n_locations"))
    )


def compare_to_global(
    star: Star, measure: str = DALYS, locations: Collection[str] | None = None
) -> DataFrame:
    """Compare each location's rate per cause and stratum to the unweighted global mean.

    ``locations`` filters the output by name. The mean is computed before that filter is applied.
    """
    comparison = _compare_to_average(_compute_cause_rates(star, measure), "global_rate")
    if locations is None:
        return comparison
    return comparison.filter(F.col("location_name").isin(*locations))


def compare_to_cluster(star: Star, measure: str = DALYS) -> DataFrame:
    """Compare each clustered location's rates to the unweighted mean of its cluster."""
    rates = _compute_cause_rates(star, measure).join(star.assignments(), "location_id")
    return _compare_to_average(rates, "cluster_rate", "cluster_id")


def _compute_mean_rates(facts: DataFrame, *key: str) -> DataFrame:
    """Compute the mean ``rate`` per key from raw facts or ``Star.summed`` aggregates."""
    n_facts = F.sum("n_facts") if "n_facts" in facts.columns else F.count("val")
    return facts.groupBy(*key).agg(F.try_divide(F.sum("val"), n_facts).alias("rate"))


def _compute_cause_rates(star: Star, measure: str) -> DataFrame:
    key = ("location_id", "cause_name", *STRATUM_COLUMNS)
    facts = star.only(metric=RATE, measure=measure).facts("cause")
    rates = _compute_mean_rates(facts, *key)
    return star.with_names(rates, "location").select(*key, "location_name", "rate")


def _compare_to_average(
    rates: DataFrame, avg_column: str, *group_columns: str
) -> DataFrame:
    aggs = (F.avg("rate").alias(avg_column), F.count("*").alias("n_locations"))
    comparison = with_category_totals(
        rates, ("cause_name", *STRATUM_COLUMNS, *group_columns), *aggs
    )
    ratio = F.try_divide("rate", avg_column).alias("ratio")
    return comparison.select(*rates.columns, avg_column, "n_locations", ratio)


def weighted_rates(star: Star, per: str | None = None) -> DataFrame:
    """Compute population-weighted rates, deriving population from numbers and their rates.

    Results are global, or grouped by the location column ``per``, such as ``iso3_code``.
    """
    group_columns = ("cause_id", "measure_id", *STRATUM_COLUMNS)
    number_rate_pairs = (
        star.only(metric=(NUMBER, RATE))
        .facts("metric")
        .groupBy("location_id", *group_columns)
        .agg(
            F.expr(
                f"max_by(val, IF(metric_name = '{NUMBER}', fact_id, NULL)) AS number"
            ),
            F.expr(f"max_by(val, IF(metric_name = '{RATE}', fact_id, NULL)) AS rate"),
        )
        .filter("number IS NOT NULL AND rate IS NOT NULL")
    )
    # Each window partition holds at most one row per cause and measure.
    location_window = Window.partitionBy("location_id", *STRATUM_COLUMNS)
    weighted = (
        number_rate_pairs.withColumn("numbers", F.sum("number").over(location_window))
        .withColumn("rates", F.sum("rate").over(location_window))
        .filter("numbers > 0 AND rates > 0")
        .withColumn("people", F.expr(f"{PEOPLE_PER_RATE} * numbers / rates"))
    )
    if per is not None:
        weighted = star.with_names(weighted, "location").dropna(subset=per)
        group_columns = (per, *group_columns)
    return weighted.groupBy(*group_columns).agg(
        F.count("*").alias("n_locations"),
        F.sum("people").alias("population"),
        F.expr("try_divide(sum(people * rate), sum(people)) AS weighted_rate"),
        F.avg("rate").alias("plain_rate"),
    )


def region_cause_cube(star: Star) -> DataFrame:
    """Sum numbers by region and cause, including subtotals for each and the grand total."""
    # Pre-aggregate causes per location so that counting locations needs no distinct count.
    location_key = (*_TOTAL_GROUP_COLUMNS, "location_id")
    per_location = (
        star.only(metric=NUMBER)
        .facts("measure", "cause")
        .groupingSets(
            [(*location_key, "cause_name"), location_key], *location_key, "cause_name"
        )
        .agg(F.sum("val").alias("total"))
    )
    cause_key = (*_TOTAL_GROUP_COLUMNS, "cause_name")
    cube = (
        star.with_names(per_location, "location")
        .fillna({"region": "(none)"})
        .groupingSets([(*cause_key, "region"), cause_key], *cause_key, "region")
        .agg(F.sum("total").alias("total"), F.count("*").alias("n_locations"))
    )
    return cube.selectExpr(
        *_TOTAL_GROUP_COLUMNS,
        """CASE WHEN region IS NULL AND cause_name IS NULL THEN 'all'
                WHEN region IS NULL THEN 'cause'
                WHEN cause_name IS NULL THEN 'region'
                ELSE 'region_cause' END AS level""",
        "coalesce(region, '(all)') AS region",
        "coalesce(cause_name, '(all)') AS cause_name",
        "total",
        "n_locations",
    )


def leading_causes(star: Star) -> DataFrame:
    """Return each location's top cause by number, its share and the runner-up."""
    key = ("location_id", *_TOTAL_GROUP_COLUMNS)
    number_facts = star.only(metric=NUMBER).facts("measure", "cause")
    cause_names = star.member_names("cause")
    # Cause names are sorted, so the array position breaks ties by name.
    ranking_expr = """sort_array(filter(
        transform(values, (val, pos) -> (-val AS negated, pos AS pos, val AS val)),
        cause -> cause.val IS NOT NULL))"""
    return (
        pivot_to_array(
            number_facts, key, "cause_name", cause_names, "max_by(val, fact_id)"
        )
        .withColumns(
            {
                "ranking": F.expr(ranking_expr),
                "names": nested_literal(cause_names, "array<string>"),
            }
        )
        .selectExpr(
            *key,
            "names[ranking[0].pos] AS cause_name",
            "ranking[0].val AS val",
            "names[get(ranking, 1).pos] AS runner_up",
            "try_divide(ranking[0].val, aggregate(ranking.val, 0D, (sum, x) -> sum + x)) AS share",
        )
    )


def rate_changes(star: Star) -> DataFrame:
    """Compute the change in each rate since the previous year with data."""
    key = ("location_id", "cause_id", "measure_id", *STRATUM_COLUMNS)
    rates = get_last_loaded(star.only(metric=RATE).facts(), key, "val")
    # Rates are already deduplicated, so each window partition holds one row per year.
    series_window = Window.partitionBy(
        *(column for column in key if column != "year")
    ).orderBy("year")
    return (
        rates.select(
            *key,
            F.col("val").alias("rate"),
            F.lag("year").over(series_window).alias("previous_year"),
            F.lag("val").over(series_window).alias("previous_rate"),
        )
        .filter("previous_year IS NOT NULL")
        .selectExpr(
            "*",
            "(rate - previous_rate) / (CAST(year AS INT) - previous_year) AS change_per_year",
            "try_divide(rate, previous_rate) AS ratio",
        )
    )
