"""Dashboard report queries over the full star schema, with optional filters such as ``cause=``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starprofile.operators import reports
from starprofile.operators.star import MemberFilter, Star
from starprofile.plans.dashboard import refresh_dashboard
from starprofile.sources.warehouse import Warehouse

# The column summed to compute each dashboard table's control total.
CONTROL_COLUMNS = {
    "kpi_totals": "total",
    "rank_causes": "total",
    "location_totals": "total",
    "cluster_cause_matrix": "mean_rate",
    "compare_to_global_average": "rate",
}


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six dashboard tables and return the row count and control total of each."""
    warehouse = Warehouse.temporary(spark)
    summaries = (
        warehouse.table(name).selectExpr(
            f"'{name}' AS table_name",
            "count(1) AS n_rows",
            f"sum(double({CONTROL_COLUMNS.get(name, 'NULL')})) AS value_sum",
        )
        for name in refresh_dashboard(warehouse, Star.from_folder(spark, data_dir))
    )
    return reduce(DataFrame.union, summaries)


def kpi_totals(
    spark: SparkSession, data_dir: str, **filters: MemberFilter
) -> DataFrame:
    """Return KPI totals by measure, year, age and sex."""
    return reports.kpi_totals(Star.from_folder(spark, data_dir).only(**filters))


def rank_causes(
    spark: SparkSession, data_dir: str, **filters: MemberFilter
) -> DataFrame:
    """Rank causes by their total for the ``Number`` metric."""
    return reports.rank_causes(Star.from_folder(spark, data_dir).only(**filters))


def location_totals(
    spark: SparkSession, data_dir: str, **filters: MemberFilter
) -> DataFrame:
    """Return each location's totals across causes."""
    return reports.location_totals(Star.from_folder(spark, data_dir).only(**filters))


def cluster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every location with its country code and stored cluster assignment."""
    return reports.cluster_lookup(Star.from_folder(spark, data_dir))


def cluster_cause_matrix(
    spark: SparkSession, data_dir: str, **filters: MemberFilter
) -> DataFrame:
    """Return the mean rate by measure, cluster and cause."""
    return reports.cluster_cause_matrix(
        Star.from_folder(spark, data_dir).only(**filters)
    )


def compare_to_global_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's DALY rates with the average across all locations."""
    return reports.compare_to_global(Star.from_folder(spark, data_dir))


def compare_to_cluster_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's DALY rates with the average of its assigned cluster."""
    return reports.compare_to_cluster(Star.from_folder(spark, data_dir))


def weighted_global_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population-weighted global rates alongside the unweighted average."""
    return reports.weighted_rates(Star.from_folder(spark, data_dir))


def weighted_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population-weighted country rates; the map uses only the last loaded location."""
    return reports.weighted_rates(Star.from_folder(spark, data_dir), per="iso3_code")


def region_cause_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by region and cause, including all subtotals."""
    return reports.region_cause_cube(Star.from_folder(spark, data_dir))


def leading_cause_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's leading cause and its share of the total."""
    return reports.leading_causes(Star.from_folder(spark, data_dir))


def rate_change_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each rate since the previous available year."""
    return reports.rate_changes(Star.from_folder(spark, data_dir))
