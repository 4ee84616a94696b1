"""Queries that resolve location names to ISO3 country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.operators import resolve
from starprofile.plans import enrich
from starprofile.schema import EXPORT_ROWS, FACTS, GAZETTEER, DIM_LOCATION
from starprofile.sources.tables import read_table
from starprofile.sources.warehouse import create_temp_warehouse


def enrich_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a copy of ``dim_location`` and return it with resolved codes and a published flag."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_LOCATION)
    result = enrich.enrich_codes(warehouse, read_table(spark, data_dir, GAZETTEER))
    return (
        warehouse.table(DIM_LOCATION.name)
        .join(result.resolved.drop("location_name"), "location_id")
        .withColumn("published", F.lit(result.published))
    )


def apply_code_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the overrides to a copy of ``dim_location`` and return it with the previous codes."""
    warehouse = create_temp_warehouse(spark, data_dir, DIM_LOCATION)
    original_locations = read_table(spark, data_dir, DIM_LOCATION)
    enrich.apply_overrides(warehouse, read_table(spark, data_dir, GAZETTEER))
    return (
        warehouse.table(DIM_LOCATION.name)
        .join(
            original_locations.selectExpr("location_id", "iso3_code AS previous_code"),
            "location_id",
        )
        .selectExpr("*", "iso3_code IS DISTINCT FROM previous_code AS changed")
    )


def audit_stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with a missing or mismatched code, or an unmatched name that blocks enrichment."""
    locations, gazetteer = (
        read_table(spark, data_dir, table) for table in (DIM_LOCATION, GAZETTEER)
    )
    return resolve.find_code_changes(locations, gazetteer)


def match_export_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and match type for each distinct location name in the export records."""
    export_rows, gazetteer = (
        read_table(spark, data_dir, table) for table in (EXPORT_ROWS, GAZETTEER)
    )
    return resolve.match_names(export_rows, gazetteer)


def list_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored names that need an override, with their location and fact counts."""
    tables = (
        read_table(spark, data_dir, table) for table in (DIM_LOCATION, FACTS, GAZETTEER)
    )
    return resolve.summarize_unmatched_impact(*tables)


def suggest_name_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three codes for each unmatched name by fuzzy matching against aliases."""
    locations, gazetteer = (
        read_table(spark, data_dir, table) for table in (DIM_LOCATION, GAZETTEER)
    )
    return resolve.suggest_overrides(
        resolve.find_unmatched_names(locations, gazetteer), gazetteer
    )
