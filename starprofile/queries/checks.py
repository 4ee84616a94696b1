"""Read-only data quality checks for export records and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starprofile.operators import audits, integrity, records
from starprofile.operators.star import Star, preview_facts, count_table_rows
from starprofile.schema import ESTIMATE, EXPORT_ROWS, FACTS, ID_COLUMNS
from starprofile.sources.tables import read_table


def verify_star_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten facts with their dimension names, to spot-check a load."""
    return preview_facts(Star.from_folder(spark, data_dir))


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's row count and the number of rows that no fact references."""
    return count_table_rows(Star.from_folder(spark, data_dir))


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each key and column constraint in the eight stored tables."""
    return integrity.audit_star(Star.from_folder(spark, data_dir))


def extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all six dimensions' members from the export records, flagging name conflicts."""
    return records.extract_members(read_table(spark, data_dir, EXPORT_ROWS))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported ids that are null, ambiguous or already in their dimension table."""
    records_df = read_table(spark, data_dir, EXPORT_ROWS)
    return records.find_member_key_conflicts(
        records_df, Star.from_folder(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the export records that have no matching dimension row."""
    records_df = read_table(spark, data_dir, EXPORT_ROWS).select(
        "record_id", "export_id", *ID_COLUMNS
    )
    star = Star.from_folder(spark, data_dir)
    return integrity.find_orphan_keys(
        records.deduplicate_records(records_df), star, "record_id", "export_id"
    )


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records' violations of the star schema's column constraints."""
    records_df = read_table(spark, data_dir, EXPORT_ROWS)
    violations = integrity.find_column_violations(
        records_df, ESTIMATE, ("record_id", "export_id")
    )
    return violations.select(
        "record_id", "column_name", "violation", "export_id"
    ).distinct()


def diff_export_against_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates that merging the export would insert, update or leave unchanged."""
    records_df, facts = (
        read_table(spark, data_dir, table) for table in (EXPORT_ROWS, FACTS)
    )
    return records.diff_against_facts(records_df, facts)


def approx_export_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of locations and cells (grain keys) per delivery."""
    return records.estimate_cardinalities(read_table(spark, data_dir, EXPORT_ROWS))


def find_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells (grain keys) that appear more than once in the fact table."""
    return audits.find_duplicate_cells(read_table(spark, data_dir, FACTS))


def check_grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause, measure and metric combinations missing for each location."""
    return audits.find_missing_cells(read_table(spark, data_dir, FACTS))


def check_uncertainty_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose value falls outside their uncertainty interval."""
    return audits.find_bound_violations(read_table(spark, data_dir, FACTS))


def check_dalys_add_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DALYs that differ from the sum of years lived with disability and years of life lost."""
    return audits.find_daly_mismatches(Star.from_folder(spark, data_dir))
