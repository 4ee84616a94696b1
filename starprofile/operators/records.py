"""Validation, dimension member extraction and revision handling for flat export records.

Rows with the same ``record_id`` are duplicates. A cell is one combination of ``GRAIN_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.operators.groups import first_per_key, last_per_key, with_group_totals
from starprofile.operators.integrity import satisfies_constraints, rejection_reason
from starprofile.operators.joins import skew_aware_join, prefilter_by_keys
from starprofile.operators.star import Star, get_last_loaded, get_dimension_ids
from starprofile.runtime import materialize, materialize_and_count
from starprofile.schema import (
    GRAIN_COLUMNS,
    DIMENSIONS,
    ESTIMATE,
    ID_COLUMNS,
    DIM_LOCATION,
    NAME_COLUMNS,
    VALUE_COLUMNS,
)

# Among records with the same key, the one that sorts last by these columns is the latest.
RELEASE_ORDER = ("released_at", "record_id")


def deduplicate_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["record_id"])


def is_valid() -> Column:
    """Return the validity predicate: no nulls, finite numbers, and year and names within limits."""
    return satisfies_constraints(ESTIMATE)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep the valid records and cast ``year`` to its storage type."""
    return records.filter(is_valid()).withColumn(
        "year", F.expr("try_cast(year AS SMALLINT)")
    )


def add_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why each record is rejected, null if it is valid."""
    return records.withColumn("reason", rejection_reason(ESTIMATE))


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the deduplicated invalid records in the quarantine schema."""
    invalid_df = add_rejection_reason(deduplicate_records(records.filter(~is_valid())))
    return invalid_df.select("record_id", "export_id", "reason", *ESTIMATE.columns)


def get_latest_per_cell(records: DataFrame) -> DataFrame:
    """Return the most recently released valid record for each cell."""
    valid_df = filter_valid_records(records).select(
        *GRAIN_COLUMNS, "record_id", "released_at", *VALUE_COLUMNS
    )
    return last_per_key(valid_df, GRAIN_COLUMNS, RELEASE_ORDER)


def count_name_variants(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count records per ``group_columns``, ``dimension``, ``member_id`` and ``member_name``."""
    stack_args = ", ".join(
        f"'{dimension}', {dimension}_id, {dimension}_name" for dimension in DIMENSIONS
    )
    unpivoted_df = records.selectExpr(
        *group_columns,
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, member_id, member_name)",
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("n_records")
    )


def select_dimension_columns(records: DataFrame) -> DataFrame:
    """Select ``record_id`` and the dimension columns, dropping duplicate rows."""
    return records.select("record_id", *ID_COLUMNS, *NAME_COLUMNS).distinct()


def extract_members(records: DataFrame) -> DataFrame:
    """Every distinct id and name of each dimension, flagging ids that have several names."""
    name_counts = count_name_variants(select_dimension_columns(records)).dropna()
    totals_df = with_group_totals(
        name_counts, ["dimension", "member_id"], F.sum("n_records").alias("total")
    )
    return totals_df.selectExpr(
        *name_counts.columns, "n_records < total AS conflicting"
    )


def get_canonical_names(records: DataFrame) -> DataFrame:
    """Return each member's most frequent name, breaking ties lexicographically."""
    name_counts = count_name_variants(records).selectExpr("*", "-n_records AS rarity")
    canonical_df = first_per_key(
        name_counts, ["dimension", "member_id"], ["rarity", "member_name"]
    )
    return canonical_df.select("dimension", "member_id", "member_name")


def find_member_key_conflicts(records: DataFrame, star: Star) -> DataFrame:
    """Find the ids that would violate a primary key if the records' members were appended as is."""
    member_key = ["dimension", "member_id"]
    violations_expr = """array(IF(member_id IS NULL, 'null_key', NULL),
                          IF(member_id IS NOT NULL AND n_names > 1, 'several_names', NULL),
                          IF(stored, 'already_stored', NULL))"""
    return (
        count_name_variants(select_dimension_columns(records))
        .groupBy(*member_key)
        .agg(
            F.count("member_name").alias("n_names"),
            F.sum("n_records").alias("n_records"),
        )
        .join(
            get_dimension_ids(star).withColumn("stored", F.lit(True)),
            member_key,
            "left",
        )
        .selectExpr(
            *member_key,
            f"explode(array_compact({violations_expr})) AS violation",
            "n_names",
            "n_records",
        )
    )


def validate_deliveries(records: DataFrame) -> DataFrame:
    """Mark each delivery as accepted if all its records are valid and no id has multiple names."""
    record_counts = (
        records.select("export_id", "record_id", is_valid().alias("is_valid"))
        .distinct()
        .groupBy("export_id")
        .agg(
            F.count("*").alias("n_records"),
            F.expr("count_if(NOT is_valid) AS n_invalid"),
        )
    )
    conflict_counts = (
        count_name_variants(records, "export_id")
        .groupBy("export_id", "dimension", "member_id")
        .agg(F.count("member_name").alias("n_names"))
        .filter("member_id IS NOT NULL AND n_names > 1")
        .groupBy("export_id")
        .agg(F.count("*").alias("n_conflicts"))
    )
    return (
        record_counts.join(conflict_counts, "export_id", "left")
        .fillna(0, ["n_conflicts"])
        .selectExpr("*", "n_invalid = 0 AND n_conflicts = 0 AS accepted")
    )


def estimate_cardinalities(records: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Count rows and estimate distinct locations and cells per delivery, plus cells overall.

    Theta sketches are exact up to their size, with a relative error of about ``1 / sqrt(size)``
    beyond it. They are mergeable, so the total across deliveries needs no second scan.
    """
    grain_not_null = " AND ".join(f"{column} IS NOT NULL" for column in GRAIN_COLUMNS)
    cell_hash_expr = f"IF({grain_not_null}, xxhash64({', '.join(GRAIN_COLUMNS)}), NULL)"
    sketches_df = materialize(
        records.groupBy("export_id").agg(
            F.count("*").alias("n_rows"),
            F.expr(f"theta_sketch_agg(location_id, {log2_sketch_size}) AS locations"),
            F.expr(f"theta_sketch_agg({cell_hash_expr}, {log2_sketch_size}) AS cells"),
        ),
        "sketches",
    )
    total_cells_df = sketches_df.agg(
        F.theta_sketch_estimate(F.theta_union_agg("cells", log2_sketch_size))
    )
    return sketches_df.select(
        "export_id",
        "n_rows",
        F.theta_sketch_estimate("locations").alias("n_locations"),
        F.theta_sketch_estimate("cells").alias("n_cells"),
        total_cells_df.scalar().alias("all_cells"),
    )


def diff_against_facts(records: DataFrame, facts: DataFrame) -> DataFrame:
    """Preview a merge by classifying each incoming cell as ``new``, ``same`` or ``revised``."""
    latest_records, n_cells = materialize_and_count(
        get_latest_per_cell(records), "newest"
    )
    candidate_facts = prefilter_by_keys(
        facts, latest_records.select(*GRAIN_COLUMNS), n_cells
    )
    new_df = latest_records.select(
        *GRAIN_COLUMNS, F.struct(*VALUE_COLUMNS).alias("new")
    )
    old_df = get_last_loaded(candidate_facts, GRAIN_COLUMNS, *VALUE_COLUMNS).select(
        *GRAIN_COLUMNS, F.struct(*VALUE_COLUMNS).alias("old")
    )
    return new_df.join(old_df, list(GRAIN_COLUMNS), "left").selectExpr(
        *GRAIN_COLUMNS,
        "CASE WHEN old IS NULL THEN 'new' WHEN old = new THEN 'same' ELSE 'revised' END AS status",
        "old.val AS old_val",
        "new.val AS new_val",
        "try_divide(new.val - old.val, old.val) AS relative_change",
    )


def apply_fact_revisions(facts: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Update existing facts from their cell's latest record and add an ``action`` column."""
    updates_df = latest_records.select(
        *GRAIN_COLUMNS, F.struct(*VALUE_COLUMNS).alias("new")
    )
    change_condition = " OR ".join(
        f"new.{column} <> {column}" for column in VALUE_COLUMNS
    )
    return (
        skew_aware_join(facts, updates_df, GRAIN_COLUMNS, salt_by="fact_id", how="left")
        .withColumn("action", F.expr(f"IF({change_condition}, 'updated', 'unchanged')"))
        .withColumns(
            {column: F.coalesce(f"new.{column}", column) for column in VALUE_COLUMNS}
        )
        .select(*facts.columns, "action")
    )


def merge_location_names(locations: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each location's latest exported name and add an ``action`` column."""
    valid_names_df = records.filter(
        "location_id IS NOT NULL "
        f"AND length(location_name) <= {DIM_LOCATION.max_lengths['location_name']}"
    ).selectExpr("location_id", "location_name AS new_name", *RELEASE_ORDER)
    action_expr = """CASE WHEN location_name IS NULL THEN 'inserted'
                     WHEN location_name <> new_name THEN 'renamed' ELSE 'unchanged' END"""
    return (
        locations.join(
            last_per_key(valid_names_df, ["location_id"], RELEASE_ORDER),
            "location_id",
            "full",
        )
        .withColumn("action", F.expr(action_expr))
        .withColumn("location_name", F.coalesce("new_name", "location_name"))
        .select(*locations.columns, "action")
    )
