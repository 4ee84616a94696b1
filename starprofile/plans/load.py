"""Load export records into the star schema: initial load, incremental appends and upserts.

Each job validates its keys before writing any star schema table, and writes facts last, so
referential integrity holds even if the job fails partway. The :mod:`~starprofile.plans.ledger`
ensures that a rerun then produces the same facts and ids as an uninterrupted run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators import integrity, records
from starprofile.operators.joins import skew_aware_join, prefilter_by_keys
from starprofile.operators.keys import add_row_numbers
from starprofile.operators.star import Star, get_dimension_ids, get_referenced_ids
from starprofile.plans import ledger
from starprofile.runtime import run_concurrently, materialize, materialize_and_count
from starprofile.schema import (
    CLUSTER_ASSIGNMENTS,
    GRAIN_COLUMNS,
    DIMENSIONS,
    FACTS,
    DIM_LOCATION,
    STAR_TABLES,
    VALUE_COLUMNS,
)
from starprofile.sources.export_csv import compute_file_stats, read_export
from starprofile.sources.warehouse import Warehouse, build_partition_filter

log = logging.getLogger(__name__)

QUARANTINED_LINES_TABLE = "quarantined_lines"
QUARANTINED_RECORDS_TABLE = "quarantined_records"
MERGE_CHANGES_TABLE = "last_merge_changes"
_QUARANTINE_KEYS = {
    QUARANTINED_LINES_TABLE: ("file_name", "line_no", "line_text"),
    QUARANTINED_RECORDS_TABLE: ("record_id",),
}
_MEMBER_KEY = ["dimension", "member_id"]


class AlreadyLoadedError(integrity.IntegrityError):
    """Raised when an input file has already been loaded."""


@dataclass(frozen=True)
class LoadReport:
    n_read: int
    # Rows added per table, including the quarantine table.
    n_added: dict[str, int]
    # Starting ``fact_id`` for the inserted facts.
    first_fact_id: int


@dataclass(frozen=True)
class _ValidatedBatch:
    """New facts and dimension members that passed the primary and foreign key checks."""

    load: ledger.LoadTransaction
    facts: DataFrame
    n_facts: int
    members: DataFrame


def create_star(warehouse: Warehouse) -> None:
    """Create the six dimensions, the fact table and the assignments table if they do not exist."""
    for table in (*STAR_TABLES, CLUSTER_ASSIGNMENTS):
        warehouse.create(table.name, table.ddl)


def load_csv(warehouse: Warehouse, path: str, skip_loaded: bool = False) -> LoadReport:
    """Load CSV exports, assigning fact ids in file name and line number order.

    Invalid lines are written to ``quarantined_lines`` with a rejection reason. A file with the
    same name and content as a previously loaded one raises :class:`AlreadyLoadedError` before
    any data changes, or is skipped if ``skip_loaded`` is set.
    """
    create_star(warehouse)
    lines = read_export(warehouse.spark, path)
    files = materialize(compute_file_stats(lines), "csv-files")
    loaded_files = ledger.find_loaded_files(warehouse, files)
    if examples := loaded_files.take(5):
        if not skip_loaded:
            raise AlreadyLoadedError(
                f"loaded before: {', '.join(row.file_name for row in examples)}"
            )
        files = materialize(
            files.join(loaded_files, "source_file", "left_anti"), "new-files"
        )
        lines = skew_aware_join(
            lines, files, ["source_file"], salt_by="line_no", how="left_semi"
        )
    txn = ledger.prepare_next_load(warehouse)
    if not (n_read := files.agg(F.sum("n_records")).first()[0]):
        return LoadReport(0, {table.name: 0 for table in STAR_TABLES}, txn.first_id)

    flagged_df = (
        records.add_rejection_reason(lines)
        .withColumn("reason", F.expr("IF(malformed, 'malformed line', reason)"))
        .withColumn("line_text", F.expr("IF(reason IS NULL, NULL, line_text)"))
    )
    sort_columns = ["file_name", "source_file", "line_no"]
    numbered_df = add_row_numbers(
        flagged_df, sort_columns, "fact_id", txn.first_id, where="reason IS NULL"
    )
    valid_df = records.filter_valid_records(numbered_df)
    batch = _prepare_validated_batch(txn, valid_df, valid_df)
    rejected_df = numbered_df.select(
        "file_name", "line_no", "reason", "line_text"
    ).dropna(subset="reason")
    n_added = _write_dimensions_and_quarantine(
        batch, QUARANTINED_LINES_TABLE, rejected_df, files
    )
    warehouse.append(FACTS.name, batch.facts)
    return _commit_load(batch, n_read, n_added)


def append_records(warehouse: Warehouse, records_df: DataFrame) -> LoadReport:
    """Append valid records as new facts in ``record_id`` order, leaving existing rows unchanged."""
    create_star(warehouse)
    txn = ledger.prepare_next_load(warehouse)
    facts = records.deduplicate_records(
        records.filter_valid_records(records_df).select(
            "record_id", *GRAIN_COLUMNS, *VALUE_COLUMNS
        )
    )
    numbered_df = add_row_numbers(facts, ["record_id"], "fact_id", txn.first_id)
    batch = _prepare_validated_batch(
        txn, _get_valid_dimension_rows(records_df), numbered_df
    )
    n_added = _write_dimensions_and_quarantine(
        batch, QUARANTINED_RECORDS_TABLE, records.get_rejected_records(records_df)
    )
    warehouse.append(FACTS.name, batch.facts)
    return _commit_load(batch, records_df.count(), n_added)


def merge_revisions(warehouse: Warehouse, records_df: DataFrame) -> LoadReport:
    """Upsert the latest valid record for each cell (grain key) into the fact table.

    Only partitions with changed facts are rewritten, and ``last_merge_changes`` lists the facts
    that were updated or inserted. The merge is idempotent.
    """
    create_star(warehouse)
    txn = ledger.prepare_next_load(warehouse)
    latest_df, n_cells = materialize_and_count(
        records.get_latest_per_cell(records_df), "newest"
    )
    partition_filter = build_partition_filter(
        FACTS.partition_by, ledger.get_fact_partitions(latest_df)
    )
    existing_df = warehouse.table(FACTS.name).filter(partition_filter)
    existing_keys = prefilter_by_keys(
        existing_df.select(*GRAIN_COLUMNS), latest_df.select(*GRAIN_COLUMNS), n_cells
    ).distinct()
    new_records = latest_df.join(existing_keys, list(GRAIN_COLUMNS), "left_anti")
    numbered_df = add_row_numbers(new_records, ["record_id"], "fact_id", txn.first_id)
    batch = _prepare_validated_batch(
        txn, _get_valid_dimension_rows(records_df), numbered_df
    )
    n_added = _write_dimensions_and_quarantine(
        batch, QUARANTINED_RECORDS_TABLE, records.get_rejected_records(records_df)
    )

    inserted_df = batch.facts.withColumn("action", F.lit("inserted"))
    merged_df = records.apply_fact_revisions(existing_df, latest_df).unionByName(
        inserted_df, allowMissingColumns=True
    )
    changed_df = merged_df.filter("action <> 'unchanged'")
    change_log = materialize(
        changed_df.select("fact_id", *FACTS.partition_by, "action"), "changes"
    )
    warehouse.replace_partitions(
        FACTS.name, merged_df.drop("action"), ledger.get_fact_partitions(change_log)
    )
    warehouse.replace(MERGE_CHANGES_TABLE, change_log.select("fact_id", "action"))
    return _commit_load(batch, records_df.count(), n_added)


def merge_locations(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Upsert new and renamed locations, and return each location's ``action``."""
    existing_df = warehouse.table(DIM_LOCATION.name)
    merged_df = materialize(
        records.merge_location_names(existing_df, records_df), "merged-locations"
    )
    integrity.require_no_violations(
        integrity.find_key_violations(merged_df, [DIM_LOCATION.key]), "bad location ids"
    )
    n_rows = warehouse.replace(DIM_LOCATION.name, merged_df.drop("action"))
    log.info("%s now has %d rows", DIM_LOCATION.name, n_rows)
    return merged_df.select("location_id", "action")


def _get_valid_dimension_rows(records_df: DataFrame) -> DataFrame:
    return records.select_dimension_columns(records.filter_valid_records(records_df))


def _prepare_validated_batch(
    txn: ledger.LoadTransaction, dimension_rows: DataFrame, facts: DataFrame
) -> _ValidatedBatch:
    """Find new members in ``dimension_rows``, and validate the resulting primary and foreign keys."""
    spark = txn.warehouse.spark
    existing_keys = get_dimension_ids(Star(txn.warehouse))
    new_members = materialize(
        records.get_canonical_names(dimension_rows).join(
            existing_keys, _MEMBER_KEY, "left_anti"
        ),
        "members",
    )
    all_keys = existing_keys.union(new_members.select(*_MEMBER_KEY))
    violations = {
        "bad dimension keys": integrity.find_key_violations(all_keys, _MEMBER_KEY),
        "facts without a member": get_referenced_ids(facts).join(
            all_keys, _MEMBER_KEY, "left_anti"
        ),
    }
    checks = {
        label: partial(integrity.require_no_violations, df, label)
        for label, df in violations.items()
    }
    checks["n_facts"] = partial(
        integrity.require_sequential_keys, facts, FACTS.key, txn.first_id
    )
    n_facts = run_concurrently(spark, checks)["n_facts"]
    fact_columns = (column for column in facts.columns if column in FACTS.columns)
    return _ValidatedBatch(txn, facts.select(*fact_columns), n_facts, new_members)


def _write_dimensions_and_quarantine(
    batch: _ValidatedBatch,
    quarantine_table: str,
    rejected_df: DataFrame,
    files: DataFrame | None = None,
) -> dict[str, int]:
    """Log the load start, append new members and rejected rows, and return rows added per table."""
    warehouse = batch.load.warehouse
    key_columns = _QUARANTINE_KEYS[quarantine_table]
    writes = {
        ledger.LOADS_TABLE: partial(batch.load.start, batch.n_facts, files),
        quarantine_table: partial(
            warehouse.append_missing, quarantine_table, rejected_df, key_columns
        ),
    }
    for (name,) in batch.members.select("dimension").distinct().collect():
        dimension_df = batch.members.filter(F.col("dimension") == name).selectExpr(
            f"member_id AS {name}_id", f"member_name AS {name}_name"
        )
        writes[DIMENSIONS[name].name] = partial(
            warehouse.append, DIMENSIONS[name].name, dimension_df
        )
    n_added = run_concurrently(warehouse.spark, writes)
    del n_added[ledger.LOADS_TABLE]
    return {table.name: 0 for table in DIMENSIONS.values()} | n_added


def _commit_load(
    batch: _ValidatedBatch, n_read: int, n_added: dict[str, int]
) -> LoadReport:
    batch.load.finish(batch.n_facts)
    report = LoadReport(
        n_read, n_added | {FACTS.name: batch.n_facts}, batch.load.first_id
    )
    log.info("read %d rows, added %s", report.n_read, report.n_added)
    return report
