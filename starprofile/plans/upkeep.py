"""Maintenance jobs to run on the star schema between loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators.groups import first_per_key
from starprofile.operators.joins import skew_aware_join
from starprofile.plans import ledger
from starprofile.runtime import materialize, materialize_and_count
from starprofile.schema import GRAIN_COLUMNS, FACTS, DIM_LOCATION
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "archived_facts"


@dataclass(frozen=True)
class ArchiveResult:
    n_kept: int
    n_archived: int


def archive_superseded(warehouse: Warehouse) -> ArchiveResult:
    """Keep the most recently loaded fact per grain key, and move the rest to ``archived_facts``.

    Facts are archived before they are deleted, so a failure loses no data and a rerun creates no
    duplicates. Only partitions containing superseded facts are rewritten.
    """
    txn = ledger.prepare_next_load(warehouse)
    facts = warehouse.table(FACTS.name)
    duplicate_keys = materialize(
        facts.groupBy(*GRAIN_COLUMNS)
        .agg(F.max("fact_id").alias("superseded_by"), F.count("*").alias("n_facts"))
        .filter("n_facts > 1")
        .drop("n_facts"),
        "repeated-cells",
    )
    flagged_df = skew_aware_join(
        facts, duplicate_keys, GRAIN_COLUMNS, salt_by="fact_id", how="left"
    )
    superseded_df, n_archived = materialize_and_count(
        flagged_df.filter("fact_id < superseded_by"), "old"
    )
    warehouse.append_missing(ARCHIVE_TABLE, superseded_df, ["fact_id"])
    current_df = flagged_df.filter("(fact_id < superseded_by) IS NOT TRUE").drop(
        "superseded_by"
    )
    if n_archived:
        txn.finish(n_facts=0)
        warehouse.replace_partitions(
            FACTS.name, current_df, ledger.get_fact_partitions(superseded_df)
        )
    result = ArchiveResult(warehouse.table(FACTS.name).count(), n_archived)
    log.info("kept %d facts and archived %d", result.n_kept, result.n_archived)
    return result


def fill_missing_regions(warehouse: Warehouse) -> DataFrame:
    """Fill null regions with the country's most frequent region, and return the updated ids."""
    locations = warehouse.table(DIM_LOCATION.name)
    with_code_df = locations.filter("iso3_code IS NOT NULL")
    region_groups = with_code_df.filter("region IS NOT NULL").groupBy(
        "iso3_code", "region"
    )
    negated_counts = region_groups.agg((-F.count("*")).alias("rarity"))
    top_regions = materialize(
        first_per_key(negated_counts, ["iso3_code"], ["rarity", "region"]), "regions"
    )
    missing_region_df = with_code_df.filter("region IS NULL").drop("region")
    imputed_df = skew_aware_join(
        missing_region_df, top_regions, ["iso3_code"], salt_by="location_id"
    )
    updates = materialize(imputed_df.select("location_id", "region"), "fills")
    n_filled = warehouse.update(DIM_LOCATION.name, updates, ["location_id"])
    n_missing = warehouse.table(DIM_LOCATION.name).filter("region IS NULL").count()
    log.info("filled %d regions; %d stay empty", n_filled, n_missing)
    return updates.select("location_id")
