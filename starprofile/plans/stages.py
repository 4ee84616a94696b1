"""Resumable end-to-end pipeline from CSV exports to country codes, map data and clusters."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprofile.operators.groups import last_per_key
from starprofile.operators.profiles import build_profiles
from starprofile.operators.silhouette import SilhouetteMethod
from starprofile.operators.star import Star
from starprofile.plans import clustering, enrich, ledger, load, maps
from starprofile.runtime import collect_distinct_values, create_dataframe
from starprofile.schema import CLUSTER_ASSIGNMENTS, FACTS, DIM_LOCATION
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "enrich", "map", "cluster")
STAGE_RUNS_TABLE = "stage_runs"


def run_stages(
    warehouse: Warehouse,
    exports_path: str,
    gazetteer: DataFrame,
    features: DataFrame,
    k: int = clustering.DEFAULT_K,
    until: str = STAGES[-1],
    silhouette: SilhouetteMethod = "sampled",
) -> list[str]:
    """Run the stages through ``until`` whose inputs have changed, and return those completed.

    Loading new files invalidates all downstream stages, as does any other change to the facts or
    the gazetteer. Changing ``features`` reruns only the map, and changing ``k`` only clustering.

    If a location name does not resolve, the run stops at the enrich stage and keeps earlier
    results. Add overrides to the gazetteer and rerun to resume from that stage.
    """
    star = Star(warehouse)
    finished_stages = get_finished_stages(warehouse)
    executed_stages = []
    requested_stages = STAGES[: STAGES.index(until) + 1]
    for stage, fingerprint in zip(
        requested_stages,
        _iter_stage_fingerprints(warehouse, exports_path, gazetteer, features, k),
    ):
        if finished_stages.get(stage) == fingerprint:
            log.info("skipping stage %s, whose inputs are unchanged", stage)
            continue
        log.info("starting stage %s", stage)
        if stage in finished_stages:
            # Invalidate the stored fingerprint, since the stage's tables may no longer match it.
            _record_stage_run(warehouse, stage, None)
        match stage:
            case "load":
                load.load_csv(warehouse, exports_path, skip_loaded=True)
            case "enrich":
                if not enrich.enrich_codes(warehouse, gazetteer).published:
                    break
            case "map":
                maps.build_map(warehouse, star, features)
            case "cluster":
                clustering.fit_and_store(
                    warehouse, build_profiles(star), k, silhouette=silhouette
                )
        _record_stage_run(warehouse, stage, fingerprint)
        executed_stages.append(stage)
    return executed_stages


def get_finished_stages(warehouse: Warehouse) -> dict[str, str]:
    """Return the input fingerprint of each stage whose latest attempt finished."""
    if not warehouse.exists(STAGE_RUNS_TABLE):
        return {}
    latest_runs = last_per_key(
        warehouse.table(STAGE_RUNS_TABLE), ["stage"], ["entry_no"]
    )
    return {
        row.stage: row.inputs
        for row in collect_distinct_values(latest_runs, "stages")
        if row.inputs
    }


def _iter_stage_fingerprints(
    warehouse: Warehouse,
    exports_path: str,
    gazetteer: DataFrame,
    features: DataFrame,
    k: int,
) -> Iterator[str]:
    """Yield each stage's input fingerprint, computed lazily after the previous stage finishes."""
    files = warehouse.spark.read.format("binaryFile").load(exports_path)
    yield f"files {_compute_checksum(files.select('path', 'length', 'modificationTime'))}"
    enrich_fingerprint = f"load {ledger.get_last_finished_load_no(warehouse)}, gazetteer {_compute_checksum(gazetteer)}"
    yield enrich_fingerprint
    yield f"{enrich_fingerprint}, features {_compute_checksum(features)}"
    yield f"{enrich_fingerprint}, k {k}"


def _compute_checksum(df: DataFrame) -> str:
    return str(df.agg(F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()[0])


def _record_stage_run(
    warehouse: Warehouse, stage: str, fingerprint: str | None
) -> None:
    entry_no = (
        warehouse.table(STAGE_RUNS_TABLE).count()
        if warehouse.exists(STAGE_RUNS_TABLE)
        else 0
    )
    column_types = {"entry_no": "bigint", "stage": "string", "inputs": "string"}
    entry = create_dataframe(
        warehouse.spark, [(entry_no, stage, fingerprint)], **column_types
    )
    warehouse.append(
        STAGE_RUNS_TABLE, entry.withColumn("noted_at", F.current_timestamp())
    )


def get_location_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each location's stored country code, fact count, map entry count and cluster."""

    def count_rows_per_location(table_name: str, count_column: str) -> DataFrame:
        empty_df = create_dataframe(warehouse.spark, [], location_id="bigint")
        df = warehouse.table(table_name) if warehouse.exists(table_name) else empty_df
        return df.groupBy("location_id").agg(F.count("*").alias(count_column))

    return (
        warehouse.table(DIM_LOCATION.name)
        .join(count_rows_per_location(FACTS.name, "n_facts"), "location_id", "left")
        .join(
            count_rows_per_location(maps.ENTRIES_TABLE, "n_map_entries"),
            "location_id",
            "left",
        )
        .join(warehouse.table(CLUSTER_ASSIGNMENTS.name), "location_id", "left")
        .selectExpr(
            "location_id",
            "location_name",
            "iso3_code",
            "coalesce(n_facts, 0) AS n_facts",
            "coalesce(n_map_entries, 0) AS n_map_entries",
            "cluster_id IS NOT NULL AS clustered",
            "int(cluster_id) AS cluster_id",
        )
    )
