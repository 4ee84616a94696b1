"""Jobs that ingest export records by delivery (``export_id``)."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.operators import joins, records
from starprofile.plans.load import QUARANTINED_RECORDS_TABLE
from starprofile.runtime import run_concurrently, materialize, materialize_and_count
from starprofile.schema import GRAIN_COLUMNS, VALUE_COLUMNS
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCEPTED_RECORDS_TABLE = "accepted_records"
REJECTED_DELIVERIES_TABLE = "refused_deliveries"
DELIVERED_FACTS_TABLE = "delivered_facts"
LOADED_DELIVERIES_TABLE = "loaded_deliveries"


def validate_and_store_deliveries(
    warehouse: Warehouse, records_df: DataFrame
) -> DataFrame:
    """Store records from fully valid deliveries only, and return each delivery's validation result.

    ``refused_deliveries`` is overwritten with this run's rejected deliveries and their reasons.
    """
    validation_df = materialize(records.validate_deliveries(records_df), "verdicts")
    accepted_df = _filter_by_delivery(
        records_df, validation_df.filter("accepted"), "left_semi"
    )
    n_stored = warehouse.append_missing(
        ACCEPTED_RECORDS_TABLE,
        accepted_df,
        ["record_id"],
        _build_delivery_range_filter(validation_df),
    )
    reason_expr = """concat_ws('; ',
        IF(n_invalid > 0, 'invalid records: ' || n_invalid, NULL),
        IF(n_conflicts > 0, 'ids with several names: ' || n_conflicts, NULL)) AS reason"""
    rejected_df = validation_df.filter("NOT accepted").selectExpr(
        "export_id", reason_expr
    )
    n_rejected = warehouse.replace(REJECTED_DELIVERIES_TABLE, rejected_df)
    log.info("stored %d records, refused %d deliveries", n_stored, n_rejected)
    return validation_df


@dataclass(frozen=True)
class ResumableLoader:
    """Load deliveries idempotently, so an interrupted run can be safely restarted.

    A delivery is recorded in ``loaded_deliveries`` after its records are written, and later runs
    skip it. If a run fails between those two steps, the next one writes only the missing
    records. All pending deliveries are processed in a single batch.
    """

    warehouse: Warehouse

    def run(self, records_df: DataFrame) -> int:
        """Load the pending deliveries and return how many were loaded."""
        written_ids = self.write_pending(records_df)
        return 0 if written_ids is None else self.record(written_ids)

    def write_pending(self, records_df: DataFrame) -> DataFrame | None:
        """Write the pending deliveries and return their ids, or ``None`` if there are none."""
        self.warehouse.create(
            LOADED_DELIVERIES_TABLE, "export_id bigint, loaded_at timestamp"
        )
        unprocessed_df = _filter_by_delivery(
            records_df, self.warehouse.table(LOADED_DELIVERIES_TABLE), "left_anti"
        )
        pending_df, n_pending = materialize_and_count(unprocessed_df, "pending")
        facts = records.filter_valid_records(pending_df).select(
            "record_id", "export_id", *GRAIN_COLUMNS, *VALUE_COLUMNS
        )
        tables = {
            DELIVERED_FACTS_TABLE: facts,
            QUARANTINED_RECORDS_TABLE: records.get_rejected_records(pending_df),
        }
        for name, df in tables.items():
            self.warehouse.create(name, df.schema.toDDL())
        if not n_pending:
            return None
        append = partial(
            self.warehouse.append_missing,
            key=["record_id"],
            among=_build_delivery_range_filter(pending_df),
        )
        n_added = run_concurrently(
            self.warehouse.spark,
            {name: partial(append, name, df) for name, df in tables.items()},
        )
        log.info("read %d pending records, added %s", n_pending, n_added)
        return pending_df.select("export_id").distinct()

    def record(self, deliveries: DataFrame) -> int:
        timestamped_df = deliveries.withColumn("loaded_at", F.current_timestamp())
        return self.warehouse.append(LOADED_DELIVERIES_TABLE, timestamped_df)

    def summary(self) -> DataFrame:
        """Return the loaded and quarantined record counts and the sum of ``val`` per delivery."""
        facts = self.warehouse.table(DELIVERED_FACTS_TABLE).select("export_id", "val")
        quarantined_df = self.warehouse.table(QUARANTINED_RECORDS_TABLE).select(
            "export_id", "reason"
        )
        return (
            facts.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("export_id")
            .agg(
                F.count("val").alias("n_loaded"),
                F.count("reason").alias("n_quarantined"),
                F.sum("val").alias("val_sum"),
            )
        )


def _build_delivery_range_filter(df: DataFrame) -> Column:
    """Return a predicate on the ``export_id`` range of ``df``, so Parquet can skip older files."""
    min_id, max_id = df.agg(F.min("export_id"), F.max("export_id")).first()
    return F.col("export_id").between(min_id, max_id)


def _filter_by_delivery(
    records_df: DataFrame, deliveries: DataFrame, how: str
) -> DataFrame:
    """Return deduplicated records in (``left_semi``) or not in (``left_anti``) the deliveries."""
    export_ids = deliveries.select("export_id")
    if export_ids.count() <= joins.MAX_BROADCAST_ROWS:
        # Filter before deduplicating to avoid shuffling the excluded deliveries.
        return records.deduplicate_records(
            records_df.join(F.broadcast(export_ids), "export_id", how)
        )
    return joins.skew_aware_join(
        records.deduplicate_records(records_df),
        export_ids,
        ["export_id"],
        "record_id",
        how,
    )
