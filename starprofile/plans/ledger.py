"""Transaction log that tracks each load's status, fact id range and source files.

A load is logged as started before its facts are written, and as finished afterwards. The next
load rolls back the facts of an unfinished one, so a failure at any point causes neither data
loss nor duplicates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starprofile.runtime import collect_distinct_values, create_dataframe
from starprofile.schema import FACTS
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADS_TABLE = "loads"
LOADED_FILES_TABLE = "loaded_files"
# Files are identified by name and content, regardless of directory.
FILE_KEY_COLUMNS = ["file_name", "n_records", "checksum"]
_LEDGER_COLUMN_TYPES = {
    "load_no": "bigint",
    "first_id": "bigint",
    "next_id": "bigint",
    "finished": "boolean",
}


@dataclass(frozen=True)
class LoadTransaction:
    """A single load into the fact table, with fact ids starting at ``first_id``."""

    warehouse: Warehouse
    load_no: int
    first_id: int

    def start(self, n_facts: int, files: DataFrame | None = None) -> None:
        """Reserve ids for the facts. The ``files`` count as loaded only once the load finishes."""
        self._enter(n_facts, finished=False)
        if files is not None:
            load_files = files.selectExpr("*", f"{self.load_no}L AS load_no")
            self.warehouse.append(LOADED_FILES_TABLE, load_files)

    def finish(self, n_facts: int) -> None:
        self._enter(n_facts, finished=True)

    def _enter(self, n_facts: int, finished: bool) -> None:
        entry = self.load_no, self.first_id, self.first_id + n_facts, finished
        self.warehouse.append(
            LOADS_TABLE,
            create_dataframe(self.warehouse.spark, [entry], **_LEDGER_COLUMN_TYPES),
        )


def prepare_next_load(warehouse: Warehouse) -> LoadTransaction:
    """Roll back any unfinished load, and return a transaction starting at the next free fact id."""
    load_no, next_id = 1, 1
    if latest := _get_latest_entry(warehouse, "true"):
        load_no = latest.load_no + 1
        next_id = latest.next_id if latest.finished else latest.first_id
        if not latest.finished:
            _roll_back_load(warehouse, latest)
    # Facts may have been written outside the ledger. Parquet statistics skip the tracked ids.
    untracked_df = warehouse.table(FACTS.name).filter(F.col("fact_id") >= next_id)
    return LoadTransaction(
        warehouse, load_no, untracked_df.agg(F.max("fact_id") + 1).first()[0] or next_id
    )


def get_last_finished_load_no(warehouse: Warehouse) -> int:
    """Return the number of the latest finished load, or 0 if there is none."""
    latest = _get_latest_entry(warehouse, "finished")
    return latest.load_no if latest else 0


def find_loaded_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the subset of ``files`` already ingested by a finished load."""
    if not (warehouse.exists(LOADED_FILES_TABLE) and warehouse.exists(LOADS_TABLE)):
        return files.limit(0)
    loaded_files = warehouse.table(LOADED_FILES_TABLE).join(
        warehouse.table(LOADS_TABLE).filter("finished"), "load_no"
    )
    return files.join(loaded_files, FILE_KEY_COLUMNS, "left_semi")


def get_fact_partitions(df: DataFrame) -> list[Row]:
    """Return the distinct fact table partition values in ``df``."""
    return collect_distinct_values(
        df.select(*FACTS.partition_by).distinct(), "partitions"
    )


def _get_latest_entry(warehouse: Warehouse, condition: str) -> Row | None:
    if not warehouse.exists(LOADS_TABLE):
        return None
    entries = warehouse.table(LOADS_TABLE).filter(condition)
    return entries.orderBy("load_no", "finished", ascending=False).first()


def _roll_back_load(warehouse: Warehouse, entry: Row) -> None:
    facts = warehouse.table(FACTS.name)
    in_load_range = F.col("fact_id").between(entry.first_id, entry.next_id - 1)
    affected_partitions = get_fact_partitions(facts.filter(in_load_range))
    warehouse.replace_partitions(
        FACTS.name, facts.filter(~in_load_range), affected_partitions
    )
    log.warning("load %d did not finish, so its facts were taken back", entry.load_no)
