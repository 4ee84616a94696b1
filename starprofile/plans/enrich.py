"""Enrich the location dimension with ISO3 country codes."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starprofile.operators.resolve import get_override_codes, resolve_codes
from starprofile.runtime import materialize
from starprofile.schema import DIM_LOCATION
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNMATCHED_NAMES_TABLE = "unmatched_names"


@dataclass(frozen=True)
class EnrichmentResult:
    # ``location_id``, ``location_name`` and ``resolved_code`` of every location.
    resolved: DataFrame
    # The distinct names that need an override.
    unmatched: DataFrame
    n_unmatched: int
    n_updated: int

    @property
    def published(self) -> bool:
        return self.n_unmatched == 0


def enrich_codes(warehouse: Warehouse, gazetteer: DataFrame) -> EnrichmentResult:
    """Resolve location names to country codes, and store the codes only if all names resolve.

    Any unmatched name leaves the location dimension unchanged, so the map never silently omits
    countries. Add overrides for the names in ``unmatched_names`` and rerun.
    """
    locations = warehouse.table(DIM_LOCATION.name).select(
        "location_id", "location_name"
    )
    resolved_df = materialize(resolve_codes(locations, gazetteer), "resolved")
    unresolved_names = (
        resolved_df.filter("resolved_code IS NULL").select("location_name").distinct()
    )
    n_unmatched = warehouse.replace(UNMATCHED_NAMES_TABLE, unresolved_names)
    unmatched_df = warehouse.table(UNMATCHED_NAMES_TABLE)
    if n_unmatched:
        folder = warehouse.current_folder(UNMATCHED_NAMES_TABLE)
        log.warning(
            "no codes stored: the %d names in %s are unmatched", n_unmatched, folder
        )
        return EnrichmentResult(resolved_df, unmatched_df, n_unmatched, n_updated=0)

    warehouse.ensure_column(DIM_LOCATION.name, "iso3_code", "string")
    codes = resolved_df.selectExpr("location_id", "resolved_code AS iso3_code")
    return EnrichmentResult(
        resolved_df, unmatched_df, 0, _store_codes(warehouse, codes)
    )


def apply_overrides(warehouse: Warehouse, gazetteer: DataFrame) -> int:
    """Set the code of locations whose name exactly matches an override, and return their count."""
    warehouse.ensure_column(DIM_LOCATION.name, "iso3_code", "string")
    locations = warehouse.table(DIM_LOCATION.name).select(
        "location_id", "location_name"
    )
    codes = locations.join(get_override_codes(gazetteer), "location_name")
    return _store_codes(warehouse, codes.select("location_id", "iso3_code"))


def _store_codes(warehouse: Warehouse, codes: DataFrame) -> int:
    n_updated = warehouse.update(DIM_LOCATION.name, codes, ["location_id"])
    log.info("set the code of %d locations", n_updated)
    return n_updated
