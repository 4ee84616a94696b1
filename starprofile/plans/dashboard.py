"""Build the reporting tables for the dashboard."""

from __future__ import annotations

import logging
from functools import partial

from starprofile.operators import reports
from starprofile.operators.star import Star
from starprofile.runtime import run_concurrently
from starprofile.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTS = {
    "kpi_totals": reports.kpi_totals,
    "rank_causes": reports.rank_causes,
    "location_totals": reports.location_totals,
    "cluster_lookup": reports.cluster_lookup,
    "cluster_cause_matrix": reports.cluster_cause_matrix,
    "compare_to_global_average": reports.compare_to_global,
}


def refresh_dashboard(warehouse: Warehouse, star: Star) -> dict[str, int]:
    """Overwrite the six tables for the overview, cluster and country pages, and return row counts.

    The fact table is read once, so all reports reflect the same snapshot.
    """
    aggregated_star = star.summed()

    def refresh_report(name: str) -> int:
        return warehouse.replace(name, REPORTS[name](aggregated_star))

    row_counts = run_concurrently(
        warehouse.spark, {name: partial(refresh_report, name) for name in REPORTS}
    )
    log.info("refreshed the dashboard: %s", row_counts)
    return row_counts
