"""DuckDB batch SQL for the final results of the queries in :mod:`starprofile.queries.streams`."""

from starprofile.queries.clusters_sql import PROFILE_CTES, Z_SCORE
from starprofile.queries.codes_sql import match_names_sql
from starprofile.queries.common_sql import (
    CELL_COLUMNS,
    DALYS,
    IS_VALID,
    NAME_COLUMNS,
    LATEST_RECORDS,
    STRATUM_COLUMNS,
    VALID_RECORDS,
)
from starprofile.queries.maps_sql import CLASS_IDX, IS_MAP_RATE, ROUNDED_VAL

_ROWS_WITH_STORED_NAMES = f"""(SELECT * EXCLUDE ({NAME_COLUMNS}) FROM export_rows WHERE isfinite(val))
    JOIN dim_cause USING (cause_id) JOIN dim_measure USING (measure_id)
    JOIN dim_metric USING (metric_id)"""

INGESTED_RECORDS = f"SELECT record_id, export_id, {CELL_COLUMNS}, val, upper, lower FROM {VALID_RECORDS}"

DAILY_QUALITY = f"""
SELECT make_timestamp(epoch_us(released_at))::DATE AS release_day, count(*) AS n_rows,
       count(DISTINCT record_id) AS n_records,
       count(DISTINCT record_id) FILTER (NOT {IS_VALID}) AS n_invalid,
       count(DISTINCT record_id)
           FILTER (epoch_us(received_at) - epoch_us(released_at) > 168 * 3600000000) AS n_late
FROM export_rows GROUP BY release_day"""

LATEST_ESTIMATES = f"SELECT {CELL_COLUMNS}, record_id, released_at, val, upper, lower FROM {LATEST_RECORDS}"

LATEST_TOTALS = f"""
SELECT measure_id, {STRATUM_COLUMNS}, sum(val) AS total, count(*) AS n_cells FROM {LATEST_RECORDS}
WHERE metric_id IN (SELECT metric_id FROM dim_metric WHERE metric_name = 'Number') GROUP BY ALL"""

LATEST_MAP_CLASSES = f"""
WITH newest AS (
    SELECT measure_name, cause_name, iso3_code, location_id, {ROUNDED_VAL} AS val
    FROM {_ROWS_WITH_STORED_NAMES} JOIN dim_location USING (location_id)
    WHERE {IS_MAP_RATE} AND iso3_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY measure_name, cause_name, iso3_code
                               ORDER BY released_at DESC, record_id DESC) = 1)
SELECT * EXCLUDE (layer_max), {CLASS_IDX} AS class_idx
FROM (SELECT *, max(val) OVER (PARTITION BY measure_name, cause_name) AS layer_max FROM newest)"""

NEW_LOCATIONS = f"""
WITH first_seen AS (
    SELECT location_id, location_name, received_at AS first_received_at
    FROM export_rows ANTI JOIN dim_location USING (location_id)
    WHERE location_id IS NOT NULL AND location_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY received_at, record_id) = 1)
SELECT first_seen.*, iso3_code FROM first_seen JOIN {match_names_sql("first_seen")} USING (location_name)"""

STREAMED_PROFILE_CLUSTERS = f"""
WITH {PROFILE_CTES},
arrived AS (
    SELECT location_id, cause_name, first(val ORDER BY released_at DESC, record_id DESC) AS rate
    FROM {_ROWS_WITH_STORED_NAMES}
    WHERE location_id IS NOT NULL AND metric_name = 'Rate' AND measure_name = {DALYS} GROUP BY ALL)
SELECT location_id, cluster_id, sqrt(sum(({Z_SCORE} - centre) ** 2)) AS distance
FROM arrived JOIN scaling USING (cause_name) JOIN centres USING (cause_name)
GROUP BY location_id, cluster_id HAVING count(*) = (SELECT count(*) FROM causes)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance, cluster_id) = 1"""
