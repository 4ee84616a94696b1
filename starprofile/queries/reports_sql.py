"""DuckDB SQL equivalents of the queries in :mod:`starprofile.queries.reports`."""

from starprofile.queries.common_sql import (
    DALYS,
    FACTS_WITH_LOCATIONS,
    FACTS_WITH_NAMES,
    STRATUM_COLUMNS,
)

KPI_TOTALS = f"""
SELECT measure_name, {STRATUM_COLUMNS}, sum(val) AS total, count(DISTINCT location_id) AS n_locations,
       count(DISTINCT cause_id) AS n_causes
FROM {FACTS_WITH_NAMES} WHERE metric_name = 'Number' GROUP BY ALL"""

CAUSE_RANKS = f"""
SELECT *, rank() OVER (PARTITION BY measure_name, {STRATUM_COLUMNS} ORDER BY total DESC)::INT AS cause_rank,
       total / nullif(sum(total) OVER (PARTITION BY measure_name, {STRATUM_COLUMNS}), 0) AS share
FROM (SELECT measure_name, {STRATUM_COLUMNS}, cause_name, sum(val) AS total
      FROM {FACTS_WITH_NAMES} WHERE metric_name = 'Number' GROUP BY ALL)"""

LOCATION_TOTALS = f"""
SELECT location_id, measure_name, metric_name, {STRATUM_COLUMNS}, location_name, iso3_code,
       sum(val) AS total, count(DISTINCT cause_id) AS n_causes
FROM {FACTS_WITH_LOCATIONS} GROUP BY ALL"""

LOCATION_CLUSTERS = (
    "SELECT * FROM dim_location LEFT JOIN country_cluster USING (location_id)"
)

CLUSTER_CAUSE_MATRIX = f"""
SELECT measure_name, cluster_id, cause_name, avg(rate) AS mean_rate, count(*) AS n_locations
FROM (SELECT measure_name, cluster_id, cause_name, location_id, avg(val) AS rate
      FROM {FACTS_WITH_NAMES} JOIN country_cluster USING (location_id)
      WHERE metric_name = 'Rate' GROUP BY ALL)
GROUP BY ALL"""

RATES_VS_GLOBAL = f"""
SELECT *, avg(rate) OVER peers AS global_rate, count(*) OVER peers AS n_locations,
       rate / nullif(global_rate, 0) AS ratio
FROM (SELECT location_id, cause_name, {STRATUM_COLUMNS}, location_name, avg(val) AS rate
      FROM {FACTS_WITH_LOCATIONS} WHERE metric_name = 'Rate' AND measure_name = {DALYS} GROUP BY ALL)
WINDOW peers AS (PARTITION BY cause_name, {STRATUM_COLUMNS})"""

RATES_VS_CLUSTER = f"""
SELECT location_id, cause_name, {STRATUM_COLUMNS}, location_name, rate, cluster_id,
       avg(rate) OVER peers AS cluster_rate, count(*) OVER peers AS n_locations,
       rate / nullif(cluster_rate, 0) AS ratio
FROM ({RATES_VS_GLOBAL}) JOIN country_cluster USING (location_id)
WINDOW peers AS (PARTITION BY cluster_id, cause_name, {STRATUM_COLUMNS})"""

DASHBOARD_CONTROL_TOTALS = f"""
SELECT 'kpi_totals' AS table_name, count(*) AS n_rows, sum(total) AS value_sum FROM ({KPI_TOTALS})
UNION ALL SELECT 'rank_causes', count(*), sum(total) FROM ({CAUSE_RANKS})
UNION ALL SELECT 'location_totals', count(*), sum(total) FROM ({LOCATION_TOTALS})
UNION ALL SELECT 'cluster_lookup', count(*), NULL FROM ({LOCATION_CLUSTERS})
UNION ALL SELECT 'cluster_cause_matrix', count(*), sum(mean_rate) FROM ({CLUSTER_CAUSE_MATRIX})
UNION ALL SELECT 'compare_to_global_average', count(*), sum(rate) FROM ({RATES_VS_GLOBAL})"""

_RATES_WITH_POPULATION = f"""
WITH pairs AS (
    SELECT location_id, cause_id, measure_id, {STRATUM_COLUMNS},
           arg_max(val, fact_id) FILTER (metric_name = 'Number') AS number,
           arg_max(val, fact_id) FILTER (metric_name = 'Rate') AS rate
    FROM fact_burden JOIN dim_metric USING (metric_id)
    GROUP BY ALL HAVING number IS NOT NULL AND rate IS NOT NULL),
populations AS (
    SELECT location_id, {STRATUM_COLUMNS}, 100000 * sum(number) / sum(rate) AS people
    FROM pairs GROUP BY ALL HAVING sum(number) > 0 AND sum(rate) > 0)
SELECT * FROM pairs JOIN populations USING (location_id, {STRATUM_COLUMNS})"""
_WEIGHTED_AGGREGATES = f"""cause_id, measure_id, {STRATUM_COLUMNS}, count(*) AS n_locations, sum(people) AS population,
    sum(people * rate) / sum(people) AS weighted_rate, avg(rate) AS plain_rate"""

WEIGHTED_RATES = (
    f"SELECT {_WEIGHTED_AGGREGATES} FROM ({_RATES_WITH_POPULATION}) GROUP BY ALL"
)

WEIGHTED_COUNTRY_RATES = f"""
SELECT iso3_code, {_WEIGHTED_AGGREGATES} FROM ({_RATES_WITH_POPULATION}) JOIN dim_location USING (location_id)
WHERE iso3_code IS NOT NULL GROUP BY ALL"""

REGION_CAUSE_TOTALS = " UNION ALL ".join(
    f"""SELECT measure_name, {STRATUM_COLUMNS}, '{level}' AS level, {region} AS region,
               {cause} AS cause_name, sum(val) AS total, count(DISTINCT location_id) AS n_locations
        FROM {FACTS_WITH_LOCATIONS} WHERE metric_name = 'Number' GROUP BY ALL"""
    for level, region, cause in (
        ("region_cause", "coalesce(region, '(none)')", "cause_name"),
        ("region", "coalesce(region, '(none)')", "'(all)'"),
        ("cause", "'(all)'", "cause_name"),
        ("all", "'(all)'", "'(all)'"),
    )
)

LEADING_CAUSES = f"""
SELECT location_id, measure_name, {STRATUM_COLUMNS}, list(cause ORDER BY n DESC, cause)[1] AS cause_name,
       max(n) AS val, list(cause ORDER BY n DESC, cause)[2] AS runner_up,
       max(n) / nullif(sum(n), 0) AS share
FROM (SELECT location_id, measure_name, {STRATUM_COLUMNS}, cause_name AS cause, arg_max(val, fact_id) AS n
      FROM {FACTS_WITH_NAMES} WHERE metric_name = 'Number' GROUP BY ALL)
GROUP BY location_id, measure_name, {STRATUM_COLUMNS}"""

RATE_CHANGES = f"""
SELECT *, lag(year) OVER series AS previous_year, lag(rate) OVER series AS previous_rate,
       (rate - previous_rate) / (year::INT - previous_year) AS change_per_year,
       rate / nullif(previous_rate, 0) AS ratio
FROM (SELECT location_id, cause_id, measure_id, {STRATUM_COLUMNS}, arg_max(val, fact_id) AS rate
      FROM fact_burden JOIN dim_metric USING (metric_id) WHERE metric_name = 'Rate' GROUP BY ALL)
WINDOW series AS (PARTITION BY location_id, cause_id, measure_id, age_id, sex_id ORDER BY year)
QUALIFY previous_year IS NOT NULL"""
