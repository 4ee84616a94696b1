"""DuckDB reference SQL for the queries in :mod:`starprofile.queries.clusters`."""

from starprofile.queries.common_sql import DALYS, FACTS_WITH_LOCATIONS

Z_SCORE = "CASE WHEN cause_std = 0 THEN 0 ELSE (rate - cause_mean) / cause_std END"

PROFILE_CTES = f"""
dalys AS (SELECT * FROM {FACTS_WITH_LOCATIONS} WHERE metric_name = 'Rate' AND measure_name = {DALYS}),
coded AS (
    SELECT location_id, cause_name, avg(val) AS rate
    FROM dalys WHERE iso3_code IS NOT NULL GROUP BY ALL),
causes AS (SELECT DISTINCT cause_name FROM coded),
kept AS (
    SELECT * FROM coded
    QUALIFY count(*) OVER (PARTITION BY location_id) = (SELECT count(*) FROM causes)),
scaling AS (
    SELECT cause_name, avg(rate) AS cause_mean,
           CASE WHEN max(rate) - min(rate) <= 1e-13 * abs(avg(rate)) THEN 0
                ELSE stddev_pop(rate) END AS cause_std
    FROM kept GROUP BY cause_name),
scores AS (SELECT *, {Z_SCORE} AS z FROM kept JOIN scaling USING (cause_name)),
members AS (SELECT * FROM scores JOIN country_cluster USING (location_id)),
centres AS (SELECT cluster_id, cause_name, avg(z) AS centre FROM members GROUP BY ALL)"""

CAUSE_MATRIX_CELLS = f"""
WITH {PROFILE_CTES}
SELECT location_id, cause_name, location_name, iso3_code,
       dense_rank() OVER (ORDER BY cause_name)::INT AS cause_pos, rate
FROM (SELECT * FROM dim_location, causes WHERE location_id IN (SELECT location_id FROM coded))
LEFT JOIN coded USING (location_id, cause_name)"""

DROPPED_LOCATIONS = f"""
WITH {PROFILE_CTES},
gaps AS (
    SELECT location_id, count(*)::INT AS n, string_agg(cause_name, '; ' ORDER BY cause_name) AS text
    FROM (SELECT location_id, cause_name FROM dim_location, causes
          EXCEPT SELECT location_id, cause_name FROM dalys)
    GROUP BY location_id)
SELECT location_id,
       CASE WHEN location_id NOT IN (SELECT location_id FROM dalys) THEN 'no_facts'
            WHEN iso3_code IS NULL THEN 'no_code' WHEN n > 0 THEN 'incomplete'
            ELSE 'kept' END AS status,
       coalesce(n, 0) AS n_missing, coalesce(text, '') AS missing_causes
FROM dim_location LEFT JOIN gaps USING (location_id)"""

Z_SCORES = f"""
WITH {PROFILE_CTES} SELECT location_id, cause_name, rate, cause_mean, cause_std, z FROM scores"""

CLUSTER_INERTIA = f"""
WITH {PROFILE_CTES}
SELECT *, sum(inertia) OVER () AS total_inertia FROM (
    SELECT cluster_id, count(DISTINCT location_id) AS n_members, sum((z - centre) ** 2) AS inertia
    FROM members JOIN centres USING (cluster_id, cause_name) GROUP BY cluster_id)"""

MEMBER_SILHOUETTES = f"""
WITH {PROFILE_CTES},
vectors AS (
    SELECT location_id, cluster_id, list(z ORDER BY cause_name) AS v FROM members GROUP BY ALL),
means AS (
    SELECT p.location_id, p.cluster_id, q.cluster_id AS target,
           avg(list_distance(p.v, q.v)) AS mean
    FROM vectors p JOIN vectors q ON p.location_id <> q.location_id GROUP BY ALL)
SELECT *, CASE WHEN own_distance IS NULL OR own_distance + other_distance = 0 THEN 0
               ELSE (other_distance - own_distance) / greatest(own_distance, other_distance)
          END AS silhouette
FROM (SELECT location_id, cluster_id, max(mean) FILTER (target = cluster_id) AS own_distance,
             first(target ORDER BY mean, target) FILTER (target <> cluster_id) AS other_cluster_id,
             min(mean) FILTER (target <> cluster_id) AS other_distance
      FROM means GROUP BY location_id, cluster_id)
WHERE other_distance IS NOT NULL"""

CLUSTER_MEAN_RATES = f"""
WITH {PROFILE_CTES}
SELECT cluster_id, cause_name, count(*) AS n_members, round_even(avg(rate), 0) AS mean_rate
FROM members GROUP BY cluster_id, cause_name"""

SIGNATURE_CAUSES = f"""
WITH {PROFILE_CTES}
SELECT cluster_id, cause_name, avg(z) AS mean_z, avg((z > 0)::INT) AS share_above,
       row_number() OVER (PARTITION BY cluster_id ORDER BY round(avg(z), 12) DESC, cause_name)::INT
           AS place
FROM members GROUP BY cluster_id, cause_name"""

EXEMPLARS = f"""
WITH {PROFILE_CTES},
distances AS (
    SELECT cluster_id, location_id, sqrt(sum((z - centre) ** 2)) AS distance
    FROM members JOIN centres USING (cluster_id, cause_name) GROUP BY ALL)
SELECT cluster_id, side,
       row_number() OVER (PARTITION BY cluster_id, side
                          ORDER BY direction * round(distance, 9), location_id)::INT AS place,
       location_id, location_name, distance
FROM distances JOIN dim_location USING (location_id),
     (VALUES ('typical', 1), ('unusual', -1)) sides(side, direction)
QUALIFY place <= 5"""

NEAREST_CLUSTERS_OF_UNASSIGNED = f"""
WITH {PROFILE_CTES}
SELECT *, lead(cluster_id) OVER nearest AS second_cluster_id,
       lead(distance) OVER nearest AS second_distance
FROM (SELECT location_id, cluster_id, sqrt(sum((z - centre) ** 2)) AS distance
      FROM scores JOIN centres USING (cause_name)
      WHERE location_id NOT IN (SELECT location_id FROM country_cluster) GROUP BY ALL)
WINDOW nearest AS (PARTITION BY location_id ORDER BY distance, cluster_id)
QUALIFY row_number() OVER nearest = 1"""

YEARLY_CLUSTERS = f"""
WITH {PROFILE_CTES},
yearly AS (
    SELECT location_id, year, cause_name, avg(val) AS rate FROM dalys
    WHERE location_id IN (SELECT location_id FROM kept) GROUP BY ALL),
placed AS (
    SELECT location_id, year, cluster_id, sqrt(sum(({Z_SCORE} - centre) ** 2)) AS distance
    FROM yearly JOIN scaling USING (cause_name) JOIN centres USING (cause_name)
    GROUP BY location_id, year, cluster_id HAVING count(*) = (SELECT count(*) FROM causes)
    QUALIFY row_number() OVER (PARTITION BY location_id, year ORDER BY distance, cluster_id) = 1)
SELECT *, lag(year) OVER earlier AS previous_year,
       lag(cluster_id) OVER earlier AS previous_cluster_id
FROM placed WINDOW earlier AS (PARTITION BY location_id ORDER BY year)"""

ROSTERS = """
SELECT cluster_id, count(*) AS n_members,
       array_to_string(list(location_name ORDER BY location_id)[:10], ', ')
       || CASE WHEN count(*) > 10 THEN ' ...' ELSE '' END AS roster
FROM country_cluster JOIN dim_location USING (location_id) GROUP BY cluster_id"""

CLUSTERS_BY_REGION = """
WITH placed AS (
    SELECT * FROM country_cluster JOIN dim_location USING (location_id) WHERE region IS NOT NULL),
counts AS (
    SELECT cluster_id, region, count(location_id) AS n_locations
    FROM (SELECT * FROM (SELECT DISTINCT cluster_id FROM placed),
                        (SELECT DISTINCT region FROM placed))
    LEFT JOIN placed USING (cluster_id, region) GROUP BY ALL)
SELECT *, n_locations / sum(n_locations) OVER (PARTITION BY cluster_id) AS share_of_cluster,
       n_locations / sum(n_locations) OVER (PARTITION BY region) AS share_of_region,
       share_of_region * sum(n_locations) OVER () / sum(n_locations) OVER (PARTITION BY cluster_id)
           AS lift
FROM counts"""
