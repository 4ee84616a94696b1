"""DuckDB reference SQL for the queries in :mod:`starprofile.queries.maps`."""

from starprofile.queries.common_sql import DALYS, FACTS_WITH_LOCATIONS, STRATUM_COLUMNS

# Lower bounds of the six colour classes, as fractions of the layer maximum, and their colours.
_CLASS_BREAKS = "([0, 0.16, 0.33, 0.5, 0.66, 0.83]::DOUBLE[])"
_COLORS = "['#ffffb2', '#fed976', '#feb24c', '#fd8d3c', '#f03b20', '#bd0026']"

IS_MAP_RATE = f"metric_name = 'Rate' AND measure_name IN ('Deaths', {DALYS})"
ROUNDED_VAL = "printf('%.2f', val)::DOUBLE"
CLASS_IDX = f"""coalesce(
    len(list_filter({_CLASS_BREAKS}[2:], lambda step: step < val / nullif(layer_max, 0))), 0)::INT"""

_LAYER_CTES = f"""
rates AS (SELECT * FROM {FACTS_WITH_LOCATIONS} WHERE {IS_MAP_RATE}),
grid AS (
    SELECT * FROM (SELECT DISTINCT measure_name FROM rates),
                  (SELECT DISTINCT cause_name FROM rates)),
entries AS (
    SELECT *, max(val) OVER (PARTITION BY measure_name, cause_name) AS layer_max FROM (
        SELECT measure_name, cause_name, iso3_code, location_name, {ROUNDED_VAL} AS val
        FROM rates WHERE iso3_code IS NOT NULL
        QUALIFY fact_id = max(fact_id) OVER (PARTITION BY measure_name, cause_name, iso3_code)))"""

_SHAPE_CTES = """
shapes AS (
    SELECT feature_id,
           coalesce(doc ->> '$.properties.ISO_A3', doc ->> '$.properties.iso_a3') AS iso3_code,
           doc ->> '$.geometry.type' AS geom_type, doc ->> '$.geometry.coordinates' AS coordinates
    FROM (SELECT feature_id, CASE WHEN json_valid(feature) THEN feature END AS doc
          FROM boundary_features)
    WHERE doc IS NOT NULL)"""

_POINT_CTES = f"""{_SHAPE_CTES},
areas AS (
    SELECT *, (CASE geom_type WHEN 'Polygon' THEN '[' || coordinates || ']'
                    WHEN 'MultiPolygon' THEN coordinates END)::JSON::DOUBLE[][][][] AS polygons
    FROM shapes),
points AS (
    SELECT feature_id, polygon_no, ring_no, (generate_subscripts(ring, 1) - 1)::INT AS point_no,
           unnest(ring)[1] AS x, unnest(ring)[2] AS y
    FROM (SELECT feature_id, polygon_no, (generate_subscripts(rings, 1) - 1)::INT AS ring_no,
                 unnest(rings) AS ring
          FROM (SELECT feature_id, (generate_subscripts(polygons, 1) - 1)::INT AS polygon_no,
                       unnest(polygons) AS rings FROM areas)))"""

STYLED_SHAPES = f"""
WITH {_LAYER_CTES}, {_SHAPE_CTES}
SELECT measure_name, cause_name, feature_id, iso3_code, val,
       CASE WHEN val IS NULL THEN '#d3d3d3' ELSE {_COLORS}[{CLASS_IDX} + 1] END AS color,
       '<b>' || location_name || '</b><br>' || measure_name || ' rate per 100k: '
       || CASE WHEN val = 0 THEN '0' ELSE rtrim(rtrim(printf('%.2f', val), '0'), '.') END AS tooltip
FROM (SELECT * FROM grid, shapes) LEFT JOIN entries USING (measure_name, cause_name, iso3_code)"""

BOUNDARY_EXTENTS = f"""
WITH {_POINT_CTES}
SELECT feature_id,
       CASE WHEN areas.feature_id IS NULL THEN 'unreadable' WHEN polygons IS NULL THEN 'no_area'
            ELSE 'ok' END AS status,
       iso3_code, geom_type, len(polygons)::INT AS n_polygons,
       len(flatten(polygons))::INT AS n_rings, len(flatten(flatten(polygons)))::INT AS n_points,
       min_x, min_y, max_x, max_y
FROM boundary_features LEFT JOIN areas USING (feature_id) LEFT JOIN (
    SELECT feature_id, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM points GROUP BY feature_id) USING (feature_id)"""

READABLE_EXTENTS = f"SELECT * FROM ({BOUNDARY_EXTENTS}) WHERE status <> 'unreadable'"

BOUNDARY_POINTS = f"""
WITH {_POINT_CTES}
SELECT feature_id, polygon_no, ring_no, point_no, iso3_code, geom_type, x, y
FROM points JOIN shapes USING (feature_id)"""

LAYER_LOOKUP = f"""
WITH {_LAYER_CTES}
SELECT measure_name, cause_name, iso3_code, location_name, val
FROM grid LEFT JOIN entries USING (measure_name, cause_name)"""

DEFAULT_LAYER = f"""
WITH {_LAYER_CTES}
SELECT iso3_code, measure_name, cause_name, location_name, val, layer_max FROM entries
WHERE measure_name = (SELECT min(measure_name) FROM rates)
  AND cause_name = (SELECT min(cause_name) FROM rates)"""

SELECTABLE_LAYERS = f"""
WITH {_LAYER_CTES}
SELECT measure_name, cause_name, dense_rank() OVER (ORDER BY measure_name)::INT AS measure_pos,
       dense_rank() OVER (ORDER BY cause_name)::INT AS cause_pos,
       count(fact_id) AS n_facts, count(DISTINCT iso3_code) AS n_codes
FROM grid LEFT JOIN rates USING (measure_name, cause_name) GROUP BY measure_name, cause_name"""

LEGEND_BINS = f"""
WITH {_LAYER_CTES},
bounds AS (
    SELECT measure_name, cause_name, bin_no::INT AS bin_no,
           floor({_CLASS_BREAKS}[bin_no + 1] * layer_max + 0.5)::BIGINT AS lower_bound
    FROM (SELECT DISTINCT measure_name, cause_name, layer_max FROM entries), range(6) bins(bin_no))
SELECT *, lead(lower_bound) OVER (PARTITION BY measure_name, cause_name ORDER BY bin_no)
              AS upper_bound,
       {_COLORS}[bin_no + 1] AS color, lower_bound || coalesce('–' || upper_bound, '+') AS label
FROM bounds"""

_QUALIFY_LATEST_PER_LOCATION = f"""QUALIFY fact_id = max(fact_id)
    OVER (PARTITION BY measure_name, cause_name, {STRATUM_COLUMNS}, location_id)"""

LOCATION_CLASSES = f"""
SELECT *, val / nullif(layer_max, 0) AS share, {CLASS_IDX} AS class_idx,
       {_COLORS}[class_idx + 1] AS color
FROM (SELECT *, max(val) OVER (PARTITION BY measure_name, cause_name, {STRATUM_COLUMNS}) AS layer_max
      FROM (SELECT measure_name, cause_name, {STRATUM_COLUMNS}, location_id, location_name,
                   {ROUNDED_VAL} AS val
            FROM {FACTS_WITH_LOCATIONS} WHERE {IS_MAP_RATE} {_QUALIFY_LATEST_PER_LOCATION}))"""

HIGHEST_RATES = f"""
SELECT measure_name, cause_name, {STRATUM_COLUMNS},
       row_number() OVER (PARTITION BY measure_name, cause_name, {STRATUM_COLUMNS}
                          ORDER BY val DESC, location_id)::INT AS place,
       location_id, location_name, val AS rate
FROM (SELECT * FROM {FACTS_WITH_LOCATIONS} WHERE metric_name = 'Rate' {_QUALIFY_LATEST_PER_LOCATION})
QUALIFY place <= 10"""

CONFLICTING_ENTRIES = f"""
SELECT measure_name, cause_name, iso3_code, count(*) AS n_facts,
       count(DISTINCT location_id) AS n_locations, count(DISTINCT year) AS n_years,
       max(fact_id) AS kept_fact_id, arg_max(location_id, fact_id) AS kept_location_id,
       arg_max(val, fact_id) AS kept_val, min(val) AS min_val, max(val) AS max_val
FROM {FACTS_WITH_LOCATIONS} WHERE {IS_MAP_RATE} AND iso3_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

CODE_COVERAGE = f"""
WITH {_SHAPE_CTES},
valued AS (
    SELECT iso3_code, count(DISTINCT location_id) AS n
    FROM fact_burden JOIN dim_location USING (location_id) JOIN dim_measure USING (measure_id)
         JOIN dim_metric USING (metric_id)
    WHERE {IS_MAP_RATE} GROUP BY iso3_code),
shaped AS (SELECT iso3_code, count(*) AS n FROM shapes GROUP BY iso3_code)
SELECT iso3_code, coalesce(valued.n, 0) AS n_locations, coalesce(shaped.n, 0) AS n_features,
       CASE WHEN shaped.n IS NULL THEN 'no_shape' WHEN valued.n IS NULL THEN 'no_value'
            ELSE 'drawn' END AS status
FROM valued FULL JOIN shaped USING (iso3_code) WHERE iso3_code IS NOT NULL"""

SHAPE_CLUSTERS = f"""
WITH {_SHAPE_CTES},
majorities AS (
    SELECT iso3_code, cluster_id, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY iso3_code)::BIGINT AS total
    FROM dim_location JOIN country_cluster USING (location_id) GROUP BY iso3_code, cluster_id
    QUALIFY row_number() OVER (PARTITION BY iso3_code ORDER BY n DESC, cluster_id) = 1)
SELECT feature_id, iso3_code, cluster_id, coalesce(n, 0) AS n_in_cluster,
       coalesce(total, 0) AS n_locations
FROM shapes LEFT JOIN majorities USING (iso3_code)"""
