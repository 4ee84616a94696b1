"""DuckDB reference SQL for the queries in :mod:`starprofile.queries.loading`."""

from starprofile.queries.common_sql import (
    CELL_COLUMNS,
    ID_COLUMNS,
    IS_VALID,
    MAX_NAME_LENGTHS,
    NAME_COLUMNS,
    LATEST_RECORDS,
    DISTINCT_RECORDS,
    VALID_RECORDS,
    render_per_dimension,
)


def _parse_text_sql(column: str) -> str:
    return f"CASE WHEN NOT malformed THEN nullif(fields[list_position(header, '{column}')], '') END"


def _parse_integer_sql(column: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({_parse_text_sql(column)}, '^[+-]?[0-9]+$') AS {sql_type}) AS {column}"


def _parse_decimal_sql(column: str) -> str:
    cast_expr = f"try_cast(regexp_extract({_parse_text_sql(column)}, '^[-+.0-9eE]+$') AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END AS {column}"


CSV_RECORDS = f"""
WITH cut AS (
    SELECT *, list_transform(
        regexp_extract_all(
            CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END || ',',
            '((?:[^",]|"[^"]*")*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM export_lines),
bound AS (
    SELECT file_name, l.line_no, l.fields, h.fields AS header,
           len(string_split(l.line_text, '"')) % 2 = 0
           OR len(l.fields) <> len(h.fields) AS malformed
    FROM cut l JOIN cut h USING (file_name)
    WHERE h.line_no = 1 AND l.line_no > 1 AND l.line_text <> '')
SELECT file_name, line_no, malformed,
       {", ".join(_parse_integer_sql(f"{dim}_id", "BIGINT") for dim in MAX_NAME_LENGTHS)},
       {", ".join(_parse_text_sql(f"{dim}_name") + f" AS {dim}_name" for dim in MAX_NAME_LENGTHS)},
       {_parse_integer_sql("year", "INT")}, {_parse_decimal_sql("val")}, {_parse_decimal_sql("upper")}, {_parse_decimal_sql("lower")}
FROM bound"""

_CANONICAL_NAME_CTES = render_per_dimension(
    """usual_{dim} AS (
    SELECT {dim}_id, {dim}_name FROM accepted GROUP BY {dim}_id, {dim}_name
    QUALIFY row_number() OVER (PARTITION BY {dim}_id ORDER BY count(*) DESC, {dim}_name) = 1)""",
    ", ",
)
_JOIN_CANONICAL_NAMES = render_per_dimension("JOIN usual_{dim} USING ({dim}_id)", " ")
_MAX_FACT_ID = "(SELECT coalesce(max(fact_id), 0) FROM fact_burden)"

FACTS_FROM_CSV = f"""
WITH accepted AS MATERIALIZED (SELECT * FROM ({CSV_RECORDS}) WHERE {IS_VALID}), {_CANONICAL_NAME_CTES}
SELECT row_number() OVER (ORDER BY file_name, line_no) AS fact_id, {ID_COLUMNS},
       {render_per_dimension("usual_{dim}.{dim}_name", ", ")}, year::SMALLINT AS year, val, upper, lower
FROM accepted {_JOIN_CANONICAL_NAMES}"""

APPENDED_FACTS = f"""
WITH accepted AS MATERIALIZED {VALID_RECORDS}, {_CANONICAL_NAME_CTES}
SELECT {_MAX_FACT_ID} + row_number() OVER (ORDER BY record_id) AS fact_id, {ID_COLUMNS},
       {render_per_dimension("coalesce(dim_{dim}.{dim}_name, usual_{dim}.{dim}_name) {dim}_name", ", ")},
       year, val, upper, lower
FROM accepted {_JOIN_CANONICAL_NAMES} {render_per_dimension("LEFT JOIN dim_{dim} USING ({dim}_id)", " ")}"""

MERGED_FACTS = f"""
SELECT fact_id, {CELL_COLUMNS}, coalesce(r.val, f.val) AS val, coalesce(r.upper, f.upper) AS upper,
       coalesce(r.lower, f.lower) AS lower,
       CASE WHEN r.val <> f.val OR r.upper <> f.upper OR r.lower <> f.lower THEN 'updated'
            ELSE 'unchanged' END AS action
FROM fact_burden f LEFT JOIN {LATEST_RECORDS} r USING ({CELL_COLUMNS})
UNION ALL
SELECT {_MAX_FACT_ID} + row_number() OVER (ORDER BY record_id), {CELL_COLUMNS}, val, upper, lower,
       'inserted'
FROM {LATEST_RECORDS} r ANTI JOIN fact_burden USING ({CELL_COLUMNS})"""

MERGED_LOCATIONS = """
WITH newest AS (
    SELECT location_id, first(location_name ORDER BY released_at DESC, record_id DESC) AS exported
    FROM export_rows WHERE location_id IS NOT NULL AND length(location_name) <= 200
    GROUP BY location_id)
SELECT location_id, coalesce(exported, l.location_name) AS location_name, region, iso3_code,
       CASE WHEN l.location_id IS NULL THEN 'inserted'
            WHEN exported <> l.location_name THEN 'renamed' ELSE 'unchanged' END AS action
FROM dim_location l FULL JOIN newest USING (location_id)"""

_CONFLICTS = render_per_dimension("""
    SELECT export_id FROM export_rows WHERE {dim}_id IS NOT NULL
    GROUP BY export_id, {dim}_id HAVING count(DISTINCT {dim}_name) > 1""")
DELIVERY_VALIDATION_RESULTS = f"""
WITH conflicts AS ({_CONFLICTS})
SELECT *, n_invalid + n_conflicts = 0 AS accepted,
       CASE WHEN accepted THEN n_records ELSE 0 END AS n_stored
FROM (SELECT export_id, count(*) AS n_records, count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
             (SELECT count(*) FROM conflicts c WHERE c.export_id = r.export_id) AS n_conflicts
      FROM {DISTINCT_RECORDS} r GROUP BY export_id)"""

LOADED_DELIVERIES = f"""
SELECT export_id, count(*) FILTER (ok) AS n_loaded, count(*) FILTER (NOT ok) AS n_quarantined,
       sum(val) FILTER (ok) AS val_sum
FROM (SELECT *, {IS_VALID} AS ok FROM {DISTINCT_RECORDS}) GROUP BY export_id"""

DENORMALIZED_FACTS = f"""
SELECT fact_id, {ID_COLUMNS}, {NAME_COLUMNS}, year, val, upper, lower
FROM fact_burden {render_per_dimension("JOIN dim_{dim} USING ({dim}_id)", " ")}"""

PUBLISHED_CLUSTERS = """
SELECT location_id, cluster_id, location_name, iso3_code
FROM country_cluster LEFT JOIN dim_location USING (location_id)"""

ACTIVE_AND_ARCHIVED_FACTS = f"""
SELECT fact_id, {CELL_COLUMNS}, val, upper, lower, fact_id < max(fact_id) OVER cell AS archived,
       nullif(max(fact_id) OVER cell, fact_id) AS superseded_by
FROM fact_burden WINDOW cell AS (PARTITION BY {CELL_COLUMNS})"""

FILLED_REGIONS = """
WITH usual AS (
    SELECT iso3_code, region AS usual_region FROM dim_location WHERE region IS NOT NULL
    GROUP BY iso3_code, region
    QUALIFY row_number() OVER (PARTITION BY iso3_code ORDER BY count(*) DESC, region) = 1)
SELECT location_id, location_name, coalesce(region, usual_region) AS region, iso3_code,
       l.region IS NULL AND usual_region IS NOT NULL AS filled
FROM dim_location l LEFT JOIN usual USING (iso3_code)"""
