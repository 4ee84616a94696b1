"""DuckDB reference SQL for the queries in :mod:`starprofile.queries.codes`."""

import unicodedata


def normalize_text_sql(expr: str) -> str:
    """Build SQL that trims, lowercases and strips accents from ``expr``.

    DuckDB lacks NFKD normalization, so cp1252 compatibility characters are replaced explicitly.
    """
    sql = f"lower(trim({expr}, ' '))"
    for char in bytes(range(128, 256)).decode("cp1252", "ignore"):
        if unicodedata.decomposition(char).startswith("<"):
            sql = f"replace({sql}, '{char}', '{unicodedata.normalize('NFKD', char)}')"
    return f"strip_accents({sql})"


def match_names_sql(table: str) -> str:
    """Build a subquery that matches each ``location_name`` in ``table`` against every alias."""
    return f"""(
    WITH spelt AS MATERIALIZED (
        SELECT location_name, {normalize_text_sql("location_name")} AS needle
        FROM (SELECT DISTINCT location_name FROM {table} WHERE location_name IS NOT NULL)),
    known AS MATERIALIZED (SELECT *, {normalize_text_sql("alias")} AS hay FROM gazetteer),
    hits AS (
        SELECT location_name, iso3_code, 1 AS tier, 0 AS at_char
        FROM spelt JOIN known ON kind = 'override' AND alias = location_name
        UNION ALL
        SELECT location_name, iso3_code,
               CASE WHEN hay = needle AND kind IN ('code', 'name') THEN 2
                    WHEN hay = needle AND kind = 'subdivision' THEN 3
                    WHEN kind = 'name' THEN 4 WHEN kind = 'subdivision' THEN 5 END,
               instr(hay, needle)
        FROM spelt JOIN known ON needle <> '' AND contains(hay, needle)),
    deciding AS (SELECT * FROM hits QUALIFY tier = min(tier) OVER (PARTITION BY location_name))
    SELECT location_name, first(iso3_code ORDER BY at_char, iso3_code) AS iso3_code,
           coalesce(['override', 'name', 'subdivision', 'in_name', 'in_subdivision'][min(tier)],
                    'none') AS match_kind,
           count(DISTINCT iso3_code) AS n_candidates
    FROM spelt LEFT JOIN deciding USING (location_name) GROUP BY location_name)"""


_UNMATCHED = f"(SELECT location_name FROM {match_names_sql('dim_location')} WHERE iso3_code IS NULL)"

EXPORTED_NAME_MATCHES = f"SELECT * FROM {match_names_sql('export_rows')}"

ENRICHED_LOCATIONS = f"""
SELECT location_id, location_name, region,
       CASE WHEN published THEN resolved_code ELSE iso3_code END AS iso3_code,
       resolved_code, published
FROM (SELECT l.*, m.iso3_code AS resolved_code,
             bool_and(m.iso3_code IS NOT NULL) OVER () AS published
      FROM dim_location l JOIN {match_names_sql("dim_location")} m USING (location_name))"""

CODE_CHANGES = f"""
SELECT location_id, location_name, l.iso3_code, m.iso3_code AS resolved_code,
       CASE WHEN match_kind = 'none' THEN 'unmatched' WHEN l.iso3_code IS NULL THEN 'missing'
            ELSE 'different' END AS verdict
FROM dim_location l JOIN {match_names_sql("dim_location")} m USING (location_name)
WHERE (l.iso3_code = m.iso3_code) IS NOT TRUE"""

OVERRIDDEN_LOCATIONS = """
SELECT *, iso3_code IS DISTINCT FROM previous_code AS changed FROM (
    SELECT location_id, location_name, region,
           coalesce((SELECT min(g.iso3_code) FROM gazetteer g
                     WHERE kind = 'override' AND alias = location_name), l.iso3_code) AS iso3_code,
           l.iso3_code AS previous_code
    FROM dim_location l)"""

UNMATCHED_NAMES = f"""
SELECT location_name, count(DISTINCT location_id) AS n_locations, count(fact_id) AS n_facts
FROM dim_location JOIN {_UNMATCHED} USING (location_name) LEFT JOIN fact_burden USING (location_id)
GROUP BY location_name"""

OVERRIDE_SUGGESTIONS = f"""
WITH spelt AS MATERIALIZED (SELECT *, {normalize_text_sql("location_name")} AS text FROM {_UNMATCHED}),
known AS MATERIALIZED (
    SELECT *, {normalize_text_sql("alias")} AS text FROM gazetteer WHERE kind IN ('name', 'subdivision')),
-- DuckDB counts edits in bytes, so each name's other characters first become single bytes.
alphabets AS MATERIALIZED (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(text, '[^ -~]')), '') AS wide,
           array_to_string(list_transform(range(1, 32), lambda i: chr(i::INT)), '') AS narrow
    FROM spelt),
nearby AS (
    SELECT location_name, iso3_code, alias, levenshtein(
        translate(s.text, wide, narrow),
        regexp_replace(translate(k.text, wide, narrow), '[^[:ascii:]]', chr(127), 'g')
    )::INT AS distance
    FROM alphabets s JOIN known k ON abs(length(s.text) - length(k.text)) <= 2),
per_code AS (
    SELECT * FROM nearby WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY location_name, iso3_code ORDER BY distance, alias) = 1)
SELECT location_name,
       row_number() OVER (PARTITION BY location_name ORDER BY distance, iso3_code)::INT
           AS suggestion_no,
       iso3_code, alias, distance
FROM per_code QUALIFY suggestion_no <= 3"""
