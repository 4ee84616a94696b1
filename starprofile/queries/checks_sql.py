"""DuckDB reference SQL for the queries in :mod:`starprofile.queries.checks`."""

from starprofile.queries.common_sql import (
    CELL_COLUMNS,
    DALYS,
    FACTS_WITH_LOCATIONS,
    MAX_NAME_LENGTHS,
    LATEST_RECORDS,
    DISTINCT_RECORDS,
    STRATUM_COLUMNS,
    render_per_dimension,
)

FACTS_PREVIEW = f"""
SELECT fact_id, cause_name, location_name, measure_name, metric_name, val
FROM {FACTS_WITH_LOCATIONS} ORDER BY fact_id LIMIT 10"""

_DIMENSION_ROW_COUNTS = render_per_dimension(
    """
    SELECT 'dim_{dim}', count(*),
           count(*) FILTER ({dim}_id NOT IN (SELECT {dim}_id FROM fact_burden)) FROM dim_{dim}"""
)
TABLE_ROW_COUNTS = f"""
SELECT 'fact_burden' AS table_name, count(*) AS n_rows, NULL::BIGINT AS n_unused FROM fact_burden
UNION ALL
SELECT 'country_cluster', count(*),
       count(*) FILTER (location_id NOT IN (SELECT location_id FROM fact_burden))
FROM country_cluster
UNION ALL {_DIMENSION_ROW_COUNTS}"""

_PRIMARY_KEYS = {
    **{f"dim_{dim}": f"{dim}_id" for dim in MAX_NAME_LENGTHS},
    "fact_burden": "fact_id",
    "country_cluster": "location_id",
}
_VALUE_COLUMNS = ("val", "upper", "lower")
_REQUIRED_COLUMNS = [
    *_PRIMARY_KEYS.items(),
    *((f"dim_{dim}", f"{dim}_name") for dim in MAX_NAME_LENGTHS),
    *(
        ("fact_burden", column)
        for column in (*CELL_COLUMNS.split(", "), *_VALUE_COLUMNS)
    ),
    ("country_cluster", "cluster_id"),
]
# Each entry is (table, column, violation name, violation predicate), with the column aliased as x.
_CONSTRAINTS = [
    *(
        (*key, "not_a_key", "true GROUP BY x HAVING count(x) <> 1")
        for key in _PRIMARY_KEYS.items()
    ),
    *((table, column, "null", "x IS NULL") for table, column in _REQUIRED_COLUMNS),
    *(
        (f"dim_{d}", f"{d}_name", "too_long", f"length(x) > {n}")
        for d, n in MAX_NAME_LENGTHS.items()
    ),
    ("dim_location", "region", "too_long", "length(x) > 100"),
    ("dim_location", "iso3_code", "too_long", "length(x) > 3"),
    ("fact_burden", "year", "out_of_range", "x NOT BETWEEN -32768 AND 32767"),
    *(
        ("fact_burden", column, "not_finite", "NOT isfinite(x)")
        for column in _VALUE_COLUMNS
    ),
    *(
        (
            "fact_burden",
            key,
            "orphaned",
            f"x NOTNULL AND NOT EXISTS (FROM {table} WHERE {key} = x)",
        )
        for table, key in _PRIMARY_KEYS.items()
        if table.startswith("dim_")
    ),
]
CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}: {violation}' AS constraint_name,
               count(*) AS n_violations
        FROM (SELECT x FROM (SELECT {column} AS x FROM {table}) WHERE {predicate})"""
    for table, column, violation, predicate in _CONSTRAINTS
)

EXPORTED_MEMBERS = render_per_dimension("""
    SELECT '{dim}' AS dimension, {dim}_id AS member_id, {dim}_name AS member_name,
           count(DISTINCT record_id) AS n_records,
           count(*) OVER (PARTITION BY {dim}_id) > 1 AS conflicting
    FROM export_rows WHERE {dim}_id IS NOT NULL AND {dim}_name IS NOT NULL
    GROUP BY {dim}_id, {dim}_name""")

_EXPORTED_IDS = render_per_dimension("""
    SELECT '{dim}' AS dimension, {dim}_id AS member_id, count(DISTINCT {dim}_name) AS n_names,
           count(DISTINCT record_id) AS n_records,
           {dim}_id IN (SELECT {dim}_id FROM dim_{dim}) AS is_stored
    FROM export_rows GROUP BY {dim}_id""")
MEMBER_KEY_CONFLICTS = f"""
WITH ids AS ({_EXPORTED_IDS})
SELECT dimension, member_id, 'null_key' AS violation, n_names, n_records
FROM ids WHERE member_id IS NULL
UNION ALL
SELECT dimension, member_id, 'several_names', n_names, n_records
FROM ids WHERE member_id IS NOT NULL AND n_names > 1
UNION ALL
SELECT dimension, member_id, 'already_stored', n_names, n_records FROM ids WHERE is_stored"""

ORPHANED_IDS = render_per_dimension("""
    SELECT DISTINCT record_id, '{dim}' AS dimension, {dim}_id AS member_id, export_id
    FROM export_rows ANTI JOIN dim_{dim} USING ({dim}_id) WHERE {dim}_id IS NOT NULL""")

_MEMBER_CHECKS = render_per_dimension(
    """CASE WHEN {dim}_id IS NULL THEN 'null' END AS {dim}_id,
       CASE WHEN {dim}_name IS NULL THEN 'null'
            WHEN length({dim}_name) > {limit} THEN 'too_long' END AS {dim}_name""",
    ", ",
)
_VALUE_CHECKS = ", ".join(
    f"CASE WHEN {v} IS NULL THEN 'null' WHEN NOT isfinite({v}) THEN 'not_finite' END AS {v}"
    for v in ("val", "upper", "lower")
)
COLUMN_VIOLATIONS = f"""
SELECT record_id, column_name, violation, export_id FROM (
    UNPIVOT (
        SELECT record_id, export_id, {_MEMBER_CHECKS}, {_VALUE_CHECKS},
               CASE WHEN year IS NULL THEN 'null'
                    WHEN year NOT BETWEEN -32768 AND 32767 THEN 'out_of_range' END AS year
        FROM {DISTINCT_RECORDS})
    ON COLUMNS(* EXCLUDE (record_id, export_id)) INTO NAME column_name VALUE violation)"""

EXPORT_DIFFERENCES = f"""
WITH stored AS (
    SELECT * FROM fact_burden QUALIFY fact_id = max(fact_id) OVER (PARTITION BY {CELL_COLUMNS}))
SELECT {CELL_COLUMNS},
       CASE WHEN f.fact_id IS NULL THEN 'new'
            WHEN r.val = f.val AND r.upper = f.upper AND r.lower = f.lower THEN 'same'
            ELSE 'revised' END AS status,
       f.val AS old_val, r.val AS new_val, (r.val - f.val) / nullif(f.val, 0) AS relative_change
FROM {LATEST_RECORDS} r LEFT JOIN stored f USING ({CELL_COLUMNS})"""

DUPLICATE_CELLS = f"""
SELECT {CELL_COLUMNS}, count(*) AS n_facts, max(fact_id) AS last_fact_id,
       arg_max(val, fact_id) AS last_val, avg(val) AS mean_val,
       count(DISTINCT (val, upper, lower)) > 1 AS conflicting
FROM fact_burden GROUP BY {CELL_COLUMNS} HAVING count(*) > 1"""

MISSING_CELLS = f"""
SELECT *, count(*) OVER (PARTITION BY location_id, {STRATUM_COLUMNS}) AS n_missing FROM (
    SELECT {CELL_COLUMNS}
    FROM (SELECT DISTINCT cause_id, measure_id, metric_id FROM fact_burden),
         (SELECT DISTINCT location_id, {STRATUM_COLUMNS} FROM fact_burden)
    EXCEPT SELECT {CELL_COLUMNS} FROM fact_burden)"""

BOUNDS_VIOLATIONS = """
SELECT fact_id, location_id, val, upper, lower,
       CASE WHEN lower > upper THEN 'bounds_swapped' WHEN val > upper THEN 'above_upper'
            ELSE 'below_lower' END AS violation,
       CASE violation WHEN 'bounds_swapped' THEN lower - upper WHEN 'above_upper' THEN val - upper
            ELSE lower - val END AS excess
FROM fact_burden WHERE val NOT BETWEEN lower AND upper"""

DALY_MISMATCHES = f"""
SELECT *, dalys - (ylds + ylls) AS gap FROM (
    SELECT cause_id, location_id, metric_id, {STRATUM_COLUMNS},
           arg_max(val, fact_id) FILTER (measure_name = {DALYS}) AS dalys,
           arg_max(val, fact_id) FILTER (measure_name = 'YLDs') AS ylds,
           arg_max(val, fact_id) FILTER (measure_name = 'YLLs') AS ylls
    FROM fact_burden JOIN dim_measure USING (measure_id) GROUP BY ALL)
WHERE abs(gap) > 0.01"""
