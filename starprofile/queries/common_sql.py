"""SQL fragments shared by the DuckDB reference queries."""

CELL_COLUMNS = "cause_id, location_id, measure_id, metric_id, age_id, sex_id, year"
STRATUM_COLUMNS = "year, age_id, sex_id"
MAX_NAME_LENGTHS = {
    "cause": 200,
    "location": 200,
    "measure": 100,
    "metric": 50,
    "age": 50,
    "sex": 20,
}
ID_COLUMNS = ", ".join(f"{dim}_id" for dim in MAX_NAME_LENGTHS)
NAME_COLUMNS = ", ".join(f"{dim}_name" for dim in MAX_NAME_LENGTHS)
DALYS = "'DALYs (Disability-Adjusted Life Years)'"

IS_VALID = f"""coalesce(
    {" AND ".join(f"{dim}_id IS NOT NULL" for dim in MAX_NAME_LENGTHS)}
    AND {" AND ".join(f"length({dim}_name) <= {limit}" for dim, limit in MAX_NAME_LENGTHS.items())}
    AND year BETWEEN -32768 AND 32767 AND isfinite(val) AND isfinite(upper) AND isfinite(lower),
    false)"""

DISTINCT_RECORDS = "(SELECT DISTINCT * FROM export_rows)"
VALID_RECORDS = f"(SELECT * REPLACE (year::SMALLINT AS year) FROM {DISTINCT_RECORDS} WHERE {IS_VALID})"
LATEST_RECORDS = f"""(
    SELECT * FROM {VALID_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY {CELL_COLUMNS} ORDER BY released_at DESC, record_id DESC) = 1
)"""

FACTS_WITH_NAMES = """fact_burden JOIN dim_cause USING (cause_id) JOIN dim_measure USING (measure_id)
    JOIN dim_metric USING (metric_id)"""
FACTS_WITH_LOCATIONS = f"{FACTS_WITH_NAMES} JOIN dim_location USING (location_id)"


def render_per_dimension(template: str, separator: str = " UNION ALL ") -> str:
    """Render ``template`` with each dimension's ``{dim}`` and ``{limit}``, and join the results."""
    return separator.join(
        template.format(dim=dim, limit=n) for dim, n in MAX_NAME_LENGTHS.items()
    )
