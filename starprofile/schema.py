"""Table definitions for the star schema and its inputs, and the member names jobs filter on."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

RATE = "Rate"
NUMBER = "Number"
DEATHS = "Deaths"
DALYS = "DALYs (Disability-Adjusted Life Years)"
YLDS = "YLDs"
YLLS = "YLLs"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and file layout."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _build_dimension_spec(
    name: str, name_length: int, **attribute_lengths: int
) -> TableSpec:
    max_lengths = {f"{name}_name": name_length, **attribute_lengths}
    return TableSpec(
        f"dim_{name}",
        {f"{name}_id": "bigint", **dict.fromkeys(max_lengths, "string")},
        key=f"{name}_id",
        optional=tuple(attribute_lengths),
        max_lengths=max_lengths,
    )


# The six dimensions, with the maximum character length of each string column.
DIMENSIONS = {
    "cause": _build_dimension_spec("cause", 200),
    "location": _build_dimension_spec("location", 200, region=100, iso3_code=3),
    "measure": _build_dimension_spec("measure", 100),
    "metric": _build_dimension_spec("metric", 50),
    "age": _build_dimension_spec("age", 50),
    "sex": _build_dimension_spec("sex", 20),
}
DIM_LOCATION = DIMENSIONS["location"]

ID_COLUMNS = tuple(f"{name}_id" for name in DIMENSIONS)
NAME_COLUMNS = tuple(f"{name}_name" for name in DIMENSIONS)
VALUE_COLUMNS = ("val", "upper", "lower")

# The grain identifies the cell an estimate describes. Estimates are never summed across strata.
GRAIN_COLUMNS = (*ID_COLUMNS, "year")
STRATUM_COLUMNS = ("year", "age_id", "sex_id")

# The sixteen fields of an export record, with the star schema's types and constraints.
ESTIMATE = TableSpec(
    "estimate",
    {
        **dict.fromkeys(ID_COLUMNS, "bigint"),
        **dict.fromkeys(NAME_COLUMNS, "string"),
        "year": "smallint",
        **dict.fromkeys(VALUE_COLUMNS, "double"),
    },
    max_lengths={
        f"{name}_name": spec.max_lengths[f"{name}_name"]
        for name, spec in DIMENSIONS.items()
    },
)

FACT_COLUMNS = ("fact_id", *GRAIN_COLUMNS, *VALUE_COLUMNS)

# Partition by measure and metric because nearly every query filters on them. Sorting enables
# data skipping on cause and location via Parquet statistics. fact_id is the last sort key so
# that even a single location's facts can be split across multiple files.
FACTS = TableSpec(
    "fact_burden",
    {
        "fact_id": "bigint",
        **{name: ESTIMATE.columns[name] for name in (*GRAIN_COLUMNS, *VALUE_COLUMNS)},
        "source_file": "string",
    },
    key="fact_id",
    optional=("source_file",),
    partition_by=("measure_id", "metric_id"),
    sort_by=("cause_id", "location_id", "fact_id"),
)

CLUSTER_ASSIGNMENTS = TableSpec(
    "country_cluster",
    {"location_id": "bigint", "cluster_id": "bigint"},
    key="location_id",
)

# Exports are not validated yet, so their year may overflow the fact table's smallint.
EXPORT_FIELDS = {**ESTIMATE.columns, "year": "int"}

EXPORT_ROWS = TableSpec(
    "export_rows",
    {
        "record_id": "bigint",
        "export_id": "bigint",
        "released_at": "timestamp",
        "received_at": "timestamp",
        **EXPORT_FIELDS,
    },
)
EXPORT_LINES = TableSpec(
    "export_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
GAZETTEER = TableSpec(
    "gazetteer", {"alias": "string", "iso3_code": "string", "kind": "string"}
)
BOUNDARY_FEATURES = TableSpec(
    "boundary_features", {"feature_id": "bigint", "feature": "string"}, key="feature_id"
)

STAR_TABLES = (*DIMENSIONS.values(), FACTS)
TABLES = {
    spec.name: spec
    for spec in (
        *STAR_TABLES,
        CLUSTER_ASSIGNMENTS,
        EXPORT_ROWS,
        EXPORT_LINES,
        GAZETTEER,
        BOUNDARY_FEATURES,
    )
}
