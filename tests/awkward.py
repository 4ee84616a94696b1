"""Small test tables covering edge cases that are allowed but easily overlooked.

All data is synthetic, including the deliberately corrupted names, CSV and JSON.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product

from starprofile.schema import GRAIN_COLUMNS, DALYS, EXPORT_FIELDS

# Several IDs share a name, and some names differ only in case or collide with column names.
DIMENSION_MEMBERS = {
    "cause": {
        1: "Stroke",
        2: "stroke",
        3: "Stroke",
        4: "a.`b`, 'c'\\",
        5: "location_id",
        6: "Ω",
    },
    "measure": {1: "Deaths", 2: DALYS, 3: "YLDs", 4: "YLLs", 5: DALYS, 6: "deaths"},
    "metric": {1: "Number", 2: "Rate", 3: "Rate", 4: "Rate "},
    "age": {1: "All ages", 2: ""},
    "sex": {1: "Both", 2: " NA "},
}
LOCATION_NAMES = [
    "Niger",
    "niger ",
    "NIGERIA",
    "Nigeri",
    "iger",
    "g",
    "Côte d'Azur",
    "Co\N{COMBINING CIRCUMFLEX ACCENT}te d'Azur",
    "CÃ´te d'Azur",
    "ner",
    "",
    " ",
    "NA",
    "%",
    "_iger",
    "N.ger",
    "Nigre",
    'The "Old", Town',
    "two\nlines",
    "return\r\nhere",
    "back\\slash",
    "#hash",
    "\tTab",
    "𝕏" * 3 + "😀" * 197,
    "Ærø",
    "Ero",
    "Lagos",
    "Lago",
    "xy",
    "null",
]
GAZETTEER_ROWS = [
    ("Niger", "NER", "name"),
    ("Niger", "NER", "name"),
    ("Niger", "NGA", "subdivision"),
    ("Nigeria", "NGA", "name"),
    ("Upper Nigeria", "AAA", "name"),
    ("NER", "NER", "code"),
    ("XYZ", "XYZ", "code"),
    ("Lagos", "PRT", "subdivision"),
    ("Lagos", "NGA", "subdivision"),
    (" Côte d'Azur ", "FRA", "subdivision"),
    ("CÃ´te d'Azur", "MCO", "override"),
    ("CÃ´te d'Azur", "FRA", "override"),
    ("NIGERIA", "NER", "override"),
    (" ", "BLK", "override"),
    ("", "NIL", "name"),
    ("Ærøs", "DNK", "subdivision"),
    ("Erø", "DNK", "name"),
    ("Y", "YYY", "name"),
]
COUNTRY_CODES = ["NER", "NGA", "FRA", "ner", "-99", "", None]
STRATA = [(2023, 1, 1), (2020, 1, 1), (2023, 2, 2), (-32768, 1, 1)]
# Ties, rounding edge cases, zeros and negative values.
EDGE_CASE_VALUES = [
    0.0,
    0.0,
    2.675,
    0.125,
    1.005,
    16.0,
    50.0,
    100.0,
    100.0,
    -3.5,
    -0.001,
    1e-9,
    123456789.125,
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    location_ids = [-7, 0, 2**40, *range(3, len(LOCATION_NAMES))]
    members = {**DIMENSION_MEMBERS, "location": dict(zip(location_ids, LOCATION_NAMES))}
    facts = _generate_facts(rng, [*location_ids[:-1], 999])
    records = _generate_export_records(rng, facts, members)
    dimensions = {
        f"dim_{dimension}": [
            {f"{dimension}_id": key, f"{dimension}_name": name}
            for key, name in names_by_id.items()
        ]
        for dimension, names_by_id in members.items()
    }
    for location in dimensions["dim_location"]:
        location["region"] = rng.choice(["North", "north", "(none)", "(all)", "", None])
        location["iso3_code"] = rng.choice(COUNTRY_CODES)
    clusters = {
        key: rng.choice([-1, 3, 2**40]) for key in [*location_ids[5:], 999, 1000]
    } | {location_ids[0]: 9}
    return dimensions | {
        "fact_burden": facts,
        "export_rows": records,
        "export_lines": _generate_export_lines(rng, records),
        "country_cluster": [
            {"location_id": key, "cluster_id": c} for key, c in clusters.items()
        ],
        "gazetteer": [
            dict(zip(("alias", "iso3_code", "kind"), row)) for row in GAZETTEER_ROWS
        ],
        "boundary_features": [
            {"feature_id": 700 * i - 700, "feature": text}
            for i, text in enumerate(_generate_features())
        ],
    }


def _generate_facts(rng: random.Random, location_ids: list[int]) -> list[dict]:
    """Generate facts with gaps, duplicates, a constant cause, an empty layer and orphaned keys."""
    facts = []
    member_ids = [1, 2, 3, 4, 5, 99]
    for location, cause, measure, metric in product(
        location_ids, member_ids, member_ids, range(1, 6)
    ):
        if (cause, measure) == (4, 1):
            continue
        for year, age, sex in STRATA[: 1 + location % len(STRATA)]:
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                val = (
                    rng.choice(EDGE_CASE_VALUES)
                    if measure in (1, 3)
                    else round(rng.uniform(0, 900), 3)
                )
                val = (0.0 if measure == 1 else 0.1) if cause == 5 else val
                cell = dict(
                    zip(
                        GRAIN_COLUMNS,
                        (cause, location, measure, metric, age, sex, year),
                    )
                )
                upper_offset, lower_offset = rng.choices([1, 0, -2], [20, 3, 1], k=2)
                facts.append(
                    cell
                    | {
                        "val": val,
                        "upper": val + upper_offset,
                        "lower": val - lower_offset,
                    }
                )
    for fact, fact_id in zip(facts, rng.sample(range(-50, 3 * len(facts)), len(facts))):
        fact["fact_id"] = fact_id
    return facts


def _generate_export_records(
    rng: random.Random, facts: list[dict], members: dict
) -> list[dict]:
    """Generate duplicates, revisions and new locations, injecting faults only if export_id > 2."""
    faults = [
        *({column: None} for column in EXPORT_FIELDS),
        {"val": math.nan},
        {"upper": math.inf},
        {"val": -math.inf},
        {"year": 32768},
        {"sex_name": "x" * 21},
        {"sex_name": "😀" * 20},
        {"location_name": "y" * 201},
        {"location_name": "Lagos"},
        {"cause_name": "STROKE"},
        {"val": None, "year": -32769},
    ]
    oversampled_facts = [
        fact for fact in facts if fact["measure_id"] == 2 and fact["metric_id"] == 2
    ]
    records = []
    for record_id, fact in enumerate(
        rng.choices(facts, k=500) + rng.choices(oversampled_facts, k=400)
    ):
        export_id = rng.randrange(6)
        released_at = datetime(2025, 1, 1 + export_id // 2, 23, 30, tzinfo=UTC)
        delay = timedelta(
            hours=rng.choice([0, 168, 900]), microseconds=rng.randrange(2)
        )
        record = fact | rng.choice(
            [{}, {}, {"val": rng.choice(EDGE_CASE_VALUES)}, {"lower": -1.0}]
        )
        if rng.random() < 0.1:
            record["location_id"] = rng.randrange(5000, 5020)
        for dimension, names_by_id in members.items():
            key = record[f"{dimension}_id"]
            record[f"{dimension}_name"] = names_by_id.get(key, LOCATION_NAMES[key % 17])
        if export_id > 2 and rng.random() < 0.3:
            record |= rng.choice(faults)
        record |= {"record_id": record_id - 5, "export_id": export_id}
        record |= {"released_at": released_at, "received_at": released_at + delay}
        records += [record] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(records)
    return records


def _generate_export_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    """Generate CSV files with unusual names, shuffled columns, line number gaps and bad values."""
    edge_case_fields = [
        "",
        '""',
        "n/a",
        "NaN",
        "1e999",
        "1e2",
        "+7",
        " 7",
        "7d",
        "0x7",
        ".5",
        "7.",
        "9" * 20,
    ]

    def format_field(value: object, quote_all: bool) -> str:
        text = "" if value is None else " ".join(str(value).splitlines())
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set(',"')
            else text
        )

    lines = [{"file_name": "header only.csv", "line_no": 1, "line_text": "year"}]
    for file_idx, file_name in enumerate(
        ["b.csv", "B.csv", "é/x=1 %2F+.csv", "007", "", "_hidden"]
    ):
        columns = rng.sample(
            [*EXPORT_FIELDS, "population_group_id"], 17 if file_idx else 15
        )
        header = ",".join(format_field(column, file_idx % 2) for column in columns)
        text_by_line_no = {1: "\N{BOM}" * (file_idx % 3 == 1) + header}
        for line_no in rng.sample(range(2, 70), 60):
            record = rng.choice(records)
            fields = [
                format_field(record.get(column, 1), file_idx % 2) for column in columns
            ]
            if rng.random() < 0.3:
                fields[rng.randrange(len(fields))] = rng.choice(edge_case_fields)
            line = ",".join(fields)
            malformed_lines = [
                "",
                " ",
                header,
                line + ",",
                line[:20],
                '"' + line,
                line + '"',
            ]
            text_by_line_no[line_no] = (
                rng.choice(malformed_lines) if rng.random() < 0.15 else line
            )
        lines += [
            {"file_name": file_name, "line_no": n, "line_text": t}
            for n, t in text_by_line_no.items()
        ]
    return lines


def _generate_features() -> list[str | None]:
    square = [
        [0, 0],
        [2, 0.01],
        [4, 0],
        [4, 4],
        [4, 4],
        [1e-7, 4.000000000000001],
        [0, 0],
    ]
    hole = [[1, 1], [1, 2], [2, 2], [1, 1]]

    def make_feature(
        properties: dict | None,
        geometry_type: str | None = "Polygon",
        coordinates: object = None,
    ) -> str:
        geometry = geometry_type and {
            "coordinates": [square] if coordinates is None else coordinates,
            "type": geometry_type,
        }
        return json.dumps(
            {"geometry": geometry, "properties": properties, "type": "Feature"}
        )

    valid_feature = make_feature(
        {"ISO_A3": "NER", "nested": {"iso_a3": [1]}, "number": 5}
    )
    return [
        valid_feature,
        valid_feature,
        " \n" + valid_feature.replace(", ", ",\n") + "\n",
        make_feature(
            {"iso_a3": "NGA", "ISO_A3": None}, "MultiPolygon", [[square, hole], [hole]]
        ),
        make_feature({"iso_a3": "NGA", "ISO_A3": "-99"}),
        make_feature({"Iso_A3": "NGA"}),
        make_feature({"ISO_A3": ""}),
        make_feature({"ISO_A3": 'é"\\'}),
        make_feature(None),
        make_feature({"ISO_A3": "FRA"}, None),
        make_feature({"ISO_A3": "FRA"}, "Point", [1, 2]),
        make_feature({"ISO_A3": "FRA"}, "MultiLineString"),
        make_feature({"ISO_A3": "FRA"}, "MultiPolygon", []),
        None,
        "",
        valid_feature[:-1],
        valid_feature[:60],
        valid_feature + "}",
        valid_feature + " x",
        valid_feature.replace('"', "'"),
    ]
