"""Read and write boundary shapes as GeoJSON.

*Features* are rows of ``feature_id`` and the JSON text ``feature``. *Shapes* are parsed features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.operators.keys import add_row_numbers
from starprofile.runtime import collect_distinct_values

# Properties that hold the country code in published boundary files, in priority order.
CODE_PROPERTIES = ("ISO_A3", "iso_a3")

_POLYGON_TYPE = "array<array<array<double>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited GeoJSON Features, each with a numeric ``id``."""
    return _extract_feature_ids(spark.read.text(path).toDF("feature"))


def read_feature_collections(
    spark: SparkSession, path: str, have_ids: bool = False
) -> DataFrame:
    """Read files that each hold a FeatureCollection or one Feature per line; others are an error.

    Published features seldom have a numeric ``id``. Unless ``have_ids`` says that these do, they
    are numbered in file order. JSON cannot be split, so a FeatureCollection has to fit one task.
    """
    file_path = F.col("_metadata.file_path")
    lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    first_lines = (
        lines.filter("_metadata.file_block_start = 0")
        .select(file_path, "value", F.monotonically_increasing_id().alias("line"))
        .groupBy("file_path")
        .agg(F.get_json_object(F.min_by("value", "line"), "$.type").alias("type"))
    )
    ndjson_files = collect_distinct_values(
        first_lines.filter("type = 'Feature'"), "boundary files"
    )
    is_ndjson = file_path.isin([row.file_path for row in ndjson_files])

    error_message = F.concat(
        file_path, F.lit(" has neither a FeatureCollection nor one Feature per line")
    )
    collection_features = (
        spark.read.json(path, "features array<string>", multiLine=True, mode="FAILFAST")
        .filter(~is_ndjson)
        .select(
            file_path,
            F.lit(0),
            F.posexplode(F.coalesce("features", F.raise_error(error_message))),
        )
    )
    ndjson_features = lines.filter(is_ndjson).select(
        file_path,
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    )
    sort_columns = ["path", "split", "position"]
    features = collection_features.union(ndjson_features).toDF(*sort_columns, "feature")
    if have_ids:
        return _extract_feature_ids(features)
    return add_row_numbers(features, sort_columns, "feature_id").select(
        "feature_id", "feature"
    )


def _extract_feature_ids(json_df: DataFrame) -> DataFrame:
    return json_df.selectExpr(
        "from_json(feature, 'id bigint').id AS feature_id", "feature"
    )


def parse_features(
    features: DataFrame, code_properties: Sequence[str] = CODE_PROPERTIES
) -> DataFrame:
    """Parse each feature, keeping only its country code and geometry.

    ``status`` is ``ok`` for a Polygon or MultiPolygon; both store their coordinates in ``polygons``
    (polygon, ring, point, axis). It is ``no_area`` for other geometries, which are kept as JSON
    text in ``other_geometry``, and ``unreadable`` for invalid JSON.
    """
    # Spark ignores content after the first JSON value. To detect it, wrap the text in an array and
    # require the second element to be a sentinel, hashed from the text so it cannot be spoofed.
    sentinel = F.xxhash64("feature").cast("string")
    wrapped = F.from_json(
        F.concat(
            F.lit('{"items":['), "feature", F.lit(',{"mark":'), sentinel, F.lit("}]}")
        ),
        "items array<struct<properties: map<string, string>, geometry: struct<type: string>, "
        "mark: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_json = F.col("corrupt").isNull() & (F.get("items", 1)["mark"] == sentinel)
    iso3_code = F.coalesce(
        *(F.try_element_at("body.properties", F.lit(p)) for p in code_properties)
    )

    def build_coordinates_expr(sql_type: str) -> str:
        parsed = f"from_json(feature, 'geometry struct<coordinates: {sql_type}>')"
        return f"{parsed}.geometry.coordinates"

    # ``inline`` blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    return (
        features.select("feature_id", "feature", F.inline(F.array(wrapped)))
        .withColumn("body", F.when(is_valid_json, F.get("items", 0)))
        .withColumns({"iso3_code": iso3_code, "geom_type": F.col("body.geometry.type")})
        .selectExpr(
            "feature_id",
            """CASE WHEN body IS NULL THEN 'unreadable'
                    WHEN geom_type IN ('Polygon', 'MultiPolygon') THEN 'ok'
                    ELSE 'no_area' END AS status""",
            "iso3_code",
            "geom_type",
            f"""CASE geom_type WHEN 'Polygon' THEN array({build_coordinates_expr(_POLYGON_TYPE)})
                WHEN 'MultiPolygon' THEN {build_coordinates_expr(f"array<{_POLYGON_TYPE}>")} END AS polygons""",
            """IF(geom_type NOT IN ('Polygon', 'MultiPolygon'),
                  get_json_object(feature, '$.geometry'), NULL) AS other_geometry""",
        )
    )


def to_feature_json() -> Column:
    """Serialize a shape as a GeoJSON Feature with its ID and ``iso3_code`` as its only property."""
    return F.expr("""concat(
            '{"type":"Feature","id":', coalesce(string(feature_id), 'null'),
            ',"properties":', to_json(struct(iso3_code), map('ignoreNullFields', 'false')),
            ',"geometry":', CASE geom_type
                WHEN 'Polygon' THEN to_json(struct(geom_type AS type, polygons[0] AS coordinates))
                WHEN 'MultiPolygon' THEN to_json(struct(geom_type AS type, polygons AS coordinates))
                ELSE coalesce(other_geometry, 'null') END,
            '}')""")


def write_feature_lines(shapes: DataFrame, path: str) -> None:
    """Write shapes to a directory of newline-delimited GeoJSON files."""
    shapes.select(to_feature_json()).write.text(path)


def write_feature_collections(
    shapes: DataFrame, path: str, max_bytes: int = 16 * 2**20
) -> None:
    """Write one FeatureCollection per file, ready for a web map to load directly.

    Each partition is chunked independently. The features in a file total at most ``max_bytes``,
    unless a single feature exceeds that limit.
    """

    def build_collection(features: list[bytes]) -> pa.RecordBatch:
        payload = (
            b'{"type":"FeatureCollection","features":[' + b",".join(features) + b"]}"
        )
        return pa.record_batch({"value": pa.array([payload], pa.string())})

    def chunk_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, n_bytes = [], 0
        for feature in (
            feature for batch in batches for feature in batch[0].to_pylist()
        ):
            if features and n_bytes + len(feature) > max_bytes:
                yield build_collection(features)
                features, n_bytes = [], 0
            features.append(feature)
            n_bytes += len(feature) + 1
        if features:
            yield build_collection(features)

    json_df = shapes.select(to_feature_json().cast("binary").alias("feature"))
    json_df.mapInArrow(chunk_features, "value string").write.option(
        "maxRecordsPerFile", 1
    ).text(path)
