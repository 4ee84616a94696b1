"""Read and write CSV exports: UTF-8, one record per line, embedded quotes escaped by doubling.

Spark's CSV reader applies one file's header to a whole directory and does not expose line numbers.
Exports vary in column order and rejected records must be traceable, so they are read as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starprofile.functions.csv_fields import parse_as, split_fields
from starprofile.operators.joins import broadcast_by_row_count
from starprofile.runtime import materialize, materialize_and_count
from starprofile.schema import ESTIMATE, EXPORT_FIELDS

_BYTE_ORDER_MARK = r"^\x{FEFF}"
_PARTS_SUFFIX = ".parts"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, resolving columns by each file's own header.

    Each non-empty line after the header yields a row with ``file_name``, ``source_file`` (the full
    path), ``line_no``, ``line_text``, ``malformed`` and the sixteen export fields; other columns
    are dropped. A line is malformed if it has an unclosed quote or its field count differs from
    the header's. A field is null if the line is malformed, or if the field is missing, empty or
    cannot be parsed as its type.

    Large files are read in parallel splits.
    """
    lines = _read_lines(spark, path)
    splits = broadcast_by_row_count(
        *materialize_and_count(_compute_split_metadata(lines), "csv-splits")
    )
    typed_columns = (
        parse_as(f"get(fields, slots[{i}])", sql_type).alias(name)
        for i, (name, sql_type) in enumerate(EXPORT_FIELDS.items())
    )
    return (
        lines.join(splits, ["path", "split_start"])
        .withColumn(
            "line_no", F.expr("skipped + lines_before + position - first_position + 1")
        )
        .filter("line_no > skipped + 1 AND line_text <> ''")
        .withColumn("fields", split_fields("line_text"))
        .withColumn("malformed", F.expr("(array_size(fields) = n_fields) IS NOT TRUE"))
        .withColumn("fields", F.expr("IF(malformed, NULL, fields)"))
        .select(
            "file_name",
            "source_file",
            "line_no",
            "line_text",
            "malformed",
            *typed_columns,
        )
    )


def compute_file_stats(records: DataFrame) -> DataFrame:
    """Return the record count, byte count and checksum per file of :func:`read_export` output."""
    return records.groupBy("file_name", "source_file").agg(
        F.count("*").alias("n_records"),
        F.sum(F.octet_length("line_text")).alias("n_bytes"),
        F.bit_xor(F.xxhash64("line_no", "line_text")).alias("checksum"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file split and a ``position`` that increments within that split.

    The result is materialized because Spark may split the files differently in a later job.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    if {"export", "skipped"} <= set(raw_df.columns):
        file_name_expr = (
            f"url_decode(left(export, length(export) - {len(_PARTS_SUFFIX)}))"
        )
        source_expr = "substring_index(_metadata.file_path, '/skipped=', 1)"
        skipped_expr = "bigint(skipped)"
    else:
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        source_expr = "_metadata.file_path"
        skipped_expr = "0L"
    lines = raw_df.selectExpr(
        f"{file_name_expr} AS file_name",
        f"{source_expr} AS source_file",
        f"{skipped_expr} AS skipped",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    return materialize(lines, "csv-lines")


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each file split's line offset and the index of each field in its file's header."""
    field_indices = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in EXPORT_FIELDS
    )
    file_window = Window.partitionBy("path").orderBy("split_start")
    return (
        lines.selectExpr(
            "path",
            "split_start",
            "position",
            "IF(split_start = 0, line_text, NULL) AS text",
        )
        .groupBy("path", "split_start")
        .agg(
            F.min("position").alias("first_position"),
            F.count("*").alias("n_lines"),
            F.min_by("text", "position").alias("first_line"),
        )
        .select(
            "*",
            (F.sum("n_lines").over(file_window) - F.col("n_lines")).alias(
                "lines_before"
            ),
            F.first("first_line").over(file_window).alias("header"),
        )
        .withColumn("header", F.regexp_replace("header", _BYTE_ORDER_MARK, ""))
        .withColumn("names", split_fields("header"))
        .selectExpr(
            "path",
            "split_start",
            "first_position",
            "lines_before",
            "array_size(names) AS n_fields",
            f"array({field_indices}) AS slots",
        )
    )


def write_lines(lines: DataFrame, path: str, lines_per_part: int = 250_000) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as CSV files.

    To avoid writing a large file in a single task, each file is split into parts that repeat its
    header, under ``export=<file_name>.parts/skipped=<lines before the part>/``.
    :func:`read_export` restores the original file names and line numbers from this layout.
    """
    part_lines = lines.selectExpr(
        f"url_encode(file_name) || '{_PARTS_SUFFIX}' AS export",
        f"greatest(line_no - 2, 0) div {lines_per_part} * {lines_per_part} AS skipped",
        "line_no",
        "line_text",
    )
    repeated_headers = (
        part_lines.filter(f"line_no > {lines_per_part + 1}")
        .select("export", "skipped")
        .distinct()
        .join(part_lines.filter("line_no = 1").drop("skipped"), "export")
        .withColumn("line_no", F.col("skipped") + 1)
    )
    # Fill gaps in line_no with empty lines so that subsequent lines keep their numbers.
    part_window = Window.partitionBy("export", "skipped").orderBy("line_no")
    (
        part_lines.unionByName(repeated_headers)
        .withColumn("gap", F.col("line_no") - F.lag("line_no").over(part_window) - 1)
        .sortWithinPartitions("export", "skipped", "line_no")
        .selectExpr(
            "export", "skipped", r"repeat('\n', int(coalesce(gap, 0))) || line_text"
        )
        .write.partitionBy("export", "skipped")
        # Disable the per-file record limit: a part's second file would have no header.
        .option("maxRecordsPerFile", 0)
        .text(path)
    )


def write_flat_facts(
    facts: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write denormalized facts to a CSV directory, preserving strings and numeric precision."""
    facts.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_flat_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_flat_facts` output, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(f"fact_id bigint, {ESTIMATE.ddl}").options(
        **_CSV_OPTIONS
    )
    # Stored names are never null, so an empty field represents an empty string.
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).fillna("")
