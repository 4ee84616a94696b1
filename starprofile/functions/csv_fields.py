"""Strict field parsing for a single CSV line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: str) -> Column:
    """Split the column named by ``line`` into unquoted fields; null if quotes are unbalanced."""
    return F.expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN (octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 0
                 THEN transform(regexp_extract_all({line} || ',', r'{_FIELD_PATTERN}'), field ->
                     IF(startswith(field, '"') AND endswith(field, '"'),
                        replace(substr(field, 2, length(field) - 2), '""', '"'), field)) END"""
    )


def parse_as(expr: str, sql_type: str) -> Column:
    """Parse a SQL expression as a non-empty string, finite double or integer; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d``, hexadecimals and padding.
    """
    if sql_type == "string":
        return F.expr(f"nullif({expr}, '')")
    if sql_type == "double":
        cast_expr = f"try_cast({expr} AS DOUBLE)"
        is_valid = f"{expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('Infinity')"
        return F.expr(f"IF({is_valid}, {cast_expr}, NULL)")
    return F.expr(
        f"IF({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({expr} AS {sql_type}), NULL)"
    )
