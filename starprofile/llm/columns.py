"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast the text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and may inline a named
    column into the lambda. A lambda variable is the only binding that it never inlines.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
