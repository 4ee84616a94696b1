"""Text normalization for matching place names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def normalize_text(column: str) -> Column:
    """Trim spaces, lowercase and strip accents (NFKD with combining marks removed).

    Spark has no built-in Unicode normalization, so non-ASCII values go through a Python UDF.
    """
    text = F.col(column)
    is_ascii = F.octet_length(text) == F.length(text)
    normalized_non_ascii = F.arrow_udf(_normalize_batch, "string")(
        F.when(~is_ascii, text)
    )
    return F.when(is_ascii, F.lower(F.trim(text))).otherwise(normalized_non_ascii)


def _normalize_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = pa.array(
        map(_normalize_string, encoded.dictionary.to_pylist()), pa.string()
    )
    return normalized.take(encoded.indices)


def _normalize_string(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text.strip(" ").lower())
    return "".join(char for char in decomposed if unicodedata.category(char)[0] != "M")
