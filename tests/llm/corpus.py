"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir

_SYLLABLES = "ba ke mi lo su tra ven dor ül é ñi sch ou ith ar en".split()
# Names that the operators use for their intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = (
    "row host line kept spans variant node start length score kinds a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "İstanbul STRASSE Straße ΟΔΟΣ nbsp em\x1cfs\x85nel",
    "日本語のテキスト、空白なし。🙂👍🏽 é \x00 �",
    "it's we're I'VE   three  spaces \n\n end ",
    "<|endoftext|> 1234567890 ...!!!",
    "a" * 3000,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def assign_doc_ids(
    texts: Iterable[str | None], first_id: int = 0
) -> list[tuple[int, str | None]]:
    return list(enumerate(texts, first_id))


def load_sample_rows(limit: int | None) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet").slice(0, limit)
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def create_test_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a two-partition DataFrame from the rows, with extra columns to expose name collisions."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    df = (
        spark.createDataFrame(table, schema)
        if rows
        else spark.createDataFrame([], schema)
    )
    extra_columns = (
        F.lit("extra").alias(name)
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in column_names
    )
    return df.select("*", *extra_columns).repartition(2)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
