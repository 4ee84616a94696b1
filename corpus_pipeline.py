"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage except the last preserves the document columns. Each stage's output is checkpointed as
Parquet in the shared scratch directory, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.llm import packing, pii, quality, simhash, suffixes
from starprofile.llm.queries import PACKING_TOKENIZER, get_pseudonym_key, read_table
from starprofile.llm.storage import checkpoint_to_parquet
from starprofile.llm.vocabulary import get_tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop short, repetitive or mostly boilerplate documents."""
    return _update_char_count(quality.filter_by_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.deduplicate(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 bytes or more, keeping each only in its first document."""
    return _update_char_count(suffixes.remove_repeated_spans(docs, window=50))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same format and length."""
    return pii.pseudonymize(docs, get_pseudonym_key(spark), kinds_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks into sequences of 2048 tokens."""
    return packing.pack(docs, get_tokenizer_path(PACKING_TOKENIZER), capacity=2048)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
