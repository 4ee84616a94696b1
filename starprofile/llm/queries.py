"""Full-table ``query(spark, data_dir)`` wrappers for corpus operators, with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.llm import (
    bpe,
    embeddings,
    packing,
    pii,
    quality,
    secret_scan,
    simhash,
    suffixes,
    toxicity,
    warc,
)
from starprofile.llm.vocabulary import get_tokenizer_path
from starprofile.runtime import new_scratch_path, repartition_small_scan

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
PSEUDONYM_KEY_CONF = "spark.starprofile.pseudonym.secret"
_DEMO_PSEUDONYM_KEY = "for trials only"
_TOXICITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with at least one partition per core."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or a public demo key for reproducible trials."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _DEMO_PSEUDONYM_KEY


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates and the smallest id among them."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks_file = get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return bpe.round_trip(read_table(spark, data_dir), ranks_file).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remainder."""
    return suffixes.find_repeated_spans(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)").alias(
            "n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed boilerplate counts and pass/fail flags."""
    return quality.assess_quality(read_table(spark, data_dir)).drop("clean_text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = packing.pack(
        read_table(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    stated_digest = F.substring_index("stated_digest", ":", -1)
    return warc.read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), stated_digest).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII replaced."""
    return pii.pseudonymize(
        read_table(spark, data_dir), get_pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_replaced"),
        F.array_join("pii_kinds", ",").alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for model evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train(docs.filter(~held_out), labels.filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_terms",
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of regex hits."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    ranks_file = get_tokenizer_path("byte_bpe_50k.tiktoken")
    return secret_scan.scan_secrets(read_table(spark, data_dir), ranks_file).select(
        "doc_id",
        *(
            F.size(filter_by_kind(k)).cast("long").alias(f"n_{k}")
            for k in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )
