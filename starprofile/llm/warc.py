"""Read and write web pages as dictionary-compressed WARC files."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starprofile.llm.columns import to_utf8_bytes
from starprofile.llm.tasks import rebatch_by_bytes
from starprofile.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    PADDING_FRAME_MAGIC,
    build_page_record,
    read_pages,
    build_skippable_header,
    train_dictionary,
)
from starprofile.operators.joins import skew_aware_join
from starprofile.runtime import (
    run_concurrently,
    resolve_hadoop_path,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

ARCHIVE_SUFFIX = ".warc.zst"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
    }
)
# A dictionary mainly helps at the start of a record; later bytes match within the record itself.
_TRAINING_BYTES_PER_RECORD = 16 * 2**10
_READ_BATCH_BYTES = 4 * 2**20
# Object stores implement rename as a copy, so renaming files sequentially is far too slow.
_MAX_CONCURRENT_RENAMES = 64


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 * 2**20,
    dictionary_bytes: int = 110 * 2**10,
    training_records: int = 1000,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. Rows tied for that
    id are all responses, and null ids sort last. A null html is written as an empty payload. A
    null or empty url is read back as null; spaces and control characters in a url are
    percent-encoded. Empty input produces no archives.

    All files share one dictionary, trained on at most ``training_records`` records. A file is
    closed once it reaches ``archive_bytes``. Writes go through Spark's output committer, so any
    file system is supported and task retries do not leave duplicate files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _mark_revisits(pages, min_revisit_bytes).withColumn("date", F.lit(date))
    samples = _sample_training_records(records, pages.count(), training_records)
    dictionary = train_dictionary(samples, dictionary_bytes) if samples else b""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "payload")
            for row in batch.to_pylist()
        )
        serialized = (build_page_record(**row) for row in rows)
        for archive in _build_archives(serialized, dictionary, level, archive_bytes):
            yield pa.record_batch({"archive": [archive]})

    archives = records.mapInArrow(compress_batches, "archive binary")
    text_rows = archives.select(F.col("archive").cast("string"))
    text_rows.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    _rename_archives(pages.sparkSession, output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per response or revisit record in the directory's ``.warc.zst`` files.

    Each file is read by a single task. A revisit has a null ``payload``, and its ``payload_bytes``
    and ``stated_digest`` describe the page it ``refers_to``.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for page in read_pages(content.as_py()):
                rows.append({**page, "archive": path.as_py()})
                n_bytes += len(page["payload"] or b"") + len(rows[-1]["archive"])
                if n_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Set ``refers_to`` on pages with duplicate payloads. Only digests are shuffled to find them."""
    payloads = pages.select(
        "page_id",
        "url",
        to_utf8_bytes("html").alias("payload"),
        F.sha2(to_utf8_bytes("html"), 256).alias("digest"),
    )
    duplicate_digests = materialize(
        payloads.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1"),
        "repeated-payloads",
    )
    return skew_aware_join(
        payloads, duplicate_digests, ["digest"], "page_id", "left"
    ).select(*payloads.columns, F.nullif("original", "page_id").alias("refers_to"))


def _sample_training_records(
    records: DataFrame, n_records: int, sample_size: int
) -> list[bytes]:
    sample_hash = F.xxhash64("page_id", "url")
    sampled_rows = (
        records.where(F.pmod(sample_hash, max(1, n_records // sample_size)) == 0)
        .withColumn("payload", F.substring("payload", 1, _TRAINING_BYTES_PER_RECORD))
        .orderBy(sample_hash)
        .take(sample_size)
    )
    return [
        build_page_record(**row.asDict()) for row in sampled_rows or records.take(1)
    ]


def _build_archives(
    records: Iterator[bytes], dictionary: bytes, level: int, max_bytes: int
) -> Iterator[bytes]:
    """Yield the contents of each archive file, minus the final byte.

    Spark's text writer appends a newline, which becomes the content of the trailing padding frame.
    """
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = map(compressor.compress, records)
    for first_frame in frames:
        archive = bytearray(
            build_skippable_header(DICTIONARY_FRAME_MAGIC, len(dictionary))
        )
        archive += dictionary + first_frame
        while len(archive) < max_bytes and (frame := next(frames, None)):
            archive += frame
        yield bytes(archive + build_skippable_header(PADDING_FRAME_MAGIC, 1))


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename output files to the archive suffix, since Spark's writer has no option to set it."""
    file_system, path = resolve_hadoop_path(spark.sparkContext, output_dir)
    files = file_system.listStatus(path)

    def rename_shard(shard: int) -> None:
        for index in range(shard, len(files), _MAX_CONCURRENT_RENAMES):
            status = files[index]
            source_path = status.getPath().toString()
            if source_path.endswith(".txt") and status.getLen():
                _, target_path = resolve_hadoop_path(
                    spark.sparkContext,
                    source_path.removesuffix(".txt") + ARCHIVE_SUFFIX,
                )
                if not file_system.rename(status.getPath(), target_path):
                    raise OSError(f"could not rename {source_path}")

    shards = range(min(len(files), _MAX_CONCURRENT_RENAMES))
    run_concurrently(spark, {shard: partial(rename_shard, shard) for shard in shards})
