"""Serialization and parsing of WARC 1.1 records and Zstandard-compressed WARC files.

A file starts with a skippable frame that holds the compression dictionary. Each record follows in
its own frame, so it can be decompressed independently using only the dictionary.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

import zstandard

from starprofile.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Skippable frame magic numbers: one reserved for the dictionary, one for padding that is ignored.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
PADDING_FRAME_MAGIC = 0x184D2A50
_FRAME_HEADER_FORMAT = "<II"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_MIN_TRAINING_RECORDS = 32
_READ_CHUNK_BYTES = 2**14


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if ``refers_to`` is set."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    return (
        _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, repeating the records if there are too few for the trainer."""
    samples = list(records) * -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(max_bytes, samples, k=256, d=8).as_bytes()


def build_skippable_header(magic: int, size: int) -> bytes:
    """Build the header of a skippable frame with ``size`` bytes of content."""
    return struct.pack(_FRAME_HEADER_FORMAT, magic, size)


def read_pages(archive: bytes) -> Iterator[dict]:
    """Yield the response and revisit records in an archive. Raises an error if it is corrupt."""
    for record in map(io.BytesIO, _iter_records(archive)):
        if not record.readline().startswith(b"WARC/"):
            raise ValueError("a frame does not begin with a WARC record")
        fields = _read_header_fields(record)
        block = io.BytesIO(record.read(int(fields["content-length"])))
        if record.read() != b"\r\n\r\n":
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not fill its frame"
            )
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _iter_records(archive: bytes) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        if archive.startswith(zstandard.FRAME_HEADER, position):
            record, position = _decompress_frame(archive, position, decompressor)
            yield record
            continue
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, position)
        position += struct.calcsize(_FRAME_HEADER_FORMAT) + size
        if magic & ~0xF != PADDING_FRAME_MAGIC or position > len(archive):
            raise ValueError("the file is cut off, or is not made of Zstandard frames")
        if magic == DICTIONARY_FRAME_MAGIC:
            dictionary = archive[position - size : position]
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary, _ = _decompress_frame(
                    dictionary, 0, zstandard.ZstdDecompressor()
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )


def _decompress_frame(
    data: bytes, start: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``start`` and return its content and end offset."""
    stream, chunks = decompressor.decompressobj(), []
    for offset in range(start, len(data), _READ_CHUNK_BYTES):
        chunks.append(stream.decompress(data[offset : offset + _READ_CHUNK_BYTES]))
        if stream.eof:
            return b"".join(chunks), min(offset + _READ_CHUNK_BYTES, len(data)) - len(
                stream.unused_data
            )
    raise ValueError("the file is cut off inside a frame")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.decode("latin-1").lower()] = value.strip().decode(errors="replace")
    return fields


def _parse_page(fields: dict[str, str], block: BinaryIO) -> dict:
    block.readline()
    http_headers = _read_header_fields(block)
    payload = block.read() if fields["warc-type"] == "response" else None
    url = fields.get("warc-target-uri")
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": fields["warc-type"],
        "payload": payload,
        "payload_bytes": (
            _parse_optional_int(http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "stated_digest": fields.get("warc-payload-digest"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
