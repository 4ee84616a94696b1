import hashlib
import struct
from collections import Counter

import pytest
import zstandard

from starprofile.llm import warc
from starprofile.llm.warc_format import read_pages
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text

SCHEMA = "page_id long, url string, html string"
URL = "https://example.org/"
JUST_ENOUGH, TOO_SHORT = "é" * 50, "x" * 99
# (page, ID of the page its revisit record should refer to, or None for a response record)
PAGE_CASES = [
    ((5, URL, JUST_ENOUGH), -3),
    ((-3, URL, JUST_ENOUGH), None),
    ((-3, URL, JUST_ENOUGH), None),
    ((None, URL, JUST_ENOUGH), -3),
    ((6, None, TOO_SHORT), None),
    ((7, URL, TOO_SHORT), None),
    ((8, URL + "ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), None),
    ((9, URL, generate_text(0, 50_000)), None),
    *(((10 + i, URL, text), None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        ((100 + i, f"{URL}{i}", f"<html><p>{generate_text(i, 60)}</p></html>"), None)
        for i in range(200)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = create_test_df(spark, [page for page, _ in PAGE_CASES], SCHEMA)
    warc.write_archives(
        pages_df, str(path), archive_bytes=20_000, dictionary_bytes=8000
    )
    return path


def test_pages_round_trip_as_response_or_revisit_records(spark, folder):
    expected = Counter()
    for (page_id, url, html), original_id in PAGE_CASES:
        payload = (html or "").encode()
        content = ("response", payload) if original_id is None else ("revisit", None)
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        expected[page_id, url, *content, len(payload), digest, original_id] += 1
    assert (
        Counter(row[:-1] for row in warc.read_archives(spark, str(folder)).collect())
        == expected
    )


def test_each_record_is_an_independent_zstd_frame_using_the_file_dictionary(folder):
    files = list(folder.glob("*.warc.zst"))
    n_records = 0
    bytes_with_dict = 0
    bytes_without_dict = 0
    for content in (file.read_bytes() for file in files):
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        remaining = content[8 + size :]
        while remaining.startswith(zstandard.FRAME_HEADER):
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
                != 0
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            record = decompressor.decompress(remaining)
            assert (
                record.startswith(b"WARC/1.1\r\n")
                and record.count(b"WARC-Record-ID") == 1
            )
            bytes_with_dict += len(remaining) - len(decompressor.unused_data)
            bytes_without_dict += len(zstandard.compress(record))
            remaining = decompressor.unused_data
            n_records = n_records + 1
        assert remaining == struct.pack("<II", 0x184D2A50, 1) + b"\n"
    assert (
        len(files) > 2
        and n_records == len(PAGE_CASES)
        and bytes_with_dict < 0.9 * bytes_without_dict
    )


def test_truncated_file_raises(folder):
    # Simulate corruption by truncating a valid archive.
    truncated = next(folder.glob("*.warc.zst")).read_bytes()[:-30]
    with pytest.raises(ValueError, match="cut off"):
        list(read_pages(truncated))


def test_single_page_url_is_percent_encoded_to_prevent_header_injection(
    spark, tmp_path
):
    warc.write_archives(
        create_test_df(spark, [(1, "a b\r\nPage-ID: 2", None)], SCHEMA),
        f"{tmp_path}/one",
    )
    (record,) = warc.read_archives(spark, f"{tmp_path}/one").collect()
    assert record[:4] == (1, "a%20b%0D%0APage-ID:%202", "response", b"")


def test_empty_table(spark, tmp_path):
    warc.write_archives(create_test_df(spark, [], SCHEMA), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []
