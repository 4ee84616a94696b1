"""All credentials in these tests are synthetic."""

import hashlib
import random
import re
import string
import time
import uuid
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starprofile.llm import queries, secret_scan
from starprofile.llm.vocabulary import read_ranks, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    assign_doc_ids,
    generate_text,
    load_sample_rows,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""


@cache
def scanner():
    return secret_scan.SecretScanner(
        read_ranks(get_tokenizer_path(RANKS_FILE)), 20, 1.9
    )


def random_string(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_pattern_spans(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "PASSWD",
    "=",
    ": ",
    '"',
    " ",
    "🙂",
    "AKIA",
    "0" * 8,
    "abc",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_secrets_equal_regex_matches_meeting_min_length(text):
    assert [
        span for span in scanner().find(text) if span[0] != "random"
    ] == find_pattern_spans(text)


def test_detects_random_strings_by_token_efficiency():
    detections = [
        scanner().find(f"use {random_string(seed)} here") for seed in range(300)
    ]
    assert detections.count([("random", 4, 36)]) >= 297


@pytest.mark.parametrize(
    "public",
    [
        str(uuid.UUID(int=random.Random(1).getrandbits(128))),
        hashlib.sha256(b"").hexdigest().upper(),
        f"sha384-{random_string(2, 64)}",
        f"checksum: {random_string(3)}",
        "getElementsByClassName2",
        "/usr/lib/x86_64-linux-gnu/libxkbcommon",
        "Donaudampfschifffahrtskapitaen",
        "2024-02-29T10-00-00Z_20240229",
    ],
)
def test_does_not_flag_digests_or_identifiers(public):
    assert scanner().find(f"see {public}.") == []


@pytest.mark.parametrize("unit", ["a", "a-", "aB", "token=", "/", "T-"])
def test_scans_long_repetitive_input_in_subquadratic_time(unit):
    start_time = time.process_time()
    scanner().find(unit * 100_000 + "x9Q" * 9 + "00000")
    assert time.process_time() - start_time < 10


def test_returns_secret_spans_and_redacted_text_per_row(spark):
    text_with_secrets = (
        f"{generate_text(0, 20_000)} 🙂 token={'ab12' * 6} and {random_string(0)}"
    )
    rows = [
        *assign_doc_ids(EDGE_CASE_TEXTS),
        (50, text_with_secrets),
        (50, text_with_secrets),
        (None, text_with_secrets),
    ]
    actual = secret_scan.scan_secrets(
        create_test_df(spark, rows), get_tokenizer_path(RANKS_FILE)
    ).collect()
    offset = text_with_secrets.index("token=")
    spans = (
        ("assign", offset, offset + 30),
        ("hex", offset + 6, offset + 30),
        ("random", offset + 35, len(text_with_secrets)),
    )
    redacted = text_with_secrets[:offset] + "[SECRET] and [SECRET]"
    expected = {
        text_with_secrets: (spans, redacted),
        "a" * 3000: ((("hex", 0, 3000),), "[SECRET]"),
    }
    assert Counter(
        (row.doc_id, tuple(row.secrets), row.redacted) for row in actual
    ) == Counter((doc_id, *expected.get(text, ((), None))) for doc_id, text in rows)


def test_secret_summary_on_sample_data(spark, sample_dir):
    actual = {
        row.doc_id: row for row in queries.find_secrets(spark, sample_dir).collect()
    }
    for doc_id, text in load_sample_rows(None):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_pattern_spans(text)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[doc_id] == (doc_id, *counts, digest, serialized_spans)


def test_empty_table(spark):
    assert (
        secret_scan.scan_secrets(
            create_test_df(spark, []), get_tokenizer_path(RANKS_FILE)
        ).collect()
        == []
    )
