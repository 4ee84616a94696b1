import hashlib
import random
import time
from collections import Counter
from functools import cache

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starprofile.llm import bpe, queries
from starprofile.llm.tasks import BoundedCache
from starprofile.llm.vocabulary import (
    SPLIT_PATTERN,
    find_newer_unicode_chars,
    read_ranks,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    assign_doc_ids,
    generate_text,
    load_sample_rows,
)

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@cache
def load_encoders(name=MULTILINGUAL_RANKS_FILE):
    ranks = read_ranks(get_tokenizer_path(name))
    return bpe.BpeCodec(
        ranks, unassigned=find_newer_unicode_chars()
    ), make_tiktoken_encoder(ranks)


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rows = [
        *assign_doc_ids([*EDGE_CASE_TEXTS, generate_text(0, 40_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded = bpe.encode(
        create_test_df(spark, rows), get_tokenizer_path(MULTILINGUAL_RANKS_FILE)
    ).collect()
    assert Counter(map(tuple, encoded)) == Counter(
        (i, load_encoders()[1](text)) for i, text in rows
    )
    token_ids_df = create_test_df(
        spark, [*encoded, (99, None)], "doc_id long, token_ids binary"
    )
    decoded = bpe.decode(
        token_ids_df, get_tokenizer_path(MULTILINGUAL_RANKS_FILE)
    ).collect()
    expected = [(doc_id, (text or "").encode()) for doc_id, text in [*rows, (99, None)]]
    assert Counter(map(tuple, decoded)) == Counter(expected)


def test_round_trip_digests_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_rows(None):
        token_ids = load_encoders()[1](text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (token_ids, text.encode())
        )
        expected.append((doc_id, len(token_ids) // 4, *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    characters = [
        *map(chr, range(0x10000, 0x40000, 97)),
        *find_newer_unicode_chars()[::20],
    ]
    rows = assign_doc_ids(f"a{character}'s 1{character}." for character in characters)
    encoded = bpe.encode(
        create_test_df(spark, rows), get_tokenizer_path(MULTILINGUAL_RANKS_FILE)
    ).collect()
    assert dict(encoded) == {doc_id: load_encoders()[1](text) for doc_id, text in rows}


def test_empty_table(spark):
    assert (
        bpe.round_trip(
            create_test_df(spark, []), get_tokenizer_path(MULTILINGUAL_RANKS_FILE)
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", [MULTILINGUAL_RANKS_FILE, "byte_bpe_50k.tiktoken"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"])) | st.text("aeo -=.\n'sé\x1c")
)
def test_encode_matches_tiktoken_for_arbitrary_text(name, text):
    codec, tiktoken_encode = load_encoders(name)
    assert codec.encode(text.encode()) == tiktoken_encode(text)


def test_encode_matches_tiktoken_for_arbitrary_rank_order():
    rng = random.Random(0)
    for _ in range(60):
        random_tokens = {
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
        }
        tokens = [
            *(bytes([n]) for n in range(256)),
            *rng.sample(sorted(random_tokens), len(random_tokens)),
        ]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        text = "\n".join("".join(rng.choices("ab", k=n)) for n in range(60))
        assert bpe.BpeCodec(ranks).encode(text.encode()) == make_tiktoken_encoder(
            ranks
        )(text)


@pytest.mark.parametrize("unit", ["a", "-", "thereisnospace"])
def test_encodes_very_long_word_in_linear_time(unit):
    codec = load_encoders()[0]
    text = (unit * (300_000 // len(unit))).encode()
    start_time = time.process_time()
    assert codec.decode(codec.encode(text)) == text
    assert time.process_time() - start_time < 20


def test_bounded_cache_stays_within_capacity():
    bounded_cache = BoundedCache(str.upper, capacity=8)
    assert [bounded_cache[f"a{n}"] for n in range(99)] == [f"A{n}" for n in range(99)]
    assert len(bounded_cache) <= 8 and "a0" in bounded_cache
