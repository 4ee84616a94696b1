import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starprofile.llm import packing
from starprofile.llm.vocabulary import get_tokenizer_path
from starprofile.llm.word_encoder import CachingWordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    assign_doc_ids,
    generate_text,
    load_sample_rows,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def unpacked(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def assert_contiguous(ranges):
    end = 0
    for start, length in sorted(ranges):
        assert start == end and length > 0
        end += length
    return end


def test_each_token_is_packed_exactly_once(spark):
    rows = load_sample_rows(60) + assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_text(1, 4000), *[generate_text(2, 9)] * 70], 1000
    )
    rows.append((None, "no id"))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(WORD_TOKENIZER_FILE)))
    pieces = packing.pack(
        create_test_df(spark, rows), get_tokenizer_path(WORD_TOKENIZER_FILE)
    ).collect()

    for doc_id, text in rows:
        doc_pieces = sorted(
            (p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start
        )
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [
            i for piece in doc_pieces for i in unpacked(piece.token_ids)
        ] == expected_ids
        assert (
            assert_contiguous((p.start, p.length) for p in doc_pieces)
            == len(expected_ids)
            == doc_pieces[0].doc_tokens
        )
    n_sequences = max(piece.sequence_id for piece in pieces) + 1
    for sequence_id in range(n_sequences):
        ranges = [(p.offset, p.length) for p in pieces if p.sequence_id == sequence_id]
        assert 0 < assert_contiguous(ranges) <= 2048
    assert n_sequences <= math.ceil(sum(piece.length for piece in pieces) / 2048 / 0.99)


def test_packs_duplicate_rows_and_pads_unless_length_is_power_of_two(spark):
    docs_df = create_test_df(
        spark, [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c")]
    )
    pieces_df = packing.pack(
        docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE), capacity=8, max_padding=0.5
    )
    sequences = packing.assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    tails = [
        (s.n_tokens, s.n_padding, unpacked(s.token_ids)[s.n_tokens - 1 :])
        for s in sequences
    ]
    assert sorted(tails) == [(4, 0, [1]), (7, 1, [1, 9]), (7, 1, [1, 9])]


def test_empty_table(spark):
    assert (
        packing.pack(
            create_test_df(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE)
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = get_tokenizer_path(name).read_text("utf-8")
    encoder = CachingWordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    code_point_text = " ".join(
        f"{c} {c}a{c}. A{c}{c}?!" for c in map(chr, range(0x400))
    )
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, code_point_text)]
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.binary())[1:])
    for text, token_ids in zip(texts, encoded, strict=True):
        assert (
            unpacked(token_ids) == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_assigns_piece_to_shortest_pack():
    plan = packing.shortest_pack_first({8: 1, 6: 1, 2: 1}, capacity=10, max_padding=0.5)
    placements = [(p.length, p.first_sequence, p.offset) for p in plan]
    assert placements == [(8, 0, 0), (6, 1, 0), (2, 1, 6)]


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (200 + length) for length in range(1, 2049)}
    assert len(packing.shortest_pack_first(histogram, 2048, 0.01)) < 100_000


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 40)),
    st.sampled_from([0, 0.05, 0.6]),
)
def test_packs_arbitrary_histogram_within_max_padding(histogram, max_padding):
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for p in packing.shortest_pack_first(histogram, 32, max_padding):
        for i in range(p.n_pieces):
            pieces[p.piece_length, p.first_rank + i].append((p.skip, p.length))
            sequences[p.first_sequence + i].append((p.offset, p.length))
    assert Counter(length for length, _ in pieces) == histogram
    for (length, rank), ranges in pieces.items():
        assert assert_contiguous(ranges) == length and rank < histogram[length]
    assert all(assert_contiguous(ranges) <= 32 for ranges in sequences.values())
    assert sorted(sequences) == list(range(len(sequences)))
    n_tokens = sum(length * count for length, count in histogram.items())
    assert len(sequences) <= math.ceil(n_tokens / (32 * (1 - max_padding)))
