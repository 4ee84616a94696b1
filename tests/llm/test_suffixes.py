import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starprofile.llm import suffixes
from starprofile.llm.radix import group_by_prefix
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    assign_doc_ids,
    generate_text,
    load_sample_rows,
)


def assert_matches_brute_force(spark, rows, window_size=50, **kwargs):
    expected = Counter()
    for (doc_id, text), duplicate_mask in zip(
        rows, brute_force.duplicate_byte_masks(rows, window_size)
    ):
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        retained_bytes = np.frombuffer((text or "").encode(), np.uint8)[
            ~duplicate_mask
        ].tobytes()
        expected[
            doc_id, len(duplicate_mask), tuple(span_bounds.tolist()), retained_bytes
        ] += 1
    actual = suffixes.find_repeated_spans(
        create_test_df(spark, rows), window_size, **kwargs
    ).collect()
    assert (
        Counter((r.doc_id, r.n_bytes, sum(r.spans, ()), r.kept) for r in actual)
        == expected
    )


def generate_overlapping_texts(n_texts: int) -> list[str]:
    """Generate texts that share substrings of roughly the window size."""
    rng = random.Random(0)
    source = generate_text(0, 400)
    spans = [
        (rng.randrange(len(source)), rng.randint(35, 70)) for _ in range(5 * n_texts)
    ]
    return [
        "".join(
            source[offset : offset + length] for offset, length in spans[i::n_texts]
        )
        for i in range(n_texts)
    ]


def test_sample_data_and_edge_cases_match_brute_force(spark):
    long_text = generate_text(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[60_000:140_000],
        *generate_overlapping_texts(40),
        "b" * 49,
        "b" * 49,
    ]
    doc_boundary_texts = [long_text[:30], long_text[30:60], generate_text(2, 20) * 3]
    assert_matches_brute_force(
        spark, load_sample_rows(100) + assign_doc_ids(texts + doc_boundary_texts, 1000)
    )


@pytest.mark.parametrize("window", [8, 50])
def test_multiple_shuffles_with_skewed_buckets_and_edge_case_ids(spark, window):
    frequent_text = generate_text(3, 25)
    other_text = generate_text(4, 25)
    rows = assign_doc_ids(
        [
            *generate_overlapping_texts(30),
            *[frequent_text] * 60,
            "z" * 5000,
            "z" * 5000,
        ],
        first_id=-20,
    )
    rows += [
        (500, other_text),
        (500, other_text),
        (500, frequent_text),
        (2**62, other_text),
    ]
    rows += [(None, frequent_text), (None, generate_text(5, 20))]
    assert_matches_brute_force(spark, rows, window, bucket_bytes=900, fan_out=4)


def test_span_removal_preserves_valid_utf8_and_columns(spark):
    shared_text = "x" * 30 + "y" * 30
    docs_df = create_test_df(
        spark,
        [
            (1, f"é{shared_text}é"),
            (2, f"a©{shared_text}èb"),
            (3, shared_text),
            (4, None),
        ],
    )
    cleaned_df = suffixes.remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == {
        1: f"é{shared_text}é",
        2: "a b",
        3: "",
        4: None,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "short")]])
def test_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows)


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=200), st.integers(1, 20))
def test_group_by_prefix_returns_repeated_windows_in_sorted_order(text, depth):
    windows = [text[offset : offset + depth] for offset in range(len(text) - depth + 1)]
    data = np.frombuffer(text.encode() + bytes(8), np.uint8)
    positions = np.arange(len(windows))
    repeated_positions, group_ids = group_by_prefix(
        data, positions, np.zeros_like(positions), depth
    )
    repeated_windows = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in repeated_positions] == repeated_windows
    assert group_ids.tolist() == [
        sorted(set(repeated_windows)).index(window) for window in repeated_windows
    ]
