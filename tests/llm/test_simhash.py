import random
from collections import Counter

import numpy as np
import pytest

from starprofile.llm import simhash
from starprofile.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    assign_doc_ids,
    generate_text,
)


def generate_near_duplicate_chain(n_texts: int) -> list[str]:
    """Generate texts by successive one- or two-word edits, so near-duplicate pairs form long chains."""
    rng = random.Random(1)
    words = generate_text(1, 150).split()
    texts = []
    for step in range(n_texts):
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force_with_small_tiles(spark):
    texts = [
        *generate_near_duplicate_chain(120),
        *EDGE_CASE_TEXTS,
        *(generate_text(i, 30) for i in range(150)),
        "ONE",
    ]
    rows = [*assign_doc_ids(texts, first_id=-5), (-5, texts[0])]
    fingerprints = np.array([brute_force.simhash(text) for _, text in rows], np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    assert (distances == 4).any() and (distances == 5).any()
    ids = [doc_id for doc_id, _ in rows]
    expected = zip(
        ids, fingerprints.tolist(), brute_force.smallest_reachable(ids, distances <= 4)
    )

    actual = simhash.near_duplicates(
        create_test_df(spark, [*rows, (None, "")]), tile_points=3
    ).collect()

    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter([*expected, (None, 0, None)])


def test_long_text_fingerprint_matches_brute_force():
    text = generate_text(2, 40_000)
    assert simhash.fingerprint(text.encode(), 4, 42) % 2**64 == brute_force.simhash(
        text
    )


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
@pytest.mark.parametrize("n_points", [0, 10**5, 10**10])
def test_grid_masks_tolerate_any_four_bit_flips(n_points, segment_bits):
    masks = np.array(simhash.build_grid_masks(n_points, 4, segment_bits)).view(
        np.uint64
    )
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert (masks & np.uint64(flipped_bits) == 0).any()


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(3, 80)
    other_text = generate_text(4, 80)
    rows = [
        (2, text),
        (2, text),
        (7, text.replace("a", "A")),
        (9, other_text),
        (None, text),
    ]
    docs_df = create_test_df(spark, rows)
    deduplicated_df = simhash.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        [(2, text, "extra"), (9, other_text, "extra"), (None, text, "extra")]
    )


def test_empty_table(spark):
    assert simhash.deduplicate(create_test_df(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400))]
    edges_df = create_test_df(
        spark, [sorted(edge, reverse=True) for edge in edges], "node long, parent long"
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )
