"""Test the substring-based joins against a brute-force comparison of all name-alias pairs."""

import random

import pytest

from starprofile.operators import resolve
from starprofile.runtime import create_dataframe
from starprofile.schema import GAZETTEER
from tests.brute_force import edit_distance
from tests.support import to_sorted_tuples


def generate_words(seed, n, length_limit):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abøж😀", k=rng.randrange(length_limit)))
            for _ in range(n)
        }
    )


NAMES = generate_words(1, 300, 9)
ALIASES = [
    (alias, f"C{i % 23:02}", ("code", "name", "subdivision")[i % 3])
    for i, alias in enumerate(generate_words(2, 300, 12) + generate_words(3, 40, 4))
]


@pytest.fixture
def inputs(spark):
    names_df = create_dataframe(
        spark, [(name,) for name in NAMES], location_name="string"
    )
    return names_df, create_dataframe(spark, ALIASES, **GAZETTEER.columns)


def expected_best_match(name):
    match_tiers = {
        "name": (str.__eq__, ("code", "name")),
        "subdivision": (str.__eq__, ("subdivision",)),
        "in_name": (str.__contains__, ("name",)),
        "in_subdivision": (str.__contains__, ("subdivision",)),
    }
    for tier, (predicate, kinds) in match_tiers.items():
        matches = [
            (alias.find(name), code)
            for alias, code, kind in ALIASES
            if kind in kinds and predicate(alias, name)
        ]
        if name and matches:
            return name, min(matches)[1], tier, len({code for _, code in matches})
    return name, None, "none", 0


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_match_names_returns_best_match(inputs, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "starprofile.operators.joins.MAX_BROADCAST_BYTES", broadcast_limit
    )
    assert to_sorted_tuples(resolve.match_names(*inputs)) == [
        expected_best_match(name) for name in NAMES
    ]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_suggest_overrides_finds_all_codes_within_edit_distance(inputs, max_edits):
    expected = []
    for name in NAMES:
        closest_by_code = {}
        candidates = (
            (edit_distance(name, a), code, a)
            for a, code, kind in ALIASES
            if kind != "code"
        )
        for distance, code, alias in sorted(candidates):
            if distance <= max_edits:
                closest_by_code.setdefault(
                    code, (name, len(closest_by_code) + 1, code, alias, distance)
                )
        expected += closest_by_code.values()
    assert (
        to_sorted_tuples(resolve.suggest_overrides(*inputs, max_edits, per_name=100))
        == expected
    )
