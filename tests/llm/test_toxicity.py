"""Tests for toxicity scoring. The insults are synthetic data used to exercise the scorer."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starprofile.llm import queries, toxicity
from starprofile.llm.lexicon import Lexicon, max_edit_distance
from starprofile.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_test_df,
    assign_doc_ids,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "dunderhead", "trash"]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_lexicon_matches_term_with_min_edit_distance(terms, words):
    lexicon = Lexicon(dict.fromkeys(terms, 1.0))
    for word in words + [term[1:] + "c" for term in terms]:
        distances = [
            n
            for term in terms
            if (n := edit_distance(word, term)) <= max_edit_distance(term)
        ]
        match = lexicon.match(word)
        assert (match.n_edits if match else None) == min(distances, default=None)


def test_stem_matches_by_prefix():
    lexicon = Lexicon({"dolt*": 0.5})
    assert [bool(lexicon.match(w)) for w in ("dolt", "doltish", "dol", "adolt")] == [
        1,
        1,
        0,
        0,
    ]


def test_score_flags_abuse_including_misspellings_but_not_quotations(spark):
    abusive = [
        "You nitwit!",
        "you are a n1tw1t",
        "you dundrehead",
        "you n.i.t.w.i.t",
        "du Nitwitt",
    ]
    abusive.append(generate_text(0, 30_000) + " you nitwit, you DUNDERHEAD.")
    harmless = [
        'He wrote "you are a nitwit" there.',
        "The word nitwit is rude.",
        "you knit it",
    ]
    rows = [
        *assign_doc_ids(abusive + harmless + EDGE_CASE_TEXTS),
        (None, abusive[0]),
        (0, abusive[0]),
    ]
    model = ToxicityModel(dict.fromkeys(INSULTS, 1.0))
    scores = toxicity.score(create_test_df(spark, rows), model).collect()
    assert len(scores) == len(rows)
    for row in scores:
        assert 0 <= row.score <= 1 and (row.score >= 0.7) == (
            (row.doc_id or 0) < len(abusive)
        ), row


def test_train_learns_toxic_terms_but_not_duplicated_text_or_similar_clean_words(spark):
    rng = random.Random(0)
    clean = [f"{generate_text(i, 30)} crash {generate_text(-i, 5)}" for i in range(200)]
    toxic = [
        f"{generate_text(i, 9)} {rng.choice(INSULTS)} {generate_text(i + 99, 9)}"
        for i in range(300, 340)
    ]
    near_duplicates = [
        f"{generate_text(i, 3)} such a peculiar little nitwit here" for i in range(30)
    ]
    rows = assign_doc_ids([*clean, *toxic, *near_duplicates, None])
    labels = [(i, int(i >= len(clean))) for i, _ in rows] + [
        (0, None),
        (None, 1),
        (200, 0),
    ]
    model = toxicity.train(
        create_test_df(spark, rows),
        create_test_df(spark, labels, LABELS_SCHEMA),
        ["Oaf"],
    )
    assert {term for term in model.terms if term.isalpha()} == {*INSULTS, "oaf"}
    assert "crash" in model.ordinary


def train_model(spark, clean_words, toxic_words):
    words = [*clean_words, *toxic_words]
    rows = assign_doc_ids(
        f"{generate_text(i, 9)} {word} {generate_text(i + 999, 9)}"
        for i, word in enumerate(words)
    )
    labels = [(i, int(i >= len(clean_words))) for i, _ in rows]
    return toxicity.train(
        create_test_df(spark, rows), create_test_df(spark, labels, LABELS_SCHEMA)
    )


def get_flagged_texts(spark, model, texts):
    scores = toxicity.score(
        create_test_df(spark, assign_doc_ids(texts)), model
    ).collect()
    return [texts[row.doc_id] for row in sorted(scores) if row.score >= 0.7]


def test_stem_requires_multiple_toxic_words_and_excludes_clean_words(spark):
    same_stem_words = ["clodpole", "clodhopper", "cloddish", "clodpate"]
    model = train_model(
        spark,
        ["fine"] * 300 + ["clodagh"] * 2,
        ["pathetic"] * 20 + same_stem_words * 10,
    )
    harmless = ["a path, a pathway and pathos", "ask Clodagh about Clodagh"]
    abusive = ["how pathetic, so pathetic", "a clodbrain and a clodface"]
    assert get_flagged_texts(spark, model, harmless + abusive) == abusive


def test_misspellings_match_unless_term_is_similar_to_many_rare_clean_words(spark):
    similar_words = [f"blockh{a}{b}d" for a in "bcfgijklmnopq" for b in "bcfgijklmnopq"]
    model = train_model(
        spark, similar_words + ["fine"] * 100, ["blockhead", "dunderhead"] * 20
    )
    texts = ["a blockhxyd and a blockhyzd", "a dunderhed and a dundrehead"]
    assert get_flagged_texts(spark, model, texts) == texts[1:]


def test_empty_input_produces_empty_model_and_no_scores(spark):
    model = toxicity.train(
        create_test_df(spark, []), create_test_df(spark, [], LABELS_SCHEMA)
    )
    assert model == ToxicityModel({})
    assert toxicity.score(create_test_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    assert sum(row.predicted == row.toxic for row in rows) / len(rows) == pytest.approx(
        1, abs=0.05
    )
