import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from starprofile.llm.storage import checkpoint_to_parquet
from starprofile.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_test_df, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic email address, used only for testing.
EMAIL_ADDRESS = "ann.lee@example.com"
PASSAGE = generate_text(100, 60)
COPIED = generate_text(101, 3000)
TEXTS = {
    **{i: f"{generate_text(i, 40)}\nAll rights reserved." for i in range(6)},
    10: COPIED,
    11: COPIED,
    12: COPIED + " indeed",
    20: f"{generate_text(20, 30)} {PASSAGE}",
    21: f"{generate_text(21, 30)}! {PASSAGE}",
    30: f"{generate_text(30, 30)} {EMAIL_ADDRESS}",
    40: "again and again " * 30,
    None: generate_text(50, 30),
    **dict(enumerate(EDGE_CASE_TEXTS, 100)),
}


def test_each_stage_transforms_previous_stage_output(spark, as_if_large):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*TEXTS.items(), (10, COPIED)]
    ]
    docs_df = create_test_df(spark, rows, SCHEMA)
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = checkpoint_to_parquet(stage(spark, docs_df, ""), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df

    cleaned_rows = docs_df.collect()
    texts = {row.doc_id: row.text for row in cleaned_rows}
    assert len(cleaned_rows) == len(texts) and all(
        row.n_chars == len(row.text) for row in cleaned_rows
    )
    assert EMAIL_ADDRESS not in texts[30] and len(texts[30]) == len(TEXTS[30])
    assert texts == {
        **{i: generate_text(i, 40) for i in range(6)},
        **{doc_id: TEXTS[doc_id] for doc_id in (10, 20, None)},
        21: f"{generate_text(21, 30)}!",
        30: texts[30],
    }

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    pieces = pack_stage(spark, docs_df, "").orderBy("start").collect()
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(p.token_ids for p in pieces if p.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_table(spark, tmp_path):
    create_test_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
