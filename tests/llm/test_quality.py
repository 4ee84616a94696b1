import re
from collections import Counter

from starprofile.llm import quality
from starprofile.llm.quality import QualityRules
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    create_test_df,
    assign_doc_ids,
    generate_text,
    load_sample_rows,
)

SCHEMA = "doc_id long, text string, source string"


def test_metrics_match_brute_force(spark):
    ngram = generate_text(0, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *("go " * n for n in (7, 8, 9, 20)),
        f"{ngram} {generate_text(1, 37)} {ngram}",
        f"{ngram}\t{generate_text(1, 38)}\n{ngram}",
        "same\n \n \nsame\nsame \nsame\r\n#*$%&|<>",
        generate_text(2, 30_000) + " " + generate_text(2, 500),
    ]
    rows = load_sample_rows(200) + assign_doc_ids(texts, 1000)
    result_df = quality.assess_quality(
        create_test_df(spark, [(*row, None) for row in rows], SCHEMA)
    )
    assert_no_python_udfs(result_df)
    actual = {row.doc_id: row.asDict() for row in result_df.collect()}
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        assert brute_force.compute_text_metrics(text).items() <= actual[doc_id].items()
        assert not (actual[doc_id]["kept"] and actual[doc_id]["base_failed"])


def test_removes_boilerplate_lines_above_host_limit(spark):
    def make_footer(i):
        return f"Page {i} of our  shop" if i % 2 else f" PAGE\t{i * 11} of our shop\r"

    bodies = [generate_text(i, 30) for i in range(40)]
    short_text = f"{make_footer(1)}\n{generate_text(99, 16)}"
    rows = [
        *(
            (i, f"{make_footer(i)}\n{bodies[i]}\n\n{make_footer(i)}", None)
            for i in range(5)
        ),
        (5, short_text, None),
        *((i, f"{bodies[i]}\n{make_footer(i)}", "at the limit") for i in range(10, 15)),
        *((i, bodies[20], "copies") for i in range(20, 30)),
    ]
    rows += [rows[0], (None, rows[1][1], None)]
    docs_df = create_test_df(spark, rows, SCHEMA)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    cleaned_rows = [(i, f"{bodies[i]}\n") for i in (0, *range(5))] + [
        (None, f"{bodies[1]}\n")
    ]
    unchanged_rows = [row[:2] for row in rows if row[2]]
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        cleaned_rows + unchanged_rows
    )


def test_line_limit_scales_with_host_size_up_to_max(spark):
    hosts = {"small": (10, 4), "large": (50, 4), "huge": (200, 9)}
    rows = [
        (i, generate_text(i, 30) + "\nMenu" * (i < n_with_menu), host)
        for host, (n_docs, n_with_menu) in hosts.items()
        for i in range(n_docs)
    ]
    rules = QualityRules(max_line_share=0.1, min_line_limit=2, max_line_limit=8)
    filtered_rows = quality.filter_by_quality(
        create_test_df(spark, rows, SCHEMA), rules=rules
    ).collect()
    assert len(filtered_rows) == len(rows)
    assert Counter(row.source for row in filtered_rows if "Menu" in row.text) == {
        "large": 4
    }


def test_text_is_not_shuffled_when_clean_text_is_dropped(
    spark, as_if_large, tmp_path, capsys
):
    create_test_df(spark, [(1, "text", "host")], SCHEMA).write.parquet(
        f"{tmp_path}/docs"
    )
    quality.assess_quality(spark.read.parquet(f"{tmp_path}/docs")).drop(
        "clean_text"
    ).explain("formatted")
    exchange_inputs = "".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert exchange_inputs and not re.search(r"\b(text|row)#", exchange_inputs)


def test_empty_table(spark):
    assert quality.assess_quality(create_test_df(spark, [], SCHEMA)).collect() == []
