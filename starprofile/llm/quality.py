"""Quality filtering: remove per-host boilerplate lines and reject low-quality documents.

Uses only built-in Spark expressions. Lines are counted by hash, and the full text is shuffled
at most once, for the join with its boilerplate line numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprofile.llm.columns import bind_once, text_or_empty
from starprofile.operators.joins import broadcast_if_small, skew_aware_join
from starprofile.runtime import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Hashes are never null, and including the id keeps duplicate texts from becoming a hot join key.
_ROW_KEY = ["id_hash", "host", "text_hash"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated n-grams of ``repeat_window`` words.

    A line is boilerplate if it appears in more than ``max_line_share`` of its host's documents.
    That threshold is clamped between ``min_line_limit`` and ``max_line_limit`` documents. After
    boilerplate removal, a document must retain ``min_words`` and ``min_left_share`` of its words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.01
    min_line_limit: int = 5
    max_line_limit: int = 10_000
    min_left_share: float = 0.3


DEFAULT_RULES = QualityRules()


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id``, quality metrics, pass/fail flags and ``clean_text`` for every row.

    Words are split on ASCII whitespace. A null or empty text has no words and therefore fails.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line of the same text, and
    ``n_repeat_words`` includes the first occurrence of a repeated n-gram.

    Across documents, lines are compared after normalizing case, whitespace and numbers. Rows with
    identical text count as one document, so exact duplicates do not turn a text into boilerplate.
    Rows with a null host are grouped as one host. A line exactly at the threshold is kept.
    """
    assessed = _compute_quality_columns(docs, host, rules)
    return assessed.select("row.doc_id", *assessed.drop("row").columns)


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with boilerplate removed from ``text``."""
    passed = _compute_quality_columns(docs, host, rules).filter("kept")
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return passed.select(cleaned_row.alias("row")).select("row.*")


def _compute_quality_columns(
    docs: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    texts = docs.select(
        F.struct("*").alias("row"),
        text_or_empty().alias("text"),
        F.xxhash64(host).alias("host"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    with_metrics = texts.select(
        "*",
        F.inline(F.array(_compute_text_metrics(F.col("text"), rules.repeat_window))),
    )
    boilerplate = broadcast_if_small(_find_boilerplate_lines(texts, rules))
    n_words = F.col("n_words")
    n_removed = F.coalesce("n_lost_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    min_remaining = F.greatest(F.lit(rules.min_words), rules.min_left_share * n_words)
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining)
    return with_metrics.join(boilerplate, _ROW_KEY, "left").select(
        "row",
        *with_metrics.drop(*texts.columns).columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.coalesce(F.array_size("lost_lines"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        depleted.alias("depleted"),
        _remove_lines(F.col("row.text"), F.col("lost_lines")).alias("clean_text"),
    )


def _find_boilerplate_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each affected row's boilerplate line numbers and their total word count."""
    line = F.col("line")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    lines = materialize(
        texts.select(
            *_ROW_KEY, F.posexplode(_normalize_lines()).alias("number", "line")
        )
        .withColumn("line", F.trim(line))
        .filter(line != "")
        .withColumn("n_words", n_spaces + 1)
        .withColumn("line", F.xxhash64(line)),
        "lines",
    )
    n_docs = F.count_distinct("text_hash")
    host_limit = F.least(n_docs * rules.max_line_share, F.lit(rules.max_line_limit))
    host_limits = materialize(
        lines.groupBy("host")
        .agg(host_limit.alias("host_limit"))
        .filter(F.col("host_limit") > rules.min_line_limit),
        "host-limits",
    )
    common_lines = materialize(
        lines.groupBy("host", "line")
        .agg(n_docs.alias("n_docs"))
        .filter(F.col("n_docs") > rules.min_line_limit),
        "common-lines",
    )
    boilerplate = skew_aware_join(
        common_lines, host_limits, ["host"], "line", "left"
    ).filter("host_limit IS NULL OR n_docs > host_limit")
    return materialize(
        skew_aware_join(lines, boilerplate, ["host", "line"], "id_hash")
        .select(*_ROW_KEY, "number", "n_words")
        .distinct()
        .groupBy(_ROW_KEY)
        .agg(
            F.collect_list("number").alias("lost_lines"),
            F.sum("n_words").alias("n_lost_words"),
        ),
        "lost-lines",
    )


def _normalize_lines() -> Column:
    """Split ``text`` into lowercase lines, collapsing whitespace and replacing numbers with 0."""
    collapsed = F.regexp_replace(
        "text", r"[ \t\x0B-\x0D](?:[ \t\x0B-\x0D]+|(?<! ))", " "
    )
    return F.split(F.regexp_replace(F.lower(collapsed), "[0-9][0-9]*", "0"), "\n")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining)
    )


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, ngram_size),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    normalized = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return bind_once(F.array_remove(F.split(normalized, " "), ""), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words in repeated n-grams, skipping the exact comparison if all hashes differ."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda pos: F.xxhash64(F.slice(words, pos, ngram_size))
    )
    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", F.slice(words, pos, ngram_size)).alias("words"),
            pos.alias("start"),
        ),
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous = F.get(sorted_ngrams, i - 1)
            following = F.get(sorted_ngrams, i + 1)
            return (ngram["words"] == previous["words"]) | (
                ngram["words"] == following["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        covered_lengths = F.transform(
            repeat_starts,
            lambda pos, i: F.least(
                F.get(repeat_starts, i + 1) - pos, F.lit(ngram_size)
            ),
        )
        return F.aggregate(covered_lengths, F.lit(0), lambda total, n: total + n)

    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            bind_once(
                bind_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
            )
        )
    )
