"""Toxicity scoring with a learned, typo-tolerant lexicon.

Training counts words across all labelled texts to find the terms that indicate toxicity. Scoring
extracts features with :mod:`~starprofile.llm.lexicon` and applies a logistic regression model to
them. It does not require a shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprofile.llm.columns import to_utf8_bytes
from starprofile.llm.lexicon import (
    STEM_MARKER,
    TermFeatures,
    Lexicon,
    TermFeatureExtractor,
    normalize_token,
)
from starprofile.llm.storage import checkpoint_to_parquet
from starprofile.llm.tasks import WorkerSingleton, map_values, rebatch_by_bytes
from starprofile.operators.joins import broadcast_if_small
from starprofile.runtime import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Prior coefficients: the bias, then the weights for terms used, the misspelt ones among them,
# quoted terms and text length. Training is regularized towards these values.
_PRIOR_WEIGHTS = (-3.0, 6.0, -1.5, 1.0, -0.3)
_PRIOR_PRECISION = 0.5
_NEWTON_ITERATIONS = 50
_STEM_LENGTHS = range(3, 9)
# One word is not enough evidence for a stem: "pathetic" must not make "pathway" toxic.
_MIN_WORDS_PER_STEM = 3
# Priors for toxic terms: roughly how many exist, and how often a text containing one is toxic.
_EXPECTED_TERMS, _TERM_PRECISION = 100, 0.98
# Prior log-odds that a near match of a term is a misspelling of it (almost certain).
_TYPO_LOG_ODDS = 4.0
_MIN_CONTEXTS = 3
_MAX_COUNTED_WORDS = 400_000
_FEATURE_SCHEMA = (
    "n_words long, n_terms long, plain double, misspelt double, quoted double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Normalized terms with weights from 0 to 1, and an allowlist of similar benign words.

    ``typo_shares`` holds, for each term, the probability that a near match outside the ``ordinary``
    allowlist is a misspelling of it. Terms without an entry default to 1.
    """

    terms: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    typo_shares: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def reader(self, spark: SparkSession) -> WorkerSingleton[TermFeatureExtractor]:
        return WorkerSingleton(
            spark, TermFeatureExtractor, self.terms, self.ordinary, self.typo_shares
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the underlying features for every row.

    The score depends only on the text. Null and empty texts are scored as containing no terms.
    """
    extractor = model.reader(docs.sparkSession)
    weights = model.weights

    def score_text(text: bytes) -> tuple:
        term_features = extractor.get().evidence(text)
        return (
            float(_sigmoid(math.sumprod(term_features.features(), weights))),
            *term_features,
        )

    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    return map_values(texts, "text", score_text, f"score double, {_FEATURE_SCHEMA}")


def train(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    *,
    max_terms: int = 5000,
    max_ordinary: int = 100_000,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels are ignored, and conflicting labels resolve to 1. Unless both classes are present,
    the model contains only the ``known_terms``. It keeps the ``max_terms`` strongest terms and the
    ``max_ordinary`` most frequent benign near matches, both selected from all labelled texts. Its
    five weights are fitted on a sample of at most about ``max_examples`` of those texts.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    examples = checkpoint_to_parquet(
        texts.join(broadcast_if_small(doc_labels), "doc_id"), "labelled-texts"
    )
    n_contexts = F.least(*(F.count_if(F.col("context") % 2 == side) for side in (0, 1)))
    word_counts = checkpoint_to_parquet(
        examples.mapInArrow(_count_words, "term string, context long, n_clean long")
        .groupBy("term", "context")
        .agg(F.sum("n_clean").alias("n_clean"))
        .groupBy("term")
        .agg(n_contexts.alias("n_toxic"), F.sum("n_clean").alias("n_clean")),
        "word-counts",
    )
    seed_terms = {
        normalize_token(term) + STEM_MARKER * term.endswith(STEM_MARKER): 1.0
        for term in known_terms
        if normalize_token(term)
    }
    llr = _log_likelihood_ratio(word_counts)
    terms = _select_top_terms(word_counts, llr, max_terms) | seed_terms
    model = _build_model_with_near_matches(word_counts, llr, terms, max_ordinary)
    return replace(model, weights=_fit_weights(examples, model, max_examples))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in clean texts and its context hashes in toxic texts.

    Toxic occurrences are counted by distinct context, taking the smaller of the left and right
    counts, so duplicates of a text or passage count only once.
    """
    clean_counts: Counter[str] = Counter()
    for batch in rebatch_by_bytes(batches, "text"):
        terms, contexts = [], []
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            tokens = text.decode(errors="replace").split()
            if is_toxic:
                normalized = list(map(normalize_token, tokens))
                for side, words in enumerate((normalized, normalized[::-1])):
                    context_by_word = _hash_word_contexts(words, side)
                    terms += context_by_word
                    contexts += context_by_word.values()
            else:
                clean_counts.update(set(map(normalize_token, set(tokens))))
        yield _build_counts_batch(terms, contexts, [0] * len(terms))
        if len(clean_counts) > _MAX_COUNTED_WORDS:
            yield _build_counts_batch(
                clean_counts, [None] * len(clean_counts), clean_counts.values()
            )
            clean_counts.clear()
    yield _build_counts_batch(
        clean_counts, [None] * len(clean_counts), clean_counts.values()
    )


def _hash_word_contexts(words: list[str], side: int) -> dict[str, int]:
    """Map each word to a hash of the two preceding words, with ``side`` as the lowest bit."""
    preceding = dict(zip(words, pairwise(["", "", *words])))
    return {
        word: 2 * zlib.crc32(" ".join(bigram).encode()) + side
        for word, bigram in preceding.items()
    }


def _build_counts_batch(
    terms: Iterable[str], contexts: list, n_clean: Iterable[int]
) -> pa.RecordBatch:
    schema = pa.schema(
        {"term": pa.string(), "context": pa.int64(), "n_clean": pa.int64()}
    )
    return pa.record_batch([list(terms), contexts, list(n_clean)], schema=schema)


def _aggregate_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate counts by stem, summing over all longer words that have the stem as a prefix."""
    lengths = F.filter(F.lit(list(_STEM_LENGTHS)), lambda n: n < F.length("term"))
    return (
        word_counts.withColumn("length", F.explode(lengths))
        .groupBy(F.concat(F.left("term", "length"), F.lit(STEM_MARKER)).alias("term"))
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n_clean").alias("n_clean"),
            F.expr(f"count_if(n_toxic > n_clean) >= {_MIN_WORDS_PER_STEM} AS eligible"),
        )
    )


def _log_likelihood_ratio(word_counts: DataFrame) -> Column:
    """Return the log-likelihood ratio of a row's counts for a toxic term versus the base rate."""
    total_toxic, total_clean = word_counts.agg(
        F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not (total_toxic and total_clean):
        return F.lit(0.0)
    base_rate = total_toxic / (total_toxic + total_clean)
    llr_per_toxic = math.log(_TERM_PRECISION / base_rate)
    llr_per_clean = math.log((1 - _TERM_PRECISION) / (1 - base_rate))
    return F.col("n_toxic") * llr_per_toxic + F.col("n_clean") * llr_per_clean


def _select_top_terms(
    word_counts: DataFrame, llr: Column, limit: int
) -> dict[str, float]:
    """Select the top terms with positive posterior log-odds of being toxic.

    Each term's weight is its posterior probability times its smoothed toxic rate.
    """
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    candidates, n_candidates = materialize_and_count(
        word_counts.withColumn("eligible", F.col("term") != "")
        .unionByName(_aggregate_stems(word_counts))
        .filter(n_toxic + n_clean >= _MIN_CONTEXTS),
        "candidate-terms",
    )
    log_odds = llr + math.log(_EXPECTED_TERMS / max(n_candidates, _EXPECTED_TERMS))
    weight = n_toxic / (n_toxic + n_clean + 1) / (1 + F.exp(-log_odds))
    likely_toxic = candidates.filter(
        F.col("eligible") & (log_odds > 0) & (n_toxic >= _MIN_CONTEXTS)
    )
    return dict(
        likely_toxic.orderBy(log_odds.desc(), "term").select("term", weight).take(limit)
    )


def _build_model_with_near_matches(
    word_counts: DataFrame, llr: Column, terms: dict[str, float], max_ordinary: int
) -> ToxicityModel:
    """Build a model from the terms and the label statistics of their near matches.

    Near matches found mostly in clean texts, and in more than one, are allowlisted, such as "crash"
    for the term "trash". A term's near matches together estimate the probability that an unseen
    near match is a misspelling of it. No single word, however frequent, can lower that below 0.5.
    """
    lexicon = WorkerSingleton(word_counts.sparkSession, Lexicon, terms)

    def find_closest_term(word: bytes) -> tuple[str | None]:
        match = lexicon.get().match(word.decode())
        return (match.term if match else None,)

    encoded = word_counts.withColumn("word", to_utf8_bytes("term"))
    matched = map_values(encoded, "word", find_closest_term, "closest string")
    near_matches = materialize(matched.filter("closest <> term"), "lookalikes")
    is_benign = F.expr("n_clean > greatest(n_toxic, 1)")
    benign_rows = (
        near_matches.filter(is_benign)
        .orderBy(F.desc("n_clean"), "term")
        .take(max_ordinary)
    )
    log_odds = _TYPO_LOG_ODDS + F.sum(F.greatest(llr, F.lit(-_TYPO_LOG_ODDS)))
    typo_probs = near_matches.groupBy("closest").agg(1 / (1 + F.exp(-log_odds)))
    return ToxicityModel(
        terms, frozenset(row.term for row in benign_rows), dict(typo_probs.collect())
    )


def _fit_weights(
    examples: DataFrame, model: ToxicityModel, max_examples: int
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method, L2-regularized towards the prior weights."""
    sample_modulus = math.ceil(examples.count() / max_examples) or 1
    sampled = examples.filter(F.pmod(F.xxhash64("doc_id"), sample_modulus) == 0).drop(
        "doc_id"
    )
    extractor = model.reader(examples.sparkSession)
    rows = map_values(
        sampled, "text", lambda text: extractor.get().evidence(text), _FEATURE_SCHEMA
    ).collect()
    prior = np.array(_PRIOR_WEIGHTS)
    labels = np.array([row.toxic for row in sorted(rows)])
    features = np.reshape(
        [TermFeatures(*row[1:]).features() for row in sorted(rows)], (-1, len(prior))
    )
    weights = prior.copy()
    for _ in range(_NEWTON_ITERATIONS):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _PRIOR_PRECISION * (weights - prior)
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), gradient
        )
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
