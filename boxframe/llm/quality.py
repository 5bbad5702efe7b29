"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's
confusion matrix from their agreement alone (Dawid and Skene, 1979), giving a posterior for each vote pattern. These
soft labels train a linear classifier on hashed features, which can also score texts on which the heuristics abstain.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit

from boxframe.llm.arrays import combine_hashes, mix64, factorize
from boxframe.llm.frames import Columns, text_column, with_text_columns
from boxframe.llm.learning import (
    bounded_sample,
    build_feature_table,
    fit_logistic,
    hashed_counts,
    sigmoid,
    hellinger_normalize,
)
from boxframe.llm.words import Words, split_words

# Each heuristic is SQL over `text` and the `with_text_statistics` columns: 1 for good, 0 for bad and null to abstain.
LABELLING_FUNCTIONS = {
    "length": "CASE WHEN n_words < 8 THEN 0 WHEN n_words >= 50 THEN 1 END",
    "word_length": "CASE WHEN word_length NOT BETWEEN 2.5 AND 14 THEN 0 END",
    "symbols": "CASE WHEN symbol_share > 0.08 THEN 0 WHEN symbol_share < 0.02 THEN 1 END",
    "capitals": "CASE WHEN capital_share > 0.4 THEN 0 END",
    "digits": "CASE WHEN digit_share > 0.3 THEN 0 END",
    "plain_words": "CASE WHEN plain_words < 0.7 THEN 0 WHEN plain_words > 0.9 THEN 1 END",
    "function_words": "CASE WHEN short_words NOT BETWEEN 0.08 AND 0.7 THEN 0 WHEN short_words > 0.15 THEN 1 END",
    "repeated_pairs": "CASE WHEN repeated_pairs > 0.4 THEN 0 WHEN repeated_pairs < 0.2 AND n_words >= 8 THEN 1 END",
    "dominant_word": "CASE WHEN top_word > 0.25 THEN 0 WHEN top_word < 0.15 THEN 1 END",
    "stutter": "CASE WHEN stutter > 0.2 THEN 0 END",
    "prose": "CASE WHEN plain_words - repeated_pairs < 0.55 THEN 0 WHEN plain_words - repeated_pairs > 0.7 THEN 1 END",
}

_STATISTICS_SCHEMA = (
    "n_words bigint, word_length double, symbol_share double, capital_share double, digit_share double,"
    " plain_words double, short_words double, repeated_pairs double, top_word double, stutter double"
)
_CASE_PRESERVING_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_BAD, _GOOD, _ABSTAIN = range(3)
_SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(5)


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table from byte to character class. Non-ASCII bytes count as lowercase letters."""
    byte_classes = np.where(np.arange(256) < 128, _SYMBOL, _SMALL).astype(np.uint8)
    for byte_class, chars in enumerate(
        (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:'\"()-")
    ):
        byte_classes[list(chars.encode())] = byte_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model. `confusion[labeller, label, vote]` is P(vote | label), with votes bad, good or abstain."""

    labellers: Mapping[str, str]
    good_share: float
    confusion: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = (
            self.confusion[:, :, :_ABSTAIN]
            * np.array([1 - self.good_share, self.good_share])[:, None]
        )
        return dict(
            zip(
                self.labellers,
                (np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))).tolist(),
            )
        )

    def posterior(self) -> Column:
        """Return the posterior probability that a `with_text_statistics` row is good, given its votes."""
        log_ratios = np.log(self.confusion[:, _GOOD] / self.confusion[:, _BAD]).tolist()
        total_log_ratio = sum(
            lit(weights)[vote]
            for weights, vote in zip(log_ratios, _vote_columns(self.labellers))
        )
        return 1 / (1 + (1 - self.good_share) / self.good_share * exp(-total_log_ratio))


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier and the label model that generated its training labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is good, and `keep`, which is true when `score` >= 0.5.

        Text that is null or has no words scores 0. Scores depend only on the text, so duplicate rows get the same
        score and no shuffle is needed.
        """
        return with_text_columns(docs, self._score, "score double").withColumn(
            "keep", col("score") >= 0.5
        )

    def _score(self, texts: pa.Array) -> Columns:
        features = hashed_features(texts, len(self.weights))
        return {
            "score": (
                sigmoid(features @ self.weights + self.intercept) * features.any(axis=1)
            ).round(9)
        }


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, str] = LABELLING_FUNCTIONS,
    max_examples: int = 10_000,
    dimensions: int = 4_096,
) -> QualityModel:
    """Fit the label model on all rows with at least one word, then train the classifier on its posteriors.

    The classifier is trained on at most `max_examples` distinct, untruncated texts, sampled by hash. If there are no
    examples, it scores every text with at least one word as 0.5.
    """
    texts = docs.select(text_column().alias("text"))
    # Safe to collect: there are at most 3^len(labellers) vote patterns, regardless of corpus size.
    pattern_counts = sorted(
        with_text_statistics(texts)
        .filter("n_words > 0")
        .groupBy(array(*_vote_columns(labellers)))
        .count()
        .collect()
    )
    patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
        -1, len(labellers)
    )
    counts = [count for _, count in pattern_counts]
    label_model = LabelModel(
        dict(labellers), *estimate_confusion(patterns, np.array(counts))
    )

    sample, size = bounded_sample(texts.filter(col("text").rlike(r"\S")), max_examples)
    # Label smoothing keeps the coefficients finite when a corpus is all good or all bad.
    labelled = with_text_statistics(sample).select(
        (0.001 + 0.998 * label_model.posterior()).alias("target"), "text"
    )
    examples = build_feature_table(
        labelled, partial(hashed_features, dimensions=dimensions), size
    )
    if examples.isEmpty():
        return QualityModel(label_model, np.zeros(dimensions), 0.0)
    return QualityModel(label_model, *fit_logistic(examples, penalty=1e-4))


def estimate_confusion(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> tuple[float, np.ndarray]:
    """Estimate the good-class prior and each labeller's confusion matrix by EM over vote patterns and their counts.

    Initialisation weights negative votes more than positive ones, since each heuristic detects only one kind of
    defect. Patterns with positive votes from most labellers and no negative votes are clamped to good. This prevents
    label switching, and stops the model from splitting a clean corpus on an irrelevant feature.
    """
    one_hot_votes = np.eye(3)[patterns]
    positive_votes = one_hot_votes[:, :, _GOOD].sum(axis=1)
    negative_votes = one_hot_votes[:, :, _BAD].sum(axis=1)
    is_clamped = (negative_votes == 0) & (2 * positive_votes > patterns.shape[1])
    pseudocounts = np.array([[2.0, 1.0, 1.0], [0.1, 2.0, 1.0]])
    posterior = sigmoid(positive_votes - 3 * negative_votes)
    for _ in range(max_iterations):
        expected_counts = np.stack([1 - posterior, posterior], axis=1) * counts[:, None]
        good_share = (expected_counts[:, _GOOD].sum() + 1) / (counts.sum() + 2)
        confusion = (
            np.einsum("pt,plv->ltv", expected_counts, one_hot_votes) + pseudocounts
        )
        confusion /= confusion.sum(axis=2, keepdims=True)
        log_ratios = np.einsum(
            "plv,lv->p", one_hot_votes, np.log(confusion[:, _GOOD] / confusion[:, _BAD])
        )
        previous = posterior
        posterior = np.where(
            is_clamped, 1.0, sigmoid(log_ratios + np.log(good_share / (1 - good_share)))
        )
        if np.allclose(previous, posterior, rtol=0, atol=1e-9):
            break
    return float(good_share), confusion


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the text statistics used by the labelling functions. All are 0 for a text without words.

    - `n_words`, `word_length`: word count and mean word length in bytes.
    - `symbol_share`, `capital_share`, `digit_share`: fraction of word bytes in each character class.
    - `plain_words`: fraction of words that are alphabetic, allowing one trailing non-letter.
    - `short_words`: fraction of words that are plain and at most three bytes long.
    - `repeated_pairs`: fraction of words that end a bigram seen earlier in the text.
    - `top_word`: relative frequency of the most frequent word.
    - `stutter`: fraction of words equal to one of the previous two words.
    """
    return with_text_columns(docs, _compute_statistics, _STATISTICS_SCHEMA)


def hashed_features(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return unit vectors of hashed words and word shapes (first/last byte classes, length, repeated-bigram flag)."""
    words = split_words(texts, _CASE_PRESERVING_TRANSLATION)
    starts = words.starts[:-1]
    ends = words.starts[1:] - 2
    word_shapes = 2 * np.minimum(words.lengths // 3, 7) + _mark_repeated_bigrams(words)
    for position in (starts, np.maximum(ends - 1, starts), ends):
        word_shapes = 5 * word_shapes + _BYTE_CLASSES[words.data[position]]
    feature_indices = np.stack([words.hashes, mix64(word_shapes)]) % np.uint64(
        dimensions
    )
    return hellinger_normalize(
        hashed_counts(words.owners, feature_indices, len(texts), dimensions)
    )


def _vote_columns(labellers: Mapping[str, str]) -> list[Column]:
    return [
        coalesce((expr(rule).cast("int") > 0).cast("int"), lit(_ABSTAIN))
        for rule in labellers.values()
    ]


def _per_text_word_hashes(words: Words) -> np.ndarray:
    """Return word hashes salted with the index of their text."""
    return combine_hashes(words.owners.astype(np.uint64), words.hashes)


def _mark_repeated_bigrams(words: Words) -> np.ndarray:
    """Return a mask of the words that end a bigram seen earlier in the same text."""
    hashes = _per_text_word_hashes(words)
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.firsts[words.sizes > 0]] = 0
    return ~factorize(combine_hashes(previous_hashes, hashes))[1]


def _compute_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts, _CASE_PRESERVING_TRANSLATION)
    byte_classes, hashes = _BYTE_CLASSES[words.data], _per_text_word_hashes(words)
    byte_classes[words.starts[1:] - 1] = _SMALL
    non_lowercase = np.flatnonzero(byte_classes)
    word_indices, byte_classes = (
        np.searchsorted(words.starts, non_lowercase, "right") - 1,
        byte_classes[non_lowercase],
    )
    is_plain = np.ones(len(hashes), dtype=bool)
    is_trailing = (non_lowercase == words.starts[word_indices + 1] - 2) & (
        words.lengths[word_indices] > 1
    )
    is_plain[word_indices[(byte_classes >= _DIGIT) & ~is_trailing]] = False

    codes, is_first = factorize(hashes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.owners[is_first], np.bincount(codes))
    is_recent_repeat = np.zeros(len(hashes), dtype=bool)
    for lag in (1, 2):
        is_recent_repeat[lag:] |= hashes[lag:] == hashes[:-lag]

    n_words = np.maximum(words.sizes, 1)
    n_bytes = np.bincount(words.owners, words.lengths, len(texts))

    def compute_word_share(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts)) / n_words

    def compute_byte_share(byte_class: int) -> np.ndarray:
        return np.bincount(
            words.owners[word_indices[byte_classes == byte_class]], minlength=len(texts)
        ) / np.maximum(n_bytes, 1)

    return {
        "n_words": words.sizes,
        "word_length": n_bytes / n_words,
        "symbol_share": compute_byte_share(_SYMBOL),
        "capital_share": compute_byte_share(_CAPITAL),
        "digit_share": compute_byte_share(_DIGIT),
        "plain_words": compute_word_share(is_plain),
        "short_words": compute_word_share(is_plain & (words.lengths <= 3)),
        "repeated_pairs": compute_word_share(_mark_repeated_bigrams(words)),
        "top_word": top_word_counts / n_words,
        "stutter": compute_word_share(is_recent_repeat),
    }
