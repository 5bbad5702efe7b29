"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM that only has to
separate two closely related languages can devote all its weights to the features that distinguish them.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from boxframe.llm.arrays import sizes_to_group_ids
from boxframe.llm.frames import Columns, text_column, row_struct, with_text_columns
from boxframe.llm.learning import (
    bounded_sample,
    build_feature_table,
    hashed_counts,
    sigmoid,
    hellinger_normalize,
)
from boxframe.llm.words import split_terms

UNDETERMINED = "und"

# Groups of closely related languages, by their ISO 639-1 codes.
FAMILIES = {
    "baltic": "lt lv",
    "bantu": "rw sw xh zu",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}

_REG_PARAM = 1e-3
_MAX_ITERATIONS = 20
_MAX_CONCURRENT_FITS = 8
# Gives 98% confidence for a text on the SVM margin and 50% for one on the decision boundary.
_MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of `classes`, in `itertools.combinations` order. A positive margin favours the first."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and that class's lowest pairwise confidence."""
        num_classes = len(self.classes)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(_MARGIN_SCALE * margins.min(axis=2))
        class_indices = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.classes, dtype=object)[class_indices],
            confidence[np.arange(len(features)), class_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with one classifier across language families and one within each family."""

    between: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]
    hash_bits: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its `family` and a `score` from 0 to 1, computed from the text alone without a shuffle.

        The score is the product of both stages' confidences. A text that is null or has no letters gets "und", a null
        family and score 0, as does every text if the model had no training data. Tied votes are broken by confidence,
        then alphabetically by class name. Duplicate rows get the same prediction.
        """
        return with_text_columns(
            docs, self._predict, "lang_pred string, family string, score double"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows whose language is identified with at least `min_score`, preserving the input columns."""
        predictions = self.predict(docs.select(row_struct(), "text"))
        return predictions.filter(
            col("family").isNotNull() & (col("score") >= min_score)
        ).select("row.*")

    def _predict(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None, object)
        scores = np.zeros(len(texts))
        row_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        if self.within and len(row_indices):
            features = ngram_features(texts, self.hash_bits)
            families[row_indices], scores[row_indices] = self.between.decide(
                features[row_indices]
            )
            for family, classifier in self.within.items():
                row_indices = np.flatnonzero(families == family)
                languages[row_indices], confidence = classifier.decide(
                    features[row_indices]
                )
                scores[row_indices] *= confidence
        return {"lang_pred": languages, "family": families, "score": scores.round(9)}


def fit_language_model(
    examples: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    examples_per_language: int = 1_000,
    hash_bits: int = 13,
) -> LanguageModel:
    """Train on the distinct rows of `examples` that have a non-null `lang` and at least one letter in `text`.

    At most `examples_per_language` distinct, untruncated texts are sampled by hash for each language.
    `families` maps each family to its space-separated language codes. A regional tag such as "pt-BR" falls back to the
    family of "pt", and an unlisted language forms its own family.
    """
    labelled = examples.select(
        col("lang").cast("string"), text_column().alias("text")
    ).filter("lang IS NOT NULL")
    sample, sample_size = bounded_sample(
        labelled.filter(col("text").rlike(r"\p{L}")), examples_per_language, by="lang"
    )
    feature_table = build_feature_table(
        sample, partial(ngram_features, hash_bits=hash_bits), sample_size
    )
    counts_by_lang = dict(feature_table.groupBy("lang").count().collect())

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in sorted(counts_by_lang):
        family = family_by_code.get(lang) or family_by_code.get(
            re.split("[-_]", lang.lower())[0], lang
        )
        langs_by_family.setdefault(family, []).append(lang)

    class_mappings = [
        dict(sorted(langs_by_family.items())),
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        fit_pair = partial(_fit_binary_classifier, feature_table, counts_by_lang)
        fit_results = [
            pool.map(fit_pair, itertools.combinations(langs_by_class.values(), 2))
            for langs_by_class in class_mappings
        ]
        family_classifier, *lang_classifiers = (
            OneVsOneClassifier(
                list(langs_by_class),
                np.reshape(list(pair_weights), (-1, 1 << hash_bits)),
            )
            for langs_by_class, pair_weights in zip(class_mappings, fit_results)
        )
    return LanguageModel(
        family_classifier, dict(zip(langs_by_family, lang_classifiers)), hash_bits
    )


def ngram_features(texts: pa.Array, hash_bits: int) -> np.ndarray:
    """Return unit-length feature vectors of the hashed byte 2-, 3- and 4-grams of each text's lowercased words."""
    words = split_terms(texts)
    text_offsets = words.starts[np.append(words.firsts, len(words.lengths))]
    padded = np.concatenate([np.zeros(3, np.uint8), words.data])
    # Read the four bytes ending at each position, treating bytes before the start of a text as spaces.
    byte_windows = np.ndarray(len(words.data), ">u4", padded, strides=1).astype(
        np.uint32
    )
    for prefix_length in (1, 2, 3):
        positions = (
            text_offsets[:-1][np.diff(text_offsets) >= prefix_length]
            + prefix_length
            - 1
        )
        mask = np.uint32(256**prefix_length - 1)
        byte_windows[positions] = (
            byte_windows[positions] & mask | np.uint32(0x20202020) & ~mask
        )
    ngrams = np.stack([byte_windows & 0xFFFF, byte_windows & 0xFFFFFF, byte_windows])
    buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - hash_bits)
    return hellinger_normalize(
        hashed_counts(
            sizes_to_group_ids(np.diff(text_offsets)),
            buckets,
            len(texts),
            1 << hash_bits,
        )
    )


def _fit_binary_classifier(
    table: DataFrame, sizes: Mapping[str, int], sides: tuple[list[str], list[str]]
) -> np.ndarray:
    """Fit a linear SVM with balanced class weights to separate two sets of languages, and return its coefficients."""
    num_positive, num_negative = (sum(sizes[lang] for lang in langs) for langs in sides)
    is_positive = col("lang").isin(sides[0])
    train_df = table.filter(col("lang").isin(sides[0] + sides[1])).withColumns(
        {
            "label": is_positive.cast("double"),
            "weight": (num_positive + num_negative)
            / when(is_positive, num_positive).otherwise(num_negative),
        }
    )
    estimator = LinearSVC(
        weightCol="weight",
        regParam=_REG_PARAM,
        maxIter=_MAX_ITERATIONS,
        fitIntercept=False,
        standardization=False,
    )
    return estimator.fit(train_df).coefficients.toArray()
