"""Test language identification on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from boxframe.llm import queries
from boxframe.llm.language import OneVsOneClassifier, fit_language_model, ngram_features
from tests.llm.corpus import SYLLABLES, make_documents_df, edge_case_rows, generate_text
from tests.support import physical_plan, values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for lang in SYLLABLES
        for n in range(200 if lang == "en" else 25)
    ]
    invalid_rows = [(1, None, "it"), (2, "123", "it"), (3, generate_text(3), None)]
    return fit_language_model(
        make_documents_df(spark, rows + invalid_rows), examples_per_language=50
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    joined_df = queries.language_id(spark, sample_dir).join(
        queries.load(spark, sample_dir, "documents"), "doc_id"
    )
    row_count, accuracy = (
        joined_df.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang = lang_pred))")
        .first()
    )
    assert row_count > 100 and accuracy > 0.98


def test_groups_by_family_and_distinguishes_related_languages(spark, model):
    langs_by_family = {
        family: classifier.classes for family, classifier in model.within.items()
    }
    assert langs_by_family == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "xx": ["xx"],
    }
    held_out_df = make_documents_df(
        spark,
        [
            (n, generate_text(-n, 12, lang).upper(), lang)
            for lang in SYLLABLES
            for n in range(1, 11)
        ],
    )
    assert (
        values(
            model.predict(held_out_df).filter("lang != lang_pred OR score < 0.5"),
            "text",
        )
        == []
    )


def test_one_vs_one_ranks_by_votes_then_confidence():
    predictions, confidence = OneVsOneClassifier(["a", "b", "c"], np.eye(3)).decide(
        np.array([[1, 1, 9], [2, -2, 1], [0, 0, 0]])
    )
    assert predictions.tolist() == ["a", "c", "a"]
    assert confidence[0] > 0.9 > 0.5 == confidence[2] > confidence[1]


def test_features_do_not_depend_on_neighbouring_rows():
    texts = ["a", None, "Über, 日本", "", "bc d"]
    per_row_features = [
        ngram_features(pa.array([text], pa.string()), 10)[0] for text in texts
    ]
    assert np.array_equal(ngram_features(pa.array(texts), 10), per_row_features)


def test_handles_edge_case_rows(model, odd_docs):
    predictions = values(model.predict(odd_docs), "doc_id", "lang_pred", "score")
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 2, 3, 5)
    ]
    assert {
        lang for doc_id, lang, _ in predictions if doc_id in (None, 6, 7, 8, 11)
    } == {"en"}
    identified_df = model.keep_identified(odd_docs, min_score=0)
    assert (
        identified_df.dtypes == odd_docs.dtypes
        and identified_df.count() == len(edge_case_rows()) - 4
    )
    assert physical_plan(identified_df).count(") ArrowEvalPython") == 1


def test_duplicates_do_not_skew_training_sample(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for lang in ("en", "de")
        for n in range(12)
    ]
    baseline, with_duplicates = (
        fit_language_model(
            make_documents_df(spark, rows + duplicates), examples_per_language=10
        ).within["germanic"]
        for duplicates in ([], rows[-1:] * 20_000)
    )
    assert with_duplicates.classes == ["de", "en"] and np.allclose(
        with_duplicates.weights, baseline.weights
    )


def test_handles_single_language_and_empty_input(spark, model, no_docs):
    docs_df = make_documents_df(spark, [(1, "olá", "pt-BR")])
    assert values(
        fit_language_model(docs_df).predict(docs_df), "lang_pred", "family", "score"
    ) == [("pt-BR", "romance", 1)]
    assert values(
        fit_language_model(no_docs).predict(docs_df), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.predict(no_docs).isEmpty()
