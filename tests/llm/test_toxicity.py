"""Test exact nearest-neighbour search and k-NN toxicity classification on held-out texts."""

import math
import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from boxframe.llm import queries
from boxframe.llm.toxicity import BlockMaxIndex, fit_toxicity_model, label_weights
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

# Synthetic test data.
INSULTS = ["blorp", "gnarf", "zöink", "quux"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text(doc_id):
    insults = random.Random(doc_id).choices(INSULTS, k=5) if doc_id % 4 == 0 else []
    return " ".join([generate_text(doc_id, 60), *insults])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [(n, make_text(n)) for n in [*range(100, 400), *[100] * 50]]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(100, 300)] + [
        (100, 1),
        (None, 1),
        (301, None),
        (999, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs_df),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        neighbours=5,
    )


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample_dir):
    joined_df = queries.toxicity(spark, sample_dir).join(
        queries.load(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy, brier_score, baseline_brier_score = (
        joined_df.filter("held_out")
        .selectExpr(
            "avg(int(predicted = toxic))",
            "avg(pow(score - toxic, 2))",
            "var_pop(toxic)",
        )
        .first()
    )
    assert accuracy > 0.9 and brier_score < 0.6 * baseline_brier_score


@pytest.mark.parametrize("levels", [3, 10**6], ids=["ties", "no ties"])
def test_index_matches_brute_force_and_skips_blocks(levels):
    rng = np.random.default_rng(levels)
    matrix = (
        rng.integers(1, levels, (3_000, 40)) * (rng.random((3_000, 40)) < 0.05) * 1.0
    )
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], block_size=8)
    total_postings = 0
    for query in matrix[:60]:
        terms, dot_products = np.flatnonzero(query), matrix @ query
        expected_ids = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[n] > 0
        ]
        neighbour_ids, scores = index.nearest(terms, query[terms], 7)
        assert (
            neighbour_ids.tolist() == expected_ids
            and scores.tolist() == dot_products[expected_ids].tolist()
        )
        total_postings += np.count_nonzero(matrix[:, terms])
    assert index.postings_read < total_postings / 2


def test_deferring_low_weight_terms_preserves_neighbours():
    rng = np.random.default_rng(0)
    densities = np.geomspace(0.001, 0.9, 200)
    scales = np.geomspace(1, 1e-3, 200)
    matrix = rng.random((3_000, 200)) * (rng.random((3_000, 200)) < densities) * scales
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0])
    total_postings = 0
    for query in matrix[:200]:
        terms = np.flatnonzero(query)
        dot_products = matrix @ query
        neighbour_ids, scores = index.nearest(terms, query[terms], 15)
        assert neighbour_ids.tolist() == np.argsort(-dot_products)[
            :15
        ].tolist() and scores == pytest.approx(dot_products[neighbour_ids])
        total_postings += np.count_nonzero(matrix[:, terms])
    assert index.postings_read < total_postings / 2


def test_index_write_peak_memory_is_under_half_of_size_on_disk(tmp_path):
    rng = np.random.default_rng(0)

    def generate_vector_batches():
        for _ in range(100):
            terms = 500 * np.arange(200) + rng.integers(500, size=(300, 200))
            yield np.full(300, 200), terms.ravel(), rng.random(terms.size)

    tracemalloc.start()
    try:
        stored_index = BlockMaxIndex.write(
            str(tmp_path / "index"), generate_vector_batches()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(file.stat().st_size for file in tmp_path.iterdir()) / 2
    index = BlockMaxIndex.open(stored_index)
    _, terms, weights = index.entries(np.array([29_999]))
    assert index.nearest(terms, weights.astype(float), 1)[0].tolist() == [29_999]


def test_batched_search_matches_brute_force(tmp_path):
    rng = np.random.default_rng(1)
    densities = np.geomspace(0.0002, 0.9, 120)
    scales = np.geomspace(300, 1, 120).round()
    matrix = (
        rng.integers(1, 4, (4_000, 120))
        * (rng.random((4_000, 120)) < densities)
        * scales
    )
    matrix[[5, 40, -1]] = 0
    batches = [
        (np.count_nonzero(batch, axis=1), np.nonzero(batch)[1], batch[batch > 0])
        for batch in np.split(matrix, 8)
    ]
    index = BlockMaxIndex.open(BlockMaxIndex.write(str(tmp_path / "index"), batches))
    results = index.search(
        [(np.flatnonzero(query), query[query > 0]) for query in matrix[:150]], 9
    )
    for dot_products, (neighbour_ids, scores) in zip(
        matrix[:150] @ matrix.T, results, strict=True
    ):
        expected_ids = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:9]
            if dot_products[n] > 0
        ]
        assert (
            neighbour_ids.tolist() == expected_ids
            and scores.tolist() == dot_products[expected_ids].tolist()
        )


def test_vocabulary_data_is_not_serialized_with_tasks(model):
    terms = model.vocabulary.terms
    pickled = pickle.dumps(model.vocabulary)
    assert (
        model.vocabulary.hashes.tobytes() not in pickled
        and pickle.loads(pickled).terms == terms
    )


def test_held_out_recall_in_languages_with_few_toxic_examples(spark):
    # Synthetic test data. Each low-resource language has only three toxic examples.
    insults = {
        "en": "blorp gnarf",
        "de": "zöink wurgl",
        "fr": "quux zibb",
        "es": "fneep vrok",
    }

    def make_row(doc_id, lang):
        return (
            doc_id,
            f"{generate_text(doc_id, 60, lang)} {insults[lang] if doc_id % 4 == 0 else ''}",
            lang,
        )

    train_rows = [
        make_row(n, lang)
        for n, lang in enumerate(["en"] * 200 + ["de"] * 12 + ["fr"] * 12 + ["es"] * 12)
    ]
    held_out_rows = [
        make_row(n, lang) for n, lang in enumerate(sorted([*insults] * 20), 1_000)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(len(train_rows))], LABEL_SCHEMA
    )
    scored_df = fit_toxicity_model(
        make_documents_df(spark, train_rows), labels_df
    ).score(make_documents_df(spark, held_out_rows))
    flagged = set(values(scored_df.filter("score >= 0.5"), "doc_id", "lang"))
    assert flagged == {(n, lang) for n, _, lang in held_out_rows if n % 4 == 0}
    assert scored_df.filter("size(neighbours) = 0").isEmpty()


def test_term_weights_are_positive_and_increase_with_evidence():
    weights = label_weights(
        np.array([90_000.0, 1, 1, 2, 3, 50]), np.array([9_000.0, 0, 1, 2, 3, 50]), 0.1
    )
    assert weights[0] > 0 and (np.diff(weights) > 0).all()
    assert label_weights(np.array([20_000.0]), np.array([2_400.0]), 0.1)[0] < weights[2]


def test_neighbours_are_nearest_by_tf_idf_cosine_similarity(spark, model):
    doc_freqs, toxic_freqs = (
        Counter(
            term for n in range(100, 300, step) for term in set(make_text(n).split())
        )
        for step in (1, 4)
    )
    vocabulary = sorted(doc_freqs)
    assert sorted(model.vocabulary.terms.to_pylist()) == vocabulary
    corpus = [set(make_text(n).split()) for n in [*range(100, 400), *[100] * 50]]
    idf = {
        term: 1 + math.log((1 + len(corpus)) / (1 + sum(term in doc for doc in corpus)))
        for term in vocabulary
    }
    term_weights = label_weights(
        *(
            np.array([freqs[term] for term in vocabulary])
            for freqs in (doc_freqs, toxic_freqs)
        ),
        50.5 / 201,
    )
    assert {vocabulary[i] for i in np.argsort(-term_weights)[:4]} == set(INSULTS)

    def vectorize(doc_id):
        counts = Counter(make_text(doc_id).split())
        weights = term_weights * [
            (1 + math.log(counts[term])) * idf[term] if counts[term] else 0
            for term in vocabulary
        ]
        return weights / (np.linalg.norm(weights) or 1)

    train_vectors = {n: vectorize(n) for n in range(100, 300)}
    for row in collect_rows(
        model.score(
            make_documents_df(
                spark, [(n, make_text(n).upper()) for n in range(500, 540)]
            )
        )
    ):
        cosines = {
            n: vector @ vectorize(row["doc_id"]) for n, vector in train_vectors.items()
        }
        top_cosines = [
            cosine
            for cosine in sorted(cosines.values(), reverse=True)[:5]
            if cosine > 0
        ]
        assert [
            neighbour["cosine"] for neighbour in row["neighbours"]
        ] == pytest.approx(top_cosines)
        assert [
            cosines[neighbour["doc_id"]] for neighbour in row["neighbours"]
        ] == pytest.approx(top_cosines)
        assert (row["score"] >= 0.5) == (row["doc_id"] % 4 == 0)


def test_handles_edge_case_rows(spark, model, odd_docs):
    scores = values(model.score(odd_docs), "score")
    assert len(scores) == len(edge_case_rows()) and all(
        0 < score < 0.5 for (score,) in scores
    )
    trailing_insult_df = make_documents_df(spark, [(1, f"{'calm ' * 200_000}“Blorp”…")])
    assert values(model.score(trailing_insult_df).filter("score > 0.5"), "terms") == [
        (["blorp"],)
    ]


def test_fit_handles_edge_case_rows_single_class_and_empty_input(
    spark, odd_docs, no_docs
):
    labels_df = spark.createDataFrame([(n, 0) for n in range(12)], LABEL_SCHEMA)
    assert fit_toxicity_model(odd_docs, labels_df).score(odd_docs).filter(
        "score < 0.1"
    ).count() == len(edge_case_rows())
    empty_model = fit_toxicity_model(no_docs, labels_df.limit(0))
    assert (
        set(values(empty_model.score(odd_docs), "score")) == {(0.5,)}
        and empty_model.score(no_docs).isEmpty()
    )
