"""Test that the sampler matches the exact Chinese restaurant process posterior and scores are valid probabilities."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boxframe.llm import queries
from boxframe.llm.arrays import combine_hashes
from boxframe.llm.messages import unpack
from boxframe.llm.pitman_yor import Prior, fit_pitman_yor
from boxframe.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_new_table_weights,
    sample_table_counts,
    log_stirling,
)
from boxframe.llm.words import split_words
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support import collect_rows, values


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def assert_base_scores(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row, doc_tokens in zip(rows, map(tokens, texts), strict=True):
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total) for token in doc_tokens)
        )


def exact_seating_probabilities(dishes, discount, strength, parent_probs):
    """Compute the exact distribution of table counts per dish by enumerating each customer's seating choices."""
    states = {(0,) * len(parent_probs): 1.0}
    for num_seated, dish in enumerate(dishes):
        prev_states, states = states, Counter()
        for table_counts, prob in prev_states.items():
            with_new_table = tuple(
                count + (i == dish) for i, count in enumerate(table_counts)
            )
            states[with_new_table] += (
                prob * (strength + discount * sum(table_counts)) * parent_probs[dish]
            )
            states[table_counts] += prob * (
                dishes[:num_seated].count(dish) - discount * table_counts[dish]
            )
    return {
        table_counts: prob / sum(states.values())
        for table_counts, prob in states.items()
        if prob
    }


def test_gibbs_sampler_converges_to_exact_seating_distribution():
    rng = np.random.default_rng(0)
    num_chains = 40_000
    parent_probs = np.array([0.3, 0.6])
    customer_counts = np.tile([5, 3], num_chains)
    table_counts = np.ones((num_chains, 2))
    for _ in range(15):
        weights = (
            sample_new_table_weights(table_counts.sum(axis=1), 0.7, 1.5, rng)[:, None]
            * parent_probs
        )
        table_counts = sample_table_counts(
            customer_counts, weights.ravel(), 0.7, rng
        ).reshape(num_chains, 2)
    observed = Counter(map(tuple, table_counts.tolist()))
    expected = exact_seating_probabilities([0] * 5 + [1] * 3, 0.7, 1.5, parent_probs)
    assert {state: observed[state] / num_chains for state in expected} == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("weight", [1e-9, 0.5, 20, 300, 1_000, 10_000])
def test_sampling_above_tabulation_limit_matches_exact_mean_and_std(weight):
    num_customers = MAX_TABULATED_CUSTOMERS + 1
    counts = np.arange(1, num_customers + 1)
    log_weights = log_stirling(0.85, num_customers)[
        num_customers, 1:
    ] + counts * math.log(weight)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ counts
    std = math.sqrt(probs @ (counts - mean) ** 2)
    samples = sample_table_counts(
        np.full(20_000, num_customers),
        np.full(20_000, weight),
        0.85,
        np.random.default_rng(0),
    )
    assert abs(
        samples.mean() - mean
    ) < 0.3 * std + 1e-6 and samples.std() == pytest.approx(std, rel=0.1, abs=1e-3)


def test_lm_scoring_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    texts = table["text"].to_pylist()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in table["doc_id"].to_pylist()
    ]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    rows = sorted(
        collect_rows(queries.lm_scoring(spark, sample_dir)),
        key=lambda row: row["doc_id"],
    )
    assert_base_scores(rows, texts, train_texts)
    assert [row["held_out"] for row in rows] == held_out
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


def test_scores_match_manual_calculation_for_unique_seating(spark):
    model = fit_pitman_yor(
        make_documents_df(spark, [(1, "a B")]),
        Prior(0.5, 2),
        Prior(0.25, 1),
        burn_in=0,
        samples=1,
    )
    p_unknown = (1 + 0.25 * 3) / 4 / (1 + 3)
    p_known = 0.75 / (1 + 3) + p_unknown
    p_seen_bigram = (0.5 + 2.5 * p_known) / 3
    backoff = 2.5 / 3
    expected_probs = [
        p_seen_bigram**3,
        (backoff * p_known) ** 3,
        backoff * p_unknown * p_known,
        backoff * p_known,
    ]
    eval_df = make_documents_df(spark, enumerate(["A b", "b a", "c", None]))
    scored_rows = values(model.score(eval_df), "doc_id", "score", "perplexity")
    assert [score for _, score, _ in scored_rows] == pytest.approx(
        np.log10(expected_probs)
    )
    assert scored_rows[0][2] == pytest.approx(1 / p_seen_bigram)


def load_seating_sample(model, sample_id):
    """Load one stored seating sample as table counts per repeated bigram and per word, keyed by hash."""
    parts = {
        (row.shard, row.part, row["sample"]): unpack(row.payload)
        for row in model.table.rows.collect()
    }
    return [
        {
            key: table_count
            for shard, part, _ in parts
            if part == keys_part
            for key, table_count in zip(
                parts[shard, keys_part, 0]["keys"],
                parts[shard, seating_part, sample_id]["tables"],
            )
        }
        for keys_part, seating_part in (("repeated", "tables"), ("words", "root"))
    ]


def test_sharded_scores_match_mean_prediction_over_seating_samples(spark):
    rng = np.random.default_rng(0)
    letters = list("abcdefg")
    rows = [
        (n, " ".join(rng.choice(letters, rng.integers(4))) + " a b" * 9)
        for n in range(150)
    ]
    context_prior = Prior(0.8, 2)
    root_prior = Prior(0.5, 3)
    model, refit_model = (
        fit_pitman_yor(
            make_documents_df(spark, rows[::step], 3 + step),
            context_prior,
            root_prior,
            0,
            2,
            shard_bytes=1_200,
            fan_out=fan_out,
        )
        for step, fan_out in ((1, 2), (-1, 512))
    )
    seatings = [load_seating_sample(model, sample_id) for sample_id in range(2)]
    assert model.hierarchy.route.targets > 4 and seatings[0] != seatings[
        1
    ] == load_seating_sample(refit_model, 1)

    bigram_counts = Counter(
        bigram
        for _, text in rows
        for bigram in itertools.pairwise([None, *tokens(text)])
    )
    hashes_with_eos = np.append(split_words(pa.array(letters)).hashes, np.uint64(0))
    hashes = dict(zip(tokens(" ".join(letters)), hashes_with_eos[:, None]))

    def predict_prob(prev_word, word, bigram_tables, word_tables):
        table_counts = Counter(
            {
                (u, w): bigram_tables.get(combine_hashes(hashes[u], hashes[w])[0], 1)
                for u, w in bigram_counts
            }
        )
        root_customers = sum(
            count for (_, w), count in table_counts.items() if w == word
        )
        root_counts = root_customers, (
            word_tables[hashes[word][0]] if root_customers else 0
        )
        parent_prob = root_prior.predict(
            root_counts,
            (table_counts.total(), sum(word_tables.values())),
            1 / (len(hashes) + 1),
        )
        context_totals = [
            sum(count for (u, _), count in counts.items() if u == prev_word)
            for counts in (bigram_counts, table_counts)
        ]
        return context_prior.predict(
            (bigram_counts[prev_word, word], table_counts[prev_word, word]),
            context_totals,
            parent_prob,
        )

    for prev_word in (None, b"a", b"?"):
        assert sum(
            predict_prob(prev_word, word, *seatings[0]) for word in [*hashes, b"?"]
        ) == pytest.approx(1)
    eval_texts = [
        " ".join(pair) for pair in itertools.product([*letters, "?"], repeat=2)
    ]
    for doc_id, score in values(
        model.score(make_documents_df(spark, enumerate(eval_texts)), 9_000),
        "doc_id",
        "score",
    ):
        bigrams = itertools.pairwise([None, *tokens(eval_texts[doc_id])])
        mean_probs = [
            np.mean([predict_prob(*bigram, *seating) for seating in seatings])
            for bigram in bigrams
        ]
        assert score == pytest.approx(np.log10(mean_probs).sum())


def test_handles_edge_case_rows(odd_docs):
    actual = collect_rows(
        fit_pitman_yor(odd_docs, burn_in=0, samples=1, shard_bytes=200_000).score(
            odd_docs
        )
    )
    texts = [text for _, text in edge_case_rows()]
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    unambiguous_rows = [row for row in actual if row["doc_id"] != 11]
    assert_base_scores(
        unambiguous_rows,
        [dict(edge_case_rows())[row["doc_id"]] for row in unambiguous_rows],
        texts,
    )
    assert all(-math.inf < row["score"] < 0 for row in actual)


def test_handles_empty_inputs(spark, no_docs):
    model = fit_pitman_yor(no_docs, burn_in=0, samples=1)
    assert model.score(no_docs).isEmpty()
    assert values(model.score(make_documents_df(spark, [(1, "a b")])), "*") == [
        (1, 3, 0, 0, 0, 1)
    ]
