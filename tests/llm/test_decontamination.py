"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re

import pyarrow as pa
import pytest

from boxframe.llm import queries
from boxframe.llm.decontamination import find_contamination, drop_contaminated, winnow
from boxframe.llm.words import split_words
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    edge_case_rows,
    restore_doc_id,
    generate_text,
    sql_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows, values

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force(doc_id, text, items, window):
    def tokenize(content):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (content or "").encode().lower())

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), window)
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    boundaries = sorted(hit_positions ^ {position + 1 for position in hit_positions})
    spans = [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "items": sorted(matched_ids - {None}),
        "spans": spans,
    }


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    passage = generate_text("leak", 14)
    texts = [
        None,
        "",
        f"So: {passage.upper()}!",
        " ".join(passage.split()[:9]),
        "a_b-c é",
        f"{passage} b c",
    ]
    benchmark = pa.table(
        {
            "item_id": [9, 10, 11, 12, 13],
            "text": [passage, f"x {passage}", "B, c", None, "..."],
        }
    )
    edge_case_dir = write_corpus(
        tmp_path, documents=make_document_table(enumerate(texts)), benchmark=benchmark
    )
    for corpus_dir in (sample_dir, edge_case_dir):
        expected = sql_rows(
            corpus_dir, queries.BENCHMARK_OVERLAP_SQL, "documents", "benchmark"
        )
        assert {row["contaminated"] for row in expected} == {True, False}
        assert_same_rows(queries.benchmark_decontamination(spark, corpus_dir), expected)


@pytest.mark.parametrize(("window", "filter_bits"), [(10, 20), (7, 0)])
def test_matches_brute_force_with_many_overlaps_and_ties(
    spark, as_if_large, window, filter_bits
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(80)
    ] + [(80, "a " * 50)]
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate([5, 6, 8, 9, 10, 11, 30])
    ]
    items.append((7, "a " * 12))
    actual_df = find_contamination(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        window,
        filter_bits,
    )
    assert_same_rows(actual_df, [brute_force(*row, items, window) for row in rows])


def test_winnowing_selects_fraction_of_ngrams_and_covers_all_windows():
    fingerprints, _, window_counts = winnow(
        split_words(pa.array([generate_text(1, 7_009)])), 10
    )
    assert window_counts.sum() == 7_000 and 1_800 < len(fingerprints) < 2_200


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(generate_text("long", 110_000).split()[-10:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, "word"),
        (None, generate_text("nameless")),
        (3, None),
        (4, generate_text("one version")),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    actual = [
        {**row, "doc_id": restore_doc_id(row["doc_id"])}
        for row in collect_rows(find_contamination(odd_docs, benchmark_df))
    ]
    assert_same_rows(
        actual, [brute_force(*row, items, 10) for row in set(edge_case_rows())]
    )
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.dtypes == odd_docs.dtypes
    assert values(clean_df, "doc_id") == [
        (doc_id,) for doc_id in (-5, 1, 2, 3, 5, 6, 6, 7, 9, 10, 11)
    ]


def test_handles_empty_inputs(spark, no_docs):
    benchmark_df = spark.createDataFrame([(1, "word")], ITEM_SCHEMA)
    assert find_contamination(no_docs, benchmark_df).isEmpty()
    assert values(
        find_contamination(
            make_documents_df(spark, [(1, "word")]), benchmark_df.limit(0)
        ),
        "*",
    ) == [(1, 1, 0, [], [])]
