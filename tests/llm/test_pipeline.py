"""Test that each corpus pipeline stage is applied and handles edge-case inputs."""

import pyarrow as pa
import pytest

import corpus_pipeline
from boxframe.llm.packing import Tokenizer
from boxframe.llm.stored import StoredTable
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import values

# Synthetic test data, not a real credential.
SECRET_TOKEN = "5be0c7d19a42f8360de1b7a94c25f08e6d3a71b2"
LEAKED_BENCHMARK_TEXT = generate_text("exam", 12)


@pytest.fixture
def benchmark():
    return pa.table({"item_id": [1], "text": [LEAKED_BENCHMARK_TEXT]})


def test_drops_or_redacts_bad_documents_and_preserves_clean_ones(
    spark, tmp_path, benchmark
):
    clean_rows = [
        (n, generate_text(n, 600, lang), lang)
        for n, lang in enumerate(["en", "de", "fr", "es"] * 10)
    ]
    secret_text = f'{generate_text("secret")} token = "{SECRET_TOKEN}"'
    bad_rows = [
        (100, "12 + 34", "en"),
        (101, clean_rows[0][1], "en"),
        (102, f"{clean_rows[1][1]} und", "de"),
        (103, f"{generate_text('leak')} {LEAKED_BENCHMARK_TEXT}", "en"),
        (104, secret_text, None),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_table(clean_rows + bad_rows),
        benchmark=benchmark,
    )
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows} | {
        104: secret_text.replace(SECRET_TOKEN, "[REDACTED]")
    }
    pieces_df = corpus_pipeline.run(spark, corpus_dir).selectExpr(
        "inline(pieces)", "tokens"
    )
    tokens_by_doc = {}
    for piece in pieces_df.orderBy("token_start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            piece.tokens[piece.bin_offset :][: piece.n_tokens]
        )
    assert tokens_by_doc == dict(
        zip(expected_texts, Tokenizer.load().encode(pa.array(expected_texts.values())))
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, -5, 4, 6, 6, 7, 8, 9, 10, 11, 11]),
        ("simhash_near_dedup", [None, -5, 1, 4, 5, 6, 8, 9, 10, 11]),
        (
            "benchmark_decontamination",
            [None, -5, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10, 11, 11],
        ),
        ("secret_scan", [None, -5, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10, 11, 11]),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(
    spark, tmp_path, benchmark, name, ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    corpus_dir = write_corpus(tmp_path, benchmark=benchmark)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(*row, "en" if row[0] == 6 else None) for row in edge_case_rows()]
        )
    )
    output_df = StoredTable(stage(spark, docs_df, corpus_dir), name).rows
    assert output_df.dtypes == docs_df.dtypes
    assert values(output_df, "doc_id", "score") == [(doc_id, "extra") for doc_id in ids]


def test_pack_sequences_handles_edge_case_rows(spark, odd_docs, tmp_path):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, odd_docs, str(tmp_path)
    ).selectExpr("inline(pieces)")
    assert pieces_df.filter("token_start = 0").count() == len(
        {row for row in edge_case_rows() if row[1]}
    )


def test_handles_empty_corpus(spark, tmp_path, benchmark):
    corpus_dir = write_corpus(
        tmp_path, documents=make_document_table([]), benchmark=benchmark
    )
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()
