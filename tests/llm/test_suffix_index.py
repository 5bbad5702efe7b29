"""Test suffix array deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from boxframe.llm import queries
from boxframe.llm.suffix_index import (
    SuffixIndex,
    merge_arrays,
    merge_scan,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    restore_doc_id,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, values


def brute_force(rows, length):
    """Yield each document with previously seen byte windows removed. `rows` must be distinct and in corpus order."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": retained_bytes,
        }


def generate_overlapping_texts(num_docs):
    """Yield documents built from overlapping substrings of one source text, periodic runs and random words."""
    rng = random.Random(num_docs)
    source = generate_text("source", 150, "fr")
    for doc_id in range(num_docs):
        start = rng.randrange(len(source))
        parts = [
            source[start : start + rng.randint(10, 70)],
            "ab" * rng.randrange(30),
            generate_text(doc_id, 4),
            source[:33],
        ]
        yield doc_id, "".join(rng.sample(parts, rng.randint(0, 4)))


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in map(
            dict.values, brute_force(sorted(zip(*table.to_pydict().values())), 100)
        )
    ]
    assert values(queries.suffix_array_dedup(spark, sample_dir), "*") == expected


@pytest.mark.parametrize(
    "common_windows", [0, 150], ids=["all prefixes hot", "some prefixes hot"]
)
def test_hot_prefix_handling_matches_brute_force(spark, as_if_large, common_windows):
    rows = list(generate_overlapping_texts(150))
    docs_df = make_documents_df(spark, rows + rows[:10])
    actual_df = remove_repeated_passages(
        docs_df, 24, batches=2, depth=8, buckets=2, common_windows=common_windows
    )
    expected = list(brute_force(rows, 24))
    assert_same_rows(actual_df, expected + expected[:10])


def test_logarithmic_level_merging_with_out_of_order_batches(spark):
    rows = [
        (doc_id, generate_text(doc_id, 300, "de") + text)
        for doc_id, text in generate_overlapping_texts(50)
    ]
    index = SuffixIndex(spark, length=30, depth=12, buckets=2)
    level_counts = []
    for batch in reversed(range(5)):
        index.add(make_documents_df(spark, rows[batch::5], 1))
        index.merge_levels()
        level_counts.append(len(index.levels))
    assert level_counts == [1, 1, 2, 1, 2]
    for merge_fn in (merge_scan, merge_arrays):
        plan = physical_plan(merge_fn(*(level.table.rows for level in index.levels)))
        assert "SortMergeJoin" in plan and "Exchange" not in plan

    last_batch_df = index.remove_repeats(
        make_documents_df(spark, rows[0::5]), corpus=make_documents_df(spark, rows)
    )
    index.discard()
    assert_same_rows(last_batch_df, list(brute_force(rows, 30))[0::5])
    assert not spark.catalog.listTables(pattern="suffixes_*")


def test_persisted_index_can_be_reopened(spark, tmp_path):
    rows = list(generate_overlapping_texts(60))
    index_dir = str(tmp_path / "it's an index")
    SuffixIndex(spark, length=24, depth=8, buckets=2, folder=index_dir).add(
        make_documents_df(spark, rows[:30])
    )
    with pytest.raises(ValueError, match="length 24"):
        SuffixIndex(spark, folder=index_dir)
    index = SuffixIndex(spark, length=24, depth=8, folder=index_dir)
    index.add(make_documents_df(spark, rows[30:]))
    index.merge_levels()
    reopened = SuffixIndex(spark, length=24, depth=8, folder=index_dir)
    assert len(reopened.levels) == 1
    assert_same_rows(
        reopened.remove_repeats(make_documents_df(spark, rows)), brute_force(rows, 24)
    )


def test_handles_edge_case_rows_and_boundaries(spark, odd_docs):
    passage = generate_text("passage", 40)[:100]
    boundary_rows = [
        (20, passage),
        (21, f"<{passage[:99]}>"),
        (22, passage[:50]),
        (23, passage[50:]),
        (24, passage * 2),
    ]
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, boundary_rows), allowMissingColumns=True
    )
    actual = collect_rows(remove_repeated_passages(docs_df, batches=2, buckets=2))
    expected = list(
        brute_force(
            dict.fromkeys(
                edge_case_rows()[:-1] + boundary_rows + edge_case_rows()[-1:]
            ),
            100,
        )
    )
    assert [len(row["kept"]) for row in expected[-6:-1]] == [100, 101, 50, 50, 0]
    duplicate_rows = [row for row in expected if row["doc_id"] == 6]
    assert_same_rows(
        [{**row, "doc_id": restore_doc_id(row["doc_id"])} for row in actual],
        expected + duplicate_rows,
    )


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
