"""Test SimHash fingerprints and near-duplicate clusters against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from boxframe.llm import queries
from boxframe.llm.components import min_by_component
from boxframe.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_classes,
    segment_masks,
)
from tests.llm.corpus import edge_case_rows, restore_doc_id
from tests.support import values


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(ids, fingerprints):
    """Return the minimum ID in each row's connected component."""
    bits = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def flip_random_bits(value, rng, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_query_matches_brute_force(spark, sample_dir):
    ids, texts = (
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    fingerprints = list(map(fingerprint, texts))
    expected = sorted(
        zip(
            ids,
            (f"{fp:016x}" for fp in fingerprints),
            connected_components(ids, fingerprints),
        )
    )
    assert values(queries.simhash_near_dedup(spark, sample_dir), "*") == expected


def test_cell_partitioning_preserves_chains_and_dense_clusters(spark, as_if_large):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(fp, rng, rng.randint(1, 6)) for fp in fingerprints[:200]
    ]
    for _ in range(100):
        fingerprints.append(flip_random_bits(fingerprints[-1], rng, 4))
    fingerprints = list(
        dict.fromkeys(fingerprints + [flip_random_bits(0, rng, 3) for _ in range(400)])
    )
    signed_fps = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(zip(signed_fps, range(len(signed_fps)))),
        "fingerprint bigint, least bigint",
    )
    component_ids = dict(
        min_by_component(link_fingerprints(fingerprints_df, 4, cell_size=50)).collect()
    )
    assert [
        component_ids.get(fp, i) for i, fp in enumerate(signed_fps)
    ] == connected_components(range(len(fingerprints)), fingerprints)


@pytest.mark.parametrize("cells", [1, 100, 10**5, 10**8])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(cells):
    masks = segment_masks(4, cells)
    rng = random.Random(cells)
    assert all(
        any(not mask & diff for mask in masks)
        for diff in (flip_random_bits(0, rng, 4) for _ in range(2_000))
    )
    assert all(2 ** (mask % 2**64).bit_count() >= cells for mask in masks)


def test_pivot_table_prunes_pairs_by_chebyshev_distance():
    table = PivotTable(
        np.random.default_rng(0).integers(0, 2**64, 500, np.uint64),
        pivots=12,
        max_distance=4,
    )
    lower_bounds = np.abs(
        table.distances[:, :, None] - table.distances[:, None, :]
    ).max(axis=0)
    expected = np.argwhere(np.tril(lower_bounds <= 4, -1))
    assert np.array_equal(
        np.hstack([table.survivors(0, 203), table.survivors(203, 512)]).T, expected
    )
    assert 0 < len(expected) < 0.01 * 500 * 499 / 2


def test_handles_edge_case_rows(odd_docs):
    actual = values(
        near_duplicate_classes(odd_docs), "doc_id", "fingerprint", "component_id"
    )
    component_ids = {2: 1, 3: 1, 7: 6}
    expected = [
        (doc_id, fingerprint(text), component_ids.get(doc_id, doc_id))
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(
        (
            (restore_doc_id(doc_id), fp % 2**64, restore_doc_id(component_id))
            for doc_id, fp, component_id in actual
        ),
        key=str,
    ) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_cluster(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert values(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -5, 1, 4, 5, 6, 8, 9, 10, 11)
    ]
    assert drop_near_duplicates(no_docs).isEmpty()
