"""Toxicity scoring with a k-nearest-neighbours classifier that returns the neighbours as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors over the examples' full vocabulary. Each term
is also weighted by its smoothed label log-odds. Otherwise, a few insults in a long text would be outweighed by its
other words, and its neighbours would only share its topic.

The examples are stored in a block-max inverted index (Ding and Suel, 2011), which tasks open from the shared folder,
so scoring needs no shuffle. Votes are calibrated by Platt scaling, fitted on the examples' leave-one-out votes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    make_valid_utf8,
    min_by,
    xxhash64,
)

from boxframe.llm.arrays import (
    bounded_slices,
    strings_to_buffers,
    distinct_hashes,
    build_struct_lists,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    find_run_starts,
    buffers_to_strings,
)
from boxframe.llm.frames import (
    DOC_KEY,
    Columns,
    arrow_schema,
    to_record_batch,
    with_doc_key,
    map_slices,
    text_column,
    with_text_columns,
)
from boxframe.llm.learning import fit_logistic, sigmoid
from boxframe.llm.shared_arrays import Arrays, SharedArrays
from boxframe.llm.stored import StoredTable
from boxframe.llm.words import split_terms, split_words
from boxframe.session import checkpoint, scratch_folder

# A neighbour's weight is its cosine to this power. The base rate is a prior, weighted as one neighbour at cosine 0.63.
_WEIGHT_POWER = 3
_BASE_WEIGHT = 0.25
# Prior: this fraction of terms is informative, each with a toxic rate drawn from Beta(_LEAN, 1).
_INFORMATIVE_TERM_FRACTION = 1e-3
_LEAN = 4
# Approximate spread of the uninformative terms' log-odds, caused by text language and length. With no spread, a slight
# label bias in a common word would look significant given enough examples.
_ORDINARY_SPREAD = 0.2
# These two only affect search speed: the number of postings to start with, and the fraction of the k-th best score
# that may be deferred to rescoring from the candidates' vectors.
_INITIAL_POSTINGS_BUDGET = 4_000
_DEFERRED_FRACTION = 0.25
_ENTRIES_PER_BATCH = 1 << 18
# Searches are batched to amortise the cost of each step, up to this many searches or postings per batch.
_SEARCHES_PER_BATCH = 32
_POSTINGS_PER_BATCH = 1 << 21
_MIN_PRODUCT = np.finfo(float).tiny
# Keeps upper bounds valid regardless of floating-point summation order.
_ROUND_UP_FACTOR = 1 + 1e-9
# Term counts are pre-aggregated over this much text before the shuffle.
_COUNTING_BATCH_BYTES = 8 << 20
_VOTES_PER_TASK = 100_000

# Term indices with their weights, or example indices with their scores (inner products).
WeightedIndices = tuple[np.ndarray, np.ndarray]


class _SearchState:
    """State of one query, with its terms sorted by descending upper bound per posting.

    The first `taken` terms are searched, and `found` holds the resulting candidates. `costs` is the cumulative posting
    count, and `deferred[i]` is an upper bound on the score contribution of `terms[i:]`.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        max_weights: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        bounds = weights * max_weights
        order = (-bounds / np.maximum(sizes, 1)).argsort(kind="stable")
        self.terms = terms[order]
        self.weights = weights[order]
        self.costs = sizes[order].cumsum()
        self.deferred = np.zeros(len(terms) + 1)
        bounds[order[::-1]].cumsum(out=self.deferred[:-1][::-1])
        self.taken = max(
            1, int(self.costs.searchsorted(_INITIAL_POSTINGS_BUDGET, "right"))
        )
        self.found = np.empty(0, np.int64)
        self.products = np.empty(0)
        self.kth = 0.0

    def widen(self) -> bool:
        """Include more terms if the deferred terms' upper bound is too high, and return whether any were added."""
        if (
            n_required := np.count_nonzero(
                self.deferred > _DEFERRED_FRACTION * self.kth
            )
        ) <= self.taken:
            return False
        self.taken = int(
            min(
                n_required, self.costs.searchsorted(8 * self.costs[self.taken], "right")
            )
        )
        return True


class BlockMaxIndex:
    """Inverted index that splits each posting list into runs, one per block of examples, with each run's max weight.

    A dense term, one that occurs in most blocks, gets a possibly empty run in every block, so that its runs can be
    addressed directly. Entries must be sorted by example, and are also stored in that order as a forward index.
    """

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ) -> None:
        offsets = np.searchsorted(
            examples, np.arange(examples.max(initial=0) + 2, dtype=examples.dtype)
        )
        chunks = list(_build_postings(offsets, terms, weights, block_size))
        inverted = {
            name: np.concatenate([chunk[name] for chunk in chunks if name in chunk])
            for name in chunks[-1]
        }
        self._hold(
            {
                "own_offsets": offsets,
                "own_terms": terms,
                "own_weights": weights,
                **inverted,
            },
            block_size,
        )

    @staticmethod
    def write(
        prefix: str, vectors: Iterable[tuple[np.ndarray, ...]], block_size: int = 64
    ) -> SharedArrays:
        """Write an index from batches of examples, each a tuple of (entries per example, terms, weights).

        Chunks are streamed to their files, so the full index is never held in memory.
        """

        def iter_forward_chunks() -> Iterator[Arrays]:
            offset = 0
            no_entries = {
                "own_terms": np.empty(0, np.int32),
                "own_weights": np.empty(0, np.float32),
            }
            yield {
                "block_size": np.array([block_size]),
                "own_offsets": np.zeros(1, np.int64),
                **no_entries,
            }
            for sizes, terms, weights in vectors:
                yield {
                    "own_offsets": offset + sizes_to_offsets(sizes)[1:],
                    "own_terms": terms,
                    "own_weights": weights,
                }
                offset += len(terms)

        forward = SharedArrays.write(prefix, iter_forward_chunks())
        postings = _build_postings(
            forward["own_offsets"],
            forward["own_terms"],
            forward["own_weights"],
            block_size,
        )
        return forward | SharedArrays.write(prefix, postings)

    @classmethod
    def open(cls, arrays: SharedArrays) -> BlockMaxIndex:
        """Open an index created by `write`."""
        index = cls.__new__(cls)
        index._hold(arrays, int(arrays["block_size"][0]))
        return index

    def _hold(self, arrays: Arrays | SharedArrays, block_size: int) -> None:
        self.postings_read, self._block_size = 0, block_size
        self._own_offsets = arrays["own_offsets"]
        self._own_terms, self._own_weights = arrays["own_terms"], arrays["own_weights"]
        self._term_sizes, self._term_maxima = (
            arrays["term_sizes"],
            arrays["term_maxima"],
        )
        self._term_runs, self._run_offsets = arrays["term_runs"], arrays["run_offsets"]
        self._run_blocks, self._run_maxima = arrays["run_blocks"], arrays["run_maxima"]
        self._places, self._weights = arrays["places"], arrays["weights"]
        self._n_blocks = math.ceil((len(self._own_offsets) - 1) / block_size)

    @cached_property
    def _block_maxima(self) -> np.ndarray:
        """Sliding-window view that maps a dense term's first run to its max weight in every block."""
        return np.lib.stride_tricks.sliding_window_view(
            self._run_maxima, self._n_blocks
        )

    @cached_property
    def _query(self) -> tuple[np.ndarray, np.ndarray]:
        """Reusable buffers for a query's term mask, which is cleared between searches, and its term weights."""
        return np.zeros(len(self._term_sizes), bool), np.zeros(len(self._term_sizes))

    def entries(
        self, examples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the examples' vectors in COO format: each entry's position in `examples`, term and weight."""
        sizes = self._own_offsets[examples + 1] - self._own_offsets[examples]
        entry_indices = concat_ranges(self._own_offsets[examples], sizes)
        return (
            sizes_to_group_ids(sizes),
            self._own_terms.take(entry_indices),
            self._own_weights.take(entry_indices),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> WeightedIndices:
        """Return the top `k` examples by positive inner product, with their scores. Ties go to the lower index."""
        return next(self.search([(terms, weights)], k))

    def search(
        self, queries: Iterable[WeightedIndices], k: int
    ) -> Iterator[WeightedIndices]:
        """Yield the `nearest` examples for each query.

        Terms whose combined upper bound is below the k-th best score are deferred, as in MaxScore (Turtle and Flood,
        1995): their postings are skipped, and their contribution is only computed for the top-k candidates.
        """
        for batch in batched(queries, _SEARCHES_PER_BATCH):
            searches = [
                _SearchState(
                    terms, weights, self._term_maxima[terms], self._term_sizes[terms]
                )
                for terms, weights in batch
            ]
            pending = [search for search in searches if len(search.terms)]
            while pending:
                for span in bounded_slices(
                    [search.costs[search.taken - 1] for search in pending],
                    _POSTINGS_PER_BATCH,
                ):
                    self._find_within_reach(pending[span], k)
                pending = [search for search in pending if search.widen()]
            for search in searches:
                candidates, scores = search.found, search.products
                if search.taken < len(search.terms) and len(candidates):
                    scores = self._products(candidates, search.terms, search.weights)
                top_k = (-scores).argsort(kind="stable")[:k]
                yield candidates[top_k], scores[top_k]

    def _products(
        self, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute a query's exact inner products with `examples`, reading their entries in bounded batches."""
        (query_mask, query_weights), scores = self._query, np.empty(len(examples))
        query_mask[terms], query_weights[terms] = True, weights
        starts = self._own_offsets[examples]
        ends = self._own_offsets[1:][examples]
        sizes = ends - starts
        spans = list(map(slice, starts.tolist(), ends.tolist()))
        batch_size = 1 + _ENTRIES_PER_BATCH // max(sizes.tolist())
        for start in range(0, len(examples), batch_size):
            batch = slice(start, start + batch_size)
            entry_terms = np.concatenate(
                [self._own_terms[span] for span in spans[batch]]
            )
            entry_weights = np.concatenate(
                [self._own_weights[span] for span in spans[batch]]
            )
            (matches,) = query_mask.take(entry_terms).nonzero()
            rows = np.arange(len(sizes[batch])).repeat(sizes[batch]).take(matches)
            scores[batch] = np.bincount(
                rows,
                query_weights.take(entry_terms.take(matches))
                * entry_weights.take(matches),
            )
        query_mask[terms] = False
        return scores

    def _find_within_reach(self, searches: Sequence[_SearchState], k: int) -> None:
        """Update each search's k-th best partial score and its top-k candidates, sorted by example index.

        Blocks are scanned in rounds, by descending upper bound, until the next bound is below the pruning threshold.
        The allowance for deferred terms is capped at `_DEFERRED_FRACTION` of the k-th score, since beyond that the
        search includes more terms. A pair is a flattened (search, block) index.
        """
        n_blocks = self._n_blocks
        block_size = self._block_size
        query_range = np.arange(len(searches) + 1)
        query_ids = sizes_to_group_ids([search.taken for search in searches])
        terms = np.concatenate([search.terms[: search.taken] for search in searches])
        weights = np.concatenate(
            [search.weights[: search.taken] for search in searches]
        )
        deferred_bounds, kth_scores = np.array(
            [(search.deferred[search.taken], search.kth) for search in searches]
        ).T
        first_runs = self._term_runs[terms]
        run_counts = self._term_runs[terms + 1] - first_runs
        dense_indices = np.flatnonzero(run_counts == n_blocks)
        dense_offsets, run_counts[dense_indices] = (
            query_ids[dense_indices].searchsorted(query_range),
            0,
        )
        runs = concat_ranges(first_runs, run_counts)
        run_weights = weights.repeat(run_counts)
        run_pairs = (query_ids * n_blocks).repeat(run_counts) + self._run_blocks.take(
            runs
        )
        bounds = _ROUND_UP_FACTOR * np.bincount(
            run_pairs,
            run_weights * self._run_maxima.take(runs),
            len(searches) * n_blocks,
        )
        bounds = bounds.reshape(-1, n_blocks)
        for query_id in np.flatnonzero(np.diff(dense_offsets)):
            indices = dense_indices[
                dense_offsets[query_id] : dense_offsets[query_id + 1]
            ]
            bounds[query_id] += (
                _ROUND_UP_FACTOR
                * weights[indices]
                @ self._block_maxima[first_runs[indices]].astype(float)
            )

        def get_thresholds() -> np.ndarray:
            return np.maximum(
                kth_scores
                - np.minimum(deferred_bounds, _DEFERRED_FRACTION * kth_scores),
                _MIN_PRODUCT,
            )

        candidate_keys = np.empty(0, np.int64)
        scores = np.empty(0)
        sorted_bounds = np.sort(bounds)
        block_limit = k
        while (bounds.max(axis=1) >= get_thresholds()).any():
            scan_mask = (
                bounds
                >= np.maximum(
                    get_thresholds(), sorted_bounds[:, -min(block_limit, n_blocks)]
                )[:, None]
            )
            pairs = np.flatnonzero(scan_mask)
            active_runs = np.flatnonzero(scan_mask.take(run_pairs))
            (pair_queries, blocks), rows = np.divmod(pairs, n_blocks), np.empty(
                bounds.size, np.intp
            )
            rows[pairs], bounds[pair_queries, blocks], block_limit = (
                np.arange(len(pairs)),
                0,
                8 * block_limit + k,
            )
            dense_counts = np.diff(dense_offsets)[pair_queries]
            dense_terms = dense_indices.take(
                concat_ranges(dense_offsets[pair_queries], dense_counts)
            )
            block_scores = self._add_up(
                np.concatenate(
                    [
                        runs.take(active_runs),
                        first_runs.take(dense_terms) + blocks.repeat(dense_counts),
                    ]
                ),
                np.concatenate(
                    [run_weights.take(active_runs), weights.take(dense_terms)]
                ),
                np.concatenate(
                    [
                        rows.take(run_pairs.take(active_runs)),
                        sizes_to_group_ids(dense_counts),
                    ]
                ),
            )
            hits = np.flatnonzero(block_scores >= get_thresholds()[pair_queries, None])
            candidate_keys = np.concatenate(
                [
                    candidate_keys,
                    hits
                    + (block_size * (pairs - rows[pairs])).take(hits // block_size),
                ]
            )
            order = candidate_keys.argsort(kind="stable")
            candidate_keys = candidate_keys.take(order)
            scores = np.concatenate([scores, block_scores.take(hits)]).take(order)
            offsets = candidate_keys.searchsorted(query_range * n_blocks * block_size)
            for query_id in set(pair_queries.tolist()):
                if (
                    len(indices := scores[offsets[query_id] : offsets[query_id + 1]])
                    >= k
                ):
                    kth_scores[query_id] = max(
                        kth_scores[query_id], np.partition(indices, -k)[-k]
                    )
            above_threshold = np.flatnonzero(
                scores >= get_thresholds().repeat(np.diff(offsets))
            )
            candidate_keys = candidate_keys.take(above_threshold)
            scores = scores.take(above_threshold)

        candidates = candidate_keys % (n_blocks * block_size)
        spans = pairwise(
            candidate_keys.searchsorted(query_range * n_blocks * block_size).tolist()
        )
        for search, kth_score, (start, end) in zip(
            searches, kth_scores.tolist(), spans
        ):
            search.found, search.products, search.kth = (
                candidates[start:end],
                scores[start:end],
                kth_score,
            )

    def _add_up(
        self, runs: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Accumulate each run's weighted postings into its row of a score matrix with one column per block position."""
        starts = self._run_offsets.take(runs).astype(np.intp)
        sizes = self._run_offsets[1:].take(runs) - starts
        run_indices = sizes_to_group_ids(sizes)
        row_offsets = rows * self._block_size
        postings = (starts + sizes - sizes.cumsum()).take(run_indices) + np.arange(
            len(run_indices)
        )
        self.postings_read += len(postings)
        contributions = weights.take(run_indices) * self._weights.take(postings)
        scores = np.bincount(
            row_offsets.take(run_indices) + self._places.take(postings),
            contributions,
            row_offsets.max() + self._block_size,
        )
        return scores.reshape(-1, self._block_size)


def _build_postings(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, block_size: int
) -> Iterator[Arrays]:
    """Invert the forward index one term range at a time, yielding consecutive chunks of the index arrays."""
    chunks = {
        start: terms[start : start + _ENTRIES_PER_BATCH]
        for start in range(0, len(terms) + 1, _ENTRIES_PER_BATCH)
    }
    term_sizes = np.zeros(terms.max(initial=0) + 1, np.int64)
    for chunk in chunks.values():
        np.add.at(term_sizes, chunk, 1)
    total_runs = 0
    n_blocks = math.ceil((len(offsets) - 1) / block_size)
    yield {
        "term_runs": np.zeros(1, np.int64),
        "run_offsets": np.zeros(1, np.min_scalar_type(-len(terms) - 1)),
    }
    term_offsets = sizes_to_offsets(term_sizes)
    for term_range in bounded_slices(
        term_sizes, max(_ENTRIES_PER_BATCH, len(terms) // 32)
    ):
        low, high = int(term_range.start), int(term_range.stop)
        entry_indices = np.concatenate(
            [
                start + np.flatnonzero((ids >= low) & (ids < high))
                for start, ids in chunks.items()
            ]
        )
        sorted_terms, order = np.divmod(
            np.sort(
                (terms[entry_indices] - low).astype(int) << 32
                | np.arange(len(entry_indices))
            ),
            1 << 32,
        )
        blocks, positions = np.divmod(
            sizes_to_group_ids(np.diff(entry_indices.searchsorted(offsets)))[order],
            block_size,
        )
        run_starts = find_run_starts(sorted_terms, blocks)
        sorted_weights = weights[entry_indices][order]
        nonempty_counts = np.bincount(sorted_terms[run_starts], minlength=high - low)
        run_counts = np.where(2 * nonempty_counts > n_blocks, n_blocks, nonempty_counts)
        term_runs = sizes_to_offsets(run_counts)
        term_maxima = np.zeros(high - low, weights.dtype)
        local_slots = np.where(
            (run_counts == n_blocks).repeat(nonempty_counts),
            blocks[run_starts],
            concat_ranges(np.zeros_like(nonempty_counts), nonempty_counts),
        )
        slots = term_runs[:-1].repeat(nonempty_counts) + local_slots
        run_blocks = concat_ranges(np.zeros_like(run_counts), run_counts)
        run_sizes = np.zeros_like(run_blocks)
        run_maxima = np.zeros(len(run_blocks), weights.dtype)
        run_blocks[slots], run_sizes[slots] = blocks[run_starts], np.diff(
            run_starts, append=len(entry_indices)
        )
        run_maxima[slots] = np.maximum.reduceat(sorted_weights, run_starts)
        np.maximum.at(term_maxima, sorted_terms[run_starts], run_maxima[slots])
        yield {
            "term_sizes": term_sizes[term_range],
            "term_maxima": term_maxima,
            "term_runs": total_runs + term_runs[1:],
            "run_offsets": term_offsets[low] + run_sizes.cumsum(),
            "run_blocks": run_blocks.astype(np.min_scalar_type(n_blocks)),
            "run_maxima": run_maxima,
            "places": positions.astype(np.min_scalar_type(block_size)),
            "weights": sorted_weights,
        }
        total_runs += len(run_blocks)


@dataclass(frozen=True)
class Vocabulary:
    """Terms sorted by their 64-bit hashes, which serve as lookup keys."""

    arrays: SharedArrays

    @classmethod
    def write(cls, prefix: str, terms: pa.Array, hashes: np.ndarray) -> Vocabulary:
        """Write the terms to storage shared by all tasks. They must already be sorted by hash."""
        data, offsets = strings_to_buffers(terms)
        return cls(
            SharedArrays.write(
                prefix, [{"data": data, "offsets": offsets, "hashes": hashes}]
            )
        )

    @property
    def terms(self) -> pa.Array:
        """The terms as strings."""
        return buffers_to_strings(self.arrays["data"], self.arrays["offsets"])

    @property
    def hashes(self) -> np.ndarray:
        """The term hashes in ascending order."""
        return self.arrays["hashes"]

    def __len__(self) -> int:
        return len(self.hashes)


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and Platt scaling coefficients. A term's scale is its IDF times its label weight."""

    vocabulary: Vocabulary
    arrays: SharedArrays
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    base_rate: float
    slope: float = 1.0
    intercept: float = 0.0

    @property
    def scales(self) -> np.ndarray:
        """The scale factor of each term."""
        return self.arrays["scales"]

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The index of example vectors, opened lazily in the process that searches it."""
        return BlockMaxIndex.open(self.arrays)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and the evidence columns `terms` and `neighbours`.

        `terms` lists the text's in-vocabulary words by descending weight. `neighbours` lists the nearest examples'
        `doc_id`, `cosine` and `toxic` by descending similarity; ties are broken by index order, which is deterministic
        for a given set of examples. A text with no in-vocabulary terms, such as a null or empty one, has no neighbours
        and is scored from the base rate. Only the text is read, so duplicate rows get the same result.
        """
        evidence_ddl = "terms array<string>, neighbours array<struct<doc_id bigint, cosine double, toxic double>>"
        broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(self))
        return with_text_columns(
            docs,
            lambda texts: broadcast_model.value._score(texts),
            f"score double, {evidence_ddl}",
        )

    def vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """Return the log-odds of the distance-weighted fraction of toxic neighbours."""
        weights = cosines**_WEIGHT_POWER
        toxic_weight = (
            weights @ self.example_labels[examples] + _BASE_WEIGHT * self.base_rate
        )
        return math.log(toxic_weight / (weights.sum() + _BASE_WEIGHT - toxic_weight))

    def _score(self, texts: pa.Array) -> Columns:
        text_indices, terms, counts = term_counts(texts, self.vocabulary)
        weights = tf_idf(text_indices, terms, counts, self.scales)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        vectors = [
            (terms[start:end], weights[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        ranked_terms = np.concatenate(
            [term_ids[(-values).argsort(kind="stable")] for term_ids, values in vectors]
        )
        results = list(self.index.search(vectors, self.neighbours))
        examples, cosines = map(np.concatenate, zip(*results))
        neighbours = build_struct_lists(
            sizes_to_group_ids([len(indices) for indices, _ in results]),
            len(texts),
            doc_id=self.example_ids[examples],
            cosine=cosines,
            toxic=self.example_labels[examples],
        )
        return {
            "score": sigmoid(
                self.slope * np.array([self.vote(*result) for result in results])
                + self.intercept
            ),
            "terms": pa.LargeListArray.from_arrays(
                offsets, self.vocabulary.terms.take(ranked_terms)
            ),
            "neighbours": neighbours,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 100_000,
) -> ToxicityModel:
    """Index the documents that `labels` marks with `toxic` 0 or 1, and count document frequencies over all of `docs`.

    The classifier is fitted on at most `max_examples` labelled documents, sampled by a hash of their ids, and uses all
    their terms. Label rows containing a null are ignored. Duplicate texts are merged into one example with their mean
    label. With no examples, every score is 0.5.
    """
    texts = with_doc_key(docs, make_valid_utf8(text_column()).alias("text"))
    examples = _sample_examples(texts, labels, max_examples)
    n_examples, n_toxic = examples.selectExpr(
        "count(*)", "coalesce(sum(toxic), 0D)"
    ).first()
    labelled_texts = texts.join(broadcast(examples), DOC_KEY)
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    prefix = scratch_folder(docs.sparkSession, "toxicity")
    vocabulary, doc_counts, toxic_counts = _collect_label_counts(labelled_texts, prefix)
    if not len(vocabulary):
        empty_arrays = SharedArrays.write(
            prefix, [{"scales": np.empty(0)}]
        ) | BlockMaxIndex.write(prefix, [])
        return ToxicityModel(
            vocabulary,
            empty_arrays,
            np.empty(0, np.int64),
            np.empty(0),
            neighbours,
            base_rate,
        )
    weights = label_weights(doc_counts, toxic_counts, base_rate)
    scale_arrays = SharedArrays.write(
        prefix, [{"scales": _compute_idf(texts, vocabulary) * weights}]
    )

    vector_ddl = "terms array<int>, counts array<int>, top_term int, top_weight double"
    vectors = with_text_columns(
        labelled_texts,
        lambda batch: _build_term_lists(vocabulary, scale_arrays["scales"], batch),
        vector_ddl,
    )
    index, example_ids, example_labels = _store_index(
        vectors.drop("text", "copies").distinct(), scale_arrays, prefix
    )
    model = ToxicityModel(
        vocabulary,
        scale_arrays | index,
        example_ids,
        example_labels,
        neighbours,
        base_rate,
    )
    loo_factors = [
        label_weights(
            doc_counts - 1, np.clip(toxic_counts - label, 0, doc_counts - 1), base_rate
        )
        / weights
        for label in (0, 1)
    ]
    loo_arrays = SharedArrays.write(
        prefix, [{"factors": np.concatenate(loo_factors, dtype=np.float32)}]
    )
    return _calibrate(docs.sparkSession, model, loo_arrays)


def label_weights(
    doc_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return a positive weight for each term, given that it occurs in `doc_counts` examples, `toxic_counts` toxic.

    The weight is the RMS distance of the term's smoothed log-odds from those of `base_rate`, times the posterior
    probability that the term is informative. It therefore grows with the evidence, with no hard threshold.
    """
    count_pairs, inverse = np.unique(
        toxic_counts + 1j * (doc_counts - toxic_counts), return_inverse=True
    )
    toxic = count_pairs.real + _LEAN
    clean = count_pairs.imag + 1
    null_prior = np.array([1 / (1 - base_rate), 1 / base_rate]) / _ORDINARY_SPREAD**2
    log_informative = (
        math.log(_INFORMATIVE_TERM_FRACTION / (1 - _INFORMATIVE_TERM_FRACTION))
        + _log_beta(toxic, clean)
        - _log_beta(_LEAN, 1)
    )
    log_null = _log_beta(
        count_pairs.real + null_prior[0], count_pairs.imag + null_prior[1]
    ) - _log_beta(*null_prior)
    distance = np.sqrt(
        np.log(toxic / clean * (1 - base_rate) / base_rate) ** 2 + 1 / toxic + 1 / clean
    )
    return (
        distance * np.exp(log_informative - np.logaddexp(log_informative, log_null))
    )[inverse]


def term_counts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the in-vocabulary terms in each text, returning parallel arrays of text index, term index and count."""
    words = split_terms(texts)
    unique_hashes, _, codes = distinct_hashes(words.hashes)
    term_ids = np.searchsorted(vocabulary.hashes, unique_hashes)
    in_vocab = term_ids < len(vocabulary)
    in_vocab[in_vocab] = (
        vocabulary.hashes[term_ids[in_vocab]] == unique_hashes[in_vocab]
    )
    keys, counts = np.unique(
        (words.owners << 32 | term_ids.take(codes))[in_vocab.take(codes)],
        return_counts=True,
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def tf_idf(
    text_indices: np.ndarray, terms: np.ndarray, counts: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return (1 + ln count) times each term's scale, L2-normalised per text."""
    return _l2_normalize(
        text_indices, (1 + np.log(counts, dtype=float)) * scales[terms]
    )


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _l2_normalize(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct labelled texts, each with its lowest id and that row's count as `copies`."""
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(double(toxic) > 0) AS toxic"
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    row_counts = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy(*DOC_KEY, "toxic")
        .count()
    )
    deduplicated = row_counts.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        avg("toxic").alias("toxic"),
        min_by("count", "doc_id").alias("copies"),
    )
    return checkpoint(deduplicated.orderBy("digest").limit(limit))


def _materialize_and_collect(df: DataFrame) -> pa.Table:
    """Collect through a stored table, which frees the disk space used by upstream shuffles."""
    stored = StoredTable(df, "toxicity")
    table = stored.rows.toArrow()
    stored.discard()
    return table


def _collect_label_counts(
    labelled_texts: DataFrame, prefix: str
) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Return the examples' vocabulary and, for each term, the number of examples and toxic examples containing it."""
    examples = labelled_texts.select("text", "toxic", "copies")
    partial_counts = map_slices(
        examples,
        _partial_label_counts,
        "term string, n double, toxic double",
        _COUNTING_BATCH_BYTES,
    )
    counts = _materialize_and_collect(
        partial_counts.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
        )
    )
    terms = counts["term"].combine_chunks()
    batch_starts = range(0, max(len(terms), 1), _ENTRIES_PER_BATCH)
    hashes = np.concatenate(
        [
            split_words(terms.slice(start, _ENTRIES_PER_BATCH)).hashes
            for start in batch_starts
        ]
    )
    order = np.argsort(hashes)
    doc_counts, toxic_counts = (
        column.to_numpy()[order].round(6) for column in counts.columns[1:]
    )
    return (
        Vocabulary.write(prefix, terms.take(order), hashes[order]),
        doc_counts,
        toxic_counts,
    )


def _partial_label_counts(examples: pa.RecordBatch) -> Columns:
    words = split_terms(examples["text"])
    unique_terms, codes = words.distinct()
    keys = np.sort(words.owners << 32 | codes)
    keys = keys[find_run_starts(keys)]
    rows = keys >> 32
    terms = keys & 0xFFFFFFFF
    row_weights = 1 / examples["copies"].to_numpy()
    toxic_weights = row_weights * examples["toxic"].to_numpy()
    return {
        "term": unique_terms,
        "n": np.bincount(terms, row_weights[rows]),
        "toxic": np.bincount(terms, toxic_weights[rows]),
    }


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return 1 + ln((1 + document count) / (1 + document frequency)). A sentinel term carries the document count."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        terms, counts = np.unique(
            term_counts(batch["text"], vocabulary)[1], return_counts=True
        )
        return {
            "term": np.append(terms, len(vocabulary)),
            "n": np.append(counts, len(batch)),
        }

    partial_counts = map_slices(
        texts.select("text"),
        count_documents,
        "term int, n bigint",
        _COUNTING_BATCH_BYTES,
    )
    totals = _materialize_and_collect(
        partial_counts.groupBy("term").agg(F.sum("n").alias("n"))
    )
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _build_term_lists(
    vocabulary: Vocabulary, scales: np.ndarray, texts: pa.Array
) -> Columns:
    rows, terms, counts = term_counts(texts, vocabulary)
    weights = tf_idf(rows, terms, counts, scales)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    top_terms = np.zeros(len(texts), np.int64)
    top_weights = np.zeros(len(texts))
    np.maximum.at(top_weights, rows, weights)
    np.maximum.at(top_terms, rows, terms * (weights == top_weights[rows]))
    return {
        "terms": pa.LargeListArray.from_arrays(offsets, terms),
        "counts": pa.LargeListArray.from_arrays(offsets, counts),
        "top_term": top_terms,
        "top_weight": top_weights,
    }


def _store_index(
    vectors: DataFrame, scale_arrays: SharedArrays, prefix: str
) -> tuple[SharedArrays, np.ndarray, np.ndarray]:
    """Build the index on an executor, and return its arrays with the example ids and labels in index order.

    Examples are sorted by their highest-weighted term, so that similar ones share a block and its bounds are tight.
    """

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = [], []

        def vectorize(examples: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            ids.extend(examples["doc_id"].to_pylist())
            labels.extend(examples["toxic"].to_pylist())
            terms, counts = (
                examples[name].flatten().to_numpy() for name in ("terms", "counts")
            )
            return (
                get_sizes(examples),
                terms,
                tf_idf(
                    sizes_to_group_ids(get_sizes(examples)),
                    terms,
                    counts,
                    scale_arrays["scales"],
                ),
            )

        def get_sizes(examples: pa.RecordBatch) -> np.ndarray:
            return examples["terms"].value_lengths().to_numpy()

        chunks = (
            batch[span]
            for batch in batches
            for span in bounded_slices(get_sizes(batch), _ENTRIES_PER_BATCH)
        )
        index_arrays = BlockMaxIndex.write(prefix, map(vectorize, chunks))
        files = [
            [name, uri, dtype.str] for name, (uri, dtype) in index_arrays.files.items()
        ]
        yield to_record_batch(
            {"files": [files], "ids": [ids], "labels": [labels]}, schema
        )

    ddl = "files array<array<string>>, ids array<bigint>, labels array<double>"
    schema = arrow_schema(ddl)
    sorted_vectors = vectors.coalesce(1).sortWithinPartitions(
        "top_term", "top_weight", "digest"
    )
    (manifest,) = _materialize_and_collect(
        sorted_vectors.mapInArrow(build_index, ddl)
    ).to_pylist()
    index = SharedArrays(
        {name: (uri, np.dtype(dtype_str)) for name, uri, dtype_str in manifest["files"]}
    )
    return (
        index,
        np.array(manifest["ids"], np.int64),
        np.array(manifest["labels"], float),
    )


def _leave_one_out_votes(
    model: ToxicityModel, loo_factors: np.ndarray, examples: Sequence[int]
) -> Iterator[float]:
    """Yield the vote for each example, excluding its own label from both the term weights and the neighbours."""

    def build_query(example: int) -> tuple[WeightedIndices, np.ndarray]:
        rows, terms, weights = model.index.entries(np.array([example]))
        label = model.example_labels[example]
        factors = (
            loo_factors[0].take(terms) ** (1 - label)
            * loo_factors[1].take(terms) ** label
        )
        return (terms, _l2_normalize(rows, weights * factors)), factors

    queries, all_factors = zip(*map(build_query, examples))
    nearest = [
        candidates
        for candidates, _ in model.index.search(queries, model.neighbours + 1)
    ]
    query_mask = np.zeros(loo_factors.shape[1], bool)
    for example, (terms, weights), factors, candidates in zip(
        examples, queries, all_factors, nearest
    ):
        neighbours = candidates[candidates != example][: model.neighbours]
        rows, neighbour_terms, neighbour_weights = model.index.entries(neighbours)
        query_mask[terms] = True
        matches, query_mask[terms] = (
            np.flatnonzero(query_mask.take(neighbour_terms)),
            False,
        )
        positions = terms.searchsorted(neighbour_terms[matches])
        neighbour_weights = neighbour_weights.astype(float)
        neighbour_weights[matches] *= factors[positions]
        norms = np.sqrt(np.bincount(rows, neighbour_weights**2))[rows[matches]]
        yield model.vote(
            neighbours,
            np.bincount(
                rows[matches], neighbour_weights[matches] / norms * weights[positions]
            ),
        )


def _calibrate(
    spark: SparkSession, model: ToxicityModel, loo_arrays: SharedArrays
) -> ToxicityModel:
    """Fit Platt scaling. `loo_arrays` holds the term weight factors for leaving out one clean or one toxic example."""
    n_examples = len(model.example_labels)
    n_toxic = float(model.example_labels.sum())
    broadcast_model = spark.sparkContext.broadcast(replace(model))

    def compute_loo_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        factors = loo_arrays["factors"].reshape(2, -1)
        for batch in batches:
            examples = batch["id"].to_numpy()
            groups = batched(examples, _SEARCHES_PER_BATCH)
            votes = [
                vote
                for group in groups
                for vote in _leave_one_out_votes(local_model, factors, group)
            ]
            yield pa.record_batch(
                {
                    "vote": pa.array(votes, pa.float64()),
                    "toxic": local_model.example_labels[examples],
                }
            )

    n_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_examples / 1_000)
    )
    votes = spark.range(n_examples, numPartitions=n_partitions).mapInArrow(
        compute_loo_votes, "vote double, toxic double"
    )
    sorted_votes = checkpoint(
        votes.repartition(math.ceil(n_examples / _VOTES_PER_TASK)).sortWithinPartitions(
            "vote", "toxic"
        )
    )
    broadcast_model.unpersist()
    # Platt's targets are smoothed away from 0 and 1, which keeps the fit finite when the votes separate the labels.
    low = 1 / (n_examples - n_toxic + 2)
    high = (n_toxic + 1) / (n_toxic + 2)
    training_df = sorted_votes.withColumns(
        {
            "features": array_to_vector(array("vote")),
            "target": low + (high - low) * col("toxic"),
        }
    )
    (slope,), intercept = fit_logistic(training_df, penalty=0.0)
    return replace(model, slope=slope, intercept=intercept) if slope > 0 else model
